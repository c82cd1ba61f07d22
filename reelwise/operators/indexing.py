"""Gap-free dense indexes without a one-partition window.

Factorisation needs compact 32-bit ids, while catalog and user ids are sparse
64-bit values. The ids are range-partitioned and sorted, each partition
numbers its own rows, and a tiny table of per-partition counts (one row per
partition) gives the offsets that make the numbering global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.session import checkpointed

INT32_MAX = 2**31 - 1


def dense_index(ids: DataFrame, col: str, idx_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``col`` with its 0-based ascending position.

    The range-partitioned ids are checkpointed so the partition numbering used
    for the counts and for the positions is the same, also after a lost executor.
    """
    spark = ids.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = ids.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = checkpointed(
        distinct.repartitionByRange(n_parts, col).withColumn("_part", F.spark_partition_id())
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1
    )
    # offsets has one row per partition, so broadcasting it is bounded by
    # the partition count, not by the data.
    return local.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_offset") + F.col("_pos")).cast("long").alias(idx_col)
    )
