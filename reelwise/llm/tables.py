"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.session import output_path


def read_corpus(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of table ``name`` below ``data_dir`` (all of them if none are named)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it from there.

    Later steps then start from files that every executor can read, so a lost
    executor costs no earlier step and nothing is computed twice.
    """
    spark = df.sparkSession
    path = output_path(spark, job)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what :func:`stored` wrote for these, once no later step reads it.

    Spark keeps the shuffle files of finished steps until the JVM notices that
    nothing refers to them. It is asked to look now, as they can be larger still.
    """
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    tables[0].sparkSession.sparkContext._jvm.System.gc()


def fold(id_col: str, folds: int):
    """crc32 of the id's decimal text, modulo ``folds``: a split that never moves."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def uniform(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` and ``seed`` only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / float(1 << 53)


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_ids(docs: DataFrame, ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is among the distinct ``ids``.

    Up to ``most`` ids are sent to all executors, so the texts stay where they
    are; more are joined by a shuffle.
    """
    few = ids.limit(most + 1).count() <= most
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
