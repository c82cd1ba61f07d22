"""Streaming ingest: running per-movie statistics and newest-rating upserts.

Both jobs read their table as a file stream and write every micro-batch's
result as a new committed version of an output table. A version is named after
the batch id, so a batch replayed after a failure rewrites the same version
instead of appending twice; a restarted query resumes from the checkpoint and
never re-reads committed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.functions.ratings import is_valid_rating
from reelwise.operators import snapshots
from reelwise.operators.buckets import BucketTable
from reelwise.operators.ingest import RATING_COLUMNS, latest_per_pair
from reelwise.session import job_path
from reelwise.sources.tables import SCHEMAS, table_path


def rating_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder new files land in, or one file.

    A single file is read as its folder filtered to that file name, since the
    file source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def follow(query_builder, checkpoint: str) -> None:
    """Take in everything that has arrived since the last run, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _locations(spark, name, data_dir, table, root):
    base = root or job_path(spark, name, table_path(data_dir, table))  # the same on every run, so a run reads new files only
    return f"{base}/output", f"{base}/checkpoint"


def stream_movie_rating_stats(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count and mean of valid ratings per movie, from ratings read as a stream.

    State per movie is (count, sum) in the checkpointed state store; each
    micro-batch writes the complete current table as a new version.
    """
    out, checkpoint = _locations(spark, "stream_movie_rating_stats", data_dir, "movie_ratings", root)
    stream = rating_stream(spark, table_path(data_dir, "movie_ratings"), "movie_ratings", max_files_per_trigger)
    stats = (
        stream.where(is_valid_rating(F.col("movie_id"), F.col("rating")))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_version(
            batch.select("movie_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating")),
            out,
            batch_id,
        )

    follow(stats.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    result = snapshots.read_latest(spark, out)
    if result is None:
        return spark.createDataFrame([], "movie_id bigint, n_ratings bigint, avg_rating double")
    return result


def stream_profile_upserts(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Newest grid rating per profile user and movie, upserted into a table as rows arrive.

    The table itself is the state: each micro-batch is merged into the buckets of
    its users, and the newest row of a pair stays the newest however often or
    late the others come.
    """
    out, checkpoint = _locations(spark, "stream_profile_upserts", data_dir, "profile_ratings", root)
    stream = rating_stream(spark, table_path(data_dir, "profile_ratings"), "profile_ratings", max_files_per_trigger)
    table = BucketTable(spark, out, "user_id", StructType([SCHEMAS["profile_ratings"][c] for c in RATING_COLUMNS]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.update(
            latest_per_pair(batch, "rating"), lambda old, new: latest_per_pair(old.unionByName(new), "rating"), batch_id
        )

    usable = stream.where(is_valid_rating(F.col("movie_id"), F.col("rating")))
    follow(usable.writeStream.foreachBatch(upsert), checkpoint)
    return table.read()


# Final table of the profile upsert stream, stated as SQL over the whole input.
PROFILE_UPSERTS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM profile_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)) t
WHERE rn = 1
"""
