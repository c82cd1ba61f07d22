"""Readers for the service's plain-file exports: CSV tables and image folders.

CSV files are read with a declared schema (never inferred), a real CSV
parser (quoted fields with doubled quotes) and columns chosen by header
name, so extra trailing fields and reordered columns do not shift values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.sources.review_export import seconds_to_timestamp

RATINGS_CSV = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])
MOVIES_CSV = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
LINKS_CSV = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("imdbId", T.LongType()),
    T.StructField("tmdbId", T.LongType()),
])


def _read_csv(spark: SparkSession, path: str, wanted: T.StructType, encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """Read by header name: every header column as text, then the wanted ones typed.

    Reading all columns keeps a file with extra fields aligned; ``try_cast``
    turns an unparsable value into null instead of failing the job.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in wanted.fields])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, movie_id, rating) from a ratings CSV; later fields are ignored."""
    df = _read_csv(spark, path, RATINGS_CSV)
    return df.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating")


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """(movie_id, title, genres) with quoted titles kept whole."""
    df = _read_csv(spark, path, MOVIES_CSV)
    return df.select(F.col("movieId").alias("movie_id"), "title", "genres")


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """(movie_id, ext_id, meta_id): the id cross-reference, ids nullable."""
    df = _read_csv(spark, path, LINKS_CSV)
    return df.select(
        F.col("movieId").alias("movie_id"), F.col("imdbId").alias("ext_id"), F.col("tmdbId").alias("meta_id")
    )


def read_reviews_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The wide review export as a CSV file (Latin-1), columns taken by header name."""
    wanted = T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("extId", T.LongType()),
        T.StructField("metaId", T.LongType()),
    ])
    df = _read_csv(spark, path, wanted, encoding=encoding)
    return df.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        "rating",
        seconds_to_timestamp(F.col("timestamp")).alias("rated_at"),
        "title",
        "genres",
        F.col("extId").alias("ext_id"),
        F.col("metaId").alias("meta_id"),
    )


def ratings_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A ratings table from literal (user_id, movie_id, rating) rows, e.g. a typed-in profile."""
    return spark.createDataFrame(list(rows), "user_id bigint, movie_id bigint, rating double")


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Decode an image folder with Spark's image source, keyed by file name.

    Returns (ext_key, path, height, width, n_channels, bgr). The source yields
    channels in B, G, R order and height -1 for files it cannot decode; those
    come back with null sizes so callers can treat them as missing.
    """
    img = spark.read.format("image").option("dropInvalid", False).load(path)
    ok = F.col("image.height") >= 0
    return img.select(
        F.regexp_replace(F.regexp_extract("image.origin", r"([^/]*)$", 1), r"\.[A-Za-z]+$", "").alias("ext_key"),
        F.col("image.origin").alias("path"),
        F.when(ok, F.col("image.height")).alias("height"),
        F.when(ok, F.col("image.width")).alias("width"),
        F.when(ok, F.col("image.nChannels")).alias("n_channels"),
        F.when(ok, F.col("image.data")).alias("bgr"),
    )
