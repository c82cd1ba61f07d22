"""Declared schemas of the service's tables and a typed Parquet reader.

Every table is read with its schema declared up front, so a drifting file
fails loudly instead of being silently re-typed, and Spark can prune columns
and push filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "movie_links": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("ext_id", T.LongType()),
        T.StructField("meta_id", T.LongType()),
    ]),
    "movie_ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", _TS),
    ]),
    "profile_ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", _TS),
    ]),
    "review_export": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]),
    "poster_lookups": T.StructType([
        T.StructField("ext_id", T.LongType()),
        T.StructField("requested_at", _TS),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "title_searches": T.StructType([
        T.StructField("query", T.StringType()),
        T.StructField("searched_at", _TS),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "genre_lists": T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    "poster_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", _TS),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "search_poster_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", _TS),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "poster_vectors": T.StructType([
        T.StructField("ext_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("extracted_at", _TS),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]),
    "model_factors": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("factors", T.ArrayType(T.FloatType())),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
