"""Versioned table folders: a write never replaces the folder it reads.

An upsert reads the current version of a table and writes the merged rows
as the next version (``<root>/v=<n>``); readers take the newest version whose
write committed (has ``_SUCCESS``). Re-running a write for the same version
number replaces only that version, so a restarted job is idempotent.
Old versions stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    v = latest_version(spark, root)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/v={v}")


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = f"{root}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return path
