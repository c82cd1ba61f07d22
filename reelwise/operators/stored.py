"""Durable intermediate tables in the shared folder, reused after a restart.

A stored table is keyed by the job's inputs and parameters. The first run
writes it to a fresh attempt folder; any later run (or a restarted one) reads
the committed attempt instead of recomputing. Reading back from storage also
cuts the lineage, so a lost executor only recomputes from the stored files.
"""

from __future__ import annotations

import gc
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwise.session import job_path


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short hash identifying the current contents of ``paths``.

    Covers path, size and modification time of every file below, so a file that
    is replaced counts as a change wherever it lies. Names and times only are
    read, one after the other.
    """
    h = hashlib.sha1()
    for path in paths:
        fs, p, _ = _jfs(spark, path)
        h.update(path.encode())
        if not fs.exists(p):
            continue
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
        h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    fs, p, jvm = _jfs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        if st.isDirectory() and st.getPath().getName().startswith("attempt="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append((st.getModificationTime(), st.getPath().toString()))
    return sorted(done)[0][1] if done else None


def stored_table(spark: SparkSession, key: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """Read the committed table for ``key``, or build, write and read it.

    Spark keeps the shuffle files and cached blocks of a finished build until the
    JVM notices that nothing refers to them. It is asked to look at once, so that a
    job that builds several tables, such as a rank sweep, needs disk for one only.
    """
    root = job_path(spark, "stored", *key)
    found = committed_attempt(spark, root)
    if found is None:
        found = f"{root}/attempt={uuid.uuid4().hex[:12]}"
        build().write.parquet(found)
        gc.collect()
        spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(found)
