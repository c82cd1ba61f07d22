"""Session helpers: where jobs keep their durable intermediate tables."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return d.rstrip("/") if d else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs keep durable tables in.

    This is ``spark.checkpoint.dir`` when set. Where it is unset, a folder
    below ``spark.sql.warehouse.dir`` is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too. On a cluster
    both must name shared storage (HDFS, S3, a shared mount).
    """
    d = _configured_dir(spark)
    if d:
        return d
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return ensure_checkpoint_dir(spark, f"{warehouse}/_reelwise_shared")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    d = _configured_dir(spark)
    if not d:
        spark.sparkContext.setCheckpointDir(fallback)
        d = fallback.rstrip("/")
    return d


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint`` into the shared folder (set up first if needed)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path for a job's tables below the shared folder.

    Parts that aren't plain names, such as paths, get a hash behind their
    readable form, so that two of them never share a folder.
    """
    clean = []
    for part in parts:
        name = re.sub(r"[^A-Za-z0-9._=-]+", "_", part)
        clean.append(name if name == part else f"{name[-80:]}-{hashlib.sha1(part.encode()).hexdigest()[:12]}")
    return "/".join([shared_dir(spark), "reelwise", *clean])


def new_run_id() -> str:
    """A fresh, sortable id for one run's output folder."""
    import datetime
    import uuid

    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def output_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder for one run of ``job``; every run gets its own unless ``run_id`` is given."""
    return job_path(spark, job, f"run={run_id or new_run_id()}")
