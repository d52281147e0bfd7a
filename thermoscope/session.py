"""Session settings the jobs rely on, read from (never forced onto) the caller's session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Epoch arithmetic and hour/date buckets are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def splits(spark: SparkSession, requested: int | None = None) -> int:
    """Number of range buckets used to split hot keys; defaults to the shuffle width."""
    if requested:
        return int(requested)
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and streaming state.

    Uses the cluster's ``spark.checkpoint.dir``; only when it is unset (tests,
    local runs) a fresh folder under the system temp directory is chosen and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    import tempfile

    folder = tempfile.mkdtemp(prefix="thermoscope-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
