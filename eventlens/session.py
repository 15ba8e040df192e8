"""Session settings the library relies on, and the shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results:
# - payload JSON with a repeated key keeps the last value instead of failing to parse;
# - timestamps are written as microsecond INT64 so they round-trip exactly and push down.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that help at scale but never change results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs; leave everything else to the caller."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only in local mode,
    where the driver is the only machine, is a fresh local folder taken when it is unset.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
            )
        root = _LOCAL_ROOTS.setdefault(
            context.applicationId, tempfile.mkdtemp(prefix="eventlens-")
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run's outputs."""
    return f"{checkpoint_root(spark)}/eventlens/{name}-{uuid.uuid4().hex[:12]}"
