"""Spark session settings the pipeline relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job assumes. Timestamps are wall-clock (no zone) and load
# times are UTC, so the session zone is pinned. A JSON payload may repeat a key
# (the last one wins), which the variant parser must accept when it checks a line.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Adaptive execution re-plans joins and shuffles from runtime sizes and splits
# skewed join partitions; these are Spark's defaults, restated for new sessions.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "earshot",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline settings applied.

    The master and the number of shuffle partitions stay what the cluster or
    the submitting command sets, unless given here.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**ADAPTIVE_CONF, **PIPELINE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_pipeline_conf(spark)
    return spark


def apply_pipeline_conf(spark: SparkSession) -> None:
    """Apply the SQL settings to an existing session (they are runtime settings)."""
    for key, value in PIPELINE_CONF.items():
        spark.conf.set(key, value)


def side_by_side(work: Iterable[Callable[[], object]]) -> list:
    """Run steps at the same time, so that one's last tasks leave no core idle; returns their results in order."""
    with ThreadPoolExecutor() as pool:
        return [done.result() for done in [pool.submit(step) for step in work]]


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only when neither is set and the master is local, as in tests, a fresh local
    folder is created and registered as the checkpoint directory.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="earshot-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
