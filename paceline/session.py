"""Session-level helpers: where scratch tables go, and the run timestamp."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged batches and working copies are written there, so they survive the
    loss of any executor. Only a local-mode session without the setting gets a
    fresh folder of its own (a single machine has nothing to share with); on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paceline-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/paceline/{name}-{uuid.uuid4().hex[:12]}"


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """One ingestion time for a whole run, UTC and truncated to microseconds.

    Taking it once on the driver and passing it as a literal means every table
    a run writes carries the same value, however often the plan is evaluated.
    """
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc)
