"""Session construction and the shared work folder.

Jobs that store tables, checkpoints or landed files keep them under the
folder that the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by all executors, so state written there survives the loss of any
executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution for run-time
# re-planning (partition coalescing and skew splitting) and UTC so that
# timestamp arithmetic does not depend on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Bytes of rows that Spark hands to Python at once where they are large.
BATCH_BYTES = 1 << 21


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def hand_over_small_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in batches of ``BATCH_BYTES`` at most, from now on in this session.

    By default a batch of long texts may take 64 MB, several times over in each task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job must never fall back to a
    machine-local folder, which would not survive an executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}/run-{uuid.uuid4().hex[:12]}"
