"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "riskbook",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Session tuned for the library's jobs.

    Adaptive execution stays on so that joins are re-planned from runtime
    sizes (broadcast when a side proves small, split skewed partitions of
    hot trade or product ids). The UI stays off.
    """
    return (SparkSession.builder.master(master).appName(app_name)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, job outputs and stream state.

    It is the session's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh folder is created and registered;
    on a cluster an unset setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        sc = spark.sparkContext
        existing = sc._jsc.sc().getCheckpointDir()
        if existing.isDefined():
            return str(existing.get())
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; configure a shared folder "
                "for checkpoints and job outputs")
        root = tempfile.mkdtemp(prefix="riskbook-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the scratch root."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(scratch_root(spark) + "/rdd")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/riskbook/{label}/{uuid.uuid4().hex}"
