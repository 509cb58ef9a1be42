"""Session settings and the shared storage folder used for stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "comeback",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at runtime, skew
    handling splits oversized shuffle partitions, and the session zone is UTC so
    that nothing zone-dependent leaks into the wall-clock order times (which are
    ``timestamp_ntz`` anyway).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep stored tables, models and stream progress.

    This is the folder the cluster names in ``spark.checkpoint.dir``. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    temporary folder is created and registered as the checkpoint folder. On a
    cluster an absent setting is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder shared by the cluster"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="comeback-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "checkpoints"))
    return _LOCAL_ROOTS[app]


# Folders made for local sessions that run without a shared checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def new_run_id() -> str:
    """A fresh run identifier: 32 lower-case hex digits."""
    return uuid.uuid4().hex
