"""Session helpers: a sensible local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cityline",
                  driver_memory: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Times are wall-clock values without a zone, so the session zone is pinned to UTC; adaptive
    execution re-plans shuffles at run time (partition coalescing and skew-join splitting).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: the driver is the executor).
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as given. A local
    folder is only made when the setting is absent and the session runs on one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cityline-ckpt-"))
    return sc.getCheckpointDir()


def import_package_on_workers(spark: SparkSession) -> None:
    """Let Python workers find this package where the session's process has it."""
    places = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in places:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*filter(None, places), PACKAGE_ROOT])


def work_root(spark: SparkSession) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    base = spark.conf.get("cityline.work.root", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"cityline-run-{uuid.uuid4().hex[:12]}")
