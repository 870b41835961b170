"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this package assumes: adaptive execution for runtime
# re-planning (broadcast of small sides it has measured, split of skewed join
# partitions), no web UI, and whole-stage code no larger than the JVM's JIT
# limit (8000 bytes): a parser with many regex fields otherwise generates one
# method the JIT refuses to compile, and runs interpreted several times slower.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    # Model searches run thousands of small solver jobs; keep the driver's
    # history of finished jobs, stages, tasks and queries short.
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.ui.retainedTasks": "20000",
    "spark.sql.ui.retainedExecutions": "100",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logwarden", extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.
    ``driver_memory`` applies only when this call starts the JVM (local
    mode keeps all data in the driver)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.sql.session.timeZone"] = "UTC"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Streaming checkpoints, saved models and written tables go below it so that
    every executor and a restarted driver can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared root for one run of a job."""
    return f"{shared_root(spark)}/logwarden/{name}-{uuid.uuid4().hex[:12]}"
