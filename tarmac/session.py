"""Session settings the jobs are designed for.

The jobs never change a caller's session; these are the settings to start one with. On a
large cluster the important ones are adaptive execution (runtime re-planning, coalescing small
shuffle partitions, splitting skewed ones) and sizing of file splits and shuffle partitions so
a task's data fits in its executor's memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a cluster reading tens of terabytes per job.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.showConsoleProgress": "false",
}

# Settings for a single-machine session, as in tests.
LOCAL_CONF = {
    **CLUSTER_CONF,
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
}


def session(app: str = "tarmac", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A new session with ``conf`` applied (the cluster settings by default, the local ones for a local master).

    An already active session is returned as it is: its settings belong to its owner.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = conf if conf is not None else (LOCAL_CONF if master and master.startswith("local") else CLUSTER_CONF)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
