"""Session settings and the shared folder for checkpoints and job state.

State that must survive a lost executor (checkpoints, streaming progress,
snapshots) lives under the folder the cluster names in ``spark.checkpoint.dir``.
The library only invents one when the setting is absent and Spark runs in local
mode; on a cluster it refuses to fall back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the audit plans are tuned for: adaptive execution coalesces small
# shuffles, splits skewed join partitions and turns joins against small filtered
# sides into broadcasts at run time; runtime bloom filters shrink the scans of
# big lookup tables to the keys a finding set needs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "stocktally",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Folders invented for local sessions without spark.checkpoint.dir, one per Spark application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is created
    once per application (the setting itself cannot change at run time); on a
    cluster an unset folder is an error, since a machine-local folder would not
    survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="stocktally-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage: later stages, and any task retried after an executor
    is lost, read the written files instead of recomputing the plan. Unlike an
    RDD checkpoint of an unpersisted frame, the plan runs once, and the rows
    are stored columnar.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
