"""Session helpers: a tuned SparkSession, and shared folders for durable state.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep state between runs
(stream checkpoints, incremental manifests, written tables) need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; we read
it from the session and only fall back to a folder under the SQL warehouse when
it is unset, which is the case in local tests.
"""

from __future__ import annotations

import re
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings that suit the jobs in this package at any scale: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed join
# partitions; the session clock is pinned to UTC for display only (every job
# here computes calendar fields without a time zone).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "encore",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state of this session.

    ``spark.checkpoint.dir`` when the cluster sets it, else a ``_encore`` folder
    under ``spark.sql.warehouse.dir`` in local mode; on a cluster that may be a folder of one
    machine, so the setting is required there.  The SparkContext checkpoint folder is set
    to it if it has none yet.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = current
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_encore"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable on this session."""
    shared_dir(spark)


def ship_with_udfs(module_name: str) -> None:
    """Send a module's code along with the Python UDFs defined in it.

    Python workers on executors need not have this package installed: the
    module is pickled by value, so its helper functions travel with each UDF.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
