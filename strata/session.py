"""Session helpers: a local builder for tests and a shared work folder for job output.

Jobs that write intermediate tables, checkpoints or staging copies put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder is shared
by every executor; a machine-local temporary folder is only created for a local master
that has no checkpoint folder configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session with the settings the library's tests and benchmark use."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    A local session without one gets a fresh temporary folder; any other master must
    name a shared folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder for one run of a job."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def new_run_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new namespace for one run of a job, with its folder under the shared work folder."""
    folder = new_run_dir(spark, label)
    name = f"{label}_{folder.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{folder}/tables'")
    return name, folder
