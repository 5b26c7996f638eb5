"""Spark session settings and the shared working folder.

Jobs that write files (submissions, fitted models, quarantined rows, photo
tables) write below one shared folder.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``; it must be visible to every executor.  Only
a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in this package: adaptive query execution
# re-plans joins and coalesces shuffle partitions at run time, and splits
# skewed join partitions (one brand or model may hold a third of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Photos travel in Arrow batches; keep batches small so a batch of
    # 320x240 RGB images stays far below executor memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pricewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new private folder is made and registered as
    the checkpoint folder; a cluster session without the setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="pricewise-")
    sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/pricewise/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cached or locally checkpointed frame.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def is_local_fs(uri: str) -> bool:
    return uri.startswith("/") or uri.startswith("file:") or "://" not in uri


__all__ = ["DEFAULT_CONF", "build_session", "shared_dir", "run_dir", "cut_lineage",
           "local_path", "is_local_fs"]
