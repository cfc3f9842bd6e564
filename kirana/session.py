"""Session construction and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage (HDFS, S3, ...) on a real cluster,
because any executor may read what another wrote.  Only a local session without that setting gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "kirana", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way these jobs expect: UTC clock, AQE with skew handling, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Size coalesced shuffle partitions by bytes, not by core count: fewer, fuller tasks.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only for local sessions lacking one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs that write")
    scratch = tempfile.mkdtemp(prefix="kirana-checkpoints-")
    sc.setCheckpointDir(scratch)
    spark.conf.set(CHECKPOINT_KEY, scratch)
    return scratch.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, uniquely named folder for one run of ``job``; nothing is ever written there twice.

    Each run writes into its own folder, so older output is superseded by the newer run folder
    rather than deleted.
    """
    root = (base or f"{checkpoint_root(spark)}/kirana-runs").rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
