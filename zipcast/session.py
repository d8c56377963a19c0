"""Session settings and the shared work folder used for stored tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings a job relies on; applied only to sessions this module builds.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "zipcast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables, models and stream progress written by jobs.

    It is the shared folder the cluster names in ``spark.checkpoint.dir``.
    Only a local session without one (a laptop, a test) gets a fresh local
    folder, registered as the session's checkpoint folder so later calls
    agree; a cluster session without one is an error, since a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="zipcast-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fingerprint(*parts: object) -> str:
    """Short stable hash of job inputs, used to name stored results."""
    text = "|".join(repr(p) for p in parts)
    return hashlib.sha1(text.encode()).hexdigest()[:16]
