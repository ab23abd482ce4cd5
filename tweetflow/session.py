"""Session settings and the shared working folder.

Jobs that write (exports, reports, checkpoints, stream state) put their files under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder is on
shared storage, so a lost executor never takes written data with it.  Only when the
setting is missing in local mode (a laptop, a test) does :func:`work_dir` create a local folder and
register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins and coalesces small shuffle
# partitions at run time; skew-join splitting guards the hot retweeted accounts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Running aggregates (bigram counts, per-author counts) keep large state; RocksDB
    # keeps it off the JVM heap, and changelog checkpoints upload only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

def build_session(master: str | None = None, app_name: str = "tweetflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is only set when given; on a cluster the launcher supplies it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    Where the session names none, local mode gets a new local folder; a cluster is an error,
    since its executors would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tweetflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared folder, unique per call."""
    return os.path.join(checkpoint_dir(spark), "tweetflow", f"{purpose}-{uuid.uuid4().hex[:12]}")
