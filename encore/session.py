"""Session settings and the shared working folder.

Jobs write intermediate tables (dictionaries, staged rankings), model versions,
streaming checkpoints and event logs.  On a cluster these must live in shared
storage, so the root is taken from the session's ``spark.checkpoint.dir``
setting (or the SparkContext checkpoint directory).  Only a local-mode session
without that setting gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; tests use the same ones on local[*].
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "encore", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write.

    Uses ``spark.checkpoint.dir`` when set, else the SparkContext checkpoint
    directory.  A local-mode session with neither gets a new local folder, which
    also becomes its checkpoint directory.  A cluster session with neither is an
    error, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; the jobs keep tables, "
            "models and stream checkpoints there")
    local = tempfile.mkdtemp(prefix="encore-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root, unique to this run of ``name``."""
    return f"{shared_root(spark)}/encore/runs/{name}-{uuid.uuid4().hex[:12]}"


def store_folder(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared root, for stores that outlive one run."""
    return f"{shared_root(spark)}/encore/{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
