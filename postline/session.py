"""Session settings and the shared scratch location.

Jobs that write intermediate tables, stream checkpoints or sink folders take
their paths as arguments.  Callers that need a default location use
:func:`checkpoint_root`, which reads the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) from the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution for skewed
# and mis-sized shuffles, stream state kept in RocksDB (off the JVM heap,
# checkpointed as changelogs) so large keyed state does not pressure
# executor memory, JSON objects that name a field twice (the last one counts),
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "postline", **conf: str
) -> SparkSession:
    """Create or reuse a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None if unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return str(found.get()).rstrip("/")
    return None


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job's intermediate files and checkpoints.

    It lies under the shared checkpoint folder the session names.  When the
    session names none and runs in local mode (as in tests), a temporary
    folder becomes the session's checkpoint folder; on a cluster an unset
    folder is an error, since executors cannot share a local disk.
    """
    import tempfile
    import uuid

    root = checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="postline-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark) or root
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
