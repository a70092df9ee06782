"""Session settings and the shared working folder.

The jobs in this package run on any SparkSession. ``recommended_conf`` lists
the settings they are tuned for (adaptive execution with skew-join splitting,
RocksDB state for streams); ``build_session`` applies them for scripts and
tests. Nothing here changes a session that the caller already configured.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones
    # (a hot franchise or customer key), and turn small joins into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot customer's join even where a grouping by customer follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state (dedup and stream-stream joins keep all history) lives
    # off-heap in RocksDB so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Target bytes per task: large enough to amortise task overhead, small enough
# to sort and aggregate in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes`` on ``cores`` cores:
    scans split at ``target_bytes``, and enough shuffle partitions that the
    largest shuffle (about the input size) gives tasks of that size, but at
    least three waves of tasks per core. Adaptive execution coalesces the
    partitions that turn out small and splits skewed ones."""
    shuffle = max(3 * cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes // 2),
    }


def build_session(
    master: str | None = None,
    app_name: str = "strata",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables, stream checkpoints and lineage cuts of the jobs live under it, so
    every executor can reach them and they survive the loss of any executor.
    Only a local-mode session without the setting gets a fresh folder of its
    own (every task runs on this machine then); a cluster must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not root and named:
        sc.setCheckpointDir(named)
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for tables "
                "and checkpoints (for example with SparkContext.setCheckpointDir)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
