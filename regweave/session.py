"""Session helpers: building a session, the shared work folder, the time zone."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# State store that keeps streaming state in RocksDB on local disk, so state
# of long windows over many keys does not have to fit in executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app: str = "regweave", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution coalesces shuffle partitions and splits skewed join
    partitions at run time, so ``shuffle_partitions`` is an upper bound rather
    than a hand-tuned count.  With ``rocksdb_state`` streaming state lives in
    RocksDB with changelog checkpoints; the in-memory default is faster only
    while state is small.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if rocksdb_state:
        builder = (builder
                   .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
                   .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC, as every job's rules are stated in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")

# Stored numbers up to this size are copied to every executor.
BROADCAST_BYTES = 8_000_000


# Folders made for local sessions that had no checkpoint folder, by context.
_local_dirs: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  When that setting is absent and
    the session runs in local mode (tests, a laptop), a fresh folder is created
    and registered as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = _local_dirs.get(id(sc)) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="regweave-")
    sc.setCheckpointDir(folder)
    _local_dirs[id(sc)] = folder
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read again, so that a lost executor costs no more than reading it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sent_if_small(numbers: DataFrame) -> DataFrame:
    """A stored table of ids or hashes: copied to every executor if it is small, otherwise left to a shuffled join."""
    return F.broadcast(numbers) if numbers.count() * 8 * len(numbers.columns) <= BROADCAST_BYTES else numbers
