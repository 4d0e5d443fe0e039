"""Spark session settings and the shared checkpoint folder.

The report joins one large fact table to many small code tables and to two
dimensions that grow with the data (products and service paths).  The
settings below keep Adaptive Query Execution on so that Spark can coalesce
small shuffle partitions, split skewed join partitions (one service may hold
a large share of all provision rows) and switch joins to broadcast when a
side turns out to be small at run time.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Streamed lines are deduplicated across all batches, so their state grows with the
# table; RocksDB keeps it on local disk, with one bounded cache for each executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Rows that are partitioned by some of the columns of a join are where they belong: Spark
# then joins them there, and does not shuffle both sides by all of the columns.
JOINS_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Shuffles start wide and AQE merges partitions towards this size; it cannot split
    # them, so the starting count must suit the largest input (see build_session).
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    **STATE_ON_DISK,
    **JOINS_IN_PLACE,
}

# Starting shuffle width on a cluster: at ~256 MB per partition this covers about
# 1 TB per shuffle; larger runs pass ``shuffle_partitions``.
CLUSTER_SHUFFLE_PARTITIONS = 4096


def build_session(master: str | None = None, app_name: str = "planlines",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the report relies on.

    On a cluster, shuffles start at ``shuffle_partitions`` (default
    :data:`CLUSTER_SHUFFLE_PARTITIONS`) and AQE coalesces them down to the
    advisory size, so small runs end with few tasks and large ones never put
    more than a partition's worth of rows in one task.  Local sessions keep
    Spark's own default unless a width is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if shuffle_partitions:
        spark.conf.set(initial, str(shuffle_partitions))
    elif not spark.sparkContext.master.startswith("local") and not spark.conf.get(initial, None):
        spark.conf.set(initial, str(CLUSTER_SHUFFLE_PARTITIONS))
    return spark


@contextmanager
def conf_set(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Run a block under other session settings, and put the earlier ones back after it."""
    earlier = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used to cut lineage and hold scratch tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Only a local session without the setting gets a fresh folder of its own,
    because a machine-local folder is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="planlines-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


# Largest dimension (products, service paths) hinted for broadcast, in bytes.  Every
# executor and the driver hold a copy, so the bound is kept well below executor memory;
# larger dimensions shuffle-join, and AQE may still split skewed keys.
MAX_BROADCAST_BYTES_CONF = "spark.planlines.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)))


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread_input(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when its scan has fewer splits than the cluster has cores.

    A large table arrives in many files and splits, so this adds nothing
    there; a table that comes as one or two large row groups would otherwise
    keep the heaviest stage on one or two cores.  ``key`` should be unique
    (a record id), which makes the split even and deterministic on retry.
    """
    try:
        cores = default_parallelism(df.sparkSession)
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, F.col(key))


# Rows that one task decodes, makes distinct and groups: wide rows of this number fit in
# a small share of an executor's memory, whatever the size of the table.
ROWS_PER_TASK = 250_000


def task_count(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need: one for each core at least."""
    return max(default_parallelism(df.sparkSession), -(-df.count() // ROWS_PER_TASK))


def place_rows(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` into one task each, with as many tasks as the rows need.

    Every later DISTINCT, grouping or join on these and further columns then
    works where the rows are.
    """
    return df.repartition(tasks or task_count(df), *keys)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for several uses: computed once, with its rows left where they are.

    It is computed at once, so that later plans know how it is partitioned and
    join it in place.  Results must be written before the rows are given up.
    """
    with conf_set(df.sparkSession, JOINS_IN_PLACE):
        kept = df.persist(StorageLevel.DISK_ONLY)
        try:
            kept.count()
            yield kept
        finally:
            kept.unpersist()
