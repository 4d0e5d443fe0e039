"""Reading source tables and writing report tables.

A *namespace* is either a root folder holding one Parquet table per name
(``<root>/<table>.parquet``) or the name of a catalog database.

Report tables are replaced without deleting anything: every write goes to a
new version folder ``<target>/<table>/v<version>`` and becomes visible only
when a row naming it is appended to the commit log ``<target>/_commits``.
Readers take the newest committed version, so a run that stops midway leaves
nothing visible and a rerun simply commits a newer version.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from planlines.session import scratch_path
from planlines.sources.schemas import SOURCE_SCHEMAS

COMMIT_LOG = "_commits"
COMMIT_SCHEMA = StructType([
    StructField("table", StringType(), False),
    StructField("version", LongType(), False),
    StructField("committed_at", TimestampNTZType(), False),
    StructField("mode", StringType(), False),
])
REPLACE = "replace"
APPEND = "append"


def is_path_namespace(namespace: str) -> bool:
    return "/" in namespace or ":" in namespace or namespace.startswith(".")


def table_path(namespace: str, table: str) -> str:
    return f"{namespace.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SOURCE_SCHEMAS[table]
    if is_path_namespace(namespace):
        return spark.read.schema(schema).parquet(table_path(namespace, table))
    df = spark.table(f"{namespace}.{table}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The source tables of one namespace, read lazily with fixed schemas."""

    provision_history: DataFrame
    service: DataFrame
    service_history: DataFrame
    product: DataFrame
    product_history: DataFrame
    product_type: DataFrame
    code_lookup: DataFrame
    text_lookup: DataFrame

    def with_facts(self, provision_history: DataFrame) -> "Sources":
        """The same dimensions with another fact table, e.g. a stream."""
        return Sources(provision_history, self.service, self.service_history, self.product,
                       self.product_history, self.product_type, self.code_lookup,
                       self.text_lookup)


REPORT_SOURCES = ["provision_history", "service", "service_history", "product",
                  "product_history", "product_type", "code_lookup", "text_lookup"]


def load_sources(spark: SparkSession, namespace: str) -> Sources:
    return Sources(*[read_source(spark, namespace, name) for name in REPORT_SOURCES])


def cut_lineage(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Lineage ends at the written files, so a lost executor recomputes nothing
    upstream, and later reads still get column pruning and statistics.
    ``metrics`` are aggregate expressions observed while the rows are written,
    so they cost no extra pass; their values come back as a dict.
    """
    path = scratch_path(df.sparkSession, "cut")
    observed = Observation()
    source = df.observe(observed, *metrics) if metrics else df
    source.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), (observed.get if metrics else {})


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result to a new table and return it read back; refuses to overwrite."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_version() -> int:
    return time.time_ns() // 1000


def _commit(spark: SparkSession, target: str, table: str, version: int, mode: str) -> None:
    commit_tables(spark, target, {table: (version, mode)})


def commit_tables(spark: SparkSession, target: str, written: dict[str, tuple[int, str]]) -> None:
    """Make several written versions visible at once: their rows share one log file."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(table, version, now, mode) for table, (version, mode) in written.items()]
    commits = spark.createDataFrame(rows, COMMIT_SCHEMA)
    if len(rows) > 1:
        commits = commits.coalesce(1)
    commits.write.mode("append").parquet(f"{target.rstrip('/')}/{COMMIT_LOG}")


class PendingTables:
    """New versions of several tables that become visible together, or not at all."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        self.written: dict[str, tuple[int, str]] = {}
        self.rows: dict[str, int] = {}

    def write(self, df: DataFrame, table: str, mode: str = REPLACE) -> DataFrame:
        """Write a version without showing it; returns the rows just written, which it also counts."""
        version, counted = new_version(), Observation()
        path = _version_path(self.target, table, version)
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.written[table] = (version, mode)
        self.rows[table] = counted.get["rows"]
        return self.spark.read.parquet(path)

    def commit(self) -> None:
        commit_tables(self.spark, self.target, self.written)


def _version_path(target: str, table: str, version: int) -> str:
    return f"{target.rstrip('/')}/{table}/v{version}"


def replace_table(df: DataFrame, target: str, table: str, version: int | None = None) -> DataFrame:
    """Full refresh of ``table`` under ``target``: write a new version, then commit it."""
    spark = df.sparkSession
    version = version or new_version()
    path = _version_path(target, table, version)
    df.write.mode("errorifexists").parquet(path)
    _commit(spark, target, table, version, REPLACE)
    # The table is now exactly this version: no delta has been committed on top of it.
    return spark.read.parquet(path)


def append_table(df: DataFrame, target: str, table: str, version: int | None = None) -> DataFrame:
    """Add rows to ``table`` as a new committed delta on top of its current version."""
    spark = df.sparkSession
    version = version or new_version()
    df.write.mode("errorifexists").parquet(_version_path(target, table, version))
    _commit(spark, target, table, version, APPEND)
    return read_table(spark, target, table)


def committed_versions(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{target.rstrip('/')}/{COMMIT_LOG}")
    except AnalysisException:
        return None


def visible_versions(spark: SparkSession, target: str, table: str) -> list[int]:
    """The newest replacing version of ``table`` and every delta committed after it.

    The commit log holds one small row per write, so reading it on the driver
    is bounded by the number of writes, not by the data.
    """
    commits = committed_versions(spark, target)
    if commits is None:
        return []
    rows = (commits.where(F.col("table") == table).select("version", "mode")
            .orderBy("version").collect())
    base = [r["version"] for r in rows if r["mode"] == REPLACE]
    if not base:
        return []
    start = base[-1]
    return [r["version"] for r in rows if r["version"] >= start]


def latest_version(spark: SparkSession, target: str, table: str) -> int | None:
    versions = visible_versions(spark, target, table)
    return versions[-1] if versions else None


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read the current content of a report table: its base version plus later deltas."""
    versions = visible_versions(spark, target, table)
    if not versions:
        raise LookupError(f"table {table!r} has no committed version under {target}")
    return spark.read.parquet(*[_version_path(target, table, v) for v in versions])


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    if is_path_namespace(namespace):
        return latest_version(spark, namespace, table) is not None or plain_table(
            spark, namespace, table) is not None
    return spark.catalog.tableExists(f"{namespace}.{table}")


def plain_table(spark: SparkSession, namespace: str, table: str) -> DataFrame | None:
    """A table stored as ``<namespace>/<table>.parquet`` without a commit log, if it exists."""
    try:
        return spark.read.parquet(table_path(namespace, table))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_namespace_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    if is_path_namespace(namespace):
        if latest_version(spark, namespace, table) is None:
            found = plain_table(spark, namespace, table)
            if found is not None:
                return found
        return read_table(spark, namespace, table)
    return spark.table(f"{namespace}.{table}")


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty typed table if none exists at ``path``; keep existing rows."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: list[str], partitions: int | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Store a table range-partitioned and sorted by ``keys``.

    Each output file then covers a narrow key range, so Parquet min/max
    statistics let later reads skip files and merge joins read sorted runs.
    Rows that already come range-partitioned by ``keys`` are not moved again.
    """
    ordered = (df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys) if partitions
               else df.orderBy(*keys))
    ordered.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def project_report(df: DataFrame, columns: list[str], names: dict[str, str] | None = None) -> DataFrame:
    """Pick and order report columns, renaming them for display when ``names`` is given."""
    names = names or {}
    return df.select([F.col(c).alias(names.get(c, c)) for c in columns])
