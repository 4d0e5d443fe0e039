"""The service tree: current names, leaf-to-root paths and tree diagnostics.

A service's current version is its active history rows with the latest
effective date among active rows; ties with different names all survive and
multiply every path below them.  Paths are built from the roots down (see
:mod:`planlines.operators.hierarchy`), so services under a non-current parent,
a missing parent or inside a cycle get no path.

Each ``*_SQL`` constant states the same result in plain SQL over the source
tables; the test-suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.functions.text import PATH_SEPARATOR
from planlines.operators.hierarchy import filter_roots, hierarchy_paths
from planlines.operators.versions import latest_active_version, max_active_date
from planlines.sources.tables import read_source

ACTIVE_SQL = "upper(rtrim({c}, ' ')) = 'A'"


def _active(c: str) -> str:
    return ACTIVE_SQL.format(c=c)


def max_active_service_date(service_history: DataFrame) -> DataFrame:
    return max_active_date(service_history, "service_id")


def latest_active_service_version(service_history: DataFrame) -> DataFrame:
    return (latest_active_version(service_history, "service_id")
            .select("service_id", "name", "effective_from").distinct())


def current_services(service: DataFrame, service_history: DataFrame) -> DataFrame:
    """Latest active names joined to the service master (services missing there drop)."""
    latest = latest_active_service_version(service_history).select("service_id", "name")
    return (latest.join(service.select("service_id", "parent_id", "structure_code"), "service_id")
            .select("service_id", "parent_id", "structure_code", "name").distinct())


def root_services(service: DataFrame, service_history: DataFrame) -> DataFrame:
    return (filter_roots(current_services(service, service_history))
            .select("service_id", "structure_code", "name").distinct())


def service_paths_with_depth(service: DataFrame, service_history: DataFrame,
                             max_depth: int = 100) -> DataFrame:
    """``(service_id, name_path, id_path, depth)``, one row per distinct path."""
    nodes = current_services(service, service_history)
    return hierarchy_paths(nodes, "service_id", "parent_id", "name", PATH_SEPARATOR,
                           max_depth).distinct()


def service_paths(service: DataFrame, service_history: DataFrame,
                  max_depth: int = 100) -> DataFrame:
    return service_paths_with_depth(service, service_history, max_depth).select(
        "service_id", "name_path", "id_path")


def service_depths(paths_with_depth: DataFrame) -> DataFrame:
    """Depth of every reachable service: the number of separators in its id path."""
    return paths_with_depth.select("service_id", "depth").distinct()


def tied_service_names(service_history: DataFrame) -> DataFrame:
    latest = latest_active_service_version(service_history)
    return (latest.groupBy("service_id")
            .agg(F.first("effective_from").alias("effective_from"),
                 (F.count_distinct("name")
                  + F.max(F.col("name").isNull().cast("bigint"))).alias("names"))
            .where(F.col("names") >= 2))


def unreachable_services(service: DataFrame, service_history: DataFrame,
                         paths: DataFrame) -> DataFrame:
    """Current services with no path, and why: a dangling parent chain or a cycle.

    A parent of an unreachable service is either not current or unreachable
    itself, so its chain of current parents either leaves the current services
    (``dangling``) or loops (``cycle``).  Each service whose parent is not
    current is made the root of a second walk over the unreachable services;
    whatever that walk reaches dangles, the rest lies on or below a cycle.
    The walk uses the same doubling steps as the paths, with no depth limit.
    """
    current = current_services(service, service_history).select("service_id", "parent_id")
    unreached = current.join(paths.select("service_id"), "service_id", "left_anti").distinct()
    current_ids = current.select(F.col("service_id").alias("_cid")).distinct()
    rooted = unreached.join(current_ids, F.col("parent_id") == F.col("_cid"), "left").select(
        "service_id", F.when(F.col("_cid").isNotNull(), F.col("parent_id")).alias("parent_id"),
        F.lit("").alias("name"))
    dangling = (hierarchy_paths(rooted, "service_id", "parent_id", "name", max_depth=None)
                .select("service_id").distinct().withColumn("cause", F.lit("dangling")))
    return (unreached.select("service_id").distinct()
            .join(dangling, "service_id", "left")
            .select("service_id", F.coalesce("cause", F.lit("cycle")).alias("cause")))


# --- query entry points over a folder of source tables -----------------------

def _read(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, sf_dir, n) for n in names]


def max_active_service_date_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    (history,) = _read(spark, sf_dir, "service_history")
    return max_active_service_date(history)


def latest_active_service_version_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    (history,) = _read(spark, sf_dir, "service_history")
    return latest_active_service_version(history)


def current_services_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_services(*_read(spark, sf_dir, "service", "service_history"))


def root_services_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return root_services(*_read(spark, sf_dir, "service", "service_history"))


def service_paths_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return service_paths(*_read(spark, sf_dir, "service", "service_history"))


def service_depths_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return service_depths(service_paths_with_depth(
        *_read(spark, sf_dir, "service", "service_history")))


def tied_service_names_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    (history,) = _read(spark, sf_dir, "service_history")
    return tied_service_names(history)


def unreachable_services_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    service, history = _read(spark, sf_dir, "service", "service_history")
    return unreachable_services(service, history, service_paths(service, history))


# --- the same results in SQL ------------------------------------------------

MAX_ACTIVE_SERVICE_DATE_SQL = f"""
SELECT service_id, max(effective_from) AS effective_from
FROM service_history
WHERE {_active('status')} AND effective_from IS NOT NULL
GROUP BY service_id
"""

LATEST_ACTIVE_SERVICE_VERSION_SQL = f"""
SELECT DISTINCT h.service_id, h.name, h.effective_from
FROM service_history h
JOIN ({MAX_ACTIVE_SERVICE_DATE_SQL}) m
  ON h.service_id = m.service_id AND h.effective_from = m.effective_from
WHERE {_active('h.status')}
"""

CURRENT_SERVICES_SQL = f"""
SELECT DISTINCT v.service_id, s.parent_id, s.structure_code, v.name
FROM ({LATEST_ACTIVE_SERVICE_VERSION_SQL}) v
JOIN service s ON s.service_id = v.service_id
"""

ROOT_SERVICES_SQL = f"""
SELECT DISTINCT service_id, structure_code, name
FROM ({CURRENT_SERVICES_SQL}) c
WHERE parent_id IS NULL
"""

SERVICE_PATHS_WITH_DEPTH_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_SERVICES_SQL}),
walk(service_id, name_path, id_path, depth) AS (
  SELECT service_id, name, CAST(service_id AS VARCHAR), 0 FROM cur WHERE parent_id IS NULL
  UNION ALL
  SELECT c.service_id, c.name || ' -> ' || w.name_path,
         CAST(c.service_id AS VARCHAR) || ' -> ' || w.id_path, w.depth + 1
  FROM cur c JOIN walk w ON c.parent_id = w.service_id
)
SELECT DISTINCT service_id, name_path, id_path, depth FROM walk
"""

SERVICE_PATHS_SQL = f"""
SELECT DISTINCT service_id, name_path, id_path FROM ({SERVICE_PATHS_WITH_DEPTH_SQL}) p
"""

SERVICE_DEPTHS_SQL = f"""
SELECT DISTINCT service_id,
       CAST((length(id_path) - length(replace(id_path, ' -> ', ''))) // 4 AS BIGINT) AS depth
FROM ({SERVICE_PATHS_SQL}) p
"""

TIED_SERVICE_NAMES_SQL = f"""
SELECT service_id, min(effective_from) AS effective_from,
       CAST(count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS names
FROM ({LATEST_ACTIVE_SERVICE_VERSION_SQL}) v
GROUP BY service_id
HAVING count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) >= 2
"""

UNREACHABLE_SERVICES_SQL = f"""
WITH RECURSIVE cur AS (SELECT DISTINCT service_id, parent_id FROM ({CURRENT_SERVICES_SQL}) c),
unreached AS (
  SELECT * FROM cur WHERE service_id NOT IN (SELECT service_id FROM ({SERVICE_PATHS_SQL}) p)
),
chain(start_id, at_id, steps) AS (
  SELECT service_id, parent_id, 1 FROM unreached
  UNION ALL
  SELECT ch.start_id, u.parent_id, ch.steps + 1
  FROM chain ch JOIN unreached u ON u.service_id = ch.at_id
  WHERE ch.steps <= (SELECT count(*) FROM unreached)
)
SELECT DISTINCT u.service_id,
  CASE WHEN EXISTS (SELECT 1 FROM chain ch WHERE ch.start_id = u.service_id
                    AND ch.at_id NOT IN (SELECT service_id FROM cur))
       THEN 'dangling' ELSE 'cycle' END AS cause
FROM unreached u
"""
