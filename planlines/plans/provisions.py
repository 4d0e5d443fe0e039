"""Queries over the provision fact on its own: versions, links, code use and data audits.

Each function takes DataFrames and returns a DataFrame; each ``*_query``
reads the source tables of a folder; each ``*_SQL`` constant states the same
result in SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlines.functions.status import is_active, is_active_trimmed
from planlines.operators.joins import OPEN_END_SENTINEL
from planlines.operators.lookups import (PROVISION_CODE_LOOKUPS, PROVISION_TEXT_LOOKUPS,
                                         RELATIONSHIP_LOOKUPS, Lookups, lookup_active,
                                         lookup_composite)
from planlines.operators.versions import latest_active_version
from planlines.plans.services import SERVICE_PATHS_SQL, service_paths
from planlines.sources.schemas import PROVISION_HISTORY
from planlines.sources.tables import read_source

# Default date for :func:`provisions_in_force` when none is given.
DEFAULT_IN_FORCE_DATE = "2024-01-01 00:00:00"

LINK_COLUMNS = [("applies_to", "applies_to_id"), ("depends_on", "depends_on_id"),
                ("inter_dependent", "inter_dependent_id"), ("limit_for", "limit_for_id")]

# Every code column of a provision row with the lookup domain it decodes through.
CODE_DOMAINS = [(s.code_column, s.domain)
                for s in PROVISION_CODE_LOOKUPS + RELATIONSHIP_LOOKUPS]


def active_provisions(facts: DataFrame) -> DataFrame:
    return facts.where(is_active("status")).select(
        "record_id", "product_id", "provision_id", "status", "effective_from", "effective_to")


def latest_active_provision_version(facts: DataFrame) -> DataFrame:
    return latest_active_version(facts, "provision_id").select(
        "record_id", "provision_id", "product_id", "effective_from", "effective_to")


def _is_open_end(end: Column) -> Column:
    return end.isNull() | (end == F.lit(OPEN_END_SENTINEL).cast("timestamp_ntz"))


def in_force(on: str) -> Column:
    """Whether a row has begun by ``on`` and its end is open or not before ``on``."""
    day, end = F.lit(on).cast("timestamp_ntz"), F.col("effective_to")
    return (F.col("effective_from") <= day) & (_is_open_end(end) | (end >= day))


def provisions_in_force(facts: DataFrame, on: str = DEFAULT_IN_FORCE_DATE) -> DataFrame:
    """Active versions that are in force at ``on``."""
    return (facts.where(is_active("status") & in_force(on))
            .select("record_id", "product_id", "provision_id", "service_id",
                    "effective_from", "effective_to"))


def overlapping_provision_versions(facts: DataFrame) -> DataFrame:
    """Pairs of active versions of one provision line whose periods share an instant.

    Output-sensitive: versions of a line are numbered by start; a version
    overlaps exactly the later-starting versions whose start is not after its
    own end, i.e. a contiguous run of numbers ``pos+1 .. last``.  ``last`` is
    a running count of starts up to the version's end, taken over a merged
    stream of starts and ends.  Each overlapping pair is then emitted once and
    resolved with an equi-join on ``(provision_id, pos)``; pairs that do not
    overlap are never formed.
    """
    end = F.col("effective_to")
    versions = facts.where(is_active("status")).select(
        "provision_id", "record_id", F.col("effective_from").alias("start"),
        F.when(_is_open_end(end) | (end < F.col("effective_from")), None)
        .otherwise(end).alias("end"))
    by_start = Window.partitionBy("provision_id").orderBy("start", "record_id")
    numbered = versions.withColumn("pos", F.row_number().over(by_start)) \
                       .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("provision_id")))
    events = numbered.select("provision_id", F.col("start").alias("t"), F.lit(0).alias("kind"),
                             F.lit(None).cast("bigint").alias("record_id")).unionByName(
        numbered.where(F.col("end").isNotNull()).select(
            "provision_id", F.col("end").alias("t"), F.lit(1).alias("kind"), "record_id"))
    running = Window.partitionBy("provision_id").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reach = (events.withColumn("starts", F.sum(1 - F.col("kind")).over(running))
             .where(F.col("kind") == 1).select("record_id", F.col("starts").alias("last")))
    spans = (numbered.join(reach, "record_id", "left")
             .withColumn("last", F.coalesce("last", "n"))
             .where(F.col("last") > F.col("pos")))
    partners = spans.select("provision_id", F.col("record_id").alias("a"),
                            F.explode(F.sequence(F.col("pos") + 1, F.col("last"))).alias("pos"))
    other = numbered.select("provision_id", "pos", F.col("record_id").alias("b"))
    pairs = partners.join(other, ["provision_id", "pos"])
    return pairs.select("provision_id", F.least("a", "b").alias("first_record_id"),
                        F.greatest("a", "b").alias("second_record_id"))


def repeated_fact_loads(facts: DataFrame) -> DataFrame:
    """Rows equal in every column but ``record_id`` (NULLs equal), loaded two or more times."""
    others = [c for c in facts.columns if c != "record_id"]
    return (facts.groupBy(*others)
            .agg(F.min("record_id").alias("min_record_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("min_record_id", "provision_id", "effective_from", "status", "copies"))


def dangling_links(facts: DataFrame) -> DataFrame:
    """Links of active rows to provision ids that no row (of any status) carries."""
    stacked = facts.where(is_active("status")).select(
        "record_id", F.explode(F.array(*[
            F.struct(F.lit(name).alias("link"), F.col(column).alias("target_id"))
            for name, column in LINK_COLUMNS])).alias("l")).select("record_id", "l.*")
    targets = facts.select(F.col("provision_id").alias("target_id")).distinct()
    return (stacked.where(F.col("target_id").isNotNull())
            .join(targets, "target_id", "left_anti")
            .select("record_id", "link", "target_id"))


def decode_provision_codes(facts: DataFrame, lookups: Lookups) -> DataFrame:
    decoded = lookup_active(facts.where(is_active("status")), lookups, PROVISION_CODE_LOOKUPS)
    return decoded.select("record_id", *[s.label for s in PROVISION_CODE_LOOKUPS])


def provision_text_values(facts: DataFrame, lookups: Lookups) -> DataFrame:
    decoded = lookup_composite(facts.where(is_active("status")), lookups, PROVISION_TEXT_LOOKUPS)
    return decoded.select("record_id", "value_text", "period_text")


def provision_relationships(facts: DataFrame, lookups: Lookups) -> DataFrame:
    decoded = lookup_active(facts.where(is_active("status")), lookups, RELATIONSHIP_LOOKUPS)
    return decoded.select("record_id", "applies_to", "depends_on")


def provision_service_paths(facts: DataFrame, paths: DataFrame) -> DataFrame:
    names = paths.select(F.col("service_id").alias("_sid"), "name_path").distinct()
    return (facts.where(is_active("status")).select("record_id", "service_id")
            .join(names, F.col("service_id") == F.col("_sid"), "left")
            .select("record_id", "service_id", F.trim(F.col("name_path")).alias("service_name")))


def unlabeled_codes(facts: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Codes used by active rows with no active label in their domain, with the rows using them.

    Uses are counted per ``(code column, code)`` before the anti-join, so the
    join sees one row per distinct code rather than one per fact row.
    """
    uses = facts.where(is_active("status")).select(F.explode(F.array(*[
        F.struct(F.lit(column).alias("code_column"), F.lit(domain).alias("domain"),
                 F.col(column).alias("code")) for column, domain in CODE_DOMAINS])).alias("u")
    ).select("u.*").where(F.col("code").isNotNull())
    counted = uses.groupBy("code_column", "domain", "code").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    active = F.when(F.col("domain") == "provision_type", is_active_trimmed("status")).otherwise(
        is_active("status"))
    labelled = code_lookup.where(active).select("domain", "code").distinct()
    return counted.join(labelled, ["domain", "code"], "left_anti").select(
        "code_column", "domain", "code", "fact_rows")


def code_label_conflicts(code_lookup: DataFrame, text_lookup: DataFrame) -> DataFrame:
    """Codes with two or more distinct active labels (NULL counts as a label)."""
    active = F.when(F.col("domain") == "provision_type", is_active_trimmed("status")).otherwise(
        is_active("status"))
    codes = code_lookup.where(active).select("domain", F.lit(None).cast("bigint").alias("set_id"), "code", "label")
    texts = text_lookup.where(is_active("status")).select(
        F.concat(F.lit("text_"), F.col("kind")).alias("domain"),
        "set_id", F.col("value_id").alias("code"), "label")
    labels = (F.count_distinct("label") + F.max(F.col("label").isNull().cast("bigint")))
    # Texts are told apart by both parts of their key; the code is only how it is shown.
    shown = F.coalesce(F.col("set_id") * 1000, F.lit(0)) + F.col("code")
    return (codes.unionByName(texts).groupBy("domain", "set_id", "code").agg(labels.alias("labels"))
            .where(F.col("labels") >= 2).select("domain", shown.alias("code"), "labels"))


STATUS_TABLES = ["provision_history", "service_history", "product_history", "product_type",
                 "code_lookup", "text_lookup"]


def status_value_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw status value in each versioned table, and whether it counts as active.

    Each table is counted on its own first, so only a handful of rows per
    table meet in the union.
    """
    counted = None
    for name, df in tables.items():
        part = df.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "status", "rows")
        counted = part if counted is None else counted.unionByName(part)
    return counted.select("table", "status", "rows",
                          is_active("status").alias("active"),
                          is_active_trimmed("status").alias("active_trimmed"))


# --- query entry points -------------------------------------------------------

def _facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_source(spark, sf_dir, "provision_history")


def _lookups(spark: SparkSession, sf_dir: str) -> Lookups:
    return Lookups(read_source(spark, sf_dir, "code_lookup"),
                   read_source(spark, sf_dir, "text_lookup"))


def active_provisions_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return active_provisions(_facts(spark, sf_dir))


def latest_active_provision_version_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_active_provision_version(_facts(spark, sf_dir))


def provisions_in_force_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provisions_in_force(_facts(spark, sf_dir))


def overlapping_provision_versions_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return overlapping_provision_versions(_facts(spark, sf_dir))


def repeated_fact_loads_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repeated_fact_loads(_facts(spark, sf_dir))


def dangling_links_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dangling_links(_facts(spark, sf_dir))


def decode_provision_codes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode_provision_codes(_facts(spark, sf_dir), _lookups(spark, sf_dir))


def provision_text_values_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provision_text_values(_facts(spark, sf_dir), _lookups(spark, sf_dir))


def provision_relationships_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provision_relationships(_facts(spark, sf_dir), _lookups(spark, sf_dir))


def provision_service_paths_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = service_paths(read_source(spark, sf_dir, "service"),
                          read_source(spark, sf_dir, "service_history"))
    return provision_service_paths(_facts(spark, sf_dir), paths)


def unlabeled_codes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unlabeled_codes(_facts(spark, sf_dir), read_source(spark, sf_dir, "code_lookup"))


def code_label_conflicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return code_label_conflicts(read_source(spark, sf_dir, "code_lookup"),
                                read_source(spark, sf_dir, "text_lookup"))


def status_value_audit_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_value_audit({name: read_source(spark, sf_dir, name) for name in STATUS_TABLES})


# --- the same results in SQL --------------------------------------------------

def _active(c: str) -> str:
    return f"upper(rtrim({c}, ' ')) = 'A'"


def _active_trimmed(c: str) -> str:
    return f"upper(trim({c}, ' ')) = 'A'"


ACTIVE_PROVISIONS_SQL = f"""
SELECT record_id, product_id, provision_id, status, effective_from, effective_to
FROM provision_history WHERE {_active('status')}
"""

LATEST_ACTIVE_PROVISION_VERSION_SQL = f"""
WITH a AS (SELECT * FROM provision_history WHERE {_active('status')})
SELECT record_id, provision_id, product_id, effective_from, effective_to FROM a
WHERE effective_from = (SELECT max(effective_from) FROM a b WHERE b.provision_id = a.provision_id)
"""

PROVISIONS_IN_FORCE_SQL = f"""
SELECT record_id, product_id, provision_id, service_id, effective_from, effective_to
FROM provision_history
WHERE {_active('status')} AND effective_from <= TIMESTAMP '{DEFAULT_IN_FORCE_DATE}'
  AND (effective_to IS NULL OR effective_to = TIMESTAMP '{OPEN_END_SENTINEL}'
       OR effective_to >= TIMESTAMP '{DEFAULT_IN_FORCE_DATE}')
"""

OVERLAPPING_PROVISION_VERSIONS_SQL = f"""
WITH v AS (
  SELECT provision_id, record_id, effective_from AS s,
    CASE WHEN effective_to IS NULL OR effective_to = TIMESTAMP '{OPEN_END_SENTINEL}'
              OR effective_to < effective_from THEN NULL ELSE effective_to END AS e
  FROM provision_history WHERE {_active('status')})
SELECT a.provision_id, a.record_id AS first_record_id, b.record_id AS second_record_id
FROM v a JOIN v b ON a.provision_id = b.provision_id AND a.record_id < b.record_id
WHERE (a.e IS NULL OR b.s <= a.e) AND (b.e IS NULL OR a.s <= b.e)
"""

REPEATED_FACT_LOADS_SQL = f"""
SELECT min(record_id) AS min_record_id, provision_id, effective_from, status,
       CAST(count(*) AS BIGINT) AS copies
FROM provision_history
GROUP BY {', '.join(f.name for f in PROVISION_HISTORY.fields if f.name != 'record_id')}
HAVING count(*) >= 2
"""

DANGLING_LINKS_SQL = "\nUNION ALL\n".join(
    f"SELECT record_id, '{name}' AS link, {column} AS target_id FROM provision_history "
    f"WHERE {_active('status')} AND {column} IS NOT NULL "
    f"AND {column} NOT IN (SELECT provision_id FROM provision_history)"
    for name, column in LINK_COLUMNS)


def _label_join(alias: str, domain: str, code: str) -> str:
    status = (_active_trimmed(f"{alias}.status") if domain == "provision_type"
              else _active(f"{alias}.status"))
    return (f"LEFT JOIN code_lookup {alias} ON {alias}.domain = '{domain}' "
            f"AND {alias}.code = f.{code} AND {status}")


DECODE_PROVISION_CODES_SQL = (
    "SELECT f.record_id, "
    + ", ".join((f"trim(c{i}.label, ' ')" if s.trim_label else f"c{i}.label") + f" AS {s.label}"
                for i, s in enumerate(PROVISION_CODE_LOOKUPS))
    + " FROM provision_history f "
    + " ".join(_label_join(f"c{i}", s.domain, s.code_column)
               for i, s in enumerate(PROVISION_CODE_LOOKUPS))
    + f" WHERE {_active('f.status')}")

PROVISION_TEXT_VALUES_SQL = f"""
SELECT f.record_id, vt.label AS value_text, pt.label AS period_text
FROM provision_history f
LEFT JOIN text_lookup vt ON vt.kind = 'value' AND vt.set_id = f.value_text_set_id
  AND vt.value_id = f.value_text_id AND {_active('vt.status')}
LEFT JOIN text_lookup pt ON pt.kind = 'period' AND pt.set_id = f.period_text_set_id
  AND pt.value_id = f.period_text_id AND {_active('pt.status')}
WHERE {_active('f.status')}
"""

PROVISION_RELATIONSHIPS_SQL = f"""
SELECT f.record_id, a.label AS applies_to, d.label AS depends_on
FROM provision_history f
{_label_join('a', 'relationship', 'applies_to_code')}
{_label_join('d', 'relationship', 'depends_on_code')}
WHERE {_active('f.status')}
"""

PROVISION_SERVICE_PATHS_SQL = f"""
SELECT f.record_id, f.service_id, trim(p.name_path, ' ') AS service_name
FROM provision_history f
LEFT JOIN (SELECT DISTINCT service_id, name_path FROM ({SERVICE_PATHS_SQL}) x) p
  ON p.service_id = f.service_id
WHERE {_active('f.status')}
"""

UNLABELED_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{column}' AS code_column, '{domain}' AS domain, {column} AS code, "
    f"CAST(count(*) AS BIGINT) AS fact_rows FROM provision_history f "
    f"WHERE {_active('f.status')} AND {column} IS NOT NULL AND NOT EXISTS ("
    f"SELECT 1 FROM code_lookup c WHERE c.domain = '{domain}' AND c.code = f.{column} AND "
    + (_active_trimmed("c.status") if domain == "provision_type" else _active("c.status"))
    + f") GROUP BY {column}"
    for column, domain in CODE_DOMAINS)

CODE_LABEL_CONFLICTS_SQL = f"""
WITH labels AS (
  SELECT domain, NULL AS set_id, code, label FROM code_lookup
  WHERE CASE WHEN domain = 'provision_type' THEN {_active_trimmed('status')}
             ELSE {_active('status')} END
  UNION ALL
  SELECT 'text_' || kind, set_id, value_id, label FROM text_lookup
  WHERE {_active('status')})
SELECT domain, coalesce(set_id * 1000, 0) + code AS code,
  CAST(count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS labels
FROM labels GROUP BY domain, set_id, code
HAVING count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) >= 2
"""

STATUS_VALUE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", status, CAST(count(*) AS BIGINT) AS rows, "
    f"{_active('status')} AS active, {_active_trimmed('status')} AS active_trimmed "
    f"FROM {t} GROUP BY status" for t in STATUS_TABLES)
