"""How provisions hang together: their days of validity and the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.functions.status import is_active
from planlines.operators.components import connected_groups
from planlines.operators.joins import OPEN_END_SENTINEL
from planlines.operators.timelines import version_timeline
from planlines.plans.provisions import LINK_COLUMNS
from planlines.sources.tables import read_source


def provision_timeline(facts: DataFrame) -> DataFrame:
    """One timeline per provision: which active version applies on which days.

    Only the day of a date counts, and both ends belong to the period.  The
    version that began last applies, then the largest record id; an older one
    applies again once a newer one has ended.  Days without a version are in
    no row.
    """
    end = F.to_date("effective_to")
    open_end = F.to_date(F.lit(OPEN_END_SENTINEL).cast("timestamp_ntz"))
    return version_timeline(
        facts.where(is_active("status")).select("provision_id", F.to_date("effective_from").alias("valid_from"),
                                                F.when(end != open_end, end).alias("valid_to"), "record_id"),
        "provision_id", "record_id")


def linked_provision_groups(facts: DataFrame) -> DataFrame:
    """Sets of provisions tied together by their links, directly or through others.

    A link counts when an active row names a provision that has an active row.
    A group is called by its smallest provision id; a provision without links
    is a group of one.
    """
    active = facts.where(is_active("status") & F.col("provision_id").isNotNull())
    provisions = active.select("provision_id").distinct()
    targets = F.array(*[F.col(column) for _, column in LINK_COLUMNS])
    links = (active.select("provision_id", F.explode(F.array_distinct(targets)).alias("target"))
             .where(F.col("target").isNotNull() & (F.col("target") != F.col("provision_id"))).distinct()
             .join(provisions.withColumnRenamed("provision_id", "target"), "target", "left_semi"))
    groups = connected_groups(links, "provision_id", "target").withColumnRenamed("node", "provision_id")
    named = provisions.join(groups, "provision_id", "left").select(
        "provision_id", F.coalesce("group_id", "provision_id").alias("group_id"))
    # Sizes are counted apart, as a window would gather a large group in one task.
    return named.join(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("provisions")), "group_id").select(
        "provision_id", "group_id", "provisions")


def provision_timeline_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provision_timeline(read_source(spark, sf_dir, "provision_history"))


def linked_provision_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return linked_provision_groups(read_source(spark, sf_dir, "provision_history"))


# --- the same results in SQL --------------------------------------------------

PROVISION_TIMELINE_SQL = """
WITH v AS (
  SELECT provision_id, record_id, CAST(effective_from AS DATE) AS s,
    CASE WHEN effective_to IS NULL OR CAST(effective_to AS DATE) = DATE '1900-01-01'
         THEN DATE '9999-12-31' ELSE CAST(effective_to AS DATE) END AS e
  FROM provision_history WHERE upper(rtrim(status, ' ')) = 'A'),
cuts AS (
  SELECT provision_id, s AS d FROM v WHERE s <= e
  UNION SELECT provision_id, e + 1 FROM v WHERE s <= e AND e < DATE '9999-12-31'),
spans AS (
  SELECT provision_id, d, coalesce(lead(d) OVER (PARTITION BY provision_id ORDER BY d) - 1,
                                   DATE '9999-12-31') AS u
  FROM cuts),
best AS (
  SELECT p.provision_id, p.d, p.u, arg_max(v.record_id, (v.s, v.record_id)) AS record_id
  FROM spans p JOIN v ON v.provision_id = p.provision_id AND v.s <= p.d AND v.e >= p.u
  GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(record_id) OVER w = record_id AND lag(u) OVER w = d - 1 THEN 0 ELSE 1 END AS fresh
  FROM best WINDOW w AS (PARTITION BY provision_id ORDER BY d)),
runs AS (
  SELECT *, sum(fresh) OVER (PARTITION BY provision_id ORDER BY d) AS run FROM marked)
SELECT provision_id, CAST(min(d) AS DATE) AS valid_from, CAST(nullif(max(u), DATE '9999-12-31') AS DATE) AS valid_to,
  any_value(record_id) AS record_id
FROM runs GROUP BY provision_id, run
"""

LINKED_PROVISION_GROUPS_SQL = """
WITH RECURSIVE a AS (SELECT * FROM provision_history WHERE upper(rtrim(status, ' ')) = 'A'),
ids AS (SELECT DISTINCT provision_id AS id FROM a),
one_way AS (
  SELECT provision_id AS x, applies_to_id AS y FROM a UNION SELECT provision_id, depends_on_id FROM a
  UNION SELECT provision_id, inter_dependent_id FROM a UNION SELECT provision_id, limit_for_id FROM a),
links AS (
  SELECT x, y FROM one_way WHERE y IN (SELECT id FROM ids)
  UNION SELECT y, x FROM one_way WHERE y IN (SELECT id FROM ids)),
reached AS (
  SELECT id, id AS other FROM ids
  UNION SELECT r.id, l.y FROM reached r JOIN links l ON l.x = r.other),
named AS (SELECT id AS provision_id, min(other) AS group_id FROM reached GROUP BY id)
SELECT provision_id, group_id, count(*) OVER (PARTITION BY group_id) AS provisions FROM named
"""
