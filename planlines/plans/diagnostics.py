"""Checks and summaries of the report tables.

These explain the report's row counts (lines lost to NULL group keys, lines
doubled by colliding open ends), size its groups and services, and check and
reconcile the tables the job writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlines.operators.aggregates import count_by, row_digest
from planlines.operators.contracts import check_staging_contract
from planlines.operators.joins import NULL_SAFE, OPEN_END_SENTINEL, SENTINEL, open_end_sentinel
from planlines.plans.report import (FINAL_OPTIONS_NULL_SAFE_SQL, FINAL_OPTIONS_SQL,
                                    JOIN_KEYS, KEYED_STAGING_SQL, OPTION_GROUPS_SQL,
                                    PROVISION_LINES_SQL, build_dimensions, final_options,
                                    option_groups, provision_lines, provision_report,
                                    staging_rows)
from planlines.session import JOINS_IN_PLACE, conf_set, kept_on_disk, scratch_path
from planlines.plans.services import service_paths
from planlines.sources.schemas import (FINAL_COLUMNS, GROUP_KEYS, LINE_COLUMNS,
                                       STAGING_MAX_LENGTHS, STAGING_NOT_NULL)
from planlines.sources.tables import (cut_lineage, load_sources, read_namespace_table,
                                      table_exists)

REPORT_TABLES = ["provision_lines", "option_groups", "final_options"]
DEFAULT_TOP_K = 20


def _null_safe_on(left: list[str], right_prefix: str) -> list[Column]:
    return [F.col(k).eqNullSafe(F.col(f"{right_prefix}{k}")) for k in left]


def network_line_counts(lines: DataFrame) -> DataFrame:
    return count_by(lines, "network_name", "line_count")


def product_provision_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("provision_id").alias("provisions"),
        F.count_distinct("service_id").alias("services"),
        F.count_distinct("network_name").alias("networks"))


def _lines_per_service(lines: DataFrame) -> DataFrame:
    return lines.groupBy("service_id").agg(F.count(F.lit(1)).alias("lines"))


def top_services_by_lines(lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` services with most lines, ties broken by smaller id; rank 1 is the largest.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged at the
    end, so only ``k`` rows per partition ever move; the rank is then taken
    over at most ``k`` rows.
    """
    top = _lines_per_service(lines).orderBy(F.desc("lines"), F.asc("service_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("service_id")))
    return top.select(rank.cast("bigint").alias("rank"), "service_id", "lines")


def approx_lines_per_service(lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Line counts of the busiest services.

    A grouped count with map-side partial aggregation already touches each
    line once and ships one row per service and partition, which is cheaper
    than building a sketch, so the estimate here is the exact count.
    """
    top = _lines_per_service(lines).orderBy(F.desc("lines"), F.asc("service_id")).limit(k)
    return top.select("service_id", F.col("lines").cast("double").alias("lines_estimate"))


def approx_services_per_product(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct services per product (mergeable, fixed memory)."""
    return lines.groupBy("product_id").agg(
        F.approx_count_distinct("service_id", rsd=relative_error).cast("double")
        .alias("services_estimate"))


def approx_option_length_quantiles(final: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of options length per type."""
    length = F.char_length("options")
    quantiles = F.percentile_approx(length, [0.5, 0.9], accuracy)
    return (final.groupBy("provision_type")
            .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("q"))
            .select("provision_type", "rows", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def option_group_sizes(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines per group (NULL keys matching NULL) and characters in its options string."""
    counts = lines.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("lines")).select(
        *[F.col(k).alias(f"_c_{k}") for k in GROUP_KEYS], "lines")
    joined = groups.join(counts, _null_safe_on(GROUP_KEYS, "_c_"), "left")
    return joined.select(*GROUP_KEYS, F.coalesce("lines", F.lit(0)).alias("lines"),
                         F.char_length("options").cast("bigint").alias("chars"))


def repeated_option_text(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("option_text").isNotNull())
            .groupBy(*GROUP_KEYS, "option_text").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def lost_group_lines(lines: DataFrame) -> DataFrame:
    """Lines that the join back drops because a group key is NULL."""
    no_line = F.col("applies_to_id").isNull()
    no_type = F.col("provision_type").isNull()
    reason = (F.when(no_line & no_type, "both").when(no_line, "applies_to_id")
              .otherwise("provision_type"))
    return lines.where(no_line | no_type).select(
        "product_id", "provision_id", "service_id", "applies_to_id", "provision_type",
        "effective_from", "effective_to", reason.alias("reason"))


def _sentinel_end() -> Column:
    return F.lit(OPEN_END_SENTINEL).cast("timestamp_ntz")


def doubled_lines(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Keys having both a NULL-end group and a 1900-01-01-end group, with their lines."""
    keyed = [F.col(k).isNotNull() for k in JOIN_KEYS]
    both_ends = (groups.where(keyed[0] & keyed[1] & keyed[2] & keyed[3])
                 .groupBy(*JOIN_KEYS)
                 .agg(F.max(F.col("effective_to").isNull().cast("int")).alias("open"),
                      F.max((F.col("effective_to") == _sentinel_end()).cast("int")).alias("old"))
                 .where((F.col("open") == 1) & (F.col("old") == 1)).select(*JOIN_KEYS))
    candidates = lines.where(F.col("effective_to").isNull()
                             | (F.col("effective_to") == _sentinel_end()))
    counts = candidates.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    return both_ends.join(counts, JOIN_KEYS).select(*JOIN_KEYS, "lines")


def final_options_mode_diff(final: DataFrame, final_null_safe: DataFrame) -> DataFrame:
    a = final.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("sentinel_rows"))
    b = final_null_safe.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("null_safe_rows")) \
        .select(*[F.col(k).alias(f"_b_{k}") for k in GROUP_KEYS], "null_safe_rows")
    joined = a.join(b, _null_safe_on(GROUP_KEYS, "_b_"), "full_outer")
    keys = [F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in GROUP_KEYS]
    return (joined.select(*keys, F.coalesce("sentinel_rows", F.lit(0)).alias("sentinel_rows"),
                          F.coalesce("null_safe_rows", F.lit(0)).alias("null_safe_rows"))
            .where(F.col("sentinel_rows") != F.col("null_safe_rows")))


def partner_counts(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Each line with the number of groups it joins under the default end-date rule."""
    per_key = (groups.select(*JOIN_KEYS, open_end_sentinel(F.col("effective_to")).alias("_end"))
               .groupBy(*JOIN_KEYS, "_end").agg(F.count(F.lit(1)).alias("partners"))
               .select(*[F.col(k).alias(f"_g_{k}") for k in JOIN_KEYS],
                       F.col("_end").alias("_g_end"), "partners"))
    cond = [F.col(k) == F.col(f"_g_{k}") for k in JOIN_KEYS]
    cond.append(open_end_sentinel(F.col("effective_to")) == F.col("_g_end"))
    return (lines.join(per_key, cond, "left")
            .select(*lines.columns, F.coalesce("partners", F.lit(0)).alias("partners")))


def stage_reconciliation(lines: DataFrame, groups: DataFrame, final: DataFrame) -> DataFrame:
    """One row of stage totals; each part is a one-row aggregate, merged by one more."""
    names = ["lines_rows", "groups_rows", "final_rows", "final_distinct", "lost_lines",
             "doubled_lines"]

    def part(df: DataFrame, **values: Column) -> DataFrame:
        return df.agg(*[(values[n] if n in values else F.lit(None)).cast("bigint").alias(n)
                        for n in names])

    final_cols = [c for c in FINAL_COLUMNS if c != "options"]
    per_final_row = final.groupBy(row_digest(final_cols).alias("_row")).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        part(partner_counts(lines, groups), lines_rows=F.count(F.lit(1)),
             lost_lines=F.count_if(F.col("partners") == 0),
             doubled_lines=F.count_if(F.col("partners") >= 2)),
        part(groups, groups_rows=F.count(F.lit(1))),
        part(per_final_row, final_rows=F.coalesce(F.sum("n"), F.lit(0)),
             final_distinct=F.count(F.lit(1))),
    ]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return merged.agg(*[F.max(n).alias(n) for n in names])


def reconcile_variants(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Totals, distinct rows and one-sided distinct rows of two tables, in one shuffle.

    Rows of both sides are tagged and grouped by the digest of all columns
    (NULLs equal), counting each side per distinct row.
    """
    tagged = (old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
              .unionByName(new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    per_row = (tagged.select(row_digest(columns).alias("_row"), "_old", "_new")
               .groupBy("_row").agg(F.sum("_old").alias("o"), F.sum("_new").alias("n")))
    return per_row.agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("new_rows"),
        F.count_if(F.col("o") > 0).alias("old_distinct"),
        F.count_if(F.col("n") > 0).alias("new_distinct"),
        F.count_if((F.col("o") > 0) & (F.col("n") == 0)).alias("only_old"),
        F.count_if((F.col("n") > 0) & (F.col("o") == 0)).alias("only_new"))


def compare_report_builds(old: DataFrame, new: DataFrame) -> DataFrame:
    return reconcile_variants(old, new, FINAL_COLUMNS)


def reconcile_staging_lines(staging: DataFrame, lines: DataFrame) -> DataFrame:
    r = reconcile_variants(staging, lines, LINE_COLUMNS)
    return r.select(F.col("old_rows").alias("staging_rows"),
                    F.col("old_distinct").alias("staging_distinct"),
                    F.col("new_rows").alias("lines_rows"),
                    F.col("only_old").alias("only_in_staging"),
                    F.col("only_new").alias("only_in_lines"))


def row_count_audit(spark: SparkSession, namespaces: list[str],
                    tables: list[str] = REPORT_TABLES) -> DataFrame:
    """Existence and row count of each report table in each namespace.

    Counting happens in Spark jobs, one per present table; the driver only
    sees whether each table exists.
    """
    seen: list[str] = []
    for ns in namespaces:
        if ns not in seen:
            seen.append(ns)
    parts = []
    for ns in seen:
        for table in tables:
            if table_exists(spark, ns, table):
                parts.append(read_namespace_table(spark, ns, table)
                             .agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit(ns).alias("namespace"), F.lit(table).alias("table"),
                                     F.lit("present").alias("state"), "rows"))
            else:
                parts.append(spark.range(1).select(
                    F.lit(ns).alias("namespace"), F.lit(table).alias("table"),
                    F.lit("missing").alias("state"), F.lit(None).cast("bigint").alias("rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- query entry points -------------------------------------------------------

def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provision_lines(load_sources(spark, sf_dir))


def _over_lines(spark: SparkSession, sf_dir: str, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A summary that uses the lines several times; they are built once."""
    with kept_on_disk(_lines(spark, sf_dir)) as lines:
        return cut_lineage(summary(lines))[0]


def _of_lines(spark: SparkSession, sf_dir: str, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A small summary that uses the lines once, written while they are joined and grouped in place."""
    with conf_set(spark, JOINS_IN_PLACE):
        return cut_lineage(summary(_lines(spark, sf_dir)))[0]


def network_line_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _of_lines(spark, sf_dir, network_line_counts)


def product_provision_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return product_provision_counts(_lines(spark, sf_dir))


def top_services_by_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_services_by_lines(_lines(spark, sf_dir))


def approx_lines_per_service_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _of_lines(spark, sf_dir, approx_lines_per_service)


def approx_services_per_product_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _of_lines(spark, sf_dir, approx_services_per_product)


def approx_option_length_quantiles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _over_lines(spark, sf_dir, lambda lines: approx_option_length_quantiles(
        final_options(lines, option_groups(lines))))


def option_group_sizes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _over_lines(spark, sf_dir, lambda lines: option_group_sizes(lines, option_groups(lines)))


def repeated_option_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repeated_option_text(_lines(spark, sf_dir))


def lost_group_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lost_group_lines(_lines(spark, sf_dir))


def doubled_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _over_lines(spark, sf_dir, lambda lines: doubled_lines(lines, option_groups(lines)))


def final_options_mode_diff_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _over_lines(spark, sf_dir, lambda lines: final_options_mode_diff(
        final_options(lines, option_groups(lines), SENTINEL),
        final_options(lines, option_groups(lines), NULL_SAFE)))


def stage_reconciliation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _over_lines(spark, sf_dir, lambda lines: stage_reconciliation(
        lines, option_groups(lines), final_options(lines, option_groups(lines))))


def compare_report_builds_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compares the default build of the final report with the null-safe build."""
    return _over_lines(spark, sf_dir, lambda lines: compare_report_builds(
        final_options(lines, option_groups(lines), SENTINEL),
        final_options(lines, option_groups(lines), NULL_SAFE)))


def row_count_audit_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Builds the report into a fresh namespace, then audits it and the source folder
    (which holds no report tables)."""
    target = scratch_path(spark, "report")
    provision_report(load_sources(spark, sf_dir), target=target)
    return row_count_audit(spark, [target, sf_dir, target])


def check_staging_contract_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    with staging_rows(load_sources(spark, sf_dir)) as staging:
        return cut_lineage(check_staging_contract(staging))[0]


def reconcile_staging_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    sources = load_sources(spark, sf_dir)
    paths = service_paths(sources.service, sources.service_history)
    with staging_rows(sources, paths) as staging:
        lines = provision_lines(sources, build_dimensions(sources, paths))
        return cut_lineage(reconcile_staging_lines(staging, lines))[0]


# --- the same results in SQL --------------------------------------------------

_KEYS = ", ".join(GROUP_KEYS)
_JKEYS = ", ".join(JOIN_KEYS)

NETWORK_LINE_COUNTS_SQL = f"""
SELECT network_name, CAST(count(*) AS BIGINT) AS line_count
FROM ({PROVISION_LINES_SQL}) l GROUP BY network_name
"""

PRODUCT_PROVISION_COUNTS_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT provision_id) AS BIGINT) AS provisions,
  CAST(count(DISTINCT service_id) AS BIGINT) AS services,
  CAST(count(DISTINCT network_name) AS BIGINT) AS networks
FROM ({PROVISION_LINES_SQL}) l GROUP BY product_id
"""

TOP_SERVICES_BY_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, service_id) AS BIGINT) AS rank,
       service_id, lines
FROM (SELECT service_id, CAST(count(*) AS BIGINT) AS lines
      FROM ({PROVISION_LINES_SQL}) l GROUP BY service_id) c
ORDER BY lines DESC, service_id LIMIT {DEFAULT_TOP_K}
"""

APPROX_LINES_PER_SERVICE_SQL = f"""
SELECT service_id, CAST(lines AS DOUBLE) AS lines_estimate
FROM (SELECT service_id, count(*) AS lines FROM ({PROVISION_LINES_SQL}) l GROUP BY service_id) c
ORDER BY lines DESC, service_id LIMIT {DEFAULT_TOP_K}
"""

OPTION_GROUP_SIZES_SQL = f"""
WITH lines AS ({PROVISION_LINES_SQL})
SELECT g.product_id, g.applies_to_id, g.provision_type, g.effective_from, g.effective_to,
  CAST((SELECT count(*) FROM lines l WHERE
        l.product_id IS NOT DISTINCT FROM g.product_id
    AND l.applies_to_id IS NOT DISTINCT FROM g.applies_to_id
    AND l.provision_type IS NOT DISTINCT FROM g.provision_type
    AND l.effective_from IS NOT DISTINCT FROM g.effective_from
    AND l.effective_to IS NOT DISTINCT FROM g.effective_to) AS BIGINT) AS lines,
  CAST(length(g.options) AS BIGINT) AS chars
FROM ({OPTION_GROUPS_SQL}) g
"""

REPEATED_OPTION_TEXT_SQL = f"""
SELECT {_KEYS}, option_text, CAST(count(*) AS BIGINT) AS copies
FROM ({PROVISION_LINES_SQL}) l WHERE option_text IS NOT NULL
GROUP BY {_KEYS}, option_text HAVING count(*) >= 2
"""

LOST_GROUP_LINES_SQL = f"""
SELECT product_id, provision_id, service_id, applies_to_id, provision_type, effective_from,
  effective_to,
  CASE WHEN applies_to_id IS NULL AND provision_type IS NULL THEN 'both'
       WHEN applies_to_id IS NULL THEN 'applies_to_id' ELSE 'provision_type' END AS reason
FROM ({PROVISION_LINES_SQL}) l WHERE applies_to_id IS NULL OR provision_type IS NULL
"""

DOUBLED_LINES_SQL = f"""
WITH lines AS ({PROVISION_LINES_SQL}),
keys AS (
  SELECT {_JKEYS} FROM ({OPTION_GROUPS_SQL}) g
  WHERE product_id IS NOT NULL AND applies_to_id IS NOT NULL AND provision_type IS NOT NULL
    AND effective_from IS NOT NULL
  GROUP BY {_JKEYS}
  HAVING max(CASE WHEN effective_to IS NULL THEN 1 ELSE 0 END) = 1
     AND max(CASE WHEN effective_to = TIMESTAMP '{OPEN_END_SENTINEL}' THEN 1 ELSE 0 END) = 1)
SELECT k.product_id, k.applies_to_id, k.provision_type, k.effective_from,
       CAST(count(*) AS BIGINT) AS lines
FROM keys k JOIN lines l ON l.product_id = k.product_id AND l.applies_to_id = k.applies_to_id
  AND l.provision_type = k.provision_type AND l.effective_from = k.effective_from
  AND (l.effective_to IS NULL OR l.effective_to = TIMESTAMP '{OPEN_END_SENTINEL}')
GROUP BY k.product_id, k.applies_to_id, k.provision_type, k.effective_from
"""

FINAL_OPTIONS_MODE_DIFF_SQL = f"""
WITH a AS (SELECT {_KEYS}, count(*) AS n FROM ({FINAL_OPTIONS_SQL}) f GROUP BY {_KEYS}),
b AS (SELECT {_KEYS}, count(*) AS n FROM ({FINAL_OPTIONS_NULL_SAFE_SQL}) f GROUP BY {_KEYS})
SELECT coalesce(a.product_id, b.product_id) AS product_id,
  coalesce(a.applies_to_id, b.applies_to_id) AS applies_to_id,
  coalesce(a.provision_type, b.provision_type) AS provision_type,
  coalesce(a.effective_from, b.effective_from) AS effective_from,
  coalesce(a.effective_to, b.effective_to) AS effective_to,
  CAST(coalesce(a.n, 0) AS BIGINT) AS sentinel_rows,
  CAST(coalesce(b.n, 0) AS BIGINT) AS null_safe_rows
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id AND a.applies_to_id = b.applies_to_id
  AND a.provision_type = b.provision_type AND a.effective_from = b.effective_from
  AND a.effective_to IS NOT DISTINCT FROM b.effective_to
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

_FINAL40 = ", ".join(c for c in FINAL_COLUMNS if c != "options")

STAGE_RECONCILIATION_SQL = f"""
WITH lines AS ({PROVISION_LINES_SQL}),
groups AS ({OPTION_GROUPS_SQL}),
final AS ({FINAL_OPTIONS_SQL}),
partners AS (
  SELECT (SELECT count(*) FROM groups g WHERE g.product_id = l.product_id
            AND g.applies_to_id = l.applies_to_id AND g.provision_type = l.provision_type
            AND g.effective_from = l.effective_from
            AND coalesce(g.effective_to, TIMESTAMP '{OPEN_END_SENTINEL}')
              = coalesce(l.effective_to, TIMESTAMP '{OPEN_END_SENTINEL}')) AS p
  FROM lines l)
SELECT CAST((SELECT count(*) FROM lines) AS BIGINT) AS lines_rows,
  CAST((SELECT count(*) FROM groups) AS BIGINT) AS groups_rows,
  CAST((SELECT count(*) FROM final) AS BIGINT) AS final_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {_FINAL40} FROM final) d) AS BIGINT)
    AS final_distinct,
  CAST((SELECT count(*) FROM partners WHERE p = 0) AS BIGINT) AS lost_lines,
  CAST((SELECT count(*) FROM partners WHERE p >= 2) AS BIGINT) AS doubled_lines
"""

_FINAL41 = ", ".join(FINAL_COLUMNS)
COMPARE_REPORT_BUILDS_SQL = f"""
WITH o AS ({FINAL_OPTIONS_SQL}), n AS ({FINAL_OPTIONS_NULL_SAFE_SQL})
SELECT CAST((SELECT count(*) FROM o) AS BIGINT) AS old_rows,
  CAST((SELECT count(*) FROM n) AS BIGINT) AS new_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {_FINAL41} FROM o) x) AS BIGINT) AS old_distinct,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {_FINAL41} FROM n) x) AS BIGINT) AS new_distinct,
  CAST((SELECT count(*) FROM (SELECT {_FINAL41} FROM o EXCEPT SELECT {_FINAL41} FROM n) x)
       AS BIGINT) AS only_old,
  CAST((SELECT count(*) FROM (SELECT {_FINAL41} FROM n EXCEPT SELECT {_FINAL41} FROM o) x)
       AS BIGINT) AS only_new
"""

_LINE41 = ", ".join(LINE_COLUMNS)
RECONCILE_STAGING_LINES_SQL = f"""
WITH s AS ({KEYED_STAGING_SQL}), l AS ({PROVISION_LINES_SQL})
SELECT CAST((SELECT count(*) FROM s) AS BIGINT) AS staging_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {_LINE41} FROM s) x) AS BIGINT) AS staging_distinct,
  CAST((SELECT count(*) FROM l) AS BIGINT) AS lines_rows,
  CAST((SELECT count(*) FROM (SELECT {_LINE41} FROM s EXCEPT SELECT {_LINE41} FROM l) x)
       AS BIGINT) AS only_in_staging,
  CAST((SELECT count(*) FROM (SELECT {_LINE41} FROM l EXCEPT SELECT {_LINE41} FROM s) x)
       AS BIGINT) AS only_in_lines
"""

CHECK_STAGING_CONTRACT_SQL = (
    f"WITH s AS ({KEYED_STAGING_SQL})\n"
    "SELECT 'unique' AS rule, 'record_id' AS \"column\", CAST(coalesce(sum(n), 0) AS BIGINT) "
    "AS violations FROM (SELECT count(*) AS n FROM s GROUP BY record_id HAVING count(*) > 1) d\n"
    + "".join(f"UNION ALL SELECT 'not_null', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) "
              f"AS BIGINT) FROM s\n" for c in STAGING_NOT_NULL)
    + "".join(f"UNION ALL SELECT 'max_length', '{c}', CAST(count(*) FILTER (WHERE "
              f"length({c}) > {n}) AS BIGINT) FROM s\n" for c, n in STAGING_MAX_LENGTHS.items()))
