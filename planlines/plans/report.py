"""The provision report: decode, render, group and join back.

Stage 1, :func:`provision_lines`: every active provision row is joined to its
product (inner), its active templates (inner), its product type chain, its
service path and fourteen code and text lookups (left), rendered to a readable
``option_text`` and deduplicated over the 41 report columns.

Stage 2, :func:`option_groups`: one ``options`` string per product, applies-to
line, provision type and validity period, concatenating the lines' texts in
applies-to order.

Stage 3, :func:`final_options`: every line joined back to its group's options.
The default end-date rule reads a NULL end as 1900-01-01 on both sides, so a
line whose key has both a NULL-end and a 1900-01-01-end group appears twice,
and lines with a NULL applies-to id or provision type drop out.  The
``null_safe`` mode keeps the two ends apart.

Plan shape: the code tables are broadcast behind a size check; the product
dimension is built once (five small tables) and joined to the fact once.  Products
and service paths are broadcast only when their measured size is under a bound;
larger ones are brought to the products' rows, and the fact is still moved once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planlines.functions.status import is_active
from planlines.functions.text import (Renderer, decimal_to_text, render_option_text,
                                     trim_label)
from planlines.operators.aggregates import distinct_rows
from planlines.operators.concat import ordered_concat
from planlines.operators.contracts import check_staging_contract
from planlines.operators.joins import NULL_SAFE, SENTINEL, attach_path, join_open_ended
from planlines.operators.lookups import (PROVISION_CODE_LOOKUPS, PROVISION_TEXT_LOOKUPS,
                                         RELATIONSHIP_LOOKUPS, Lookups, lookup_active,
                                         lookup_chain, lookup_composite, template_labels)
from planlines.plans.services import SERVICE_PATHS_SQL, service_paths
from planlines.sources.schemas import (DISPLAY_NAMES, FINAL_COLUMNS, GROUP_KEYS, LINE_COLUMNS,
                                       RUN_LOG, STAGING_CODE_COLUMNS, STAGING_COLUMNS,
                                       STAGING_SCHEMA)
from planlines.session import (JOINS_IN_PLACE, conf_set, kept_on_disk, max_broadcast_bytes, place_rows,
                               scratch_path, spread_input, task_count)
from planlines.sources.catalog import CatalogTables
from planlines.sources.tables import (PendingTables, Sources, cut_lineage, ensure_table,
                                      load_sources, new_version, project_report, read_table,
                                      replace_table, write_clustered)

JOIN_KEYS = GROUP_KEYS[:4]
# Fact columns that all lines of a group and all repeats of a line share.  The fact is
# shuffled by them once, before its codes become texts; every later step works in place.
PLACED_BY = ["product_id", "applies_to_id", "effective_from"]
PRODUCT = ["product_id"]
STORED_TYPE = "_stored_provision_type"


@dataclass
class Dimensions:
    """Everything a fact row is decoded against, built once per run."""

    lookups: Lookups
    products: DataFrame
    service_names: DataFrame

    @property
    def broadcast(self) -> bool:
        """Whether both growing dimensions are small enough to leave the fact in its place."""
        return all("strategy=broadcast" in d._jdf.queryExecution().analyzed().toString()
                   for d in (self.products, self.service_names))


def product_dimension(sources: Sources, lookups: Lookups, dedupe: bool = True) -> DataFrame:
    """``(product_id, template_type, product_type)``: products with their templates and type.

    Missing products and products without an active templated history drop;
    a product with several templates or type labels gets one row per pair.
    ``dedupe`` removes exact repeats, which only matters before a DISTINCT.
    """
    templates = template_labels(sources.product, sources.product_history, lookups)
    types = lookup_chain(sources.product.select("product_id", "product_type_code"),
                         sources.product_type, lookups).select("product_id", "product_type")
    dim = templates.join(types, "product_id")
    dim = dim.distinct() if dedupe else dim
    # Products grow with the data: broadcast only under a measured bound.
    return bounded_broadcast_bytes(dim, ["template_type", "product_type"],
                                   max_broadcast_bytes(dim.sparkSession))


def bounded_broadcast_bytes(df: DataFrame, text_columns: list[str], max_bytes: int) -> DataFrame:
    """``df`` written once to the checkpoint folder, hinted for broadcast only when small.

    Its row count and text bytes are observed while it is written, so the
    size check costs no extra pass and the dimension is never computed twice.
    A row is counted as 64 bytes plus its text.
    """
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).alias(f"_{i}")
        for i, c in enumerate(text_columns)]
    written, stats = cut_lineage(df, *metrics)
    size = stats["rows"] * 64 + sum(stats[f"_{i}"] for i in range(len(text_columns)))
    return F.broadcast(written) if size <= max_bytes else written


def service_name_dimension(paths: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``(service_id, name_path)``, one row per distinct path name of a service."""
    names = paths.select(F.col("service_id").alias("_path_service_id"), "name_path").distinct()
    return bounded_broadcast_bytes(names, ["name_path"],
                                   max_bytes or max_broadcast_bytes(paths.sparkSession))


def build_dimensions(sources: Sources, paths: DataFrame | None = None,
                     dedupe_products: bool = True) -> Dimensions:
    lookups = Lookups(sources.code_lookup, sources.text_lookup)
    if paths is None:
        paths = service_paths(sources.service, sources.service_history)
    return Dimensions(lookups, product_dimension(sources, lookups, dedupe_products),
                      service_name_dimension(paths))


def attach_dimensions(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows with their templates, product type and service name, unless they carry them already.

    No row is removed except by the inner product joins.
    """
    if "service_name" in rows.columns:
        return rows
    if dims.broadcast or rows.isStreaming:
        with_products = rows.join(dims.products, "product_id")
        named = attach_path(with_products, dims.service_names, "service_id", "_path_service_id")
    else:
        named = attach_by_product(rows, dims)
    return named.withColumn("service_name", trim_label(F.col("name_path"))).drop("name_path")


def attach_by_product(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows brought to their product, where its labels and the names of its services meet them.

    Products and names that are too many for a broadcast move in place of the
    fact: a name goes to each product that uses the service, so a service with
    very many rows fills no task either.
    """
    tasks = task_count(rows)
    used = place_rows(rows.select("product_id", "service_id"), ["service_id"], tasks).distinct()
    names = used.join(dims.service_names, F.col("service_id") == F.col("_path_service_id")).drop("_path_service_id")
    with_products = place_rows(rows, PRODUCT, tasks).join(place_rows(dims.products, PRODUCT, tasks), PRODUCT)
    return with_products.join(place_rows(names, PRODUCT, tasks), ["product_id", "service_id"], "left")


def place_facts(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Active fact rows partitioned by :data:`PLACED_BY`, their codes still as codes.

    With dimensions that are too large to broadcast, rows get them first and
    stay with their product, which keeps groups and repeats together as well.
    """
    active = facts.where(is_active("status"))
    if dims.broadcast:
        return place_rows(active, PLACED_BY, task_count(active))
    return attach_dimensions(active, dims)


def attach_provision_type(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows with their provision type as lines show it, and as it is stored, for renderers."""
    if "provision_type" in rows.columns:
        return rows
    if STORED_TYPE not in rows.columns:
        stored = [replace(lookup, trim_label=False) for lookup in PROVISION_CODE_LOOKUPS
                  if lookup.label == "provision_type"]
        rows = lookup_active(rows, dims.lookups, stored).withColumnRenamed("provision_type", STORED_TYPE)
    return rows.withColumn("provision_type", trim_label(F.col(STORED_TYPE)))


def decode_codes(rows: DataFrame, dims: Dimensions, renderer: Renderer | None = None) -> DataFrame:
    """Fact rows with every label attached and ``option_text`` rendered; all their columns stay.

    ``renderer`` replaces the default wording (see
    :func:`planlines.functions.text.render_option_text`) and sees every label
    as it is stored.  A label that rows already carry is not looked up again.
    """
    typed = attach_provision_type(attach_dimensions(rows, dims), dims)
    missing = [lookup for lookup in PROVISION_CODE_LOOKUPS if lookup.label not in typed.columns]
    decoded = lookup_active(typed, dims.lookups, missing)
    decoded = lookup_composite(decoded, dims.lookups, PROVISION_TEXT_LOOKUPS)
    decoded = lookup_active(decoded, dims.lookups, RELATIONSHIP_LOOKUPS)
    return (decoded.withColumn("value_string", decimal_to_text(F.col("value")))
            .withColumn("option_text", render_option_text(
                renderer=renderer, stored={"provision_type": STORED_TYPE})))


def decode_facts(facts: DataFrame, dims: Dimensions, renderer: Renderer | None = None,
                 placed: bool = False) -> DataFrame:
    """Active fact rows, decoded (see :func:`decode_codes`).

    ``placed`` rows come partitioned by :data:`PLACED_BY`.
    """
    if placed:
        return decode_codes(place_facts(facts, dims), dims, renderer)
    active = facts.where(is_active("status"))
    if not active.isStreaming:
        active = spread_input(active, "record_id")
    return decode_codes(active, dims, renderer)


def decoded_lines(facts: DataFrame, dims: Dimensions, renderer: Renderer | None = None,
                  placed: bool = False) -> DataFrame:
    """The 41 line columns of every decoded fact row, repeats kept."""
    return decode_facts(facts, dims, renderer, placed).select(*LINE_COLUMNS)


def provision_lines(sources: Sources, dims: Dimensions | None = None,
                    renderer: Renderer | None = None) -> DataFrame:
    """Stage 1: decoded, rendered and deduplicated provision lines (41 columns).

    The text is rendered before duplicates are removed, so two rows that
    differ only in a code that is not a report column stay apart when their
    texts differ.
    """
    dims = dims or build_dimensions(sources)
    return distinct_rows(decoded_lines(sources.provision_history, dims, renderer, placed=True))


def option_groups(lines: DataFrame, sep: str = "") -> DataFrame:
    """Stage 2: one options string per group key; NULL keys form groups of their own."""
    return ordered_concat(lines, GROUP_KEYS, "option_text", "applies_to_order", sep).select(
        *GROUP_KEYS, "options")


def final_options(lines: DataFrame, groups: DataFrame, mode: str = SENTINEL) -> DataFrame:
    """Stage 3: each line with its group's options, without its own text."""
    joined = join_open_ended(lines, groups, JOIN_KEYS, "effective_to", mode, placed_by=PLACED_BY)
    return joined.select(*FINAL_COLUMNS)


def filter_lines(lines: DataFrame, product_id: int | None = None,
                 provision_type: str | None = None, service_id: int | None = None,
                 product_type: str | None = None) -> DataFrame:
    """Keep lines equal to every supplied parameter; an unset one filters nothing."""
    for column, value in (("product_id", product_id), ("provision_type", provision_type),
                          ("service_id", service_id), ("product_type", product_type)):
        if value is not None:
            lines = lines.where(F.col(column) == F.lit(value))
    return lines


def report_from_lines(lines: DataFrame, mode: str = SENTINEL, sep: str = "") -> DataFrame:
    return final_options(lines, option_groups(lines, sep), mode)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _record_step(spark: SparkSession, target: str, run_id: int, step: str) -> None:
    row = spark.createDataFrame([(run_id, step, _utc_now())], RUN_LOG)
    row.write.mode("append").parquet(f"{target.rstrip('/')}/run_log")


SETTINGS = "report_settings"
SETTINGS_SCHEMA = ("mode string, separator string, product_id bigint, provision_type string, "
                   "service_id bigint, product_type string")


def write_stages(lines: DataFrame, tables: PendingTables | CatalogTables, mode: str = SENTINEL,
                 separator: str = "", done: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Write the three report tables in turn from lines that are built once; returns final options."""
    with kept_on_disk(lines) as kept:
        tables.write(kept, "provision_lines")
        done("lines")
        groups = option_groups(kept, separator)
        tables.write(groups, "option_groups")
        done("groups")
        return tables.write(final_options(kept, groups, mode), "final_options")


@dataclass
class ReportRun:
    """What one run of the report wrote: final options, its id in the run log, and rows by table."""

    final: DataFrame
    run_id: int
    rows: dict[str, int]


def provision_report(sources: Sources, target: str | None = None,
                     product_id: int | None = None, provision_type: str | None = None,
                     service_id: int | None = None, product_type: str | None = None,
                     mode: str = SENTINEL, renderer: Renderer | None = None,
                     separator: str = "") -> DataFrame:
    """The whole job.  With a ``target`` it writes the three tables and logs each stage.

    ``renderer`` writes the text of a line and ``separator`` stands between
    the lines of a group.  Every source is resolved and every plan analysed
    before the first write.  The tables become visible together once all are
    written, so a run that stops leaves the earlier report as it was.  The
    settings are kept beside them for later refreshes.
    """
    lines = filter_lines(provision_lines(sources, renderer=renderer), product_id, provision_type,
                         service_id, product_type)
    if target is None:
        return report_from_lines(lines, mode, separator)
    filters = (product_id, provision_type, service_id, product_type)
    return run_report(sources, lines, target, mode, separator, filters).final


def run_report(sources: Sources, lines: DataFrame, target: str, mode: str = SENTINEL, separator: str = "",
               filters: tuple = (None, None, None, None)) -> ReportRun:
    """Write the report tables of ``lines`` under ``target``, with the run's log and its settings."""
    spark = lines.sparkSession
    report_from_lines(lines, mode, separator).schema  # analyse the whole plan before writing
    run_id = int(datetime.now(UTC).timestamp() * 1_000_000)
    tables = PendingTables(spark, target)
    _record_step(spark, target, run_id, "start")
    final = write_stages(lines, tables, mode, separator, lambda step: _record_step(spark, target, run_id, step))
    # Lets a later refresh tell new fact rows from ones already in the report.
    tables.write(sources.provision_history.select("record_id"), "loaded_records")
    tables.write(spark.createDataFrame([(mode, separator, *filters)], SETTINGS_SCHEMA), SETTINGS)
    tables.commit()
    _record_step(spark, target, run_id, "final")
    return ReportRun(final, run_id, tables.rows)


def read_report(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, target, name)
            for name in ("provision_lines", "option_groups", "final_options")}


@contextmanager
def staging_rows(sources: Sources, paths: DataFrame | None = None, renderer: Renderer | None = None,
                 separator: str = "", by_record: bool = False) -> Iterator[DataFrame]:
    """The 58-column staging rows, one per decoded fact record and match, for use inside the block.

    Same joins as stage 1 without any deduplication, plus the record id, the
    decimal value, the options of the matching group (NULL when none; one row
    per match) and the raw codes.  Made distinct over its 41 line columns it
    equals :func:`provision_lines`, so the groups are built from exactly that.

    Rows meet their groups, and with ``by_record`` are range-partitioned by
    record id, while their codes are still codes.  The labels, several times as
    large, are attached where the rows end up and never travel.
    """
    if paths is None:
        paths = service_paths(sources.service, sources.service_history)
    dims = build_dimensions(sources, paths, dedupe_products=False)
    # Groups are told apart by the provision type, so it is the one code that is looked up first.
    coded = attach_provision_type(place_facts(sources.provision_history, dims), dims)
    with conf_set(coded.sparkSession, JOINS_IN_PLACE), ExitStack() as kept_rows:
        with kept_on_disk(coded) as kept:
            lines = decode_codes(kept, dims, renderer).select(*LINE_COLUMNS).distinct()
            records = kept_rows.enter_context(kept_on_disk(
                join_open_ended(kept, option_groups(lines, separator), JOIN_KEYS, "effective_to",
                                SENTINEL, how="left", placed_by=PLACED_BY)))
        if by_record:
            records = records.drop("provision_type").repartitionByRange(task_count(records), "record_id")
        yield decode_codes(records, dims, renderer).select(*STAGING_COLUMNS)


def keyed_staging(sources: Sources, paths: DataFrame | None = None,
                  renderer: Renderer | None = None, separator: str = "") -> DataFrame:
    """The staging rows (see :func:`staging_rows`), written once and read back."""
    with staging_rows(sources, paths, renderer, separator) as staging:
        return cut_lineage(staging)[0]


LINES_EXPORT_ORDER = ["template_type", "product_type", "limit_for_id", "service_name", "network_name",
                      "provision_type", "effective_from", "applies_to_id", "provision_id",
                      "applies_to_order"]


def reading_order(keys: list[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def lines_export_sorted(lines: DataFrame) -> DataFrame:
    """Lines in reading order: template, product type, limit-for id, service, network,
    provision type, start date, applies-to id, provision id, applies-to order; NULLs first."""
    return lines.orderBy(*reading_order(LINES_EXPORT_ORDER))


FINAL_EXPORT_ORDER = ["product_id", "template_type", "product_type", "limit_for_id",
                      "service_name", "network_name", "provision_type", "applies_to_id",
                      "applies_to_order"]


def final_export_sorted(final: DataFrame) -> DataFrame:
    """The final report in reading order (product, template, product type, limit-for id,
    service, network, provision type, applies-to id and order; NULLs first), with the
    display names people read in exported files."""
    ordered = final.orderBy(*reading_order(FINAL_EXPORT_ORDER))
    return project_report(ordered, FINAL_COLUMNS, DISPLAY_NAMES)


def write_in_order(ordered: DataFrame, path: str) -> DataFrame:
    """Write sorted rows and return them in that order.

    Each file holds one stretch of the order, but files are not read back in
    sequence, and sorting them again would move every row twice.  So the rows
    that are returned are the sorted ones themselves, kept on the executors'
    disks until ``unpersist()`` or the end of the session.
    """
    with conf_set(ordered.sparkSession, JOINS_IN_PLACE):
        kept = ordered.persist(StorageLevel.DISK_ONLY)
        kept.write.mode("errorifexists").parquet(path)
    return kept


def provision_lines_in_order(sources: Sources) -> DataFrame:
    """The provision lines in reading order, moving each fact row once.

    Rows go to their stretch of the order with only the labels it is made of.
    Repeats of a line share its place, so the other labels are attached,
    repeats removed and lines sorted where they are.
    """
    dims = build_dimensions(sources)
    active = sources.provision_history.where(is_active("status"))
    named = lookup_active(attach_provision_type(attach_dimensions(active, dims), dims), dims.lookups,
                          [lookup for lookup in PROVISION_CODE_LOOKUPS if lookup.label == "network_name"])
    ranged = named.repartitionByRange(task_count(active), *reading_order(LINES_EXPORT_ORDER))
    return lines_export_sorted(distinct_rows(decode_codes(ranged, dims).select(*LINE_COLUMNS)))


# --- query entry points -------------------------------------------------------

def _report_inputs(spark: SparkSession, sf_dir: str) -> tuple[Sources, DataFrame]:
    sources = load_sources(spark, sf_dir)
    return sources, provision_lines(sources)


def _scratch(spark: SparkSession, label: str) -> str:
    return scratch_path(spark, label)


def provision_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Builds stage 1 and writes it as table ``provision_lines`` in a scratch namespace."""
    _, lines = _report_inputs(spark, sf_dir)
    with conf_set(spark, JOINS_IN_PLACE):
        return replace_table(lines, _scratch(spark, "report"), "provision_lines")


def option_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    target = _scratch(spark, "report")
    with kept_on_disk(_report_inputs(spark, sf_dir)[1]) as lines:
        replace_table(lines, target, "provision_lines")
        return replace_table(option_groups(lines), target, "option_groups")


def _final_query(spark: SparkSession, sf_dir: str, mode: str) -> DataFrame:
    target = _scratch(spark, "report")
    name = "final_options" if mode == SENTINEL else "final_options_null_safe"
    with kept_on_disk(_report_inputs(spark, sf_dir)[1]) as lines:
        replace_table(lines, target, "provision_lines")
        groups = option_groups(lines)
        replace_table(groups, target, "option_groups")
        return replace_table(final_options(lines, groups, mode), target, name)


def final_options_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _final_query(spark, sf_dir, SENTINEL)


def final_options_null_safe_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _final_query(spark, sf_dir, NULL_SAFE)


def provision_report_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provision_report(load_sources(spark, sf_dir), target=_scratch(spark, "report"))


def default_filters(sources: Sources) -> dict[str, str | None]:
    """Example filter values taken from the code tables: the active provision type and
    product category with the smallest code (labels trimmed the way lines carry them)."""
    def first_label(domain: str, trimmed: bool) -> str | None:
        status = F.upper(F.trim("status")) if trimmed else F.upper(F.rtrim("status"))
        label = F.trim("label") if trimmed else F.col("label")
        row = (sources.code_lookup.where((F.col("domain") == domain) & (status == "A"))
               .orderBy("code", F.col("label").asc_nulls_last()).select(label.alias("l")).first())
        return None if row is None else row["l"]
    return {"provision_type": first_label("provision_type", True),
            "product_type": first_label("product_category", False)}


def provision_report_filtered_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    sources = load_sources(spark, sf_dir)
    return provision_report(sources, **default_filters(sources))


def service_subtree_lines(lines: DataFrame, paths: DataFrame, service_id: int) -> DataFrame:
    """Report rows for one service and everything below it, regrouped on those lines only.

    Subtree members are the services whose id path holds ``service_id`` as a
    whole element; the path test runs on the (small) paths table and the
    lines are semi-joined to the resulting ids.
    """
    element = F.array_contains(F.split(F.col("id_path"), " -> "), F.lit(str(service_id)))
    members = paths.where(element).select("service_id").union(
        paths.sparkSession.range(1).select(F.lit(service_id).cast("bigint").alias("service_id")))
    chosen = lines.join(members.distinct(), "service_id", "left_semi")
    return report_from_lines(chosen.select(*LINE_COLUMNS))


def default_subtree_root(sources: Sources, paths: DataFrame) -> int | None:
    """Example subtree: the root service with the smallest id."""
    row = paths.where(~F.col("id_path").contains(" -> ")).agg(F.min("service_id")).first()
    return row[0]


def service_subtree_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    sources = load_sources(spark, sf_dir)
    paths = service_paths(sources.service, sources.service_history)
    lines = provision_lines(sources, build_dimensions(sources, paths))
    return service_subtree_lines(lines, paths, default_subtree_root(sources, paths))


def option_text_per_record(sources: Sources, paths: DataFrame | None = None) -> DataFrame:
    """``(record_id, option_text)`` for every decoded fact row, fan-out kept."""
    dims = build_dimensions(sources, paths, dedupe_products=False)
    return decode_facts(sources.provision_history, dims).select("record_id", "option_text")


def render_option_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return option_text_per_record(load_sources(spark, sf_dir))


def store_keyed_staging(staging: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Create the declared staging table if absent (keeping rows already there), then add
    the new rows range-partitioned and sorted by record id.

    Returns the table and the violations of its declared rules, which are
    also written beside it, in a new folder for each load.
    """
    spark = staging.sparkSession
    declared = StructType.fromDDL(STAGING_SCHEMA)
    ensure_table(spark, path, declared)
    typed = staging.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    write_clustered(typed, path, ["record_id"], mode="append")
    table = spark.read.schema(declared).parquet(path)
    violations = f"{path}_violations/v{new_version()}"
    check_staging_contract(table).where("violations > 0").write.parquet(violations)
    return table, spark.read.parquet(violations)


def keyed_staging_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    with staging_rows(load_sources(spark, sf_dir), by_record=True) as staging:
        return store_keyed_staging(staging, f"{_scratch(spark, 'staging')}/keyed_staging")[0]


def final_export_sorted_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Builds the final report and writes it in reading order with display names."""
    # Lines rest on disk, so that no task holds them, their groups and the sorted rows at once.
    with kept_on_disk(_report_inputs(spark, sf_dir)[1]) as lines:
        return write_in_order(final_export_sorted(report_from_lines(lines)),
                              f"{_scratch(spark, 'export')}/final_options")


def lines_export_sorted_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return write_in_order(provision_lines_in_order(load_sources(spark, sf_dir)),
                          f"{_scratch(spark, 'export')}/provision_lines")


# --- the same results in SQL ------------------------------------------------

def _active(c: str) -> str:
    return f"upper(rtrim({c}, ' ')) = 'A'"


def _label_join(alias: str, domain: str, code: str, trimmed: bool = False) -> str:
    status = f"upper(trim({alias}.status, ' ')) = 'A'" if trimmed else _active(f"{alias}.status")
    return (f"LEFT JOIN code_lookup {alias} ON {alias}.domain = '{domain}' "
            f"AND {alias}.code = f.{code} AND {status}")


def _phrase_sql(kind: str, single: str, low: str, high: str, unit: str, incr: str,
                text: str) -> str:
    return f"""CASE {kind}
      WHEN 1 THEN CASE WHEN {single} IS NOT NULL
                       THEN concat_ws(' ', CAST({single} AS VARCHAR), {unit}) END
      WHEN 2 THEN CASE WHEN {low} IS NOT NULL AND {high} IS NOT NULL
                       THEN concat_ws(' ', CAST({low} AS VARCHAR), 'to', CAST({high} AS VARCHAR),
                                      {unit}, 'by ' || CAST({incr} AS VARCHAR)) END
      WHEN 3 THEN {text} END"""


_VALUE_PHRASE = _phrase_sql("f.value_type_code", "f.value", "f.value_min", "f.value_max",
                            "vu.label", "f.value_increment", "vt.label")
_PERIOD_PHRASE = _phrase_sql("f.period_type_code", "f.period_number", "f.period_min",
                             "f.period_max", "pu.label", "f.period_increment", "ptx.label")
_PARTS = ["lt.label", "trim(pv.label, ' ')", "q.label", f"({_VALUE_PHRASE})",
          f"'per ' || ({_PERIOD_PHRASE})", "ap.label", "dp.label"]
OPTION_TEXT_SQL = (f"CASE WHEN coalesce({', '.join(_PARTS)}) IS NULL THEN NULL "
                   f"ELSE concat_ws(' ', {', '.join(_PARTS)}) END")

PRODUCT_TYPE_LABELS_SQL = f"""
SELECT t.code, c.label AS product_type
FROM product_type t
LEFT JOIN code_lookup c ON c.domain = 'product_category' AND c.code = t.category_code
  AND {_active('c.status')}
WHERE {_active('t.status')}
"""


def decoded_facts_sql(option_text: str) -> str:
    """Every decoded fact row with its record id, labels and codes; no deduplication."""
    return f"""
SELECT f.*, tt.label AS template_type, pt.product_type,
  trim(sp.name_path, ' ') AS service_name, trim(nw.label, ' ') AS network_name,
  trim(pv.label, ' ') AS provision_type, q.label AS qualifier, lt.label AS line_type,
  vr.label AS value_relativity, vu.label AS value_unit,
  CAST(f.value AS VARCHAR) AS value_string, vt.label AS value_text,
  ap.label AS applies_to, dp.label AS depends_on, sl.label AS standardization_level,
  vty.label AS value_type, pty.label AS period_type, pu.label AS period_unit,
  ptx.label AS period_text, {option_text} AS option_text
FROM provision_history f
JOIN product p ON p.product_id = f.product_id
JOIN product_history ph ON ph.product_id = f.product_id AND {_active('ph.status')}
JOIN code_lookup tt ON tt.domain = 'template_type' AND tt.code = ph.template_code
  AND {_active('tt.status')}
LEFT JOIN ({PRODUCT_TYPE_LABELS_SQL}) pt ON pt.code = p.product_type_code
LEFT JOIN (SELECT DISTINCT service_id, name_path FROM ({SERVICE_PATHS_SQL}) x) sp
  ON sp.service_id = f.service_id
{_label_join('nw', 'network', 'network_code')}
{_label_join('pv', 'provision_type', 'provision_type_code', trimmed=True)}
{_label_join('q', 'qualifier', 'qualifier_code')}
{_label_join('lt', 'line_type', 'line_type_code')}
{_label_join('sl', 'standardization_level', 'standardization_level_code')}
{_label_join('vty', 'value_type', 'value_type_code')}
{_label_join('vr', 'value_relativity', 'value_relativity_code')}
{_label_join('vu', 'value_unit', 'value_unit_code')}
{_label_join('pty', 'period_type', 'period_type_code')}
{_label_join('pu', 'period_unit', 'period_unit_code')}
{_label_join('ap', 'relationship', 'applies_to_code')}
{_label_join('dp', 'relationship', 'depends_on_code')}
LEFT JOIN text_lookup vt ON vt.kind = 'value' AND vt.set_id = f.value_text_set_id
  AND vt.value_id = f.value_text_id AND {_active('vt.status')}
LEFT JOIN text_lookup ptx ON ptx.kind = 'period' AND ptx.set_id = f.period_text_set_id
  AND ptx.value_id = f.period_text_id AND {_active('ptx.status')}
WHERE {_active('f.status')}
"""


def provision_lines_sql(decoded_sql: str) -> str:
    return f"SELECT DISTINCT {', '.join(LINE_COLUMNS)} FROM ({decoded_sql}) d"


DECODED_FACTS_SQL = decoded_facts_sql(OPTION_TEXT_SQL)
PROVISION_LINES_SQL = provision_lines_sql(DECODED_FACTS_SQL)

_KEYS = ", ".join(GROUP_KEYS)


def option_groups_sql(lines_sql: str, sep: str = "") -> str:
    return f"""
SELECT {_KEYS},
  coalesce(string_agg(coalesce(option_text, ''), '{sep}'
    ORDER BY applies_to_order ASC NULLS FIRST, coalesce(option_text, '') ASC), '') AS options
FROM ({lines_sql}) l
GROUP BY {_KEYS}
"""


def final_options_sql(lines_sql: str, mode: str = SENTINEL, sep: str = "") -> str:
    end = ("coalesce(l.effective_to, TIMESTAMP '1900-01-01') = "
           "coalesce(g.effective_to, TIMESTAMP '1900-01-01')" if mode == SENTINEL
           else "l.effective_to IS NOT DISTINCT FROM g.effective_to")
    cols = ", ".join("g.options" if c == "options" else f"l.{c}" for c in FINAL_COLUMNS)
    return f"""
WITH lines AS ({lines_sql})
SELECT {cols}
FROM lines l JOIN ({option_groups_sql('SELECT * FROM lines', sep)}) g
  ON l.product_id = g.product_id AND l.applies_to_id = g.applies_to_id
 AND l.provision_type = g.provision_type AND l.effective_from = g.effective_from AND {end}
"""


OPTION_GROUPS_SQL = option_groups_sql(PROVISION_LINES_SQL)
FINAL_OPTIONS_SQL = final_options_sql(PROVISION_LINES_SQL, SENTINEL)
FINAL_OPTIONS_NULL_SAFE_SQL = final_options_sql(PROVISION_LINES_SQL, NULL_SAFE)
LINES_EXPORT_SORTED_SQL = PROVISION_LINES_SQL
FINAL_EXPORT_SORTED_SQL = FINAL_OPTIONS_SQL
PROVISION_REPORT_SQL = FINAL_OPTIONS_SQL

_FIRST_PROVISION_TYPE = ("(SELECT trim(label, ' ') FROM code_lookup WHERE domain = 'provision_type' "
                         "AND upper(trim(status, ' ')) = 'A' ORDER BY code, label NULLS LAST LIMIT 1)")
_FIRST_CATEGORY = ("(SELECT label FROM code_lookup WHERE domain = 'product_category' "
                   f"AND {_active('status')} ORDER BY code, label NULLS LAST LIMIT 1)")
PROVISION_REPORT_FILTERED_SQL = final_options_sql(
    f"SELECT * FROM ({PROVISION_LINES_SQL}) x WHERE provision_type = {_FIRST_PROVISION_TYPE} "
    f"AND product_type = {_FIRST_CATEGORY}")

SERVICE_SUBTREE_LINES_SQL = final_options_sql(f"""
SELECT * FROM ({PROVISION_LINES_SQL}) x
WHERE service_id IN (
  SELECT service_id FROM ({SERVICE_PATHS_SQL}) p
  WHERE list_contains(string_split(id_path, ' -> '), (
    SELECT CAST(min(service_id) AS VARCHAR) FROM ({SERVICE_PATHS_SQL}) r
    WHERE NOT contains(id_path, ' -> ')))
  UNION ALL
  SELECT min(service_id) FROM ({SERVICE_PATHS_SQL}) r WHERE NOT contains(id_path, ' -> '))
""")

RENDER_OPTION_TEXT_SQL = f"SELECT record_id, option_text FROM ({DECODED_FACTS_SQL}) d"

KEYED_STAGING_SQL = f"""
WITH decoded AS ({DECODED_FACTS_SQL}),
groups AS ({option_groups_sql(PROVISION_LINES_SQL)})
SELECT {', '.join('g.options' if c == 'options' else f'd.{c}' for c in STAGING_COLUMNS)}
FROM decoded d LEFT JOIN groups g
  ON d.product_id = g.product_id AND d.applies_to_id = g.applies_to_id
 AND d.provision_type = g.provision_type AND d.effective_from = g.effective_from
 AND coalesce(d.effective_to, TIMESTAMP '1900-01-01') =
     coalesce(g.effective_to, TIMESTAMP '1900-01-01')
"""


__all__ = [
    "NULL_SAFE", "SENTINEL", "STAGING_CODE_COLUMNS", "build_dimensions", "decode_facts",
    "final_options", "keyed_staging", "option_groups", "provision_lines", "provision_report",
    "load_sources",
]
