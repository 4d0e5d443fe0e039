"""Decoding codes to labels.

Code tables are tiny compared with the fact, so they are broadcast, but only
after their size has been measured: all lookups of a table are slices of it, so
the bytes of the whole table bound them.  Larger ones fall back to a shuffled
join that AQE may still convert at run time.  Product and service dimensions grow with
the data and are never hinted.

Every lookup filters the dimension to active rows *before* the join (the test
belongs to the join, not to the result), so a missing or inactive code gives
NULL and keeps the row, and several active labels for one code multiply it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlines.functions.status import is_active, is_active_trimmed
from planlines.session import max_broadcast_bytes

# What a row takes in memory besides its text.
ROW_BYTES = 64


@dataclass(frozen=True)
class CodeLookup:
    """One single-key lookup: fact code column -> label column via a domain."""

    code_column: str
    domain: str
    label: str
    trimmed_status: bool = False
    trim_label: bool = False


# The single-key code lookups of a provision row, in report order.
PROVISION_CODE_LOOKUPS = [
    CodeLookup("network_code", "network", "network_name", trim_label=True),
    CodeLookup("provision_type_code", "provision_type", "provision_type",
               trimmed_status=True, trim_label=True),
    CodeLookup("qualifier_code", "qualifier", "qualifier"),
    CodeLookup("line_type_code", "line_type", "line_type"),
    CodeLookup("standardization_level_code", "standardization_level", "standardization_level"),
    CodeLookup("value_type_code", "value_type", "value_type"),
    CodeLookup("value_relativity_code", "value_relativity", "value_relativity"),
    CodeLookup("value_unit_code", "value_unit", "value_unit"),
    CodeLookup("period_type_code", "period_type", "period_type"),
    CodeLookup("period_unit_code", "period_unit", "period_unit"),
]

# One relationship table serves two roles.
RELATIONSHIP_LOOKUPS = [
    CodeLookup("applies_to_code", "relationship", "applies_to"),
    CodeLookup("depends_on_code", "relationship", "depends_on"),
]


@dataclass(frozen=True)
class TextLookup:
    """A two-part key lookup into the text values table."""

    kind: str
    set_column: str
    value_column: str
    label: str


PROVISION_TEXT_LOOKUPS = [
    TextLookup("value", "value_text_set_id", "value_text_id", "value_text"),
    TextLookup("period", "period_text_set_id", "period_text_id", "period_text"),
]


def table_bytes(df: DataFrame) -> int:
    """Roughly what a lookup table takes in memory: its texts and a fixed size for each row."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    return df.agg(F.coalesce(F.sum(sum(texts, F.lit(ROW_BYTES))), F.lit(0))).first()[0]


def bounded_broadcast(df: DataFrame, size: int, max_bytes: int) -> DataFrame:
    """Hint a broadcast only for a side of at most ``max_bytes``; ``size`` bounds it."""
    return F.broadcast(df) if size <= max_bytes else df


class Lookups:
    """Active label slices of the code tables, each table measured once."""

    def __init__(self, code_lookup: DataFrame, text_lookup: DataFrame, max_bytes: int | None = None):
        self.code_lookup = code_lookup
        self.text_lookup = text_lookup
        self.max_bytes = max_broadcast_bytes(code_lookup.sparkSession) if max_bytes is None else max_bytes
        self._code_bytes = table_bytes(code_lookup)
        self._text_bytes = table_bytes(text_lookup)

    def broadcast_codes(self, slice_df: DataFrame) -> DataFrame:
        """Hint a slice of the code table for broadcast; the table's size bounds it."""
        return bounded_broadcast(slice_df, self._code_bytes, self.max_bytes)

    def active_labels(self, domain: str, trimmed_status: bool = False) -> DataFrame:
        active = is_active_trimmed("status") if trimmed_status else is_active("status")
        return self.code_lookup.where((F.col("domain") == domain) & active).select("code", "label")

    def code(self, lookup: CodeLookup, prefix: str | None = None) -> DataFrame:
        """Active ``(code, label)`` pairs of a domain, named for one join."""
        prefix = prefix or lookup.label
        labels = self.active_labels(lookup.domain, lookup.trimmed_status)
        label = F.trim(F.col("label")) if lookup.trim_label else F.col("label")
        return self.broadcast_codes(labels.select(F.col("code").alias(f"_{prefix}_code"),
                                         label.alias(lookup.label)))

    def text(self, lookup: TextLookup) -> DataFrame:
        labels = self.text_lookup.where((F.col("kind") == lookup.kind) & is_active("status"))
        return bounded_broadcast(
            labels.select(F.col("set_id").alias(f"_{lookup.label}_set"),
                          F.col("value_id").alias(f"_{lookup.label}_value"),
                          F.col("label").alias(lookup.label)),
            self._text_bytes, self.max_bytes)


def lookup_active(df: DataFrame, lookups: Lookups, specs: list[CodeLookup]) -> DataFrame:
    """Left-join each code column to its active labels; misses give NULL."""
    for spec in specs:
        dim = lookups.code(spec)
        df = df.join(dim, F.col(spec.code_column) == F.col(f"_{spec.label}_code"), "left") \
               .drop(f"_{spec.label}_code")
    return df


def lookup_composite(df: DataFrame, lookups: Lookups, specs: list[TextLookup]) -> DataFrame:
    """Left-join each two-part key to its active text label; a NULL key part misses."""
    for spec in specs:
        dim = lookups.text(spec)
        cond = ((F.col(spec.set_column) == F.col(f"_{spec.label}_set"))
                & (F.col(spec.value_column) == F.col(f"_{spec.label}_value")))
        df = df.join(dim, cond, "left").drop(f"_{spec.label}_set", f"_{spec.label}_value")
    return df


def product_type_labels(product_type: DataFrame, lookups: Lookups) -> DataFrame:
    """``(code, product_type)``: active product types through their active category label."""
    types = product_type.where(is_active("status")).select(
        F.col("code").alias("_type_code"), "category_code")
    cats = lookups.active_labels("product_category").select(
        F.col("code").alias("_cat_code"), F.col("label").alias("product_type"))
    chain = types.join(cats, F.col("category_code") == F.col("_cat_code"), "left")
    return chain.select("_type_code", "product_type")


def lookup_chain(products: DataFrame, product_type: DataFrame, lookups: Lookups) -> DataFrame:
    """Product -> type -> category label; a miss or inactive row at either hop gives NULL."""
    types = product_type_labels(product_type, lookups)
    labels = bounded_broadcast(types, table_bytes(types), lookups.max_bytes)
    return (products.join(labels, F.col("product_type_code") == F.col("_type_code"), "left")
            .drop("_type_code"))


def template_labels(product: DataFrame, product_history: DataFrame,
                    lookups: Lookups) -> DataFrame:
    """``(product_id, template_type)`` for every active history row with an active label.

    No latest-version rule: two active templates give two rows.  Repeats are kept.
    """
    history = product_history.where(is_active("status")).select("product_id", "template_code")
    templates = lookups.broadcast_codes(lookups.active_labels("template_type").select(
        F.col("code").alias("_template_code"), F.col("label").alias("template_type")))
    return (product.select("product_id").join(history, "product_id")
            .join(templates, F.col("template_code") == F.col("_template_code"))
            .select("product_id", "template_type"))
