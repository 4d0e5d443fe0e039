"""Small source tables built row by row for unit tests.

Every column a row does not mention is NULL, so a test states only what it
is about.  Dates are given as ``YYYY-MM-DD`` strings.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from planlines.sources.schemas import SOURCE_SCHEMAS
from planlines.sources.tables import Sources


def _value(field, value):
    if value is None:
        return None
    if isinstance(field.dataType, TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(field.dataType, DecimalType) and not isinstance(value, decimal.Decimal):
        return decimal.Decimal(str(value))
    return value


def table(spark: SparkSession, name_or_schema, rows: list[dict]) -> DataFrame:
    schema: StructType = (SOURCE_SCHEMAS[name_or_schema] if isinstance(name_or_schema, str)
                          else name_or_schema)
    for row in rows:
        unknown = set(row) - set(schema.fieldNames())
        assert not unknown, f"unknown columns {unknown}"
    data = [tuple(_value(f, row.get(f.name)) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def label_rows(domain: str, entries: list[tuple]) -> list[dict]:
    """``(code, label)`` or ``(code, label, status)`` tuples of one lookup domain."""
    out = []
    for entry in entries:
        code, label, *rest = entry
        out.append({"domain": domain, "code": code, "label": label,
                    "status": rest[0] if rest else "A"})
    return out


# One complete, consistent set of dimension rows: product 1 with template 'Plan',
# type 'Group', service 1 'Medical', and one active label for each code 1.
BASE_CODES = (
    label_rows("template_type", [(1, "Plan")])
    + label_rows("product_category", [(1, "Group")])
    + label_rows("network", [(1, " In Network ")])
    + label_rows("provision_type", [(1, " Copay ")])
    + label_rows("qualifier", [(1, "Adult")])
    + label_rows("line_type", [(1, "Benefit")])
    + label_rows("standardization_level", [(1, "Standard")])
    + label_rows("value_type", [(1, "Single"), (2, "Range"), (3, "Text")])
    + label_rows("value_relativity", [(1, "Fixed")])
    + label_rows("relationship", [(1, "After"), (2, "Before")])
    + label_rows("value_unit", [(1, "dollars")])
    + label_rows("period_type", [(1, "Single"), (2, "Range"), (3, "Text")])
    + label_rows("period_unit", [(1, "visit")])
)

BASE_FACT = {
    "record_id": 1, "product_id": 1, "provision_id": 100, "service_id": 1, "status": "A",
    "effective_from": "2020-01-01", "applies_to_id": 100, "applies_to_order": 1,
    "network_code": 1, "provision_type_code": 1, "qualifier_code": 1, "line_type_code": 1,
    "standardization_level_code": 1, "value_type_code": 1, "value_relativity_code": 1,
    "value_unit_code": 1, "period_type_code": 1, "period_unit_code": 1, "value": "20.00",
    "period_number": 1,
}


def sources(spark: SparkSession, facts: list[dict] | None = None,
            service: list[dict] | None = None, service_history: list[dict] | None = None,
            product: list[dict] | None = None, product_history: list[dict] | None = None,
            product_type: list[dict] | None = None, codes: list[dict] | None = None,
            texts: list[dict] | None = None) -> Sources:
    """A :class:`Sources` whose tables default to the consistent base rows above."""
    return Sources(
        table(spark, "provision_history", facts if facts is not None else [BASE_FACT]),
        table(spark, "service", service if service is not None
              else [{"service_id": 1, "parent_id": None, "structure_code": 1}]),
        table(spark, "service_history", service_history if service_history is not None
              else [{"service_id": 1, "name": "Medical", "status": "A",
                     "effective_from": "2019-01-01"}]),
        table(spark, "product", product if product is not None
              else [{"product_id": 1, "product_type_code": 1}]),
        table(spark, "product_history", product_history if product_history is not None
              else [{"product_id": 1, "template_code": 1, "status": "A",
                     "effective_from": "2019-01-01"}]),
        table(spark, "product_type", product_type if product_type is not None
              else [{"code": 1, "category_code": 1, "status": "A"}]),
        table(spark, "code_lookup", codes if codes is not None else BASE_CODES),
        table(spark, "text_lookup", texts if texts is not None else []),
    )


def fact(**changes) -> dict:
    row = dict(BASE_FACT)
    row.update(changes)
    return row
