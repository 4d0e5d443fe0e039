"""Declared schemas of the source tables and of the report tables.

Sources are read with these schemas instead of inferring them, so a file with
a drifting type fails at read time rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, LongType, ShortType, StringType,
                               StructField, StructType, TimestampNTZType)

BIGINT = LongType()
STRING = StringType()
TS = TimestampNTZType()
SMALLINT = ShortType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROVISION_HISTORY = _struct(
    ("record_id", BIGINT), ("product_id", BIGINT), ("provision_id", BIGINT),
    ("service_id", BIGINT), ("status", STRING), ("effective_from", TS),
    ("effective_to", TS), ("applies_to_id", BIGINT), ("applies_to_order", BIGINT),
    ("depends_on_id", BIGINT), ("depends_on_order", BIGINT),
    ("inter_dependent_id", BIGINT), ("limit_for_id", BIGINT),
    ("presentation_order", BIGINT), ("value", DecimalType(11, 2)),
    ("value_min", DecimalType(11, 2)), ("value_max", DecimalType(11, 2)),
    ("value_increment", DecimalType(14, 2)), ("period_number", SMALLINT),
    ("period_min", SMALLINT), ("period_max", SMALLINT),
    ("period_increment", DecimalType(5, 2)), ("value_text_set_id", BIGINT),
    ("value_text_id", BIGINT), ("period_text_set_id", BIGINT),
    ("period_text_id", BIGINT), ("network_code", BIGINT),
    ("provision_type_code", BIGINT), ("qualifier_code", BIGINT),
    ("line_type_code", BIGINT), ("standardization_level_code", BIGINT),
    ("value_type_code", BIGINT), ("value_relativity_code", BIGINT),
    ("applies_to_code", BIGINT), ("depends_on_code", BIGINT),
    ("value_unit_code", BIGINT), ("period_type_code", BIGINT),
    ("period_unit_code", BIGINT),
)

SERVICE = _struct(("service_id", BIGINT), ("parent_id", BIGINT), ("structure_code", BIGINT))
SERVICE_HISTORY = _struct(("service_id", BIGINT), ("name", STRING), ("status", STRING),
                          ("effective_from", TS))
PRODUCT = _struct(("product_id", BIGINT), ("product_type_code", BIGINT))
PRODUCT_HISTORY = _struct(("product_id", BIGINT), ("template_code", BIGINT),
                          ("status", STRING), ("effective_from", TS))
PRODUCT_SERVICE = _struct(("product_id", BIGINT), ("service_id", BIGINT))
PRODUCT_TYPE = _struct(("code", BIGINT), ("category_code", BIGINT), ("status", STRING))
CODE_LOOKUP = _struct(("domain", STRING), ("code", BIGINT), ("label", STRING),
                      ("status", STRING))
TEXT_LOOKUP = _struct(("kind", STRING), ("set_id", BIGINT), ("value_id", BIGINT),
                      ("label", STRING), ("status", STRING))
RUN_LOG = _struct(("run_id", BIGINT), ("step", STRING), ("ts", TS))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "provision_history": PROVISION_HISTORY,
    "service": SERVICE,
    "service_history": SERVICE_HISTORY,
    "product": PRODUCT,
    "product_history": PRODUCT_HISTORY,
    "product_service": PRODUCT_SERVICE,
    "product_type": PRODUCT_TYPE,
    "code_lookup": CODE_LOOKUP,
    "text_lookup": TEXT_LOOKUP,
    "run_log": RUN_LOG,
}

# The 41 columns of a provision line, in report order.
LINE_COLUMNS = [
    "product_id", "template_type", "product_type", "applies_to_order", "applies_to_id",
    "provision_id", "service_name", "network_name", "provision_type", "service_id",
    "status", "effective_from", "effective_to", "qualifier", "line_type",
    "value_relativity", "value_unit", "value_string", "value_min", "value_max",
    "period_increment", "value_text", "value_text_set_id", "applies_to", "depends_on",
    "standardization_level", "value_type", "period_type", "period_unit", "period_number",
    "period_text", "period_text_set_id", "period_min", "period_max", "value_increment",
    "depends_on_id", "depends_on_order", "inter_dependent_id", "limit_for_id",
    "presentation_order", "option_text",
]

# Keys of an option group: one options string per distinct combination.
GROUP_KEYS = ["product_id", "applies_to_id", "provision_type", "effective_from", "effective_to"]
GROUP_COLUMNS = GROUP_KEYS + ["options"]

# Final report: the first three line columns, the group's options, then the
# remaining line columns without the line's own option text.
FINAL_COLUMNS = LINE_COLUMNS[:3] + ["options"] + LINE_COLUMNS[3:40]

# Raw codes carried by the keyed staging table, in declared order.
STAGING_CODE_COLUMNS = [
    "network_code", "provision_type_code", "qualifier_code", "line_type_code",
    "standardization_level_code", "value_type_code", "value_relativity_code",
    "period_text_id", "applies_to_code", "depends_on_code", "value_text_id",
    "value_unit_code", "period_type_code", "period_unit_code",
]
STAGING_COLUMNS = ["record_id"] + LINE_COLUMNS + ["value", "options"] + STAGING_CODE_COLUMNS

# Types of the report's columns that aren't text, as the staging table declares them.
COLUMN_TYPES = {
    **dict.fromkeys(["period_number", "period_min", "period_max"], "smallint"),
    **dict.fromkeys(["value", "value_min", "value_max"], "decimal(11,2)"),
    **dict.fromkeys(["effective_from", "effective_to"], "timestamp_ntz"),
    **dict.fromkeys([c for c in STAGING_COLUMNS if c.endswith(("_id", "_order", "_code"))], "bigint"),
    "value_increment": "decimal(14,2)", "period_increment": "decimal(5,2)",
}
STAGING_SCHEMA = ", ".join(f"{c} {COLUMN_TYPES.get(c, 'string')}" for c in STAGING_COLUMNS)

# Staging rules: required columns and text length limits (characters).
STAGING_NOT_NULL = ["record_id", "product_id", "provision_id", "service_id", "status",
                    "effective_from"]
STAGING_MAX_LENGTHS = {
    "template_type": 150, "product_type": 150, "network_name": 150, "provision_type": 150,
    "qualifier": 150, "line_type": 150, "value_relativity": 150, "value_unit": 150,
    "applies_to": 150, "depends_on": 150, "standardization_level": 150, "value_type": 150,
    "period_type": 150, "period_unit": 150, "status": 1, "value_string": 50,
    "value_text": 100, "period_text": 100, "option_text": 250,
}

# Display names of the report columns, used only when exporting for people.
DISPLAY_NAMES = {
    "product_id": "Product Id", "template_type": "Template Type",
    "product_type": "Product Type", "options": "Options",
    "applies_to_order": "Applies To Order", "applies_to_id": "Applies To Id",
    "provision_id": "Provision Id", "service_name": "Service Name",
    "network_name": "Network Name", "provision_type": "Provision Type",
    "service_id": "Service Id", "status": "Status", "effective_from": "Effective From",
    "effective_to": "Effective To", "qualifier": "Qualifier", "line_type": "Line Type",
    "value_relativity": "Value Relativity", "value_unit": "Value Unit",
    "value_string": "Value", "value_min": "Value Min", "value_max": "Value Max",
    "period_increment": "Period Increment", "value_text": "Text Value",
    "value_text_set_id": "Text Value Set", "applies_to": "Applies To",
    "depends_on": "Depends On", "standardization_level": "Standardization Level",
    "value_type": "Value Type", "period_type": "Period Type", "period_unit": "Period Unit",
    "period_number": "Period Number", "period_text": "Period Text Value",
    "period_text_set_id": "Period Text Set", "period_min": "Period Min",
    "period_max": "Period Max", "value_increment": "Value Increment",
    "depends_on_id": "Depends On Id", "depends_on_order": "Depends On Order",
    "inter_dependent_id": "Inter Dependent Id", "limit_for_id": "Limit For Id",
    "presentation_order": "Presentation Order", "option_text": "Option Text",
}
