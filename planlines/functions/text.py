"""Column expressions that build readable text.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation instead of round-tripping rows through Python.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = " -> "

# How a value or period type code is rendered: 1 single value, 2 range, 3 text.
DEFAULT_TYPE_KINDS: Mapping[int, str] = {1: "single", 2: "range", 3: "text"}


def trim_label(c: Column) -> Column:
    """Strip spaces (not tabs or other blanks) from both ends."""
    return F.trim(c)


def prepend_path(name: Column, path: Column, sep: str = PATH_SEPARATOR) -> Column:
    """``name + sep + path``; NULL if either side is NULL (unlike ``concat_ws``)."""
    return F.concat(name, F.lit(sep), path)


def decimal_to_text(c: Column, precision: int = 11, scale: int = 2) -> Column:
    """Print a decimal with its full scale: ``20.00``, ``0.50``."""
    return c.cast(f"decimal({precision},{scale})").cast("string")


def _join_parts(parts: list[Column]) -> Column:
    """Non-NULL parts joined by one space; NULL when every part is NULL."""
    return F.when(F.coalesce(*parts).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", *parts))


def _phrase(kind_code: Column, single: Column, low: Column, high: Column, unit: Column,
            increment: Column, text: Column, kinds: Mapping[int, str]) -> Column:
    by = F.when(increment.isNotNull(), F.concat(F.lit("by "), increment.cast("string")))
    single_phrase = F.when(single.isNotNull(), F.concat_ws(" ", single.cast("string"), unit))
    range_phrase = F.when(low.isNotNull() & high.isNotNull(),
                          F.concat_ws(" ", low.cast("string"), F.lit("to"),
                                      high.cast("string"), unit, by))
    by_kind = {"single": single_phrase, "range": range_phrase, "text": text}
    out = F.lit(None).cast("string")
    for code, kind in sorted(kinds.items(), reverse=True):
        out = F.when(kind_code == F.lit(code), by_kind[kind]).otherwise(out)
    return out


def option_text(line_type: Column, provision_type: Column, qualifier: Column,
                value_type_code: Column, value: Column, value_unit: Column,
                value_min: Column, value_max: Column, value_text: Column,
                value_increment: Column, period_type_code: Column, period_number: Column,
                period_unit: Column, period_min: Column, period_max: Column,
                period_text: Column, applies_to: Column, depends_on: Column,
                period_increment: Column, kinds: Mapping[int, str] = DEFAULT_TYPE_KINDS) -> Column:
    """Readable description of one provision line.

    The value phrase is ``<value> <unit>`` for a single value,
    ``<min> to <max> <unit> by <increment>`` for a range and the text label for
    a text value; the period phrase follows the same rule and is prefixed with
    ``per``.  NULL parts are left out; a line with no parts gets NULL.
    """
    value_phrase = _phrase(value_type_code, value, value_min, value_max, value_unit,
                           value_increment, value_text, kinds)
    period_phrase = _phrase(period_type_code, period_number, period_min, period_max,
                            period_unit, period_increment, period_text, kinds)
    parts = [line_type, trim_label(provision_type), qualifier, value_phrase,
             F.concat(F.lit("per "), period_phrase), applies_to, depends_on]
    return _join_parts(parts)


# The decoded columns a renderer receives, in the order :func:`option_text` takes them,
# followed by the period text set id, which the default wording does not use.
RENDER_INPUTS = [
    "line_type", "provision_type", "qualifier", "value_type_code", "value", "value_unit",
    "value_min", "value_max", "value_text", "value_increment", "period_type_code",
    "period_number", "period_unit", "period_min", "period_max", "period_text", "applies_to",
    "depends_on", "period_increment", "period_text_set_id",
]

Renderer = Callable[[Mapping[str, Column]], Column]


def default_renderer(columns: Mapping[str, Column],
                     kinds: Mapping[int, str] = DEFAULT_TYPE_KINDS) -> Column:
    """The default wording: :func:`option_text` over the named decoded columns."""
    return option_text(*[columns[name] for name in RENDER_INPUTS[:19]], kinds=kinds)


def render_option_text(kinds: Mapping[int, str] = DEFAULT_TYPE_KINDS,
                       renderer: Renderer | None = None,
                       stored: Mapping[str, str] | None = None) -> Column:
    """The option text of a decoded row, by ``renderer`` (default wording when unset).

    ``stored`` names the columns that hold an input as it is stored, where the
    column of its own name holds it as lines show it.

    A renderer maps the named decoded columns (:data:`RENDER_INPUTS`) to one
    Column, so any wording stays a native expression inside code generation.
    """
    columns = {name: F.col((stored or {}).get(name, name)) for name in RENDER_INPUTS}
    if renderer is None:
        return default_renderer(columns, kinds)
    return renderer(columns)
