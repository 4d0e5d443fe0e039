"""Ordered string concatenation per group.

A group's string is the texts of its rows (NULL read as empty) sorted by an
order number (NULLs first) and then by the text itself, joined with a
separator.  Every row contributes, repeats included.

To keep a hot group from shipping all of its rows to one task, rows are first
pre-aggregated map-side to ``(group, order, text) -> copies``: identical texts
under one order number sit next to each other in the sorted result, so they
can be emitted as one repeated piece.  Only distinct pieces reach the final
aggregation, whose memory is then bounded by the length of the result string
itself rather than by the number of rows in the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ordered_concat(df: DataFrame, keys: list[str], text: str, order: str, sep: str = "",
                   out: str = "options") -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key value) with the concatenated text."""
    pieces = (df.select(*keys, F.col(order).alias("_order"),
                        F.coalesce(F.col(text), F.lit("")).alias("_text"))
              .groupBy(*keys, "_order", "_text").agg(F.count(F.lit(1)).alias("_copies")))
    if sep:
        # With a separator each copy is followed by it, and the last one is cut below.
        piece = F.expr(f"repeat(concat(_text, {_sql_str(sep)}), _copies)")
    else:
        piece = F.expr("repeat(_text, _copies)")
    agg = F.expr(
        "listagg(_piece, '') WITHIN GROUP (ORDER BY _order ASC NULLS FIRST, _text ASC)")
    grouped = (pieces.withColumn("_piece", piece).groupBy(*keys).agg(agg.alias(out)))
    if sep:
        grouped = grouped.withColumn(
            out, F.expr(f"substring({_quote(out)}, 1, length({_quote(out)}) - {len(sep)})"))
    return grouped


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
