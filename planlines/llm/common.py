"""Pieces that several of the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text of a document; a null text counts as empty."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Tells documents apart even where an id is null or used twice.

    Rows that agree in both id and text are one document.
    """
    return F.struct(docs["doc_id"].alias("id"), F.xxhash64(text_of(docs)).alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only, so that the result does not depend on a locale."""
    return F.translate(text, UPPER, UPPER.lower())


def remainder_is(doc_id: Column, divisor: int, wanted: int) -> Column:
    """Whether the CRC-32 of the id's text leaves ``wanted``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor == wanted, F.lit(False))
