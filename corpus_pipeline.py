"""From raw web documents to packed training windows.

Each stage takes the documents that the one before it kept, and its result
is written before the next one starts, so a failed run can resume there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planlines.llm.common import read
from planlines.llm.mixing import mix_documents
from planlines.llm.near_duplicates import drop_near_duplicates
from planlines.llm.packing import pack_documents
from planlines.llm.quality import keep_good_documents
from planlines.llm.repeated_lines import drop_repeated_lines
from planlines.sources.tables import cut_lineage

STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = cut_lineage(stage(spark, docs, sf_dir))
    return docs
