"""Exact duplicates by deterministic block naming.

Each normalised text is cut into blocks of a fixed size.  Distinct blocks are
sorted, and a block's place in that order is its integer name.  Adjacent
names are paired and the pairs named in the same way, until one name is left
for each document.  Equal names mean equal texts, with no chance of a
collision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.llm.common import SPACE, document_key, read, text_of
from planlines.sources.tables import cut_lineage

BLOCK_BYTES = 8192


def without_space(text: Column) -> Column:
    return F.regexp_replace(text, SPACE, "")


def name_in_order(rows: DataFrame, *key: str) -> DataFrame:
    """Distinct values of ``key`` with an integer ``name`` each, rising in sort order."""
    ordered = rows.select(*key).distinct().repartitionByRange(*key).sortWithinPartitions(*key)
    # Once written, names stay: a lost executor can't number them anew.
    return cut_lineage(ordered.withColumn("name", F.monotonically_increasing_id()))[0]


def block_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block: document ``doc``, its ``last`` block's place, ``place`` and ``name``.

    Blocks are sorted by digest, then by content.  The content has to travel
    for a digest only if two different blocks share it, which one pass over
    all blocks finds out.
    """
    blocks = docs.select(document_key(docs).alias("doc"),
                         F.encode(without_space(text_of(docs)), "UTF-8").alias("bytes"))
    last = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int") - 1
    blocks = (blocks.select("doc", "bytes", last.alias("last"))
              .select("doc", "last", "bytes", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("place"))
              .select("doc", "last", "place",
                      F.substring("bytes", F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block"))
              .withColumn("digest", F.xxhash64("block")))
    shared, _ = cut_lineage(blocks.groupBy("digest").agg(F.min("block").alias("a"), F.max("block").alias("b"))
                            .where("a <> b").select("digest"))
    if shared.isEmpty():
        blocks = blocks.select("doc", "last", "place", "digest", F.lit(None).cast("binary").alias("content"))
    else:
        blocks = (blocks.join(shared.withColumn("shared", F.lit(True)), "digest", "left")
                  .select("doc", "last", "place", "digest", F.when(F.col("shared"), F.col("block")).alias("content")))
    blocks, _ = cut_lineage(blocks)
    names = name_in_order(blocks, "digest", "content")
    same = (blocks["digest"] == names["digest"]) & blocks["content"].eqNullSafe(names["content"])
    return blocks.join(names, same).select("doc", "last", "place", "name")


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The identity (``level``, ``name``) of each document's normalised text."""
    rows, found = cut_lineage(block_names(docs, block_bytes), F.max("last").alias("last"))
    level, done = 0, rows.where("last = 0").select("doc", F.lit(0).alias("level"), "name")
    longest = found["last"] or 0
    while longest:
        level, longest = level + 1, longest // 2
        pairs, _ = cut_lineage(
            rows.where("last > 0").groupBy("doc", F.shiftright("last", 1).alias("last"),
                                           F.shiftright("place", 1).alias("place"))
            .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
                 # Names start at 0, so -1 can stand for a missing second half.
                 F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b")))
        rows = pairs.join(name_in_order(pairs, "a", "b"), ["a", "b"]).select("doc", "last", "place", "name")
        done = done.unionByName(rows.where("last = 0").select("doc", F.lit(level).alias("level"), "name"))
    return done


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal if they agree without white space; null counts as empty.
    Of equal texts the one with the most characters stays, then the smallest
    id (a null id last).  Rows that agree in id and text are one document.
    """
    marks = docs.select(document_key(docs).alias("doc"), F.length(text_of(docs)).alias("chars"),
                        F.sha2(F.encode(without_space(text_of(docs)), "UTF-8"), 256).alias("text_sha256"))
    named, _ = cut_lineage(text_identities(docs, block_bytes).distinct()
                           .join(marks.dropDuplicates(["doc"]), "doc"))
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc.id").isNull().alias("no_id"),
                          F.col("doc.id").alias("id"), F.col("doc.text").alias("text")))
    groups = named.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        F.col("doc.id").alias("doc_id"), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("doc.id").eqNullSafe(F.col("best.id")) & (F.col("doc.text") == F.col("best.text"))).alias("kept"),
        "text_sha256")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
