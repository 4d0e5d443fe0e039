"""Mixing sources to target weights along a curriculum.

Each source has a weight that moves evenly from a first to a last value while
training goes on.  Its integral gives the source's share of the training
words.  Within a source, documents stand in a fixed random order; the words
before a document say how much demand must have built up before it is used,
and inverting the source's cumulative demand turns that into a position
between 0 and 1.  Sorting by position gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlines.llm.common import WORD, read, text_of
from planlines.sources.tables import cut_lineage

# Weight at the start and at the end of training, for the first, second, third source
# in order, then repeating.  Their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (1.0, 3.0), (1.0, 1.0))
SHARE = 1.5
MOST = 2.0
BUCKETS = 1024


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Words to take from each source, from rows of (``source_key``, ``source_size``).

    Sources share ``share`` times all words by their mean weight.  None gives
    more than ``most`` times its size; what it can't give, the others share by
    weight.  In order of size per weight, the sources that reach their limit
    come first, so one pass over running sums finds the common level.
    """
    rank = F.row_number().over(Window.orderBy("source_key")) - 1
    pick = lambda i: F.element_at(F.array(*(F.lit(float(s[i])) for s in schedules)),
                                  (F.col("rank") % len(schedules) + 1).cast("int"))
    by_need = Window.orderBy("need", "source_key")
    ahead = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.col("total") * share - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("rank", rank)
            .withColumn("first_weight", pick(0)).withColumn("last_weight", pick(1))
            .withColumn("weight", (F.col("first_weight") + F.col("last_weight")) / 2)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("need", F.col("limit") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", level)
            # The level of the first source that stays under its limit holds for all.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("need"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"),
                                                              F.col("limit"))))
            .select("source_key", "source_size", "first_weight", "last_weight", "target"))


def mix(docs: DataFrame, size: Column, schedules=SCHEDULES, share: float = SHARE,
        most: float = MOST, buckets: int = BUCKETS) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with what the mix takes of it and when.

    ``taken`` counts words, repeats included; the last document that a source
    gives is cut where its target is reached.  ``positions`` has a number
    between 0 and 1 for each time the document is used.  Null sources form
    one source, ordered last.  Rows that share an id count one by one.
    """
    rows = docs.select(
        F.struct("*").alias("row"), size.cast("long").alias("size"),
        F.when(docs["source"].isNull(), "b").otherwise(F.concat(F.lit("a"), docs["source"].cast("string")))
        .alias("source_key"),
        F.xxhash64("doc_id").alias("draw"))
    # A source of any size is dealt into buckets of the random order, and only the
    # buckets' totals are summed up along the whole source.
    rows = rows.withColumn("bucket", F.shiftrightunsigned("draw", 64 - int(math.log2(buckets))))
    totals, _ = cut_lineage(rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("words")))
    along = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source_key", "bucket",
                           F.coalesce(F.sum("words").over(along), F.lit(0)).alias("bucket_start"))
    targets = source_targets(totals.groupBy("source_key").agg(F.sum("words").alias("source_size")),
                             schedules, share, most)
    within = (Window.partitionBy("source_key", "bucket").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.withColumn("upto", F.sum("size").over(within))
              .join(starts.join(targets, "source_key"), ["source_key", "bucket"])
              .withColumn("start", F.col("bucket_start") + F.col("upto") - F.col("size")))
    begin = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)),
                        lambda k: k * F.col("source_size") + F.col("start"))
    goal = F.floor(F.col("target") + 0.5)
    begin = F.filter(begin, lambda b: b < goal)
    mean = (F.col("first_weight") + F.col("last_weight")) / 2

    def position(b: Column) -> Column:
        # Where the integral of the weight reaches the share b / target of its whole.
        need = b / F.col("target") * mean
        slope = F.col("last_weight") - F.col("first_weight")
        return 2 * need / (F.col("first_weight") + F.sqrt(
            F.greatest(F.col("first_weight") ** 2 + 2 * slope * need, F.lit(0.0))))

    taken = F.aggregate(begin, F.lit(0).cast("long"),
                        lambda s, b: s + F.least(F.col("size"), goal - b).cast("long"))
    return placed.select("row", "size", "source_size", "target", taken.alias("taken"),
                         F.transform(begin, position).alias("positions"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in the order of first use."""
    docs = read(spark, folder, "documents")
    sized, _ = cut_lineage(docs.select("doc_id", "source", word_count(text_of(docs)).alias("size")))
    mixed = mix(sized, F.col("size"))
    return (mixed.select("row.doc_id", "size", "source_size", "target", "taken",
                         F.get("positions", F.lit(0)).alias("position"))
            .repartitionByRange(F.col("position").asc_nulls_last(), "doc_id")
            .sortWithinPartitions(F.col("position").asc_nulls_last(), "doc_id"))


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order; one that is used twice appears twice, at both places.

    A document at which its source reaches the target stays whole if at least
    half of it was wanted.  One without words is used once, unless its source has none.
    """
    mixed = mix(docs, word_count(text_of(docs)))
    whole = F.floor(F.col("taken") / F.greatest(F.col("size"), F.lit(1)) + 0.5).cast("int")
    uses = F.when(F.col("size") == 0, F.slice("positions", 1, 1)).otherwise(
        F.slice("positions", F.lit(1), whole))
    return (mixed.select("row", F.explode(uses).alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select("row.*"))
