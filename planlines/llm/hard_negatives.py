"""Hard negatives for contrastive training, scored in full with subset-sum tables.

Vectors are rounded down to whole numbers.  For each anchor and each group of
eight dimensions a table holds the sums of all 256 subsets of the anchor's
components.  Another vector is stored as its bit planes, eight dimensions to a
byte, so that each byte looks up one subset sum; the planes' sums, shifted by
their place, add up to the exact inner product.

Every anchor meets every row once: rows of its own label in the search for
positives, all others in the search for negatives.  Both searches work on tiles
of a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlines.session import default_parallelism
from planlines.sources.tables import cut_lineage

POSITIVES = 5
NEGATIVES = 10
# Negatives score between these percentages of the positive's score.
LEAST, MOST = 30, 90
SCALE = 256
# The most anchors, and bytes of packed rows, that one task holds; fewer rows aren't worth a tile.
ANCHOR_TILE = 4096
ROW_TILE_BYTES = 8 << 20
LEAST_ROW_TILE = 2048
# Anchors and rows that are scored in one go, so that the sums stay in the processor's cache.
ANCHOR_BLOCK, ROW_BLOCK = 128, 2048


def eights(vectors: np.ndarray) -> np.ndarray:
    """The components in groups of eight, filled up with zeros."""
    groups = -(-vectors.shape[1] // 8)
    filled = np.zeros((len(vectors), groups * 8), np.int64)
    filled[:, :vectors.shape[1]] = vectors
    return filled.reshape(len(vectors), groups, 8)


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """For each row and plane one byte per group of eight dimensions; the last plane holds the signs."""
    grouped = eights(vectors)
    bits = [(grouped >> plane & 1).astype(np.uint8) for plane in range(planes)]
    return np.stack([np.packbits(b, axis=2, bitorder="little")[:, :, 0] for b in bits], axis=1)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each group of dimensions and each byte, the anchors' sums over the bits that are set."""
    grouped = eights(anchors).transpose(1, 2, 0).astype(kind)
    tables = np.zeros((len(grouped), 256, len(anchors)), kind)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + grouped[:, bit:bit + 1]
    return tables


def inner_products(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Exact scores, one row for each anchor and one column for each packed vector."""
    out = np.empty((tables.shape[2], len(packed)), tables.dtype)
    for at in range(0, len(packed), ROW_BLOCK):
        block = packed[at:at + ROW_BLOCK]
        found = np.empty((len(block), tables.shape[2]), tables.dtype)
        total = np.zeros_like(found)
        for plane in reversed(range(packed.shape[1])):
            for group, table in enumerate(tables):
                np.take(table, block[:, plane, group], axis=0, out=found, mode="clip")
                total += found
            if plane == packed.shape[1] - 1:
                np.negative(total, out=total)  # the sign's place counts below zero
            if plane:
                total *= 2
        out[:, at:at + ROW_BLOCK] = total.T
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores stand, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], ~scores[at]))[:k]]


def scored_blocks(anchors: pd.DataFrame, rows: pd.DataFrame, planes: int, kind: type
                  ) -> Iterator[tuple[pd.Series, np.ndarray]]:
    """Each anchor with its scores of all rows of the tile."""
    width = len(anchors["vector"].iloc[0])
    packed = np.frombuffer(b"".join(rows["packed"]), np.uint8).reshape(len(rows), planes, -(-width // 8))
    for at in range(0, len(anchors), ANCHOR_BLOCK):
        block = anchors.iloc[at:at + ANCHOR_BLOCK]
        scores = inner_products(subset_sums(np.stack(block["vector"]), kind), packed)
        yield from zip(block.itertuples(index=False), scores)


def whole_numbers(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """One row for each usable id, with its components times ``scale`` rounded down."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(whole.alias("vector"), F.col("label"))).alias("row"), F.max(is_anchor).alias("asks"))
            .select("vec_id", "row.*", "asks", F.size("row.vector").alias("width")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the score band.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  An anchor's
    positives are its ``positives`` best other rows of the same label.  Their
    negatives score from ``least`` to ``most`` percent of the positive; a
    positive below zero has none.  Ties go to the smaller id.

    Rows with a null id or label take no part, nor do vectors that are null,
    empty or not finite; only vectors of one length are compared.  Repeated
    ids count once, by their smallest vector, then label.  An empty table
    gives no rows.  Scores must fit a long.
    """
    size = F.array_max(F.transform("vector", F.abs))
    rows, seen = cut_lineage(whole_numbers(vectors, is_anchor, scale), F.count("*").alias("rows"),
                             F.count_if("asks").alias("anchors"), F.max("width").alias("width"),
                             F.max(size).alias("largest"))
    width, largest = seen["width"] or 1, seen["largest"] or 0
    planes = min(largest.bit_length() + 1, 64)
    # Sums that are doubled plane by plane stay below this; beyond it, 64 bits wrap round to the exact score.
    kind = np.int32 if width * largest * (largest + 1) * 4 < 2**31 else np.int64

    fit = max(1, ROW_TILE_BYTES // (planes * -(-width // 8)))
    cores = default_parallelism(vectors.sparkSession)
    across = max(-(-seen["rows"] // fit), min(cores, -(-seen["rows"] // LEAST_ROW_TILE)), 1)
    down = max(-(-seen["anchors"] // ANCHOR_TILE), 1)
    lot = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [bit_planes(x[None], planes).tobytes() for x in batch.pop("vector")]
            yield batch.assign(packed=packed)

    kept = ["vec_id", "label", "width"]
    label = rows.schema["label"].dataType.simpleString()
    packed = (rows.select(*kept, "vector")
              .mapInPandas(pack, f"vec_id long, label {label}, width int, packed binary")
              .withColumn("across", lot(across)).withColumn("down", each(down)))
    anchors = rows.where("asks").select(*kept, "vector").withColumn("down", lot(down))

    def meet(asked: DataFrame, keys: list[str], search: Callable, schema: str) -> DataFrame:
        keys = ["across", "down", "width", *keys]
        return (asked.withColumn("across", each(across)).groupBy(*keys)
                .cogroup(packed.groupBy(*keys)).applyInPandas(search, schema))

    def nearest_of_label(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(offered):
            ids = offered["vec_id"].to_numpy()
            for anchor, scores in scored_blocks(asked, offered, planes, kind):
                for i in best(scores, ids, positives + 1):
                    if ids[i] != anchor.vec_id:
                        out.append((anchor.vec_id, ids[i], scores[i]))
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def nearest_in_band(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(offered):
            ids, labels = offered["vec_id"].to_numpy(), offered["label"].to_numpy()
            for anchor, scores in scored_blocks(asked, offered, planes, kind):
                bands = [(p["positive_id"], int(p["positive_score"])) for p in anchor.positives]
                bands = [(i, s, -(-least * s // 100), most * s // 100) for i, s in bands]
                near = np.flatnonzero((scores >= min(b[2] for b in bands)) & (scores <= max(b[3] for b in bands))
                                      & (labels != anchor.label))
                for positive, score, low, high in bands:
                    fit = near[(scores[near] >= low) & (scores[near] <= high)]
                    for i in fit[best(scores[fit], ids[fit], negatives)]:
                        out.append((anchor.vec_id, positive, score, ids[i], scores[i]))
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score",
                                          "negative_id", "negative_score"])

    def first(found: DataFrame, keys: list[str], role: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{role}_score"), f"{role}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = meet(anchors, ["label"], nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    chosen = (first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = meet(anchors.join(chosen, "vec_id"), [], nearest_in_band,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
