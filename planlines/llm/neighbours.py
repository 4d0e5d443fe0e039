"""Nearest neighbours by inner product, as a blocked matrix product over int8 tiles.

Vectors are rounded to int8.  The product of two tiles then gives every inner
product up to a known rounding error.  Pairs whose upper bound stays below
the k-th best lower bound can't be among the nearest, so only the others are
computed in full.  Heaps merge the tiles' results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.llm.common import read
from planlines.session import default_parallelism
from planlines.sources.tables import cut_lineage

NEAREST = 20
# What one task compares: a vector is copied once for each such tile of the other side.
QUERY_TILE = 16_384
CANDIDATE_TILE = 65_536
LEAST_TILE = 4096
# What it compares at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192


def usable_vector(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 rows, the step of each row, and the length of what rounding left out."""
    step = np.abs(vectors).max(1) / 127
    step[step == 0] = 1
    small = np.rint(vectors / step[:, None]).astype(np.int8)
    return small, step, np.linalg.norm(vectors - small * step[:, None], axis=1)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, quantised: tuple,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query in turn its ``k`` nearest rows of the block, with exact scores."""
    (qa, qs, qe), (va, vs, ve) = quantise(queries), quantised
    # Sums of int8 products are whole numbers that float32 holds exactly below 1,040 columns;
    # beyond that float64 does.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    rough = (qa.astype(kind) @ va.astype(kind).T) * qs[:, None] * vs
    # |q.v - q'.v'| <= |q| |v - v'| + |q - q'| |v'|, with a little for rounding in the sums.
    length = np.linalg.norm(vectors, axis=1)
    error = (np.linalg.norm(queries, axis=1)[:, None] * ve + qe[:, None] * (length + ve)) * 1.0001 + (
        1e-6 * np.abs(rough))
    rough[query_ids[:, None] == ids] = -np.inf
    for i, query_id in enumerate(query_ids):
        low = rough[i] - error[i]
        bar = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        left = np.flatnonzero((rough[i] + error[i] >= bar) & (ids != query_id))
        score = (vectors[left] * queries[i]).sum(1)
        order = nearest_first(score, ids[left], k)
        yield ids[left][order], score[order]


def nearest_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                    ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest rows of the tile, found block by block."""
    cuts = [slice(at, at + CANDIDATE_BLOCK) for at in range(0, len(ids), CANDIDATE_BLOCK)]
    blocks = [(vectors[cut], ids[cut], quantise(vectors[cut])) for cut in cuts]
    for at in range(0, len(query_ids), QUERY_BLOCK):
        block, block_ids = queries[at:at + QUERY_BLOCK], query_ids[at:at + QUERY_BLOCK]
        found = zip(*(list(nearest_in_block(block, block_ids, *rows, k)) for rows in blocks))
        for query_id, parts in zip(block_ids, found):
            near, scores = (np.concatenate(x) for x in zip(*parts))
            order = nearest_first(scores, near, k)
            yield query_id, near[order], scores[order]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEAREST,
                       query_tile: int = QUERY_TILE, candidate_tile: int = CANDIDATE_TILE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest rows.

    Ties go to the smaller id.  Vectors that are null, zero or not finite take
    no part, nor do rows without an id; only vectors of one length are
    compared.  Repeated ids count once, by their smallest vector.
    """
    usable = (vectors.where(usable_vector(F.col("embedding")) & F.col("vec_id").isNotNull())
              .select(F.col("vec_id").cast("long").alias("vec_id"),
                      F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")))
    usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.first("asks").alias("asks"))
    usable, found = cut_lineage(usable.withColumn("width", F.size("vector")),
                                F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    # Random tiles of about the stated size; every query tile meets every candidate tile once.
    # A small table still gives each core a tile.
    cores = default_parallelism(vectors.sparkSession)
    across = max(1, -(-found["rows"] // candidate_tile), min(cores, -(-found["rows"] // LEAST_TILE)))
    down = max(1, -(-found["queries"] // query_tile))
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = (usable.where("asks").withColumn("down", tile(down))
             .withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    offered = (usable.withColumn("across", tile(across))
               .withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "found": []})
        tops = nearest_in_tile(np.stack(queries["vector"]), queries["vec_id"].to_numpy(),
                               np.stack(rows["vector"]), rows["vec_id"].to_numpy(), k)
        out = [(q, [{"score": float(s), "vec_id": int(i)} for i, s in zip(ids, scores)]) for q, ids, scores in tops]
        return pd.DataFrame(out, columns=["query_id", "found"])

    tile_key = ["across", "down", "width"]
    tops = asked.groupBy(*tile_key).cogroup(offered.groupBy(*tile_key)).applyInPandas(
        search, "query_id long, found array<struct<score: double, vec_id: long>>")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows of a query stand together, so one heap is open at a time.
        query, heap = None, []

        def closed() -> list[tuple]:
            ranked = sorted(heap, reverse=True)
            return [(query, i, -v, s) for i, (s, v) in enumerate(ranked, 1)]

        for batch in batches:
            out = []
            for query_id, found in zip(batch["query_id"], batch["found"]):
                if query_id != query:
                    out += closed()
                    query, heap = query_id, []
                for x in found:
                    item = (x["score"], -x["vec_id"])
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    else:
                        heapq.heappushpop(heap, item)
            yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])
        yield pd.DataFrame(closed(), columns=["query_id", "rank", "vec_id", "score"])

    return (tops.repartition("query_id").sortWithinPartitions("query_id")
            .mapInPandas(merge, "query_id long, rank int, vec_id long, score double"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every twentieth one."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
