"""Removal of passages that occur more than once, byte by byte.

Every string of ``LENGTH`` bytes has an anchor: the shorter gram within it
whose digest is smallest.  Equal strings have equal anchors, so strings need
comparing only around anchors that recur.  The neighbouring strings with the
same anchor form a region, which settles most of them at once: if a region
recurs as a whole, all its strings do.  Only where an anchor recurs in
different regions are the strings themselves compared.

Merging suffix orders would need one pass over all bytes for each of the
``LENGTH`` characters that a match must have; anchors need one pass in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.llm.common import read, text_of
from planlines.sources.tables import cut_lineage

LENGTH = 200
GRAM = 64
CHUNK = 1 << 21
# Up to so many different regions around one anchor are compared in one task; the strings
# of larger groups are counted by Spark.
TOGETHER = 20_000
FACTORS = [np.uint64(x) for x in np.random.default_rng(3).integers(1 << 62, 1 << 63, 5, np.uint64) | np.uint64(1)]


def gram_digests(raw: np.ndarray, size: int) -> np.ndarray:
    """64-bit digest of the ``size`` (8 or more) bytes from each position on."""
    padded = np.concatenate([raw, np.zeros(16, np.uint8)])
    found = np.empty(len(raw) - 7, np.uint64)
    for i in range(8):
        part = found[i::8]
        part[:] = padded[i:i + 8 * len(part)].view("<u8")
    found = found * FACTORS[0]
    found ^= found >> np.uint64(31)
    found *= FACTORS[1]
    found ^= found >> np.uint64(29)
    reach = 8
    while reach < size:  # double the reach until it covers the gram
        step = min(reach, size - reach)
        found = found[:-step] * FACTORS[2] + found[step:] * FACTORS[3]
        found ^= found >> np.uint64(30)
        found *= FACTORS[4]
        found ^= found >> np.uint64(32)
        reach += step
    return found


def anchored_regions(raw: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Digest of each anchor and of its region, and the region's first and last string."""
    grams, width = gram_digests(raw, gram), length - gram + 1
    places = np.uint64((1 << 22) - 1)
    order = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)  # ties: the leftmost
    # Smallest value of every ``width`` neighbours, from running minima of blocks both ways.
    filled = np.concatenate([order, np.full(-len(order) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    left = np.minimum.accumulate(filled, 1).ravel()
    right = np.minimum.accumulate(filled[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(right[:len(grams) - width + 1], left[width - 1:len(grams)])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.concatenate([first[1:], [len(least)]]) - 1
    anchor = (least[first] & places).astype(np.int64)
    # The first and the last string together span the region.
    ends = gram_digests(raw, length)
    region = (ends[first] * FACTORS[0] + ends[last] * FACTORS[1]
              + (last - first).astype(np.uint64) * FACTORS[2] + (anchor - first).astype(np.uint64) * FACTORS[3])
    return grams[anchor], region, first, last


def find_regions(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part, took, found = batch.slice(at, 1024), [], []
                for i, text in enumerate(part.column(2)):
                    raw = np.frombuffer(text.as_buffer(), np.uint8) if text.as_buffer() else np.empty(0, np.uint8)
                    for start in range(0, len(raw) - length + 1, CHUNK):
                        anchor, region, first, last = anchored_regions(
                            raw[start:start + CHUNK + length - 1], length, gram)
                        took.append(np.full(len(first), i))
                        found.append((anchor, region, first + start, last + start + length))
                if found:
                    anchor, region, start, stop = (np.concatenate(x) for x in zip(*found))
                    take = pa.array(np.concatenate(took))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(take), part.column(1).take(take), pa.array(anchor.view(np.int64)),
                         pa.array(region.view(np.int64)), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                        ["doc_id", "tag", "anchor", "region", "start", "stop"])

    return docs.mapInArrow(rows, "doc_id long, tag int, anchor long, region long, start long, stop long")


def compare_regions(regions: DataFrame, length: int) -> DataFrame:
    """Stretches of regions whose strings also occur in another region of their anchor."""

    def repeated(group: list[dict]) -> Iterator[list]:
        sizes = np.array([len(r["bytes"]) for r in group])
        digests = gram_digests(np.frombuffer(b"".join(r["bytes"] for r in group), np.uint8), length)
        begins = np.cumsum(sizes) - sizes
        counts = sizes - length + 1  # strings of each region; those across two regions don't count
        firsts = np.cumsum(counts) - counts
        own = np.arange(counts.sum()) + np.repeat(begins - firsts, counts)
        _, kind, times = np.unique(digests[own], return_inverse=True, return_counts=True)
        often = times[kind] > 1
        for r, first, count in zip(group, firsts, counts):
            if not r["whole"]:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], often[first:first + count], [0]])))
                for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    yield [r["doc_id"], r["tag"], r["start"] + start, r["start"] + stop - 1 + length]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []

        for batch in batches:
            done: list[list] = []
            for row in batch.to_pylist():
                if group and group[0]["anchor"] != row["anchor"]:
                    done += repeated(group)
                    group = []
                group.append(row)
            yield as_batch(done)
        yield as_batch(list(repeated(group)) if group else [])

    def as_batch(found: list[list]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
            ["doc_id", "tag", "start", "stop"])

    spans = "doc_id long, tag int, start long, stop long"
    near = (regions.where(F.col("regions") <= TOGETHER).select("anchor", "doc_id", "tag", "start", "whole", "bytes")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(rows, spans))
    strings = (regions.where(F.col("regions") > TOGETHER)
               .withColumn("i", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)))
               .select("anchor", "doc_id", "tag", "whole", (F.col("start") + F.col("i")).alias("start"),
                       F.xxhash64(F.substring("bytes", F.col("i") + 1, F.lit(length))).alias("string")))
    often = strings.groupBy("anchor", "string").count().where("count > 1").drop("count")
    far = (strings.where("not whole").join(often, ["anchor", "string"], "left_semi")
           .select("doc_id", "tag", "start", (F.col("start") + length).alias("stop")))
    return near.unionByName(far)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, the text's ``n_bytes``, removed ``spans`` and ``kept`` bytes of every row.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else as well, in the same document or another.  Strings are judged on the
    texts as given.  Null texts count as empty.  Rows repeated whole repeat
    each other's text, so both lose it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text_of(docs)).alias("tag"),
                        F.encode(text_of(docs), "UTF-8").alias("bytes"))
    regions, _ = cut_lineage(find_regions(texts, length, gram))
    recurring = (regions.groupBy("anchor").agg(F.count("*").alias("n"), F.min("region").alias("a"), F.max("region").alias("b"))
                 .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike")))
    found, _ = cut_lineage(regions.join(recurring, "anchor"))
    alike = found.where("alike").select("doc_id", "tag", "start", "stop")
    kinds, _ = cut_lineage(found.where("not alike").groupBy("anchor", "region")
                           .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "tag", "start", "stop")).alias("at")))
    whole = (found.where("not alike").join(kinds.where("n > 1").select("anchor", "region"), ["anchor", "region"], "left_semi")
             .select("doc_id", "tag", "start", "stop"))
    sizes = kinds.groupBy("anchor").agg(F.count("*").alias("regions"))
    asked = (kinds.join(sizes, "anchor").select("at.*", "anchor", "regions", (F.col("n") > 1).alias("whole"))
             .groupBy("doc_id", "tag").agg(F.collect_list(F.struct("anchor", "regions", "whole", "start", "stop")).alias("parts")))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["tag"] == b["tag"])
    cut = (texts.join(asked, same(texts, asked)).select(texts["doc_id"], texts["tag"], "bytes", F.explode("parts").alias("part"))
           .select("doc_id", "tag", "part.*", F.substring("bytes", (F.col("part.start") + 1).cast("int"),
                                                          (F.col("part.stop") - F.col("part.start")).cast("int")).alias("bytes")))
    partly, _ = cut_lineage(compare_regions(cut, length))
    spans = (alike.unionByName(whole).unionByName(partly).groupBy("doc_id", "tag")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    joined = texts.join(spans, same(texts, spans), "left").select(texts["doc_id"], "bytes", "spans")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part, kept, removed = batch.slice(at, 512), [], []
                for raw, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    merged: list[list[int]] = []
                    for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(stop, merged[-1][1])
                        else:
                            merged.append([start, stop])
                    edges = [0, *(x for span in merged for x in span), len(raw)]
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "stop": b} for a, b in merged])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x.as_buffer() or b"") for x in part.column(1)], pa.int64()),
                     pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(
        cut_out, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs elsewhere, and a digest of what is left."""
    cut = remove_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
