"""Near duplicates: MinHash bands find candidates, full sets confirm them.

A document is the set of its word shingles.  Documents whose sets are equal
form a class, and one of them speaks for it.  Universal hash minima in bands
bring similar classes into the same buckets.  Within a bucket, members are
compared with one hub, not with each other: first with the member that meets
most others, which in a family of edited copies is the original.  Linked
documents are joined into components by alternating large-star and small-star
steps, and later rounds compare only members that are still in different
components.  The last round compares all such members, unless their own
shingles already rule a link out, so no link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.llm.common import read, text_of
from planlines.sources.tables import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At least 32 bands of 4 minima, which miss a pair of similarity 0.8 once in twenty million.
BANDS, ROWS = 32, 4
# One bit each of the first 128 minima sifts candidates; the last round has two bits each of 512.
SHORT_MINIMA, LONG_MINIMA = 128, 512
# How often a pair that is just similar enough may be missed by the bands, and by either sieve.
MISSED_BY_BANDS, MISSED_BY_BITS = 5e-8, 5e-7
HUB_ROUNDS = 1
PARTNERS = 64
CACHED_WORDS = 500_000


def bands_for(similarity: float) -> int:
    """How many bands bring nearly every pair of this similarity together."""
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    apart = 1 - similarity ** ROWS
    return max(BANDS, math.ceil(math.log(MISSED_BY_BANDS) / math.log(apart))) if apart else BANDS


def most_unlike(minima: int, bits: int, similarity: float) -> int:
    """How many of a pair's minima may differ in their first ``bits`` bits."""
    unlike, beyond = (1 - similarity) * (1 - 0.5 ** bits), 0.0
    for n in range(minima, 0, -1):
        beyond += math.comb(minima, n) * unlike ** n * (1 - unlike) ** (minima - n)
        if beyond > MISSED_BY_BITS:
            return n
    return 0


class Shingler:
    """Sets of word shingles as sorted 64-bit digests."""

    def __init__(self, words: int):
        self.words, self.known = words, {}
        draws = np.random.default_rng(11)
        self.factors = draws.integers(1 << 62, 1 << 63, 64, np.uint64) | np.uint64(1)

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode("utf-8").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        digests = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(words) < self.words:
            return np.array([xxhash.xxh3_64_intdigest(digests.tobytes(), 1)], np.uint64)
        n = len(words) - self.words + 1
        mixed = np.zeros(n, np.uint64)
        for k in range(self.words):
            mixed = (mixed ^ digests[k:k + n]) * self.factors[k % 64]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def minima(shingles: np.ndarray, factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash over a set."""
    least = np.full(len(factor), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):  # long texts need no more memory
        least = np.minimum(least, (factor[:, None] * shingles[at:at + 1024] + shift[:, None]).min(1))
    return least


def two_bit_minima(shingles: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The first bit of every minimum, then the second of each."""
    low = minima(shingles, factor, factor >> np.uint64(7)) >> np.uint64(24)
    planes = np.concatenate([low, low >> np.uint64(1)]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8)).view(np.int64)


def sketch(docs: DataFrame, shingle_words: int, bands: int) -> DataFrame:
    """Set size, set digest, band keys and one-bit minima of each document."""
    draws = np.random.default_rng(5)
    factor = draws.integers(0, 1 << 63, bands * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = draws.integers(0, 1 << 63, bands * ROWS, np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(shingle_words)
        for batch in batches:
            sizes, digests, bits, keys = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                if not len(found):
                    bits.append((0, 0))
                    keys.append([])
                    continue
                least = minima(found, factor, shift)
                top = (least >> np.uint64(24)).astype(np.uint64)
                bits.append(np.packbits((top[:SHORT_MINIMA] & np.uint64(1)).astype(np.uint8)).view(np.int64))
                keys.append([xxhash.xxh3_64_intdigest(x.tobytes(), band) - (1 << 63)
                             for band, x in enumerate(top.reshape(bands, ROWS))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([int(b[0]) for b in bits], pa.int64()), pa.array([int(b[1]) for b in bits], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bits_a", "bits_b", "keys"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInArrow(
        rows, "doc_id long, n_shingles long, digest binary, bits_a long, bits_b long, keys array<long>")


def set_id(doc_id: str) -> Column:
    """Tells sets apart even where one id is used for several texts."""
    return F.xxhash64(doc_id, "digest")


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """Full sets of the documents whose ids are in ``wanted``, as bytes, and ``LONG_MINIMA`` two-bit minima."""
    draws = np.random.default_rng(17)
    factor = draws.integers(0, 1 << 63, LONG_MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(shingle_words)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                sets = [shingles(x.as_py()) for x in part.column(1)]
                bits = [two_bit_minima(x, factor) for x in sets]
                whole = [x.tobytes() for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(xxhash.xxh3_128_digest, whole), pa.binary()),
                     pa.array(whole, pa.binary()), pa.array(bits, pa.list_(pa.int64()))],
                    ["doc_id", "digest", "shingles", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
    return (texts.join(wanted, "doc_id", "left_semi")
            .mapInArrow(rows, "doc_id long, digest binary, shingles binary, bits array<long>")
            .select("doc_id", set_id("doc_id").alias("set_id"), "shingles", "bits"))


def confirmed_links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough.

    The set of ``b`` travels to that of ``a``.  A hub is copied once for every
    ``PARTNERS`` of its partners, so that several tasks share the work.
    """
    percent = round(similarity * 100)
    salts = F.ceil(F.count("*") / PARTNERS).alias("salts")
    salted = (pairs.join(pairs.groupBy("a").agg(salts), "a")
              .select("a", "b", F.pmod(F.xxhash64("b"), F.col("salts")).cast("int").alias("salt")))
    hubs = salted.select("a", "salt").distinct().select("a", "salt", F.col("a").alias("member"), F.lit(0).alias("turn"))
    members = salted.select("a", "salt", F.col("b").alias("member"), F.lit(1).alias("turn"))
    rows = (hubs.unionByName(members).join(sets.withColumnRenamed("doc_id", "member"), "member")
            .repartition("a", "salt").sortWithinPartitions("a", "salt", "turn"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_sets = None, []
        for batch in batches:
            a, b = [], []
            for one, salt, member, turn, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.frombuffer(shingles, np.uint64)
                if turn == 0:
                    if hub != (one, salt):
                        hub, hub_sets = (one, salt), []
                    hub_sets.append(found)
                    continue
                for own in hub_sets:  # several only where an id is used for several texts
                    both = len(np.intersect1d(own, found, assume_unique=True))
                    if 100 * both >= percent * (len(own) + len(found) - both):
                        a.append(one)
                        b.append(member)
                        break
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.select("a", "salt", "member", "turn", "shingles").mapInArrow(compare, "a long, b long").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``component``.

    Alternates large-star (larger neighbours move to the smallest one) and
    small-star (so do the smaller ones) until nothing moves.  Edges are
    stored after each pair of steps; a node with any number of neighbours
    is only ever aggregated, never gathered.
    """
    edges, found = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                               .distinct(), F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % (1 << 40)).alias("sum"))
    state = (found["n"], found["sum"])
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large, _ = cut_lineage(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("m").alias("b")).where("a <> b").distinct())
        edges, found = cut_lineage(small, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % (1 << 40)).alias("sum"))
        if state == (state := (found["n"], found["sum"])):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _alike(a: str, b: str, most: int) -> Column:
    unlike = sum(F.bit_count(F.col(f"{a}.bits_{x}").bitwiseXOR(F.col(f"{b}.bits_{x}"))) for x in "ab")
    return unlike <= most


def unlike_minima(a: str, b: str) -> Column:
    """How many of the two-bit minima in columns ``a`` and ``b`` differ."""
    half = LONG_MINIMA // 64
    differ = [F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))) for i in range(2 * half)]
    return sum(F.bit_count(x.bitwiseOR(y)) for x, y in zip(differ[:half], differ[half:]))


def rare_shingles(sets: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """Each wanted set's first shingles, from rare to common, with the size ``n`` and place ``at`` in that order.

    Two similar sets share one of these.  Shingles that no other wanted set has
    come first but are left out, as nothing can meet there; so the copies of a
    text that differ enough from it meet where they share their changes, not
    where they all agree with it.
    """
    mine = sets.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])
    places = F.explode(F.sequence(F.lit(0), (F.length("shingles") / 8).cast("int") - 1))
    rows = (mine.select("set_id", "shingles", places.alias("place"))
            .select("set_id", F.substring("shingles", F.col("place") * 8 + 1, F.lit(8)).alias("shingle")))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    in_order = (rows.join(shared, "shingle").groupBy("set_id")
                .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("order")))
    n = (F.length("shingles") / 8).cast("int")
    alone = F.col("n") - F.size("order")
    first = F.greatest(F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1 - alone, F.lit(0))
    return (mine.select("set_id", n.alias("n"), "bits").join(in_order, "set_id")
            .select("set_id", "n", "bits", alone.alias("alone"), F.posexplode(F.slice("order", F.lit(1), first)))
            .select("set_id", "n", "bits", (F.col("alone") + F.col("pos")).alias("at"), F.col("col.shingle").alias("shingle")))


def pairs_by_rare_shingle(members: DataFrame, rare: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs of members in different components that their rare shingles and minima don't rule out."""
    needed = lambda sizes: F.ceil(sizes * percent / (100 + percent))
    rows = members.join(rare, "set_id").select("rep", "component", "n", "bits", "at", "shingle")
    a, b = rows.where(F.col("n") - F.col("at") >= needed(F.col("n") * 2)).alias("a"), rows.alias("b")
    size = F.struct("a.n", "a.rep") < F.struct("b.n", "b.rep")
    left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & size
                   & (left >= needed(F.col("a.n") + F.col("b.n"))) & (unlike_minima("a.bits", "b.bits") <= most))
            .select(F.least("a.rep", "b.rep").alias("a"), F.greatest("a.rep", "b.rep").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Null and empty texts are linked with nothing.  Rows that share an id are
    one document, linked with whatever any of its texts is linked with; each
    different set gives a row.  Rows without an id are always kept and have
    no component.
    """
    percent = round(similarity * 100)
    short, long = most_unlike(SHORT_MINIMA, 1, similarity), most_unlike(LONG_MINIMA, 2, similarity)
    sketches, _ = cut_lineage(sketch(docs, shingle_words, bands_for(similarity)))
    classes, _ = cut_lineage(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in ("bits_a", "bits_b", "keys")))
        .withColumn("set_id", set_id("rep")))
    members = (sketches.where("n_shingles > 0").join(classes.select("digest", "rep"), "digest")
               .where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b")))
    placed = classes.select(F.explode("keys").alias("key"), F.struct("rep", "set_id", "bits_a", "bits_b").alias("at"))
    crowded = placed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met, _ = cut_lineage(placed.join(crowded, "key"))
    crowds = met.groupBy("at.rep").agg(F.sum("size").alias("crowd"))
    buckets, _ = cut_lineage(met.join(crowds, F.col("at.rep") == F.col("rep"))
                             .select("key", "at", "crowd", F.col("rep").alias("component")))
    sets, _ = cut_lineage(shingle_sets(docs, crowds.select(F.col("rep").alias("doc_id")), shingle_words))
    links, tested = None, None
    for turn in range(HUB_ROUNDS + 1):
        if turn < HUB_ROUNDS:
            order = F.struct(-F.col("crowd"), "at.rep") if turn == 0 else F.xxhash64("at.rep", F.lit(turn))
            hubs = buckets.groupBy("key").agg(F.min_by(F.struct("at", "component"), order).alias("hub"))
            met = buckets.join(hubs, "key").select("at", "component", F.col("hub.at").alias("other"),
                                                   F.col("hub.component").alias("its"))
            pairs = (met.where((F.col("component") != F.col("its")) & _alike("at", "other", short))
                     .select(F.least("at.rep", "other.rep").alias("a"), F.greatest("at.rep", "other.rep").alias("b"))
                     .distinct())
        else:
            left, _ = cut_lineage(buckets.select("at.set_id", "at.rep", "component").distinct())
            rare, _ = cut_lineage(rare_shingles(sets, left.select("set_id").distinct(), percent))
            pairs = pairs_by_rare_shingle(left, rare, percent, long)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs, found = cut_lineage(pairs, F.count("*").alias("n"))
        if found["n"]:
            tested = pairs if tested is None else tested.unionByName(pairs)
            new, _ = cut_lineage(confirmed_links(pairs, sets, similarity))
            links = new if links is None else links.unionByName(new)
        if turn == HUB_ROUNDS or links is None:
            continue
        parts = connected_components(links)
        buckets = (buckets.drop("component").join(parts.withColumnRenamed("node", "rep"), F.col("at.rep") == F.col("rep"), "left")
                   .select("key", "at", "crowd", F.coalesce("component", "at.rep").alias("component")))
        mixed = (buckets.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                            F.count("*").alias("size")).where("least < most"))
        buckets, found = cut_lineage(buckets.join(mixed.select("key", "size"), "key"), F.max("size").alias("size"))
        buckets = buckets.drop("size")
        if not found["size"]:
            break
    whole = connected_components(members if links is None else members.unionByName(links))
    return (sketches.select("doc_id", "n_shingles", "digest").distinct()
            .join(whole.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read(spark, folder, "documents").select("doc_id", "text"), shingle_words=4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that share an id stay or go together.
    """
    rejected = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(rejected, "id", "left_anti").select("row.*")
