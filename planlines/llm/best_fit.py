"""Packing documents into as few token sequences as possible, by linear grouping and best fit.

Lengths are whole numbers up to the size of a sequence, so a table of how many
pieces have each length holds all that a packing needs to know, whatever the
size of the corpus.  The driver packs that table; documents find their places
by their rank among the pieces of their length.

Large pieces are grouped by length into groups of equal size and rounded up to
the longest of their group.  With so few sizes, a linear program finds the
best mix of ways to fill a sequence.  Actual pieces, largest first, then take
the rounded ones' places, and the small pieces go where they fit best.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlines.llm.common import read, text_of
from planlines.llm.packing import pack_ids, vocabulary_file, word_encoder
from planlines.session import max_broadcast_bytes
from planlines.sources.tables import cut_lineage

CAPACITY = 4096
END_ID = 1
# Many groups round less, few leave the small pieces gaps that suit them; the best result counts.
GROUPS = (8, 16, 32, 64, 128)
# Pieces above this part of a sequence are large; at most three of them fit into one.
LARGE = 1 / 4
# How far above the best possible mix the program may stop.
CLOSE = 0.002

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary())])


class Sequences:
    """Sequences by the room they have left, and where ranges of equally long pieces went.

    Equal sequences are kept as ranges of their numbers, so their count doesn't
    matter.  Each row of ``places`` puts the pieces ``first`` to ``last`` of a
    length, ``each`` of them into every sequence from ``sequence`` on, one
    after another from ``offset``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.rooms: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self.places: list[tuple[int, int, int, int, int, int]] = []

    def open(self, number: int) -> tuple[int, int]:
        self.opened += number
        return self.opened - number, self.opened

    def best_fit(self, length: int, first: int, last: int) -> None:
        """Put each piece where it leaves the least room; open new sequences once none has enough."""
        while first < last:
            room = min((r for r, ranges in self.rooms.items() if r >= length and ranges), default=self.capacity)
            if self.rooms[room]:
                start, end = self.rooms[room].popleft()
            else:
                start, end = self.open(-(-(last - first) // (self.capacity // length)))
            each = min(room // length, last - first)
            used = min(end - start, (last - first) // each)
            self.places.append((length, first, first + used * each, each, start, self.capacity - room))
            self.rooms[room - each * length].append((start, start + used))
            if start + used < end:
                self.rooms[room].appendleft((start + used, end))
            first += used * each

    def fill(self, slots: list[deque[tuple[int, int, int]]], times: int) -> None:
        """Open ``times`` sequences with one piece from each slot's queue of ranges, longest first."""
        asked = Counter(map(id, slots))
        while times:
            # As many sequences as find equal pieces in each slot.
            equal = min(max((queue[0][2] - queue[0][1]) // asked[id(queue)], 1) for queue in slots)
            start, end = self.open(min(times, equal))
            offset = 0
            for queue in slots:
                length, first, last = queue.popleft()
                self.places.append((length, first, first + end - start, 1, start, offset))
                offset += length
                if first + end - start < last:
                    queue.appendleft((length, first + end - start, last))
            self.rooms[self.capacity - offset].append((start, end))
            times -= end - start


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence with pieces of these sizes."""
    value, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        options = np.full((len(sizes) + 1, capacity + 1), -np.inf)
        options[-1] = value  # nothing more
        for i, size in enumerate(sizes):
            options[i, size:] = value[:capacity + 1 - size] + worth[i]
        choices.append(options.argmax(0))
        value = options.max(0)
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    for choice in reversed(choices):
        if choice[room] < len(sizes):
            pattern[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(value[capacity]), pattern


def fill_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences use each, from the linear program's best mix, rounded down.

    New patterns join while their pieces, at current prices, are worth more
    than the sequence that they fill.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        used = np.linalg.solve(patterns, counts)
        prices = np.linalg.solve(patterns.T, np.ones(len(sizes)))
        value, pattern = best_pattern(sizes, prices, capacity)
        if value <= 1 + CLOSE:
            break
        change = np.linalg.solve(patterns, pattern)
        limits = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        patterns[:, limits.argmin()] = pattern
    used, left = np.linalg.solve(patterns, counts), counts.copy()
    out = []
    for pattern, times in zip(patterns.T.round().astype(np.int64), used):
        inside = pattern > 0
        whole = min(int(np.floor(times + 1e-6)), int((left[inside] // pattern[inside]).min()))
        if whole > 0:
            left -= pattern * whole
            out.append((pattern, whole))
    return out


def linear_groups(ranges: list[tuple[int, int, int]], groups: int) -> dict[int, deque[tuple[int, int, int]]]:
    """Pieces, longest first, in groups of equal size by the length to which the group is rounded up."""
    out: dict[int, deque] = {}
    if len(ranges) <= groups:  # few enough lengths as they are
        return {piece[0]: deque([piece]) for piece in ranges}
    share = -(-sum(last - first for _, first, last in ranges) // groups)
    rounded, room = 0, 0
    for length, first, last in ranges:
        while first < last:
            if not room:
                rounded, room = length, share
            taken = min(room, last - first)
            out.setdefault(rounded, deque()).append((length, first, first + taken))
            first, room = first + taken, room - taken
    return out


def plan_places(histogram: dict[int, int], capacity: int, groups: int) -> Sequences:
    """Places for all pieces, given how many there are of each length."""
    sequences = Sequences(capacity)
    pieces = [(length, 0, histogram[length]) for length in sorted(histogram, reverse=True)]
    large = linear_groups([p for p in pieces if p[0] > capacity * LARGE], groups)
    if large:
        counts = np.array([sum(last - first for _, first, last in queue) for queue in large.values()])
        for pattern, times in fill_patterns(np.array(list(large)), counts, capacity):
            sequences.fill([queue for queue, n in zip(large.values(), pattern) for _ in range(n)], times)
    # What rounding down the mix left over is placed with the small pieces, longest first.
    for queue in large.values():
        for piece in queue:
            sequences.best_fit(*piece)
    for piece in pieces:
        if piece[0] <= capacity * LARGE:
            sequences.best_fit(*piece)
    return sequences


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as token ids, cut where they are longer than a sequence; ``nth`` counts the pieces of
    a length in each part of the input."""
    end = pack_ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(vocabulary), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                out = []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                    ids = encoder(text.as_py()) + end
                    for piece, start in enumerate(range(0, len(ids), capacity * 4)):
                        cut = ids[start:start + capacity * 4]
                        length = len(cut) // 4
                        out.append((doc_id, piece, start // 4, length, part, seen[length], cut))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PIECES.types)],
                                                 schema=PIECES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, part int, nth long, ids binary")


def pack_best_fit(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with its ``ids``, ``sequence_id`` and ``offset``.

    Only documents of more than ``capacity`` tokens are cut, into full
    sequences and a rest.  A null or empty text is its end id alone; rows that
    share an id are packed one by one.  An empty table gives no rows.
    """
    # The written rows fix each piece's rank, so a retried task can't move it.
    pieces, _ = cut_lineage(token_pieces(docs, vocabulary, capacity, end_id))
    totals = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks, size = cut_lineage(totals.withColumn("base", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))),
                              F.count("*").alias("rows"))
    # At most one row per possible length.
    histogram = {row["length"]: row["n"] for row in ranks.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = min((plan_places(histogram, capacity, n) for n in GROUPS), key=lambda sequences: sequences.opened)
    places = docs.sparkSession.createDataFrame(
        plan.places, "length long, first long, last long, each long, sequence long, start_at long")
    ranks = ranks.drop("pieces")
    if size["rows"] * 64 <= max_broadcast_bytes(docs.sparkSession):
        ranks = F.broadcast(ranks)
    ranked = pieces.join(ranks, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    # The plan's size depends on the capacity alone.
    placed = ranked.join(F.broadcast(places), "length").where(F.col("rank").between(F.col("first"), F.col("last") - 1))
    within = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", "length", (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("start_at") + within % F.col("each") * F.col("length")).alias("offset"), "ids")


def best_fit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    pieces = pack_best_fit(read(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
