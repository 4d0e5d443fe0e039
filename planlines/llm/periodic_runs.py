"""Periodic runs of words: stretches of a text that repeat the same few words over and over.

Every run is made of copies of a Lyndon word, a word smaller than all its own
endings, under one of two opposite orders of the vocabulary.  The first phase
of a suffix sorter by grouping (Baier) gives the longest Lyndon word at each
position, once for each order.  Where such words follow each other, they are
extended to both sides as far as the text keeps their period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlines.llm.common import text_of

SHORTEST = 6
EXPONENT = 4
# Words of several documents that are looked at together, and known words a task keeps.
WORDS_AT_ONCE = 400_000
KNOWN_WORDS = 1_000_000

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each position; ``ranks`` uses 0 to its largest number.

    Positions are grouped by their first item.  From the highest group down,
    each position of a group lengthens the nearest one before it that belongs
    to a lower group, and positions lengthened equally form a group of their
    own right above their old one.
    """
    groups = max(ranks, default=-1) + 1
    group, members = list(ranks), [[] for _ in range(groups)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    lengths = [1] * len(ranks)
    # Entry i + 1 leads to the nearest position at or before i that is still open; 0 stands for none.
    is_open = list(range(len(ranks) + 1))
    top = groups - 1
    while top >= 0:
        here = [i for i in members[top] if group[i] == top]
        for i in here:
            is_open[i + 1] = i
        longer: dict[int, int] = {}
        for i in here:
            while is_open[i] != i:
                is_open[i] = i = is_open[is_open[i]]
            if i:
                longer[i - 1] = longer.get(i - 1, 0) + 1
        if longer:
            gain, moved = lengths[here[0]], defaultdict(list)
            for i, times in longer.items():
                moved[times, group[i]].append(i)
            for times, old in sorted(moved, reverse=True):
                new, higher = len(members), above[old]
                members.append(moved[times, old])
                below.append(old)
                above.append(higher)
                above[old] = new
                if higher < len(below):
                    below[higher] = new
                for i in members[new]:
                    group[i] = new
                    lengths[i] += times * gain
        top = below[top]
    return lengths


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays share."""
    size, at, step = min(len(a), len(b)), 0, 16
    while at < size:
        differ = np.flatnonzero(a[at:min(at + step, size)] != b[at:min(at + step, size)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray, shortest: int, exponent: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers."""
    ranks, runs = np.unique(words, return_inverse=True)[1], set()
    for order in (ranks, ranks.max() - ranks):
        roots = np.array(lyndon_lengths(order.tolist()))
        at = np.arange(len(roots))
        # A run holds at least exponent - 1 whole roots in a row.
        for _ in range(exponent - 2):
            at = at[at + roots[at] < len(roots)]
            at = at[roots[at + roots[at]] == roots[at]]
            if not len(at):
                break
            roots_left = np.zeros_like(roots)
            roots_left[at] = roots[at]
            roots = roots_left
        covered: dict[int, int] = {}
        for i, period in zip(at.tolist(), roots[at].tolist()):
            if i + period <= covered.get(period, 0):
                continue
            start = i - common_start(words[:i][::-1], words[:i + period][::-1])
            end = i + period + common_start(words[i:], words[i + period:])
            covered[period] = end
            if end - start >= max(shortest, exponent * period):
                runs.add((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeating_stretches(words: np.ndarray, document: np.ndarray, shortest: int, exponent: int) -> Iterator[tuple]:
    """Stretches that hold all runs: every three words in a row occur ``exponent - 1`` times in their document.

    Three words in a row of a run do, so nothing is lost.  Words are counted
    by a hash, which can only add stretches.
    """
    if len(words) < shortest:
        return
    hashed = document[2:].astype(np.uint64)
    for part in (words[:-2], words[1:-1], words[2:]):
        hashed = (hashed ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    bits = max(len(words) * 4, 2).bit_length()
    slot = (hashed >> np.uint64(64 - bits)).astype(np.int64)
    again = (np.bincount(slot, minlength=1 << bits)[slot] >= exponent - 1) & (document[:-2] == document[2:])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= shortest - 2:
            yield start, end + 2


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, exponent: int = EXPONENT) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each document.

    A run is a stretch of consecutive words whose smallest period is
    ``period``, which no neighbouring word continues, of at least ``shortest``
    words and ``exponent`` periods.  ``runs`` lists start (the word's number
    from 0), length and period, by start, then period.  ``collapsed`` holds
    the words that are left, one space between them, once each run is cut
    down to its first period; a word goes if any run cuts it.

    A null or empty text has no runs and collapses to an empty one.  Every row
    counts for itself, also where an id is null or repeated.
    """
    if not shortest > exponent > 2:
        raise ValueError("runs need an exponent of 3 or more and more words than that")

    def collapse(doc_ids: list, texts: list[list[bytes]], known: dict[bytes, int]) -> pa.RecordBatch:
        ends = np.cumsum([len(words) for words in texts])
        numbers = np.fromiter((n for words in texts for n in map(known.__getitem__, words)), np.int64, ends[-1])
        document = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        runs = [[] for _ in texts]
        for start, end in repeating_stretches(numbers, document, shortest, exponent):
            owner = int(document[start])
            first = start - int(ends[owner]) + len(texts[owner])
            runs[owner] += [(first + s, length, period)
                            for s, length, period in find_runs(numbers[start:end], shortest, exponent)]
        kept = []
        for words, found in zip(texts, runs):
            if found:
                keep = np.ones(len(words), bool)
                for start, length, period in found:
                    keep[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            kept.append(b" ".join(words))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()),
             pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], RUNS),
             pa.array(kept, pa.binary())], ["doc_id", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = defaultdict(count().__next__)
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py().split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    yield collapse(doc_ids, texts, known)
                    doc_ids, texts, held = [], [], 0
                    if len(known) > KNOWN_WORDS:
                        known.clear()
        if texts:
            yield collapse(doc_ids, texts, known)

    # bytes.split() splits at the six ASCII white-space characters alone.
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).cast("binary").alias("text"))
    return (found.mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                     "collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))
