"""Periodic runs of words against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from planlines.llm.periodic_runs import lyndon_lengths, periodic_runs

# Extra columns carry names that the operator uses for its own work.
SCHEMA = "doc_id long, text string, runs string, collapsed int"


def brute_force(text, shortest=6, exponent=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if end > start and length >= max(shortest, exponent * period) and not smaller:
                runs.append((start, length, period))
            start = max(end, start + 1)
    cut = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in cut)


def found(spark, texts, **settings):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)
    return [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"])
            for r in periodic_runs(frame, **settings).collect()]


def repeating(rng):
    words = rng.choices("abé", k=rng.randint(1, 50))
    if rng.random() < 0.7:
        start, period = rng.randrange(len(words)), rng.randint(1, 6)
        for i in range(start, rng.choice([len(words), min(len(words), start + 5 * period)])):
            words[i] = words[start + (i - start) % period]
    return "".join(w + rng.choice([" ", "\n", "\t \v"]) for w in words)


def test_equals_brute_force(spark):
    rng = random.Random(1)
    texts = [(i, repeating(rng)) for i in range(600)]
    want = [(i, *brute_force(t)) for i, t in texts]
    assert sum(len(runs) for _, runs, _ in want) > 100
    assert found(spark, texts) == want


def test_other_limits(spark):
    rng = random.Random(2)
    texts = [(i, repeating(rng)) for i in range(200)]
    assert found(spark, texts, shortest=8, exponent=3) == [(i, *brute_force(t, 8, 3)) for i, t in texts]
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([], SCHEMA), exponent=2)


def test_a_very_long_text_and_documents_side_by_side(spark):
    # Over two million characters: one long run between words that never repeat.
    words = [f"w{i}" for i in range(150_000)]
    text = " ".join([*words, *["x", "y", "z"] * 100_000, *words[::-1]])
    # A run must not go on into the next document.
    out = found(spark, [(1, text), (2, "a a a"), (3, "a a a")])
    assert out[0][1] == [(150_000, 300_000, 3)]
    assert out[0][2] == " ".join([*words, "x", "y", "z", *words[::-1]])
    assert out[1:] == [(2, [], "a a a"), (3, [], "a a a")]


def test_odd_rows(spark):
    # Null and empty texts, white space that doesn't part words, a missing id and a row that occurs twice.
    texts = [(1, None), (2, ""), (3, " \n"), (4, "a a"), (None, "b " * 6), (5, "b " * 6), (5, "b " * 6)]
    run = ([(0, 6, 1)], "b")
    assert found(spark, texts) == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a a"), (None, *run),
                                   (5, *run), (5, *run)]
    assert found(spark, []) == []


def test_longest_lyndon_words():
    rng = random.Random(3)
    for _ in range(300):
        word = rng.choices(range(3), k=rng.randint(0, 12))
        longest = [max(n for n in range(1, len(word) - i + 1)
                       if all(word[i:i + n] < word[i + k:i + n] for k in range(1, n))) for i in range(len(word))]
        assert lyndon_lengths(word) == longest
