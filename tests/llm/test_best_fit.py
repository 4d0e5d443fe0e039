"""Best-fit packing: exact round trips and the number of sequences, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from planlines.llm.best_fit import END_ID, pack_best_fit, plan_places
from planlines.llm.packing import VOCABULARY, WordEncoder, pack_ids, vocabulary_file

# Extra columns carry names that the operator uses for its own work.
SCHEMA = "doc_id long, text string, length int, part string, first double"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def packed(spark, texts, capacity):
    frame = spark.createDataFrame([(i, t, 1, "x", 0.5) for i, t in texts], SCHEMA).repartition(3)
    return pack_best_fit(frame, vocabulary_file(), capacity).collect()


def check_sequences(rows, capacity):
    """Pieces stand one after another from 0; returns how many sequences there are."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_hold_every_token_once(spark, tokenizer):
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choices(["Some", "words,", "don't", "repeat", "here."], k=rng.choice([3, 20, 60, 200]))))
             for i in range(150)]
    # Null, empty and repeated rows, a missing id, and a text of over two million characters.
    texts += [(200, None), (201, ""), texts[0], texts[0], (None, "a b"), (202, "long words " * 200_000)]
    rows = packed(spark, texts, 64)
    got, want = Counter(), Counter()
    for row in rows:
        assert row["start"] == row["piece"] * 64 and len(row["ids"]) == 4 * row["length"]
        got[row["doc_id"], row["piece"], bytes(row["ids"])] += 1
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for piece, start in enumerate(range(0, len(ids), 64)):
            want[doc_id, piece, np.array(ids[start:start + 64], "<u4").tobytes()] += 1
    assert got == want
    tokens = sum(row["length"] for row in rows)
    assert check_sequences(rows, 64) <= tokens / 64 * 1.01 + 1


def test_an_empty_table_gives_no_rows(spark):
    assert packed(spark, [], 64) == []


def test_plans_place_every_piece_and_beat_one_piece_a_sequence():
    rng = random.Random(2)
    for _ in range(100):
        capacity = rng.choice([10, 17, 64])
        histogram = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(12)}
        plan, seen, fill = plan_places(histogram, capacity, rng.choice([2, 8])), Counter(), defaultdict(list)
        for length, first, last, each, sequence, offset in plan.places:
            for rank in range(first, last):
                seen[length, rank] += 1
                fill[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
        assert seen == Counter((length, rank) for length, n in histogram.items() for rank in range(n))
        check_sequences([{"sequence_id": s, "offset": o, "length": n} for s, x in fill.items() for o, n in x], capacity)
        assert len(fill) == plan.opened


def test_the_plan_of_pairs_is_optimal():
    # 40 with 60 and 30 with 70 fill sequences of 100; the plan's work doesn't grow with the counts.
    plan = plan_places({40: 10**9, 60: 10**9, 30: 10**6, 70: 10**6}, 100, 8)
    assert plan.opened == 10**9 + 10**6 and len(plan.places) < 20


def test_words_learned_together_have_the_tokenizer_s_ids(tokenizer):
    # Letters that come apart in lower case, marks after them, and scripts without Latin letters.
    words = ["İ", "İ.", "aİb", "eau.", "Éau,", "don't", "x2", "ß!", "Σας", "日本語", "한국어.", "été", "...", "."]
    encoder = WordEncoder(vocabulary_file())
    for text in [*words, " ".join(words), " ".join(reversed(words))]:
        assert encoder(text) == pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
