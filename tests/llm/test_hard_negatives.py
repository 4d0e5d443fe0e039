"""Hard negatives against brute force, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from planlines.llm import hard_negatives as mining

# Extra columns carry names that the operator uses for its own work.
SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rank int, across string"


def expected(rows, positives, negatives, least, most, scale):
    """Positives and negatives of every third id, from the whole matrix of scores."""
    ids = np.array([r[0] for r in rows])
    whole = np.array([[int(np.floor(np.float32(x).astype(float) * scale)) for x in r[1]] for r in rows])
    labels, scores, out = np.array([r[2] for r in rows]), whole @ whole.T, []
    for a in np.flatnonzero(ids % 3 == 0):
        order = np.lexsort((ids, -scores[a]))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:positives]:
            low, high = least * scores[a, p], most * scores[a, p]
            fit = [i for i in order if labels[i] != labels[a] and low <= 100 * scores[a, i] <= high][:negatives]
            out += [(ids[a], ids[p], n, ids[i], scores[a, p], scores[a, i]) for n, i in enumerate(fit, 1)]
    return sorted(tuple(map(int, row)) for row in out)


def mined(spark, rows, **settings):
    frame = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % 3 == 0, **settings).collect())


def vectors(n, width, seed, spread=1.0):
    rng = np.random.default_rng(seed)
    # Few distinct directions, so that many scores tie.
    base = rng.normal(0, spread, (n // 3, width))
    return [(i, [float(x) for x in base[rng.integers(len(base))]], int(rng.integers(4))) for i in range(n)]


def test_equals_brute_force_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHOR_TILE", 16)
    monkeypatch.setattr(mining, "ROW_TILE_BYTES", 1500)
    rows = vectors(150, 13, 1)
    want = expected(rows, 5, 10, 30, 90, 256)
    assert want and mined(spark, rows) == want


def test_other_settings_and_large_components(spark):
    rows = vectors(60, 8, 2, spread=1e6)
    want = expected(rows, 2, 3, 10, 100, 16)
    assert want and mined(spark, rows, positives=2, negatives=3, least=10, most=100, scale=16) == want


def test_unusable_rows_take_no_part_and_repeats_count_once(spark):
    rows = vectors(40, 5, 3)
    unusable = [(100, None, 1), (102, [], 1), (105, [1.0, None, 1.0, 1.0, 1.0], 1), (108, [float("nan")] * 5, 1),
                (111, [float("inf")] * 5, 1), (114, [1.0] * 5, None), (None, [1.0] * 5, 1)]
    assert mined(spark, rows + unusable + rows[:7]) == expected(rows, 5, 10, 30, 90, 256)


def test_zero_vectors_take_part_and_only_equal_lengths_meet(spark):
    rows = [(0, [0.0, 0.0], 1), (1, [0.0, 0.0], 1), (2, [0.0, 0.0], 2), (4, [1.0, 1.0, 1.0], 2)]
    # All scores are 0, which lies in the band from 0 to 0.
    assert mined(spark, rows) == [(0, 1, 1, 2, 0, 0)]


def test_an_empty_table_gives_no_rows(spark):
    assert mined(spark, []) == []


def test_scores_from_bit_planes_are_exact():
    rng = np.random.default_rng(4)
    rows, anchors = rng.integers(-1000, 1000, (50, 21)), rng.integers(-1000, 1000, (7, 21))
    tables = mining.subset_sums(anchors, np.int64)
    assert (mining.inner_products(tables, mining.bit_planes(rows, 11)) == anchors @ rows.T).all()
