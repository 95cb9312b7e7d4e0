import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm.negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string, windows string"


def slow_negatives(rows, anchors):
    """Scores every pair in plain Python. Takes rows with distinct ids and no odd values."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    result = []
    for a, label, v in whole:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole if i != a)
        for p, p_id, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            result += [(a, p_id, rank, n_id, -p, -n) for rank, (n, n_id, _) in enumerate(near, 1)]
    return sorted(result)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(table, F.col("id") % 10 == 0, **options).collect())


@pytest.mark.parametrize("block_rows", [200, 1 << 16])
def test_matches_a_slow_search(spark, block_rows):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        label = rng.randrange(3)
        # Few distinct values, so that many scores are equal; some are zero or negative.
        rows.append((i, label, [rng.choice([-0.5, 0.0, 0.25, 0.5]) + (k == label) / 4 for k in range(4)]))
    expected = slow_negatives(rows, set(range(0, 900, 10)))
    assert len(expected) > 100
    assert mined(spark, rows, block_rows=block_rows) == expected


def test_zero_scores_tie_with_their_window(spark):
    rows = [(0, 1, [0.5, 0.0]), (1, 2, [0.0, 1.0]), (2, 1, [0.0, 0.5]), (3, 2, [0.0, 0.25])]
    assert mined(spark, rows) == [(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)]


def test_odd_rows(spark):
    good = [(i, i % 2, [1.0, i / 20]) for i in range(20)]
    odd = [
        (None, 1, [1.0, 1.0]),
        (100, None, [1.0, 1.0]),
        (101, 1, None),
        (102, 1, [1.0, None]),
        (103, 0, [float("nan"), 1.0]),
        (104, 0, [1.0, float("-inf")]),
    ]
    expected = slow_negatives(good, {0, 10})
    assert mined(spark, good + odd + good[:5]) == expected  # repeats count once
    assert mined(spark, []) == [] and mined(spark, odd) == []
    short = [(30, 0, []), (31, 1, [0.75])]
    padded = [(30, 0, [0.0, 0.0]), (31, 1, [0.75, 0.0])]
    assert mined(spark, good + short) == slow_negatives(good + padded, {0, 10, 30})


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [1e6 + i, 1e6 - 3 * i, 1.0 * i]) for i in range(0, 40)]
    table = [(i, label, [float(x) for x in v]) for i, label, v in rows]
    assert mined(spark, table, window=(50, 95)) == slow_negatives(table, {0, 10, 20, 30})
