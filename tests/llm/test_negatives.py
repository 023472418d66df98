"""Hard negatives against a plain search over all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tripkit.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string"


def plain_search(rows, is_anchor, count=5):
    """Score every pair of rows and read the result off the sorted lists."""
    sound = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if i is not None and label is not None and sound(v)]
    anchors = {}
    for row in rows:
        if is_anchor(row[0]):
            anchors[row[0]] = min(anchors.get(row[0], row), row)
    found = []
    for i, label, vector in anchors.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in rows if j != i and len(v) == len(vector))
        for below, j, _ in [s for s in scored if s[2] == label][:count]:
            inside = [s for s in scored if s[2] != label and 80 * -below <= 100 * -s[0] <= 100 * -below]
            found += [(i, j, rank, k, -below, -s) for rank, (s, k, _) in enumerate(inside[:count], 1)]
    return sorted(found)


def rows_for(seed, count):
    rng = random.Random(seed)
    # Few distinct numbers, so that many scores are equal.
    vector = lambda: [rng.choice([-0.1, 0.0, 0.1, 0.25, 0.3]) for _ in range(6)]
    return [(i, rng.randrange(3), vector(), "clash") for i in range(count)]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_a_plain_search(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(negatives, "ROW_BLOCK_BYTES", 400)
        monkeypatch.setattr(negatives, "ANCHOR_BLOCK_BYTES", 100)
        monkeypatch.setattr(negatives, "SCORED_AT_ONCE", 40)
    rows = rows_for(3, 400)
    rows += rows[:30]  # repeated rows
    rows += [(1000, None, [0.1] * 6, None), (1010, 1, None, None), (1020, 1, [None] * 6, None), (1030, 1, [math.nan] * 6, None), (1040, 1, [], None)]
    rows += [(None, 1, [0.3] * 6, None), (1050, 1, [0.3] * 7, None), (1051, 1, [0.3] * 7, None), (1052, 2, [0.29] * 7, None)]
    rows += [(1060, 1, [math.inf] * 6, None), (20, 2, [0.2] * 6, None)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, lambda i: i % 10 == 0)


def test_few_rows(spark):
    rows = rows_for(4, 9)
    search = lambda r: negatives.hard_negatives(spark.createDataFrame(r, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, search(rows).collect())) == plain_search(rows, lambda i: i == 0)
    assert search(rows[:1]).count() == search(rows[1:]).count() == search([]).count() == 0


def test_large_numbers_are_exact(spark):
    rows = [(0, 1, [3000.0, 1.0], None), (1, 1, [3000.0, 0.5], None), (2, 0, [3000.0, 0.49609375], None), (3, 0, [2999.99609375, 1.0], None)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, lambda i: i == 0)
