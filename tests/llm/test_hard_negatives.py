"""Hard negatives against plain inner products of whole numbers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm.hard_negatives import SubsetSums, bit_planes, from_planes, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, anchor, positives=5, negatives=3):
    usable = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
        if i is not None and label is not None and v is not None and len(v) == 12 and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, va, la in usable:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in usable if i != a)
        for p, pid, _ in [s for s in scored if s[2] == la][:positives]:
            hard = [s for s in scored if s[2] != la and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(a, pid, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(700):
        v = [float(np.float32(c + rng.gauss(0, 1))) for c in rng.choice(centres)]
        rows.append((i, v, rng.randrange(4)))
    same = rows[5][1]
    rows += [(i, same, i % 3) for i in range(700, 800)]  # one vector stored a hundred times
    rows += [(800, None, 1), (850, [0.0] * 12, 1), (900, [float("nan")] * 12, 1), (950, same[:11] + [None], 2)]
    rows += [(1000, same, None), (1050, same[:5], 1), (None, same, 1), (1100, [float("inf")] * 12, 1), (1150, [], 1)]
    return rows


@pytest.mark.parametrize("at_once", [4096, 5])
def test_all_scores_match_inner_products(spark, rows, at_once):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives(table, F.col("vec_id") % 50 == 0, anchors_at_once=at_once)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 50 == 0)


def test_empty_tables_and_too_large_components(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.col("vec_id") % 50 == 0).count() == 0
    with pytest.raises(ValueError, match="too large"):
        hard_negatives(spark.createDataFrame([(1, [1e30], 1, "")], SCHEMA), F.lit(True))


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_lookups_give_exact_products(kind):
    draw = np.random.default_rng(1)
    anchors, rows = draw.integers(-150, 150, (9, 13)), draw.integers(-150, 150, (40, 13))
    packed = bit_planes(rows, 9)
    assert (from_planes(packed)[:, :13] == rows).all()
    padded = np.pad(anchors, ((0, 0), (0, 3)))
    assert (SubsetSums(padded, kind).scores(packed) == rows @ anchors.T).all()
