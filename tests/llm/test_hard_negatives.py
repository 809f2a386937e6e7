"""Hard negatives against a comparison of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm.hard_negatives import LengthBucket, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string, place string"


def expected(rows, every):
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    data = np.floor(16 * np.array([r[1] for r in rows], np.float32).astype(float))
    out = []
    for q in np.flatnonzero(ids % every == 0):
        scores = data @ data[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q]
        for p in [i for i in order if labels[i] == labels[q]][:5]:
            fits = [i for i in order if labels[i] != labels[q] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(ids[q], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:3])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("spread, block", [(0.05, 4096), (1.0, 64)])
def test_hard_negatives_are_exact(spark, spread, block):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(12, 5))[draw.integers(0, 12, 700)] + draw.normal(size=(700, 5)) * spread
    points *= draw.choice([0.2, 1, 1, 5], size=(700, 1))  # lengths of several buckets
    points[:30] = points[0]  # ties
    points[50] = 0
    rows = [(i, p, int(draw.integers(0, 3)), "x", "y", "z") for i, p in enumerate(points.tolist())]
    rows += [(700 + 10 * i, v, 1, "x", "y", "z") for i, v in enumerate([None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5])]
    rows += [(800, [1.0] * 5, None, "x", "y", "z"), (None, [1.0] * 5, 1, "x", "y", "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(docs, F.col("id") % 10 == 0, scale=16, block=block, anchor_block=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_few_rows(spark):
    docs = spark.createDataFrame([(0, [1.0], 1, "", "", ""), (1, [1.0], 2, "", "", "")], SCHEMA)
    assert hard_negatives(docs, F.col("id") == 0).count() == 0  # no positive
    assert hard_negatives(docs.filter("false"), F.col("id") == 0).count() == 0


def test_coordinate_lists_leave_few_rows_and_lose_none():
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    bucket = LengthBucket(vectors)
    for anchor in vectors[:40]:
        scores = vectors @ anchor
        floor = np.sort(scores)[-2]
        rows = bucket.candidates(anchor, 0.99 * np.linalg.norm(anchor) * bucket.longest)
        assert rows is not None and len(rows) < 300
        sure = bucket.candidates(anchor, floor)
        assert sure is None or set(np.flatnonzero(scores >= floor)) <= set(sure)
