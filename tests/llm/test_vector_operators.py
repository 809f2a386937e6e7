"""Vector operators against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm.top_k import top_k
from logtide.llm.vector_duplicates import fit_tables, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, kept string"
# Vectors that take no part: null, empty, a null, an infinite and an undefined component.
ODD = [None, [], [1.0, None], [float("inf"), 1.0], [float("nan"), 1.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("clusters", [3, 60])
def test_top_k_is_exact(spark, clusters):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(clusters, 4))[draw.integers(0, clusters, 900)] + draw.normal(size=(900, 4)) * 0.05
    points[:40] = points[0]  # ties
    data = np.floor(16 * points.astype(np.float32).astype(float))
    rows = top_k(table(spark, [*points.tolist(), *ODD]), F.col("id") % 50 == 0, k=5, scale=16, block=300, query_block=10)
    expected = []
    for q in range(0, 900, 50):
        order = [i for i in np.lexsort((np.arange(900), -(data @ data[q]))) if i != q][:5]
        expected += [(q, n + 1, i, int(data[i] @ data[q])) for n, i in enumerate(order)]
    assert sorted(map(tuple, rows.collect())) == expected


def test_top_k_of_few_rows(spark):
    assert [tuple(r) for r in top_k(table(spark, [[1.0], [2.0]]), F.col("id") == 0, scale=1).collect()] == [(0, 1, 1, 2)]
    assert top_k(table(spark, ODD), F.col("id") >= 0).count() == 0


@pytest.mark.parametrize("block", [1024, 16])
def test_near_duplicate_vectors(spark, block):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(300, 32))
    points[100:160] = points[100] + draw.normal(size=(60, 32)) * 0.08
    points[200:220] = points[200]
    points[221] = 3 * points[220]
    units = points.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    docs = table(spark, [*points.tolist(), *ODD, [0.0, 0.0]])
    rows = {r.vec_id: r for r in near_duplicate_vectors(docs, bits=32, table_bits=4, block=block).collect()}
    links = np.array([rows[i].n_links for i in range(300)])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.9 * (near.sum() - 300)
    assert {rows[i].component_id for i in range(100, 160)} == {100} and rows[221].component_id == 220
    assert all(rows[i].kept and rows[i].n_links == 0 for i in range(300, 306))
    assert near_duplicate_vectors(docs.filter("false")).count() == 0


@pytest.mark.parametrize("width, shared", [(64, 0.0), (64, 0.67), (64, 0.85), (32, 0.0), (3, 0.0)])
def test_most_pairs_close_to_the_threshold_are_found(spark, width, shared):
    """``shared`` is the length of the mean: how far all vectors point in one direction."""
    draw = np.random.default_rng(3)

    def directions(n):
        free = draw.normal(size=(n, width))
        free[:, 0] = 0
        free *= np.sqrt(1 - shared**2) / np.linalg.norm(free, axis=1, keepdims=True)
        free[:, 0] = shared
        return free

    points, toward = directions(1500), directions(500)
    first = points[:500]
    toward -= (toward * first).sum(axis=1, keepdims=True) * first
    toward /= np.linalg.norm(toward, axis=1, keepdims=True)
    cosine = draw.uniform(0.9005, 0.92, (500, 1))
    points = np.vstack([points, cosine * first + np.sqrt(1 - cosine**2) * toward])
    units = points.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table(spark, points.tolist()), table_bits=8).collect()}
    found = np.array([found[i] for i in range(len(points))])
    assert (found <= links).all() and found.sum() >= 0.94 * links.sum()


def test_comparisons_grow_much_slower_than_the_square():
    units = np.random.default_rng(4).normal(size=(3000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)

    def compared(rows):
        """Vectors that one vector is compared with, buckets being of equal size."""
        return sum(rows / 2 ** table.shape[1] for table in fit_tables(units, 0.9, 64, rows, 0.97)[1])

    few, many = compared(10**5), compared(10**8)
    assert few < 10**4 and many < 50 * few
