"""Exact inner-product search with a cover tree over the data and one over the queries."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logtide.llm.vectors import block_of, matrix, usable

#: Points under which a node is not divided further.
LEAF = 64
#: Radius of children relative to their parent's.
SHRINK = 0.75


@dataclass
class Node:
    """The ``points`` within ``radius`` of ``center``; children cover them at ``SHRINK`` of it."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None) -> Node:
    """Cover tree over the rows ``points`` of ``vectors``.

    Children's centres are chosen farthest first until every point lies within ``SHRINK`` of
    the node's radius of one, so they are also that far apart.  Points that are all far from
    each other would each need a centre, which no search could prune: they stay one leaf.
    """
    points = np.arange(len(vectors)) if points is None else points
    own = vectors[points]
    nearest = np.linalg.norm(own - own[0], axis=1)
    node = Node(own[0], float(nearest.max()), points)
    if len(points) <= LEAF or node.radius == 0:
        return node
    squares = (own * own).sum(axis=1)
    owner, centres = np.zeros(len(points), np.int64), 1
    while nearest[far := int(nearest.argmax())] > node.radius * SHRINK:
        if centres * 8 > len(points):
            return node
        distance = np.sqrt(np.maximum(squares + squares[far] - 2 * (own @ own[far]), 0))
        distance[far] = 0
        closer = distance < nearest
        owner[closer], nearest[closer] = centres, distance[closer]
        centres += 1
    order = np.argsort(owner, kind="stable")
    node.children = [cover_tree(vectors, points[p]) for p in np.split(order, np.cumsum(np.bincount(owner))[:-1])]
    return node


class DualSearch:
    """Best ``k`` rows of ``data`` for every row of ``queries``, equal scores by smaller id."""

    def __init__(self, data: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.data, self.ids, self.queries, self.query_ids = data, ids, queries, query_ids
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(cover_tree(queries), [cover_tree(data)])

    def visit(self, group: Node, nodes: list[Node]) -> None:
        """Search ``nodes`` for the queries of ``group``, the most promising node first."""
        centres, radii = np.stack([n.center for n in nodes]), np.array([n.radius for n in nodes])
        # No point of a node scores above its centre's score by more than both radii allow.
        bounds = centres @ group.center + radii * np.linalg.norm(group.center)
        bounds += group.radius * (np.linalg.norm(centres, axis=1) + radii)
        bounds += 1e-9 * (1 + np.abs(bounds))
        order = np.argsort(-bounds)
        if group.children:
            left = [nodes[i] for i in order if bounds[i] >= self.worst(group)]
            for child in group.children if left else ():
                self.visit(child, [part for n in left for part in n.children or [n]])
            return
        leaves: list[np.ndarray] = []
        for i in order:
            if bounds[i] < self.worst(group):
                break
            if nodes[i].children:
                self.visit(group, nodes[i].children)
            else:
                leaves.append(nodes[i].points)
                if sum(map(len, leaves)) >= LEAF:
                    self.score(group, np.concatenate(leaves))
                    leaves = []
        if leaves:
            self.score(group, np.concatenate(leaves))

    def worst(self, group: Node) -> float:
        """The lowest kth score among the group's queries."""
        return float(self.scores[group.points, -1].min())

    def score(self, group: Node, points: np.ndarray) -> None:
        scores = self.queries[group.points] @ self.data[points].T
        ids = np.broadcast_to(self.ids[points], scores.shape)
        scores = np.where(ids == self.query_ids[group.points, None], -np.inf, scores)
        scores = np.hstack([self.scores[group.points], scores])
        ids = np.hstack([self.found[group.points], ids])
        k = self.scores.shape[1]
        row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])  # ties included
        order = np.lexsort((ids[row, column], -scores[row, column], row))
        first = np.searchsorted(row, np.arange(len(scores)))
        best = order[first[:, None] + np.arange(k)]
        self.scores[group.points] = scores[row[best], column[best]]
        self.found[group.points] = ids[row[best], column[best]]


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block: int = 4096,
    query_block: int = 1024,
) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, exactly.

    Components are scaled and rounded down to integers.  ``is_query`` is a condition on
    ``id``; candidates are all rows with another id.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores are ranked by the smaller id.

    Rows and queries are dealt out in blocks of bounded size.  Each task indexes one block of
    both and prunes pairs of tree nodes whose covering radii rule out a score above the
    worst kth one of the query node; the blocks' best are then merged.  A vector that is
    null, empty or holds a null or non-finite component takes no part; a shorter vector counts
    as padded with zeros.  Rows that share an id are candidates each.
    """
    rows = usable(vectors, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    )
    queries = rows.filter(is_query)
    blocks, groups = max(1, -(-rows.count() // block)), max(1, -(-queries.count() // query_block))

    def spread(df: DataFrame, own: str, size: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return df.select("id", "vector", block_of("id", size).alias(own), every).groupBy("block", "query_block")

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if data.empty or asked.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        width = max(map(len, [*data["vector"], *asked["vector"]]))
        own = asked["id"].to_numpy()
        done = DualSearch(matrix(data["vector"], width), data["id"].to_numpy(), matrix(asked["vector"], width), own, k)
        found = np.isfinite(done.scores)
        return pd.DataFrame(
            {
                "query_id": np.repeat(own, found.sum(axis=1)),
                "vec_id": done.found[found],
                "score": done.scores[found].astype("int64"),
            }
        )

    best = (
        spread(rows, "block", blocks, "query_block", groups)
        .cogroup(spread(queries, "query_block", groups, "block", blocks))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
