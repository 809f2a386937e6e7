"""Hard negatives: the best-scoring rows of other labels, a little below an anchor's positives.

Rows are kept in buckets of similar length.  An anchor visits a bucket only if its longest vector
could reach the score still needed.  Inside, every coordinate has a sorted list: a cosine bound
leaves a range of feasible values on the anchor's largest coordinates, and only rows within all of
these ranges are scored.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logtide.llm.storage import stored
from logtide.llm.vectors import block_of, matrix, usable

#: Lengths in a bucket differ by this factor at most.
LENGTH_STEP = 1.1
#: Coordinates of an anchor whose sorted lists are searched.
FOCUS = 6
#: Share of a bucket above which scoring all of it is cheaper than picking candidates.
DENSE = 0.25
SLACK = 1e-9

FOUND = "anchor_id long, place int, id long, score double"


class LengthBucket:
    """Vectors of similar length with one sorted list of values per coordinate."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = float(lengths.max())
        self.units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, floor: float) -> np.ndarray | None:
        """Rows that may score ``floor`` with ``anchor``; None if that is no small share."""
        length = float(np.linalg.norm(anchor))
        if floor <= 0 or not length:
            return None  # unit vectors at any angle up to 90 degrees say nothing
        cosine = floor / (length * self.longest)
        if cosine > 1 + SLACK:
            return np.empty(0, np.int64)
        unit, reach = anchor / length, np.arccos(min(cosine, 1.0))
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        # A vector within the angle ``reach`` of the anchor is as close to it on every axis.
        axis = np.arccos(np.clip(unit[focus], -1, 1))
        least, most = np.cos(np.minimum(axis + reach, np.pi)) - SLACK, np.cos(np.maximum(axis - reach, 0)) + SLACK
        ends = [
            (np.searchsorted(self.sorted[:, f], a, "left"), np.searchsorted(self.sorted[:, f], b, "right"))
            for f, a, b in zip(focus, least, most)
        ]
        first = int(np.argmin([b - a for a, b in ends]))
        start, end = ends[first]
        if end - start > DENSE * len(self.units):
            return None
        rows = self.order[start:end, focus[first]]
        values = self.units[rows[:, None], focus]
        return rows[((values >= least) & (values <= most)).all(axis=1)]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def search_bucket(data: pd.DataFrame, asked: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """For every target of every anchor, the ``k`` best rows with a score from ``low`` to ``high``."""
    found: list[tuple] = []
    if len(data) and len(asked):
        width = max(map(len, [*data["vector"], *asked["vector"]]))
        vectors, anchors = matrix(data["vector"], width), matrix(asked["vector"], width)
        ids, labels, bucket = data["id"].to_numpy(), data["label"].to_numpy(), LengthBucket(vectors)
        for anchor_id, label, anchor, targets in zip(asked["id"], asked["label"], anchors, asked["targets"]):
            rows = bucket.candidates(anchor, min(t["low"] for t in targets))
            rows = np.arange(len(ids)) if rows is None else rows
            rows = rows[((labels[rows] == label) == same_label) & (ids[rows] != anchor_id)]
            scores = vectors[rows] @ anchor
            for t in targets:
                fits = np.flatnonzero((scores >= t["low"]) & (scores <= t["high"]))
                chosen = fits[best(scores[fits], ids[rows[fits]], k)]
                found += [(anchor_id, t["place"], ids[rows[i]], scores[i]) for i in chosen]
    return pd.DataFrame(found, columns=["anchor_id", "place", "id", "score"])


def _search(rows: DataFrame, bands: DataFrame, anchors: DataFrame, groups: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for every target over all buckets, with ``rank`` from 1.

    Every anchor first visits one bucket of the most common length.  The scores found there
    raise its lower limits, which then rule out whole buckets before anything is sent.
    """
    common = bands.orderBy(F.desc("parts"), F.desc("band")).first()
    first = (F.col("band") == common.band) & (F.col("part") == 0) if common else F.lit(False)

    def visit(asked: DataFrame, buckets: Column) -> DataFrame:
        floor = F.array_min(F.transform("targets", lambda t: t["low"]))
        reachable = floor <= F.col("length") * F.col("longest") * (1 + SLACK) + SLACK
        sent = asked.join(F.broadcast(bands), reachable).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        copies = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        keys = ["band", "part", "group"]
        return (
            copies.filter(buckets).select(*keys, "id", "label", "vector").groupBy(*keys)
            .cogroup(
                sent.filter(buckets).withColumn("group", block_of("id", groups))
                .select(*keys, "id", "label", "vector", "targets").groupBy(*keys)
            )
            .applyInPandas(partial(search_bucket, k=k, same_label=same_label), FOUND)
        )

    early = stored(visit(anchors, first), "first-bucket")
    reached = early.groupBy(F.col("anchor_id").alias("id"), "place").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    raised = anchors.select("id", F.inline("targets")).join(reached, ["id", "place"], "left").groupBy("id").agg(
        F.collect_list(F.struct("place", F.greatest("low", "reached").alias("low"), "high")).alias("targets")
    )
    late = visit(anchors.drop("targets").join(raised, "id"), ~first)
    rank = F.row_number().over(W.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    return early.unionByName(late).withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block: int = 4096,
    anchor_block: int = 1024,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    Components are scaled and rounded down to integers; a row's score is its inner product with
    the anchor.  ``is_anchor`` is a condition on ``id``.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each of them the result lists the best
    ``negatives`` rows of other labels whose score is between ``percent`` of the positive's: hard
    ones, but no likely mislabelled copies.  Equal scores are ordered by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  A positive without such rows has none in the result.  Rows with a null
    id or label, or with a null, empty or non-finite vector take no part; a shorter vector counts
    as padded with zeros.  Where rows share an id, all are candidates of other anchors and the
    least by label and vector is the anchor.  Other columns are ignored.

    A bucket holds about ``block`` rows of similar length, however many rows share a length, and
    meets at most about ``anchor_block`` anchors in one task.
    """
    rows = usable(vectors, id_col, vector_col, label_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    band = F.coalesce(F.floor(F.ln(F.when(length > 0, length)) / np.log(LENGTH_STEP)), F.lit(-1)).cast("int")
    rows = stored(rows.withColumn("length", length).withColumn("band", band), "vectors")
    # Lengths are doubles, so there are at most some thousand bands.
    bands = stored(
        rows.groupBy("band").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"), F.max("length").alias("longest")), "bands"
    )
    rows = rows.join(F.broadcast(bands.select("band", "parts")), "band").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))

    anchors = rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("row")).select("id", "row.*")
    anchors = stored(anchors, "anchors")
    groups = max(1, -(-anchors.count() // anchor_block))

    def target(place, low, high):
        return F.struct(place.cast("int").alias("place"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    open_target = F.array(target(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    liked = _search(rows, bands, anchors.withColumn("targets", open_target), groups, positives, same_label=True)
    liked = stored(
        liked.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives"
    )
    low, high = (F.col("positive_score") * p / 100 for p in percent)
    asked = liked.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(target(F.col("place"), F.ceil(low), F.floor(high))).alias("targets"))
    found = _search(rows, bands, anchors.join(asked, "id"), groups, negatives, same_label=False)
    return found.join(liked, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )
