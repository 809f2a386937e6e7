"""Near-duplicate vectors: balanced binary codes, Hamming tables and exact cosines."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import connected_components
from logtide.llm.storage import stored
from logtide.llm.vectors import matrix, usable


def balanced_rotation(vectors: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code, by iterative quantisation.

    Starts from the principal directions and turns them until the projected vectors lie
    close to the corners of the binary cube, which balances the bits' variances.  Another
    ``seed`` leads to another rotation.
    """
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :bits]
    projected = centred @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((directions.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, directions @ rotation


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares within range
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _partners(units: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of ``units``, each twice, and made-up partners at a cosine of ``threshold``.

    One partner lies in the direction of another vector, the other in a random direction.
    """
    draw = np.random.default_rng(11)
    chosen = units[draw.integers(0, len(units), 2000)]
    toward = np.vstack([units[draw.integers(0, len(units), 2000)], draw.standard_normal(chosen.shape)])
    chosen = np.vstack([chosen, chosen])
    toward = toward - (toward * chosen).sum(axis=1, keepdims=True) * chosen
    length = np.linalg.norm(toward, axis=1, keepdims=True)
    apart = np.divide(toward, length, out=np.zeros_like(toward), where=length > 1e-6)
    return chosen, threshold * chosen + np.sqrt(max(0.0, 1 - threshold**2)) * apart


#: Cost of posting a vector in a table, in comparisons of two vectors.
POSTING = 500
#: Most bits of a table's key.
WIDEST = 24


def cheapest_bits(agree: np.ndarray, rows: int, recall: float) -> int:
    """Bits a table should have so that ``rows`` vectors are searched with the least work.

    ``agree`` tells per made-up pair and bit of a code whether both signs are equal.  More bits
    mean smaller buckets, but also more tables until a share of ``recall`` of the pairs meets.
    """
    costs = [POSTING + rows]  # without bits, all vectors meet in one table
    for bits in range(1, min(WIDEST, agree.shape[1]) + 1):
        stretches = [agree[:, at : at + bits].all(axis=1) for at in range(0, agree.shape[1] - bits + 1, bits)]
        met = np.mean(stretches, axis=0).reshape(2, -1).mean(axis=1).min()
        tables = max(1.0, np.log(1 - recall) / np.log1p(-min(max(met, 1e-9), 1 - 1e-9)))
        costs.append(tables * (POSTING + rows / 2**bits))
    return int(np.argmin(costs))


def fit_tables(
    units: np.ndarray, threshold: float, bits: int, rows: int, recall: float, table_bits: int | None = None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Mean and projections, one per table, with which pairs at ``threshold`` meet.

    Adds stretches of codes, each code from a rotation of its own, until a share of ``recall`` of
    made-up pairs agrees in one.  Where another rotation finds no further pair, as with vectors of
    few dimensions, tables get a bit less.
    """
    one, other = _partners(units, threshold)
    met, tables = np.zeros(len(one), bool), []
    for seed in count(7):
        mean, projection = balanced_rotation(units, bits, seed=seed)
        agree = ((one - mean) @ projection >= 0) == ((other - mean) @ projection >= 0)
        if table_bits is None:
            table_bits = cheapest_bits(agree, rows, recall)
        table_bits, before = min(table_bits, agree.shape[1]), met.sum()
        for at in range(0, agree.shape[1] - table_bits + 1, max(1, table_bits)):
            tables.append(projection[:, at : at + table_bits])
            met |= agree[:, at : at + table_bits].all(axis=1)
            if met.reshape(2, -1).mean(axis=1).min() >= recall:
                return mean, tables
        if met.sum() == before:
            table_bits -= 1


def _linked(threshold: float):
    """Links within one block pair of a table's bucket: partners per vector and a forest."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        keys, table = np.stack(group["keys"]), group["table"].iloc[0]
        near = np.triu(np.ones((len(ids),) * 2, bool), 1)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            near &= block[:, None] != block
        units = _units(matrix(group["vector"]))
        i, j = np.nonzero(near & (units @ units.T >= threshold))
        # A pair that also meets in an earlier table was counted there.
        new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        i, j = i[new], j[new]
        partners = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        part, links = np.arange(len(ids)), []
        for a, b in zip(i, j):
            if part[a] != part[b]:
                links.append((ids[a], ids[b], 0))
                part[part == part[b]] = part[a]
        links += [(x, x, n) for x, n in zip(ids[partners > 0], partners[partners > 0])]
        return pd.DataFrame(links, columns=["a", "b", "partners"], dtype="int64")

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = 64,
    table_bits: int | None = None,
    sample: int = 20_000,
    block: int = 1024,
    recall: float = 0.97,
) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more and group what links reach.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id it reaches, itself included) and ``kept`` (it is that one).

    Codes of ``bits`` signs come from iterative quantisation, fitted on about ``sample`` vectors.
    Vectors that agree in one of the codes' stretches of ``table_bits`` meet in that stretch's
    table and are compared by their original components in double precision, so no link is
    wrong.  Narrow vectors and those that share a direction agree less often, so rotations are
    added until a share of ``recall`` of pairs right at the threshold meets; closer pairs meet
    more often.  Every vector is indexed.  Unless given, ``table_bits`` follows from the number
    of vectors, so that buckets stay small as the table grows.

    Equal vectors collapse to one before and count with their number.  Buckets above ``block``
    vectors are dealt out as pairs of blocks, and tasks return counts and spanning links, never
    all pairs.  A vector that is null, zero or holds a null or non-finite component links with
    nothing; a shorter one counts as padded with zeros.  Rows that share an id count as one.
    """
    valid = usable(vectors, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    distinct = stored(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    size, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    share = min(1.0, sample / max(size, 1))
    fitted = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(2**20)) < int(share * 2**20)).select("vector").toPandas()
    fitted = _units(matrix(fitted["vector"], width)) if len(fitted) else np.eye(width or 1)
    mean, tables = fit_tables(fitted, threshold, bits, size, recall, table_bits)

    @F.pandas_udf("array<int>")
    def table_keys(column: pd.Series) -> pd.Series:
        centred = _units(matrix(column, width)) - mean
        keys = [(centred @ table >= 0) @ (1 << np.arange(table.shape[1])) for table in tables]
        return pd.Series(list(np.stack(keys, axis=1).astype(np.int32)))

    coded = stored(distinct.withColumn("keys", table_keys("vector")), "codes")
    posts = coded.select("id", F.posexplode("keys").alias("table", "key"))
    blocks = posts.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1")
    dealt = (
        coded.select("*", F.posexplode("keys").alias("table", "key"))
        .join(blocks.select("table", "key", F.ceil(F.col("n") / block).cast("int").alias("blocks")), ["table", "key"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    found = dealt.groupBy("table", "key", "low", "high").applyInPandas(_linked(threshold), "a long, b long, partners long")
    found = stored(found, "vector-links")
    partners = found.groupBy(F.col("a").alias("first")).agg(F.sum("partners").alias("partners"))
    component = connected_components(found.select("a", "b")).withColumnRenamed("id", "first")
    classes = distinct.select("vector", F.col("id").alias("first"), "copies")
    members = valid.join(classes, "vector").select("id", "first", "copies").groupBy("id").agg(
        F.min("first").alias("first"), F.max("copies").alias("copies")
    )
    return (
        vectors.select(vectors[id_col].cast("long").alias("vec_id"))
        .join(members.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .join(partners, "first", "left")
        .join(component, "first", "left")
        .select(
            "vec_id",
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
