"""Vector columns as matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have an id and finite components only.

    With ``label_col`` also ``label`` (long), of the rows that have one.
    """
    rows = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("vector"),
                     *([df[label_col].cast("long").alias("label")] if label_col else []))
    rows = rows.filter("label is not null") if label_col else rows
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd)


def block_of(id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")


def matrix(vectors, width: int = 0) -> np.ndarray:
    """Rows of doubles; shorter vectors are padded with zeros."""
    out = np.zeros((len(vectors), max(width, *map(len, vectors))))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out
