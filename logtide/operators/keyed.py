"""The keyed table: latest record per id and merging changes into a stored table.

Upserting a log into a table keyed by id has a net effect that needs no row-at-a-
time writes: per id the record with the greatest arrival order (timestamp,
partition, offset) wins whole, nulls and older ``validDateTime`` included.  This is
an aggregation with a map-side partial step, so an id holding a third of all
messages is reduced on every map task before the shuffle and never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.schema import ARRIVAL_ORDER, STORED_FIELDS

_VALUE_FIELDS = tuple(f for f in STORED_FIELDS if f != "id")


def latest_by_key(
    records: DataFrame,
    keys: tuple[str, ...] = ("id",),
    order_by: tuple[str, ...] = ARRIVAL_ORDER,
    columns: tuple[str, ...] = STORED_FIELDS,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple, taken whole.

    ``max_by`` over a struct keeps the whole winning row; its partial aggregate runs
    before the shuffle, so hot keys are collapsed map-side.
    """
    carried = [c for c in dict.fromkeys((*columns, *order_by)) if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in carried])
    best = records.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in carried]).select(*columns)


def upsert_merge(
    target: DataFrame,
    changes: DataFrame,
    keys: tuple[str, ...] = ("id",),
    columns: tuple[str, ...] = STORED_FIELDS,
) -> DataFrame:
    """Merge one-row-per-key ``changes`` into ``target``.

    New keys are inserted, matched keys take the change's values entirely (nulls
    too), other target rows stay exactly as they were; nothing is deleted.  Keys are
    compared as the target's key type.  Merging the same changes again gives the
    same table.
    """
    value_cols = [c for c in columns if c not in keys]
    key_types = {f.name: f.dataType for f in target.schema.fields if f.name in keys}
    t = target.select(*[F.col(k) for k in keys], *value_cols, F.lit(True).alias("_in_target"))
    c = changes.select(
        *[F.col(k).cast(key_types[k]).alias(k) for k in keys],
        *[F.col(v).alias(f"_new_{v}") for v in value_cols],
        F.lit(True).alias("_changed"),
    )
    joined = t.join(c, list(keys), "full_outer")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    return joined.select(
        *keys,
        *[F.when(changed, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in value_cols],
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def changed_rows(
    target: DataFrame,
    latest: DataFrame,
    keys: tuple[str, ...] = ("id",),
    columns: tuple[str, ...] = STORED_FIELDS,
) -> DataFrame:
    """Classify each key of ``latest`` as ``insert`` (absent from ``target``),
    ``update`` (any value differs, null equal only to null) or ``unchanged``."""
    value_cols = [c for c in columns if c not in keys]
    key_types = {f.name: f.dataType for f in target.schema.fields if f.name in keys}
    t = target.select(*keys, *[F.col(v).alias(f"_old_{v}") for v in value_cols], F.lit(True).alias("_found"))
    l = latest.select(*[F.col(k).cast(key_types[k]).alias(k) for k in keys], *value_cols)
    joined = l.join(t, list(keys), "left")
    any_diff = F.lit(False)
    for v in value_cols:
        any_diff = any_diff | _differs(F.col(v), F.col(f"_old_{v}"))
    action = (
        F.when(F.col("_found").isNull(), F.lit("insert"))
        .when(any_diff, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*keys, action.alias("action"), *value_cols)


def record_versions(records: DataFrame) -> DataFrame:
    """Per id: how many valid versions the log carries, their log-time range and the
    number of distinct non-null ``num`` values."""
    return records.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("num").alias("distinct_nums"),
    )


def stale_overwrites(records: DataFrame) -> DataFrame:
    """Ids whose winning record carries an older ``validDateTime`` than another of
    their records: what last-arrival-wins costs.  One aggregation gives both the
    winner and the newest ``validDateTime``."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    per_id = records.groupBy("id").agg(
        F.max_by(F.col("validDateTime"), order).alias("winner_valid"),
        F.max("validDateTime").alias("newest_valid"),
    )
    return per_id.where(
        F.col("winner_valid").isNotNull() & (F.col("newest_valid") > F.col("winner_valid"))
    ).select("id", "winner_valid", "newest_valid")


# Seconds of log time per bucket in ``record_changes``.
CHANGE_BUCKET_SECONDS = 3600


def record_changes(records: DataFrame, bucket_seconds: int = CHANGE_BUCKET_SECONDS) -> DataFrame:
    """Every valid version of every id in arrival order (timestamp, partition,
    offset): its 1-based version number and the stored fields whose value differs
    from the previous version (null equal only to null); ``changed`` is null for an
    id's first version and empty for an exact repeat.

    One id may carry a large share of the log, so windows run per (id, time bucket).
    The previous version of a bucket's first row is the last version of the nearest
    earlier bucket, and version numbers continue from the counts of earlier buckets;
    both come from a one-row-per-bucket summary.
    """
    fields = [f for f in STORED_FIELDS if f != "id"]
    order = [F.col(c) for c in ARRIVAL_ORDER]
    size = bucket_seconds * 1_000_000
    rows = records.select("id", *ARRIVAL_ORDER, *fields).withColumn(
        "_bucket", F.floor(F.unix_micros("timestamp") / size)
    )
    per_bucket = rows.groupBy("id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*[F.col(f) for f in fields]), F.struct(*order)).alias("_last"),
    )
    earlier = Window.partitionBy("id").orderBy("_bucket")
    summary = per_bucket.select(
        "id",
        "_bucket",
        F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(earlier).alias("_carry"),
    )
    inner = Window.partitionBy("id", "_bucket").orderBy(*order)
    within = rows.select(
        "*",
        F.row_number().over(inner).alias("_k"),
        *[F.lag(f).over(inner).alias(f"_prev_{f}") for f in fields],
    )
    # Null-safe keys put no filter on one side only, so both sides share one decoded copy of the log.
    own = summary.withColumnsRenamed({"id": "_id", "_bucket": "_of"})
    joined = within.join(own, F.col("id").eqNullSafe(F.col("_id")) & F.col("_bucket").eqNullSafe(F.col("_of")), "left")
    first_in_bucket = F.col("_k") == 1
    previous = {f: F.when(first_in_bucket, F.col("_carry")[f]).otherwise(F.col(f"_prev_{f}")) for f in fields}
    has_previous = ~first_in_bucket | F.col("_carry").isNotNull()
    changed = F.filter(
        F.array(*[F.when(_differs(F.col(f), previous[f]), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        "id",
        *ARRIVAL_ORDER,
        (F.col("_before") + F.col("_k")).alias("version"),
        F.when(has_previous, changed).alias("changed"),
    )
