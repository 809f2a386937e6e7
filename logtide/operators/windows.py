"""Counting messages in tumbling time windows, and merging stored partial counts.

Windows are epoch-aligned and half-open, ``[window_start, window_end)``; windows
without messages have no row.  Counting is a plain hash aggregation with a partial
step before the shuffle, so the shuffle carries one row per (task, window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timefn import duration_seconds, tumbling_end, tumbling_start, utc_day


def window_counts(
    df: DataFrame,
    time_col: str = "timestamp",
    duration: str | int = "60 seconds",
    by: tuple[str, ...] = (),
    count_name: str = "size",
) -> DataFrame:
    """Rows per epoch-aligned tumbling window of ``time_col`` (a TIMESTAMP), optionally
    also per ``by`` columns."""
    seconds = duration_seconds(duration)
    start = tumbling_start(F.col(time_col), seconds)
    counted = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*by, start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return counted.select(
        *by,
        "window_start",
        tumbling_end(F.col("window_start"), seconds).alias("window_end"),
        count_name,
    )


def local_time_window_counts(
    df: DataFrame, time_col: str, duration: str | int = "60 seconds"
) -> DataFrame:
    """Rows per tumbling window of a TIMESTAMP_NTZ (local wall-clock) column; the
    windows are aligned on the wall-clock value itself, not on a time zone."""
    w = F.window(F.col(time_col), f"{duration_seconds(duration)} seconds")
    counted = df.where(F.col(time_col).isNotNull()).groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("size"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "size"
    )


def merge_counts(partials: DataFrame) -> DataFrame:
    """One count per window from stored partial counts.

    A batch is (run_id, batch_id); only its attempt with the greatest ``written_at``
    counts, and rows repeated whole count once.
    """
    last_attempt = partials.groupBy("run_id", "batch_id").agg(F.max("written_at").alias("_last"))
    kept = (
        partials.join(
            last_attempt,
            (partials.run_id == last_attempt.run_id)
            & (partials.batch_id == last_attempt.batch_id)
            & (partials.written_at == last_attempt._last),
            "left_semi",
        )
        .distinct()
    )
    return kept.groupBy("window_start", "window_end").agg(F.sum("size").cast("bigint").alias("size"))


def replayed_batches(partials: DataFrame) -> DataFrame:
    """Stored count batches written more than once, as after a failure and replay."""
    per_batch = partials.groupBy("run_id", "batch_id").agg(
        F.count_distinct("written_at").alias("attempts"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )
    return per_batch.where(F.col("attempts") >= 2)


def reject_rate_by_minute(checked: DataFrame, duration: str | int = "60 seconds") -> DataFrame:
    """Per window of log time, distinct messages that were valid and that were rejected."""
    seconds = duration_seconds(duration)
    start = tumbling_start(F.col("timestamp"), seconds)
    counted = checked.groupBy(start.alias("window_start")).agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return counted.select(
        "window_start",
        tumbling_end(F.col("window_start"), seconds).alias("window_end"),
        "valid",
        "rejected",
    )


def daily_counts(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per UTC day of log time, optionally per ``by`` columns (nulls form a group)."""
    return records.groupBy(utc_day(F.col("timestamp")).alias("day"), *by).agg(
        F.count(F.lit(1)).alias("messages")
    )


def approx_distinct_per_window(
    records: DataFrame, col: str, duration: str | int = "1 hour", rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct values of ``col`` per tumbling window (HyperLogLog++,
    relative standard deviation ``rsd``); a fixed-size sketch per window."""
    seconds = duration_seconds(duration)
    start = tumbling_start(F.col("timestamp"), seconds)
    counted = records.groupBy(start.alias("window_start")).agg(
        F.approx_count_distinct(col, rsd).alias(f"approx_{col}s")
    )
    return counted.select(
        "window_start",
        tumbling_end(F.col("window_start"), seconds).alias("window_end"),
        f"approx_{col}s",
    )


def approx_quantiles_per_window(
    records: DataFrame, col: str, duration: str | int = "1 hour", accuracy: int = 10_000
) -> DataFrame:
    """Exact row count and approximate median and 99th percentile of ``col`` per
    tumbling window; ``accuracy`` bounds the rank error at 1/accuracy of n."""
    seconds = duration_seconds(duration)
    start = tumbling_start(F.col("timestamp"), seconds)
    return records.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, 0.5, accuracy).alias("p50"),
        F.percentile_approx(col, 0.99, accuracy).alias("p99"),
    )


def ranked_counts(df: DataFrame, by: str, k: int, count_name: str = "messages") -> DataFrame:
    """Groups of ``by`` with their row count and a competition rank (1 + the number
    of groups with more rows, so ties share a rank); keeps ranks <= k."""
    counted = df.groupBy(by).agg(F.count(F.lit(1)).alias(count_name))
    return rank_counted(counted, by, k, count_name)


def rank_counted(counted: DataFrame, by: str, k: int, count_name: str = "messages") -> DataFrame:
    """Competition ranks <= k over one-row-per-group counts.

    Ranks are computed over the distinct count values at or above the k-th largest
    count, which are at most k rows; that small table is broadcast back, so any
    number of tied groups is ranked without gathering them in one task.
    """
    kth = counted.select(count_name).orderBy(F.col(count_name).desc()).limit(k).agg(F.min(count_name).alias("_kth"))
    eligible = counted.join(F.broadcast(kth), F.col(count_name) >= F.col("_kth")).drop("_kth")
    levels = eligible.groupBy(count_name).agg(F.count(F.lit(1)).alias("_groups"))
    above = Window.orderBy(F.col(count_name).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        count_name,
        (F.lit(1) + F.coalesce(F.sum("_groups").over(above), F.lit(0))).cast("int").alias("rank"),
    )
    return eligible.join(F.broadcast(ranks), count_name).select(by, count_name, "rank")
