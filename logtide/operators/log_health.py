"""Profiling a message log: late and repeated messages, offset gaps, key spread.

Everything here works on distinct messages (copies at one topic, partition and
offset count once) unless a function counts the copies themselves.  Per-partition
orderings use a shuffle keyed on the topic partition plus an offset range bucket,
so one partition holding a third of the log is still cut into many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.codec import utf8_text
from logtide.schema import MESSAGE_KEY

_TP = ["topic", "partition"]

# Offsets per bucket when a partition is cut into ordered ranges.
OFFSET_BUCKET = 1 << 16


def _distinct(log: DataFrame, *cols: str) -> DataFrame:
    # Copies are equal rows: whole-row distinct keeps one, as a hash aggregation.
    return log.select(*MESSAGE_KEY, *[c for c in cols if c not in MESSAGE_KEY]).distinct()


def with_prior_max(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Distinct ``messages`` with ``prior_max``, the greatest timestamp at a lower offset of the
    same partition.

    A running maximum over one partition would put the whole partition in one task.
    Instead each offset bucket gets its own running maximum, and the maximum of all
    earlier buckets comes from a small per-bucket summary (one row per bucket)
    combined by a second, tiny window.
    """
    msgs = messages.withColumn("_bucket", F.floor(F.col("offset") / bucket))
    per_bucket = msgs.groupBy(*_TP, "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    earlier = Window.partitionBy(*_TP).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*_TP, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    inner = Window.partitionBy(*_TP, "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = msgs.withColumn("_inner", F.max("timestamp").over(inner))
    joined = within.join(carry, [*_TP, "_bucket"], "left")
    return joined.select(*messages.columns, F.greatest(F.col("_inner"), F.col("_carry")).alias("prior_max"))


def late_messages(log: DataFrame, threshold_seconds: int = 60, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages whose timestamp is more than ``threshold_seconds`` older than the
    greatest timestamp at a lower offset of the same partition."""
    timed = with_prior_max(_distinct(log, "timestamp"), bucket)
    lateness = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return timed.withColumn("lateness_us", lateness).where(F.col("lateness_us") > threshold_seconds * 1_000_000)


def _send_group() -> list:
    return [*_TP, "key", "value", "timestamp"]


def redelivered_messages(log: DataFrame) -> DataFrame:
    """Messages the producer sent more than once: equal key, value and timestamp at
    different offsets of one partition (bytes compared exactly, null equal to null).

    SHA-256 digests stand for the values, so payloads are never shuffled.
    """
    msgs = _distinct(log.withColumn("value", F.unhex(F.sha2("value", 256))), "key", "value", "timestamp")
    grouped = msgs.groupBy(*_send_group()).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return grouped.where(F.col("copies") >= 2).select(*_TP, "first_offset", "last_offset", "copies")


def dedupe_messages(log: DataFrame) -> DataFrame:
    """The log without repeated rows and without producer re-sends: per sent message
    (topic, partition, key, value, timestamp) only the least offset is kept, with all
    its columns unchanged.

    Copies at one offset are equal rows and fall in the same sent message, so one
    aggregation with a map-side partial step does both.
    """
    first = log.groupBy(*_send_group()).agg(
        F.min("offset").alias("offset"),
        F.min_by("timestampType", "offset").alias("timestampType"),
    )
    return first.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Per partition: offsets occurring more than once and rows beyond the first."""
    per_offset = log.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    per_tp = per_offset.groupBy(*_TP).agg(
        F.count_if(F.col("_rows") > 1).alias("offsets_repeated"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("extra_rows"),
    )
    return per_tp.where(F.col("extra_rows") > 0)


def offset_gaps(log: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of absent offsets between a partition's least and greatest offset:
    gap_start is the first absent offset, gap_end the next present one.

    Each present offset looks for its successor inside its own offset bucket; the
    last offset of a bucket finds it as the first offset of the next non-empty bucket
    through a per-bucket summary, so no task holds a whole partition.
    """
    offs = log.select(*_TP, "offset").distinct().withColumn("_bucket", F.floor(F.col("offset") / bucket))
    inner = Window.partitionBy(*_TP, "_bucket").orderBy("offset")
    with_next = offs.withColumn("_next", F.lead("offset").over(inner))
    summary = offs.groupBy(*_TP, "_bucket").agg(F.min("offset").alias("_first"))
    following = Window.partitionBy(*_TP).orderBy("_bucket")
    next_first = summary.select(*_TP, "_bucket", F.lead("_first").over(following).alias("_next_bucket_first"))
    joined = with_next.join(next_first, [*_TP, "_bucket"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    gaps = joined.where(nxt.isNotNull() & (nxt > F.col("offset") + 1))
    return gaps.select(
        *_TP,
        (F.col("offset") + 1).alias("gap_start"),
        nxt.alias("gap_end"),
        (nxt - F.col("offset") - 1).alias("missing"),
    )


def partition_stats(log: DataFrame) -> DataFrame:
    """Per partition: rows (repeats included), distinct messages, offset range, time
    range and distinct non-null keys (compared as bytes)."""
    each = log.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_least"), F.max("timestamp").alias("_greatest")
    )
    figures = each.groupBy(*_TP).agg(
        F.sum("_rows").alias("log_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.min("_least").alias("min_ts"),
        F.max("_greatest").alias("max_ts"),
    )
    # Keys apart: two distinct counts in one aggregation would copy every row for each.
    keys = log.select(*_TP, "key").distinct().groupBy(*_TP).agg(F.count("key").alias("distinct_keys"))
    return figures.join(keys, _TP)


def key_partition_spread(log: DataFrame) -> DataFrame:
    """Message keys (compared as bytes) found in two or more partitions of a topic,
    with the number of partitions and of distinct messages carrying them."""
    msgs = _distinct(log, "key").where(F.col("key").isNotNull())
    per_key_tp = msgs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_key_tp.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("_n").cast("bigint").alias("messages")
    )
    return per_key.where(F.col("partitions") >= 2).select(
        "topic", utf8_text(F.col("key")).alias("key"), "partitions", "messages"
    )


def payload_key_mismatch(records_with_key: DataFrame) -> DataFrame:
    """Valid messages whose message key (as UTF-8 text) differs from the record's
    city: exact comparison, a null on one side only counts as a difference."""
    keyed = records_with_key.select(*MESSAGE_KEY, utf8_text(F.col("key")).alias("key"), "city")
    return keyed.where(~F.col("key").eqNullSafe(F.col("city")))
