"""Consumer-group offsets against the log: committed positions, reading from them,
end offsets, progress and lag.

Per-partition tables (one row per topic partition, or per group and partition) are
small by construction: their size grows with the number of partitions, not with
messages.  They are broadcast only after their row count has been checked against
``BROADCAST_ROW_LIMIT``; above it the plan falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.session import cut_lineage

# Largest per-partition table broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

_TP = ["topic", "partition"]


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``limit`` rows.

    The count runs on an already small, aggregated table; a table over the limit
    is joined by shuffle instead.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def latest_commits(commits: DataFrame) -> DataFrame:
    """The current committed offset of each (group, topic, partition): the commit with
    the greatest commit_ts, ties to the greatest offset.  A later commit that moves
    back (a reset) wins like any other."""
    order = F.struct("commit_ts", "committed_offset")
    best = commits.groupBy("group_id", *_TP).agg(F.max(order).alias("_c"))
    return best.select(
        "group_id", *_TP, F.col("_c.committed_offset").alias("committed_offset"), F.col("_c.commit_ts").alias("commit_ts")
    )


def group_position(commits: DataFrame, group: str) -> DataFrame:
    """topic, partition, committed_offset of one consumer group."""
    return latest_commits(commits.where(F.col("group_id") == group)).select(*_TP, "committed_offset")


# Commit history is cut into buckets of this many seconds of commit time.
COMMIT_BUCKET_SECONDS = 86_400


def commit_regressions(commits: DataFrame, bucket_seconds: int = COMMIT_BUCKET_SECONDS) -> DataFrame:
    """Commits that move a group's position backwards on a partition, such as resets.

    Commits are ordered by (commit_ts, committed_offset).  Windows run per (group,
    partition, time bucket), so a long commit history is spread over many tasks; the
    first commit of a bucket finds its predecessor as the last commit of the nearest
    earlier bucket through a one-row-per-bucket summary.
    """
    keys = ["group_id", *_TP]
    distinct = (
        commits.select(*keys, "committed_offset", "commit_ts")
        .distinct()
        .withColumn("_bucket", F.floor(F.unix_micros("commit_ts") / (bucket_seconds * 1_000_000)))
    )
    inner = Window.partitionBy(*keys, "_bucket").orderBy("commit_ts", "committed_offset")
    with_prev = distinct.withColumn("_prev", F.lag("committed_offset").over(inner))
    last = distinct.groupBy(*keys, "_bucket").agg(
        F.max(F.struct("commit_ts", "committed_offset")).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(
        *keys, "_bucket", F.lag(F.col("_last.committed_offset")).over(earlier).alias("_carry")
    )
    joined = with_prev.join(carry, [*keys, "_bucket"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.where(F.col("committed_offset") < previous).select(
        *keys, "commit_ts", "committed_offset", previous.alias("previous_offset")
    )


# Committed partitions up to which the scan itself is told where to start.
PUSHED_PARTITIONS = 10_000


def _from_least(log: DataFrame, position: DataFrame) -> DataFrame:
    """``log`` without most rows below the least committed offset, as a filter that files and row
    groups can be skipped by.  Partitions without a commit stay whole."""
    found = position.limit(PUSHED_PARTITIONS + 1).collect()
    if not found or len(found) > PUSHED_PARTITIONS:
        return log
    committed = F.lit(False)
    for topic in {r.topic for r in found}:
        committed |= (F.col("topic") == topic) & F.col("partition").isin([r.partition for r in found if r.topic == topic])
    return log.where((F.col("offset") >= min(r.committed_offset for r in found)) | ~committed)


def scan_from_offsets(log: DataFrame, position: DataFrame) -> DataFrame:
    """Rows of each partition at or after the committed offset; a partition without a
    commit is read from the start.  Repeated log rows are kept."""
    joined = _from_least(log, position).join(small_side(position), _TP, "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("committed_offset"), F.lit(0))).drop(
        "committed_offset"
    )


def partition_offsets(log: DataFrame) -> DataFrame:
    """End offset of every partition present: the greatest offset plus one."""
    return log.groupBy(*_TP).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_progress(log: DataFrame, position: DataFrame, with_unread: bool = False) -> DataFrame:
    """Per partition of the log: committed offset (null without a commit), the next
    offset the group will read (least offset present at or above the commit, else the
    end offset), the end offset and lag = end - next.  With ``with_unread`` also the
    number of distinct offsets at or above the next offset.

    One pass over the log: the small position table is broadcast and every figure
    is an aggregate of the same grouped scan.
    """
    pos = small_side(position)
    joined = log.select(*_TP, "offset").join(pos, _TP, "left")
    committed = F.coalesce(F.col("committed_offset"), F.lit(0))
    unread = F.col("offset") >= committed
    aggs = [
        F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
        F.min(F.when(unread, F.col("offset"))).alias("_first_unread"),
        (F.max("offset") + 1).alias("end_offset"),
    ]
    if with_unread:
        aggs.append(F.count_distinct(F.when(unread, F.col("offset"))).alias("unread"))
    per = joined.groupBy(*_TP).agg(*aggs)
    next_offset = F.coalesce(F.col("_first_unread"), F.col("end_offset"))
    cols = [
        *_TP,
        "committed_offset",
        next_offset.alias("next_offset"),
        "end_offset",
        (F.col("end_offset") - next_offset).alias("lag"),
    ]
    if with_unread:
        cols.append("unread")
    return per.select(*cols)


# Offsets per block in ``offset_report``.
OFFSET_BLOCK = 1 << 16


def offset_report(log: DataFrame, commits: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """For every consumer group and log partition (also pairs without a commit): the
    committed offset, next offset, end offset, lag and distinct unread offsets.

    Commits join the offsets of their partition as marks, so one pass over the log answers
    all groups.  Running counts go from the end of each block of ``block`` offsets to its
    start, and one row per block carries what lies in the blocks above.
    """
    positions = latest_commits(commits).select("group_id", *_TP, "committed_offset")
    marks = positions.select(*_TP, F.col("committed_offset").alias("offset"), F.lit(True).alias("_mark")).distinct()
    rows = log.select(*_TP, "offset", F.lit(False).alias("_mark")).unionByName(marks)
    each = (
        rows.withColumn("_block", F.floor(F.col("offset") / block))
        .repartition(*_TP, "_block")  # serves the three steps below
        .groupBy(*_TP, "_block", "offset")
        .agg(F.max(F.when(~F.col("_mark"), F.col("offset"))).alias("_at"), F.max("_mark").alias("_mark"))
    )
    onward = Window.partitionBy(*_TP, "_block").orderBy(F.desc("offset")).rowsBetween(Window.unboundedPreceding, 0)
    counted = each.withColumns({"_next": F.min("_at").over(onward), "_n": F.count("_at").over(onward)})
    found = F.when(F.col("_mark"), F.struct(F.col("offset").alias("committed_offset"), "_next", "_n"))
    blocks = cut_lineage(counted.groupBy(*_TP, "_block").agg(
        F.max("_n").alias("_total"), F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.collect_list(found).alias("_marks")
    ))
    above = Window.partitionBy(*_TP).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.select(*_TP, "_marks", F.min("_first").over(above).alias("_later"), F.sum("_total").over(above).alias("_more"))
    at_marks = later.select(*_TP, "_later", "_more", F.inline("_marks")).select(
        *_TP, "committed_offset", F.coalesce("_next", "_later").alias("_next"), (F.col("_n") + F.coalesce("_more", F.lit(0))).alias("_n")
    )
    ends = blocks.groupBy(*_TP).agg(
        (F.max("_last") + 1).alias("end_offset"), F.min("_first").alias("_first"), F.sum("_total").alias("_total")
    ).where("end_offset is not null")
    # The report has one row per group and partition, so its rows are this product of
    # two small metadata tables.
    pairs = ends.crossJoin(small_side(commits.select("group_id").distinct()))
    report = pairs.join(positions, ["group_id", *_TP], "left").join(at_marks, [*_TP, "committed_offset"], "left")
    uncommitted = F.col("committed_offset").isNull()
    next_offset = F.coalesce(F.when(uncommitted, F.col("_first")).otherwise(F.col("_next")), "end_offset")
    return report.select(
        "group_id",
        *_TP,
        "committed_offset",
        next_offset.alias("next_offset"),
        "end_offset",
        (F.col("end_offset") - next_offset).alias("lag"),
        F.when(uncommitted, F.col("_total")).otherwise(F.col("_n")).alias("unread"),
    )


def group_lag_totals(report: DataFrame) -> DataFrame:
    """Per consumer group: partitions reported, partitions committed, summed lag and
    unread messages."""
    return report.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.count("committed_offset").alias("committed"),
        F.sum("lag").cast("bigint").alias("lag"),
        F.sum("unread").cast("bigint").alias("unread"),
    )


def start_offsets(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group: the ``startingOffsets`` text with which a topic read resumes
    where the group stopped, -2 (the earliest) standing for partitions without a commit."""
    groups = commits.select("group_id").distinct()
    # Every group lists every partition: the product of two small metadata tables.
    pairs = log.select(*_TP).distinct().crossJoin(small_side(groups))
    found = pairs.join(latest_commits(commits), ["group_id", *_TP], "left")
    entry = F.struct("partition", F.coalesce(F.col("committed_offset"), F.lit(-2)).alias("offset"))
    topics = found.groupBy("group_id", "topic").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    listed = topics.groupBy("group_id").agg(F.array_sort(F.collect_list(F.struct("topic", "entries"))).alias("topics"))

    def offsets_of(topic):
        entries = F.transform(topic["entries"], lambda e: F.struct(e["partition"].cast("string"), e["offset"]))
        return F.struct(topic["topic"], F.map_from_entries(entries))

    return listed.select("group_id", F.to_json(F.map_from_entries(F.transform("topics", offsets_of))).alias("starting_offsets"))


# Offsets in a bucket of ``commit_delay``.
DELAY_BUCKET = 1 << 16


def commit_delay(log: DataFrame, commits: DataFrame, bucket: int = DELAY_BUCKET) -> DataFrame:
    """Per consumer group and UTC hour of log time: how long messages waited until the group
    first committed past them, and how many it never did.

    Committed offsets cut a partition into segments whose messages every group committed
    together.  Messages are summed by segment and hour first; only those sums meet the groups.
    """
    marks = commits.select(*_TP, F.col("committed_offset").alias("offset")).distinct()
    rows = (
        log.select(*_TP, "offset", "timestamp").distinct()
        .unionByName(marks.select("*", F.lit(None).cast("timestamp").alias("timestamp")))
        .withColumn("_bucket", F.floor(F.col("offset") / bucket))
        .withColumn("_mark", F.when(F.col("timestamp").isNull(), F.col("offset")))
    )
    # The segment of a message starts at the last mark at or before it, perhaps in an earlier bucket.
    last = rows.groupBy(*_TP, "_bucket").agg(F.max("_mark").alias("_last"))
    earlier = Window.partitionBy(*_TP).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*_TP, "_bucket", F.max("_last").over(earlier).alias("_carry"))
    so_far = Window.partitionBy(*_TP, "_bucket").orderBy("offset")
    placed = rows.withColumn("_mark", F.max("_mark").over(so_far)).where("timestamp is not null").join(carried, [*_TP, "_bucket"])
    hour, micros = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600), F.unix_micros("timestamp")
    sums = placed.groupBy(*_TP, F.coalesce("_mark", "_carry", F.lit(-1)).alias("_segment"), hour.alias("window_start")).agg(
        F.count("*").alias("_n"), F.min(micros).alias("_least"), F.sum(micros.cast("decimal(38,0)")).alias("_sum")
    )
    # Per group and segment, the first commit beyond the segment's start.
    groups = commits.select("group_id").distinct()
    starts = marks.select(*_TP, F.col("offset").alias("_segment")).union(marks.select(*_TP, F.lit(-1))).distinct()
    own = commits.groupBy("group_id", *_TP, F.col("committed_offset").alias("_segment")).agg(F.min("commit_ts").alias("_ts"))
    beyond = Window.partitionBy("group_id", *_TP).orderBy(F.desc("_segment")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = starts.crossJoin(small_side(groups)).join(own, ["group_id", *_TP, "_segment"], "left").select(
        "group_id", *_TP, "_segment", F.unix_micros(F.min("_ts").over(beyond)).alias("_at")
    )
    met = sums.crossJoin(small_side(groups)).join(firsts, ["group_id", *_TP, "_segment"], "left")
    done = F.col("_at").isNotNull()
    waited = F.col("_at").cast("decimal(20,0)") * F.col("_n") - F.col("_sum")
    return met.groupBy("group_id", "window_start").agg(
        F.sum("_n").alias("messages"),
        F.sum(F.when(done, 0).otherwise(F.col("_n"))).cast("bigint").alias("uncommitted"),
        F.max(F.col("_at") - F.col("_least")).alias("max_delay_us"),
        (F.sum(waited).cast("double") / F.sum(F.when(done, F.col("_n")))).alias("mean_delay_us"),
    )


# Seconds of log time per bucket in ``lag_history``.
LAG_BUCKET_SECONDS = 3600


def lag_history(log: DataFrame, commits: DataFrame, bucket_seconds: int = LAG_BUCKET_SECONDS) -> DataFrame:
    """Per commit: the partition's end offset at commit time (one past the greatest
    offset among messages with timestamp at or before commit_ts, null if none) and
    the lag then, end_offset_at_commit - committed_offset.

    An as-of lookup without pairing commits with messages: commits are merged into
    the message stream of their partition as marker rows; a running maximum of
    offsets runs per (partition, time bucket), and the maximum of all earlier buckets
    comes from a one-row-per-bucket summary.  Messages at exactly commit_ts sort
    before the commit.
    """
    keys = ["group_id", *_TP, "committed_offset", "commit_ts"]
    size = bucket_seconds * 1_000_000

    def bucket(ts):
        return F.floor(F.unix_micros(ts) / size)

    msgs = log.select(*_TP, "offset", "timestamp").distinct().select(
        *_TP, F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), F.col("offset").alias("_offset"),
        F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("bigint").alias("committed_offset"),
    )
    marks = commits.select(*keys).distinct().select(
        *_TP, F.col("commit_ts").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_offset"),
        "group_id", "committed_offset",
    )
    rows = msgs.unionByName(marks).withColumn("_bucket", bucket(F.col("_t")))
    # One row per bucket holding messages or commits; commit-only buckets have no
    # maximum of their own but still need the maximum of all earlier buckets.
    buckets = rows.groupBy(*_TP, "_bucket").agg(F.max("_offset").alias("_bucket_max"))
    earlier = Window.partitionBy(*_TP).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*_TP, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    inner = (
        Window.partitionBy(*_TP, "_bucket")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = rows.withColumn("_inner", F.max("_offset").over(inner)).where(F.col("_kind") == 1)
    joined = marked.join(carry, [*_TP, "_bucket"], "left")
    latest = F.greatest(F.col("_inner"), F.col("_carry"))
    end_at = latest + 1
    return joined.select(
        "group_id", *_TP, F.col("_t").alias("commit_ts"), "committed_offset",
        end_at.alias("end_offset_at_commit"), (end_at - F.col("committed_offset")).alias("lag"),
    )
