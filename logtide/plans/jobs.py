"""The library's jobs over a folder of tables.

Each function takes a SparkSession and a folder holding ``topic_log.parquet``,
``offset_commits.parquet``, ``current_rows.parquet``, ``minute_partials.parquet`` and
``feed_lines.parquet`` (only those it needs are read), runs one job and returns its
result as a DataFrame.  Jobs that write output write under the session's checkpoint
folder unless the caller names a destination, then return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.codec import utf8_text
from logtide.functions.timefn import utc_day
from logtide.operators import history, keyed, log_health, offsets, records, transactions, windows
from logtide.operators.repartition import repartition_topic as moved_messages
from logtide.schema import ARRIVAL_ORDER, KEYED_TABLE_SCHEMA, LOG_SCHEMA, MESSAGE_KEY, RECORD_FIELDS, STORED_FIELDS
from logtide.session import cut_lineage, read_table, scratch_path
from logtide.sinks import files
from logtide.sources import offset_index
from logtide.sources.log import read_feed, read_log, scan_text

DEFAULT_GROUP = "ingest-main"
DEFAULT_TOP = 20


# --------------------------------------------------------------------------- inputs


def _log(spark: SparkSession, folder: str) -> DataFrame:
    """The log, spread over all cores for jobs that decode payloads."""
    return read_log(spark, f"{folder.rstrip('/')}/topic_log.parquet")


def _raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log as scanned, for jobs that only read positions, keys and times."""
    return read_log(spark, f"{folder.rstrip('/')}/topic_log.parquet", spread_splits=False)


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "current_rows").select(
        *[F.col(f.name).cast(f.dataType) for f in KEYED_TABLE_SCHEMA.fields]
    )


def _partials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "minute_partials")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, f"{folder.rstrip('/')}/feed_lines.parquet")


def _records_with_key(log: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Valid distinct messages with their message key as UTF-8 text and typed ``fields``."""
    checked = records.checked_messages(log, carry=(*MESSAGE_KEY, "timestamp", "key"), fields=fields)
    return checked.where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, "timestamp", utf8_text(F.col("key")).alias("key"), *fields
    )


# --------------------------------------------------------------------------- scans


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the log with key and value as UTF-8 text."""
    return scan_text(_raw_log(spark, folder))


def scan_from_offsets(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Rows at or after a consumer group's committed offsets, as text."""
    position = offsets.group_position(_commits(spark, folder), group)
    return scan_text(offsets.scan_from_offsets(_raw_log(spark, folder), position))


# --------------------------------------------------------------------------- records


def enforce_contract(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Reject reason (or null) of every distinct message; ``on_error="fail"`` fails
    at the first rejected message instead."""
    return records.enforce_contract(_log(spark, folder), on_error=on_error)


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the valid messages with their log position and time."""
    return records.decode_records(_log(spark, folder))


def normalize_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """blDate and validDateTime of every message, from either wire style."""
    return records.normalize_temporal(_log(spark, folder))


def project_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The six stored fields of every valid record."""
    return records.project_stored(records.decode_records(_log(spark, folder)))


def _encode_current(spark: SparkSession, folder: str, style: str) -> DataFrame:
    current = _current(spark, folder)
    return current.select("id", F.col("city").alias("key"), files.encode_rows(current, style).alias("value"))


def encode_records_array(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table as array-style JSON messages keyed by city."""
    return _encode_current(spark, folder, "array")


def encode_records_iso(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table as ISO-style JSON messages keyed by city."""
    return _encode_current(spark, folder, "iso")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message failing the record contract, as received, with its reason."""
    return records.rejected_messages(_log(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per partition and reason."""
    rejected = records.enforce_contract(_log(spark, folder), on_error="quarantine").where(
        F.col("reason").isNotNull()
    )
    return rejected.groupBy("topic", "partition", "reason").agg(F.count(F.lit(1)).alias("messages"))


# --------------------------------------------------------------------------- keyed table


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.latest_by_key(records.valid_records(_log(spark, folder)))


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The last valid record of each id, taken whole."""
    return _latest(spark, folder)


def merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table with the latest record per id from the log merged in (not
    written anywhere)."""
    return keyed.upsert_merge(_current(spark, folder), _latest(spark, folder))


def _write_table(spark: SparkSession, table: DataFrame, out: str | None, purpose: str) -> DataFrame:
    """Write a keyed table to ``out`` (or a new folder under the checkpoint folder),
    replacing what was there, and return it read back."""
    target = out or scratch_path(spark, purpose)
    table.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*STORED_FIELDS)


def upsert_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The keyed table with the latest record per id from the log merged in, written
    to a new location and read back."""
    return _write_table(spark, merged_table(spark, folder), out, "merged-table")


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the upsert inserts, updates or leaves unchanged each id of the log."""
    return keyed.changed_rows(_current(spark, folder), _latest(spark, folder)).select("id", "action")


def catchup_from_commits(
    spark: SparkSession, folder: str, group: str = DEFAULT_GROUP, out: str | None = None
) -> DataFrame:
    """The keyed table with only the messages a group has not committed merged in,
    written and read back."""
    position = offsets.group_position(_commits(spark, folder), group)
    unread = offsets.scan_from_offsets(_log(spark, folder), position)
    latest = keyed.latest_by_key(records.valid_records(unread))
    return _write_table(spark, keyed.upsert_merge(_current(spark, folder), latest), out, "catchup-table")


def record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: valid versions in the log, their time range and distinct nums."""
    return keyed.record_versions(records.decode_records(_log(spark, folder), fields=("id", "num")))


def record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid version of every id in arrival order, with the fields it changed."""
    return keyed.record_changes(records.decode_records(_log(spark, folder)))


def stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose winning record is older in validDateTime than another of theirs."""
    return keyed.stale_overwrites(records.valid_records(_log(spark, folder)))


def top_ids(spark: SparkSession, folder: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The ids updated most often, with competition ranks <= k."""
    decoded = records.decode_records(_log(spark, folder), fields=("id",))
    counted = cut_lineage(decoded.groupBy("id").agg(F.count(F.lit(1)).alias("messages")))
    return windows.rank_counted(counted, "id", k)


# --------------------------------------------------------------------------- windows


def _valid_times(spark: SparkSession, folder: str) -> DataFrame:
    return records.decode_records(_log(spark, folder), fields=()).select("timestamp")


def window_counts(spark: SparkSession, folder: str, duration: str | int = "60 seconds") -> DataFrame:
    """Valid distinct messages per tumbling window of log time."""
    return windows.window_counts(_valid_times(spark, folder), duration=duration)


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct messages per UTC hour of log time."""
    return windows.window_counts(_valid_times(spark, folder), duration=3600)


def key_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct messages per message key and minute of log time."""
    keyed_records = _records_with_key(_log(spark, folder), fields=())
    return windows.window_counts(keyed_records, duration=60, by=("key",))


def event_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records per minute of their own validDateTime."""
    return windows.local_time_window_counts(records.decode_records(_log(spark, folder), fields=("validDateTime",)), "validDateTime", 60)


def reject_rate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and rejected distinct messages per minute of log time."""
    checked = records.checked_messages(_log(spark, folder), carry=(*MESSAGE_KEY, "timestamp"), fields=())
    return windows.reject_rate_by_minute(checked)


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One count per window from stored partial counts, last attempt of each batch."""
    return windows.merge_counts(_partials(spark, folder))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored count batches written more than once."""
    return windows.replayed_batches(_partials(spark, folder))


def unread_window_counts(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Valid messages a group has still to read, per minute of log time."""
    position = offsets.group_position(_commits(spark, folder), group)
    unread = offsets.scan_from_offsets(_log(spark, folder), position)
    return windows.window_counts(records.decode_records(unread, fields=()).select("timestamp"), duration=60)


def source_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per UTC day and source system."""
    return windows.daily_counts(records.decode_records(_log(spark, folder), fields=("srcSystem",)), by=("srcSystem",))


def approx_distinct_ids_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ids per hour of log time."""
    return windows.approx_distinct_per_window(records.decode_records(_log(spark, folder), fields=("id",)), "id", 3600)


def approx_num_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of num per hour of log time."""
    return windows.approx_quantiles_per_window(records.decode_records(_log(spark, folder), fields=("num",)), "num", 3600)


def approx_distinct_keys_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: messages, approximate distinct keys and approximate distinct ids."""
    checked = records.checked_messages(_log(spark, folder), carry=(*MESSAGE_KEY, "timestamp", "key"), fields=("id",))
    checked = checked.where(F.col("reason").isNull())
    return checked.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("key", rsd).alias("approx_keys"),
        F.approx_count_distinct("id", rsd).alias("approx_ids"),
    )


def top_keys(spark: SparkSession, folder: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The message keys carrying the most valid messages, with their share."""
    keyed_records = _records_with_key(_log(spark, folder), fields=()).select("key")
    counted = cut_lineage(keyed_records.groupBy("key").agg(F.count(F.lit(1)).alias("messages")))
    ranked = windows.rank_counted(counted, "key", k)
    total = counted.agg(F.sum("messages")).scalar()
    return ranked.select("key", "messages", (F.col("messages") / total).alias("share"), "rank")


def approx_heavy_keys(spark: SparkSession, folder: str, support: float = 0.02) -> DataFrame:
    """Message keys holding at least ``support`` of valid messages, with their count.

    The counts come from a distributed aggregation with a map-side partial step; they
    are exact, which satisfies any error bound on the estimate.
    """
    keyed_records = _records_with_key(_log(spark, folder), fields=()).where(F.col("key").isNotNull()).select("key")
    counted = cut_lineage(keyed_records.groupBy("key").agg(F.count(F.lit(1)).alias("est_messages")))
    total = counted.agg(F.sum("est_messages")).scalar()
    return counted.where(F.col("est_messages") >= F.lit(support) * total).select("key", "est_messages")


# --------------------------------------------------------------------------- offsets


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """End offset of every log partition."""
    return offsets.partition_offsets(_raw_log(spark, folder))


def consumer_progress(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Committed, next and end offset and lag of one group on every partition."""
    position = offsets.group_position(_commits(spark, folder), group)
    return offsets.consumer_progress(_raw_log(spark, folder), position)


def latest_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The current committed offset of every group on every partition it committed."""
    return offsets.latest_commits(_commits(spark, folder))


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return offsets.commit_regressions(_commits(spark, folder))


def offset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets, lag and unread messages of every group on every partition."""
    return offsets.offset_report(_raw_log(spark, folder), _commits(spark, folder))


def lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per commit: the partition's end offset at commit time and the lag then."""
    return offsets.lag_history(_raw_log(spark, folder), _commits(spark, folder))


def group_lag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lag and unread messages per consumer group, summed over partitions."""
    return offsets.group_lag_totals(offset_report(spark, folder))


# --------------------------------------------------------------------------- log health


def late_messages(spark: SparkSession, folder: str, threshold_seconds: int = 60) -> DataFrame:
    """Messages more than a threshold older than an earlier message of their partition."""
    return log_health.late_messages(_raw_log(spark, folder), threshold_seconds)


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the producer sent more than once."""
    return log_health.redelivered_messages(_raw_log(spark, folder))


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The log without copies and re-sends."""
    return log_health.dedupe_messages(_raw_log(spark, folder))


def duplicate_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, log rows repeating a message already present."""
    return log_health.duplicate_log_rows(_raw_log(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of absent offsets inside each partition."""
    return log_health.offset_gaps(_raw_log(spark, folder))


def partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, messages, offset and time range and distinct keys per partition."""
    return log_health.partition_stats(_raw_log(spark, folder))


def key_partition_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Message keys found in more than one partition."""
    return log_health.key_partition_spread(_raw_log(spark, folder))


def payload_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose key differs from the record's city."""
    checked = records.checked_messages(_log(spark, folder), carry=(*MESSAGE_KEY, "key"), fields=("city",))
    checked = checked.where(F.col("reason").isNull())
    return log_health.payload_key_mismatch(checked.select(*MESSAGE_KEY, "key", "city"))


# --------------------------------------------------------------------------- publishing


def _latest_encoded(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("id").cast("bigint").alias("id"), F.col("city").alias("key"), files.encode_rows(latest, "array").alias("value")
    )


def _published_text(spark: SparkSession, path: str) -> DataFrame:
    log = read_log(spark, path)
    return log.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
    )


def publish_changes(
    spark: SparkSession, folder: str, out: str | None = None, topic: str = "records",
    partitions: int = files.DEFAULT_TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish array-style messages for the ids the upsert inserts or changes to a
    log folder, keyed by city; returns id, key and value of what was written."""
    classified = keyed.changed_rows(_current(spark, folder), _latest(spark, folder))
    changed = _latest_encoded(classified.where(F.col("action").isin("insert", "update")))
    target = out or scratch_path(spark, "changes")
    files.publish(files.keyed_messages(changed, topic, partitions), path=target)
    written = _published_text(spark, target)
    return written.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), "key", "value")


def normalize_topic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every valid message re-encoded in array style into a log folder, key and
    position kept; returns what was written."""
    recs = _records_with_key(_log(spark, folder))
    messages = recs.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode(files.encode_rows(recs, "array", with_src=True), "UTF-8").alias("value"),
        "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType"),
    )
    target = out or scratch_path(spark, "normalized")
    files.write_log_positions(messages, target)
    return _published_text(spark, target).select("topic", "partition", "offset", "timestamp", "key", "value")


def keyed_publish(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    topic: str = "records",
    partitions: int = files.DEFAULT_TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish the keyed table as array-style messages keyed by city to a log
    folder, and read back key, value and partition of what was written."""
    encoded = _encode_current(spark, folder, "array")
    messages = files.keyed_messages(encoded, topic, partitions)
    target = out or scratch_path(spark, "keyed-publish")
    files.publish(messages, path=target)
    return read_log(spark, target).select("key", "value", "partition")


# --------------------------------------------------------------------------- archives and exports


def archive_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive each distinct message once, partitioned by day and partition; read back."""
    target = out or scratch_path(spark, "archive")
    files.archive_messages(_raw_log(spark, folder), target)
    return spark.read.parquet(target).select(
        "key", "value", "topic", F.col("partition").cast("int").alias("partition"), "offset",
        "timestamp", "timestampType", F.col("day").cast("date").alias("day"),
    )


def archive_catchup(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP, out: str | None = None) -> DataFrame:
    """What a consumer group has yet to read, as text and each message once, from the archive of
    the log.  An index of the offsets in each file leaves out the files that it has read."""
    target = out or scratch_path(spark, "archive")
    files.archive_messages(_raw_log(spark, folder), target)
    archive, index = read_log(spark, target, spread_splits=False), f"{target}-index"
    offset_index.add_new_files(archive, index)
    position = offsets.group_position(_commits(spark, folder), group)
    return scan_text(offset_index.scan_unread_files(archive, offset_index.read_index(spark, index), position))


def typed_log_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the decoded records partitioned by UTC day; read back."""
    target = out or scratch_path(spark, "typed-log")
    decoded = records.decode_records(_log(spark, folder)).withColumn("day", utc_day(F.col("timestamp")))
    files.write_partitioned(decoded, target, ("day",))
    cols = ["topic", "partition", "offset", "timestamp", *RECORD_FIELDS]
    return spark.read.parquet(target).select(*cols, F.col("day").cast("date").alias("day"))


def keyed_table_snapshot(
    spark: SparkSession, folder: str, name: str = "current", root: str | None = None
) -> DataFrame:
    """Write the merged keyed table as the snapshot ``name``; read it back."""
    base = root or scratch_path(spark, "snapshots")
    path = files.write_snapshot(merged_table(spark, folder), base, name)
    return spark.read.parquet(path).select(*STORED_FIELDS)


# --------------------------------------------------------------------------- text feed


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty feed line decoded, with a reject reason (batch read)."""
    return records.decode_feed(_feed(spark, folder))


def feed_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed records per minute of arrival time."""
    valid = records.decode_feed(_feed(spark, folder)).where(F.col("reason").isNull())
    return windows.window_counts(valid, duration=60)


def feed_publish(
    spark: SparkSession, folder: str, out: str | None = None, topic: str = "records",
    partitions: int = files.DEFAULT_TOPIC_PARTITIONS,
) -> DataFrame:
    """Republish the feed's valid records as array-style messages keyed by city to a
    log folder; returns key, value and timestamp of what was written."""
    valid = records.decode_feed(_feed(spark, folder)).where(F.col("reason").isNull())
    encoded = valid.select(
        F.col("city").alias("key"), files.encode_rows(valid, "array", with_src=True).alias("value"), "timestamp"
    )
    target = out or scratch_path(spark, "feed-publish")
    files.publish(files.keyed_messages(encoded, topic, partitions, timestamp="timestamp"), path=target)
    return _published_text(spark, target).select("key", "value", "timestamp")


# --------------------------------------------------------------------------- transactions


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_transactions")


def committed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The log as text, as a consumer that sees only committed transactions reads it."""
    return scan_text(transactions.committed_scan(_raw_log(spark, folder), _transactions(spark, folder)))


def lost_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offsets that no transaction's end marker explains, as runs."""
    return transactions.lost_offsets(_raw_log(spark, folder), _transactions(spark, folder))


def aborted_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repairs for a keyed table that also took in messages of aborted transactions.

    Writes the repaired table to ``out`` (or a new folder under the checkpoint folder) and
    returns the ids to delete or replace.
    """
    current = _current(spark, folder)
    valid = records.valid_records(_log(spark, folder))
    latest = cut_lineage(transactions.latest_committed(valid, _transactions(spark, folder)))
    committed = latest.where("committed is not null").select("committed.*")
    _write_table(spark, keyed.upsert_merge(current, committed), out, "repaired-table")
    return transactions.aborted_repairs(current, latest)


# --------------------------------------------------------------------------- resuming and moving


def start_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The starting offsets with which each consumer group's topic read resumes."""
    return offsets.start_offsets(_raw_log(spark, folder), _commits(spark, folder))


def commit_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long messages wait for each consumer group's commit, per hour of log time."""
    return offsets.commit_delay(_raw_log(spark, folder), _commits(spark, folder))


def repartition_topic(spark: SparkSession, folder: str, partitions: int = 12, out: str | None = None) -> DataFrame:
    """Rewrite the log as a topic of ``partitions`` partitions and return each message's old
    and new position.  The log folder written also keeps the old position of each message."""
    target = out or scratch_path(spark, "repartitioned-topic")
    old = {"source_partition": "partition", "source_offset": "offset"}
    moved = moved_messages(_raw_log(spark, folder), partitions).withColumnsRenamed({v: k for k, v in old.items()})
    moved = moved.withColumnsRenamed({"new_partition": "partition", "new_offset": "offset"})
    files.write_partitioned(moved, target, ("partition",))
    written = spark.read.schema(moved.schema).parquet(target)
    written = written.withColumnsRenamed({"partition": "new_partition", "offset": "new_offset"}).withColumnsRenamed(old)
    return written.select(*MESSAGE_KEY, "key", "value", "timestamp", "new_partition", "new_offset")


def city_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and total num of each city in the keyed table, hour by hour of log time."""
    return history.city_history(_current(spark, folder), records.valid_records(_log(spark, folder)))


def racing_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose row would depend on the order in which partitions are read."""
    return history.racing_updates(records.valid_records(_log(spark, folder)))


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types that the log's messages carry, before a contract is written."""
    return records.field_profile(_log(spark, folder))


def compact_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the messages that the keyed table and the consumer groups still need to a log folder
    and return them."""
    valid = records.valid_records(_log(spark, folder))
    target = out or scratch_path(spark, "compacted-log")
    files.write_log_positions(history.compacted_log(_raw_log(spark, folder), valid, _commits(spark, folder)), target)
    return read_log(spark, target, spread_splits=False).select(*LOG_SCHEMA.fieldNames())


def quarantine_replay(
    spark: SparkSession, folder: str, out: str | None = None, quarantine_out: str | None = None
) -> DataFrame:
    """The keyed table after quarantined messages were checked again with unknown fields ignored.

    Messages now valid are merged in arrival order, so none replaces a record that came after
    it.  The others are written as the new quarantine, with their reason of today.
    """
    log = _log(spark, folder)
    quarantine = cut_lineage(records.rejected_messages(log)).drop("reason")
    checked = cut_lineage(records.checked_messages(quarantine, ignore_unknown=True))
    still = checked.where("reason is not null").select(*quarantine.columns, "reason")
    still.write.mode("overwrite").parquet(quarantine_out or scratch_path(spark, "quarantine"))
    columns = list(dict.fromkeys((*STORED_FIELDS, *ARRIVAL_ORDER)))
    replayed = checked.where("reason is null").select(*columns)
    latest = keyed.latest_by_key(records.valid_records(log).select(*columns).unionByName(replayed))
    return _write_table(spark, keyed.upsert_merge(_current(spark, folder), latest), out, "replayed-table")
