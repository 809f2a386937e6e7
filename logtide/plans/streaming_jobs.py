"""Streaming jobs over a folder of tables.

The ingestion jobs stream the files of the message log as they are, in batches of a bounded
size.  Jobs that need messages in order, of time or of offset, first lay the log out as segments
(each message once, in stretches that cover all partitions) and read one stretch per micro-batch,
as they would read a topic.  Every job runs to the end of the available input
(``availableNow``) and returns its result as a batch DataFrame read back from what it wrote.
All state, checkpoints and outputs live under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import StreamingQueryException

from pyspark.sql import functions as F

from logtide.operators import keyed, records
from logtide.operators.offsets import group_position, scan_from_offsets
from logtide.schema import KEYED_TABLE_SCHEMA, MESSAGE_KEY
from logtide.session import cut_lineage, read_table, scratch_path
from logtide.sinks import jdbc
from logtide.sinks.files import write_log_segments
from logtide.sinks.keyed_table import ORDER_COLUMNS, read_keyed_table
from logtide.sources.log import read_feed, read_log, stream_path
from logtide.streaming import aggregations as agg
from logtide.streaming import consumer, corrections, publish
from logtide.streaming.ingest import IngestConfig, read_counts, run_ingest

# Stretches of log time the log is streamed in, one per micro-batch.
STRETCHES = 4


# Bytes of log files that an ingestion job reads per micro-batch.  After a stop, one batch is repeated.
BATCH_BYTES = 250_000_000


class LogSegments(NamedTuple):
    """A folder of log segment files and how many of them make up one stretch of time."""

    path: str
    per_batch: int


#: Configurations of jobs that report each write to ``after_write``.
_Monitored = IngestConfig | publish.PublishConfig | corrections.CorrectedCountsConfig


class _StopRequested(RuntimeError):
    """Raised inside a batch to stop the ingestion job at a chosen point."""


def log_segments(spark: SparkSession, folder: str, stretches: int = STRETCHES) -> LogSegments:
    """Lay out the folder's message log as segment files, in order of log time."""
    path = scratch_path(spark, "log-segments")
    log = read_log(spark, f"{folder.rstrip('/')}/topic_log.parquet", spread_splits=False)
    return LogSegments(path, write_log_segments(log, path, stretches))


def _stream(spark: SparkSession, segments: LogSegments) -> DataFrame:
    return read_log(spark, segments.path, streaming=True, max_files_per_trigger=segments.per_batch)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the folder's message log as a stream."""
    return read_log(spark, stream_path(folder, "topic_log"), streaming=True, max_bytes_per_trigger=BATCH_BYTES)


def _in_any_order(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as a stream of several batches, for jobs that copies and late messages do not
    disturb: its files as they are or, if they are too few, laid out as segments."""
    files = len(read_table(spark, folder, "topic_log").inputFiles())
    if files < STRETCHES:
        return _stream(spark, log_segments(spark, folder))
    log = read_log(spark, stream_path(folder, "topic_log"), streaming=True, max_files_per_trigger=-(-files // STRETCHES))
    # A few large files give a few tasks, and decoding takes all cores.
    return log.repartition(4 * spark.sparkContext.defaultParallelism, "offset")


def _ingest_config(spark: SparkSession, folder: str, root: str, on_error: str) -> IngestConfig:
    return IngestConfig(
        table_path=f"{root}/table",
        counts_path=f"{root}/counts",
        checkpoint=f"{root}/checkpoint",
        quarantine_path=f"{root}/quarantine",
        seen_path=f"{root}/seen",
        initial_table=read_table(spark, folder, "current_rows"),
        on_error=on_error,
        run_id="ingest",
    )


def _run_to_end(spark: SparkSession, stream: DataFrame, cfg: IngestConfig) -> None:
    query = run_ingest(spark, stream, cfg)
    query.awaitTermination()


def ingest_stream(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Stream the log into the keyed table (starting from current_rows) and return
    the table once all input is processed.  Rejects are quarantined; with
    ``on_error="fail"`` the job stops at the first rejected message instead."""
    root = scratch_path(spark, "ingest")
    cfg = _ingest_config(spark, folder, root, on_error)
    _run_to_end(spark, _files(spark, folder), cfg)
    return read_keyed_table(spark, cfg.table_path)


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine side output of the ingestion job: every rejected message as
    received, with its reason, read back from the quarantine folder."""
    root = scratch_path(spark, "ingest")
    cfg = _ingest_config(spark, folder, root, "quarantine")
    _run_to_end(spark, _files(spark, folder), cfg)
    return spark.read.parquet(cfg.quarantine_path).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason"
    )


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text feed as a stream of lines, decode every non-empty line and
    return what the stream wrote."""
    root = scratch_path(spark, "feed-decode")
    stream = read_feed(spark, stream_path(folder, "feed_lines"), streaming=True)
    query = agg.write_append(records.decode_feed(stream), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def ingest_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts branch of the ingestion job: partial counts per batch, summed per
    window once all input is processed."""
    root = scratch_path(spark, "ingest")
    cfg = _ingest_config(spark, folder, root, "quarantine")
    _run_to_end(spark, _files(spark, folder), cfg)
    return read_counts(spark, cfg.counts_path)


def ingest_restart(
    spark: SparkSession, folder: str, stop_batch: int = 0, stop_stage: str = "table"
) -> DataFrame:
    """Stop the ingestion job inside batch ``stop_batch`` right after its
    ``stop_stage`` write (``"table"``: between the table and the counts write), restart
    it from its checkpoint and return the counts once all input is processed."""
    root = scratch_path(spark, "ingest-restart")
    cfg = _ingest_config(spark, folder, root, "quarantine")
    _restart_after(spark, _files(spark, folder), cfg, stop_batch, stop_stage)
    return read_counts(spark, cfg.counts_path)


def ingest_restart_table(
    spark: SparkSession, folder: str, stop_batch: int = 0, stop_stage: str = "table"
) -> DataFrame:
    """As ``ingest_restart``, returning the keyed table after the restart."""
    root = scratch_path(spark, "ingest-restart")
    cfg = _ingest_config(spark, folder, root, "quarantine")
    _restart_after(spark, _files(spark, folder), cfg, stop_batch, stop_stage)
    return read_keyed_table(spark, cfg.table_path)


def _run_updates(
    spark: SparkSession,
    updates: DataFrame,
    keys: tuple[str, ...],
    purpose: str,
    stop_batch: int | None = None,
) -> DataFrame:
    """Run an update-mode aggregation to the end of its input and return its final
    state.  With ``stop_batch`` the query is stopped once right after that batch's
    write and restarted from its checkpoint, so the state must carry over."""
    root = scratch_path(spark, purpose)
    stopped: list[int] = []

    def stop_once(batch_id: int) -> None:
        if stop_batch is not None and batch_id == stop_batch and not stopped:
            stopped.append(batch_id)
            raise _StopRequested(f"stopped after batch {batch_id}")

    try:
        agg.write_updates(updates, f"{root}/out", f"{root}/checkpoint", after_write=stop_once).awaitTermination()
    except StreamingQueryException:
        if not stopped:
            raise
        agg.write_updates(updates, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return agg.read_current(spark, f"{root}/out", keys)


def stream_window_counts(
    spark: SparkSession, folder: str, seconds: int = 60, stop_batch: int | None = 1
) -> DataFrame:
    """Window counts kept as checkpointed streaming state over the log; the final
    state.  By default the query is stopped after its second batch and restarted from
    its checkpoint, and the counts continue from the saved state."""
    valid = agg.valid_stream(_stream(spark, log_segments(spark, folder)))
    return _run_updates(
        spark, agg.window_counts_stream(valid, seconds), ("window_start",), "stream-counts", stop_batch
    )


def stream_latest_by_key(spark: SparkSession, folder: str, stop_batch: int | None = 1) -> DataFrame:
    """Latest valid record per id kept as checkpointed streaming state; the final
    state, after a stop and restart from the checkpoint by default."""
    valid = agg.valid_stream(_in_any_order(spark, folder))
    return _run_updates(spark, agg.latest_by_key_stream(valid), ("id",), "stream-latest", stop_batch)


def processing_time_counts(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Messages per window of the time the job processed them."""
    stream = _stream(spark, log_segments(spark, folder))
    return _run_updates(
        spark, agg.processing_time_counts_stream(stream, seconds), ("window_start",), "processing-counts"
    )


def watermarked_window_counts(
    spark: SparkSession, folder: str, seconds: int = 60, delay: str = "10 minutes", stretches: int = STRETCHES
) -> DataFrame:
    """Window counts closed behind a watermark; messages for closed windows are
    dropped.  Returns the windows closed by the end of the input."""
    root = scratch_path(spark, "watermarked-counts")
    valid = agg.valid_stream(_stream(spark, log_segments(spark, folder, stretches)))
    query = agg.write_append(agg.watermarked_counts_stream(valid, seconds, delay), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def _restart_after(
    spark: SparkSession, stream: DataFrame, cfg: IngestConfig, stop_batch: int, stop_stage: str
) -> None:
    """Run the ingestion job, stopping it once in ``stop_batch`` after its
    ``stop_stage`` write, then restart it from its checkpoint to the end."""
    _stopped_once(cfg, stop_batch, stop_stage, lambda: _run_to_end(spark, stream, cfg))


def _stopped_once(cfg: _Monitored, stop_batch: int | None, stop_stage: str, run: Callable[[], None]) -> None:
    """Call ``run`` twice if the job that it runs to the end stops at the given point, else once."""
    monitor = cfg.after_write

    def stop(batch_id: int, stage: str) -> None:
        if monitor:
            monitor(batch_id, stage)
        if batch_id == stop_batch and stage == stop_stage and not stopped:
            stopped.append(batch_id)
            raise _StopRequested(f"stopped in batch {batch_id} after the {stage} write")

    stopped: list[int] = []
    cfg.after_write = stop
    try:
        run()
    except StreamingQueryException:
        if not stopped:
            raise
        cfg.after_write = monitor
        run()
    finally:
        cfg.after_write = monitor


def run_group(
    spark: SparkSession, log: DataFrame, cfg: IngestConfig, group: str, commits_path: str, root: str,
    stop_batch: int | None = None, stop_stage: str = "counts",
) -> DataFrame:
    """Ingest the messages of ``log`` that ``group`` has not committed, commit them and report
    on every partition (see ``logtide.streaming.consumer.group_report``)."""
    cfg = replace(cfg, seen_path=None)  # the unread messages are laid out once each
    before = cut_lineage(group_position(consumer.read_commits(spark, commits_path), group))
    path = f"{root}/unread"
    segments = LogSegments(path, write_log_segments(scan_from_offsets(log, before), path, STRETCHES, by=F.col("offset")))

    def run() -> None:
        stream = _stream(spark, segments)
        consumer.consume(spark, stream, cfg, group, commits_path, f"{root}/progress").awaitTermination()

    _stopped_once(cfg, stop_batch, stop_stage, run)
    after = group_position(consumer.read_commits(spark, commits_path), group)
    return consumer.group_report(log, before, after, spark.read.schema(consumer.PROGRESS).parquet(f"{root}/progress"))


def ingest_group(
    spark: SparkSession, folder: str, group: str = "ingest-main", stop_batch: int | None = 1, stop_stage: str = "counts"
) -> DataFrame:
    """Run the ingestion as a consumer group: start at its committed offsets, merge the unread
    messages into the keyed table and commit.  Returns one row per partition: the offset before,
    the valid and rejected messages read, and the offset after.

    The job is stopped once between the table's write and the commit, and restarted.
    """
    root = scratch_path(spark, "ingest-group")
    consumer.add_commits(read_table(spark, folder, "offset_commits"), f"{root}/commits", "history")
    log = read_log(spark, f"{folder.rstrip('/')}/topic_log.parquet", spread_splits=False)
    cfg = _ingest_config(spark, folder, root, "quarantine")
    return run_group(spark, log, cfg, group, f"{root}/commits", root, stop_batch, stop_stage)


def _in_offset_order(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The message log as a stream that delivers every partition in offset order, as a topic does."""
    log, path = read_log(spark, f"{folder.rstrip('/')}/topic_log.parquet", spread_splits=False), f"{root}/log"
    return _stream(spark, LogSegments(path, write_log_segments(log, path, STRETCHES, by=F.col("offset"))))


def publish_stream(
    spark: SparkSession, folder: str, partitions: int = 12, stop_batch: int | None = 1, stop_stage: str = "messages"
) -> DataFrame:
    """Clean the topic: stream valid messages in one encoding to the topic ``clean`` and all others
    as received to ``rejects``.  Returns each message's old and new position.

    The job is stopped once, after it wrote the messages of ``stop_batch``, and restarted.
    """
    root = scratch_path(spark, "publish-stream")
    cfg = publish.PublishConfig(f"{root}/topics", f"{root}/ledger", f"{root}/checkpoint", partitions)
    stream = _in_offset_order(spark, folder, root)
    _stopped_once(cfg, stop_batch, stop_stage, lambda: publish.publish_stream(spark, stream, cfg).awaitTermination())
    written = publish.read_published(spark, cfg, cfg.clean_topic).union(publish.read_published(spark, cfg, cfg.reject_topic))
    return written.select(
        *[F.col(f"source_{c}").alias(c) for c in MESSAGE_KEY], "key", "value", "timestamp",
        *[F.col(c).alias(f"new_{c}") for c in MESSAGE_KEY],
    )


def window_corrections(
    spark: SparkSession, folder: str, seconds: int = 60, delay_seconds: int = 60,
    stop_batch: int | None = 1, stop_stage: str = "counts",
) -> DataFrame:
    """Valid messages per window: those counted when the window closed, and later ones.

    The job is stopped once, after it wrote the counts of ``stop_batch``, and restarted.
    """
    root = scratch_path(spark, "window-corrections")
    cfg = corrections.CorrectedCountsConfig(f"{root}/counts", f"{root}/positions", f"{root}/checkpoint", seconds, delay_seconds)
    stream = _in_offset_order(spark, folder, root)
    _stopped_once(cfg, stop_batch, stop_stage, lambda: corrections.count_stream(spark, stream, cfg).awaitTermination())
    return corrections.read_counts(spark, cfg.counts_path)


def db_upsert(spark: SparkSession, folder: str, target: jdbc.JdbcTarget | None = None) -> DataFrame:
    """Upsert the latest valid record per id into a database table that starts as
    current_rows, and read the table back.

    Without a ``target`` an in-memory Derby database inside this process is used.
    """
    target, table = target or jdbc.embedded_derby(spark), "keyed_table"
    _database_table(spark, folder, target, table)
    log = read_log(spark, f"{folder.rstrip('/')}/topic_log.parquet")
    latest = keyed.latest_by_key(records.valid_records(log)).withColumn("id", F.col("id").cast("bigint"))
    jdbc.upsert(latest, target, table)
    return _stored_rows(spark, target, table)


def _stored_rows(spark: SparkSession, target: jdbc.JdbcTarget, table: str) -> DataFrame:
    """The keyed table as it stands in the database."""
    return jdbc.read_table(spark, target, table).select(*[F.col(f.name).cast(f.dataType) for f in KEYED_TABLE_SCHEMA.fields])


def _database_table(
    spark: SparkSession, folder: str, target: jdbc.JdbcTarget, table: str, more: dict[str, str] | None = None
) -> dict[str, str]:
    """Create a database table with key id, and further columns ``more``, that starts as current_rows."""
    columns = {f.name: f.dataType.simpleString() for f in KEYED_TABLE_SCHEMA.fields} | (more or {})
    jdbc.create_table(target, table, columns, ("id",))
    current = read_table(spark, folder, "current_rows").select(*[F.col(f.name).cast(f.dataType) for f in KEYED_TABLE_SCHEMA.fields])
    jdbc.replace_rows(current, target, table)
    return columns


def _read_window_sums(spark: SparkSession, target: jdbc.JdbcTarget, table: str) -> DataFrame:
    """The partial counts in the database, summed per window."""
    window = [F.col(c).cast("timestamp").alias(c) for c in ("window_start", "window_end")]
    return jdbc.read_table(spark, target, table).groupBy(*window).agg(F.sum("size").cast("bigint").alias("size"))


def ingest_database(
    spark: SparkSession, folder: str, target: jdbc.JdbcTarget | None = None, stop_batch: int = 0, stop_stage: str = "table"
) -> DataFrame:
    """Stream the log into a database: records into a table keyed by id, which starts as
    current_rows, and window counts into ``minute_counts``.  Returns the keyed table.

    Each batch is merged by arrival order, so a late batch never overwrites newer rows.  The job is
    stopped once, between the two writes of batch ``stop_batch``, and restarted from its checkpoint.
    Rejected messages are quarantined.  Without a ``target`` an in-memory Derby database inside
    this process is used, which only a single-machine session can reach.
    """
    target = target or jdbc.embedded_derby(spark)
    order = dict(zip(ORDER_COLUMNS, ("timestamp", "int", "bigint")))
    columns = _database_table(spark, folder, target, "keyed_table", order)
    jdbc.create_table(target, "keyed_table_staging", columns, ("id",))
    jdbc.create_counts_table(target, "minute_counts")
    cfg = _ingest_config(spark, folder, scratch_path(spark, "ingest-database"), "quarantine")
    cfg.table_sink = lambda changes, batch_id: jdbc.merge_latest(
        changes, target, "keyed_table", "keyed_table_staging", ORDER_COLUMNS
    )
    cfg.counts_sink = lambda counts, batch_id: jdbc.append_counts(counts, target, "minute_counts", batch_id)
    _restart_after(spark, _files(spark, folder), cfg, stop_batch, stop_stage)
    return _stored_rows(spark, target, "keyed_table")


def db_append_counts(
    spark: SparkSession, folder: str, target: jdbc.JdbcTarget | None = None, stop_batch: int = 0
) -> DataFrame:
    """Stream the log, appending each batch's partial counts to a database table;
    the job is stopped once right after a counts write and restarted, so that batch
    is replayed and replaces its own rows.  Returns the table summed per window."""
    target = target or jdbc.embedded_derby(spark)
    table = "minute_counts"
    jdbc.create_counts_table(target, table)
    root = scratch_path(spark, "db-counts")
    cfg = _ingest_config(spark, folder, root, "quarantine")
    cfg.counts_sink = lambda counts, batch_id: jdbc.append_counts(counts, target, table, batch_id)
    _restart_after(spark, _files(spark, folder), cfg, stop_batch, "counts")
    return _read_window_sums(spark, target, table)


__all__ = [
    "ingest_rejects",
    "feed_decode",
    "db_upsert",
    "db_append_counts",
    "ingest_database",
    "ingest_group",
    "publish_stream",
    "window_corrections",
    "ingest_stream",
    "ingest_minute_counts",
    "ingest_restart",
    "ingest_restart_table",
    "stream_window_counts",
    "stream_latest_by_key",
    "processing_time_counts",
    "watermarked_window_counts",
]
