"""Stateful streaming aggregations over a message log.

Each query keeps its state in Spark's checkpointed state store, so a restart from
the same checkpoint continues where it stopped.  Updated rows are written per
micro-batch to ``<out>/batch_id=<n>`` (replaced if the batch is replayed); the
current result is, per key, the row of the greatest batch id.

The input is a stream of distinct messages: a Kafka topic, or a log folder such as
``logtide.sinks.files.write_log_segments`` writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions.timefn import tumbling_end, tumbling_start
from logtide.operators import records
from logtide.schema import ARRIVAL_ORDER, STORED_FIELDS


def valid_stream(log_stream: DataFrame) -> DataFrame:
    """Valid records of a streaming log (decoding is per row, so it is stateless)."""
    checked = records.checked_messages(log_stream, distinct=False, carry=("topic", "partition", "offset", "timestamp"))
    return checked.where(F.col("reason").isNull())


def write_updates(
    updates: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Run an aggregation in update mode, writing each batch's updated rows to
    ``<out>/batch_id=<n>``; ``after_write(batch_id)`` is called after each write."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
        if after_write:
            after_write(batch_id)

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_current(spark: SparkSession, out: str, keys: tuple[str, ...]) -> DataFrame:
    """Per key, the row written by the greatest batch id."""
    written = spark.read.parquet(out)
    values = [c for c in written.columns if c not in keys and c != "batch_id"]
    best = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def window_counts_stream(valid: DataFrame, seconds: int = 60, time_col: str = "timestamp") -> DataFrame:
    """Running count per epoch-aligned window of ``time_col``; without a watermark
    every window stays open, so late messages still count in their own window."""
    counted = valid.groupBy(tumbling_start(F.col(time_col), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("size")
    )
    return counted.select(
        "window_start", tumbling_end(F.col("window_start"), seconds).alias("window_end"), "size"
    )


def watermarked_counts_stream(valid: DataFrame, seconds: int = 60, delay: str = "10 minutes") -> DataFrame:
    """Window counts that close a window once the watermark (greatest event time
    seen minus ``delay``) passes its end; messages for closed windows are dropped and
    each window is emitted once, when it closes (append mode)."""
    w = F.window(F.col("timestamp"), f"{seconds} seconds")
    counted = valid.withWatermark("timestamp", delay).groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("size"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "size")


def processing_time_counts_stream(log_stream: DataFrame, seconds: int = 60) -> DataFrame:
    """Messages per window of the time the job processed them, as the original job
    counts: every message, valid or not, stamped on arrival."""
    stamped = log_stream.select(F.current_timestamp().alias("processed_at"))
    counted = stamped.groupBy(tumbling_start(F.col("processed_at"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("size")
    )
    return counted.select(
        "window_start", tumbling_end(F.col("window_start"), seconds).alias("window_end"), "size"
    )


def latest_by_key_stream(valid: DataFrame) -> DataFrame:
    """Latest valid record per id as streaming state: a record replaces the state
    only when ordered later by (timestamp, partition, offset), so the state does not
    depend on batch boundaries."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    row = F.struct(*[F.col(c) for c in STORED_FIELDS if c != "id"], order.alias("_order"))
    best = valid.groupBy("id").agg(F.max_by(row, order).alias("_row"))
    return best.select("id", *[F.col("_row")[c].alias(c) for c in STORED_FIELDS if c != "id"])


def write_append(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly once through the file sink log)."""
    return (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
