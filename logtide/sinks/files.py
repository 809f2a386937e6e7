"""Writing logs and tables to folders, replacing earlier output of the same name.

Each writer overwrites its own target folder, so re-running a job on the same
input gives the same output instead of a second copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.codec import encode_value
from logtide.schema import LOG_SCHEMA, MESSAGE_KEY

# Partitions of a topic written by ``publish`` when the caller names none.
DEFAULT_TOPIC_PARTITIONS = 4


def partition_for_key(key: Column, partitions: int, fallback: Column | None = None) -> Column:
    """Topic partition of a message: a hash of the key bytes modulo ``partitions``,
    so equal keys always share a partition.  Messages without a key are spread by
    ``fallback`` (the value, by default)."""
    spread_by = fallback if fallback is not None else F.lit(0)
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(
        F.pmod(F.xxhash64(spread_by), F.lit(partitions))
    ).cast("int")


def keyed_messages(
    encoded: DataFrame,
    topic: str,
    partitions: int = DEFAULT_TOPIC_PARTITIONS,
    key: str = "key",
    value: str = "value",
    timestamp: str | None = None,
) -> DataFrame:
    """Turn rows holding text ``key`` and ``value`` into log messages: UTF-8 bytes,
    a topic and a partition chosen from the key."""
    key_bytes = F.encode(F.col(key), "UTF-8")
    value_bytes = F.encode(F.col(value), "UTF-8")
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    return encoded.select(
        key_bytes.alias("key"),
        value_bytes.alias("value"),
        F.lit(topic).alias("topic"),
        partition_for_key(key_bytes, partitions, value_bytes).alias("partition"),
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_log_folder(messages: DataFrame, path: str) -> None:
    """Write messages as a log folder partitioned by partition, with the log schema.

    Every task writes its own files into the partition folders it holds, so no
    task carries a whole topic partition.  Offsets are unique and rise within each
    partition in write order; like a topic's, they may skip values.
    """
    with_offsets = messages.withColumn("offset", F.monotonically_increasing_id())
    (
        with_offsets.select(*LOG_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .partitionBy("partition")
        .parquet(path)
    )


def write_log_positions(messages: DataFrame, path: str) -> None:
    """Write messages that keep their topic, partition and offset (a rewrite of a
    log in place of the original) as a log folder partitioned by partition."""
    messages.select(*LOG_SCHEMA.fieldNames()).write.mode("overwrite").partitionBy("partition").parquet(path)


def publish(
    messages: DataFrame,
    *,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Publish messages (``keyed_messages`` output) to a Kafka topic or a log folder.

    For Kafka the ``partition`` column pins each message to its key's partition.
    """
    if kafka_options is not None:
        (
            messages.select("key", "value", "topic", "partition")
            .write.format("kafka")
            .options(**kafka_options)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a folder path or kafka_options")
    write_log_folder(messages, path)


def encode_rows(df: DataFrame, style: str = "array", with_src: bool = False) -> Column:
    """The JSON value of typed rows in ``style``; srcSystem written as null unless
    ``with_src``."""
    return encode_value(
        style,
        F.col("id"),
        F.col("name"),
        F.col("city"),
        F.col("blDate"),
        F.col("validDateTime"),
        F.col("num"),
        F.col("srcSystem") if with_src else None,
    )


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace the folder ``path`` with ``df`` partitioned by ``partition_by``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def archive_messages(log: DataFrame, path: str) -> None:
    """Archive each distinct message once, all columns unchanged, partitioned by UTC
    day and log partition.

    The de-duplicating shuffle is a range partitioning on (topic, partition, offset),
    so each task holds contiguous offsets of few partitions and days and writes few
    files.  The number of tasks grows with the log, so that none needs more memory.
    """
    from logtide.functions.timefn import utc_day

    ranged = log.repartitionByRange(max(1, -(-log.count() // SEGMENT_ROWS)), *MESSAGE_KEY)
    msgs = ranged.distinct().withColumn("day", utc_day(F.col("timestamp")))
    write_partitioned(msgs, path, ("day", "partition"))


def snapshot_path(root: str, name: str) -> str:
    """Folder of the snapshot ``name`` under ``root``."""
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"bad snapshot name {name!r}")
    return f"{root.rstrip('/')}/snapshot={name}"


def write_snapshot(table: DataFrame, root: str, name: str) -> str:
    """Write ``table`` as the snapshot ``name``; the same name again replaces it and
    other snapshots stay untouched."""
    path = snapshot_path(root, name)
    table.write.mode("overwrite").parquet(path)
    return path


# Messages that one task takes into an archive or a segment file.  Decoding such a file takes some seconds.
SEGMENT_ROWS = 100_000


def distinct_messages(log: DataFrame, parts: int) -> DataFrame:
    """Each message of ``log`` once, in ``parts`` parts.  Copies fall into one part, so one exchange
    both removes them and deals the messages out."""
    return log.repartition(parts, *MESSAGE_KEY).distinct()


def write_log_segments(log: DataFrame, path: str, stretches: int, by: Column | None = None) -> int:
    """Write each distinct message of ``log`` once, with the log schema, in ``stretches``
    of log time that hold about equally many; returns the number of files of a stretch.

    Stretches are written one after the other, and a file stream reads files in the order
    in which they were written.  Taking one stretch's files per micro-batch, it sees all
    partitions advance together, as a topic's reader does.  The number of files grows with
    the log, so a stretch is written and read in parallel.  ``by`` is a number to cut by
    instead; with the offset, every partition is read in offset order.
    """
    order = F.unix_micros("timestamp") if by is None else by
    shares = [i / stretches for i in range(1, stretches)]
    rows, cuts = log.agg(F.count("*"), F.percentile_approx(order, shares) if shares else F.lit(None)).first()
    files = max(1, -(-rows // (stretches * SEGMENT_ROWS)))
    bounds = [None, *sorted(set(cuts or [])), None]
    for after, until in zip(bounds, bounds[1:]):
        part = log.select(*LOG_SCHEMA.fieldNames())
        part = part if after is None else part.where(order > after)
        part = part if until is None else part.where(order <= until)
        distinct_messages(part, files).write.mode("append").parquet(path)
    return files
