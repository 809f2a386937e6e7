"""Reading a message log as a batch or a stream.

A log is a Kafka topic or a folder of Parquet files with the columns a Kafka reader
returns (``logtide.schema.LOG_SCHEMA``).  Both give the same DataFrame, so every
operator downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.codec import utf8_text
from logtide.schema import FEED_SCHEMA, LOG_SCHEMA


def read_log(
    spark: SparkSession,
    path: str | None = None,
    *,
    streaming: bool = False,
    file_filter: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    spread_splits: bool = True,
) -> DataFrame:
    """Read a message log.

    With ``kafka_options`` (for example ``{"kafka.bootstrap.servers": ..., "subscribe":
    topic, "startingOffsets": "earliest"}``) the Kafka source is used; otherwise
    ``path`` is a folder (or file) of Parquet log files.  ``file_filter`` restricts a
    folder to matching file names, as a streaming file source needs a folder.
    ``spread_splits`` lets a batch read of few large files be spread over all cores
    (see ``spread``); jobs that do not decode payloads turn it off.
    """
    if kafka_options is not None:
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**kafka_options).load().select(*LOG_SCHEMA.fieldNames())
    if path is None:
        raise ValueError("give a log folder path or kafka_options")
    reader = (spark.readStream if streaming else spark.read).schema(LOG_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if streaming and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    log = reader.parquet(path)
    return log if streaming or not spread_splits else spread(log)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores when it yields fewer splits than cores.

    A few large Parquet row groups give a few tasks; decoding JSON is CPU-bound, so
    a round-robin exchange pays for itself there.  A scan of many files already has
    enough splits and is returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def stream_path(folder: str, name: str) -> str:
    """Path of the table ``name`` for a file stream, be it one file or a folder of files.

    A stream takes a single file only where a pattern finds it, so the last letter is one.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_feed(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    file_filter: str | None = None,
) -> DataFrame:
    """Read a line-oriented text feed stored as Parquet (``value``, ``timestamp``)."""
    reader = (spark.readStream if streaming else spark.read).schema(FEED_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    feed = reader.parquet(path)
    return feed if streaming else spread(feed)


def scan_text(log: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text with their log position and time.

    Invalid byte sequences become U+FFFD; null stays null and nothing is trimmed.
    """
    return log.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
