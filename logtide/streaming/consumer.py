"""Running the ingestion job as a consumer group.

The group starts at its committed offsets, and each batch commits its progress after its records are
in the keyed table.  A stop between both writes repeats the batch: the table takes in the same rows
again, which changes nothing, and no message is skipped.

The source must deliver every partition in offset order, as a topic does; a commit says that all
messages below it are done.  For a topic, ``logtide.operators.offsets.start_offsets`` gives the
text for the reader's ``startingOffsets``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.operators.offsets import latest_commits, partition_offsets
from logtide.schema import COMMITS_SCHEMA
from logtide.streaming.ingest import IngestConfig, run_ingest

_TP = ["topic", "partition"]
PROGRESS = "topic string, partition int, valid bigint, rejected bigint, next_offset bigint"


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The commits of all groups in a table that ``add_commits`` writes to."""
    return spark.read.parquet(path).select(*COMMITS_SCHEMA.fieldNames())


def add_commits(commits: DataFrame, path: str, name: str) -> None:
    """Add commits under a name; the same name again replaces them and leaves all others."""
    commits.select(*COMMITS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{path}/written_by={name}")


def batch_progress(checked: DataFrame) -> DataFrame:
    """Per partition, the valid and rejected messages of a batch and the next offset to read."""
    return checked.groupBy(*_TP).agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        (F.max("offset") + 1).alias("next_offset"),
    )


def new_commits(progress: DataFrame, earlier: DataFrame, group: str) -> DataFrame:
    """Commits of ``group`` at the offsets in ``progress``.

    The commit of latest time counts, so each is later than the group's ``earlier`` ones on its
    partition, also where a clock ran ahead.
    """
    last = latest_commits(earlier.where(F.col("group_id") == group)).select(*_TP, F.col("commit_ts").alias("last_ts"))
    after = F.timestamp_micros(F.unix_micros("last_ts") + 1)
    return progress.join(last, _TP, "left").select(
        F.lit(group).alias("group_id"), *_TP, F.col("next_offset").alias("committed_offset"),
        F.greatest(F.current_timestamp(), after).alias("commit_ts"), F.lit(None).cast("string").alias("metadata"),
    )


def consume(
    spark: SparkSession, stream: DataFrame, cfg: IngestConfig, group: str, commits_path: str, progress_path: str
) -> StreamingQuery:
    """Start the ingestion job on ``stream``, which begins at the offsets of ``group``.

    ``cfg.run_id`` must be new for every checkpoint, as it names what the run writes.
    """

    def commit(checked: DataFrame, batch_id: int) -> None:
        done = f"{progress_path}/batch_id={batch_id}"
        batch_progress(checked).write.mode("overwrite").parquet(done)
        name = f"{cfg.run_id}-{batch_id}"
        earlier = spark.read.parquet(commits_path).where(F.col("written_by") != name)
        add_commits(new_commits(spark.read.schema(PROGRESS).parquet(done), earlier, group), commits_path, name)
        if cfg.after_write:
            cfg.after_write(batch_id, "commits")

    return run_ingest(spark, stream, replace(cfg, after_batch=commit))


def group_report(log: DataFrame, before: DataFrame, after: DataFrame, progress: DataFrame) -> DataFrame:
    """Per partition of the log: where the group started, what it read and where it stands now."""
    read = progress.groupBy(*_TP).agg(F.sum("valid").alias("valid"), F.sum("rejected").alias("rejected"))
    return (
        partition_offsets(log).select(*_TP)
        .join(before.withColumnRenamed("committed_offset", "start_offset"), _TP, "left")
        .join(read, _TP, "left")
        .join(after, _TP, "left")
        .select(
            *_TP, "start_offset", F.coalesce("valid", F.lit(0)).alias("valid"), F.coalesce("rejected", F.lit(0)).alias("rejected"), "committed_offset"
        )
    )
