"""An index of the offsets in each file of a log folder, to open only files with unread messages.

A log folder keeps growing while its readers want the newest part.  The index holds one row per
file and partition with the least and greatest offset in it.  It is brought up to date by
reading the positions in new files only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.offsets import scan_from_offsets, small_side

INDEX_SCHEMA = "file string, topic string, partition int, least_offset long, greatest_offset long, messages long"

_TP = ["topic", "partition"]
_FILE = "_metadata.file_path"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index stored in ``path``, empty if there is none yet."""
    try:
        # Two updates at the same time can both add a file.
        return spark.read.schema(INDEX_SCHEMA).parquet(path).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INDEX_SCHEMA)


def add_new_files(log: DataFrame, path: str) -> None:
    """Add the files of ``log`` that the index in ``path`` lacks, opening only those.

    ``log`` is a plain scan of a log folder.  Names of files pass through Spark's driver, which
    lists them for every scan anyway; positions do not.
    """
    known = [r.file for r in read_index(log.sparkSession, path).select("file").distinct().collect()]
    new = log.where(~F.col(_FILE).isin(known)) if known else log
    if not new.isEmpty():
        rows = new.groupBy(F.col(_FILE).alias("file"), *_TP).agg(
            F.min("offset").alias("least_offset"), F.max("offset").alias("greatest_offset"), F.count("*").alias("messages")
        )
        rows.write.mode("append").parquet(path)


def unread_files(index: DataFrame, position: DataFrame) -> DataFrame:
    """Rows of ``index`` with offsets at or after the committed ones (``group_position``).
    Partitions without a commit are unread."""
    placed = index.join(small_side(position), _TP, "left")
    return placed.where("committed_offset is null or greatest_offset >= committed_offset").drop("committed_offset")


def scan_unread_files(log: DataFrame, index: DataFrame, position: DataFrame) -> DataFrame:
    """``scan_from_offsets`` over the indexed files of ``log`` that hold any such message.

    The files are chosen when Spark lists them, so no others are opened.  Files that came after
    the index was brought up to date wait for the next time.
    """
    files = [r.file for r in unread_files(index, position).select("file").distinct().collect()]
    return scan_from_offsets(log.where(F.col(_FILE).isin(files)), position)
