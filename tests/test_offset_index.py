"""Reading only the log files that hold unread offsets."""

import glob

import pytest

from logtide.operators.offsets import group_position, scan_from_offsets
from logtide.plans import jobs
from logtide.schema import LOG_SCHEMA
from logtide.session import scratch_path
from logtide.sources.offset_index import add_new_files, read_index, scan_unread_files, unread_files
from tests import expected as X
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import table_dir

POSITION = "topic string, partition int, committed_offset long"


def add_file(spark, path, topic, partition, offsets):
    rows = spark.range(offsets.start, offsets.stop).selectExpr(
        "cast(null as binary) key", "encode(string(id), 'utf-8') value", f"'{topic}' topic", f"{partition} partition",
        "id offset", "timestamp'2026-01-01' timestamp", "0 timestampType",
    )
    rows.coalesce(1).write.mode("append").parquet(path)


def read(spark, path):
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def positions(df):
    return sorted((r.topic, r.partition, r.offset) for r in df.collect())


def test_read_files_are_never_opened(spark, scratch_dir):
    path = f"{scratch_dir}/a log"  # the space is written otherwise in file names
    add_file(spark, path, "t", 0, range(0, 100))
    old = glob.glob(f"{path}/*.parquet")
    assert len(old) == 1
    add_file(spark, path, "t", 0, range(100, 200))
    add_file(spark, path, "t", 1, range(0, 10))
    index = f"{path}-index"
    add_new_files(read(spark, path), index)
    for name in old:  # made unreadable for the test, to see whether anybody opens it
        with open(name, "r+b") as f:
            f.write(b"\0" * 200_000)
    add_file(spark, path, "t", 0, range(200, 210))
    for _ in range(2):
        add_new_files(read(spark, path), index)
    held = sorted((r.partition, r.least_offset, r.greatest_offset, r.messages) for r in spark.read.parquet(index).collect())
    assert held == [(0, 0, 99, 100), (0, 100, 199, 100), (0, 200, 209, 10), (1, 0, 9, 10)]

    position = spark.createDataFrame([("t", 0, 150), ("gone", 0, 5)], POSITION)
    found = scan_unread_files(read(spark, path), read_index(spark, index), position)
    assert positions(found) == [("t", 0, n) for n in range(150, 210)] + [("t", 1, n) for n in range(10)]
    with pytest.raises(Exception):
        scan_from_offsets(read(spark, path), position).count()

    done = spark.createDataFrame([("t", 0, 210), ("t", 1, 10)], POSITION)
    assert unread_files(read_index(spark, index), done).count() == 0
    assert scan_unread_files(read(spark, path), read_index(spark, index), done).count() == 0


def test_index_of_nothing(spark):
    path = scratch_path(spark, "no-index")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{path}-log")
    add_new_files(read(spark, f"{path}-log"), path)
    assert read_index(spark, path).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("group", ["ingest-main", "a new group"])
def test_archive_catchup(spark, name, group):
    folder = table_dir(name)
    position = group_position(spark.read.parquet(f"{folder}/offset_commits.parquet"), group)
    start = {(r.topic, r.partition): r.committed_offset for r in position.collect()}
    want = {
        (m["topic"], m["partition"], m["offset"]) for m in X.messages(folder) if m["offset"] >= start.get((m["topic"], m["partition"]), 0)
    }
    cols, rows = spark_rows(jobs.archive_catchup(spark, folder, group))
    assert cols == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert_same_rows(cols[2:5], [r[2:5] for r in rows], cols[2:5], want)
    whole = set(spark_rows(jobs.topic_scan(spark, folder))[1])
    assert set(rows) <= whole
