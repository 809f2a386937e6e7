"""Publishing a stream and counts with corrections, against row-at-a-time Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from logtide.operators.repartition import producer_partition
from logtide.plans import jobs
from logtide.plans import streaming_jobs as sj
from logtide.schema import LOG_SCHEMA
from tests import expected as X
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import table_dir

START = dt.datetime(2026, 3, 1, 12)


@pytest.fixture(scope="module")
def folder():
    return table_dir("odd")


def place(m):
    return m["topic"], m["partition"]


def split_counts(messages, delay=60):
    """On-time and late messages per window, from ``X.messages`` rows."""
    found, latest = defaultdict(Counter), {}
    for m in sorted(messages, key=lambda m: (*place(m), m["offset"])):
        start, before = X.window_start(m["timestamp"], 60), latest.get(place(m), dt.datetime.min)
        if m["reason"] is None:
            found[start][before >= start + dt.timedelta(seconds=60 + delay)] += 1
        latest[place(m)] = max(before, m["timestamp"])
    return [(w, w + dt.timedelta(seconds=60), n[False], n[True], n.total()) for w, n in found.items()]


@pytest.mark.parametrize("stage,delay", [("counts", 60), ("positions", 0)])
def test_window_corrections(spark, folder, stage, delay):
    want = split_counts(X.messages(folder), delay)
    assert any(late for *_, late, _ in want) and any(on_time for *_, on_time, _, _ in want)
    got = sj.window_corrections(spark, folder, delay_seconds=delay, stop_stage=stage)
    assert_same_rows(*spark_rows(got), ["window_start", "window_end", "on_time", "late", "size"], want)


def log_rows(spark, rows):
    """Made-up messages from (partition, offset, minute, value)."""
    made = [(b"k", v.encode(), "t", p, o, START + dt.timedelta(minutes=m), 0) for p, o, m, v in rows]
    return spark.createDataFrame(made, LOG_SCHEMA)


@pytest.mark.parametrize("stage", ["messages", "ledger"])
def test_publish_stream(spark, folder, stage):
    got = sj.publish_stream(spark, folder, partitions=5, stop_stage=stage)
    clean = {(r.topic, r.partition, r.offset): r.value.encode() for r in jobs.normalize_topic(spark, folder).collect()}
    keys = spark.createDataFrame([(k,) for k in {m["key"] for m in X.messages(folder)}], "key binary")
    at = {r[0] and bytes(r[0]): r[1] for r in keys.select("key", producer_partition(keys.key, 5)).collect()}
    want = {}
    for m in X.messages(folder):
        position = (*place(m), m["offset"])
        partition = at[m["key"]] if m["key"] is not None else m["partition"] % 5
        topic, value = ("clean", clean[position]) if m["reason"] is None else ("rejects", m["value"])
        want[position] = (m["key"], value, m["timestamp"], topic, partition)
    columns, rows = spark_rows(got)
    assert columns == ["topic", "partition", "offset", "key", "value", "timestamp", "new_topic", "new_partition", "new_offset"]
    assert len(rows) == len(want) and {r[:3]: r[3:8] for r in rows} == want
    offsets, order = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r[8]):
        offsets[r[6:8]].append(r[8])
        order[r[:2] + r[6:8]].append(r[2])
    assert all(found == list(range(len(found))) for found in offsets.values())
    assert all(found == sorted(found) for found in order.values())
