"""Streaming jobs end to end on the odd tables, against row-at-a-time Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException
from logtide.plans import streaming_jobs as sj
from logtide.session import scratch_path
from logtide.streaming import aggregations as agg
from tests import expected as X
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import table_dir

COUNT_COLS = ["window_start", "window_end", "size"]


@pytest.fixture(scope="module")
def folder():
    return table_dir("odd")


@pytest.fixture(scope="module")
def in_files(spark, folder):
    """The same tables with the log in several files, a third of its messages in two of them."""
    where = scratch_path(spark, "log-in-files")
    log = spark.read.parquet(f"{folder}/topic_log.parquet")
    log.repartition(3).write.parquet(f"{where}/topic_log.parquet")
    log.where("offset % 3 = 0").coalesce(1).write.mode("append").parquet(f"{where}/topic_log.parquet")
    for name in ("current_rows", "feed_lines"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{where}/{name}.parquet")
    return where


@pytest.fixture
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(sj, "BATCH_BYTES", 1)


def window_rows(folder):
    return X.window_counts([m["timestamp"] for m in X.valid(folder)], 60)


def check(df, cols, rows):
    got_cols, got = spark_rows(df)
    assert_same_rows(got_cols, got, cols, rows)


def test_ingest_stream_equals_upsert(spark, folder):
    check(sj.ingest_stream(spark, folder), list(X.STORED), X.upsert_merge(folder))


def test_ingest_counts(spark, folder):
    check(sj.ingest_minute_counts(spark, folder), COUNT_COLS, window_rows(folder))


@pytest.mark.parametrize("stage", ["table", "counts"])
def test_restart_after_stop(spark, folder, in_files, one_file_a_batch, stage):
    check(sj.ingest_restart(spark, in_files, stop_batch=1, stop_stage=stage), COUNT_COLS, window_rows(folder))


def test_restart_table(spark, folder, in_files, one_file_a_batch):
    check(sj.ingest_restart_table(spark, in_files, stop_batch=1), list(X.STORED), X.upsert_merge(folder))


def test_ingest_stops_at_first_reject(spark, folder):
    with pytest.raises(StreamingQueryException, match="record contract violated"):
        sj.ingest_stream(spark, folder, on_error="fail")


def test_quarantine_holds_every_reject(spark, folder):
    root = scratch_path(spark, "quarantine-test")
    cfg = sj._ingest_config(spark, folder, root, "quarantine")
    sj._run_to_end(spark, sj._files(spark, folder), cfg)
    got = spark.read.parquet(cfg.quarantine_path).select("topic", "partition", "offset", "reason")
    want = [(m["topic"], m["partition"], m["offset"], m["reason"]) for m in X.messages(folder) if m["reason"]]
    check(got, ["topic", "partition", "offset", "reason"], want)


def test_stream_state_jobs(spark, folder):
    check(sj.stream_window_counts(spark, folder), COUNT_COLS, window_rows(folder))
    latest = [tuple(f[c] for c in X.STORED) for f in X.latest(folder).values()]
    check(sj.stream_latest_by_key(spark, folder), list(X.STORED), latest)


def test_latest_by_key_streams_log_files_as_they_are(spark, folder, in_files, monkeypatch):
    monkeypatch.setattr(sj, "write_log_segments", None)
    latest = [tuple(f[c] for c in X.STORED) for f in X.latest(folder).values()]
    check(sj.stream_latest_by_key(spark, in_files), list(X.STORED), latest)


def test_ingest_keeps_payloads_of_rejects_only(spark, folder):
    cfg, kept = sj._ingest_config(spark, folder, scratch_path(spark, "payloads"), "quarantine"), []
    cfg.after_batch = lambda checked, _: kept.extend(checked.groupBy(F.isnull("reason").alias("valid")).agg(F.count("value").alias("n")).collect())
    sj._run_to_end(spark, sj._files(spark, folder), cfg)
    assert {r.valid: r.n > 0 for r in kept} == {True: False, False: True}


def test_watermarked_counts_never_exceed_full_counts(spark, folder):
    full = {w: n for w, _, n in window_rows(folder)}
    rows = sj.watermarked_window_counts(spark, folder).collect()
    assert rows
    for r in rows:
        assert 0 < r["size"] <= full[r["window_start"]]


def test_processing_time_counts_cover_every_message(spark, folder):
    rows = sj.processing_time_counts(spark, folder).collect()
    assert sum(r["size"] for r in rows) == len(X.messages(folder))


def names(df):
    return {r.id: r.name for r in df.select("id", "name").collect()}


def test_feed_in_a_folder(spark, folder, in_files):
    assert sj.feed_decode(spark, in_files).exceptAll(sj.feed_decode(spark, folder)).isEmpty()


def test_db_append_counts(spark, folder):
    check(sj.db_append_counts(spark, folder), COUNT_COLS, window_rows(folder))


def test_timestamps_stay_utc(spark, folder):
    got = sj.ingest_minute_counts(spark, folder).orderBy("window_start").first()
    assert isinstance(got["window_start"], dt.datetime)


def test_feed_decode_stream(spark, folder):
    rows = [
        (x["timestamp"], *[(x["fields"] or {}).get(f) for f in X.brute_force.FIELDS], x["reason"])
        for x in X.feed(folder)
    ]
    check(sj.feed_decode(spark, folder), ["timestamp", *X.brute_force.FIELDS, "reason"], rows)


def test_ingest_rejects_from_quarantine(spark, folder):
    rows = [
        (m["topic"], m["partition"], m["offset"], m["timestamp"], m["key"], m["value"], m["reason"])
        for m in X.messages(folder)
        if m["reason"] is not None
    ]
    check(sj.ingest_rejects(spark, folder), ["topic", "partition", "offset", "timestamp", "key", "value", "reason"], rows)


def test_watermarked_counts_do_not_depend_on_the_batches(spark, folder):
    found = [sorted(map(tuple, sj.watermarked_window_counts(spark, folder, stretches=n).collect())) for n in (2, 7)]
    closed = min(map(len, found))
    assert closed and found[0][:closed] == found[1][:closed]


def test_watermark_drops_exactly_the_late_messages(spark, scratch_dir):
    start = dt.datetime(2026, 3, 1, 12)
    # Minutes after the start, per micro-batch.  A batch drops what is older than the watermark
    # with which the batch before it ran; the last one only advances it.
    batches = [[0, 1, 30], [29, 31], [2, 90], [200]]
    for i, minutes in enumerate(batches):
        rows = [(start + dt.timedelta(minutes=m),) for m in minutes]
        spark.createDataFrame(rows, "timestamp timestamp").coalesce(1).write.mode("append").parquet(scratch_dir + "/in")
    stream = spark.readStream.schema("timestamp timestamp").option("maxFilesPerTrigger", 1).parquet(scratch_dir + "/in")
    counts = agg.watermarked_counts_stream(stream, 60, "10 minutes")
    agg.write_append(counts, scratch_dir + "/out", scratch_dir + "/ck").awaitTermination()
    found = spark.read.parquet(scratch_dir + "/out").agg(F.sum("size")).first()[0]
    assert found == 6  # all but the message of minute 2, which came late, and the open last window
