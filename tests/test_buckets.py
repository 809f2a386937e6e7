"""Bucketed per-partition algorithms with tiny buckets, so that every partition
spans many buckets and the state carried across buckets is exercised; compared
with the plain-SQL statements of the same jobs."""

import pytest

from logtide.operators import log_health, offsets
from logtide.plans import plain_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import table_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return table_dir(request.param)


def tables(spark, folder):
    log = spark.read.parquet(f"{folder}/topic_log.parquet")
    commits = spark.read.parquet(f"{folder}/offset_commits.parquet")
    return log, commits


def check_against(df, folder, name):
    got_cols, got = spark_rows(df)
    want_cols, want = duck_rows(folder, plain_sql.load(name))
    assert_same_rows(got_cols, got, want_cols, want)


@pytest.mark.parametrize("bucket", [1, 7, 64])
def test_late_messages_small_buckets(spark, folder, bucket):
    log, _ = tables(spark, folder)
    check_against(log_health.late_messages(log, 60, bucket=bucket), folder, "late_messages")


@pytest.mark.parametrize("bucket", [1, 5, 50])
def test_offset_gaps_small_buckets(spark, folder, bucket):
    log, _ = tables(spark, folder)
    check_against(log_health.offset_gaps(log, bucket=bucket), folder, "offset_gaps")


@pytest.mark.parametrize("seconds", [1, 600, 3600])
def test_commit_regressions_small_buckets(spark, folder, seconds):
    _, commits = tables(spark, folder)
    check_against(offsets.commit_regressions(commits, bucket_seconds=seconds), folder, "commit_regressions")


@pytest.mark.parametrize("seconds", [1, 60, 3600, 86400 * 30])
def test_lag_history_small_buckets(spark, folder, seconds):
    log, commits = tables(spark, folder)
    check_against(offsets.lag_history(log, commits, bucket_seconds=seconds), folder, "lag_history")


@pytest.mark.parametrize("seconds", [1, 60, 3600, 86400 * 30])
def test_record_changes_small_buckets(spark, folder, seconds):
    from collections import defaultdict

    from logtide.operators import keyed, records
    from tests import expected as X

    log, _ = tables(spark, folder)
    got = keyed.record_changes(records.decode_records(log), bucket_seconds=seconds)
    per_id = defaultdict(list)
    for m in X.valid(folder):
        per_id[m["fields"]["id"]].append(m)
    fields = ["name", "city", "blDate", "validDateTime", "num"]
    want = []
    for i, ms in per_id.items():
        ms.sort(key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
        for v, m in enumerate(ms):
            if v == 0:
                changed = None
            else:
                prev = ms[v - 1]["fields"]
                changed = [f for f in fields if m["fields"][f] != prev[f]]
            want.append((i, m["timestamp"], m["partition"], m["offset"], v + 1, changed))
    got_cols, got_rows = spark_rows(got)
    def norm(rows):
        return [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows]

    assert_same_rows(got_cols, norm(got_rows), ["id", "timestamp", "partition", "offset", "version", "changed"], norm(want))
