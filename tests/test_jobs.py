"""Each job compared with a row-at-a-time Python version on the small odd tables
(nulls, repeated rows, repeated keys)."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from logtide.plans import jobs
from tests import brute_force
from tests import expected as X
from tests.compare import assert_same_rows, normalized, spark_rows
from tests.conftest import table_dir

FOLDERS = ("odd",)
FIELDS = brute_force.FIELDS


@pytest.fixture(params=FOLDERS)
def folder(request):
    return table_dir(request.param)


def check(df, cols, rows):
    got_cols, got = spark_rows(df)
    assert_same_rows(got_cols, got, cols, rows)


def test_topic_scan(spark, folder):
    rows = [
        (X.text(r["key"]), X.text(r["value"]), r["topic"], r["partition"], r["offset"], r["timestamp"])
        for r in X.table(folder, "topic_log")
    ]
    check(jobs.topic_scan(spark, folder), ["key", "value", "topic", "partition", "offset", "timestamp"], rows)


def test_enforce_contract(spark, folder):
    rows = [(m["topic"], m["partition"], m["offset"], m["reason"]) for m in X.messages(folder)]
    check(jobs.enforce_contract(spark, folder), ["topic", "partition", "offset", "reason"], rows)


def test_enforce_contract_fails_on_reject(spark, folder):
    with pytest.raises(Exception, match="record contract violated"):
        jobs.enforce_contract(spark, folder, on_error="fail").collect()


def test_decode_records(spark, folder):
    rows = [
        (m["topic"], m["partition"], m["offset"], m["timestamp"], *[m["fields"][f] for f in FIELDS])
        for m in X.valid(folder)
    ]
    check(jobs.decode_records(spark, folder), ["topic", "partition", "offset", "timestamp", *FIELDS], rows)


def test_project_stored(spark, folder):
    rows = [tuple(m["fields"][f] for f in X.STORED) for m in X.valid(folder)]
    check(jobs.project_stored(spark, folder), list(X.STORED), rows)


def test_normalize_temporal_agrees_with_decode_on_valid(spark, folder):
    got = {(r["topic"], r["partition"], r["offset"]): r for r in jobs.normalize_temporal(spark, folder).collect()}
    for m in X.valid(folder):
        r = got[(m["topic"], m["partition"], m["offset"])]
        assert (r["blDate"], r["validDateTime"]) == (m["fields"]["blDate"], m["fields"]["validDateTime"])
    objects = [m for m in X.messages(folder) if m["reason"] != "malformed"]
    assert len(got) == len(objects)


def test_ingest_rejects(spark, folder):
    rows = [
        (m["topic"], m["partition"], m["offset"], m["timestamp"], m["key"], m["value"], m["reason"])
        for m in X.messages(folder)
        if m["reason"] is not None
    ]
    check(
        jobs.ingest_rejects(spark, folder),
        ["topic", "partition", "offset", "timestamp", "key", "value", "reason"],
        rows,
    )


def test_reject_summary(spark, folder):
    c = Counter((m["topic"], m["partition"], m["reason"]) for m in X.messages(folder) if m["reason"])
    check(jobs.reject_summary(spark, folder), ["topic", "partition", "reason", "messages"], [(*k, n) for k, n in c.items()])


def test_latest_by_key(spark, folder):
    rows = [tuple(f[c] for c in X.STORED) for f in X.latest(folder).values()]
    check(jobs.latest_by_key(spark, folder), list(X.STORED), rows)


def test_upsert_merge(spark, folder):
    check(jobs.upsert_merge(spark, folder), list(X.STORED), X.upsert_merge(folder))


def test_keyed_table_snapshot(spark, folder):
    check(jobs.keyed_table_snapshot(spark, folder, name="t1"), list(X.STORED), X.upsert_merge(folder))


def test_changed_rows(spark, folder):
    check(jobs.changed_rows(spark, folder), ["id", "action"], X.changed_rows(folder))


def test_catchup_from_commits(spark, folder):
    pos = X.group_position(folder)
    best = {}
    for m in X.valid(folder):
        if m["offset"] < pos.get((m["topic"], m["partition"]), 0):
            continue
        order = (m["timestamp"], m["partition"], m["offset"])
        i = m["fields"]["id"]
        if i not in best or order > best[i][0]:
            best[i] = (order, m["fields"])
    out = {k: tuple(r[c] for c in X.STORED) for k, r in X.current(folder).items()}
    for k, (_, f) in best.items():
        out[k] = tuple(f[c] for c in X.STORED)
    check(jobs.catchup_from_commits(spark, folder), list(X.STORED), list(out.values()))


def test_window_and_hourly_counts(spark, folder):
    times = [m["timestamp"] for m in X.valid(folder)]
    check(jobs.window_counts(spark, folder), ["window_start", "window_end", "size"], X.window_counts(times, 60))
    check(jobs.hourly_counts(spark, folder), ["window_start", "window_end", "size"], X.window_counts(times, 3600))


def test_key_window_counts(spark, folder):
    c = Counter((X.text(m["key"]), X.window_start(m["timestamp"], 60)) for m in X.valid(folder))
    rows = [(k, w, w + dt.timedelta(seconds=60), n) for (k, w), n in c.items()]
    check(jobs.key_window_counts(spark, folder), ["key", "window_start", "window_end", "size"], rows)


def test_event_time_counts(spark, folder):
    times = [m["fields"]["validDateTime"] for m in X.valid(folder) if m["fields"]["validDateTime"] is not None]
    check(jobs.event_time_counts(spark, folder), ["window_start", "window_end", "size"], X.window_counts(times, 60))


def test_reject_rate_by_minute(spark, folder):
    c = defaultdict(lambda: [0, 0])
    for m in X.messages(folder):
        c[X.window_start(m["timestamp"], 60)][0 if m["reason"] is None else 1] += 1
    rows = [(w, w + dt.timedelta(seconds=60), v, r) for w, (v, r) in c.items()]
    check(jobs.reject_rate_by_minute(spark, folder), ["window_start", "window_end", "valid", "rejected"], rows)


def test_unread_window_counts(spark, folder):
    pos = X.group_position(folder)
    times = [m["timestamp"] for m in X.valid(folder) if m["offset"] >= pos.get((m["topic"], m["partition"]), 0)]
    check(jobs.unread_window_counts(spark, folder), ["window_start", "window_end", "size"], X.window_counts(times, 60))


def test_scan_from_offsets(spark, folder):
    rows = [
        (X.text(r["key"]), X.text(r["value"]), r["topic"], r["partition"], r["offset"], r["timestamp"])
        for r in X.unread_rows(folder)
    ]
    check(jobs.scan_from_offsets(spark, folder), ["key", "value", "topic", "partition", "offset", "timestamp"], rows)


def test_source_daily_counts(spark, folder):
    c = Counter((m["timestamp"].date(), m["fields"]["srcSystem"]) for m in X.valid(folder))
    check(jobs.source_daily_counts(spark, folder), ["day", "srcSystem", "messages"], [(*k, n) for k, n in c.items()])


def test_top_ids_and_keys(spark, folder):
    ids = Counter(m["fields"]["id"] for m in X.valid(folder))
    check(jobs.top_ids(spark, folder), ["id", "messages", "rank"], X.ranked(ids, 20))
    keys = Counter(X.text(m["key"]) for m in X.valid(folder))
    total = sum(keys.values())
    rows = [(k, n, n / total, r) for k, n, r in X.ranked(keys, 20)]
    check(jobs.top_keys(spark, folder), ["key", "messages", "share", "rank"], rows)


def test_record_versions(spark, folder):
    per = defaultdict(list)
    for m in X.valid(folder):
        per[m["fields"]["id"]].append(m)
    rows = [
        (i, len(ms), min(m["timestamp"] for m in ms), max(m["timestamp"] for m in ms),
         len({m["fields"]["num"] for m in ms if m["fields"]["num"] is not None}))
        for i, ms in per.items()
    ]
    check(jobs.record_versions(spark, folder), ["id", "versions", "first_ts", "last_ts", "distinct_nums"], rows)


def test_stale_overwrites(spark, folder):
    lat = X.latest(folder)
    newest = defaultdict(lambda: None)
    for m in X.valid(folder):
        v = m["fields"]["validDateTime"]
        i = m["fields"]["id"]
        if v is not None and (newest[i] is None or v > newest[i]):
            newest[i] = v
    rows = [
        (i, f["validDateTime"], newest[i])
        for i, f in lat.items()
        if f["validDateTime"] is not None and newest[i] > f["validDateTime"]
    ]
    check(jobs.stale_overwrites(spark, folder), ["id", "winner_valid", "newest_valid"], rows)


def test_payload_key_mismatch(spark, folder):
    rows = [
        (m["topic"], m["partition"], m["offset"], X.text(m["key"]), m["fields"]["city"])
        for m in X.valid(folder)
        if X.text(m["key"]) != m["fields"]["city"]
    ]
    check(jobs.payload_key_mismatch(spark, folder), ["topic", "partition", "offset", "key", "city"], rows)


def test_key_partition_spread(spark, folder):
    parts, counts = defaultdict(set), Counter()
    for m in X.messages(folder):
        if m["key"] is not None:
            parts[(m["topic"], m["key"])].add(m["partition"])
            counts[(m["topic"], m["key"])] += 1
    rows = [(t, X.text(k), len(p), counts[(t, k)]) for (t, k), p in parts.items() if len(p) >= 2]
    check(jobs.key_partition_spread(spark, folder), ["topic", "key", "partitions", "messages"], rows)


@pytest.mark.parametrize("style", ["array", "iso"])
def test_encode_records(spark, folder, style):
    enc = brute_force.encode_array if style == "array" else brute_force.encode_iso
    rows = [(r["id"], r["city"], enc(r)) for r in X.table(folder, "current_rows")]
    job = jobs.encode_records_array if style == "array" else jobs.encode_records_iso
    check(job(spark, folder), ["id", "key", "value"], rows)


def test_encoded_current_rows_decode_back(spark, folder):
    for r in X.table(folder, "current_rows"):
        for enc in (brute_force.encode_array, brute_force.encode_iso):
            reason, f = brute_force.decode(enc(r).encode())
            if r["num"] is None:
                assert reason == "missing_required"
            else:
                assert reason is None and all(f[c] == r[c] for c in X.STORED)


def test_normalize_topic(spark, folder):
    rows = [
        (m["topic"], m["partition"], m["offset"], m["timestamp"], X.text(m["key"]),
         brute_force.encode_array(m["fields"]))
        for m in X.valid(folder)
    ]
    check(jobs.normalize_topic(spark, folder), ["topic", "partition", "offset", "timestamp", "key", "value"], rows)


def test_publish_changes(spark, folder):
    lat = X.latest(folder)
    rows = [
        (i, lat[i]["city"], brute_force.encode_array({**lat[i], "srcSystem": None}))
        for i, action in X.changed_rows(folder)
        if action != "unchanged"
    ]
    check(jobs.publish_changes(spark, folder), ["id", "key", "value"], rows)


def test_keyed_publish(spark, folder):
    got = jobs.keyed_publish(spark, folder).collect()
    want = [
        ((r["city"] or None) and r["city"].encode(), brute_force.encode_array(r).encode())
        for r in X.table(folder, "current_rows")
    ]
    assert normalized([(r["key"], r["value"]) for r in got]) == normalized(want)
    by_key = defaultdict(set)
    for r in got:
        assert 0 <= r["partition"] < 4
        if r["key"] is not None:
            by_key[bytes(r["key"])].add(r["partition"])
    assert all(len(p) == 1 for p in by_key.values())


def test_archive_log(spark, folder):
    rows = [
        (m["key"], m["value"], m["topic"], m["partition"], m["offset"], m["timestamp"], m["timestampType"],
         m["timestamp"].date())
        for m in X.messages(folder)
    ]
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "day"]
    check(jobs.archive_log(spark, folder), cols, rows)


def test_typed_log_export(spark, folder):
    rows = [
        (m["topic"], m["partition"], m["offset"], m["timestamp"], *[m["fields"][f] for f in FIELDS],
         m["timestamp"].date())
        for m in X.valid(folder)
    ]
    cols = ["topic", "partition", "offset", "timestamp", *FIELDS, "day"]
    check(jobs.typed_log_export(spark, folder), cols, rows)


def test_feed_jobs(spark, folder):
    lines = X.feed(folder)
    rows = [
        (x["timestamp"], *[(x["fields"] or {}).get(f) for f in FIELDS], x["reason"]) for x in lines
    ]
    check(jobs.feed_decode(spark, folder), ["timestamp", *FIELDS, "reason"], rows)
    ok = [x for x in lines if x["reason"] is None]
    check(jobs.feed_window_counts(spark, folder), ["window_start", "window_end", "size"],
          X.window_counts([x["timestamp"] for x in ok], 60))
    pub = [(x["fields"]["city"], brute_force.encode_array(x["fields"]), x["timestamp"]) for x in ok]
    check(jobs.feed_publish(spark, folder), ["key", "value", "timestamp"], pub)


def test_approximate_jobs_within_bounds(spark, folder):
    per_hour_ids, per_hour_nums = defaultdict(set), defaultdict(list)
    per_day = defaultdict(lambda: [0, set(), set()])
    keys = Counter()
    for m in X.valid(folder):
        h = X.window_start(m["timestamp"], 3600)
        per_hour_ids[h].add(m["fields"]["id"])
        per_hour_nums[h].append(m["fields"]["num"])
        d = per_day[m["timestamp"].date()]
        d[0] += 1
        if m["key"] is not None:
            d[1].add(m["key"])
            keys[X.text(m["key"])] += 1
        d[2].add(m["fields"]["id"])

    def close(est, exact):
        return abs(est - exact) <= max(0.05 * exact, 2)

    for r in jobs.approx_distinct_ids_hourly(spark, folder).collect():
        assert close(r["approx_ids"], len(per_hour_ids[r["window_start"]]))
    assert len(jobs.approx_distinct_ids_hourly(spark, folder).collect()) == len(per_hour_ids)

    for r in jobs.approx_num_quantiles(spark, folder).collect():
        nums = sorted(per_hour_nums[r["window_start"]])
        n = len(nums)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(nums) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)

    for r in jobs.approx_distinct_keys_daily(spark, folder).collect():
        d = per_day[r["day"]]
        assert r["messages"] == d[0] and close(r["approx_keys"], len(d[1])) and close(r["approx_ids"], len(d[2]))

    total = sum(keys.values())
    got = {r["key"]: r["est_messages"] for r in jobs.approx_heavy_keys(spark, folder).collect()}
    for k, n in keys.items():
        if n >= 0.02 * total:
            assert k in got and abs(got[k] - n) <= 0.001 * total
        if n < 0.01 * total:
            assert k not in got
