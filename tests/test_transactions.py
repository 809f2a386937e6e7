"""Jobs over transactions, resumed reads and moved topics, against row-at-a-time versions."""

import datetime as dt
import json
from collections import defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from logtide.operators.repartition import producer_partition
from logtide.plans import jobs
from tests import brute_force
from tests import expected as X
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import table_dir


@pytest.fixture(params=("odd", "sf0.001"))
def folder(request):
    return table_dir(request.param)


def check(df, cols, rows):
    got_cols, got = spark_rows(df)
    assert rows
    assert_same_rows(got_cols, got, cols, rows)


def place(row):
    return row["topic"], row["partition"]


def aborted(folder, row):
    return any(
        t["outcome"] == "abort" and place(t) == place(row) and t["first_offset"] <= row["offset"] <= t["last_offset"]
        for t in by_place(folder)[place(row)]
    )


@lru_cache(maxsize=None)
def by_place(folder):
    found = defaultdict(list)
    for t in X.table(folder, "log_transactions"):
        found[place(t)].append(t)
    return found


def test_committed_scan(spark, folder):
    stable = {
        p: min((t["first_offset"] for t in rows if t["outcome"] == "open"), default=1 << 62)
        for p, rows in by_place(folder).items()
    }
    rows = [
        (X.text(r["key"]), X.text(r["value"]), r["topic"], r["partition"], r["offset"], r["timestamp"])
        for r in X.table(folder, "topic_log")
        if r["offset"] < stable.get(place(r), 1 << 62) and not aborted(folder, r)
    ]
    check(jobs.committed_scan(spark, folder), ["key", "value", "topic", "partition", "offset", "timestamp"], rows)


def test_lost_offsets(spark, folder):
    present, rows = defaultdict(set), []
    for r in X.table(folder, "topic_log"):
        present[place(r)].add(r["offset"])
    for p, offsets in present.items():
        known = offsets | {t["marker_offset"] for t in by_place(folder)[p]}
        start = None
        for o in range(min(offsets), max(offsets) + 1):
            if o not in known:
                start = o if start is None else start
            elif start is not None:
                rows.append((*p, start, o, o - start))
                start = None
    check(jobs.lost_offsets(spark, folder), ["topic", "partition", "lost_start", "lost_end", "lost"], rows)


def winners(messages, order=lambda m: (m["timestamp"], m["partition"], m["offset"])):
    return {m["fields"]["id"]: tuple(m["fields"][c] for c in X.STORED) for m in sorted(messages, key=order)}


def test_aborted_repair(spark, folder, scratch_dir):
    before = {k: tuple(r[c] for c in X.STORED) for k, r in X.current(folder).items()}
    damaged = before | winners(X.valid(folder))
    right = before | winners([m for m in X.valid(folder) if not aborted(folder, m)])
    rows = [
        (k, "replace", *right[k][1:]) if k in right else (k, "delete", *[None] * 5)
        for k, row in damaged.items() if right.get(k) != row
    ]
    check(jobs.aborted_repair(spark, folder, f"{scratch_dir}/table"), ["id", "action", *X.STORED[1:]], rows)
    check(spark.read.parquet(f"{scratch_dir}/table"), list(X.STORED), list(right.values()))


def test_start_offsets(spark, folder):
    parts = sorted({place(r) for r in X.table(folder, "topic_log")})
    rows = []
    for group in {c["group_id"] for c in X.table(folder, "offset_commits")}:
        position, found = X.group_position(folder, group), defaultdict(dict)
        for topic, part in parts:
            found[topic][str(part)] = position.get((topic, part), -2)
        rows.append((group, json.dumps(found, separators=(",", ":"))))
    check(jobs.start_offsets(spark, folder), ["group_id", "starting_offsets"], rows)


def test_commit_delay(spark, folder):
    found, commits, micro = defaultdict(list), defaultdict(list), dt.timedelta(microseconds=1)
    for c in X.table(folder, "offset_commits"):
        commits[c["group_id"], *place(c)].append((c["committed_offset"], c["commit_ts"]))
    for group in {k[0] for k in commits}:
        for m in X.messages(folder):
            at = min((ts for offset, ts in commits.get((group, *place(m)), ()) if offset > m["offset"]), default=None)
            found[group, X.window_start(m["timestamp"], 3600)].append(None if at is None else (at - m["timestamp"]) // micro)
    want = {}
    for k, delays in found.items():
        known = [d for d in delays if d is not None]
        mean = sum(known) / len(known) if known else None
        want[k] = (len(delays), len(delays) - len(known), max(known, default=None), mean)
    cols, rows = spark_rows(jobs.commit_delay(spark, folder))
    assert cols == ["group_id", "window_start", "messages", "uncommitted", "max_delay_us", "mean_delay_us"]
    assert len(rows) == len(want)
    for group, start, *values, mean in rows:
        assert (*values, mean) == (*want[group, start][:3], pytest.approx(want[group, start][3]))


def murmur2(data: bytes) -> int:
    factor, low = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i : i + 4], "little") * factor & low
        h = (h * factor & low) ^ ((k ^ k >> 24) * factor & low)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * factor & low
    h = (h ^ h >> 13) * factor & low
    return h ^ h >> 15


def test_producer_partition(spark):
    keys = [b"foobar", b"", b"a", b"ab", b"abc", b"abcd", "Zürich".encode(), b"\xff\x00\xfe\x80\x81", bytes(range(256)), None]
    got = spark.createDataFrame([(k,) for k in keys], "key binary").select(producer_partition(F.col("key"), 12)).collect()
    assert [r[0] for r in got] == [None if k is None else (murmur2(k) & 0x7FFFFFFF) % 12 for k in keys]
    assert got[0][0] == 6


def test_repartition_topic(spark, folder):
    rows = jobs.repartition_topic(spark, folder).collect()
    messages = {(m["topic"], m["partition"], m["offset"]): m for m in X.messages(folder)}
    assert len(rows) == len(messages)
    new, old = defaultdict(list), defaultdict(list)
    for r in rows:
        m = messages[r["topic"], r["partition"], r["offset"]]
        assert (m["key"], m["value"]) == (r["key"] and bytes(r["key"]), None if r["value"] is None else bytes(r["value"]))
        key = m["key"]
        assert r["new_partition"] == (r["partition"] % 12 if key is None else (murmur2(key) & 0x7FFFFFFF) % 12)
        new[r["topic"], r["new_partition"]].append(r["new_offset"])
        old[r["topic"], r["new_partition"], r["partition"]].append((r["offset"], r["new_offset"]))
    assert all(sorted(v) == list(range(len(v))) for v in new.values())
    assert all([n for _, n in sorted(v)] == sorted(n for _, n in v) for v in old.values())


def without_unknown(value):
    """The payload with only known fields, or as it is where it is no JSON object."""
    try:
        parsed = json.loads(value.decode("utf-8", errors="replace"), object_pairs_hook=dict)
    except (AttributeError, ValueError):
        return value
    if not isinstance(parsed, dict):
        return value
    return json.dumps({k: v for k, v in parsed.items() if k in brute_force.FIELDS}).encode()


def test_quarantine_replay(spark, folder, scratch_dir):
    valid, rejected = list(X.valid(folder)), []
    for m in X.messages(folder):
        if m["reason"] is not None:
            unknown = m["reason"] == "unknown_field"
            reason, fields = brute_force.decode(without_unknown(m["value"]) if unknown else m["value"])
            (valid if reason is None else rejected).append(m | {"reason": reason, "fields": fields})
    before = {k: tuple(r[c] for c in X.STORED) for k, r in X.current(folder).items()}
    got = jobs.quarantine_replay(spark, folder, f"{scratch_dir}/table", f"{scratch_dir}/quarantine")
    check(got, list(X.STORED), list((before | winners(valid)).values()))
    left = spark.read.parquet(f"{scratch_dir}/quarantine").select("topic", "partition", "offset", "reason")
    check(left, left.columns, [(*place(m), m["offset"], m["reason"]) for m in rejected])
