"""The table over time, racing updates, field profiles and compaction, against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from logtide.operators import records
from logtide.operators.history import compacted_log
from logtide.plans import jobs
from logtide.schema import LOG_SCHEMA
from tests import expected as X
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import table_dir

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def folder():
    return table_dir("odd")


def check(df, cols, rows):
    assert rows
    assert_same_rows(*spark_rows(df), cols, rows)


def arrival(m):
    return m["timestamp"], m["partition"], m["offset"]


def test_city_history(spark, folder):
    table = {i: (r["city"], r["num"]) for i, r in X.current(folder).items()}
    by_hour, rows = defaultdict(list), []
    for m in sorted(X.valid(folder), key=arrival):
        by_hour[X.window_start(m["timestamp"], 3600) + HOUR].append(m["fields"])
    for end in sorted(by_hour):
        table |= {f["id"]: (f["city"], f["num"]) for f in by_hour[end]}
        cities = defaultdict(list)
        for city, num in table.values():
            cities[city].append(num)
        for city, nums in cities.items():
            known = [n for n in nums if n is not None]
            rows.append((end, city, len(nums), sum(known) if known else None))
    check(jobs.city_history(spark, folder), ["hour_end", "city", "ids", "total_num"], rows)


def test_racing_updates(spark, folder):
    last = defaultdict(dict)
    for m in sorted(X.valid(folder), key=lambda m: m["offset"]):
        last[m["fields"]["id"]][m["topic"], m["partition"]] = m["timestamp"], tuple(m["fields"][c] for c in X.STORED)
    rows = []
    for i, found in last.items():
        newest, row = max(found.values(), key=lambda c: c[0])
        others = [ts for ts, other in found.values() if other != row]
        if others:
            rows.append((i, len(found), len({r for _, r in found.values()}), (newest - max(others)) // dt.timedelta(microseconds=1)))
    check(jobs.racing_updates(spark, folder), ["id", "candidates", "outcomes", "margin_us"], rows)


def test_field_profile(spark, folder):
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    times = defaultdict(list)
    for m in X.messages(folder):
        if m["reason"] != "malformed":
            for field, value in json.loads(X.text(m["value"])).items():
                times[field, names[type(value)]].append(m["timestamp"])
    rows = [(*key, len(found), min(found), max(found)) for key, found in times.items()]
    check(jobs.field_profile(spark, folder), ["field", "type", "messages", "first_ts", "last_ts"], rows)


def test_field_profile_of_repeated_and_escaped_names(spark):
    at = dt.datetime(2026, 3, 1)
    value = rb'{"a":1,"a":"x"," a":{"b":[1]},"A":[],"n":null,"t":true,"d":1.5e3}'  # made up
    rows = [(None, v, "t", 0, o, at, 0) for o, v in enumerate([value, b"[1]", b"{", None])]
    log = spark.createDataFrame(rows + rows[:1], LOG_SCHEMA)
    found = Counter({(r.field, r.type): r.messages for r in records.field_profile(log).collect()})
    assert found == {("a", "string"): 1, (" a", "object"): 1, ("A", "array"): 1, ("n", "null"): 1, ("t", "boolean"): 1, ("d", "number"): 1}


def test_compact_log(spark, folder):
    least, last, winners = {}, {}, {}
    for group in {c["group_id"] for c in X.table(folder, "offset_commits")}:
        for place, offset in X.group_position(folder, group).items():
            least[place] = min(offset, least.get(place, offset))
    for m in X.messages(folder):
        place = m["topic"], m["partition"]
        last[place] = max(m["offset"], last.get(place, 0))
    for m in sorted(X.valid(folder), key=arrival):
        winners[m["fields"]["id"]] = m["topic"], m["partition"], m["offset"]
    kept, columns = set(winners.values()), LOG_SCHEMA.fieldNames()
    rows = [
        tuple(m[c] for c in columns) for m in X.messages(folder)
        for place in [(m["topic"], m["partition"])]
        if (*place, m["offset"]) in kept or m["offset"] >= least.get(place, 0) or m["offset"] == last[place]
    ]
    found = jobs.compact_log(spark, folder)
    check(found, columns, rows)
    assert len(rows) < len(X.messages(folder))
    again = compacted_log(found, records.valid_records(found), spark.read.parquet(f"{folder}/offset_commits.parquet"))
    assert again.count() == len(rows)
