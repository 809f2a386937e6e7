"""Row-at-a-time Python versions of the jobs, over small tables read with pyarrow.

They restate each job's definition as directly as possible, to check the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import lru_cache

import pyarrow.parquet as pq

from tests import brute_force

STORED = ("id", "name", "city", "blDate", "validDateTime", "num")
EPOCH = dt.datetime(1970, 1, 1)


def _naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


@lru_cache(maxsize=None)
def table(folder: str, name: str) -> tuple:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime):
                r[k] = _naive(v)
    return tuple(rows)


def text(b):
    return None if b is None else b.decode("utf-8", errors="replace")


@lru_cache(maxsize=None)
def messages(folder: str) -> tuple:
    """Distinct messages with their decode result."""
    seen = {}
    for r in table(folder, "topic_log"):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        reason, fields = brute_force.decode(r["value"])
        seen[k] = {**r, "reason": reason, "fields": fields}
    return tuple(seen.values())


def valid(folder: str) -> list[dict]:
    return [m for m in messages(folder) if m["reason"] is None]


def window_start(ts: dt.datetime, seconds: int) -> dt.datetime:
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    size = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=micros - micros % size)


def window_counts(times, seconds=60):
    c = Counter(window_start(t, seconds) for t in times)
    return [(w, w + dt.timedelta(seconds=seconds), n) for w, n in c.items()]


def latest(folder: str) -> dict:
    best = {}
    for m in valid(folder):
        f = m["fields"]
        order = (m["timestamp"], m["partition"], m["offset"])
        if f["id"] not in best or order > best[f["id"]][0]:
            best[f["id"]] = (order, f)
    return {k: v[1] for k, v in best.items()}


def current(folder: str) -> dict:
    return {r["id"]: r for r in table(folder, "current_rows")}


def upsert_merge(folder: str) -> list[tuple]:
    cur = current(folder)
    lat = latest(folder)
    out = {k: tuple(r[c] for c in STORED) for k, r in cur.items()}
    for k, f in lat.items():
        out[k] = tuple(f[c] for c in STORED)
    return list(out.values())


def changed_rows(folder: str) -> list[tuple]:
    cur = current(folder)
    out = []
    for k, f in latest(folder).items():
        if k not in cur:
            out.append((k, "insert"))
        elif any(f[c] != cur[k][c] for c in STORED[1:]):
            out.append((k, "update"))
        else:
            out.append((k, "unchanged"))
    return out


def group_position(folder: str, group: str = "ingest-main") -> dict:
    best = {}
    for c in table(folder, "offset_commits"):
        if c["group_id"] != group:
            continue
        k = (c["topic"], c["partition"])
        o = (c["commit_ts"], c["committed_offset"])
        if k not in best or o > best[k]:
            best[k] = o
    return {k: v[1] for k, v in best.items()}


def unread_rows(folder: str) -> list[dict]:
    pos = group_position(folder)
    return [
        r for r in table(folder, "topic_log") if r["offset"] >= pos.get((r["topic"], r["partition"]), 0)
    ]


def ranked(counts: dict, k: int) -> list[tuple]:
    values = sorted(counts.values(), reverse=True)
    out = []
    for key, n in counts.items():
        rank = 1 + sum(1 for v in values if v > n)
        if rank <= k:
            out.append((key, n, rank))
    return out


def feed(folder: str) -> list[dict]:
    out = []
    for r in table(folder, "feed_lines"):
        line = r["value"].strip(" \t\r\n")
        if not line:
            continue
        reason, fields = brute_force.decode(line.encode("utf-8"))
        out.append({"timestamp": r["timestamp"], "reason": reason, "fields": fields})
    return out
