"""Row-at-a-time Python statement of the record contract, used only to check the
Spark implementation on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

FIELDS = ("id", "name", "city", "blDate", "validDateTime", "num", "srcSystem")

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")
ISO_DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})\Z")
ISO_DATETIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?Z?\Z"
)


class Bad(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _parse(text):
    return json.loads(
        text,
        object_pairs_hook=lambda pairs: ("obj", pairs),
        parse_float=Decimal,
        parse_constant=_reject_constant,
    )


def _int32(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, Decimal, str)):
        raise Bad()
    if isinstance(v, str):
        if not JSON_NUMBER.match(v):
            raise Bad()
        try:
            v = Decimal(v)
        except InvalidOperation:
            raise Bad()
    n = int(v)  # truncates toward zero
    if not -(2**31) <= n < 2**31:
        raise Bad()
    return n


def _string(v):
    if v is None or isinstance(v, str):
        return v
    raise Bad()


def _ts(y, mo, d, h, mi, s, nanos):
    if not (0 <= s <= 59 and 0 <= nanos <= 999_999_999):
        raise Bad()
    try:
        return dt.datetime(y, mo, d, h, mi, s, nanos // 1000)
    except (ValueError, OverflowError):
        raise Bad()


def _iso_datetime(s):
    m = ISO_DATETIME.match(s)
    if not m:
        raise Bad()
    y, mo, d, h, mi = (int(m.group(i)) for i in range(1, 6))
    sec = int(m.group(6) or 0)
    nanos = int((m.group(7) or "").ljust(9, "0"))
    return _ts(y, mo, d, h, mi, sec, nanos)


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _date(v):
    if v is None or v == "":
        return None
    if isinstance(v, str):
        m = ISO_DATE.match(v)
        if m:
            return _ts(int(m.group(1)), int(m.group(2)), int(m.group(3)), 0, 0, 0, 0).date()
        return _iso_datetime(v).date()
    if _is_int(v):
        try:
            return dt.date(1970, 1, 1) + dt.timedelta(days=v)
        except OverflowError:
            raise Bad()
    if isinstance(v, list) and len(v) == 3 and all(_is_int(x) for x in v):
        return _ts(v[0], v[1], v[2], 0, 0, 0, 0).date()
    raise Bad()


def _datetime(v):
    if v is None:
        return None
    if isinstance(v, str):
        return _iso_datetime(v)
    if isinstance(v, list) and 5 <= len(v) <= 7 and all(_is_int(x) for x in v):
        parts = list(v) + [0] * (7 - len(v))
        return _ts(*parts)
    raise Bad()


def _plain(v):
    """Turn parsed JSON objects back into plain values (for type checks)."""
    if isinstance(v, tuple) and v and v[0] == "obj":
        return {"__object__": True}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def decode(value: bytes | None):
    """Return (reason, fields) for one message payload."""
    if value is None:
        return "malformed", None
    text = value.decode("utf-8", errors="replace")
    try:
        parsed = _parse(text)
    except (ValueError, RecursionError):
        return "malformed", None
    if not (isinstance(parsed, tuple) and parsed[0] == "obj"):
        return "malformed", None
    pairs = parsed[1]
    if any(k not in FIELDS for k, _ in pairs):
        return "unknown_field", None
    obj = {k: _plain(v) for k, v in pairs}
    out = {}
    try:
        out["id"] = _int32(obj.get("id"))
        out["num"] = _int32(obj.get("num"))
        out["name"] = _string(obj.get("name"))
        out["city"] = _string(obj.get("city"))
        out["srcSystem"] = _string(obj.get("srcSystem"))
        out["blDate"] = _date(obj.get("blDate"))
        out["validDateTime"] = _datetime(obj.get("validDateTime"))
    except Bad:
        return "bad_value", None
    if out["id"] is None or out["num"] is None:
        return "missing_required", None
    return None, out


def encode_array(row) -> str:
    """Array-style JSON for a dict with the record fields."""
    return _encode(row, _array_date, _array_datetime)


def encode_iso(row) -> str:
    return _encode(row, _iso_date_text, _iso_datetime_text)


def _encode(row, enc_date, enc_dt):
    obj = {
        "id": row["id"],
        "name": row["name"],
        "city": row["city"],
        "blDate": None if row["blDate"] is None else enc_date(row["blDate"]),
        "validDateTime": None if row["validDateTime"] is None else enc_dt(row["validDateTime"]),
        "num": row["num"],
        "srcSystem": row.get("srcSystem"),
    }
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def _array_date(d):
    return [d.year, d.month, d.day]


def _array_datetime(t):
    parts = [t.year, t.month, t.day, t.hour, t.minute]
    if t.second or t.microsecond:
        parts.append(t.second)
    if t.microsecond:
        parts.append(t.microsecond * 1000)
    return parts


def _iso_date_text(d):
    return f"{d.year:04d}-{d.month:02d}-{d.day:02d}"


def _iso_datetime_text(t):
    s = f"{t.year:04d}-{t.month:02d}-{t.day:02d}T{t.hour:02d}:{t.minute:02d}:{t.second:02d}"
    if t.microsecond:
        s += "." + f"{t.microsecond:06d}".rstrip("0")
    return s
