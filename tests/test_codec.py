"""Decoding and encoding rules of the record contract, one small case at a time.

All messages here are made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logtide.functions import codec
from logtide.functions.codec import decode_text, iso_date, iso_datetime
from logtide.operators import keyed, records, windows
from logtide.schema import RECORD_FIELDS
from logtide.sinks.files import encode_rows
from tests import brute_force

BASE = (
    '{"id":1,"name":"n","city":"c","blDate":[2020,8,13],'
    '"validDateTime":[2020,8,13,10,15,30,120000000],"num":5,"srcSystem":"s"}'
)


def with_field(field, raw):
    """BASE with one field's JSON text replaced (None removes the field)."""
    import re

    pattern = rf'"{field}":(\[[^\]]*\]|"[^"]*"|[^,}}]+)'
    if raw is None:
        out = re.sub(pattern + ",?", "", BASE)
        return out.replace(",}", "}")
    return re.sub(pattern, lambda _: f'"{field}":{raw}', BASE)


CASES = [
    # (payload, expected reason, expected field values to check)
    (BASE, None, {"id": 1, "blDate": dt.date(2020, 8, 13), "validDateTime": dt.datetime(2020, 8, 13, 10, 15, 30, 120000)}),
    (with_field("name", None), None, {"name": None}),
    (with_field("city", "null"), None, {"city": None}),
    (with_field("num", '"12"'), None, {"num": 12}),
    (with_field("num", "12.7"), None, {"num": 12}),
    (with_field("num", "-12.7"), None, {"num": -12}),
    (with_field("num", "1e3"), None, {"num": 1000}),
    (with_field("num", "1.99999999999999999999e0"), None, {"num": 1}),
    (with_field("num", "2147483647.9999999999e0"), None, {"num": 2147483647}),
    (with_field("num", "12." + "9" * 45), None, {"num": 12}),
    (with_field("num", '"1.99999999999999999999e0"'), None, {"num": 1}),
    (with_field("name", '"\\"num\\": 8"').replace('"num":5', '"num":5e0'), None, {"num": 5}),
    ('{"id":1,"id":2,"num":3}', None, {"id": 2}),
    (with_field("blDate", '""'), None, {"blDate": None}),
    (with_field("blDate", "18487"), None, {"blDate": dt.date(2020, 8, 13)}),
    (with_field("blDate", '"2020-08-13T10:15:30"'), None, {"blDate": dt.date(2020, 8, 13)}),
    (with_field("blDate", '"2020-08-13"'), None, {"blDate": dt.date(2020, 8, 13)}),
    (with_field("validDateTime", '"2020-08-13T10:15"'), None, {"validDateTime": dt.datetime(2020, 8, 13, 10, 15)}),
    (with_field("validDateTime", '"2020-08-13T10:15:30Z"'), None, {"validDateTime": dt.datetime(2020, 8, 13, 10, 15, 30)}),
    (with_field("validDateTime", '"2020-08-13T10:15:30.123456789"'), None,
     {"validDateTime": dt.datetime(2020, 8, 13, 10, 15, 30, 123456)}),
    (with_field("validDateTime", "[2020,8,13,10,15,59,999999999]"), None,
     {"validDateTime": dt.datetime(2020, 8, 13, 10, 15, 59, 999999)}),
    (with_field("validDateTime", "[2020,8,13,10,15]"), None, {"validDateTime": dt.datetime(2020, 8, 13, 10, 15)}),
    (with_field("name", '"  A\\u0301 \\"q\\" "'), None, {"name": '  A\u0301 "q" '}),
    (None, "malformed", {}),
    ("", "malformed", {}),
    ("null", "malformed", {}),
    ("[" + BASE + "]", "malformed", {}),
    (BASE[:40], "malformed", {}),
    ("{'id':1,'num':2}", "malformed", {}),
    (with_field("num", "NaN"), "malformed", {}),
    (BASE.replace('"id"', '"ID"'), "unknown_field", {}),
    (BASE.replace("}", ',"remark":"x"}'), "unknown_field", {}),
    (with_field("num", '"abc"'), "bad_value", {}),
    (with_field("id", "2147483648"), "bad_value", {}),
    (with_field("id", "true"), "bad_value", {}),
    (with_field("name", "5"), "bad_value", {}),
    (with_field("blDate", "[2020,2,30]"), "bad_value", {}),
    (with_field("blDate", "[2020,8]"), "bad_value", {}),
    (with_field("blDate", '"18487"'), "bad_value", {}),
    (with_field("validDateTime", '"2020-08-13T10:15:60"'), "bad_value", {}),
    (with_field("validDateTime", '"2020-08-13 10:15:30"'), "bad_value", {}),
    (with_field("validDateTime", '"2020-08-13T10:15:30+08:00"'), "bad_value", {}),
    (with_field("validDateTime", '""'), "bad_value", {}),
    (with_field("validDateTime", "[2020,8,13,10,15,60]"), "bad_value", {}),
    (with_field("validDateTime", "[2020,8,13,24,0]"), "bad_value", {}),
    (with_field("id", None), "missing_required", {}),
    (with_field("num", "null"), "missing_required", {}),
    ('{"id":null,"num":null,"blDate":[2020,2,30]}', "bad_value", {}),
    ('{"ID":1,"num":"x"}', "unknown_field", {}),
    (with_field("validDateTime", "[2020,8,13,10,15,9223372036854775807]"), "bad_value", {}),
    (with_field("validDateTime", "[2020,8,13,10,15,59,9223372036854775807]"), "bad_value", {}),
    (with_field("blDate", "[9223372036854775807,1,1]"), "bad_value", {}),
    (with_field("blDate", "9223372036854775807"), "bad_value", {}),
    (with_field("blDate", "99999999999999999999"), "bad_value", {}),
    (with_field("id", "1e400"), "bad_value", {}),
    (with_field("num", '"99999999999999999999999999999999999999999"'), "bad_value", {}),
    (with_field("blDate", "[2020,8,13.0]"), "bad_value", {}),
    (with_field("blDate", '["2020",8,13]'), "bad_value", {}),
    (with_field("validDateTime", "[2020,8,13,10,null]"), "bad_value", {}),
    (with_field("city", "{}"), "bad_value", {}),
    ("  " + BASE + "\n", None, {"id": 1}),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    rows = [(i, p) for i, (p, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "case int, text string")
    out = decode_text(df, "text", keep=("case",)).collect()
    return {r["case"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoding_case(decoded_cases, i):
    payload, reason, fields = CASES[i]
    row = decoded_cases[i]
    assert row["reason"] == reason, payload
    for k, v in fields.items():
        assert row[k] == v, (payload, k)
    if reason is not None:
        assert all(row[f] is None for f in RECORD_FIELDS)


@pytest.mark.parametrize("i", range(len(CASES)))
def test_brute_force_agrees_on_case(i):
    payload, reason, _ = CASES[i]
    got, _ = brute_force.decode(None if payload is None else payload.encode())
    assert got == reason


def test_invalid_utf8_is_replaced(spark):
    # made-up bytes: a name with an invalid UTF-8 byte
    value = b'{"id":1,"name":"a\xffb","num":2}'
    df = spark.createDataFrame([(value,)], "value binary")
    out = records.checked_messages(
        df.select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
            F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"),
        ),
        distinct=False,
    ).collect()[0]
    assert out["reason"] is None
    assert out["name"] == "a�b"


GOLDEN_LOG = [
    # partition, offset, timestamp, value -- a made-up six-message log
    (0, 0, "2020-08-13 10:00:00.000", '{"id":1,"name":"Mirela","city":"lund","blDate":[2020,8,13],"validDateTime":[2020,8,13,10,0],"num":10,"srcSystem":"unit"}'),
    (1, 0, "2020-08-13 10:00:30.000", '{"id":2,"name":"Tarvo","city":"porto","blDate":[2020,8,13],"validDateTime":[2020,8,13,10,0,30],"num":20,"srcSystem":"unit"}'),
    (2, 0, "2020-08-13 10:00:59.999", '{"id":1,"name":"Ødegård","city":"graz","blDate":[2020,8,13],"validDateTime":[2020,8,13,10,0,59,999000000],"num":30,"srcSystem":"unit"}'),
    (0, 1, "2020-08-13 10:01:00.000", '{"id":2,"name":null,"city":"lund","blDate":"2020-08-13","validDateTime":"2020-08-13T09:00:00","num":40,"srcSystem":null}'),
    (0, 2, "2020-08-13 10:03:10.120", '{"id":3,"name":"Mirela","city":"lund","blDate":"2020-08-13","validDateTime":"2020-08-13T10:03:10.12","num":50,"srcSystem":null}'),
    (1, 1, "2020-08-13 10:03:10.120", '{"id":3,"name":"Tarvo","city":"porto","blDate":null,"validDateTime":null,"num":60,"srcSystem":null}'),
]


@pytest.fixture(scope="module")
def golden_log(spark):
    rows = [(p, o, ts, v) for p, o, ts, v in GOLDEN_LOG]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts string, v string")
    return df.select(
        F.encode(F.get_json_object("v", "$.city"), "UTF-8").alias("key"),
        F.encode("v", "UTF-8").alias("value"),
        F.lit("records").alias("topic"),
        "partition",
        "offset",
        F.to_timestamp("ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def test_golden_latest_rows(golden_log):
    latest = {r["id"]: r for r in keyed.latest_by_key(records.valid_records(golden_log)).collect()}
    assert latest[1]["num"] == 30
    assert latest[2]["num"] == 40 and latest[2]["name"] is None
    assert latest[2]["validDateTime"] == dt.datetime(2020, 8, 13, 9, 0)
    assert latest[3]["num"] == 60


def test_golden_counts(golden_log):
    counts = windows.window_counts(records.decode_records(golden_log)).collect()
    got = {r["window_start"].strftime("%H:%M"): r["size"] for r in counts}
    assert got == {"10:00": 3, "10:01": 1, "10:03": 2}


def test_golden_upsert_then_one_row(spark, golden_log):
    latest = keyed.latest_by_key(records.valid_records(golden_log))
    target = spark.createDataFrame([], "id bigint, name string, city string, blDate date, validDateTime timestamp_ntz, num int")
    merged = keyed.upsert_merge(target, latest)
    row = spark.createDataFrame(
        [(2, "lisi", "porto", dt.date(2020, 8, 13), dt.datetime(2020, 8, 13, 12, 0), 300)],
        "id int, name string, city string, blDate date, validDateTime timestamp_ntz, num int",
    )
    after = {r["id"]: r for r in keyed.upsert_merge(merged, row).collect()}
    assert len(after) == 3
    assert (after[2]["name"], after[2]["city"], after[2]["num"]) == ("lisi", "porto", 300)


TYPED_ROWS = [
    (1, "plain", "lund", dt.date(2020, 8, 13), dt.datetime(2020, 8, 13, 10, 15, 30, 120000), 5),
    (2, None, None, None, None, 0),
    (3, 'quote " back \\ tab \t nl \n ctl \x01 ünï', "  UPPER ", dt.date(1, 1, 1), dt.datetime(2020, 8, 13, 10, 15), -7),
    (4, "zero secs frac", "c", dt.date(9999, 12, 31), dt.datetime(2020, 8, 13, 10, 15, 0, 1), 2147483647),
    (5, "secs only", "c", dt.date(2024, 2, 29), dt.datetime(2020, 8, 13, 0, 0, 59), -2147483648),
]
TYPED_SCHEMA = "id bigint, name string, city string, blDate date, validDateTime timestamp_ntz, num int"


@pytest.mark.parametrize("style", ["array", "iso"])
def test_encode_matches_brute_force_and_decodes_back(spark, style):
    df = spark.createDataFrame(TYPED_ROWS, TYPED_SCHEMA)
    encoded = df.select(F.col("id").alias("row"), encode_rows(df, style).alias("value"))
    got = {r["row"]: r["value"] for r in encoded.collect()}
    enc = brute_force.encode_array if style == "array" else brute_force.encode_iso
    cols = ["id", "name", "city", "blDate", "validDateTime", "num"]
    for row in TYPED_ROWS:
        want = enc(dict(zip(cols, row)))
        assert got[row[0]] == want
    back = decode_text(encoded, "value", keep=("row",)).collect()
    by_id = {r["row"]: r for r in back}
    for row in TYPED_ROWS:
        b = by_id[row[0]]
        assert b["reason"] is None
        assert tuple(b[c] for c in cols[1:]) == row[1:]


@pytest.mark.parametrize(
    "tail", ["garbage", ' {"id":3}', "}", "]", "}],[", '],[{"a":1}', ',"x":{}', "}{"]
)
def test_text_after_the_object_is_malformed(spark, tail):
    text = '{"id":1,"num":2}' + tail  # deliberately corrupted
    row = decode_text(spark.createDataFrame([(text,)], "t string"), "t", keep=()).first()
    assert row.reason == "malformed"


@pytest.mark.parametrize(
    "number, value",
    [("12.9999999999", 12), ("-0.9999999999", 0), ("2147483647.9999999999", 2147483647), ("1.25e1", 12), ("2147483648.0", None)],
)
def test_numbers_are_truncated(spark, number, value):
    row = decode_text(spark.createDataFrame([(f'{{"id":1,"num":{number}}}',)], "t string"), "t", keep=()).first()
    assert row.num == value and (row.reason is None) == (value is not None)


def test_iso_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.120' t, date'2026-03-08' d")
        row = times.select(iso_datetime(F.col("t")), iso_date(F.col("d"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-03-08T02:30:00.12", "2026-03-08")


def test_plain_messages_read_by_pattern_equal_parsed_ones(spark):
    """A space behind a message leaves it to the parser, which must find the same.  The messages are made up."""
    fields = {
        "id": '7', "name": '"Zo\u00eb, \u6dd6 {x}"', "city": 'null', "blDate": '[2024,2,29]',
        "validDateTime": '[2024,2,29,0,5,9,7000]', "num": '-12', "srcSystem": '""',
    }
    changes = [
        {}, {"id": "0"}, {"id": "-0"}, {"id": "01"}, {"id": "4294967296"}, {"num": "null"}, {"num": "1.0"}, {"name": '"a\\"b"'}, {"name": '"null"'}, {"city": "5"},
        {"blDate": "null"}, {"blDate": '"2023-02-29"'}, {"blDate": '"2024-02-29"'}, {"blDate": "[2024,02,9]"}, {"blDate": "[2024, 2 , 9]"}, {"blDate": "[2024,0,9]"},
        {"blDate": '""'}, {"blDate": "19000"}, {"validDateTime": "null"}, {"validDateTime": '"2024-02-29T23:59:59"'}, {"validDateTime": '"2024-02-29T23:59:59.1234567"'},
        {"validDateTime": '"2024-02-29T23:59:60"'}, {"validDateTime": "[2024,2,29,24,0,0]"}, {"validDateTime": "[2024,2,29,1,2,3,999999999]"}, {"validDateTime": "[2024,2,29,1,2]"},
        {"validDateTime": "[2024,2,29,1,2,3]"}, {"validDateTime": '"2024-02-29T10:15Z"'},
    ]
    written = [fields | change for change in changes]
    texts = ["{" + ",".join(f'"{k}":{v}' for k, v in m.items()) + "}" for m in written]
    texts += ["{ " + " , ".join(f'"{k}" : {v}' for k, v in reversed(m.items())) + " }" for m in written]
    first = texts[0]
    texts += [first.replace('"city":null', '"id":8'), first[:-1] + ',"id":8}', first.replace('"num"', '"Num"'), "," + first[1:], first.replace(",", "{", 1), first + "}", first[:-1], "\x01" + first]
    rows = spark.createDataFrame([(i, t, t + " ") for i, t in enumerate(texts)], "i int, text string, spaced string")
    by_pattern = {r["i"]: r for r in codec.decode_text(rows, "text", ["i"]).collect()}
    parsed = {r["i"]: r for r in codec.decode_text(rows, "spaced", ["i"]).collect()}
    for i, text in enumerate(texts):
        assert by_pattern[i] == parsed[i], text
    plain = {r["i"] for r in codec._plain_fields(rows, "text", ["i"]).where("_plain").collect()}
    assert {0, len(written)} <= plain and not codec._plain_fields(rows, "spaced", ["i"]).where("_plain").count()


def test_decoder_is_small_enough_for_the_jvm_to_compile(spark, scratch_dir, capsys):
    """The JVM interprets methods of more than 8,000 bytes, row by row.  The message is made up."""
    spark.createDataFrame([(1, '{"id":1,"num":2}')], "i int, text string").write.parquet(f"{scratch_dir}/texts")
    codec.decode_text(spark.read.parquet(f"{scratch_dir}/texts"), "text", ["i"]).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
