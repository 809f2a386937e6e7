"""Contracts of other record types; all messages are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logtide.functions import contract as C
from logtide.functions.codec import cut_number, decode_text, utf8_text
from logtide.plans.typed_ingest import ingest_messages
from tests.conftest import table_dir

PARCEL = (
    C.Field("code", "string", required=True),
    C.Field("weight", "decimal(6,3)"),
    C.Field("stops", (C.Field("at", "timestamp_ntz", required=True), C.Field("fees", (C.Field("cents", "bigint", required=True),)))),
)

CASES = [
    ('{"code":"a"}', None, ("a", None, None)),
    ('{"code":"a","weight":12.3456,"stops":[]}', None, ("a", Decimal("12.345"), [])),
    ('{"code":"a","weight":"-1.9999e2"}', None, ("a", Decimal("-199.990"), None)),
    ('{"code":"a","weight":1000}', "bad_value", None),
    ('{"code":"a","weight":"NaN"}', "bad_value", None),
    ('{"code":5}', "bad_value", None),
    ('{"weight":1}', "missing_required", None),
    ('{"code":"a","Weight":1}', "unknown_field", None),
    ('{"code":"a"} {}', "malformed", None),
    ('{"code":"a","stops":{}}', "bad_value", None),
    ('{"code":"a","stops":"[]"}', "bad_value", None),
    ('{"code":"a","stops":[null]}', "bad_value", None),
    ('{"code":"a","stops":[{"at":[2026,3,2,10,5]},{"at":"2026-03-02T10:05:01.5","fees":[{"cents":7},{"cents":8.9}]}]}', None,
     ("a", None, [(dt.datetime(2026, 3, 2, 10, 5), None), (dt.datetime(2026, 3, 2, 10, 5, 1, 500000), [(7,), (8,)])])),
    ('{"code":"a","stops":[{"at":[2026,3,2,10,5]},{"at":null}]}', "missing_required", None),
    ('{"code":"a","stops":[{"at":[2026,3,2,10,5],"fees":[{"cents":1,"tax":2}]}]}', "unknown_field", None),
    ('{"stops":[{"at":"soon"}]}', "bad_value", None),
]


def plain(x):
    return tuple(map(plain, x)) if isinstance(x, tuple) else [plain(y) for y in x] if isinstance(x, list) else x


def test_nested_contract(spark):
    rows = C.decode(spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string"), "t", PARCEL).orderBy("i").collect()
    for (text, reason, record), row in zip(CASES, rows):
        assert (row.reason, plain(row.record)) == (reason, record), text


def test_record_contract_is_one_instance(spark):
    log = spark.read.parquet(table_dir("odd") + "/topic_log.parquet")
    texts = log.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("t")).distinct()
    known = decode_text(texts, "t", ["topic", "partition", "offset"])
    found = C.decode(texts, "t", C.RECORD).select(*known.columns[:3], *[F.col("record")[f.name].alias(f.name) for f in C.RECORD], "reason")
    assert known.exceptAll(found).isEmpty() and found.exceptAll(known).isEmpty()


def test_typed_table_and_quarantine(spark, scratch_dir):
    messages = spark.createDataFrame([(i, c[0].encode(), "x") for i, c in enumerate(CASES)], "reason int, value binary, record string")
    messages = messages.withColumnRenamed("reason", "n")
    table = ingest_messages(messages, PARCEL, scratch_dir, rows_of="stops")
    assert table.columns == ["code", "weight", "at", "fees"] and table.count() == 2
    rejected = spark.read.parquet(scratch_dir + "/quarantine")
    assert {(r.n, bytes(r.value).decode(), r.reason) for r in rejected.collect()} == {(i, t, r) for i, (t, r, _) in enumerate(CASES) if r}
    assert ingest_messages(messages.filter("false"), PARCEL, scratch_dir).count() == 0


@pytest.mark.parametrize("decimals", [0, 2])
def test_numbers_are_cut_not_rounded(spark, decimals):
    texts = ["1.99999999999999999999e0", "2147483647.9999999999e0", "12." + "9" * 45, "-0.5", "1e-400", "0e999999999999", "-12.3456e2",
             "0.00123e3", "7", "100", "1E+2", "0.05", "0.0009e2", "1e400", "9" * 40]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", cut_number(F.col("t"), decimals).alias("n"))
    for row in rows.collect():
        sign, digits, power = Decimal(texts[row.i]).as_tuple()
        digits, shift = int("".join(map(str, digits))), power + decimals
        cut = 0 if not digits or shift < -500 else digits * 10**shift if shift >= 0 else digits // 10**-shift
        expected = None if len(str(cut)) > 38 else Decimal(-cut if sign else cut).scaleb(-decimals)
        assert (None if row.n is None else Decimal(row.n)) == expected, texts[row.i]


def test_items_of_a_list_are_read_like_fields(spark):
    kinds = ("int", "bigint", "decimal(12,2)", "string", "date", "timestamp_ntz")
    values = ["7", "-0.999", "1.25e2", "2147483648", '"12.345"', '"007"', '"1e-400"', "99999999999.99", "null", "true", "[]", "{}", "[2026,3,2]", "[2026,3,2,10,5]",
              '"2026-03-02"', '"2026-03-02T10:05Z"', '"2026-03-02T10:05:59.1234567"', '"2026-03-02T10:05:60"', '"2026-02-30T10:05"', '"0000-01-01T00:00"', '""']
    known = {
        "int": [7, 0, 125, None, 12] + [None, 0] + [None] * 14,
        "timestamp_ntz": [None] * 13 + [dt.datetime(2026, 3, 2, 10, 5), None, dt.datetime(2026, 3, 2, 10, 5), dt.datetime(2026, 3, 2, 10, 5, 59, 123456)] + [None] * 4,
    }
    texts = [(i, k, v) for i, v in enumerate(values) for k in kinds]
    rows = spark.createDataFrame(texts, "i int, kind string, v string").repartition(1).cache()
    for kind in kinds:
        own = rows.where(F.col("kind") == kind)
        one = C.decode(own.select("i", F.format_string('{"x":%s}', "v").alias("t")), "t", (C.Field("x", kind),))
        item = C.decode(own.select("i", F.format_string('{"l":[{"x":%s}]}', "v").alias("t")), "t", (C.Field("l", (C.Field("x", kind),)),))
        plainly = [(r.reason, r.record and r.record.x) for r in one.orderBy("i").collect()]
        assert plainly == [(r.reason, r.record and r.record.l[0].x) for r in item.orderBy("i").collect()], kind
        assert [x for _, x in plainly] == known.get(kind, [x for _, x in plainly])
