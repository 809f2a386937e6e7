"""Laws the jobs promise, checked on generated rows and on the odd tables.

Generated names and cities are made up for the tests; they include quotes,
backslashes, control characters, non-ASCII text and decomposed accents."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtide.functions.codec import decode_text
from logtide.operators import keyed, records, windows
from logtide.plans import jobs
from logtide.sinks.files import encode_rows
from tests import brute_force
from tests.conftest import table_dir

SCHEMA = "row int, id bigint, name string, city string, blDate date, validDateTime timestamp_ntz, num int"
COLS = ["id", "name", "city", "blDate", "validDateTime", "num"]

text = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30),
    st.sampled_from(['"', "\\", "\n\t\r", "\x00\x1f", "A\u0301", "  UPPER  ", "张三"]),
)
row = st.tuples(
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    text,
    text,
    st.one_of(st.none(), st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31))),
    st.one_of(
        st.none(),
        st.datetimes(min_value=dt.datetime(1, 1, 1), max_value=dt.datetime(9999, 12, 31, 23, 59, 59, 999999)),
    ),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
)


@settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_decode_undoes_encode_in_both_styles(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    for style, enc in (("array", brute_force.encode_array), ("iso", brute_force.encode_iso)):
        encoded = df.select("row", encode_rows(df, style).alias("value"))
        got = {r["row"]: r["value"] for r in encoded.collect()}
        back = {r["row"]: r for r in decode_text(encoded, "value", keep=("row",)).collect()}
        for i, r in enumerate(rows):
            assert got[i] == enc(dict(zip(COLS, r)))
            b = back[i]
            assert b["reason"] is None
            assert tuple(b[c] for c in COLS) == r


def test_upsert_is_idempotent(spark):
    folder = table_dir("odd")
    target = spark.read.parquet(f"{folder}/current_rows.parquet")
    changes = keyed.latest_by_key(records.valid_records(spark.read.parquet(f"{folder}/topic_log.parquet")))
    once = keyed.upsert_merge(target, changes)
    twice = keyed.upsert_merge(once, changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_window_sizes_sum_to_decoded_rows(spark):
    folder = table_dir("odd")
    total = jobs.window_counts(spark, folder).agg(F.sum("size")).first()[0]
    assert total == jobs.decode_records(spark, folder).count()


def test_hour_is_the_sum_of_its_minutes(spark):
    folder = table_dir("odd")
    minutes = jobs.window_counts(spark, folder).collect()
    per_hour = Counter()
    for r in minutes:
        per_hour[r["window_start"].replace(minute=0)] += r["size"]
    hours = {r["window_start"]: r["size"] for r in jobs.hourly_counts(spark, folder).collect()}
    assert hours == dict(per_hour)


def test_partial_counts_merge_to_window_counts(spark):
    folder = table_dir("odd")
    log = spark.read.parquet(f"{folder}/topic_log.parquet")
    decoded = records.decode_records(log)
    by_partition = windows.window_counts(decoded, by=("partition",)).select(
        F.lit("r").alias("run_id"), F.col("partition").cast("bigint").alias("batch_id"),
        "window_start", "window_end", "size", F.current_timestamp().alias("written_at"),
    )
    merged = {r["window_start"]: r["size"] for r in windows.merge_counts(by_partition).collect()}
    whole = {r["window_start"]: r["size"] for r in windows.window_counts(decoded).collect()}
    assert merged == whole
