"""Physical plans: what the jobs ask Spark to do, checked without running them."""

import pytest

from logtide.plans import jobs
from tests.conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
DATA_JOBS = [
    "decode_records",
    "enforce_contract",
    "latest_by_key",
    "upsert_merge",
    "window_counts",
    "key_window_counts",
    "consumer_progress",
    "offset_report",
    "late_messages",
    "offset_gaps",
    "dedupe_messages",
    "redelivered_messages",
    "changed_rows",
    "normalize_topic",
    "record_versions",
    "stale_overwrites",
    "lag_history",
    "record_changes",
    "commit_regressions",
    "dedupe_messages",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return table_dir("sf0.001")


@pytest.mark.parametrize("name", DATA_JOBS)
def test_no_python_and_no_single_partition(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_counts_aggregate_before_the_shuffle(spark, folder):
    plan = plan_text(jobs.window_counts(spark, folder))
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    df = jobs.window_counts(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read
    assert all("timestampType" not in line and "key:" not in line for line in read), read


def test_decoder_is_not_pushed_into_filters(spark, folder):
    plan = jobs.decode_records(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    below_generate = plan.split("Generate", 1)[1]
    assert "Filter" not in below_generate.split("Project", 1)[0]


def test_latest_collapses_rows_before_the_shuffle(spark, folder):
    plan = plan_text(jobs.latest_by_key(spark, folder))
    assert "partial_max_by" in plan


def test_spread_leaves_many_splits_alone(spark):
    from logtide.sources.log import spread

    many = spark.range(0, 1000, numPartitions=64)
    assert spread(many) is many


def test_spread_fans_out_few_splits(spark):
    from logtide.sources.log import spread

    few = spark.range(0, 1000, numPartitions=1)
    assert spread(few).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_small_side_broadcasts_only_under_its_bound(spark):
    from logtide.operators.offsets import small_side

    table = spark.range(0, 10)
    hinted = small_side(table, limit=10)._jdf.queryExecution().analyzed().toString()
    plain = small_side(table, limit=9)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in plain.lower()


def test_counts_shuffle_no_record_fields(spark, folder):
    plan = plan_text(jobs.window_counts(spark, folder))
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "offset#" in line]
    assert keys and all("srcSystem" not in line and "name#" not in line for line in keys), plan


def test_field_profile_decodes_no_typed_fields(spark):
    from logtide.operators.records import field_profile

    log = spark.read.parquet(table_dir("sf0.001") + "/topic_log.parquet")
    assert "make_timestamp" not in field_profile(log)._jdf.queryExecution().optimizedPlan().toString()


def test_segments_are_small_enough_to_decode_in_parallel(spark, scratch_dir):
    from logtide.sinks.files import write_log_segments

    log = spark.range(450_000).selectExpr(
        "cast(null as binary) key", "cast(null as binary) value", "'t' topic", "0 partition", "id offset", "timestamp_micros(id) timestamp", "0 timestampType"
    )
    assert write_log_segments(log, f"{scratch_dir}/log", 1) == 5
    assert spark.read.parquet(f"{scratch_dir}/log").count() == 450_000


def test_archive_tasks_grow_in_number_with_the_log(spark, scratch_dir, monkeypatch):
    from logtide.sinks import files

    monkeypatch.setattr(files, "SEGMENT_ROWS", 50)
    time = "timestamp '2024-03-01 12:00:00'"
    log = spark.range(500).selectExpr(
        "cast(null as binary) key", "cast(id as string) value", "'t' topic", "0 partition", "id offset", f"{time} timestamp", "0 timestampType"
    )
    files.archive_messages(log.union(log), f"{scratch_dir}/archive")
    archived = spark.read.parquet(f"{scratch_dir}/archive")
    assert archived.count() == archived.select("offset").distinct().count() == 500
    assert len(archived.inputFiles()) > 10


def test_segments_need_one_exchange(spark, folder):
    from logtide.sinks.files import distinct_messages

    log = spark.read.parquet(f"{folder}/topic_log.parquet")
    assert plan_text(distinct_messages(log.union(log), 3)).count("Exchange ") == 1


def test_record_changes_decode_the_log_once(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.record_changes(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1


def test_plain_messages_are_read_by_group_numbers():
    from logtide.functions import codec

    assert "${" not in codec._PLAIN_PARTS
