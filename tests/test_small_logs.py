"""Log profiles on small logs whose results are worked out by hand."""

from logtide.operators import log_health, windows

LOG = "topic string, partition int, offset long, key string, value string, timestamp string"


def log(spark, *rows):
    """Rows of topic t: partition, offset, key, value and second."""
    made = [("t", p, o, k, v, f"2026-01-01 00:00:{s:02}") for p, o, k, v, s in rows]
    return spark.createDataFrame(made, LOG).selectExpr(
        "topic", "partition", "offset", "cast(key as binary) key", "cast(value as binary) value", "timestamp(timestamp) timestamp"
    )


def found(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()))


def test_key_in_two_partitions(spark):
    rows = [(0, 1, "a", "x", 0), (0, 1, "a", "x", 0), (1, 1, "a", "y", 0), (1, 2, "a", "z", 0), (0, 2, "b", "x", 0), (0, 3, None, "x", 0), (1, 3, None, "x", 0)]
    assert found(log_health.key_partition_spread(log(spark, *rows)), "key", "partitions", "messages") == [("a", 2, 3)]


def test_sent_again(spark):
    rows = [(0, 1, "a", "x", 5), (0, 1, "a", "x", 5), (0, 4, "a", "x", 5), (0, 9, "a", "x", 5), (0, 10, "a", "x", 6),
            (1, 1, "a", "x", 5), (1, 2, None, None, 5), (1, 3, None, None, 5), (1, 4, None, "", 5), (1, 5, "", None, 5)]
    got = found(log_health.redelivered_messages(log(spark, *rows)), "partition", "first_offset", "last_offset", "copies")
    assert got == [(0, 1, 9, 3), (1, 2, 3, 2)]


def test_partition_figures(spark):
    rows = [(0, 3, "a", "x", 5), (0, 3, "a", "x", 5), (0, 7, "b", "x", 2), (0, 8, "b", "x", 9), (1, 0, None, "x", 1)]
    stats = log_health.partition_stats(log(spark, *rows)).selectExpr("*", "second(min_ts) low", "second(max_ts) high")
    columns = ["partition", "log_rows", "messages", "first_offset", "end_offset", "low", "high", "distinct_keys"]
    assert found(stats, *columns) == [(0, 4, 3, 3, 9, 2, 9, 2), (1, 1, 1, 0, 1, 1, 1, 0)]


def test_batch_written_twice(spark):
    rows = [("r", 0, "10:00"), ("r", 0, "10:00"), ("r", 1, "10:01"), ("r", 1, "10:05"), ("s", 1, "10:01")]
    partials = spark.createDataFrame(rows, "run_id string, batch_id long, written_at string")
    assert found(windows.replayed_batches(partials), "run_id", "batch_id", "attempts", "first_written_at", "last_written_at") == [
        ("r", 1, 2, "10:01", "10:05")
    ]
