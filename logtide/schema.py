"""Schemas of the message log, the record carried in its values and the keyed table."""

from pyspark.sql import types as T

# Field names of a record, in the order they are written.
RECORD_FIELDS = ("id", "name", "city", "blDate", "validDateTime", "num", "srcSystem")

# The six fields the keyed table stores (srcSystem is not stored).
STORED_FIELDS = ("id", "name", "city", "blDate", "validDateTime", "num")

# Fields a record cannot do without.
REQUIRED_FIELDS = ("id", "num")

# Log position of a message; equal positions are copies of one message.
MESSAGE_KEY = ("topic", "partition", "offset")

# Order in which records of one id replace each other: the greatest wins.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("blDate", T.DateType()),
        T.StructField("validDateTime", T.TimestampNTZType()),
        T.StructField("num", T.IntegerType()),
        T.StructField("srcSystem", T.StringType()),
    ]
)

# A message log as a Kafka reader returns it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

KEYED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("blDate", T.DateType()),
        T.StructField("validDateTime", T.TimestampNTZType()),
        T.StructField("num", T.IntegerType()),
    ]
)

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("size", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Reject reasons, in the order of precedence: the first that applies is reported.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"
REJECT_REASONS = (MALFORMED, UNKNOWN_FIELD, BAD_VALUE, MISSING_REQUIRED)
