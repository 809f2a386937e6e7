"""Validating and decoding the JSON records of a message log.

All functions take a log DataFrame (``logtide.schema.LOG_SCHEMA``) and work on
distinct messages: rows equal in (topic, partition, offset) are copies of one
message and count once.  Decoding runs map-side before the de-duplicating shuffle,
so that shuffle carries only the columns a caller keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.codec import decode_temporal, decode_text, fence, is_malformed, utf8_text, with_parsed
from logtide.schema import MESSAGE_KEY, RECORD_FIELDS, STORED_FIELDS

_TEXT = "_text"
_LOG_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


class RecordContractError(ValueError):
    """Raised when a message fails the record contract and rejects are not quarantined."""


def checked_messages(
    log: DataFrame,
    distinct: bool = True,
    carry: tuple[str, ...] = _LOG_COLUMNS,
    fields: tuple[str, ...] = RECORD_FIELDS,
    ignore_unknown: bool = False,
) -> DataFrame:
    """Every message with its reject reason and, when valid, its typed fields.

    Columns: topic, partition and offset, the other log columns named in ``carry``
    (timestamp, key and value bytes by default), the record fields named in ``fields``
    (all by default) and ``reason``.  With ``distinct`` repeated log rows give one row.
    Name only the columns you need: removing copies shuffles all of them.
    ``ignore_unknown`` relaxes the contract: unknown fields no longer reject a message.
    """
    kept = tuple(dict.fromkeys((*MESSAGE_KEY, *carry)))
    staged = log.select(*kept, utf8_text(F.col("value")).alias(_TEXT))
    decoded = decode_text(staged, _TEXT, kept, ignore_unknown).select(*kept, *fields, "reason")
    # Copies of a message are equal rows, so whole-row distinct removes exactly the
    # copies; unlike a key-subset de-duplication it runs as a hash aggregation.
    return decoded.distinct() if distinct else decoded


def enforce_contract(log: DataFrame, on_error: str = "fail") -> DataFrame:
    """Reject reason (or null) for each distinct message: topic, partition, offset, reason.

    By default (``on_error="fail"``) evaluating the result fails at the first rejected
    message, as an ingestion job without a quarantine would.  With
    ``on_error="quarantine"`` every message is returned with its reason, the rejects
    forming the quarantine output.
    """
    checked = checked_messages(log, carry=MESSAGE_KEY, fields=())
    if on_error == "fail":
        return fail_on_reject(checked)
    if on_error != "quarantine":
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    return checked


def fail_on_reject(checked: DataFrame) -> DataFrame:
    """Pass rows through, raising inside the tasks on the first rejected message."""
    message = F.concat(
        F.lit("record contract violated: "),
        F.col("reason"),
        F.lit(" at "),
        F.col("topic"),
        F.lit("/"),
        F.col("partition").cast("string"),
        F.lit("@"),
        F.col("offset").cast("string"),
    )
    return checked.where(
        F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull()
    )


def decode_records(log: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Typed ``fields`` of the valid distinct messages with their log position and time."""
    return (
        checked_messages(log, carry=(*MESSAGE_KEY, "timestamp"), fields=fields)
        .where(F.col("reason").isNull())
        .select("topic", "partition", "offset", "timestamp", *fields)
    )


def valid_records(log: DataFrame) -> DataFrame:
    """Valid records without the de-duplicating shuffle.

    Copies of a message are equal, so operators that pick one row per group by a
    total order (latest record per id) need not remove them first.
    """
    carry = (*MESSAGE_KEY, "timestamp")
    checked = checked_messages(log, distinct=False, carry=carry).where(F.col("reason").isNull())
    return checked.select(*carry, *RECORD_FIELDS)


def rejected_messages(log: DataFrame) -> DataFrame:
    """The quarantine: each distinct rejected message as received, with its reason."""
    return (
        checked_messages(log, fields=())
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "key", "value", "reason")
    )


def normalize_temporal(log: DataFrame) -> DataFrame:
    """blDate and validDateTime of each distinct message that is one JSON object,
    read from either wire style; values the contract would reject give null."""
    staged = log.select(*MESSAGE_KEY, utf8_text(F.col("value")).alias(_TEXT))
    return decode_temporal(staged, _TEXT, keep=MESSAGE_KEY).dropDuplicates(list(MESSAGE_KEY))


def field_profile(log: DataFrame) -> DataFrame:
    """Fields that the log's JSON objects carry, by name and type of value, known or not.

    One row per field and type: messages, first_ts, last_ts.  A field repeated in a message counts
    with its last value; malformed messages are left out.
    """
    texts = with_parsed(log.select(*MESSAGE_KEY, "timestamp", utf8_text(F.col("value")).alias(_TEXT)), _TEXT)
    told = fence(texts.select(*MESSAGE_KEY, "timestamp", _TEXT, is_malformed(_TEXT).alias("_malformed")))
    readable = told.where(~F.col("_malformed"))
    fields = F.map_entries(F.from_json(_TEXT, "map<string, variant>"))
    kind = F.regexp_extract(F.schema_of_variant(F.col("field.value")), "^[A-Z]+", 0)
    named = F.create_map(*map(F.lit, (
        "STRING", "string", "BOOLEAN", "boolean", "VOID", "null", "ARRAY", "array", "OBJECT", "object",
    )))
    each = readable.select(*MESSAGE_KEY, "timestamp", F.posexplode(fields).alias("place", "field")).select(
        *MESSAGE_KEY, "timestamp", "place", F.col("field.key").alias("field"), F.coalesce(named[kind], F.lit("number")).alias("type")
    )
    # One row per message and field: copies of a message and repeats of a field fall together.
    last = each.groupBy(*MESSAGE_KEY, "timestamp", "field").agg(F.max_by("type", "place").alias("type"))
    return last.groupBy("field", "type").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )


def project_stored(records: DataFrame) -> DataFrame:
    """The six stored fields, in order, of decoded records; repeats are kept."""
    return records.select(*STORED_FIELDS)


# The characters a feed line is trimmed of: space, tab, carriage return, line feed.
FEED_TRIM = " \t\r\n"


def decode_feed(feed: DataFrame) -> DataFrame:
    """Decode a text feed of one JSON record per line.

    Lines are trimmed of spaces, tabs, carriage returns and line feeds; lines then
    empty are skipped.  Every remaining line gives a row (repeats kept) with its
    arrival timestamp, the decoded fields and a reject reason.
    """
    trimmed = feed.select(
        "timestamp", F.trim(F.col("value"), F.lit(FEED_TRIM)).alias(_TEXT)
    ).where(F.length(_TEXT) > 0)
    decoded = decode_text(trimmed, _TEXT, keep=("timestamp",))
    return decoded.select("timestamp", *RECORD_FIELDS, "reason")
