"""Column expressions that decode and encode the JSON records of a message log.

Decoding follows a strict record contract and stays inside the JVM: the payload is
parsed once by ``from_json`` into a struct of ``variant`` fields, which keeps the JSON
type of every value (a number stays a number, ``"12"`` stays a string) and lets a
repeated field keep its last value.  ``json_object_keys`` lists the names actually
present, so unknown names are caught even though the struct schema is fixed.

Each message gets a reject ``reason``: the first applying of

* ``malformed``        -- null, empty, not one JSON object;
* ``unknown_field``    -- a name besides the seven record fields (case matters);
* ``bad_value``        -- a value of the wrong type or shape, or out of range;
* ``missing_required`` -- ``id`` or ``num`` missing or null.

Two wire styles exist for the temporal fields and both decode to the same values:
array style (``[2020,8,13]``, ``[2020,8,13,10,15,30,120000000]`` with zero nanoseconds
and then zero seconds left out) and ISO style (``"2020-08-13"``,
``"2020-08-13T10:15:30.12"``).
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.schema import (
    BAD_VALUE,
    MALFORMED,
    MISSING_REQUIRED,
    RECORD_FIELDS,
    UNKNOWN_FIELD,
)

# A JSON number written inside a string, e.g. "12" or "-3.5e2".
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An ISO date, "yyyy-mm-dd".
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An ISO local date-time: "yyyy-mm-ddThh:mm", optional ":ss" and fraction, optional Z.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?Z?\z"

# Epoch days of 0001-01-01 and 9999-12-31, the range of dates a record may carry.
MIN_EPOCH_DAY = -719162
MAX_EPOCH_DAY = 2932896

PARSED = "_parsed"
KEYS = "_keys"
_TEXT = "_text"
_CORRUPT = "_corrupt_payload"

_VARIANT_SCHEMA = ", ".join(f"`{f}` variant" for f in RECORD_FIELDS)

# Strict JSON: no single quotes, no NaN or Infinity.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}


def utf8_text(col: Column) -> Column:
    """Bytes read as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def timestamp_from_parts(y, mo, d, h, mi, s, nanos) -> Column:
    """A TIMESTAMP_NTZ from integer parts, null if any part is out of range or the
    date does not exist.  Nanoseconds are truncated to microseconds; second 60 is
    rejected rather than rolled into the next minute."""
    ok = _ok(
        y.between(1, 9999)
        & mo.between(1, 12)
        & d.between(1, 31)
        & h.between(0, 23)
        & mi.between(0, 59)
        & s.between(0, 59)
        & nanos.between(0, 999_999_999)
    )
    # At most 59,999,999 microseconds: eight digits keep the decimal arithmetic in
    # its compact (long-backed) form.
    micros = s * 1_000_000 + F.floor(nanos / 1000)
    secs = (micros.cast("decimal(8,0)") / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
            h.try_cast("int"), mi.try_cast("int"), secs,
        ),
    )


def iso_timestamp(text: Column) -> Column:
    """The TIMESTAMP_NTZ that an ISO local date-time names, cut off to microseconds; null for
    other texts, dates that do not exist and years before 1."""
    local = text.rlike(ISO_DATETIME) & ~text.startswith("0000")
    return F.when(local, F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"))


_PART_NAMES = ("y", "mo", "d", "h", "mi", "s", "ns")
_NUMERIC_FIELDS = ("id", "num")
_TEMPORAL_FIELDS = ("blDate", "validDateTime")
_STRING_FIELDS = ("name", "city", "srcSystem")
# Fields read from the canonical JSON text of their value: plain integers and
# integer arrays become longs through string casts, which avoids building a cast
# for every value read out of a variant.
_TEXT_FIELDS = _NUMERIC_FIELDS + _TEMPORAL_FIELDS

# An integer that surely fits a long, as JSON text.
INTEGER_TEXT = r"^-?[0-9]{1,18}\z"
# A JSON array of such integers, as written canonically (no white space).
INT_ARRAY_TEXT = r"^\[-?[0-9]{1,18}(,-?[0-9]{1,18})*\]\z"


def is_malformed(text: str, row: Column | None = None) -> Column:
    """Whether a text with its parsed payload (``with_parsed``) is anything but one JSON object.

    The columns are those of the frame or, if given, the fields of ``row``.
    """
    read = F.col if row is None else row.__getitem__
    written, keys, p = read(text), read(KEYS), read(PARSED)
    # The parser stops at the object's end.  Text after it shows once the message stands inside
    # an array, or, if it closes that array itself, inside an object.
    alone = _ok(F.json_array_length(F.concat(F.lit("["), written, F.lit("]"))) == 1)
    closes = written.rlike(r"\}\s*\]")
    inner = F.json_object_keys(F.concat(F.lit('{"r":'), written, F.lit("}")))
    alone &= ~closes | _ok(inner == F.array(F.lit("r")))
    # Mostly the first closing brace is the last character, which needs no further parsing.
    alone = _ok(F.instr(written, "}") == F.length(written)) | alone
    return written.isNull() | keys.isNull() | p.isNull() | p[_CORRUPT].isNotNull() | ~alone


def cut_number(number: Column, decimals: int) -> Column:
    """A JSON number without the digits after its first ``decimals`` decimals, as decimal text.

    The digits are moved as text, so none are rounded; null beyond 38 digits.
    """
    whole = F.regexp_extract(number, r"^-?([0-9]+)", 1)
    exponent = F.regexp_extract(number, r"[eE][+]?(-?[0-9]+)", 1)
    power = F.when(exponent == "", F.lit(0)).otherwise(
        # An exponent of ten digits or more moves any digits out of sight.
        F.coalesce(F.when(F.length(exponent) < 10, exponent.try_cast("int")), F.when(exponent.startswith("-"), -1_000_000_000).otherwise(1_000_000_000))
    )
    every = F.concat(whole, F.regexp_extract(number, r"\.([0-9]+)", 1))
    digits = F.ltrim(every, F.lit("0"))
    kept = F.length(whole) + power - (F.length(every) - F.length(digits)) + decimals
    shown = F.when((digits == "") | (kept <= 0), F.lit("0")).when(kept <= 38, F.rpad(F.substring(digits, F.lit(1), kept), kept, F.lit("0")))
    shown = F.lpad(shown, F.greatest(F.length(shown), F.lit(decimals + 1)), F.lit("0"))
    size = F.length(shown) - decimals
    text = F.concat(F.substring(shown, F.lit(1), size), F.lit("."), F.substring(shown, size + 1, F.lit(decimals))) if decimals else shown
    return F.concat(F.when(number.startswith("-"), "-").otherwise(""), text)


def _number_text(row: Column, field: str) -> Column:
    """JSON text of a field's value.  Numbers that the parser could only keep as a double, those
    with an exponent or very many digits, are taken from the message itself."""
    value = row[PARSED][field]
    # A quoted name before a colon is always a name: inside a text its quotes are escaped.
    written = F.regexp_extract(row[_TEXT], rf'(?s).*"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    exact = F.when(F.schema_of_variant(value) == "DOUBLE", F.when(written != "", written))
    return F.coalesce(exact, F.to_json(value))


def _stage_types(row: Column) -> list[Column]:
    """Stage 1: each field's variant value and either its JSON type (string
    fields) or its canonical JSON text (numbers and dates)."""
    p, known = row[PARSED], F.array(*[F.lit(f) for f in RECORD_FIELDS])
    out = [
        is_malformed(_TEXT, row).alias("_malformed"),
        # Most messages carry all fields in their order; only others are searched for more names.
        ((row[KEYS] != known) & (F.size(F.array_except(row[KEYS], known)) > 0)).alias("_unknown"),
    ]
    for f in _STRING_FIELDS:
        out += [p[f].alias(f"_v_{f}"), F.schema_of_variant(p[f]).alias(f"_t_{f}")]
    for f in _TEXT_FIELDS:
        written = _number_text(row, f) if f in _NUMERIC_FIELDS else F.to_json(p[f])
        out += [p[f].alias(f"_v_{f}"), written.alias(f"_j_{f}")]
    return out


def _stage_values(row: Column) -> list[Column]:
    """Stage 2: presence, string contents and integer-array elements."""
    out = []
    for f in _STRING_FIELDS:
        out.append(F.when(row[f"_t_{f}"] == "STRING", F.try_variant_get(row[f"_v_{f}"], "$", "string")).alias(f"_s_{f}"))
        out.append(_ok(row[f"_t_{f}"] != "VOID").alias(f"_p_{f}"))
    for f in _TEXT_FIELDS:
        quoted = row[f"_j_{f}"].startswith('"')
        out.append(F.when(quoted, F.try_variant_get(row[f"_v_{f}"], "$", "string")).alias(f"_s_{f}"))
        out.append(_ok(row[f"_j_{f}"] != "null").alias(f"_p_{f}"))
    # The canonical text writes 13.0 as 13, so integer shapes are confirmed by the
    # value's type, checked only for values whose text already has such a shape.
    for f in _TEMPORAL_FIELDS:
        elements = F.split(F.regexp_replace(row[f"_j_{f}"], r"[\[\]]", ""), ",")
        is_ints = row[f"_j_{f}"].rlike(INT_ARRAY_TEXT) & (F.schema_of_variant(row[f"_v_{f}"]) == "ARRAY<BIGINT>")
        out.append(F.when(is_ints, elements).alias(f"_a_{f}"))
    day = row["_j_blDate"]
    is_day = day.rlike(INTEGER_TEXT) & (F.schema_of_variant(row["_v_blDate"]) == "BIGINT")
    out.append(F.when(is_day, day.try_cast("bigint")).alias("_epoch_day"))
    return out


def _element(a: Column, i: int) -> Column:
    return F.get(a, i).try_cast("bigint")


def _stage_parts(row: Column) -> list[Column]:
    """Stage 3: integer parts of the temporal fields from either wire style, and
    the numeric fields as longs or, for fractions and exponents, decimals."""
    out = []
    # validDateTime: ISO string or an array of 5 to 7 integers.
    a = row["_a_validDateTime"]
    out.append(iso_timestamp(row["_s_validDateTime"]).alias("_iso_validDateTime"))
    for i, name in enumerate(_PART_NAMES):
        part = _element(a, i) if i < 5 else F.when(F.size(a) > i, _element(a, i)).otherwise(F.lit(0))
        out.append(F.when(_ok(F.size(a).between(5, 7)), part).alias(f"_vdt_{name}"))
    # blDate: ISO date, ISO date-time (its date) or an array of 3 integers.
    s, a = row["_s_blDate"], row["_a_blDate"]
    is_date = _ok(s.rlike(ISO_DATE) & ~s.startswith("0000"))
    out.append(F.when(is_date, s.try_cast("date")).otherwise(iso_timestamp(s).cast("date")).alias("_iso_blDate"))
    for i, name in enumerate(_PART_NAMES[:3]):
        out.append(F.when(_ok(F.size(a) == 3), _element(a, i)).alias(f"_bl_{name}"))
    # id, num: a JSON number, or a string holding one.
    for f in _NUMERIC_FIELDS:
        number = F.when(row[f"_j_{f}"].startswith('"'), row[f"_s_{f}"]).otherwise(row[f"_j_{f}"])
        whole = F.when(_ok(number.rlike(INTEGER_TEXT)), number.try_cast("bigint"))
        fraction = F.when(
            ~_ok(number.rlike(INTEGER_TEXT)) & _ok(number.rlike(JSON_NUMBER)), cut_number(number, 0).try_cast("decimal(38,0)")
        )
        out += [whole.alias(f"_i_{f}"), fraction.alias(f"_dec_{f}")]
    return out


def _stage_fields(row: Column) -> list[Column]:
    """Stage 4: typed values of the fields (null when absent or bad)."""
    values = []
    for f in _NUMERIC_FIELDS:
        whole = row[f"_i_{f}"]
        dec = row[f"_dec_{f}"]
        whole_ok = _ok(whole.between(-2147483648, 2147483647))
        dec_ok = _ok((dec > F.lit(-2147483649)) & (dec < F.lit(2147483648)))
        value = F.when(whole_ok, whole.try_cast("int")).when(dec_ok, dec.try_cast("bigint").try_cast("int"))
        values.append(value.alias(f"_f_{f}"))
    for f in _STRING_FIELDS:
        values.append(row[f"_s_{f}"].alias(f"_f_{f}"))
    vdt = timestamp_from_parts(*[row[f"_vdt_{n}"] for n in _PART_NAMES])
    values.append(F.coalesce(row["_iso_validDateTime"], vdt).alias("_f_validDateTime"))
    day = row["_epoch_day"]
    epoch_ok = _ok(day.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY))
    bl = F.when(epoch_ok, F.date_from_unix_date(day.try_cast("int"))).otherwise(
        F.coalesce(row["_iso_blDate"], timestamp_from_parts(*[row[f"_bl_{n}"] for n in _PART_NAMES[:3]], *[F.lit(0)] * 4).cast("date"))
    )
    values.append(bl.alias("_f_blDate"))
    return values


def _bad_value(row: Column) -> Column:
    """Stage 5: true when any present field failed to decode."""
    bad = F.lit(False)
    for f in _NUMERIC_FIELDS + ("validDateTime",):
        bad = bad | (row[f"_p_{f}"] & row[f"_f_{f}"].isNull())
    for f in _STRING_FIELDS:
        bad = bad | (row[f"_p_{f}"] & (row[f"_t_{f}"] != "STRING"))
    empty = _ok(row["_s_blDate"] == "")
    return bad | (row["_p_blDate"] & ~empty & row["_f_blDate"].isNull())


def _next_stage(rows: Column, carry: list[str], stage: Callable[[Column], list[Column]]) -> Column:
    """The columns of ``stage`` for each of ``rows``, next to the fields ``carry``."""
    return F.transform(rows, lambda row: F.struct(*[row[c].alias(c) for c in carry], *stage(row)))


def _parsed_fields(texts: Column) -> Column:
    """Run the parser and decoding stages 1 to 4 on an array of texts and carry what stage 5 needs."""
    s0 = F.transform(texts, lambda text: F.struct(text.alias(_TEXT), *[c.alias(name) for name, c in _parse(text).items()]))
    s1 = _next_stage(s0, [], _stage_types)
    types = ["_malformed", "_unknown"] + [f"_t_{f}" for f in _STRING_FIELDS]
    s2 = _next_stage(s1, types + [f"_j_{f}" for f in _NUMERIC_FIELDS], _stage_values)
    found = types + [f"_p_{f}" for f in RECORD_FIELDS]
    s3 = _next_stage(s2, found + ["_epoch_day"] + [f"_s_{f}" for f in RECORD_FIELDS], _stage_parts)
    return _next_stage(s3, found + ["_s_blDate"], _stage_fields)


def _reason(row: Column, ignore_unknown: bool) -> Column:
    """Reject reason of a parsed message, or null."""
    return (
        F.when(row["_malformed"], F.lit(MALFORMED))
        .when(row["_unknown"] & F.lit(not ignore_unknown), F.lit(UNKNOWN_FIELD))
        .when(_bad_value(row), F.lit(BAD_VALUE))
        .when(~row["_p_id"] | ~row["_p_num"], F.lit(MISSING_REQUIRED))
    )


def _parse(text: Column, schema: str = _VARIANT_SCHEMA) -> dict[str, Column]:
    """The list of field names and the parsed payload of a text."""
    return {KEYS: F.json_object_keys(text), PARSED: F.from_json(text, f"{schema}, `{_CORRUPT}` string", _JSON_OPTIONS)}


def with_parsed(df: DataFrame, text: str, schema: str = _VARIANT_SCHEMA) -> DataFrame:
    """Add the parsed payload and its list of field names for a text column."""
    return df.withColumns(_parse(F.col(text), schema))


# --------------------------------------------------------------------------- plain messages

# What stands between the parts that ``_PLAIN_PARTS`` lists; JSON texts hold it only escaped.
_SEP = "\x01"


def _plain_message() -> str:
    """Pattern of a message that carries each field once, in any order, with values in their usual form.

    ``_PLAIN_PARTS`` names its groups: lower-case ones belong to ISO style, upper-case ones to array style.
    """
    gap = r"[ \t\r\n]*+"
    comma = f"{gap},{gap}"
    whole = r"0|-?[1-9][0-9]{0,8}"
    text = r'null|"[^"\\\x00-\x1f]{0,9999}+"'
    year, part, two = r"[1-9][0-9]{3}", r"0|[1-9][0-9]?", r"[0-9]{2}"

    def date(f: str) -> tuple[str, str]:
        iso = f"(?<{f}y>{year})-(?<{f}m>{two})-(?<{f}d>{two})"
        return iso, f"(?<{f}Y>{year}){comma}(?<{f}M>{part}){comma}(?<{f}D>{part})"

    (bl_iso, bl_array), (vdt_iso, vdt_array) = date("b"), date("v")
    vdt_iso += rf"T(?<h>{two}):(?<i>{two}):(?<s>{two})(?:\.(?<f>[0-9]{{1,9}}))?"
    vdt_array += f"{comma}(?<H>{part}){comma}(?<I>{part}){comma}(?<S>{part})(?:{comma}(?<N>0|[1-9][0-9]{{0,8}}))?"
    fields = [f'{f}"{gap}:{gap}(?<{f}>{whole})' for f in _NUMERIC_FIELDS]
    fields += [f'{f}"{gap}:{gap}(?<{f}>{text})' for f in _STRING_FIELDS]
    fields += [
        rf'(?<b>b)lDate"{gap}:{gap}(?:null|\[{gap}{bl_array}{gap}\]|"{bl_iso}")',
        rf'(?<v>v)alidDateTime"{gap}:{gap}(?:null|\[{gap}{vdt_array}{gap}\]|"{vdt_iso}")',
    ]
    return rf'\A(?:(?:\A\{{|(?!\A),){gap}"(?:{"|".join(fields)}){gap}){{{len(fields)}}}\}}\z'


def _numbered(parts: str) -> str:
    """``parts`` with the number of each group for its name, which would be looked up for every message."""
    names = re.findall(r"\(\?<(\w+)>", PLAIN_MESSAGE)
    return re.sub(r"\$\{(\w+)\}", lambda name: f"${names.index(name[1]) + 1}", parts)


PLAIN_MESSAGE = _plain_message()
_PLAIN_PARTS = _numbered(_SEP.join((
    "", *[f"${{{f}}}" for f in (*_NUMERIC_FIELDS, *_STRING_FIELDS)], "${b}", "${v}",
    "${by}${bY}-${bm}${bM}-${bd}${bD}",
    "${vy}${vY}-${vm}${vM}-${vd}${vD}T${h}${H}:${i}${I}:${s}${S}.${f}", "${N}",
)))


def _plain_fields(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Read plain messages by one pattern, which takes a fraction of the parser's time.

    Adds ``_plain``, the fields as ``_q_<field>`` and ``_rest``, the text of the messages that are
    left to the parser.
    """
    parts = F.split(F.regexp_replace(F.col(text), F.lit(PLAIN_MESSAGE), F.lit(_PLAIN_PARTS)), _SEP)
    split = df.select(*dict.fromkeys((*keep, text)), F.when(F.col(text).startswith("{"), parts).alias("_parts"))
    names = (*_NUMERIC_FIELDS, *_STRING_FIELDS, "b", "v", "blDate", "validDateTime", "nanos")
    part = {name: F.get("_parts", F.lit(i)) for i, name in enumerate(names, 1)}
    nanos = F.when(part["nanos"] != "", F.lpad(part["nanos"], 9, "0")).otherwise("")
    values = [part[f].try_cast("int").alias(f"_q_{f}") for f in _NUMERIC_FIELDS]
    values += [F.when(part[f] != "null", F.trim(part[f], F.lit('"'))).alias(f"_q_{f}") for f in _STRING_FIELDS]
    values += [part["blDate"].try_cast("date").alias("_q_blDate"), F.concat(part["validDateTime"], nanos).try_cast("timestamp_ntz").alias("_q_validDateTime")]
    # Seven fields were found; if none is missing, none is repeated.
    whole = (F.get("_parts", F.lit(0)) == "") & (F.size("_parts") == len(names) + 1)
    for name in names[:7]:
        whole &= part[name] != ""
    read = split.select(
        *dict.fromkeys((*keep, text)), *values, whole.alias("_whole"),
        (part["blDate"] == "--").alias("_no_date"), (part["validDateTime"] == "--T::.").alias("_no_time"),
    )
    plain = _ok(F.col("_whole") & (F.col("_no_date") | F.col("_q_blDate").isNotNull()) & (F.col("_no_time") | F.col("_q_validDateTime").isNotNull()))
    told = read.select("*", plain.alias("_plain"))
    return told.select(*keep, "_plain", *[f"_q_{f}" for f in RECORD_FIELDS], F.when(~F.col("_plain"), F.col(text)).alias("_rest"))


def decode_text(
    df: DataFrame, text: str, keep: list[str] | tuple[str, ...], ignore_unknown: bool = False
) -> DataFrame:
    """Decode the JSON text column ``text`` of ``df``.

    Fields besides the seven of a record reject the message unless ``ignore_unknown``.

    Returns the ``keep`` columns, the seven typed record fields (null when the
    message is rejected) and ``reason``.  Only messages that are not plain go through the
    parser: it runs on an array that is null for all others, so they cost nothing there.
    """
    keep = list(keep)
    clash = set(keep) & {*RECORD_FIELDS, "reason"}
    if clash:
        raise ValueError(f"kept columns {sorted(clash)} would clash with decoded fields")

    def record(row: Column) -> Column:
        return F.struct(*[row[f"_f_{k}"].alias(k) for k in RECORD_FIELDS], _reason(row, ignore_unknown).alias("reason"))

    plain = _plain_fields(df, text, keep)
    rest = F.transform(_parsed_fields(F.when(~F.col("_plain"), F.array("_rest"))), record)
    read = plain.select(*keep, "_plain", *[f"_q_{k}" for k in RECORD_FIELDS], F.get(rest, F.lit(0)).alias("_parsed"))
    parsed = F.col("_parsed")
    values = [
        F.when(F.col("_plain"), F.col(f"_q_{k}")).when(parsed["reason"].isNull(), parsed[k]).alias(k) for k in RECORD_FIELDS
    ]
    return fence(read.select(*keep, *values, parsed["reason"].alias("reason")))


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters from being pushed into ``df``'s projections.

    A filter on a projected column is normally rewritten in terms of the
    projection's inputs and moved below it; for the decoding stages that would
    inline the whole decoder into the filter and evaluate it twice.  Rows leaving a
    generator cannot be filtered below it, so each row passes through a one-element
    ``inline``, which costs one small struct per row.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def decode_temporal(df: DataFrame, text: str, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """blDate and validDateTime of each row whose text is one JSON object, read
    leniently: null where the strict rules would reject the value."""
    keep = list(keep)

    def dates(row: Column) -> Column:
        empty = _ok(row["_s_blDate"] == "")
        return F.struct(
            F.when(~empty, row["_f_blDate"]).alias("blDate"), row["_f_validDateTime"].alias("validDateTime"), row["_malformed"].alias("malformed")
        )

    plain = _plain_fields(df, text, keep)
    rest = F.transform(_parsed_fields(F.when(~F.col("_plain"), F.array("_rest"))), dates)
    read = plain.select(*keep, "_plain", *[f"_q_{k}" for k in _TEMPORAL_FIELDS], F.get(rest, F.lit(0)).alias("_parsed"))
    parsed = F.col("_parsed")
    values = [F.when(F.col("_plain"), F.col(f"_q_{k}")).otherwise(parsed[k]).alias(k) for k in _TEMPORAL_FIELDS]
    malformed = _ok(parsed["malformed"]).alias("_malformed")
    return fence(read.select(*keep, *values, malformed)).where(~F.col("_malformed")).drop("_malformed")


# --------------------------------------------------------------------------- encoding


def _seconds_parts(ts: Column) -> tuple[Column, Column]:
    """Whole seconds and microseconds of a timestamp's second field."""
    sec_dec = F.extract(F.lit("SECOND"), ts)
    micros = (sec_dec * F.lit(1_000_000)).cast("bigint") % F.lit(1_000_000)
    return sec_dec.cast("int"), micros.cast("int")


def array_date(d: Column) -> Column:
    """A date as [year, month, day]."""
    return F.when(d.isNotNull(), F.array(F.year(d), F.month(d), F.dayofmonth(d)))


def array_datetime(ts: Column) -> Column:
    """A local date-time as [y,m,d,h,mi], then seconds if seconds or fraction are not
    zero, then nanoseconds if the fraction is not zero."""
    sec, micros = _seconds_parts(ts)
    n = F.when(micros > 0, 7).when(sec > 0, 6).otherwise(5)
    parts = F.array(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), sec, micros * 1000)
    return F.when(ts.isNotNull(), F.slice(parts, 1, n))


def iso_date(d: Column) -> Column:
    return d.cast("string")


def iso_datetime(ts: Column) -> Column:
    """"yyyy-mm-ddThh:mm:ss", then a dot and the fraction to microseconds, trailing
    zeros removed, if the fraction is not zero."""
    # A local date-time as text does not pass through the session's time zone.
    return F.translate(ts.cast("timestamp_ntz").cast("string"), " ", "T")


def encode_value(
    style: str,
    id: Column,
    name: Column,
    city: Column,
    bl_date: Column,
    valid_date_time: Column,
    num: Column,
    src_system: Column | None = None,
) -> Column:
    """One JSON object per row, fields in record order, nulls written as null.

    ``style`` is ``"array"`` (the encoding of the job's topic) or ``"iso"`` (the
    encoding of the text feed).
    """
    if style == "array":
        bl, vdt = array_date(bl_date), array_datetime(valid_date_time)
    elif style == "iso":
        bl, vdt = iso_date(bl_date), iso_datetime(valid_date_time)
    else:
        raise ValueError(f"unknown style {style!r}; use 'array' or 'iso'")
    src = src_system if src_system is not None else F.lit(None).cast("string")
    record = F.struct(
        id.alias("id"),
        name.alias("name"),
        city.alias("city"),
        bl.alias("blDate"),
        vdt.alias("validDateTime"),
        num.alias("num"),
        src.alias("srcSystem"),
    )
    return lower_hex_escapes(F.to_json(record, {"ignoreNullFields": "false"}))


# Control characters that JSON writes as \u00XX with letters in the hex code.
_HEX_LETTER_CONTROLS = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")


def lower_hex_escapes(json_text: Column) -> Column:
    r"""Write ``\u00XX`` escapes with lower-case hex digits, the common form.

    Only escapes that are not themselves escaped text (an even number of
    backslashes before them) are changed; texts without any such escape are
    returned as they are.
    """
    out = json_text
    for code in _HEX_LETTER_CONTROLS:
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u00" + code, "$1\\\\u00" + code.lower())
    return F.when(json_text.contains("\\u00"), out).otherwise(json_text)
