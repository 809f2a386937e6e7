"""Record contracts given by the caller, compiled to column expressions.

A contract lists the fields of a JSON message with their types; a field can be a list of records
with a contract of its own.  Numbers are cut off, never rounded; dates may be written in array or ISO
style.  A message that breaks the contract anywhere is rejected whole, with the first that applies
of the reasons in ``logtide.schema.REJECT_REASONS``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import codec
from logtide.schema import BAD_VALUE, MALFORMED, MISSING_REQUIRED, REJECT_REASONS, UNKNOWN_FIELD


@dataclass(frozen=True)
class Field:
    """A field of a record.

    ``kind`` is ``int``, ``bigint``, ``decimal(p,s)``, ``string``, ``date``, ``timestamp_ntz`` or, for
    a list of records, a tuple of fields.
    """

    name: str
    kind: str | tuple[Field, ...]
    required: bool = False

    @property
    def sql_type(self) -> str:
        return self.kind if isinstance(self.kind, str) else f"array<{record_type(self.kind)}>"


Contract = tuple[Field, ...]

#: The contract of the record type that ``logtide.operators.records`` decodes.
RECORD = (
    Field("id", "int", required=True), Field("name", "string"), Field("city", "string"), Field("blDate", "date"),
    Field("validDateTime", "timestamp_ntz"), Field("num", "int", required=True), Field("srcSystem", "string"),
)


def record_type(contract: Contract) -> str:
    return "struct<" + ",".join(f"`{f.name}`:{f.sql_type}" for f in contract) + ">"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _reason(name: str) -> Column:
    return F.lit(REJECT_REASONS.index(name))


def _plain_number(places: int) -> str:
    """Pattern of a JSON number without exponent; group 1 leaves out what follows ``places`` decimals."""
    whole = r"-?(?:0|[1-9][0-9]*+)"
    return rf"^({whole}(?:\.[0-9]{{1,{places}}}(?=[0-9]*\z)|\z))" if places else rf"^({whole})(?:\.[0-9]+)?\z"


def _number(value: Column, kind: str) -> Column:
    """A number, or a text that holds one, without the digits that ``kind`` has no room for."""
    decimals = re.fullmatch(r"decimal\(\d+, ?(\d+)\)", kind)
    places = int(decimals[1]) if decimals else 0
    written = bound(F.to_json(value), lambda j: F.when(j.startswith('"'), F.try_variant_get(value, "$", "string")).otherwise(j))

    def cut(t: Column) -> Column:
        # Only an exponent needs its digits moved, which takes far longer.
        moved = F.when(t.rlike(codec.JSON_NUMBER), codec.cut_number(t, places))
        return bound(F.regexp_extract(t, _plain_number(places), 1), lambda p: F.when(p != "", p).otherwise(moved).try_cast(kind))

    return bound(written, cut)


def _integers(value: Column) -> Column:
    """The items of a list of integers."""
    return F.when(F.schema_of_variant(value) == "ARRAY<BIGINT>", F.try_variant_get(value, "$", "array<bigint>"))


def _parts(items: Column) -> list[Column]:
    """Year, month, day and, where given, hour, minute, second and nanoseconds."""
    return [F.coalesce(F.get(items, i), F.lit(0).cast("bigint")) for i in range(7)]


def _moment(value: Column, date_only: bool) -> Column:
    """A local date-time in either style, or with ``date_only`` also a mere date."""
    written = F.try_variant_get(value, "$", "string")
    iso = bound(
        F.when(date_only & written.rlike(codec.ISO_DATE), F.concat(written, F.lit("T00:00"))).otherwise(written),
        codec.iso_timestamp,
    )
    sizes = (3, 3) if date_only else (5, 7)
    array = bound(_integers(value), lambda a: F.when(F.size(a).between(*sizes), codec.timestamp_from_parts(*_parts(a))))
    return F.when(F.schema_of_variant(value) == "STRING", iso).otherwise(array)


def _date(value: Column) -> Column:
    """A date in either style, the date of a date-time, or a number of days since 1970."""
    days = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    counted = F.when(days.between(codec.MIN_EPOCH_DAY, codec.MAX_EPOCH_DAY), F.date_from_unix_date(days.try_cast("int")))
    return F.coalesce(counted, _moment(value, date_only=True).cast("date"))


def _field(value: Column, field: Field) -> Column:
    """``value`` of the field's type and ``broken``: the place of the reject reason, or null."""
    return bound(value, lambda v: _read_field(v, field))


def _read_field(value: Column, field: Field) -> Column:
    absent = value.isNull() | F.is_variant_null(value)
    missing = _reason(MISSING_REQUIRED) if field.required else F.lit(None).cast("int")

    def result(decoded: Column, broken: Column) -> Column:
        return F.struct(decoded.cast(field.sql_type).alias("value"), F.when(absent, missing).otherwise(broken).alias("broken"))

    if not isinstance(field.kind, str):
        records = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda item: _record(item, field.kind))
        return bound(
            records,
            lambda r: result(
                F.transform(r, lambda x: x["row"]), F.when(r.isNull(), _reason(BAD_VALUE)).otherwise(F.array_min(F.transform(r, lambda x: x["broken"])))
            ),
        )
    readers = {
        "string": lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")),
        "date": _date,
        "timestamp_ntz": lambda v: _moment(v, date_only=False),
    }
    reader = readers.get(field.kind, lambda v: _number(v, field.kind))
    # An empty text stands for no date.
    empty = F.coalesce(F.to_json(value) == '""', F.lit(False)) if field.kind == "date" else F.lit(False)
    return bound(reader(value), lambda d: result(d, F.when(d.isNull() & ~empty, _reason(BAD_VALUE))))


def _checked(values: dict[str, Column], keys: Column, contract: Contract, ignore_unknown: bool = False) -> Column:
    """``row`` and ``broken`` of a record with the given names and field values."""
    fields = F.struct(*[_field(values[f.name], f).alias(f.name) for f in contract])
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(f.name) for f in contract]))) > 0
    strange = F.when(unknown & F.lit(not ignore_unknown), _reason(UNKNOWN_FIELD))
    return bound(
        fields,
        lambda r: F.struct(
            F.struct(*[r[f.name]["value"].alias(f.name) for f in contract]).alias("row"),
            F.array_min(F.array(strange, *[r[f.name]["broken"] for f in contract])).alias("broken"),
        ),
    )


def _record(item: Column, contract: Contract) -> Column:
    """A record inside a list."""
    other = F.struct(F.lit(None).cast(record_type(contract)).alias("row"), _reason(BAD_VALUE).alias("broken"))
    return bound(
        F.try_variant_get(item, "$", "map<string, variant>"),
        lambda m: F.when(m.isNull(), other).otherwise(_checked({f.name: m[f.name] for f in contract}, F.map_keys(m), contract)),
    )


def decode(df: DataFrame, text: str, contract: Contract, ignore_unknown: bool = False) -> DataFrame:
    """Add ``reason`` and ``record`` to ``df``, whose column ``text`` holds one JSON object each.

    ``record`` has the fields of ``contract`` and is null where ``reason`` rejects the message.  In
    nested records a repeated field makes the message malformed; at the top the last one counts.
    """
    schema = ", ".join(f"`{f.name}` variant" for f in contract)
    parsed = codec.with_parsed(df, text, schema)
    malformed = codec.is_malformed(text)
    values = {f.name: F.col(codec.PARSED)[f.name] for f in contract}
    found = parsed.select(
        *df.columns, F.when(~malformed, _checked(values, F.col(codec.KEYS), contract, ignore_unknown)).alias("_found"), malformed.alias("_malformed")
    )
    reasons = F.array(*map(F.lit, REJECT_REASONS))
    reason = F.when(F.col("_malformed"), F.lit(MALFORMED)).otherwise(F.get(reasons, F.col("_found.broken")))
    named = codec.fence(found.select(*df.columns, reason.alias("reason"), F.col("_found.row").alias("record")))
    return named.withColumn("record", F.when(F.col("reason").isNull(), F.col("record")))
