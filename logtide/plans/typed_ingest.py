"""Ingesting messages of any record type under a contract that the caller gives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.codec import utf8_text
from logtide.functions.contract import Contract, decode


def flattened(records: DataFrame, contract: Contract, rows_of: str | None) -> DataFrame:
    """The fields of column ``record`` as columns.

    With ``rows_of``, a list of records among them, one row per item: its fields stand in the list's
    place, the others repeat, and a record without items gives no row.
    """
    plain = [F.col("record")[f.name].alias(f.name) for f in contract if f.name != rows_of]
    if rows_of is None:
        return records.select(*plain)
    nested = next(f.kind for f in contract if f.name == rows_of)
    items = records.select("record", F.explode(F.col("record")[rows_of]).alias("item"))
    columns = []
    for f in contract:
        columns += [F.col("item")[g.name].alias(g.name) for g in nested] if f.name == rows_of else [F.col("record")[f.name].alias(f.name)]
    return items.select(*columns)


def ingest_messages(
    messages: DataFrame, contract: Contract, path: str, rows_of: str | None = None, value: str = "value"
) -> DataFrame:
    """Decode ``messages`` into a typed table and return it; rejected ones are quarantined.

    ``value`` is the column with the JSON text or its bytes.  Messages are decoded once, into
    ``<path>/checked``; from there the valid ones go to ``<path>/table`` (see ``flattened``) and the
    rest, as received and with its ``reason``, to ``<path>/quarantine``.  Earlier output is replaced.
    """
    spark, received = messages.sparkSession, F.struct(*[messages[c] for c in messages.columns]).alias("received")
    checked = decode(messages.select(received, utf8_text(messages[value]).alias("text")), "text", contract)
    checked.drop("text").write.mode("overwrite").parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    flattened(checked.where("reason is null"), contract, rows_of).write.mode("overwrite").parquet(f"{path}/table")
    checked.where("reason is not null").select("received.*", "reason").write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/table")
