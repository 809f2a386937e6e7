"""Producer transactions of a message log: committed reads, lost offsets and repairs.

A transaction covers the offsets from its first to its last message in one partition.
Transactions are laid out by blocks of offsets, one row per block, so finding the one
that covers a message is an equi-join that splits a large partition over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.log_health import offset_gaps
from logtide.operators.offsets import small_side
from logtide.schema import ARRIVAL_ORDER, STORED_FIELDS

_TP = ["topic", "partition"]

# Offsets in a block of the transaction table.
TRANSACTION_BLOCK = 1024


def mark_aborted(messages: DataFrame, transactions: DataFrame, block: int = TRANSACTION_BLOCK) -> DataFrame:
    """Add ``aborted``: whether an aborted transaction covers the message.

    Rows stay as they are, repeats included; repeated transactions change nothing.
    """
    first, last = F.col("first_offset"), F.col("last_offset")
    blocks = (
        transactions.where((F.col("outcome") == "abort") & (first <= last))
        .select(*_TP, first, last, F.explode(F.sequence(F.floor(first / block), F.floor(last / block))).alias("_block"))
        .groupBy(*_TP, "_block")
        .agg(
            F.collect_set(  # clipped to the block, so its size is bounded
                F.struct(
                    F.greatest(first, F.col("_block") * block).alias("first"),
                    F.least(last, (F.col("_block") + 1) * block - 1).alias("last"),
                )
            ).alias("_ranges")
        )
    )
    joined = messages.withColumn("_block", F.floor(F.col("offset") / block)).join(blocks, [*_TP, "_block"], "left")
    covered = F.exists("_ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    return joined.select(*messages.columns, F.coalesce(covered, F.lit(False)).alias("aborted"))


def committed_scan(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """The log as a consumer that waits for commits sees it: without messages of aborted
    transactions, and in each partition only up to its first open transaction."""
    opened = transactions.where(F.col("outcome") == "open").groupBy(*_TP).agg(F.min("first_offset").alias("_stable"))
    stable = log.join(small_side(opened), _TP, "left").where(
        F.col("_stable").isNull() | (F.col("offset") < F.col("_stable"))
    )
    return mark_aborted(stable.select(*log.columns), transactions).where(~F.col("aborted")).drop("aborted")


def lost_offsets(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Runs of offsets missing inside a partition that no end marker of a transaction explains.

    A marker takes an offset like a message does, so the runs are the gaps left when both
    count as present.
    """
    offsets = log.select(*_TP, "offset")
    bounds = offsets.groupBy(*_TP).agg(F.min("offset").alias("_least"), F.max("offset").alias("_greatest"))
    markers = transactions.select(*_TP, F.col("marker_offset").alias("offset")).join(small_side(bounds), _TP)
    inside = markers.where(F.col("offset").between(F.col("_least"), F.col("_greatest"))).select(*_TP, "offset")
    return offset_gaps(offsets.unionByName(inside)).select(
        *_TP, F.col("gap_start").alias("lost_start"), F.col("gap_end").alias("lost_end"), F.col("missing").alias("lost")
    )


def latest_committed(records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per id: ``latest``, its last record, and ``committed``, its last one outside aborted
    transactions (null without one), as structs of the stored fields; and whether the last
    record is ``aborted``.  One aggregation with a partial step finds all three."""
    order, kept = F.struct(*ARRIVAL_ORDER), ~F.col("aborted")
    row = F.struct(*[F.col(f) for f in STORED_FIELDS])
    return mark_aborted(records, transactions).groupBy("id").agg(
        F.max_by(row, order).alias("latest"),
        F.max_by(row, F.when(kept, order)).alias("committed"),
        F.max_by("aborted", order).alias("aborted"),
    )


def aborted_repairs(current: DataFrame, latest: DataFrame) -> DataFrame:
    """What to change in a keyed table into which aborted messages were merged as well.

    ``current`` is the table before that merge and ``latest`` comes from ``latest_committed``.
    ``delete`` marks ids that only aborted messages brought in; ``replace`` carries the values
    an id should have.  Ids whose row is right anyway are left out.
    """
    values = [f for f in STORED_FIELDS if f != "id"]
    before = current.select("id", F.struct(*[F.col(f) for f in STORED_FIELDS]).alias("_before"))
    hit = latest.where("aborted").select(F.col("id").cast("bigint").alias("id"), "latest", "committed")
    joined = hit.join(before, "id", "left")
    in_log, in_table = F.col("committed").isNotNull(), F.col("_before").isNotNull()
    right = {f: F.when(in_log, F.col("committed")[f]).otherwise(F.col("_before")[f]) for f in values}
    same = F.lit(True)
    for f in values:
        same = same & right[f].eqNullSafe(F.col("latest")[f])
    exists = in_log | in_table
    return joined.where(~(exists & same)).select(
        "id", F.when(exists, "replace").otherwise("delete").alias("action"), *[right[f].alias(f) for f in values]
    )
