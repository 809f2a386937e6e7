"""Moving a log to a topic with another number of partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.log_health import OFFSET_BUCKET

# Seed and multiplier of the 32-bit MurmurHash2 by which standard producers place keys.
MURMUR2_SEED, MURMUR2_FACTOR = 0x9747B28C, 0x5BD1E995
_LOW_32 = 0xFFFFFFFF


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def murmur2(key: Column) -> Column:
    """32-bit MurmurHash2 of a binary column, as an unsigned number in a long."""

    def times(x: Column) -> Column:  # the product of 32 and 31 bits fits a long
        return (x * F.lit(MURMUR2_FACTOR).cast("bigint")).bitwiseAND(F.lit(_LOW_32))

    def fold(x: Column, bits: int) -> Column:
        return _once(x, lambda v: v.bitwiseXOR(F.shiftright(v, bits)))

    def word(digits: Column) -> Column:
        """Up to four bytes, the last one lowest."""
        return F.conv(digits, 16, 10).cast("bigint")

    # Words are little-endian: in the reversed key, every four bytes from the end on are one.
    size = F.length(key)
    words = F.floor(size / 4).cast("int")
    places = F.when(words > 0, F.sequence(F.lit(1), words)).otherwise(F.array().cast("array<int>"))
    start = size.cast("bigint").bitwiseXOR(F.lit(MURMUR2_SEED))

    def mixed(digits: Column) -> Column:
        def mix(h: Column, i: Column) -> Column:
            return times(h).bitwiseXOR(times(fold(times(word(F.substring(digits, size * 2 - i * 8 + 1, F.lit(8)))), 24)))

        h = F.aggregate(places, start, mix)
        return F.when(size % 4 > 0, times(h.bitwiseXOR(word(F.substring(digits, F.lit(1), size % 4 * 2))))).otherwise(h)

    # Swapping the digits of each byte before and after the reversal keeps the bytes whole.
    swapped = F.regexp_replace(F.hex(key), "(.)(.)", "$2$1")
    return fold(times(fold(_once(F.reverse(swapped), mixed), 13)), 15)


def producer_partition(key: Column, partitions: int) -> Column:
    """Partition in which standard producers put a key; null for a null key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")


def new_partition(partitions: int) -> Column:
    """Partition of a log's message in a topic of another size: where standard producers put its
    key or, without a key, its old partition modulo the new number."""
    return F.coalesce(producer_partition(F.col("key"), partitions), F.col("partition") % partitions)


def number_in_order(messages: DataFrame, target: list[str], source: list[str], bucket: int = OFFSET_BUCKET) -> DataFrame:
    """``messages`` with a gapless ``new_offset`` from 0 within each value of the ``target`` columns.

    Values of the ``source`` columns follow each other, each in order of ``offset``.  Messages are
    numbered inside buckets of old offsets, and a summary with one row per bucket says where each
    bucket starts, so a hot key's partition is spread over many tasks.
    """
    placed = messages.withColumn("_bucket", F.floor(F.col("offset") / bucket))
    part = [*target, *source, "_bucket"]
    before = Window.partitionBy(*target).orderBy(*source, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*part).agg(F.count("*").alias("_n")).select(
        *part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    numbered = placed.withColumn("_at", F.row_number().over(Window.partitionBy(*part).orderBy("offset")) - 1)
    return numbered.join(starts, part).select(*messages.columns, (F.col("_start") + F.col("_at")).alias("new_offset"))


def repartition_topic(log: DataFrame, partitions: int, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Every distinct message with its ``new_partition`` and gapless ``new_offset``.

    Old partitions follow each other within a new one, in offset order.
    """
    messages = log.distinct().withColumn("new_partition", new_partition(partitions))
    return number_in_order(messages, ["topic", "new_partition"], ["partition"], bucket)
