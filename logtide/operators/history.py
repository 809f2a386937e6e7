"""The keyed table over time, and what a log must keep to rebuild it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timefn import tumbling_end, tumbling_start
from logtide.operators.offsets import latest_commits, small_side
from logtide.schema import ARRIVAL_ORDER, MESSAGE_KEY
from logtide.session import cut_lineage

_TP = ["topic", "partition"]


def city_history(initial: DataFrame, records: DataFrame, seconds: int = 3600) -> DataFrame:
    """Rows and total ``num`` of every city in the keyed table at the end of each period of log time
    that has records: hour_end, city, ids, total_num.

    ``initial`` is the table before the first record.  Only the last record of an id within a
    period shows at its end.  So each id has at most one row per period, which counts for its city
    from then until the id's next row.  These changes are summed up per city, and a city's row
    stands for all periods until the city changes again.
    """
    end = tumbling_end(tumbling_start(F.col("timestamp"), seconds), seconds).alias("hour_end")
    row, order = F.struct("city", "num"), F.struct(*ARRIVAL_ORDER)
    last = cut_lineage(records.groupBy(F.col("id").cast("bigint").alias("id"), end).agg(F.max_by(row, order).alias("row")))
    periods = last.select("hour_end").distinct()
    periods = cut_lineage(periods.withColumn("period", F.row_number().over(Window.orderBy("hour_end"))))  # a row per hour
    count = periods.count()

    rows = last.join(small_side(periods), "hour_end").select("id", "period", "row")
    rows = rows.union(initial.select(F.col("id").cast("bigint"), F.lit(0), row))
    until = F.lead("period").over(Window.partitionBy("id").orderBy("period"))
    begin = F.struct(F.greatest("period", F.lit(1)).alias("period"), F.lit(1).alias("sign"))
    finish = F.struct(F.col("until").alias("period"), F.lit(-1).alias("sign"))
    changes = rows.withColumn("until", until).select("row.*", F.inline(F.array(begin, finish))).where("period is not null")
    sums = {
        "ids": F.sum("sign"),
        "total": F.sum(F.col("sign") * F.col("num").cast("bigint")),
        "filled": F.sum(F.when(F.col("num").isNotNull(), F.col("sign")).otherwise(0)),
    }
    changed = changes.groupBy("city", "period").agg(*[total.alias(name) for name, total in sums.items()])
    by_city = Window.partitionBy("city").orderBy("period")
    standing = changed.select(
        "city", "period", *[F.sum(name).over(by_city).alias(name) for name in sums],
        F.coalesce(F.lead("period").over(by_city), F.lit(count + 1)).alias("until"),
    )
    each = standing.where((F.col("ids") > 0) & (F.col("until") > F.col("period"))).withColumn(
        "period", F.explode(F.sequence("period", F.col("until") - 1))
    )
    total = F.when(F.col("filled") > 0, F.col("total")).alias("total_num")
    return each.join(small_side(periods), "period").select("hour_end", "city", "ids", total)


def racing_updates(records: DataFrame) -> DataFrame:
    """Ids whose stored row depends on which partition is read last, if the last record read wins.

    Any partition's last record of an id may come last: ``candidates``.  ``outcomes`` are the
    different rows among them, and ``margin_us`` is the time by which the newest candidate is newer
    than any that differs from it.
    """
    row = F.struct("name", "city", "blDate", "validDateTime", "num").alias("row")
    last = records.groupBy("id", *_TP).agg(F.max_by(F.struct("timestamp", row), "offset").alias("last"))
    outcomes = last.groupBy("id", F.col("last.row").alias("row")).agg(F.count("*").alias("n"), F.max("last.timestamp").alias("newest"))
    # An id has at most one outcome for each partition of the log.
    found = outcomes.groupBy("id").agg(
        F.sum("n").alias("candidates"), F.count("*").alias("outcomes"), F.sort_array(F.collect_list(F.unix_micros("newest")), False).alias("newest")
    )
    return found.where("outcomes > 1").select("id", "candidates", "outcomes", (F.col("newest")[0] - F.col("newest")[1]).alias("margin_us"))


def compacted_log(log: DataFrame, records: DataFrame, commits: DataFrame) -> DataFrame:
    """The distinct messages that are still needed, unchanged.

    These are the latest valid record of each id (from ``records``, the log's valid ones), all
    that some consumer group with a commit on the partition has yet to read, whole partitions
    without any commit, and the last message of each partition, which keeps its end offset.
    """
    least = latest_commits(commits).groupBy(*_TP).agg(F.min("committed_offset").alias("_least"))
    bounds = log.groupBy(*_TP).agg(F.max("offset").alias("_last")).join(least, _TP, "left")
    placed = log.join(small_side(bounds), _TP)
    needed = (F.col("offset") >= F.coalesce("_least", F.lit(0))) | (F.col("offset") == F.col("_last"))
    winners = records.groupBy("id").agg(F.max_by(F.struct(*MESSAGE_KEY), F.struct(*ARRIVAL_ORDER)).alias("at")).select("at.*")
    older = placed.where(~needed).join(winners, list(MESSAGE_KEY), "left_semi").select(*log.columns)
    return placed.where(needed).select(*log.columns).union(older).distinct()
