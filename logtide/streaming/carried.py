"""Small tables that a streaming job hands from one micro-batch to the next.

A batch starts from what the batch before it left and writes its own folder.  A replayed batch
therefore starts from the same state again and replaces what its first attempt wrote, so nothing
counts twice.  One path belongs to one streaming checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def left_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left; nothing for the first one."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id - 1}")


def leave(state: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write what ``batch_id`` leaves, in subfolders for each value of the columns ``by``."""
    state.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/batch_id={batch_id}")
