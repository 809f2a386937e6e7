"""Arrow-batched functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text handed to a function at once; a single longer text goes alone.
SLICE_BYTES = 2_000_000

#: Bytes of rows that Spark hands to Python at once, unless the session sets its own bound.
BATCH_BYTES = 8_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def arrow_schema(columns: str) -> pa.Schema:
    """Arrow schema of columns given as a DDL string; for use on the driver."""
    return to_arrow_schema(T.StructType.fromDDL(columns))


def slices(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds a bounded amount of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_pylist()
        start = held = 0
        for i, length in enumerate(lengths):
            if held and held + length > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += length
        if start < len(lengths):
            yield batch.slice(start)


def map_texts(
    df: DataFrame, compute: Callable[[list[str | None]], dict[str, list]], columns: str, keep_text: bool = False
) -> DataFrame:
    """Replace column ``text`` by columns that ``compute`` derives from it.

    ``compute`` gets a list of whole texts and returns a list or Arrow array for each of
    ``columns`` (a DDL string).  The other columns pass through unchanged, nulls included.
    """
    kept = [f for f in df.schema if keep_text or f.name != "text"]
    schema = T.StructType(kept + T.StructType.fromDDL(columns).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = compute(batch.column("text").to_pylist())
            values = [
                made[f.name] if isinstance(made.get(f.name), pa.Array)
                else pa.array(made[f.name], f.type) if f.name in made
                else batch.column(f.name).cast(f.type)
                for f in arrow
            ]
            yield pa.RecordBatch.from_arrays(values, schema=arrow)

    return df.mapInArrow(run, schema)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id, as a long named ``doc_id``, and the text, named ``text``.

    Texts vary in length, so the session's batches are bounded by bytes where it sets no bound.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(BATCH_BYTES)))
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
