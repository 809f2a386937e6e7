"""Token counts of the sections of a document, from one encoding of the whole."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.byte_pairs import byte_encoder, read_ranks
from logtide.llm.texts import arrow_schema, id_and_text, slices

SECTION = "doc_id long, section int, start long, end long, n_tokens long"


@lru_cache(maxsize=2)
def _widths(path: str) -> np.ndarray:
    """Bytes of every token."""
    ranks = read_ranks(path)
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        widths[rank] = len(token)
    return widths


def attribute(ends: np.ndarray, sections: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens per section, for tokens that end at ``ends`` and sections that start at ``sections``.

    Both cover the text without gaps, in order, so the interval join is one merge.  A token
    across a boundary goes whole to one section: the one of its ``first`` or ``last`` byte, or
    the one with ``most`` of its bytes (the earlier, if equal).
    """
    starts = np.concatenate([[0], ends])[:-1]
    first = np.searchsorted(sections, starts, "right") - 1
    last = np.searchsorted(sections, ends - 1, "right") - 1
    owner = last if rule == "last" else first.copy()
    if rule == "most":
        bounds = np.append(sections, ends[-1] if len(ends) else 0)
        for i in np.flatnonzero(first != last):
            inner = np.arange(first[i], last[i] + 1)
            shared = np.minimum(bounds[inner + 1], ends[i]) - np.maximum(bounds[inner], starts[i])
            owner[i] = inner[shared.argmax()]
    return np.bincount(owner, minlength=len(sections))


def section_tokens(
    docs: DataFrame,
    ranks_path: str,
    boundary: str = r"\n+",
    rule: str = "most",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens of every section of every text.

    A section ends with a match of ``boundary``; the next one starts after it.  Returns
    ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (UTF-8 bytes, end exclusive) and
    ``n_tokens``.  Counts add up to the tokens of the whole text; ``rule`` (see ``attribute``)
    allocates tokens that cross a boundary.  A null or empty text has one empty section.
    Every row is a document, also where ids repeat or are null; other columns are ignored.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule: {rule}")
    arrow = arrow_schema(SECTION)
    ending = re.compile(boundary.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, widths = byte_encoder(ranks_path), _widths(ranks_path)
        for batch in slices(batches):
            ids, texts, columns = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), [[] for _ in arrow]
            for doc, text, tokens in zip(ids, texts, encode(texts)):
                raw = (text or "").encode()
                starts = [0, *(m.end() for m in ending.finditer(raw) if 0 < m.end() < len(raw))]
                ends = np.cumsum(widths[np.frombuffer(tokens, "<u4")])
                counts = attribute(ends, np.array(starts), rule)
                for column, values in zip(
                    columns, ([doc] * len(starts), range(len(starts)), starts, [*starts[1:], len(raw)], counts.tolist())
                ):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, SECTION)
