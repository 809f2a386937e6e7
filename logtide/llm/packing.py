"""Packing of token ids into training sequences of equal cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logtide.llm.encoding import word_encoder
from logtide.llm.texts import arrow_schema, id_and_text, slices

#: Tokens packed together; at most one sequence in as many tokens is padded.
WINDOW_TOKENS = 1_000_000

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(
    lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1 / 1024
) -> list[tuple[int, int, int, int, int]]:
    """Cut and place documents of the given token counts.

    Returns pieces (document, start, length, sequence, offset).  Full sequences are cut off
    long documents first.  The rest goes, longest first, to the sequence of least cost that
    has room for it, where a piece of n tokens costs ``linear * n + quadratic * n**2``.  If none
    has room the document is cut to fill the emptiest ones, so all sequences but one's worth
    of tokens are full.
    """
    pieces, sequence = [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
    rest = sorted(((n % capacity, doc) for doc, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    count = -(-sum(n for n, _ in rest) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for n, doc in rest:
        start = lengths[doc] - n
        while n:
            fits = np.flatnonzero(room >= n)
            to = fits[cost[fits].argmin()] if len(fits) else room.argmax()
            size = min(n, int(room[to]))
            pieces.append((doc, start, size, sequence + int(to), capacity - int(room[to])))
            room[to] -= size
            cost[to] += linear * size + quadratic * size * size
            start, n = start + size, n - size
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode documents, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (packed little-endian 32-bit ids), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in the sequence.

    Each task packs about a million tokens at a time, so memory is bounded, no shuffle is
    needed, and padding stays below one sequence in five hundred, plus one per task.  A null
    or empty text is its end id alone.  Each row is a document, whether or not ids repeat or
    are null; other columns are ignored.
    """
    arrow = arrow_schema(PIECE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 40
        docs, held = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            pieces = sorted(pack([len(ids) // 4 for _, ids in docs], capacity), key=lambda p: (p[3], p[4]))
            rows = [
                (docs[d][0], s, n, docs[d][1][4 * s : 4 * (s + n)], len(docs[d][1]) // 4, next_id + q, o)
                for d, s, n, q, o in pieces
            ]
            next_id += pieces[-1][3] + 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        for batch in slices(batches):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                docs.append((doc, ids + end))
                held += len(ids) // 4 + 1
                if held >= WINDOW_TOKENS:
                    yield packed()
                    docs, held = [], 0
        if docs:
            yield packed()

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECE)
