"""Token-id files: Huffman-coded blocks that can be decoded independently."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logtide.llm.encoding import word_encoder
from logtide.llm.storage import stored
from logtide.llm.texts import arrow_schema, id_and_text, slices

#: Longest code in bits; vocabularies may hold up to two to this power ids.
LONGEST = 20
#: Tokens between two bit-offset checkpoints, and in a block (which ends with a document).
STEP, BLOCK = 256, 1 << 18

IDS = "part int, at long, doc_id long, n long, ids binary"
PACKED = "part int, at long, doc_ids array<long>, sizes array<long>, checkpoints array<long>, bits binary"
DECODED = "doc_id long, start long, n_tokens long, ids binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Length in bits of each symbol's code, optimal for codes up to ``longest`` bits.

    Package-merge: in each of ``longest`` rounds the symbols are merged by weight with
    pairs of the round before.  Every choice of a symbol adds a bit to its code.
    """
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} symbols do not fit in codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    rounds, pairs = [], np.empty(0)
    for _ in range(longest):
        merged = np.concatenate([weights, pairs])
        by_weight = np.argsort(merged, kind="stable")
        rounds.append(by_weight < len(weights))
        merged = merged[by_weight]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for single in reversed(rounds):
        symbols = int(single[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Codebook:
    """Canonical code: shorter codes first, equal lengths in ascending order of the id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        ends = np.cumsum(1 << (self.width - lengths))
        starts = ends - (1 << (self.width - lengths))
        size = int(ids.max(initial=0)) + 1
        self.codes, self.lengths = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.codes[ids], self.lengths[ids] = starts >> (self.width - lengths), lengths
        self.symbol = np.zeros(1 << self.width, np.uint32)
        self.used = np.ones(1 << self.width, np.int64)
        filled = int(ends[-1]) if len(ends) else 0
        self.symbol[:filled] = np.repeat(ids, ends - starts)
        self.used[:filled] = np.repeat(lengths, ends - starts)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every ``STEP``-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        byte, word = starts >> 3, self.codes[ids] << (32 - lengths - (starts & 7))
        size = int(ends[-1] + 7 >> 3) if len(ids) else 0
        bits = np.zeros(size + 4)
        for i in range(4):  # codes share no bits, so their bytes can be summed
            bits += np.bincount(byte + i, (word >> (24 - 8 * i)) & 255, size + 4)
        return bits[:size].astype(np.uint8).tobytes(), starts[::STEP]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """All ``count`` ids; the stretches between checkpoints advance side by side."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.int64)
        words = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at, found = checkpoints.astype(np.int64), np.empty((STEP, len(checkpoints)), np.uint32)
        for i in range(min(STEP, count)):
            byte = np.minimum(at >> 3, len(words) - 1)
            entry = ((words[byte] << (at & 7)) & 0xFFFFFFFF) >> (32 - self.width)
            found[i] = self.symbol[entry]
            at += self.used[entry]
        return found.T.reshape(-1)[:count]


def _encoded(tokenizer_path: str, end_id: int):
    arrow = arrow_schema(IDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        part, at = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [x + end for x in encode(batch.column("text").to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            columns = [np.full(len(ids), part), starts, batch.column("doc_id"), sizes, ids]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow
            )

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        ids = b"".join(batch.column("ids").to_pylist())
        found = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
        found[: len(total)] += total
        total = found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


def _packed(book: Codebook):
    arrow = arrow_schema(PACKED)

    def block(rows: list[tuple]) -> tuple:
        bits, checkpoints = book.encode(np.frombuffer(b"".join(r[4] for r in rows), "<u4"))
        return rows[0][0], rows[0][1], [r[2] for r in rows], [r[3] for r in rows], checkpoints, bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0

        def batch_of(row: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (held >= BLOCK or row[0] != rows[-1][0] or row[1] != rows[-1][1] + rows[-1][3]):
                    yield batch_of(block(rows))
                    rows, held = [], 0
                rows.append(row)
                held += row[3]
        if rows:
            yield batch_of(block(rows))

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode documents and write their ids, in ascending order of document id, to ``path``.

    ``path/codes`` holds the code length of every id that occurs, from counts over the whole
    corpus; ``path/blocks`` the coded ids, in folders by ascending ``part`` and rows of about a
    quarter million, each with its first position (``start``), its documents and their sizes, and a bit offset for every
    256th id.  Each document ends with ``end_id``; a null or empty text is that id alone.
    Each row is a document, also where ids repeat; null ids come first.
    """
    texts = id_and_text(docs, id_col, text_col)
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ids = stored(ordered.mapInArrow(_encoded(tokenizer_path, end_id), IDS), "token-ids")

    counts = ids.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.toPandas().sort_values("id")  # at most one row per id of the vocabulary
    lengths = code_lengths(found["n"].to_numpy())
    book = Codebook(found["id"].to_numpy(), lengths)
    codes = found.assign(length=lengths)[["id", "length"]]
    docs.sparkSession.createDataFrame(codes, "id long, length long").coalesce(1).write.parquet(f"{path}/codes")

    # One row per written partition: what the partitions before it hold.
    parts = ids.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    blocks = ids.mapInArrow(_packed(book), PACKED).join(F.broadcast(before), "part")
    (
        blocks.select("part", (F.col("before") + F.col("at")).alias("start"), "doc_ids", "sizes", "checkpoints", "bits")
        .sortWithinPartitions("part", "start")
        .write.option("compression", "none")
        .partitionBy("part")
        .parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files of ``write_token_files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are packed little-endian 32-bit ids.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = codes["id"].to_numpy(), codes["length"].to_numpy()
    arrow = arrow_schema(DECODED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*lengths)
        for batch in batches:
            for start, docs, sizes, checkpoints, bits in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(sizes)
                ids = book.decode(bits, np.array(checkpoints), int(ends[-1])).astype("<u4").tobytes()
                each = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes)]
                columns = docs, start + ends - sizes, sizes, each
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    blocks = spark.read.parquet(f"{path}/blocks")
    return blocks.select("start", "doc_ids", "sizes", "checkpoints", "bits").mapInArrow(run, DECODED)
