"""Byte-level BPE by replaying merges over all distinct words of a batch at once."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.encoding import KEPT_WORDS, SEPARATORS, WordCache, trim
from logtide.llm.texts import id_and_text, map_texts

#: Split pattern of the rank files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes from which a word is merged by itself.
LONG_WORD = 256

#: White space with the non-space run after it; the split pattern never matches across.
_STRETCH = re.compile(r"\s*\S+|\s+")


def stretches(text: str) -> list[str]:
    return [text] if SEPARATORS.search(text) else _STRETCH.findall(text)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Ids of single bytes, and for each pair of tokens whose union is a token that token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, get = ranks, ranks.get
        self.single = np.array([ranks[bytes((b,))] for b in range(256)], np.int64)
        found = sorted(
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := get(token[:i])) is not None and (right := get(token[i:])) is not None
        )
        self.pairs, self.unions = np.array(found or [(-1, -1)], np.int64).T.copy()

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the union of each pair, or -1."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.unions[at], -1)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Encode all ``words`` together; returns each one's ids, packed as 32-bit numbers.

    An inverted index, sorted by rank, leads from each mergeable pair to the places where it
    stands.  Each step takes from it the lowest pair of every word, as words do not affect
    each other, merges it at all its places, left to right, and looks up only the pairs with
    the two neighbours of a merged place anew.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(words), np.uint8)
    none = len(raw)  # the place before the first and after the last token of a word
    ids, word = np.append(merges.single[raw], -1), np.repeat(np.arange(len(words)), sizes)
    after, before = np.arange(1, none + 2), np.arange(-1, none)
    after[ends[sizes > 0] - 1] = before[(ends - sizes)[sizes > 0]] = none
    after[none] = before[none] = none

    def entries(places: np.ndarray) -> np.ndarray:
        rank = merges.union(ids[places], ids[after[places]])
        return (rank << 32 | places)[rank >= 0]

    index = np.sort(entries(np.arange(none)))
    lowest, changed = np.zeros(len(words), np.int64), np.zeros(none + 1, bool)
    while len(index):
        rank, place = index >> 32, index & 0xFFFFFFFF
        lowest[word[place[::-1]]] = rank[::-1]  # of several values the last one stays
        now = lowest[word[place]] == rank
        to, new = place[now], rank[now]
        overlaps = np.append(False, after[to[:-1]] == to[1:])
        if overlaps.any():  # in a run of one token every other pair is merged
            at = np.arange(len(to))
            free = (at - np.maximum.accumulate(np.where(overlaps, 0, at))) % 2 == 0
            to, new = to[free], new[free]
        gone = after[to]
        ids[to], ids[gone], after[to] = new, -1, after[gone]
        before[after[to]] = to
        touched = np.unique(np.concatenate([to, before[to]]))
        changed[touched] = changed[gone] = True
        rest = index[~(now | changed[place])]
        changed[touched] = changed[gone] = False
        index = np.sort(np.concatenate([rest, entries(touched)]))
    left = ids[:none] >= 0
    packed, counts = ids[:none][left].astype("<u4").tobytes(), np.append(0, np.cumsum(left))
    starts = (4 * counts[ends - sizes]).tolist()
    return [packed[a:b] for a, b in zip(starts, (4 * counts[ends]).tolist())]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> bytes:
    """Like ``replay_merges`` for one long word, with work that follows its merges only."""
    tokens: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    index: list[tuple[int, int, bytes]] = []

    def enter(i: int) -> None:
        if i >= 0 and after[i] < len(word):
            union = tokens[i] + tokens[after[i]]
            if union in ranks:
                heappush(index, (ranks[union], i, union))

    for i in range(len(word)):
        enter(i)
    while index:
        _, i, union = heappop(index)
        if tokens[i] is None or after[i] == len(word) or tokens[i] + tokens[after[i]] != union:
            continue  # a neighbour's merge has changed this pair
        gone = after[i]
        tokens[i], tokens[gone], after[i] = union, None, after[gone]
        if after[i] < len(word):
            before[after[i]] = i
        enter(before[i])
        enter(i)
    return b"".join(ranks[t].to_bytes(4, "little") for t in tokens if t is not None)


@lru_cache(maxsize=2)
def byte_encoder(path: str, pattern: str = PATTERN) -> WordCache:
    """Encoder of whole texts by the ranks in ``path``."""
    import regex

    ranks, find = read_ranks(path), regex.compile(pattern).findall
    merges, known = Merges(ranks), {}

    def encode(parts: list[str]) -> list[bytes]:
        matches = [find(p) for p in parts]
        new = {w: w.encode("utf-8", "replace") for w in set(filterfalse(known.__contains__, chain.from_iterable(matches)))}
        short = []
        for word, raw in new.items():
            if raw in ranks:  # a word that is a token stays whole
                known[word] = ranks[raw].to_bytes(4, "little")
            elif len(raw) > LONG_WORD:
                known[word] = merge_long(raw, ranks)
            else:
                short.append(word)
        known.update(zip(short, replay_merges([new[w] for w in short], merges)))
        packed = [b"".join(map(known.__getitem__, m)) for m in matches]
        trim(known, KEPT_WORDS)
        return packed

    return WordCache(stretches, encode)


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_bytes(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text by byte-level BPE; returns ``doc_id`` and ``ids``, an int array.

    One row per input row.  A null or empty text has no ids.  Each task encodes the
    distinct words of a batch together and keeps them for later batches, so frequent
    words cost a lookup.  Other columns are ignored.
    """

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        packed = byte_encoder(ranks_path)(texts)
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))}

    return map_texts(id_and_text(docs, id_col, text_col), run, "ids array<int>")


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for (none for null)."""
    import pyarrow.compute as pc
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType(encoded.schema.fields + [T.StructField("decoded", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        token = _tokens(ranks_path).__getitem__
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_pylist()
            flat, at, decoded = batch.column("ids").flatten().to_numpy(zero_copy_only=False), 0, []
            for size in sizes:
                decoded.append(b"".join(map(token, flat[at : at + size].tolist())))
                at += size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema=arrow)

    return encoded.mapInArrow(run, schema)
