"""Spelling variants: rare words one letter away from a much more frequent word.

Words are arranged in a trie by how often they use each group of letters, one group after the
other.  One inserted, deleted or replaced letter changes these counts by at most one surplus and
one deficit, so a depth-first search with that budget reaches all words that can be near.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.llm.storage import stored
from logtide.llm.texts import arrow_schema, id_and_text, slices

#: Letter groups: a letter's code point modulo this number.
GROUPS = 16
#: Leading counts by which the trie may be cut into subtrees: the length and some groups.
DEEPEST_CUT = 5
#: Pairs of words under which a search stops descending and compares the words.
FEW_PAIRS = 256
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
#: Pairs of words compared at once.
PAIRS_AT_ONCE = 500_000

LETTERS = bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
#: A Latin-1 byte as a letter, A-Z in lower case, or as a space.
LOWERED = bytes((b + 32 if b < 91 else b) if b in LETTERS else 32 for b in range(256))


def count_words(docs: DataFrame, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for the words of all texts that have at least ``shortest`` letters.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    Null and empty texts have no words, repeated rows count each, other columns are ignored.
    """
    schema = "word string, n long"
    arrow = arrow_schema(schema)

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                # Characters beyond Latin-1 become "?", which is no letter.
                words = (text or "").encode("latin-1", "replace").translate(LOWERED).split()
                counts.update([w for w in words if len(w) >= shortest])
            if len(counts) > HELD_WORDS:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema).groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def group_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word uses each group of letters."""
    groups = np.where(codes > 0, codes % GROUPS, GROUPS)
    return np.stack([(groups == g).sum(axis=1) for g in range(GROUPS)], axis=1).astype(np.int16)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def leading_counts(words: pd.Series) -> pd.Series:
    """A word's length and its counts of the first groups: its way from the root of the trie."""
    out = []
    for word in words:
        counts = [len(word)] + [0] * DEEPEST_CUT
        for letter in word:
            if (group := ord(letter) % GROUPS) < DEEPEST_CUT - 1:
                counts[group + 1] += 1
        out.append(counts[:DEEPEST_CUT])
    return pd.Series(out)


def budget_steps(depth: int) -> list[list[int]]:
    """Differences in ``depth`` leading counts between a word and words one letter away.

    The first count is the length.  Only words as long or one letter shorter are looked up, as
    a longer word finds the shorter ones.
    """
    def step(length: int, up: int | None, down: int | None) -> tuple[int, ...]:
        return tuple([length] + [(g == up) - (g == down) for g in range(depth - 1)])

    places = [None, *range(depth - 1)]
    same = {step(0, up, down) for up in places for down in places}
    return [list(s) for s in sorted(same | {step(-1, None, down) for down in places})]


def one_letter_apart(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by one replaced or, in ``long``, one added letter."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (long != short).sum(axis=1) == 1
    head, tail = long[:, :-1] != short, long[:, 1:] != short
    first = np.where(head.any(axis=1), head.argmax(axis=1), width)
    last = np.where(tail.any(axis=1), width - 1 - tail[:, ::-1].argmax(axis=1), -1)
    return last < first


class CountTrie:
    """Words of one length, sorted by their group counts so that every trie node is a range."""

    def __init__(self, words: list[str], length: int):
        self.codes = code_points(words, length)
        counts = group_counts(self.codes)
        self.order = np.lexsort(counts.T[::-1])
        self.counts = counts[self.order]

    def near(self, asked: list[str], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of asked words of ``length`` letters and of words one letter away from them."""
        codes = code_points(asked, length)
        counts = group_counts(codes)
        surplus = 1 if length == self.codes.shape[1] else 0
        everyone = np.arange(len(asked))
        nodes = [(0, 0, len(self.order), everyone, np.full(len(asked), surplus), np.ones(len(asked), int))]
        held: list[tuple[np.ndarray, np.ndarray]] = []
        pairs = 0
        while nodes:
            group, start, end, who, more, less = nodes.pop()
            if group < GROUPS and (end - start) * len(who) > FEW_PAIRS:
                values = self.counts[start:end, group]
                starts = start + np.flatnonzero(np.diff(values, prepend=values[0] - 1))
                for a, b in zip(starts, [*starts[1:], end]):
                    change = self.counts[a, group] - counts[who, group]
                    left = more - np.maximum(change, 0), less - np.maximum(-change, 0)
                    fits = (left[0] >= 0) & (left[1] >= 0)
                    if fits.any():
                        nodes.append((group + 1, a, b, who[fits], left[0][fits], left[1][fits]))
                continue
            step = max(1, PAIRS_AT_ONCE // (end - start))
            for i in range(0, len(who), step):
                part = who[i : i + step]
                held.append((np.repeat(part, end - start), np.tile(self.order[start:end], len(part))))
                pairs += len(held[-1][0])
                if pairs >= PAIRS_AT_ONCE:
                    yield self._verified(codes, held)
                    held, pairs = [], 0
        if held:
            yield self._verified(codes, held)

    def _verified(self, codes: np.ndarray, held: list) -> tuple[np.ndarray, np.ndarray]:
        asked, own = (np.concatenate(side) for side in zip(*held))
        near = one_letter_apart(codes[asked], self.codes[own])
        return asked[near], own[near]


PAIR = "word string, near string, near_n long"


def search_subtree(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words in one subtree, in both directions."""
    found = []
    kept, asked = rows[~rows["asked"]], rows[rows["asked"]]
    if len(kept) and len(asked):
        own, own_n = kept["word"].to_numpy(object), kept["n"].to_numpy()
        trie = CountTrie(own.tolist(), len(own[0]))
        for longer, some in asked.groupby(asked["word"].str.len()):
            words, n = some["word"].to_numpy(object), some["n"].to_numpy()
            for i, j in trie.near(words.tolist(), longer):
                found.append((words[i], own[j], own_n[j]))
                if longer > len(own[0]):
                    found.append((own[j], words[i], n[i]))
    columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
    return pd.DataFrame({name: pd.Series(c, dtype=kind) for name, c, kind in zip(("word", "near", "near_n"), columns, (object, object, "int64"))})


def near_words(words: DataFrame, subtree: int = 20_000) -> DataFrame:
    """All pairs of the distinct words in ``words`` that are one letter apart, in both directions.

    The trie is cut below its first levels, as deep as it takes for subtrees of about ``subtree``
    words, and every word visits the subtrees that its budget reaches.  Subtrees that are still
    larger are dealt out in blocks.
    """
    counted = stored(words.select("word", "n", leading_counts("word").alias("counts")), "words")
    for depth in range(1, DEEPEST_CUT + 1):
        way: Column = F.slice("counts", 1, depth)
        largest = counted.groupBy(way).count().agg(F.max("count")).first()[0] or 0
        if largest <= subtree:
            break
    blocks = -(-largest // subtree) or 1
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    kept = counted.select(way.alias("way"), own.alias("block"), every.alias("asked_block"), F.lit(False).alias("asked"), "word", "n")
    steps = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in budget_steps(depth)]))
    asked = (
        counted.select(way.alias("own_way"), steps.alias("step"), own.alias("asked_block"), "word", "n")
        .withColumn("way", F.zip_with("own_way", "step", lambda a, b: a + b))
        .filter(F.array_min("way") >= 0)
        .select("way", every.alias("block"), "asked_block", F.lit(True).alias("asked"), "word", "n")
    )
    return kept.unionByName(asked).groupBy("way", "block", "asked_block").applyInPandas(search_subtree, PAIR)


def spelling_variants(words: DataFrame, fewest: int = 5, times: int = 5) -> DataFrame:
    """Give every word its usual form: the most frequent near word, if ``times`` as frequent.

    ``words`` has distinct ``word`` and their count ``n``, as ``count_words`` returns; words with a
    smaller count than ``fewest`` or a null word take no part.  Near words differ by exactly one
    inserted, deleted or replaced code point; of equally frequent ones the first in code-point
    order is the form.  Returns ``word``, ``form`` (null without one), ``root`` (the last form of a
    chain of forms, or the word itself), ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(words.filter(F.col("word").isNotNull() & (F.col("n") >= fewest)).select("word", F.col("n").cast("long").alias("n")), "word-counts")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("most")
    )
    joined = words.join(near, "word", "left")
    usual = -F.col("most.minus_n") >= F.col("n") * times
    rows = stored(
        joined.select(
            "word", F.when(usual, F.col("most.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("most.minus_n")).alias("form_n"),
        ), "forms",
    )
    # Each round doubles the steps followed; counts grow along a chain, so it has an end.
    ahead = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = stored(ahead, "roots")
        further = ahead.join(ahead.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.filter("next is not null").isEmpty():
            break
        ahead = further.select("word", F.coalesce("next", "root").alias("root"))
    roots = rows.join(ahead, "word", "left")
    return roots.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
