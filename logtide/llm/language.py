"""Language of a text by unigram models that sum over all segmentations of its words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.byte_pairs import read_ranks
from logtide.llm.encoding import WordCache
from logtide.llm.storage import stored
from logtide.llm.texts import id_and_text, map_texts

#: Bytes of a word up to which its sums need no rescaling: the probability of as many pieces of
#: ``FLOOR`` is still above zero in double precision.  The vocabularies' longest piece of letters fits.
LONGEST_WORD = 33
#: Places after which the sums of a longer word are rescaled.
RESCALED_EVERY = 16
#: Least probability of a piece.
FLOOR = 1e-9

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORD.findall(text.lower())


def spaced(word: str) -> bytes:
    """UTF-8 bytes of a word after a space."""
    return f" {word}".encode("utf-8", "replace")


def stretches(word: str) -> list[bytes]:
    """The bytes that pieces are learned from: a word after a space, cut where it exceeds
    ``LONGEST_WORD``.  Scoring never cuts words."""
    raw = spaced(word)
    return [raw[i : i + LONGEST_WORD] for i in range(0, len(raw), LONGEST_WORD)]


class Pieces:
    """A vocabulary as a trie: the ``next`` node after each byte, and the piece that ends there.

    Node 0 stands for no match and node 1 for the start; a zero byte matches nothing.
    """

    def __init__(self, pieces: dict[bytes, int]):
        prefixes = sorted({token[:i] for token in pieces for i in range(len(token) + 1)})
        nodes = {prefix: node for node, prefix in enumerate(prefixes, 1)}
        self.next = np.zeros((len(nodes) + 1, 256), np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.next[nodes[prefix[:-1]], prefix[-1]] = node
        self.next[:, 0] = 0
        self.piece = np.full(len(nodes) + 1, -1)
        self.piece[[nodes[token] for token in pieces]] = self.ids = np.array(list(pieces.values()), np.int64)


class Lattice:
    """All ways to cut each of ``words`` into vocabulary pieces.

    ``edges`` lists, in order of their start, the places (start, end) with the words that have
    a piece there and those pieces.
    """

    def __init__(self, words: list[bytes], pieces: Pieces):
        self.ends = np.array([len(w) for w in words], np.int64), np.arange(len(words))
        padded = b"".join(w.ljust(2 * LONGEST_WORD, b"\0") for w in words)
        raw = np.frombuffer(padded, np.uint8).reshape(len(words), -1).T.copy()
        self.edges = []
        for start in range(LONGEST_WORD):
            which = np.flatnonzero(raw[start])
            node = np.ones(len(which), np.int64)
            for end in range(start + 1, start + LONGEST_WORD + 1):
                node = pieces.next[node, raw[end - 1, which]]
                which, node = which[node > 0], node[node > 0]
                piece = pieces.piece[node]
                self.edges.append((start, end, which[piece >= 0], piece[piece >= 0]))
                if not len(which):
                    break

    def _sums(self, width: int) -> np.ndarray:
        return np.zeros((2 * LONGEST_WORD, len(self.ends[0]), width))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of each word's beginnings, for each column of ``chances``."""
        sums = self._sums(chances.shape[1])
        sums[0] = 1
        for start, end, which, piece in self.edges:
            sums[end, which] += sums[start, which] * chances[piece]
        return sums

    def log_likelihood(self, chances: np.ndarray) -> np.ndarray:
        return np.log(self.forward(chances)[self.ends])

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when word ``i`` occurs ``counts[i]`` times."""
        before, after = self.forward(chances[:, None])[..., 0], self._sums(1)[..., 0]
        after[self.ends] = counts / before[self.ends]
        uses = np.zeros(len(chances))
        for start, end, which, piece in reversed(self.edges):
            through = chances[piece] * after[end, which]
            after[start, which] += through
            uses += np.bincount(piece, before[start, which] * through, len(chances))
        return uses


def long_word_likelihoods(words: list[bytes], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log-likelihoods of words of any length, summed over all their segmentations.

    Only the sums of the places that a piece can still reach are kept, in a ring, and they are
    rescaled on the way.
    """
    raw = np.frombuffer(b"\0".join(words) + bytes(LONGEST_WORD + 1), np.uint8)
    sizes, ring = np.array([len(w) for w in words]), LONGEST_WORD + 1
    first, stop = np.cumsum(sizes + 1) - sizes - 1, int(sizes.max()) + 1
    sums, logs = np.zeros((ring, len(words), chances.shape[1])), np.zeros((len(words), chances.shape[1]))
    sums[0], found = 1, np.zeros_like(logs)
    step = max(1, 2**20 // len(words))
    for start in range(0, stop, step):
        places = np.arange(start, min(start + step, stop))
        edges = _pieces_from(places, raw, first, sizes, pieces)
        cuts = np.searchsorted(edges[0], [*places, places[-1] + 1])
        for place, a, b in zip(places.tolist(), cuts, cuts[1:]):
            if place % RESCALED_EVERY == 0:
                scale = sums.max(axis=0)
                scale[scale == 0] = 1  # words that have ended
                sums /= scale
                logs += np.log(scale)
            here, ended = sums[place % ring], sizes == place
            if ended.any():
                found[ended] = np.log(here[ended]) + logs[ended]
            _, word, size, piece = edges[:, a:b]
            sums[(place + size) % ring, word] += here[word] * chances[piece]
            here[:] = 0
    return found


def _pieces_from(places: np.ndarray, raw: np.ndarray, first: np.ndarray, sizes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Rows of place, word, size and piece for all pieces that start at ``places``, by place."""
    counts = np.clip(sizes - places[0], 0, len(places))
    word = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + places[0]
    node, found = np.ones(len(word), np.int64), [np.zeros((4, 0), np.int64)]
    for size in range(1, LONGEST_WORD + 1):
        node = pieces.next[node, raw[first[word] + place + size - 1]]
        word, place, node = word[node > 0], place[node > 0], node[node > 0]
        piece = pieces.piece[node]
        hit = piece >= 0
        found.append(np.stack([place[hit], word[hit], np.full(hit.sum(), size), piece[hit]]))
        if not len(node):
            break
    edges = np.concatenate(found, axis=1)
    return edges[:, np.argsort(edges[0], kind="stable")]


def log_likelihoods(words: list[bytes], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word for each column of ``chances``."""
    found, is_long = np.zeros((len(words), chances.shape[1])), np.array([len(w) > LONGEST_WORD for w in words], bool)
    if not is_long.all():
        found[~is_long] = Lattice([w for w in words if len(w) <= LONGEST_WORD], pieces).log_likelihood(chances)
    if is_long.any():
        found[is_long] = long_word_likelihoods([w for w in words if len(w) > LONGEST_WORD], pieces, chances)
    return found


@lru_cache(maxsize=2)
def vocabulary(ranks_path: str) -> Pieces:
    """Pieces of a public rank file that can occur in lower-case words."""
    ranks = read_ranks(ranks_path)
    return Pieces({t: r for t, r in ranks.items() if len(t) <= LONGEST_WORD and (len(t) == 1 or t == t.lower())})


@dataclass
class LanguageModel:
    """``chances``: a row for each piece of the vocabulary, a column for each language."""

    languages: list[str]
    chances: np.ndarray
    ranks_path: str


def train(
    labelled: DataFrame, ranks_path: str, per_language: int = 3000, rounds: int = 3,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities for every language that column ``lang_col`` names.

    Uses about ``per_language`` documents of each, chosen by a hash of their id, and ``rounds``
    of expectation maximisation over their word counts.  Rows without a language are ignored;
    without any labelled row the model knows no language.
    """
    rows = labelled.select(
        labelled[id_col].cast("long").alias("doc_id"), labelled[text_col].alias("text"), labelled[lang_col].alias("lang")
    )
    rows = rows.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    known = vocabulary(ranks_path).ids
    size = int(known.max()) + 1
    chances = np.full((size, len(languages)), FLOOR)
    if not languages:
        return LanguageModel(languages, chances, ranks_path)
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, per_language / n))), F.col("lang"))
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share * 2**20)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(s for t in texts for w in words_of(t) for s in stretches(w))
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    counts = chosen.select("lang", "text").mapInPandas(counted, "lang string, word binary, n long")
    counts = stored(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    chances[known] = 1 / len(known)
    for _ in range(rounds):

        def expected(batches: Iterator[pd.DataFrame], chances=chances) -> Iterator[pd.DataFrame]:
            total, pieces = np.zeros((size, len(languages))), vocabulary(ranks_path)
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    column = languages.index(lang)
                    for i in range(0, len(rows), 5000):
                        part = rows.iloc[i : i + 5000]
                        lattice = Lattice([bytes(w) for w in part["word"]], pieces)
                        total[:, column] += lattice.expected(chances[:, column], part["n"].to_numpy(np.float64))
            piece, column = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": column, "n": total[piece, column]})

        used = counts.mapInPandas(expected, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        used = used.toPandas()  # bounded by pieces times languages
        totals = np.zeros_like(chances)
        totals[used["piece"], used["lang"]] = used["n"]
        chances = np.maximum((totals + 0.01) / (totals + 0.01).sum(axis=0), FLOOR)
    return LanguageModel(languages, chances, ranks_path)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score``, ``surprise`` and ``n_bytes``.

    ``score`` is the probability of the predicted language among those of the model, given
    equal ones before.  A text that is null or has no letter, or any text if the model knows no
    language, gets ``und`` and 0.  ``surprise`` is the negative log-likelihood per byte in the
    predicted language, and ``n_bytes`` the bytes it covers: text of no known language has a high one.  Equal probabilities go to the first language by name.  Each
    row counts for itself, also where ids repeat or are null; other columns are ignored.
    """
    languages, width = model.languages, len(model.languages)
    cache: list[WordCache] = []

    def scores(words: list[str]) -> list[bytes]:
        """Log-likelihoods of each word, packed; nothing for signs that are no letters."""
        pieces, packed = vocabulary(model.ranks_path), []
        for i in range(0, len(words), 5000):
            part = [spaced(w) if any(map(str.isalpha, w)) else b"" for w in words[i : i + 5000]]
            letters = [w for w in part if w]
            rows = iter(np.column_stack([log_likelihoods(letters, pieces, model.chances), [len(w) for w in letters]]).astype("<f4"))
            packed += [next(rows).tobytes() if w else b"" for w in part]
        return packed

    def run(texts: list[str | None]) -> dict[str, list]:
        if not width:
            none = [0] * len(texts)
            return {"lang_pred": ["und"] * len(texts), "score": none, "surprise": none, "n_bytes": none}
        if not cache:
            cache.append(WordCache(words_of, scores))
        names, sure, surprise, sizes = [], [], [], []
        for packed in cache[0](texts):
            sums = np.frombuffer(packed, "<f4").reshape(-1, width + 1).sum(axis=0, dtype=np.float64)
            total, size = sums[:-1], sums[-1]
            best = int(total.argmax())
            names.append(languages[best] if packed else "und")
            sure.append(float(1 / np.exp(total - total[best]).sum()) if packed else 0.0)
            surprise.append(float(-total[best] / size) if packed else 0.0)
            sizes.append(int(size))
        return {"lang_pred": names, "score": sure, "surprise": surprise, "n_bytes": sizes}

    columns = "lang_pred string, score double, surprise double, n_bytes long"
    return map_texts(id_and_text(docs, id_col, text_col), run, columns)


def understood(docs: DataFrame, model: LanguageModel, held_out: Column, id_col: str = "doc_id") -> DataFrame:
    """Ids of the documents that one of the model's languages explains.

    The rest has no letters, no language that is more probable than all others together, or a
    surprise far above that of the ``held_out`` documents of its language: by a quarter above all
    but one in a thousand of them, not counting one unseen piece, which a short text may consist
    of.  Held-out documents must have their language in ``lang`` and not be in the training set.
    A language with fewer than 20 has no such limit.
    """
    docs = docs.withColumn("known_lang", F.when(held_out, F.col("lang")))
    found = stored(predict(docs, model, id_col), "languages")
    known = docs.filter("known_lang is not null").select(F.col(id_col).alias("doc_id"), "known_lang")
    usual = found.join(known, "doc_id").filter("lang_pred = known_lang").groupBy("lang_pred")
    limits = usual.agg((1.25 * F.percentile_approx("surprise", 0.999)).alias("limit"), F.count("*").alias("n"))
    limits = limits.filter("n >= 20")  # one row per language
    excess = (F.col("surprise") - F.col("limit")) * F.col("n_bytes")
    return (
        found.filter("lang_pred != 'und' and score >= 0.5")
        .join(F.broadcast(limits), "lang_pred", "left")
        .filter(F.coalesce(excess <= -float(np.log(FLOOR)), F.lit(True)))
        .select("doc_id")
    )
