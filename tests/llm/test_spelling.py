"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtide.llm.spelling import count_words, near_words, spelling_variants


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def some_words(n=400):
    draw = random.Random(8)
    words = {"".join(draw.choices("abcé", k=draw.randint(4, 7))) for _ in range(n)}
    return {w: draw.choice([1, 5, 6, 30, 31, 200, 1000]) for w in sorted(words | {"я" * 5, "я" * 6, "𝒳aaaa", "b" * 300, "b" * 299})}


@pytest.mark.parametrize("subtree", [20_000, 100, 3])
def test_near_words_are_all_pairs_one_letter_apart(spark, subtree):
    counts = some_words()
    rows = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), subtree).collect()
    pairs = {(a, b, counts[b]) for a in counts for b in counts if one_apart(a, b)}
    assert sorted(map(tuple, rows)) == sorted(pairs)


def test_forms_and_roots(spark):
    counts = some_words()
    rows = spark.createDataFrame([*counts.items(), (None, 90)], "word string, n long")
    kept = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in kept if one_apart(w, v)] for w in kept}
    form = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: f if f and kept[f] >= 5 * kept[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert {tuple(r) for r in spelling_variants(rows).collect()} == expected
    assert any(form[f] for f in form.values() if f)
    assert spelling_variants(rows.filter("false")).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = ["Straßen straßen STRASSEN ÄRGERLICH ärgerlich", "abcdefЖabcdef×abcdef_abcdef7abcdef\nabcde", None, "", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, word int")
    expected = Counter()
    for text in texts + texts[:1]:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        expected.update(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs if len(r) >= 6)
    assert {r.word: r.n for r in count_words(docs).collect()} == expected
    assert count_words(docs.filter(F.lit(False))).count() == 0
