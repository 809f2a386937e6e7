"""Personal data by its form against plain patterns, and words that reveal it."""

import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from logtide.llm.personal_data import FILTER_BITS, find_personal_data, personal_spans, sanitise, word_filter

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return [int(c) for c in text if c.isascii() and c.isdigit()]


def passes_luhn(number):
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_forms_match_plain_patterns():
    draw = random.Random(5)
    # Made up for the test: data, fragments of it and signs that stand between them.
    pieces = ["ann.b@mail.example", "@", "a@b", "a@b.c@d.e", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "007.1.2.03", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", "+", "5", " ", ".", "-", "é", "x", "00", "\n", "12 34"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 9)))
        assert [s[:3] for s in personal_spans(text)] == plain_spans(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 2_000_000, "1" * 2_000_000, "@" * 1_000_000, "1." * 1_000_000, "+1" * 1_000_000, "+" + "1" * 1_000_000 + " " * 1_000_000):
        assert len(personal_spans(run)) <= len(run) // 8 + 1


# Made up for the test: a person whose nickname stands only near their address.
FILLER = ["".join(parts) for parts in product(("ba", "lo", "mi", "tu", "ske"), ("ren", "dal", "vo", "pim"), ("", "ta", "gor", "ly", "ne"))]


def corpus():
    draw = random.Random(6)

    def words(n):
        return " ".join(draw.choices(FILLER, k=n))

    docs = [f"{words(5)} Zorbil zorbil@mail.example {words(5)}" for _ in range(12)]
    docs += [f"passage{i % 2} quintle copied{i % 3} around ann@mail.example always the same" for i in range(12)]
    docs += [words(20) for _ in range(300)] + [f"{words(3)} thanks to zorbil, {words(3)}"]
    return [(i, t, "x", "y", "z") for i, t in enumerate(docs)] + [(None, None, "x", "y", "z"), (400, "", "x", "y", "z"), (400, "", "x", "y", "z")]


SCHEMA = "doc_id long, text string, key string, spans string, row string"


def test_words_near_one_persons_data_are_terms(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    found = find_personal_data(docs)
    rows = found.collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    terms = {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in rows for s in r.spans if s.kind == "term"}
    assert terms == {*((i, "Zorbil") for i in range(12)), (324, "zorbil")}
    assert all([s.kind for s in r.spans] == sorted([s.kind for s in r.spans], reverse=True) for r in rows)

    clean = sanitise(docs, found)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert not any("orbil" in (t or "") for t in clean.values()) and "[email]" in clean[0]
    assert clean[50] == texts[50] and clean[None] is None
    general = sanitise(docs, found, removed_from=2.0).filter("doc_id in (0, 324)").orderBy("doc_id").collect()
    assert "[name] [email]" in general[0].text and "to [word]," in general[1].text


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_personal_data(docs).count() == 0 and sanitise(docs, find_personal_data(docs)).count() == 0


def test_word_filter_holds_all_words(spark):
    terms = spark.range(5000).select(F.concat(F.lit("wört"), "id").alias("term"))
    from zlib import crc32

    bits = np.unpackbits(word_filter(terms), bitorder="little")
    places = {crc32(f"wört{i}".encode()) % FILTER_BITS for i in range(5000)}
    assert set(np.flatnonzero(bits)) == places
