"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  A word can reveal them too: where the corpus shows
that it occurs almost only around one person's data, reading it discloses nearly as much.  Such
words are measured by pointwise mutual information and then generalised or removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import filterfalse
from string import ascii_letters, digits
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.storage import stored
from logtide.llm.texts import id_and_text, map_texts

LOCAL_PART = ascii_letters + digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
NO_DIGIT = re.compile(r"[^0-9]+")

#: Kinds of spans in the order in which those with one start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
SPAN = "struct<start:int,rank:int,end:int,kind:string,disclosure:double>"
PLACE = "struct<entity:string,near:array<string>>"
HIT = "struct<term:string,start:int,end:int>"

#: Bits of the filter for words worth looking up; its size does not depend on the data.
FILTER_BITS = 1 << 23


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of mail addresses, each found from its ``@`` so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def luhn(number: str) -> bool:
    """Whether the check digit of ``number`` is right."""
    doubled = "0246813579"
    return (sum(map(int, number[-1::-2])) + sum(int(doubled[int(d)]) for d in number[-2::-2])) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[int, int, int, str, float]]:
    """Personal data that its form gives away: start, rank of its kind, end, kind, disclosure."""
    if not text:
        return []
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(number := NO_DIGIT.sub("", m[0])) <= 19 and luhn(number):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted((start, KINDS.index(kind), end, kind, 1.0) for kind, start, end in found)


def surroundings(text: str | None, spans: list[tuple], reach: int) -> list[tuple[str, list[str]]]:
    """For each span, the person's data it holds and the words within ``reach`` characters."""
    if not spans:
        return []
    pieces, at = [], 0
    for start, _, end, *_ in spans:  # other personal data is no word
        if end > at:
            pieces += [text[at:start], "0" * (end - max(start, at))]
            at = end
    blank, places = "".join([*pieces, text[at:]]), []
    for start, _, end, kind, _ in spans:
        value = text[start:end].lower() if kind in ("email", "ip") else NO_DIGIT.sub("", text[start:end])
        first, last = max(0, start - reach), end + reach
        near = {m[0].lower() for m in WORD.finditer(blank, first, last) if m.start() > first or not first}
        places.append((f"{kind}:{value}", sorted(near)))
    return places


def word_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of the checksums of column ``term``, of ``FILTER_BITS`` bits at any number of terms."""
    bit = F.crc32("term") % FILTER_BITS + 1  # Spark counts bits from 1
    rows = terms.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, some in rows.collect():
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return bits


def hits(text: str | None, bits: np.ndarray, known: dict[str, bool]) -> list[tuple[str, int, int]]:
    """Places of the words in ``text`` that pass the filter."""
    words = set(WORD.findall(text or ""))
    for word in filterfalse(known.__contains__, words):
        bit = crc32(word.lower().encode()) % FILTER_BITS
        known[word] = bool(bits[bit >> 3] >> (bit & 7) & 1)
    if not any(map(known.__getitem__, words)):
        return []
    return [(m[0].lower(), *m.span()) for m in WORD.finditer(text) if known[m[0]]]


def revealing_terms(places: DataFrame, uses: DataFrame, texts: int, threshold: float) -> DataFrame:
    """``term`` and ``disclosure`` of the words whose occurrence reveals someone's data.

    ``places`` has ``entity``, ``term``, the share ``present`` of the entity's surroundings that
    hold the term and the number ``known_in`` of texts with the entity; ``uses`` has the number
    ``used_in`` of texts with each term.  Disclosure is the mutual information of both in relation
    to all information about the entity: 1 if the term never occurs without it.
    """
    mutual = F.ln(F.col("present") * texts / F.col("used_in"))
    whole = F.ln(F.lit(float(texts)) / F.col("known_in"))
    measured = places.join(uses, "term").withColumn("disclosure", F.when(whole > 0, F.least(mutual / whole, F.lit(1.0))))
    return measured.filter(F.col("disclosure") >= threshold).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def entity_terms(found: DataFrame, fewest: int) -> DataFrame:
    """Words that stand near the same personal data in at least ``fewest`` different surroundings.

    Equal surroundings count once.  Where a word near the data is on average in more than half of
    its surroundings, these are a passage copied with small changes and say nothing about the
    person.
    """
    each = found.select("key", F.inline("places")).distinct()
    known = each.groupBy("entity").agg(F.count_distinct("key").alias("known_in"))
    varied = each.select("entity", "near").distinct()
    places = varied.groupBy("entity").agg(F.count("*").alias("places"))
    terms = varied.select("entity", F.explode("near").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("together"))
    joined = terms.join(places, "entity").withColumn("present", F.col("together") / F.col("places"))
    copied = joined.groupBy("entity").agg((F.sum(F.col("present") * F.col("present")) / F.sum("present")).alias("usual"))
    return (
        joined.filter(F.col("together") >= fewest).join(copied.filter("usual <= 0.5"), "entity").join(known, "entity")
        .select("entity", "term", "present", "known_in")
    )


def _key(id_col: Column, text: Column) -> Column:
    return F.xxhash64(id_col.cast("long"), text)


def find_personal_data(
    docs: DataFrame,
    threshold: float = 0.8,
    fewest: int = 3,
    reach: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find personal data, and words that disclose it, in every text.

    Returns ``doc_id``, ``key`` (a hash of id and text) and ``spans``, ordered by start and kind.  A
    span has ``kind`` (mail address, IP address, card number, phone number or ``term``), ``start``
    and ``end`` (code points, end exclusive) and ``disclosure`` (1 for data itself).

    A term is a word of three letters or more that stands within ``reach`` characters of the same
    person's data in at least ``fewest`` different surroundings and discloses at least the share
    ``threshold`` of it.  Then it is marked wherever it occurs, in all texts.

    Every row of ``docs`` gives a row; a null or empty text has no spans.  Repeated rows are equal
    and so are their results.  Other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("key", _key(F.col("doc_id"), F.col("text")))

    def look(batch: list[str | None]) -> dict[str, list]:
        spans = [personal_spans(t) for t in batch]
        return {"base": spans, "places": [surroundings(t, s, reach) for t, s in zip(batch, spans)]}

    found = stored(map_texts(texts, look, f"base array<{SPAN}>, places array<{PLACE}>"), "personal-data")
    candidates = stored(entity_terms(found, fewest), "near-personal-data")
    bits, known = word_filter(candidates), {}

    def look_again(batch: list[str | None]) -> dict[str, list]:
        if len(known) > 1_000_000:
            known.clear()
        return {"hits": [hits(t, bits, known) for t in batch]}

    held = stored(map_texts(texts.drop("doc_id"), look_again, f"hits array<{HIT}>").filter(F.size("hits") > 0), "word-hits")
    places = held.select("key", F.inline("hits")).distinct()
    uses = places.groupBy("term").agg(F.count_distinct("key").alias("used_in"))
    terms = revealing_terms(candidates, uses, found.count(), threshold)
    rank = F.lit(KINDS.index("term"))
    more = places.join(terms, "term").groupBy("key").agg(
        F.collect_list(F.struct("start", rank.alias("rank"), "end", F.lit("term").alias("kind"), "disclosure")).alias("more")
    )
    free = F.filter("more", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", free)))
    return found.join(more, "key", "left").select("doc_id", "key", spans.alias("spans"))


def sanitise(docs: DataFrame, found: DataFrame, removed_from: float = 0.95, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without what ``find_personal_data`` found in them.

    Data gives way to its kind, as in ``[email]``.  A term that discloses ``removed_from`` or more
    is removed; others are generalised to ``[name]`` if capitalised and to ``[word]`` if not.
    Overlapping spans become one replacement.  All rows and columns of ``docs`` stay.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, starts: pd.Series, ends: pd.Series, kinds: pd.Series, shares: pd.Series) -> pd.Series:
        out = []
        for text, *spans in zip(texts, starts, ends, kinds, shares):
            if text is not None and spans[0] is not None:
                pieces, at = [], 0
                for start, end, kind, share in zip(*spans):
                    if start >= at:
                        general = "[name]" if text[start].isupper() else "[word]"
                        general = f"[{kind}]" if kind != "term" else "" if share >= removed_from else general
                        pieces += [text[at:start], general]
                    at = max(at, end)
                text = "".join([*pieces, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = found.filter(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    rows = docs.select(F.struct("*").alias("row"), _key(docs[id_col], docs[text_col]).alias("key")).join(spans, "key", "left")
    row = F.col("row")
    text = cleaned(row[text_col], *(F.col("spans")[field] for field in ("start", "end", "kind", "disclosure")))
    return rows.select(*((text if c == text_col else row[c]).alias(c) for c in docs.columns))
