"""Secrets in texts: certain ones by their form, weak ones where their parts stand together."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logtide.llm.texts import id_and_text, map_texts

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")

ACCOUNT = re.compile(r"""\b(?:user(?:name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.I | re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"\b(?:https?|jdbc:\w+|mongodb|redis|amqp|postgres(?:ql)?)://[^\s\"'<>]+", re.I | re.A)

#: Kinds in the order in which spans with one start are listed, with the part they play.
KINDS = {
    "assign": "secret", "access": "identifier", "hex": "secret",
    "weak_secret": "secret", "account": "identifier", "endpoint": "endpoint",
}
PART = "struct<start:int,rank:int,end:int,kind:string,base:boolean>"


def parts_of(text: str | None) -> list[tuple[int, int, int, str, bool]]:
    """Every part of a credential in ``text``: start, rank of its kind, end, kind, certain."""
    if not text:
        return []
    found = [("assign", *m.span(), len(m[2]) >= 8) for m in ASSIGNED.finditer(text)]
    found += [("access", *m.span(), True) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), True) for m in LONG_HEX.finditer(text)]
    certain = sorted((start, end) for _, start, end, base in found if base)
    found = [(kind if base else "weak_secret", start, end, base) for kind, start, end, base in found]
    weak = [("weak_secret", *m.span()) for m in RANDOM.finditer(text)]
    weak += [("account", *m.span()) for m in ACCOUNT.finditer(text)]
    weak += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    at = 0
    for kind, start, end in sorted(weak, key=lambda w: w[1]):
        while at < len(certain) and certain[at][1] <= start:
            at += 1
        if at == len(certain) or certain[at][0] >= end:
            found.append((kind, start, end, False))
    ranks = list(KINDS)
    return sorted((start, ranks.index(kind), end, kind, base) for kind, start, end, base in found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """Find secrets and return ``doc_id`` and ``spans``, ordered by start and kind.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``base``.
    Base spans are certain by their form: assigned passwords and tokens of 8 characters or
    more, access key ids, and hexadecimal runs of 32 or more.  Weak candidates (random-looking
    words, short assigned values, account names, service addresses) are reported only as parts
    of one credential: an interval join must find, with at most ``reach`` characters between the
    end of one part and the start of the next,

    * an identifier for a weak secret,
    * a secret for an account name,
    * both for a service address.

    Parts that overlap are never linked, so one value cannot play two parts.  The join is a pair of
    running windows over the starts and ends of a document's parts, so its cost follows the parts
    and not the pairs in a document.  Every id gets one row, with no spans for a null or empty
    text; repeated rows of one id are pooled and equal spans count once.  Rows without an id get
    one row per text.  Other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("unnamed", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    parts = map_texts(texts, lambda texts: {"parts": [parts_of(t) for t in texts]}, f"parts array<{PART}>")
    each = parts.select("doc_id", "unnamed", F.explode_outer("parts").alias("part")).distinct()
    sides = F.array(F.struct(F.col("part.start").alias("at"), F.lit(1).alias("opens")), F.struct(F.col("part.end").alias("at"), F.lit(0).alias("opens")))
    sides = each.select("*", F.inline(sides))
    document = W.partitionBy("doc_id", "unnamed")
    so_far, from_here = document.orderBy("at", "opens"), document.orderBy(F.desc("at"), F.desc("opens"))

    def near(role: str):
        """Whether a part of this role ends shortly before this start, or starts shortly after this end."""
        of_role = F.col("part.kind").isin([kind for kind, part in KINDS.items() if part == role])
        last_end = F.max(F.when(of_role & (F.col("opens") == 0), F.col("at"))).over(so_far)
        next_start = F.min(F.when(of_role & (F.col("opens") == 1), F.col("at"))).over(from_here)
        gap = F.when(F.col("opens") == 1, F.col("at") - last_end).otherwise(next_start - F.col("at"))
        return F.coalesce(gap <= reach, F.lit(False))

    kind = F.col("part.kind")
    linked = (
        F.when(F.col("part.base"), True)
        .when(kind == "weak_secret", F.col("identifier"))
        .when(kind == "account", F.col("secret"))
        .otherwise(F.col("identifier") & F.col("secret"))
    )
    return (
        sides.withColumns({"identifier": near("identifier"), "secret": near("secret")})
        .groupBy("doc_id", "unnamed", "part").agg(F.max("identifier").alias("identifier"), F.max("secret").alias("secret"))
        .groupBy("doc_id", "unnamed")
        .agg(F.sort_array(F.collect_list(F.when(linked, F.col("part")))).alias("spans"))
        .drop("unnamed")
    )


def redact(docs: DataFrame, spans: DataFrame, mask: str = "[secret]", id_col: str = "doc_id") -> DataFrame:
    """Replace the ``spans`` found in column ``text`` of ``docs`` by ``mask``.

    Overlapping spans become one mask.  All rows and columns of ``docs`` stay; rows without an id
    keep their text, as no span can be told to be theirs.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, begin, end in zip(texts, starts, ends):
            if text is not None and begin is not None and len(begin):
                pieces, at = [], 0
                for s, e in zip(begin, end):
                    if s >= at:
                        pieces += [text[at:s], mask]
                    at = max(at, e)
                text = "".join([*pieces, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    row = F.col("row")
    found = spans.filter(F.size("spans") > 0).select(F.col("doc_id").alias("id"), "spans")
    joined = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id")).join(found, "id", "left")
    text = masked(row["text"], F.col("spans")["start"], F.col("spans")["end"])
    return joined.select(*((text if c == "text" else row[c]).alias(c) for c in docs.columns))
