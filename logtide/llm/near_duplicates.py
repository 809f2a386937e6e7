"""Near-duplicate documents by an inverted join over MinHash signature coordinates."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import connected_components
from logtide.llm.storage import stored
from logtide.llm.texts import arrow_schema, id_and_text, map_texts

#: Residues of document ids that are broadcast to tell which texts have candidates.
MARKS = 2**20
#: Columns of the links found within a block and between two.
_INSIDE, _ACROSS = "a long, b long, reached boolean, hub long", "a long, b long"
_U64 = np.uint64


@cache
def _drawn(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` hash functions, the same in every worker."""
    draw = np.random.default_rng(count)
    return draw.integers(1, 2**63, count, _U64) * _U64(2) + _U64(1), draw.integers(0, 2**63, count, _U64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``words`` words.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with fewer
    words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, _U64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), _U64, len(found))
    size = min(words, len(found))
    last = len(each) - size + 1
    total = np.zeros(last, _U64)
    for i, factor in enumerate(_drawn(size)[0]):
        total += each[i : i + last] * factor
    # Sorting takes a fraction of the time of ``np.unique``, which goes through a hash table.
    ordered = np.sort(_mixed(total))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signature: under each of ``coordinates`` hash functions the least value."""
    factors, offsets = _drawn(coordinates)
    least = np.full(coordinates, np.iinfo(_U64).max, _U64)
    for i in range(0, len(shingles), 512):
        values = shingles[i : i + 512, None] * factors
        values += offsets
        least = np.minimum(least, values.min(axis=0))
    return (least >> _U64(33)).astype(np.int32)


def _described(words: int, coordinates: int):
    def run(texts: list[str | None]) -> dict[str, list]:
        sets = [shingle_set(t, words) for t in texts]
        return {
            "n_shingles": [len(s) for s in sets],
            "total": [int(s.sum()) - 2**63 for s in sets],
            "fold": [int(np.bitwise_xor.reduce(_mixed(s + _U64(1)), initial=0)) - 2**63 for s in sets],
            "signature": [signature(s, coordinates) if len(s) else None for s in sets],
        }

    return run


def _forest(group: pa.Table, part: np.ndarray, words: int, percent: int, coordinates: int, matches: int) -> list:
    """Links that join the parts of ``group``'s documents; ``part`` is brought up to date.

    Counts equal signature coordinates for all pairs at once and skips pairs that are
    already connected, so that only pairs which can still join two parts are compared
    on their full shingle sets.  Documents of one ``side`` are not compared, unless it is null.
    """
    docs, side = group["doc_id"].to_numpy(), group["side"].cast("double").to_numpy()  # null: NaN, unlike itself
    hashes = [shingle_set(t, words) for t in group["text"].to_pylist()]
    signs = np.stack([signature(s, coordinates) for s in hashes])
    sets, links = [None] * len(docs), []
    for i in range(len(docs) - 1):
        rest = np.flatnonzero((part[i + 1 :] != part[i]) & (side[i + 1 :] != side[i])) + i + 1
        rest = rest[(signs[rest] == signs[i]).sum(axis=1) >= matches]
        for j in rest:
            if part[i] == part[j]:
                continue
            for k in (i, j):
                if sets[k] is None:
                    sets[k] = frozenset(hashes[k].tolist())
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                links.append((docs[i], docs[j]))
                part[part == part[j]] = part[i]
    return links


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.table([pa.array(values, f.type) for values, f in zip(columns, schema)], schema)


def _within(*how: int):
    """Links within a block, and whether each document reaches the group's ``centre`` by them."""
    schema = arrow_schema(_INSIDE)

    def run(group: pa.Table) -> pa.Table:
        part, hub = np.arange(len(group)), group["hub"][0].as_py()
        rows = [(a, b, None, hub) for a, b in _forest(group, part, *how)]
        if group["blocks"][0].as_py() > 1:  # else all pairs are done
            docs = group["doc_id"].to_numpy()
            centre = part[docs == group["centre"][0].as_py()][0]
            rows += [(d, d, bool(p == centre), hub) for d, p in zip(docs, part)]
        return _table(rows, schema)

    return run


def _between(*how: int):
    """Links within a pair of blocks, where documents that reach the centre are one part."""
    schema = arrow_schema(_ACROSS)

    def run(group: pa.Table) -> pa.Table:
        part = np.where(group["reached"].to_numpy(), -1, np.arange(len(group)))
        return _table(_forest(group, part, *how), schema)

    return run


def blocks_of(members: DataFrame, block: int) -> DataFrame:
    """Deal the documents of each ``hub`` into blocks; the least of them, its centre, joins all.

    Takes ``hub`` and ``doc_id``; adds ``centre``, ``blocks`` (their number) and ``block``.
    """
    sizes = members.groupBy("hub").agg(F.min("doc_id").alias("centre"), F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    return members.join(sizes, "hub").withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("centre"), every).otherwise(own)))


def open_pairs(members: DataFrame, block: int) -> DataFrame:
    """Deal out the pairs of documents that blocks of their own have left open.

    Takes ``hub``, ``doc_id`` and ``reached``.  Documents that reach the centre are connected, so
    only the others meet all: as pairs of blocks, ``low`` and ``high``, with the ``side`` each
    document is on (null: compare it with all).  A group whose documents all reach it has no rows.
    """
    count = [F.ceil(F.count_if(c) / block).cast("int") for c in (~F.col("reached"), F.col("reached"))]
    sizes = members.groupBy("hub").agg(count[0].alias("open"), count[1].alias("closed")).filter("open > 0")
    # Blocks of open documents come first, those of connected ones after them.
    own = F.when(F.col("reached"), F.col("open") + F.pmod(F.xxhash64("doc_id"), "closed")).otherwise(F.pmod(F.xxhash64("doc_id"), "open"))
    last = F.when(F.col("reached"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1
    dealt = members.join(sizes, "hub").withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return dealt.select(
        "hub", "doc_id", "reached", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.when(F.col("own") != F.col("other"), F.col("own")).alias("side"),
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    coordinates: int = 64,
    matches: int = 40,
    block: int = 512,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id it reaches over links, itself included) and ``kept`` (it is that one).

    1. Documents with equal sets collapse to the smallest id among them.
    2. Each remaining document is posted under its (coordinate, value) pairs.  A linked
       pair shares at least ``matches`` of the ``coordinates`` pairs (at 64, 40 and a
       similarity of 0.8 all but about 2 in 10,000 do), so with all postings ordered from
       rare to frequent it meets within the first ``coordinates - matches + 1`` of both.
       Longer lists, such as those of passages that many documents quote, are skipped.
    3. Lists with the same smallest member are merged, which brings a group of copies
       together a few times and not once per coordinate.
    4. Groups are dealt out as blocks of ``block`` documents, each with the group's smallest one.
       Inside a block, collisions are counted and links confirmed on full sets.
    5. Documents not yet connected to the smallest one are compared with the whole group, as
       pairs of blocks.  In a group of copies these are few, so most texts are sent once.

    A null or blank text has no shingles and links with nothing.  Rows with a null id are
    returned with a null ``component_id`` and kept.  Rows that share an id count as one
    document.  Other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    columns = "n_shingles long, total long, fold long, signature array<int>"
    found = stored(map_texts(texts, _described(words, coordinates), columns), "signatures")
    sets = (
        found.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("total", "fold", "n_shingles")
        .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
        .select("total", "fold", "n_shingles", F.col("first.doc_id").alias("first"), "first.signature")
    )
    sets = stored(sets, "shingle-sets")

    posts = sets.select("first", F.posexplode("signature").alias("at", "value")).select(
        "first", (F.col("at") * F.lit(2**32) + F.col("value")).alias("post")
    )
    lists = posts.groupBy("post").agg(F.count("*").alias("n"), F.min("first").alias("hub")).filter("n > 1")
    # Postings of one document only sort first and use up the prefix without a partner.
    prefix = F.greatest(F.lit(0), F.size("shared") - F.lit(matches - 1))
    members = (
        posts.join(lists, "post")
        .groupBy("first")
        .agg(F.sort_array(F.collect_list(F.struct("n", "post", "hub"))).alias("shared"))
        .select("first", F.explode(F.array_distinct(F.slice("shared", F.lit(1), prefix)["hub"])).alias("hub"))
    )
    members = stored(members.withColumnRenamed("first", "doc_id"), "postings")
    # Few documents have candidates.  A filter of bounded size spares the others' texts the shuffle.
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("mark")
    marks = members.select(mark).distinct()
    texts = texts.select("*", mark).join(F.broadcast(marks), "mark", "left_semi").drop("mark")
    how = words, percent, coordinates, matches
    first = blocks_of(members, block).withColumn("side", F.lit(None).cast("int")).join(texts, "doc_id")
    inside = first.groupBy("hub", "block").applyInArrow(_within(*how), _INSIDE)
    inside = stored(inside, "links-within-blocks")
    reached = inside.filter("reached is not null").groupBy("hub", F.col("a").alias("doc_id")).agg(F.max("reached").alias("reached"))
    across = open_pairs(reached, block).join(texts, "doc_id").groupBy("hub", "low", "high").applyInArrow(_between(*how), _ACROSS)
    links = inside.filter("reached is null").select("a", "b").union(across)
    component = connected_components(links).withColumnRenamed("id", "first")
    return (
        found.drop("signature")
        .join(sets.drop("signature"), ["total", "fold", "n_shingles"], "left")
        .join(component, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
