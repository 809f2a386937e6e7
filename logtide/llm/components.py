"""Connected components of a link table, entirely as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two long columns; direction, repeats, self-links and nulls do not
    matter.  Returns ``id`` and ``component`` for every node that has a link to another
    node and is not the smallest of its component; an empty table gives an empty one.

    Alternates the large-star and small-star steps, which turn any graph into one star
    per component in a logarithmic number of rounds.  Each step needs only minima per
    node, so a node with very many links is aggregated before it is shuffled, and the
    joins are of the kind whose hot keys Spark splits at run time.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    links = stored(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
