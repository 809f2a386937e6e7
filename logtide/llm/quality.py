"""Quality of documents: evidence of the text, shrunk towards that of its site."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.storage import stored
from logtide.llm.texts import map_texts

#: Words in a stretch whose worst values count beside those of the whole text.
STRETCH = 60


def _signs(words: list[str]) -> list[float]:
    joined = " ".join(words)
    n, size = len(words), max(len(joined), 1)
    letters = joined.encode("utf-8", "replace").translate(None, _PLAIN)
    upper = sum(map(str.isupper, words))
    return [
        max(Counter(words).values()) / n,
        len(set(words)) / n,
        len(letters) / size,
        upper / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        (size - n) / n / 10,
    ]


#: Bytes of ordinary prose: letters, digits, white space and common punctuation.
_PLAIN = bytes([*range(128, 256), *range(48, 58), *range(65, 91), *range(97, 123)]) + b" \t\r\n.,;:'\"()-?"


def features(text: str | None) -> list[float]:
    """Repetition, variety, odd signs, capitals and word length, of the whole and at worst."""
    words = (text or "").split()
    if not words:
        return [0.0] * 19
    whole = _signs(words)
    parts = np.array([_signs(words[i : i + STRETCH]) for i in range(0, max(1, len(words) - STRETCH // 2), STRETCH)])
    return [*whole, *parts.max(axis=0), *parts.min(axis=0), np.log(len(words)) / 10]


def fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 25) -> tuple[np.ndarray, ...]:
    """Logistic regression on standardised features and their squares, by Newton's method."""
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    x = expanded(rows, mean, spread)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - penalty * len(x) * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * len(x) * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return mean, spread, weights


def expanded(rows: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    z = np.clip((rows - mean) / spread, -8, 8)
    return np.hstack([np.ones((len(z), 1)), z, z * z])


def _logit(chance: Column) -> Column:
    held = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(held / (1 - held))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: tuple[str, ...] = ("source", "lang"),
    label_col: str = "quality",
    sample: int = 20_000,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Score every document and decide whether to keep it.

    Returns ``doc_id``, ``evidence`` (probability of good quality from the text alone), ``prior``
    (what its site suggests), ``score`` (both combined), the columns ``carried`` of ``docs`` and
    ``kept`` (``score`` is at least ``threshold``).

    * Evidence: a logistic regression on signs of repetition, odd characters and capitals,
      fitted on about ``sample`` rows of ``labels`` (1: good), chosen by a hash of their id.
    * Prior: ``levels`` names columns from the host down to the path.  Each group's mean evidence
      is shrunk towards that of the level above, the top one towards the global mean.  The
      strength of the shrinkage is estimated from how much the groups of a level differ.  A
      document's own evidence is left out of its prior.

    Groups are summed before they are shuffled, so a host with a third of all rows is no burden.
    A null or empty text is scored as a text without words; null hosts and paths form a group
    of their own.  If labels of only one kind exist, the evidence is their mean.  Each row counts
    for itself, also where ids repeat or are null; further columns are ignored.
    """
    sites = {
        f"site{i}": F.concat_ws("\x1f", *(F.coalesce(docs[c].cast("string"), F.lit("\x00")) for c in levels[: i + 1]))
        for i in range(len(levels))
    }
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"), *(c.alias(n) for n, c in sites.items()), *carried
    )
    known = labels.select(labels[id_col].cast("long").alias("doc_id"), labels[label_col].cast("double").alias("label"))
    known = known.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, sample / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < int(share * 2**20))
    described = map_texts(
        texts.select("doc_id", "text").join(known, "doc_id"),
        lambda rows: {"features": [features(t) for t in rows]},
        "features array<double>",
    )
    fitted = described.select("features", "label").toPandas()  # bounded by ``sample``
    mean, spread, weights = np.zeros(19), np.ones(19), np.zeros(39)
    if fitted["label"].nunique() > 1:
        mean, spread, weights = fit(np.stack(fitted["features"]), fitted["label"].to_numpy())
    elif len(fitted):
        weights[0] = 10 * (2 * fitted["label"].iloc[0] - 1)

    def evidence(rows: list[str | None]) -> dict[str, list]:
        x = expanded(np.array([features(t) for t in rows]), mean, spread)
        return {"evidence": (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))).tolist()}

    scored = stored(map_texts(texts, evidence, "evidence double"), "evidence")
    total = scored.agg(F.avg("evidence").alias("mean"), F.variance("evidence").alias("noise")).first()
    overall = min(max(total["mean"] or 0.5, 1e-6), 1 - 1e-6)
    noise = total["noise"] or 0.0

    sites = list(sites)
    for i, site in enumerate(sites):
        groups = scored.groupBy(*sites[max(0, i - 1) : i + 1]).agg(F.count("*").alias("n"), F.sum("evidence").alias("sum"))
        groups = groups.join(above, sites[i - 1]) if i else groups.withColumn("centre", F.lit(overall))
        # Variance between groups beyond what their sizes explain, by the method of moments.
        off = F.col("sum") / F.col("n") - F.col("centre")
        between = groups.agg((F.sum(F.col("n") * off * off) - noise * F.count("*")) / F.sum("n")).first()[0]
        strength = min(max(noise / max(between or 0.0, 1e-9), 1.0), 1e9)
        above = groups.select(site, ((F.col("sum") + strength * F.col("centre")) / (F.col("n") + strength)).alias("centre"))
    others = (F.col("sum") - F.col("evidence") + strength * F.col("centre")) / (F.col("n") - 1 + strength)
    joined = scored.join(groups.select(site, "n", "sum", "centre"), site).withColumn("prior", others)
    log_odds = _logit(F.col("evidence")) + _logit(F.col("prior")) - float(np.log(overall / (1 - overall)))
    return joined.select("doc_id", "evidence", "prior", (1 / (1 + F.exp(-log_odds))).alias("score"), *carried).withColumn(
        "kept", F.col("score") >= threshold
    )
