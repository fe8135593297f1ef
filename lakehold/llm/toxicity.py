"""A toxicity classifier with counterfactual regularisation.

Logistic regression on the words of a text and their beginnings (which carry the stem
in inflecting and compounding languages). Words that merely name a group of people
often stand in toxic text, and a plain classifier then rejects neutral mentions too.
So the identity terms of labelled texts are swapped for others, and training penalises
the change of score that this causes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakehold.llm.text import stored

#: Labelled rows to learn from, at most: the first by a hash of their keys.
SAMPLE = 20_000
#: Features of the model, at most; the size of the driver's share of the work follows from both.
FEATURES = 20_000
#: Feature numbers of all learned texts together, about 400 MB on the driver. Beyond it, fewer texts are learned from.
NUMBERS = 10_000_000
#: Features that are rarer in the sample, or less linked to the label (chi-square), are left out.
LEAST_TEXTS, LEAST_CHI2 = 5, 12.0
PREFIXES = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")

#: Names of groups of people, by kind; a term is swapped for another of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "heterosexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("mexican", "american", "chinese", "indian", "german", "french", "russian", "turkish"),
    ("old", "young", "elderly", "teenage"),
    ("deaf", "blind", "disabled", "autistic"),
)
KINDS = {term: kind for kind in IDENTITY_TERMS for term in kind}


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = features(words(text))
        z = self.bias + sum(self.weights[f] for f in found & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def features(found: set[str]) -> set[str]:
    """Whole words, and word beginnings marked by a dash."""
    out = set(found)
    for n in PREFIXES:
        out.update([w[:n] + "-" for w in found if len(w) >= n])
    return out


def swapped(found: set[str], seed: int) -> set[str]:
    """The words with every identity term replaced by another of its kind."""
    out = found - KINDS.keys()
    for term in sorted(found & KINDS.keys()):
        others = [t for t in KINDS[term] if t != term]
        out.add(others[zlib.crc32(f"{seed}{term}".encode()) % len(others)])
    return out


def _explode_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(pdf["text"], pdf["toxic"], strict=True):
            for f in features(words(text)):
                counts.setdefault(f, [0, 0])[int(toxic)] += 1
        yield pd.DataFrame([(f, a, b) for f, (a, b) in counts.items()], columns=["feature", "clean", "toxic"])


def _index(vocabulary: dict[str, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = lambda found: sorted(vocabulary[f] for f in features(found) & vocabulary.keys())
        for pdf in batches:
            rows = []
            for key, text, toxic in zip(pdf["id"], pdf["text"], pdf["toxic"], strict=True):
                found = words(text)
                rows.append((key, int(toxic), ids(found), ids(swapped(found, zlib.crc32(key.encode()))) if found & KINDS.keys() else None))
            yield pd.DataFrame(rows, columns=["id", "toxic", "own", "other"])

    return run


def fit(own: list[np.ndarray], toxic: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], n_features: int, penalty: float = 1.0, ridge: float = 2e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise log loss, a ridge, and ``penalty`` times the mean squared change of score between ``pairs``."""
    def sparse(rows):
        rows = list(rows)
        lengths = np.array([len(r) for r in rows], np.int64)
        return np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(rows)), lengths), len(rows)

    times = lambda x, w: np.bincount(x[1], w[x[0]], x[2])
    back = lambda x, r: np.bincount(x[0], r[x[1]], n_features)
    x, before, after = sparse(own), sparse(a for a, _ in pairs), sparse(b for _, b in pairs)
    w, bias = np.zeros(n_features), float(np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3)))
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):  # Adam, on all rows at once
        error = 1 / (1 + np.exp(-np.clip(times(x, w) + bias, -30, 30))) - toxic
        gradient = back(x, error) / len(toxic) + ridge * w
        if pairs:
            change = times(before, w) - times(after, w)
            gradient += 2 * penalty * (back(before, change) - back(after, change)) / len(pairs)
        g = np.append(gradient, error.mean())
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", penalty: float = 1.0) -> Model:
    """Learn from labelled texts (``toxic`` 1 or 0; others are left out), ``SAMPLE`` of them at most.

    Features are chosen by Spark; the driver gets each text's feature numbers only, about ``NUMBERS`` of them at most. Without a
    labelled row, or with one kind of label alone, every text scores that label's share.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    sample = stored(spark, rows, "labelled-texts")
    counts = sample.mapInPandas(_explode_features, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("b"), F.sum("toxic").alias("a"))
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n0, n1 = n.get(0, 0), n.get(1, 0)
    if not n0 or not n1:
        share = (n1 + 0.5) / (n0 + n1 + 1) if n1 or n0 else 0.1
        return Model({}, float(np.log(share / (1 - share))))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    chi2 = (n0 + n1) * F.pow(a * (n0 - b) - b * (n1 - a), F.lit(2)) / (F.lit(float(n0) * n1) * (a + b) * (n0 + n1 - a - b + 1e-9))
    known = list(KINDS)
    chosen = counts.withColumn("chi2", chi2).where(((a + b >= LEAST_TEXTS) & (F.col("chi2") >= LEAST_CHI2)) | F.col("feature").isin(known))
    names = [r["feature"] for r in chosen.orderBy(F.desc("chi2"), "feature").limit(FEATURES).collect()]
    names = list(dict.fromkeys([*names, *known]))
    indexed = stored(spark, sample.mapInPandas(_index({f: i for i, f in enumerate(names)}), "id string, toxic int, own array<int>, other array<int>"), "labelled-features")
    total = indexed.agg(F.sum(F.size("own") + F.coalesce(F.size("other"), F.lit(0)))).first()[0]
    # Texts are left out by a hash of their keys, so that reruns learn from the same ones.
    table = indexed.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total))) < NUMBERS).select("toxic", "own", "other").collect()
    own = [np.asarray(r["own"], np.int64) for r in table]
    pairs = [(np.asarray(r["own"], np.int64), np.asarray(r["other"], np.int64)) for r in table if r["other"] is not None]
    w, bias = fit(own, np.array([r["toxic"] for r in table], float), pairs, len(names), penalty)
    return Model({f: float(x) for f, x in zip(names, w, strict=True) if abs(x) > 1e-4}, bias)


def held_out(key: Column) -> Column:
    """Whether a row's labels are kept from learning: the remainder 2 of its key's checksum by 4."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sampled_labels(labels: DataFrame, documents: DataFrame, key: str = "doc_id", toxic: str = "toxic") -> DataFrame:
    """The labelled documents to learn from: never held-out ones, and ``SAMPLE`` at most."""
    usable = labels.where(F.col(key).isNotNull() & F.col(toxic).isin(0, 1) & ~held_out(F.col(key))).select(key, toxic)
    few = usable.orderBy(F.xxhash64(key), key).limit(SAMPLE).withColumnRenamed(toxic, "_toxic")
    return documents.select(key, "text").join(F.broadcast(few), key).withColumnRenamed("_toxic", "toxic")


def score_toxicity(documents: DataFrame, model: Model, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every whole text.

    Null and empty texts get the score of a text without known words. Input columns with these
    names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("score", "predicted")]

    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    scored = documents.select(*kept, F.pandas_udf(scores, DoubleType())(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
