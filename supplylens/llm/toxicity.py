"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for each, whose products are
the weights of pairs of terms, so that two words can count more together than alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.wordhash import word_hashes

BUCKET_BITS = 20


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of terms of <vector, vector>)."""

    buckets: np.ndarray  # the sorted hash buckets that have weights
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def features(self, words: np.ndarray) -> np.ndarray:
        """Which of the model's terms a text has."""
        found = np.unique(words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        at = np.searchsorted(self.buckets, found)
        at[at == len(self.buckets)] = 0
        return at[self.buckets[at] == found] if len(self.buckets) else at[:0]

    def score(self, words: np.ndarray) -> float:
        terms = self.features(words)
        v = self.vectors[terms]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[terms].sum() + pairs, -30, 30))))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 16_000,
    terms: int = 2048,
    factors: int = 8,
    epochs: int = 30,
    seed: int = 11,
) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are left out.
    Only the sample's ids are broadcast, and only its hashed terms come to the driver. Without
    a labelled document every text scores 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    share = sample_rows / max(1, known.count())
    picked = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = F.broadcast(known.where(picked).limit(sample_rows))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(w >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for w in word_hashes(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "found": pd.Series(found, index=batch.index, dtype=object)})

    rows = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .mapInPandas(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic double, found array<int>")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    if not len(rows):
        return FactorizationMachine(np.empty(0, np.int64), 0.0, np.empty(0), np.empty((0, factors)))
    toxic = rows["toxic"].to_numpy(np.float64)
    sizes = rows["found"].map(len).to_numpy()
    places = np.concatenate(rows.pop("found").to_numpy())
    buckets = _telling_buckets(places, np.repeat(toxic, sizes), toxic.mean(), terms)
    present = np.zeros((len(rows), len(buckets)), dtype=np.uint8)
    at = np.searchsorted(buckets, places)
    at[at == len(buckets)] = 0
    hit = buckets[at] == places if len(buckets) else np.zeros(len(places), bool)
    present[np.repeat(np.arange(len(rows)), sizes)[hit], at[hit]] = 1
    return _descend(buckets, present, toxic.astype(np.float32), factors, epochs, seed)


def _telling_buckets(places: np.ndarray, toxic: np.ndarray, mean: float, most: int) -> np.ndarray:
    """The buckets whose share of toxic documents is furthest from the mean, in standard errors."""
    seen = np.bincount(places, minlength=1 << BUCKET_BITS)
    bad = np.bincount(places, weights=toxic, minlength=1 << BUCKET_BITS)
    error = np.sqrt(np.maximum(seen * mean * (1 - mean), 1e-9))
    distance = np.where(seen >= 5, np.abs(bad - seen * mean) / error, 0)
    best = np.argsort(-distance, kind="stable")[:most]
    return np.sort(best[distance[best] > 5])


def _descend(buckets, x, y, factors, epochs, seed, rate=0.05, decay=0.002) -> FactorizationMachine:
    """Adam on the logistic loss with squared penalties, in batches of 256 documents."""
    random = np.random.default_rng(seed)
    n = len(buckets)
    bias, w, v = np.zeros(1), np.zeros(n), random.normal(0, 0.01, (n, factors))
    parameters = [bias, w, v]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for i in range(0, len(x), 256):
            rows = order[i : i + 256]
            xb = x[rows].astype(np.float64)
            sums = xb @ v
            raw = bias + xb @ w + 0.5 * (sums**2 - xb @ v**2).sum(1)
            loss = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[rows]) / len(rows)
            slopes = [
                np.array([loss.sum()]),
                xb.T @ loss + decay * w / 10,
                xb.T @ (loss[:, None] * sums) - v * (xb.T @ loss)[:, None] + decay * v,
            ]
            step += 1
            for p, g, m, s in zip(parameters, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(buckets, float(bias[0]), w, v)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of each whole text; one pass without a shuffle.

    A null or empty text has no terms and gets the score of the bias alone. An existing column
    of that name is replaced; every other column is kept.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(words) for words in word_hashes(texts)], dtype="float64")

    return docs.withColumn("toxicity", scored("text"))
