"""Language identification with string kernels.

Two texts are compared by the character n-grams (one to three characters) that both have,
over the geometric mean of how many each has. Kernel ridge regression, one output for each
language against the rest, is fitted on the kernel values with a few landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_BITS = 12
WINDOW = 4000
WINDOWS_AT_ONCE = 256


def presence(windows: list[np.ndarray]) -> np.ndarray:
    """A row for each window of character codes: which hashed n-grams it has, scaled to length 1."""
    found = np.zeros((len(windows), 1 << GRAM_BITS), dtype=np.float32)
    for row, codes in zip(found, windows, strict=True):
        grams = codes
        for _ in range(3):
            row[(grams * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS)] = 1
            grams = grams[:-1] * np.uint32(69069) + codes[len(codes) - len(grams) + 1 :] + np.uint32(1)
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def windows_of(text: str) -> list[np.ndarray]:
    """The whole text in lower case, as character codes in windows of at most WINDOW."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    return [codes[i : i + WINDOW] for i in range(0, len(codes), WINDOW)]


@dataclass
class KernelClassifier:
    """Landmark texts and, for each language, the weights of the kernel values with them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def outputs(self, grams: np.ndarray) -> np.ndarray:
        kernel = grams @ self.landmarks.T
        return kernel @ self.weights[:-1] + self.weights[-1]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text; the outputs of a text's windows are averaged by length."""
        totals = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts))
        pending: list[tuple[int, np.ndarray]] = []

        def flush() -> None:
            if pending:
                rows, windows = [i for i, _ in pending], [w for _, w in pending]
                lengths = np.array([len(w) for w in windows], dtype=np.float64)
                np.add.at(totals, rows, self.outputs(presence(windows)) * lengths[:, None])
                np.add.at(sizes, rows, lengths)
                pending.clear()

        for i, text in enumerate(texts):
            if self.languages and text and any(map(str.isalpha, text)):
                for window in windows_of(text):
                    pending.append((i, window))
                    if len(pending) == WINDOWS_AT_ONCE:
                        flush()
        flush()
        best = totals.argmax(1) if self.languages else sizes
        return [
            (self.languages[b], float(np.clip(totals[i, b] / sizes[i], 0, 1))) if sizes[i] else ("und", 0.0)
            for i, b in enumerate(best)
        ]


def fit_languages(
    labelled: DataFrame, per_language: int = 400, landmarks: int = 160, ridge: float = 1e-3, seed: int = 5
) -> KernelClassifier:
    """Fit on ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    The documents are chosen by a hash of their text, and one window of each comes to the
    driver. Rows with a null in either column or without a letter are left out.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return KernelClassifier([], np.empty((0, 1 << GRAM_BITS), np.float32), np.empty((1, 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.5 * per_language / n))]), F.col("lang"))
    hashed = F.xxhash64(F.lit(seed), "text")
    length = F.length("text")
    start = F.floor(F.pmod(hashed, F.greatest(F.ceil(length / WINDOW), F.lit(1)))) * WINDOW + 1
    sample = (
        rows.where(F.pmod(hashed, F.lit(1_000_000)) < share * 1_000_000)
        .select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
        .limit(2 * per_language * len(languages))
        .toPandas()
        .sort_values(["lang", "text"])
    )
    sample = sample[[any(map(str.isalpha, t)) for t in sample["text"]]]
    random = np.random.default_rng(seed)
    sample = sample.iloc[random.permutation(len(sample))].groupby("lang").head(per_language)
    grams = presence([windows_of(t)[0] for t in sample["text"]])
    marks = grams[: min(landmarks, len(grams))]
    wanted = (sample["lang"].to_numpy()[:, None] == np.array(languages)[None, :]).astype(np.float64)
    # Nystroem features are the kernel values times the inverse root of the landmarks' own
    # kernel; the root is then folded into the weights.
    values, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = axes / np.sqrt(np.maximum(values, 1e-6))
    features = (grams @ marks.T) @ root
    centre, mean = features.mean(0), wanted.mean(0)
    centred = features - centre
    solved = np.linalg.solve(
        centred.T @ centred + ridge * len(grams) * np.eye(len(marks)), centred.T @ (wanted - mean)
    )
    return KernelClassifier(languages, marks, np.vstack([root @ solved, mean - centre @ solved]))


def identify_languages(docs: DataFrame, model: KernelClassifier) -> DataFrame:
    """``docs`` with ``language``, a struct of ``lang`` and ``score`` (0 to 1), of each whole text.

    ``und`` with score 0 stands for a null text, one without a letter, or a model without
    languages. One pass without a shuffle; an existing column of that name is replaced.
    """

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.predict(list(texts)), columns=["lang", "score"])

    return docs.withColumn("language", identified("text"))
