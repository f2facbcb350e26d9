"""Search for benchmark passages in documents with spaced seeds.

A seed is a run of words of which a fixed mask looks only at some, so it also matches where a
word in between was replaced. Equal seeds are joined; then the words around them are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm import bitfilter
from supplylens.llm.storage import stored
from supplylens.llm.wordhash import BASE, mix, word_hashes

#: 1 marks the words that a seed compares. In 13 words with any two replaced, one of them matches.
MASKS = ("11111", "1101011", "110010011")
FILTER_BITS = 22


def seed_hashes(words: np.ndarray, masks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position of the first word) of every seed of a text."""
    hashes, places = [], []
    for number, mask in enumerate(masks):
        count = max(0, len(words) - len(mask) + 1)
        total = np.full(count, number + 1, dtype=np.uint64)
        for k in np.flatnonzero(np.array(list(mask)) == "1"):
            total = total * BASE + words[k : k + count]
        hashes.append(mix(total))
        places.append(np.arange(count))
    return np.concatenate(hashes), np.concatenate(places)


def longest_overlap(equal: np.ndarray, mismatches_in: int = 5) -> tuple[int, int]:
    """(start, length) of the longest run in which at most one word in ``mismatches_in`` differs."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, 1 - mismatches_in))])
    best_after = np.maximum.accumulate(sums[::-1])[::-1]
    # best_after never rises, so the last place that still reaches each start is found by search.
    ends = len(sums) - 1 - np.searchsorted(best_after[::-1], sums, side="left")
    lengths = ends - np.arange(len(sums))
    start = int(lengths.argmax())
    return start, int(lengths[start])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, masks: Sequence[str] = MASKS) -> DataFrame:
    """Where documents repeat benchmark passages, also with some words replaced.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. An overlap counts from ``min_words`` words, or a shorter item's whole
    length, if at least four in five of its words agree. Items with fewer words than the
    shortest mask are too short to tell and are not searched, nor are null texts. Of items with
    under 13 words, exact repeats are always found, but not every one with a word replaced.

    Returns the longest overlap of each document and item: ``doc_id``, ``item_id``,
    ``first_word`` in the document, ``words`` and ``equal_words``. Repeated rows count once.

    Bit sets of fixed size, built from the benchmark's seeds, drop the seeds of the documents
    that can't match before the join, so only passages around possible hits are shuffled.
    """
    shortest, longest = min(map(len, masks)), max(map(len, masks))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()

    def item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [w.view(np.int64) for w in word_hashes(batch["text"])]
            items = pd.DataFrame({"item_id": batch["item_id"], "item": pd.Series(words, index=batch.index, dtype=object)})
            yield items[items["item"].map(len) >= shortest]

    def item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, words in zip(batch["item_id"], batch["item"], strict=True):
                hashes, places = seed_hashes(np.asarray(words).view(np.uint64), masks)
                yield pd.DataFrame(
                    {"item_id": item_id, "seed": hashes.view(np.int64), "again": mix(hashes).view(np.int64), "item_place": places}
                )

    items = stored(
        benchmark.select("item_id", "text").mapInPandas(item_words, f"item_id {item_type}, item array<long>").dropDuplicates(["item_id"]),
        "benchmark-words",
    )
    seeds = stored(items.mapInPandas(item_seeds, f"item_id {item_type}, seed long, again long, item_place long"), "benchmark-seeds")
    # Two bits for each seed let far fewer others through than one.
    found, found_again = (bitfilter.build(seeds, F.col(c), FILTER_BITS) for c in ("seed", "again"))
    reach = items.agg(F.max(F.size("item"))).first()[0] or 0

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The words around possible hits; hits whose surroundings meet share a passage."""
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch["doc_id"], word_hashes(batch["text"]), strict=True):
                hashes, places = seed_hashes(words, masks)
                hit = np.flatnonzero(bitfilter.contains(found, hashes))
                hit = hit[bitfilter.contains(found_again, mix(hashes[hit]))]
                if not len(hit):
                    continue
                hit = hit[np.argsort(places[hit], kind="stable")]
                for group in np.split(hit, np.flatnonzero(np.diff(places[hit]) > 2 * reach) + 1):
                    start = max(0, places[group[0]] - reach)
                    around = words[start : places[group[-1]] + longest + reach]
                    rows.append((doc_id, start, around.view(np.int64), hashes[group].view(np.int64), places[group] - start))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "words", "seeds", "places"])

    near = stored(
        docs.select("doc_id", "text")
        .mapInPandas(passages, f"doc_id {id_type}, start long, words array<long>, seeds array<long>, places array<long>")
        .withColumn("passage", F.xxhash64("doc_id", "start", "words")),
        "passages",
    )
    hits = near.select("passage", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "passage", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place")
    )
    aligned = (
        hits.join(seeds, "seed")
        .select("passage", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )

    @F.pandas_udf("first long, words long, equal_words long")
    def compared(texts: pd.Series, wanted: pd.Series, shifts: pd.Series) -> pd.DataFrame:
        rows = []
        for words, item, shift in zip(texts, wanted, shifts, strict=True):
            start, end = max(0, shift), min(len(words), shift + len(item))
            equal = words[start:end] == item[start - shift : end - shift]
            first, length = longest_overlap(equal)
            enough = length >= min(min_words, len(item))
            rows.append((start + first, length if enough else 0, int(equal[first : first + length].sum())))
        return pd.DataFrame(rows, columns=["first", "words", "equal_words"])

    return (
        aligned.join(near.select("passage", "doc_id", "start", "words").dropDuplicates(["passage"]), "passage")
        .join(items, "item_id")
        .select("doc_id", "item_id", "start", compared("words", "item", "shift").alias("overlap"))
        .where("overlap.words > 0")
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(
                F.struct(
                    F.col("overlap.words").alias("words"),
                    F.col("overlap.equal_words").alias("equal_words"),
                    (F.col("start") + F.col("overlap.first")).alias("first_word"),
                )
            ).alias("best")
        )
        .select("doc_id", "item_id", "best.first_word", "best.words", "best.equal_words")
    )
