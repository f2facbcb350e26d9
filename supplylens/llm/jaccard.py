"""Near-duplicate documents by a chosen-path join on shared five-word shingles.

In each run, every document follows the few of its shingles that a random function picks, and
meets in a bucket those that share one. Every bucket is split by further shingles, large ones
twice, unless their members are so alike that they stay together; what is left is compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm import bitfilter
from supplylens.llm.components import connected_components
from supplylens.llm.storage import stored
from supplylens.llm.wordhash import BASE, mix, prefix_sums, run_hashes, word_hashes

#: Expected shingles that a document follows in one run, by level.
PICKS = (1.25, 3, 3)
LEVELS = len(PICKS)
SMALL_BUCKET = 64
BLOCK = 512
FILTER_BITS = 23


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words; a shorter text is one shingle, one without words has none."""
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def picked(shingles: np.ndarray, factor: np.uint64, level: int) -> np.ndarray:
    """The shingles that a document follows at a level; similar documents mostly pick alike.

    Shingles are spread evenly over all 64-bit values, and so are their products with an odd
    ``factor``, which orders them anew in each run.
    """
    return shingles[shingles * factor < np.uint64(min(2**64 - 1, int(PICKS[level] / len(shingles) * 2**64)))]


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, length: int = 5, runs: int = 10) -> DataFrame:
    """Classes of documents joined by a Jaccard similarity of at least ``similarity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are sets of their
    runs of ``length`` words. Two texts at the threshold miss each other in one run with a
    probability of about 0.4, so in ten runs almost never; all that meet are compared exactly.

    Returns for each row ``doc_id``, ``class_id``, the least id of its class, and ``links``,
    how many other texts of the class reach the similarity. Texts with the same words are one
    text; so are rows with the same id. A text without words is alone, and so is a null id
    unless another document has the same words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")

    factors = (mix(np.arange(1, runs * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)).reshape(runs, LEVELS)
    run_type = pa.struct([("start", pa.list_(pa.int64())), ("further", pa.list_(pa.list_(pa.int32())))])

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in word_hashes(text.as_py() for text in batch["text"]):
                if not len(words):
                    rows.append((None, None, None))
                    continue
                whole = np.array([prefix_sums(words)[-1], prefix_sums(mix(words + BASE))[-1]]).view(np.int64).tolist()
                shingles = shingle_set(words, length)
                followed = [
                    {
                        "start": picked(shingles, own[0], 0).view(np.int64).tolist(),
                        "further": [picked(shingles, own[k], k).astype(np.int32).tolist() for k in range(1, LEVELS)],
                    }
                    for own in factors
                ]
                rows.append((*whole, followed))
            if rows:
                text_a, text_b, followed = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(text_a, pa.int64()), pa.array(text_b, pa.int64()), pa.array(followed, pa.list_(run_type))],
                    ["doc_id", "text_a", "text_b", "runs"],
                )

    read = stored(docs.mapInArrow(paths, f"doc_id {id_type}, text_a long, text_b long, runs array<struct<start: array<long>, further: array<array<int>>>>"), "paths")
    texts = stored(
        read.where("text_a IS NOT NULL").groupBy("text_a", "text_b").agg(F.min("doc_id").alias("node"), F.min("runs").alias("runs")),
        "texts",
    )
    buckets = stored(_distinct_buckets(_leaves(texts)), "buckets")
    wanted = bitfilter.build(buckets, F.xxhash64("node"), FILTER_BITS)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[bitfilter.contains(wanted, batch["hashed"].to_numpy(np.int64).view(np.uint64))]
            shingles = [np.unique(shingle_set(w, length).astype(np.int32)) for w in word_hashes(batch["text"])]
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": pd.Series(shingles, index=batch.index, dtype=object)})

    shingles = stored(
        docs.where("doc_id IS NOT NULL")
        .withColumn("hashed", F.xxhash64("doc_id"))
        .mapInPandas(sets, f"node {id_type}, shingles array<int>"),
        "shingles",
    )
    links = _compare(buckets, shingles, _forest(similarity), f"a {id_type}, b {id_type}")
    classes = stored(connected_components(links), "classes")
    members = classes.select(F.col("component").alias("bucket"), "node").join(classes.groupBy(F.col("component").alias("bucket")).agg(F.count("*").alias("size")), "bucket")
    degrees = _compare(members, shingles, _degrees(similarity), f"node {id_type}, links long").groupBy("node").agg(F.sum("links").alias("links"))
    linked = texts.select("text_a", "text_b", "node").join(classes, "node", "left").join(degrees, "node", "left")
    return read.select("doc_id", "text_a", "text_b").join(linked, ["text_a", "text_b"], "left").select(
        "doc_id",
        F.coalesce("component", "node", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


def _leaves(texts: DataFrame) -> DataFrame:
    """(``bucket``, ``node``, ``size``) of the buckets to compare."""
    rows = (
        texts.where("node IS NOT NULL")
        .select("node", F.posexplode("runs").alias("run", "path"))
        .select("node", "run", F.explode("path.start").alias("shingle"), F.col("path.further").alias("further"))
        .select("node", F.xxhash64("run", "shingle").alias("bucket"), "further")
    )
    leaves = []
    for level in range(LEVELS):
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        rows = stored(rows.join(sizes, "bucket"), "buckets")
        if level == LEVELS - 1:
            leaves.append(rows.select("bucket", "node", "size"))
            break
        if level:
            leaves.append(rows.where(F.col("size") <= SMALL_BUCKET).select("bucket", "node", "size"))
            rows = rows.where(F.col("size") > SMALL_BUCKET)
        # Where over half of a large bucket have the same least shingle among those that they would
        # follow next, its members are alike; splitting would only lose links.
        alike = (
            rows.where(F.col("size") > SMALL_BUCKET)
            .groupBy("bucket", "size", F.array_min(F.col("further")[level]).alias("least"))
            .count()
            .where("least IS NOT NULL AND count * 2 > size")
            .select("bucket")
        )
        leaves.append(rows.join(alike, "bucket", "left_semi").select("bucket", "node", "size"))
        rows = (
            rows.join(alike, "bucket", "left_anti")
            .select("node", "bucket", F.explode(F.col("further")[level]).alias("shingle"), "further")
            .select("node", F.xxhash64("bucket", "shingle").alias("bucket"), "further")
        )
    return functools.reduce(DataFrame.union, leaves)


def _distinct_buckets(leaves: DataFrame) -> DataFrame:
    """One of the buckets that have the same members; similar documents meet in many."""
    leaves = stored(leaves, "leaves")
    same = leaves.groupBy("bucket", "size").agg(
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y")
    )
    kept = same.groupBy("size", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket")
    return leaves.join(kept, "bucket", "left_semi")


def _compare(members: DataFrame, shingles: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to the sets of each bucket, large buckets in pairs of blocks of bounded size."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(F.lit(2), "node"), blocks).cast("int")
    return (
        members.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .select("bucket", "node", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .join(shingles, "node")
        .groupBy("bucket", "first", "second")
        .applyInPandas(function, schema)
    )


def similar_rows(group: pd.DataFrame, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a pair of blocks, the later rows that are similar; within one block, or across."""
    sizes = group["shingles"].map(len).to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, places = np.unique(np.concatenate(group["shingles"].to_numpy()), return_inverse=True)
    has = np.zeros(len(values), dtype=np.int32)
    own = group["own"].to_numpy()
    across = group["first"].iloc[0] != group["second"].iloc[0]
    for i in range(len(group) - 1):
        mine = places[starts[i] : starts[i] + sizes[i]]
        has[mine] = 1
        rest = places[starts[i + 1] :]
        shared = np.add.reduceat(has[rest], starts[i + 1 :] - starts[i + 1])
        has[mine] = 0
        near = shared >= similarity * (sizes[i] + sizes[i + 1 :] - shared) - 1e-9
        if across:
            near &= own[i + 1 :] != own[i]
        yield i, i + 1 + np.flatnonzero(near)


def _forest(similarity: float):
    """Links that connect whatever is similar in a bucket, fewer than it has members."""

    def forest(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        nodes, tree, links = group["node"].to_numpy(), np.arange(len(group)), []
        for i, near in similar_rows(group, similarity):
            trees, first = np.unique(tree[near], return_index=True)
            for other, j in zip(trees, near[first], strict=True):
                if other != tree[i]:
                    links.append((nodes[i], nodes[j]))
                    tree[tree == other] = tree[i]
        return pd.DataFrame(links, columns=["a", "b"])

    return forest


def _degrees(similarity: float):
    """How many similar rows each row of a bucket has."""

    def degrees(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        counts = np.zeros(len(group), dtype=np.int64)
        for i, near in similar_rows(group, similarity):
            counts[i] += len(near)
            counts[near] += 1
        return pd.DataFrame({"node": group["node"], "links": counts})

    return degrees
