"""Removal of lines that repeat an earlier line, exactly or but for one word.

Each line stands for itself and for every way of leaving out one of its words. Two lines that
differ by one inserted, deleted or replaced word then have such a variant in common, so equal
variants are joined instead of comparing lines with each other. Short lines, such as those of
menus and footers, only count as repeated together with a neighbouring line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm import bitfilter
from supplylens.llm.storage import stored
from supplylens.llm.wordhash import INVERSES, hash_chunks, mix, prefix_sums

FILTER_BITS = 23

#: Columns with the hashes of a line's halves, for each length that the other line may have.
ENDS = ["first", "last", "shorter_first", "shorter_last"]


class Lines:
    """The lines of some documents with enough words, and hashes of runs of their words."""

    def __init__(self, hashes: np.ndarray, ends: np.ndarray, min_words: int):
        starts = np.concatenate([[0], ends[:-1]])
        self.rows = np.flatnonzero(ends - starts >= min_words)
        self.starts, self.ends = starts[self.rows], ends[self.rows]
        self.sums = prefix_sums(hashes)
        self.inverses = INVERSES.upto(len(hashes) + 2)

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverses[start]

    def whole(self) -> np.ndarray:
        return mix(self.run(self.starts, self.ends))

    def ends_alike(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes of the (first, last) half of the words, for each length that the other line may have.

        Lines one word apart share one of them: the half without the difference.
        """
        sizes = self.ends - self.starts
        keys = []
        for half in (sizes // 2, (sizes - 1) // 2):
            tag = half.astype(np.uint64) * np.uint64(2)
            first = self.run(self.starts, self.starts + half) + tag
            last = self.run(self.ends - half, self.ends) + tag + np.uint64(1)
            keys.append((mix(first), mix(last)))
        return keys

    def variants(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, place, hash without the word there); place -1 is the whole line.

        ``first`` and ``last`` tell which lines share that half of their words with another
        line. A line that shares only one half can differ only in the rest.
        """
        chosen = np.flatnonzero(first | last)
        starts, ends = self.starts[chosen], self.ends[chosen]
        shared = (ends - starts - 1) // 2
        begin = np.where(last[chosen], 0, shared)
        sizes = np.where(first[chosen], ends - starts, ends - starts - shared) - begin
        line = np.repeat(chosen, sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begin, sizes)
        start, end = np.repeat(starts, sizes), np.repeat(ends, sizes)
        cut = start + place
        left = (self.sums[cut] - self.sums[start]) * self.inverses[start] + (self.sums[end] - self.sums[cut + 1]) * self.inverses[start + 1]
        return (
            np.concatenate([chosen, line]),
            np.concatenate([np.full(len(chosen), -1), place]),
            mix(np.concatenate([self.run(starts, ends), left])),
        )


def short_pairs(lines: list[str], owner: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(short line, hash of its text and a neighbour's), once for the line before and once for the line after.

    ``owner`` and ``words`` are the document and the number of words of each line. Lines
    without words are passed over. The hash also tells which of the two lines is meant.
    """
    filled = np.flatnonzero(words)
    before, after = filled[:-1], filled[1:]
    close = (owner[before] == owner[after]) & (np.minimum(words[before], words[after]) < min_words)
    before, after = before[close], after[close]
    texts = (f"{lines[a]}\n{lines[b]}".encode("utf-8", "replace") for a, b in zip(before, after, strict=True))
    pair = np.frombuffer(b"".join(hashlib.blake2b(t, digest_size=8).digest() for t in texts), dtype="<u8")
    first, second = words[before] < min_words, words[after] < min_words
    return np.concatenate([before[first], after[second]]), np.concatenate([pair[first], mix(pair[second])])


def _per_line(columns: Callable[[Lines], tuple[np.ndarray, dict[str, pa.Array]]], min_words: int, pairs: bool = False):
    """A function for mapInArrow: rows made from lines, with the document and number of each line.

    With ``pairs``, short lines follow with the hash of each pair as ``line`` and nulls for the rest.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [(text.as_py() or "").split("\n") for text in batch["text"]]
            counts = np.array([len(x) for x in split], dtype=np.int64)
            owner = np.repeat(np.arange(len(split)), counts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            done = 0
            words = []

            def placed(at: np.ndarray, made: dict[str, pa.Array]) -> pa.RecordBatch:
                known = {
                    "doc_id": batch["doc_id"].take(pa.array(owner[at])),
                    "row_key": batch["row_key"].take(pa.array(owner[at])),
                    "line_no": pa.array(number[at], pa.int32()),
                }
                return pa.RecordBatch.from_pydict(known | made)

            for hashes, ends in hash_chunks(line for text in split for line in text):
                lines = Lines(hashes, ends, min_words)
                chosen, made = columns(lines)
                at = done + lines.rows[chosen]
                done += len(ends)
                words.append(np.diff(ends, prepend=0))
                if len(at):
                    yield placed(at, made)
            if pairs and words:
                at, pair = short_pairs([line for text in split for line in text], owner, np.concatenate(words), min_words)
                if len(at):
                    nothing = pa.nulls(len(at), pa.int64())
                    yield placed(at, {"line": pa.array(pair.view(np.int64))} | dict.fromkeys(ENDS, nothing))

    return mapped


def remove_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` without the lines for which an earlier line has the same words, but for one at most.

    Lines are separated by newlines and compared by their words in lower case. In lines with fewer
    than ``min_words`` words, one word would be too large a part, and many recur by chance. Such a
    line goes where it and the next line with words, before or after it, together repeat an earlier
    pair of lines exactly; so copies vanish whole. Lines without words stay. Earlier means a
    lower ``doc_id``, an integer, then a lower line number; a null id comes first. Rows with the
    same id count as one document, so repeated rows keep the same lines. Null and empty texts stay as they are.

    Returns all columns with the remaining ``text`` and ``removed_lines``, how many went.

    Only lines that share their first or last half with another can be one word apart. A bit
    set of fixed size over those halves picks the lines whose variants are worth joining, and
    another the documents that may lose a line, so that no other text is shuffled.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {id_type}, row_key long, line_no int"
    order = F.coalesce("doc_id", F.lit(-(2**63))).cast("decimal(38,0)") * (1 << 31) + F.col("line_no")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("row_key"))

    def whole_lines(lines: Lines):
        (first, last), (shorter_first, shorter_last) = lines.ends_alike()
        same = first == shorter_first
        return np.arange(len(lines.rows)), {
            "line": pa.array(lines.whole().view(np.int64)),
            "first": pa.array(first.view(np.int64)),
            "last": pa.array(last.view(np.int64)),
            "shorter_first": pa.array(shorter_first.view(np.int64), mask=same),
            "shorter_last": pa.array(shorter_last.view(np.int64), mask=same),
        }

    lines = stored(
        texts.mapInArrow(_per_line(whole_lines, min_words, pairs=True), f"{place}, line long, " + ", ".join(f"{e} long" for e in ENDS)), "lines"
    )
    shared = (
        lines.select("line", F.explode(F.array(*ENDS)).alias("words"))
        .where("words IS NOT NULL")
        .groupBy("words")
        .agg(F.min("line").alias("a"), F.max("line").alias("b"))
        .where("a <> b")
    )
    found = bitfilter.build(shared, F.col("words"), FILTER_BITS)

    def close_lines(lines: Lines):
        (first, last), (shorter_first, shorter_last) = lines.ends_alike()
        line, missing, variant = lines.variants(
            bitfilter.contains(found, first) | bitfilter.contains(found, shorter_first),
            bitfilter.contains(found, last) | bitfilter.contains(found, shorter_last),
        )
        return line, {
            "line": pa.array(lines.whole()[line].view(np.int64)),
            "missing": pa.array(missing, pa.int32()),
            "variant": pa.array(variant.view(np.int64)),
        }

    variants = stored(
        texts.mapInArrow(_per_line(close_lines, min_words), f"{place}, line long, missing int, variant long")
        .groupBy("variant", "missing", "line")
        .agg(F.min(order).alias("place")),
        "variants",
    )
    # Lines that lack the same word at the same place had it replaced; a whole line that equals
    # a variant lacks a word that the other has. No other equal variants are one word apart.
    group = variants.groupBy("variant", "missing").agg(F.min("place").alias("least"), F.count("*").alias("size"))
    together = Window.partitionBy("variant")
    whole = F.min(F.when(F.col("missing") == -1, F.col("least"))).over(together)
    longer = F.min(F.when(F.col("missing") >= 0, F.col("least"))).over(together)
    earliest = group.select(
        "variant",
        "missing",
        F.when(F.col("missing") == -1, longer).otherwise(F.least(F.when(F.col("size") > 1, F.col("least")), whole)).alias("earliest"),
    ).where("earliest IS NOT NULL")
    near = variants.join(earliest, ["variant", "missing"]).where("place > earliest").select("line").distinct()

    repeated = lines.groupBy("line").agg(F.min(order).alias("earliest"), F.count("*").alias("size")).where("size > 1")
    gone = repeated.select("line", "earliest").join(near.withColumn("near", F.lit(True)), "line", "full")
    removed = stored(
        lines.select("doc_id", "row_key", "line_no", "line")
        .join(gone, "line")
        .where(F.col("near") | (order > F.col("earliest")))
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("row_key").alias("_row_key"))
        .agg(F.collect_set("line_no").alias("_gone")),
        "removed-lines",
    )
    losing = bitfilter.build(removed, F.col("_row_key"), FILTER_BITS)
    marked = docs.drop("removed_lines").withColumn("_loses", bitfilter.maybe_in(losing, F.xxhash64("text")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    changed = (
        marked.where("_loses")
        .withColumn("_text_key", F.xxhash64("text"))
        .join(removed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_key") == F.col("_row_key")), "left")
        .withColumn("_lines", F.split("text", "\n", -1))
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text))
        .withColumn("removed_lines", F.greatest(F.size("_gone"), F.lit(0)))
    )
    columns = [*docs.drop("removed_lines").columns, "removed_lines"]
    same = marked.where("NOT _loses").withColumn("removed_lines", F.lit(0))
    return changed.select(columns).union(same.select(columns))
