"""Byte-level BPE over a whole corpus: every distinct word is encoded once, wherever it occurs.

The split pattern cuts the texts into words, which are listed with their places. Equal words of
the whole corpus meet in a shuffle and are encoded there once; their ids are joined back to the
lists and put in the order of the places.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.packing import SPLIT_PATTERN
from supplylens.llm.storage import stored

WORDS = regex.compile(SPLIT_PATTERN)

#: Documents whose tokens are looked up together, which bounds the memory of a task.
DOCUMENTS_AT_ONCE = 256

#: Compression of what is shuffled.
LEVEL = 9

#: What a block holds beside its documents' ids: the numbers of the words at each place in them, and
#: for each bucket some of the words, with the steps from one word's number to the next one's.
LISTED = {
    "block": pa.int64(),
    "lengths": pa.list_(pa.int32()),
    "places": pa.binary(),
    "bucket": pa.int32(),
    "steps": pa.binary(),
    "words": pa.binary(),
}


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The token-byte table: base64 tokens and their ids, one pair a line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def word_encoder(ranks_file: str) -> tiktoken.Encoding:
    """An encoder that takes each text it is given as a single word."""
    return tiktoken.Encoding("word", pat_str="(?s).+", mergeable_ranks=read_ranks(ranks_file), special_tokens={})


@functools.cache
def stand_ins() -> dict[int, str]:
    """Characters that tiktoken and ``regex`` class differently, since they know different
    versions of Unicode, each with a plain character of the class that tiktoken puts it in."""
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([i]): i for i in range(256)}
    known, unlike = {}, set()
    for kind, plain in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")):
        engine = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(engine.encode_ordinary(every)).decode()
        known |= dict.fromkeys(members, plain)
        unlike |= set(members) ^ set(regex.findall(kind, every))
    return {ord(character): known.get(character, "!") for character in unlike}


def split_words(text: str) -> list[str]:
    """The matches of the split pattern, as tiktoken would find them."""
    if text.isascii() or stand_ins().keys().isdisjoint(map(ord, text)):
        return WORDS.findall(text)
    return [text[slice(*match.span())] for match in WORDS.finditer(text.translate(stand_ins()))]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed. First come all low bytes, then the next ones, which are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), LEVEL)


def unpacked(row: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(row), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class WordIds(dict):
    """The token ids of each word, encoded when first asked for."""

    def __init__(self, ranks_file: str):
        self.encode = word_encoder(ranks_file).encode_to_numpy

    def __missing__(self, word: str) -> np.ndarray:
        self[word] = ids = self.encode(word)
        return ids


def in_order(documents: pa.Table, words: pa.Table) -> pa.Table:
    """The token ids of each document of a block, from the ids of the block's words."""

    def column(table: pa.Table, name: str) -> list[np.ndarray]:
        return [np.empty(0, np.uint32), *map(unpacked, table[name].to_pylist())]

    tokens = np.concatenate(column(words, "ids")).view(np.int32)
    given = np.concatenate(column(words, "sizes")).astype(np.int64)
    order = np.argsort(np.concatenate([np.cumsum(steps) for steps in column(words, "steps")]))
    sizes, starts = given[order], (np.cumsum(given) - given)[order]
    places = np.concatenate(column(documents, "places"))
    lengths = documents["lengths"].combine_chunks().flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths)])
    ids = []
    for first in range(0, len(lengths), DOCUMENTS_AT_ONCE):
        edges = ends[first : first + DOCUMENTS_AT_ONCE + 1]
        part = places[edges[0] : edges[-1]]
        before = np.concatenate([[0], np.cumsum(sizes[part])])
        # A token of a text is as far into its word's ids as it is behind the word's first token.
        sources = np.arange(before[-1]) + np.repeat(starts[part] - before[:-1], sizes[part])
        ids.append(pa.ListArray.from_arrays(pa.array(before[edges - edges[0]], pa.int32()), pa.array(tokens[sources])))
    return pa.table({"doc_id": documents["doc_ids"].combine_chunks().flatten(), "ids": pa.chunked_array(ids)})


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The token ids of every whole text, equal to those that tiktoken gives without special tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ranks_file`` must be
    readable on every machine.

    The documents of an Arrow batch form a block. It lists its distinct words once and their
    places in the texts. Words are dealt to ``spark.sql.shuffle.partitions`` buckets by their
    checksum, so that equal ones of all blocks meet and the first one's ids serve the others.
    Even the commonest word is shuffled once a block, not once an occurrence.

    Returns ``doc_id`` and ``ids`` (array of int). A null or empty text has no ids; repeated rows
    and null ids are encoded like any others; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, batch in enumerate(batches):
            block = (TaskContext.get().partitionId() << 33) + at
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            lengths, places = [], [np.empty(0, np.uint32)]
            for text in batch["text"]:
                words = split_words(text.as_py() or "")
                lengths.append(len(words))
                places.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            places = np.concatenate(places)
            # Common words get small numbers, which take less room.
            order = np.argsort(-np.bincount(places, minlength=len(numbers)), kind="stable")
            names, rank = np.array(list(numbers), object)[order], np.argsort(order)
            document_row = {
                "block": block,
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": lengths,
                "places": packed(rank[places]),
            }
            dealt = np.fromiter((zlib.crc32(word.encode()) % buckets for word in names), np.int64, len(names))
            order = np.argsort(dealt, kind="stable")
            found, starts = np.unique(dealt[order], return_index=True)
            word_rows = [
                {
                    "block": block,
                    "bucket": int(bucket),
                    "steps": packed(np.diff(part, prepend=0)),
                    "words": zstandard.compress(json.dumps(names[part].tolist(), ensure_ascii=False).encode(), LEVEL),
                }
                for bucket, part in zip(found, np.split(order, starts[1:]), strict=False)
            ]
            kinds = {"doc_ids": pa.list_(batch.schema.field("doc_id").type)} | LISTED
            yield pa.RecordBatch.from_pylist([document_row, *word_rows], pa.schema(kinds))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known = None, WordIds(ranks_file)
        for batch in batches:
            sizes, joined = [], []
            for row_bucket, words in zip(batch["bucket"].to_pylist(), batch["words"].to_pylist(), strict=True):
                if row_bucket != bucket:
                    bucket = row_bucket
                    known.clear()
                ids = [known[word] for word in json.loads(zstandard.decompress(words))]
                sizes.append(packed(np.array([len(i) for i in ids])))
                joined.append(packed(np.concatenate(ids)))
            columns = [batch["block"], batch["steps"], pa.array(sizes), pa.array(joined)]
            yield pa.RecordBatch.from_arrays(columns, ["words_block", "steps", "sizes", "ids"])

    table = stored(
        docs.select("doc_id", "text").mapInArrow(
            listed,
            f"doc_ids array<{id_type}>, block long, lengths array<int>, places binary, "
            "bucket int, steps binary, words binary",
        ),
        "listed-words",
    )
    words = table.where("bucket is not null").select("block", "bucket", "steps", "words")
    found = (
        words.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(encoded, "words_block long, steps binary, sizes binary, ids binary")
    )
    return (
        table.where("bucket is null")
        .select("block", "doc_ids", "lengths", "places")
        .groupBy("block")
        .cogroup(found.groupBy("words_block"))
        .applyInArrow(in_order, f"doc_id {id_type}, ids array<int>")
    )


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``ids`` (array of int) joined in order.

    The token-byte table has the size of a vocabulary. It goes to every task as a constant, in
    hexadecimal digits, and is joined to the ids there by position. Null ``ids``, and ids that
    the table lacks, give null; an empty array gives no bytes. An existing ``decoded`` is replaced.
    """
    ranks = read_ranks(ranks_file)
    table = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token.hex()
    tokens = F.transform("ids", lambda i: F.get(F.split(F.lit(" ".join(table)), " "), i))
    known = ~F.exists("ids", lambda i: (i < 0) | (i >= len(table)))
    return encoded.withColumn("decoded", F.when(known, F.unhex(F.array_join(tokens, ""))))
