"""Harmonic packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A piece may leave this share of its slot empty; a document with more to spare is cut.
SPARE = 1 / 32

ROWS_PER_BATCH = 4096


def full_vocabulary(ranks_file: str) -> str:
    """The tokenizer file beside ``ranks_file``, which also has the special tokens."""
    return os.path.splitext(ranks_file)[0] + ".json"


@functools.cache
def encoder(ranks_file: str):
    """A byte-level BPE encoder from a file of base64 tokens and their ranks.

    Special tokens come from the tokenizer file beside it; without one there are none.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {}
    if os.path.exists(full_vocabulary(ranks_file)):
        with open(full_vocabulary(ranks_file), encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def patient_encoder(ranks_file: str):
    """A slower encoder with the same result, for texts that the fast one can't split."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(full_vocabulary(ranks_file))


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The tokens of a text; a special token written out in it counts as that token."""
    try:
        return encoder(ranks_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million white-space characters in a row are too many for its pattern
        return np.array(patient_encoder(ranks_file).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(length, class) of the pieces of a document; a sequence holds ``class`` pieces of a class.

    Class k takes lengths up to capacity // k. A rest that would leave too much of its slot
    empty gives up a piece that fills a slot of the next class exactly.
    """
    while tokens:
        if tokens >= capacity:
            piece, k = capacity, 1
        else:
            k = capacity // tokens
            slot = capacity // k
            piece = tokens
            if slot - tokens > slot * SPARE:
                k += 1
                piece = capacity // k
        yield piece, k
        tokens -= piece


class Sequences:
    """The open sequence of each class in one task, and the rows of those that are full."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, k: int, piece: tuple) -> None:
        filling = self.open.setdefault(k, [])
        filling.append(piece)
        if len(filling) == k:
            self.close(self.open.pop(k))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def close_all(self) -> None:
        """Join what is left, at most one sequence of each class, largest first where it fits."""
        merged: list[tuple[int, list[tuple]]] = []
        for pieces in sorted(self.open.values(), key=lambda x: -sum(p[2] for p in x)):
            size = sum(p[2] for p in pieces)
            at = next((i for i, (used, _) in enumerate(merged) if used + size <= self.capacity), None)
            if at is None:
                merged.append((size, pieces))
            else:
                merged[at] = (merged[at][0] + size, merged[at][1] + pieces)
        for _, pieces in merged:
            self.close(pieces)
        self.open = {}


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's tokens are
    those of its text, then ``end_id``. Each task packs the rows that it reads, with one open
    sequence for each class, so there is no shuffle and memory doesn't grow with the input.
    Read ``docs`` from stored files: a task that is run again then makes the same sequences.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A null or empty text gives the one token ``end_id``; repeated
    rows and null ids are packed like any others; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 33)
        id_arrow = None

        def made() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*sequences.rows, strict=True)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)
            sequences.rows = []
            return batch

        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(token_ids(text.as_py() or "", ranks_file), end_id).astype("<u4")
                start = 0
                for length, k in cut(len(ids), capacity):
                    sequences.add(k, (doc_id, start, length, ids[start : start + length].tobytes(), len(ids)))
                    start += length
                if len(sequences.rows) >= ROWS_PER_BATCH:
                    yield made()
        sequences.close_all()
        if sequences.rows:
            yield made()

    return docs.mapInArrow(
        packed,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def default_ranks_file() -> str:
    """The 50k byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
