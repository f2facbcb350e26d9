import os

import pytest
import tiktoken

from supplylens.llm import bpe, queries
from supplylens.llm.packing import SPLIT_PATTERN, default_ranks_file
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def whole_text_encoder():
    ranks = bpe.read_ranks(default_ranks_file())
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_the_library(spark, whole_text_encoder):
    # Made-up texts: contractions, white space of all kinds, scripts, a special token and new letters.
    texts = [
        "They'll say it's   the world's \n\n end\t.",
        "x　  y\x1c\x85z ",
        "<|endoftext|> é 漢字 123 ½",
        "a࢏ b՘ \U000323b0 '࢏s \U0001f600",
        " " * 3000 + "end",
        "same",
        "same",
        "",
        None,
        "word " * 40_000,
    ]
    rows = [(i if i != 3 else None, text, "kept out") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode_documents(docs, default_ranks_file())
    found = bpe.decode_documents(encoded, default_ranks_file()).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == sorted(
        (str(i), whole_text_encoder.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in rows
    )


def test_split_agrees_with_the_library_on_every_character(whole_text_encoder):
    every = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    encode = bpe.word_encoder(default_ranks_file()).encode_ordinary
    for start in range(0, len(every), 997):
        text = "b".join(every[start : start + 997])
        assert sum(map(encode, bpe.split_words(text)), []) == whole_text_encoder.encode_ordinary(text)


def test_an_empty_table_has_no_tokens(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(table, default_ranks_file()).count() == 0


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, [0, 1]), (2, [50_256]), (3, [-1, 5]), (4, None), (5, [])]
    decoded = bpe.decode_documents(spark.createDataFrame(rows, "doc_id int, ids array<int>"), default_ranks_file())
    assert {r.doc_id: r.decoded and bytes(r.decoded) for r in decoded.collect()} == {1: b'!"', 2: None, 3: None, 4: None, 5: b""}


def test_query_over_the_corpus(spark, whole_text_encoder):
    from hashlib import sha256

    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = queries.encoded_and_decoded(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = whole_text_encoder.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
