"""The queries over the corpus tables, each against what its columns promise."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from supplylens.llm import packing, queries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}


def held_out(doc_id, modulus, remainder):
    return zlib.crc32(str(doc_id).encode()) % modulus == remainder


def test_shards(spark, folder, texts):
    rows = queries.corpus_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_toxicity(spark, folder, texts):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == held_out(r.doc_id, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_languages(spark, folder, texts):
    rows = queries.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or ""))


def test_packed_sequences(spark, folder, texts):
    rows = queries.packed_sequences(spark, folder).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in texts.items():
        ids = np.append(packing.token_ids(text or "", packing.default_ranks_file()), 0).astype("<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        ends = np.cumsum([0] + [r.length for r in sorted(held, key=lambda r: r.offset)])
        assert sorted(r.offset for r in held) == ends[:-1].tolist() and ends[-1] <= 1024


def test_quality(spark, folder, texts):
    rows = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(not (r.kept and r.base_failed) for r in rows)
    assert {r.kept for r in rows} == {True, False}


def test_near_duplicates_and_repeated_lines(spark, folder, texts):
    classes = {r.doc_id: r.class_id for r in queries.near_duplicates(spark, folder).collect()}
    assert sorted(classes) == sorted(texts)
    long = {d: t for d, t in texts.items() if len((t or "").split()) >= 20}
    for text, copies in Counter(long.values()).items():
        if copies > 1:
            assert len({classes[d] for d, t in long.items() if t == text}) == 1
    lines = {r.doc_id: r for r in queries.documents_without_repeated_lines(spark, folder).collect()}
    assert sorted(lines) == sorted(texts)
    assert all(r.removed_lines > 0 or r.text == texts[r.doc_id] for r in lines.values())


def test_benchmark_leaks(spark, folder, texts):
    items = [r.text for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()]
    found = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()}
    assert found >= {d for d, t in texts.items() if any(i and i in (t or "") for i in items)}


def test_surrogates_depend_on_the_key(spark, folder, texts, monkeypatch):
    def run():
        return {r.doc_id: r.text for r in queries.documents_with_surrogates(spark, folder).collect()}

    spark.conf.set("supplylens.surrogates.key", "made up for this test")
    try:
        first, again = run(), run()
    finally:
        spark.conf.unset("supplylens.surrogates.key")
    other = run()
    assert first == again and first != other and sorted(first) == sorted(texts)
    changed = {d for d in texts if first[d] != texts[d]}
    assert changed == {d for d in texts if other[d] != texts[d]}
