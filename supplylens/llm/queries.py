"""Queries over the corpus tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import (
    bpe,
    contamination,
    hilbert,
    jaccard,
    language,
    likelihood,
    lines,
    merkle,
    packing,
    surrogates,
    toxicity,
    whitening,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_remainder(modulus: int):
    """CRC-32 of the document's id as text, modulo ``modulus``; held-out rows are told by it."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def corpus_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write whole documents to 24 shards ordered by language, source and length; where each one lies in them."""
    docs = table(spark, sf_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    placed = hilbert.hilbert_shards(docs, ["lang", "source", "n_bytes"], ["doc_id", F.xxhash64("text")])
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that saw only labels of rows not held out."""
    docs = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels").where(id_remainder(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        (id_remainder(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), packing.default_ranks_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from a model that saw only rows not held out."""
    docs = table(spark, sf_dir, "documents")
    model = language.fit_languages(docs.where(id_remainder(4) != 2))
    return language.identify_languages(docs, model).select(
        "doc_id",
        (id_remainder(4) == 2).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the longest overlap."""
    return contamination.benchmark_overlaps(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return jaccard.near_duplicate_classes(table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has."""
    return lines.remove_repeated_lines(table(spark, sf_dir, "documents")).select("doc_id", "text", "removed_lines")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; those labelled good are the trusted text."""
    trusted = table(spark, sf_dir, "labels").where("quality = 1")
    return likelihood.score_quality(table(spark, sf_dir, "documents"), trusted).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
    )


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced, under the key set for the session or else a new one."""
    key = spark.conf.get("supplylens.surrogates.key", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(table(spark, sf_dir, "documents"), key).select("doc_id", "text", "replaced")


def encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of the tokens of every document and of the text that they decode to."""
    ranks_file = packing.default_ranks_file()
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, sf_dir, "documents"), ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def proven_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof in a manifest of the table, checked against it.

    About a fifth of the documents are checked with their letters A to Z in lower case, a change
    that the proof has to reveal.
    """
    altered = F.when(id_remainder(5) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    rows = table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        merkle.row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        merkle.row_digest("doc_id", "source", "lang", "n_chars", altered).alias("claimed"),
    )
    manifest = merkle.build_manifest(rows, "source", "doc_id", "leaf")
    siblings = F.flatten(F.transform("path", lambda level: F.array(level["left"], level["right"])))
    return (
        merkle.prove(manifest)
        .withColumn("folded_root", merkle.folded(F.col("row.claimed"), F.col("path")))
        .select(
            "row.doc_id",
            "row.leaf",
            "subroot",
            F.lit(manifest.root).alias("root"),
            F.sha2(F.array_join(siblings, "").cast("binary"), 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.lit(manifest.root)).alias("verified"),
        )
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, taken as whole 256ths."""
    finite = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    )
    rows = table(spark, sf_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(256 * c.cast("double")).cast("long")).alias("vector")
    )
    white = whitening.whiten(rows)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select("vec_id", "total", "deviation", "identity_error", parts).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.col("total").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )
