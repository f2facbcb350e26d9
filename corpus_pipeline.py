"""From raw documents to packed training sequences, in stages that are stored one by one.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the corpus tables. Lost machines cost at most the work of the stage they were in, since the
results of all earlier ones are stored. The documents may have columns of any names besides
their own; all of them are kept as they are until packing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import contamination, jaccard, lines, packing, toxicity
from supplylens.llm.storage import stored


def bundled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``others``, a struct of all other columns, so that none has the name of a result."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(None)).alias("others"))


def unbundled(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from the ``bundled`` ones in ``found``, apart from those ``changed``."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c) for c in docs.columns}
    return found.select(*[changed.get(c, column).alias(c) for c, column in own.items()])


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is among ``ids``."""
    return docs.join(ids, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model fitted on the labelled ones scores at most one half; without labels all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    return unbundled(toxicity.score_toxicity(bundled(docs), model).where("toxicity <= 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came earlier; those of which no word is left go."""
    cleaned = lines.remove_repeated_lines(bundled(docs))
    whole = F.col("removed_lines") == 0
    n_chars = F.when(whole, F.col("others").getField("n_chars")).otherwise(F.length("text").cast("long"))
    return unbundled(cleaned.where(whole | F.col("text").rlike(r"[\p{L}\p{N}]")), docs, n_chars=n_chars)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each class of near-duplicates."""
    others = jaccard.near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return without(docs, others)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = contamination.benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return without(docs, leaks)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all remaining documents in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, packing.default_ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
