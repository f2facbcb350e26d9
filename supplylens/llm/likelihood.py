"""Quality rules: simple counts of each text, and how much it reads like trusted text.

The second is a log-likelihood ratio: one- and two-word runs are hashed into a fixed number of
buckets, the trusted documents and the whole corpus each give a distribution over the buckets,
and a document scores the mean of log(trusted / corpus) over its runs. All of it is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The runs of characters other than white space; a null text has none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))


def hashed_words(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def runs_in_buckets(hashes: str) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    h = F.col(hashes)
    return F.concat(
        F.transform(h, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")),
        F.transform(h, lambda x, i: F.pmod(F.xxhash64(x, F.get(h, i - 1)), F.lit(BUCKETS)).cast("int")),
    )


def bucket_weights(docs: DataFrame, trusted: DataFrame, smoothing: float = 1.0, most_trusted: int = 100_000) -> DataFrame:
    """One row with ``weights``: for each bucket, log(share among trusted / share in the corpus).

    Every document counts for the corpus, and those whose ``doc_id`` is in ``trusted`` also for
    the target. Of more than ``most_trusted`` ids, those with the least hashes are taken, so that
    they can be sent to every task and no text is shuffled. Tasks add up their runs by bucket.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("target", F.lit(1))), "doc_id", "left")
    counts = (
        marked.select(F.coalesce("target", F.lit(0)).alias("target"), hashed_words(F.col("text")).alias("hashes"))
        .select("target", F.explode(runs_in_buckets("hashes")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.sum("target").alias("target"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(counts, "bucket", "left").na.fill(0)
    listed = full.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "target", "corpus"))).alias("rows"),
        F.sum("target").alias("targets"),
        F.sum("corpus").alias("all"),
    )

    def share(count: Column, total: str) -> Column:
        return F.log((count + smoothing) / (F.col(total) + smoothing * BUCKETS))

    return listed.select(F.transform("rows", lambda r: share(r["target"], "targets") - share(r["corpus"], "all")).alias("weights"))


def repeated_words(hashes: Column) -> tuple[Column, Column]:
    """Expressions for a projection in two steps: five-word windows in the order of their hash,
    each with its place in the low bits; and from column ``windows``, how many words lie in
    windows that occur at least twice."""
    count = F.size(hashes)
    places = F.when(count >= 5, F.sequence(F.lit(0), F.greatest(count - 5, F.lit(0)))).otherwise(F.array().cast("array<int>"))

    def window(i: Column) -> Column:
        mixed = F.xxhash64(*[F.get(hashes, i + k) for k in range(5)])
        return F.call_function("shiftleft", mixed, F.col("place_bits")).bitwiseOR(i.cast("long"))

    windows = F.sort_array(F.transform(places, window))

    def hash_at(x: Column) -> Column:
        return F.call_function("shiftright", x, F.col("place_bits"))

    sorted_windows = F.col("windows")
    twice = F.filter(
        sorted_windows,
        lambda x, j: F.coalesce(hash_at(x) == hash_at(F.get(sorted_windows, j - 1)), F.lit(False))
        | F.coalesce(hash_at(x) == hash_at(F.get(sorted_windows, j + 1)), F.lit(False)),
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place_bits")) - 1
    return windows, F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.1) -> DataFrame:
    """``docs`` with the counts and the verdict of the quality rules for each whole text.

    Adds ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in five-word windows that
    the text has at least twice), ``base_failed`` (under ten words, or over a fifth of them
    repeated), ``ratio``, the mean log-likelihood ratio, and ``kept``: the base rules hold and
    ``ratio`` is at least ``threshold``. Existing columns of these names are replaced.

    A null or empty text has no words, ratio 0 and is not kept. Repeated rows get equal results.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept"]
    # A fixed number of weights reaches the driver; folded into one constant of the plan.
    found = bucket_weights(docs, trusted).first()["weights"]
    weights = F.split(F.lit(" ".join(map(repr, found))), " ").cast("array<double>")
    windows, repeated = repeated_words(F.col("hashes"))
    places = F.col("repeated")
    covered = F.transform(places, lambda p, j: F.least(F.lit(5).cast("long"), F.coalesce(F.get(places, j + 1) - p, F.lit(5).cast("long"))))
    total = F.aggregate(F.transform(F.col("runs"), lambda b: F.get(weights, b)), F.lit(0.0), lambda a, x: a + x)
    return (
        docs.drop(*names)
        .withColumn("hashes", hashed_words(text))
        .withColumns(
            {
                "n_words": F.size("hashes").cast("long"),
                "word_chars": F.coalesce(F.length(F.array_join(words_of(text), "")), F.lit(0)).cast("long"),
                "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
                "line_list": F.coalesce(lines, F.array().cast("array<string>")),
                "place_bits": F.length(F.bin(F.size("hashes").cast("long"))),
            }
        )
        .withColumns({"n_dup_lines": (F.size("line_list") - F.size(F.array_distinct("line_list"))).cast("long"), "windows": windows, "runs": runs_in_buckets("hashes")})
        .withColumn("repeated", repeated)
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("ratio", total / F.greatest(F.size("runs"), F.lit(1)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))
        .drop("hashes", "line_list", "place_bits", "windows", "runs", "repeated")
    )
