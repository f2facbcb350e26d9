"""The item to place next to each item: the one whose shared baskets are least likely chance."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.numeric import round_half_even
from supplylens.operators.basket import MIN_LIFT, basket_item_sets, pairs_within


def log_likelihood_ratio(together: Column, a: Column, b: Column, n: Column) -> Column:
    """G-squared of the 2 x 2 table of ``n`` baskets with or without each of two items."""
    cells = [
        (together, a, b),
        (a - together, a, n - b),
        (b - together, n - a, b),
        (n - a - b + together, n - a, n - b),
    ]
    terms = [F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0) for seen, row, column in cells]
    return 2 * functools.reduce(Column.__add__, terms)


def item_companions(pairs: DataFrame, min_lift: float = MIN_LIFT) -> DataFrame:
    """For every item of the distinct (txn_id, item) ``pairs`` its companion, null without one.

    Candidates share a basket with the item more often than chance, by a lift above
    ``min_lift``. Rare items count like any other, so every pair within a basket is counted;
    counts are combined in each task before they are shuffled.
    """
    n = pairs.agg(F.count_distinct("txn_id").cast("double")).scalar()
    counts = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    shared = pairs_within(basket_item_sets(pairs)).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    known = (
        shared.join(counts.toDF("item_a", "baskets_a"), "item_a")
        .join(counts.toDF("item_b", "baskets_b"), "item_b")
        .withColumn("n", n)
        .withColumn("lift", F.col("together") * F.col("n") / (F.col("baskets_a") * F.col("baskets_b")))
        .where(round_half_even(F.col("lift"), 3) > min_lift)
        .withColumn("g2", log_likelihood_ratio(*[F.col(c).cast("double") for c in ("together", "baskets_a", "baskets_b", "n")]))
    )
    either = known.select(
        F.explode(F.array(F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("companion")),
                          F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("companion")))).alias("pair"),
        "together", "lift", "g2",
    )
    # The least of (-g2, companion) is the most significant companion, ties to the smallest code.
    # Rounding keeps ties that the order of adding would break in the last digits.
    best = either.groupBy("pair.item").agg(
        F.min(F.struct((-F.round("g2", 9)).alias("order"), "pair.companion", "together", "lift", "g2")).alias("best")
    )
    return counts.join(best, "item", "left").select(
        "item", "baskets", "best.companion", F.col("best.together").alias("baskets_together"), "best.lift", "best.g2"
    )
