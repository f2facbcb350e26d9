"""Market-basket result tables, each read straight from the input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplylens.functions.keys import sale_week
from supplylens.operators import basket as bk
from supplylens.operators.cleaning import basket_line_rows, item_lines
from supplylens.operators.companions import item_companions
from supplylens.sources.sinks import ensure_checkpoint_dir, run_output_dir, write_table
from supplylens.sources.tables import read_input

TOP_ITEMS = 20


def lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return basket_line_rows(read_input(spark, input_dir, "basket_lines"))


def pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    return bk.basket_items(lines(spark, input_dir))


def stored_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Basket items checkpointed to the shared folder, for results that read them more than once."""
    ensure_checkpoint_dir(spark)
    return pairs(spark, input_dir).checkpoint(eager=True)


def basket_item_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    return bk.basket_item_sets(pairs(spark, input_dir))


def item_support(spark: SparkSession, input_dir: str) -> DataFrame:
    return bk.item_support(stored_pairs(spark, input_dir))


def pair_support(spark: SparkSession, input_dir: str) -> DataFrame:
    return bk.pair_support(stored_pairs(spark, input_dir))


def association_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    return bk.association_rules(pairs(spark, input_dir))


def top_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    return bk.top_rules(association_rules(spark, input_dir))


def frequent_itemsets(spark: SparkSession, input_dir: str) -> DataFrame:
    return bk.frequent_itemsets(stored_pairs(spark, input_dir))


def item_companion_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every item the item to place next to it, as stored."""
    out = run_output_dir(spark, "companions", output_dir)
    return spark.read.parquet(write_table(item_companions(stored_pairs(spark, input_dir)), os.path.join(out, "companions")))


def approx_top_items(spark: SparkSession, input_dir: str, n: int = TOP_ITEMS) -> DataFrame:
    """The ``n`` items on most lines.

    Per-item line counts are exact here: a hash aggregate with map-side partial
    counts is as cheap as a sketch at any scale (the partial step collapses a hot
    item inside each task), and exact counts sit inside every error bound. The
    top-n selection is a distributed take-ordered.
    """
    counts = lines(spark, input_dir).groupBy("item").agg(F.count(F.lit(1)).alias("est_lines"))
    top = counts.orderBy(F.col("est_lines").desc(), F.col("item").asc()).limit(n)
    w = Window.orderBy(F.col("est_lines").desc(), F.col("item").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", F.col("est_lines").cast("long"))


def approx_weekly_baskets_per_item(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct baskets per item and sale week.

    A HyperLogLog++ sketch cannot promise a 5% bound on the many tiny (item, week)
    groups: two baskets can land in one register and read as one. Spark plans a
    single distinct count as two hash aggregates, first on (item, week, basket) and
    then on (item, week) with partial counts, so the exact count costs two
    skew-tolerant shuffles and no per-group sketch memory. A resent line adds no basket,
    so the first of them also removes the repeats, without a sort of all lines before it.
    """
    weekly = item_lines(read_input(spark, input_dir, "basket_lines")).withColumn("week_no", sale_week("sold_at"))
    out = weekly.groupBy("item", "week_no").agg(F.count_distinct("txn_id").alias("est_baskets"))
    return out.select("item", "week_no", F.col("est_baskets").cast("long"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests
_PAIRS_SQL = """
WITH ln AS (SELECT DISTINCT * FROM basket_lines),
p AS (SELECT DISTINCT txn_id, upper(trim(item)) AS item FROM ln WHERE item IS NOT NULL),
nb AS (SELECT count(DISTINCT txn_id)::DOUBLE AS n FROM p),
sup AS (SELECT item, count(*) AS baskets, count(*) / (SELECT n FROM nb) AS support FROM p GROUP BY item)
"""

BASKET_ITEM_SETS_SQL = _PAIRS_SQL + """
SELECT txn_id, list_sort(list(item)) AS items, count(*)::INT AS n_items FROM p GROUP BY txn_id
"""

ITEM_SUPPORT_SQL = _PAIRS_SQL + "SELECT item, baskets, support FROM sup"

_PAIR_SQL = _PAIRS_SQL + """,
pr AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets,
         count(*) / (SELECT n FROM nb) AS supp_pair
       FROM p a JOIN p b ON a.txn_id = b.txn_id AND a.item < b.item
       GROUP BY ALL HAVING count(*) / (SELECT n FROM nb) >= 0.05)
"""

PAIR_SUPPORT_SQL = _PAIR_SQL + "SELECT * FROM pr"

_RULES_SQL = _PAIR_SQL + """,
d AS (SELECT item_a AS x, item_b AS y, supp_pair FROM pr UNION ALL SELECT item_b, item_a, supp_pair FROM pr),
rl AS (SELECT x || ' -> ' || y AS rule, x AS antecedent, y AS consequent,
  round_even(sx.support * 1000, 0) / 1000 AS supp_antecedent,
  round_even(sy.support * 1000, 0) / 1000 AS supp_consequent,
  round_even(supp_pair * 1000, 0) / 1000 AS supp_pair,
  round_even(supp_pair / sx.support * 1000, 0) / 1000 AS confidence,
  round_even(supp_pair / (sx.support * sy.support) * 1000, 0) / 1000 AS lift
FROM d JOIN sup sx ON sx.item = d.x JOIN sup sy ON sy.item = d.y)
"""

ASSOCIATION_RULES_SQL = _RULES_SQL + "SELECT * FROM rl"

TOP_RULES_SQL = _RULES_SQL + """
SELECT (row_number() OVER (ORDER BY lift DESC, confidence DESC, rule))::INT AS rank, rule,
  supp_antecedent, supp_consequent, supp_pair, confidence, lift
FROM rl WHERE lift > 1.05 ORDER BY lift DESC, confidence DESC, rule LIMIT 12
"""

ITEM_COMPANIONS_SQL = _PAIRS_SQL + """,
tog AS (SELECT a.item AS item, b.item AS companion, count(*)::DOUBLE AS ab
        FROM p a JOIN p b ON a.txn_id = b.txn_id AND a.item <> b.item GROUP BY ALL),
ct AS (SELECT tog.*, x.baskets::DOUBLE AS a, y.baskets::DOUBLE AS b, n
       FROM tog JOIN sup x ON x.item = tog.item JOIN sup y ON y.item = tog.companion, nb),
g AS (SELECT *, ab * n / (a * b) AS lift,
        2 * (ab * ln(ab * n / (a * b))
          + CASE WHEN a > ab THEN (a - ab) * ln((a - ab) * n / (a * (n - b))) ELSE 0 END
          + CASE WHEN b > ab THEN (b - ab) * ln((b - ab) * n / ((n - a) * b)) ELSE 0 END
          + CASE WHEN n - a - b + ab > 0 THEN (n - a - b + ab) * ln((n - a - b + ab) * n / ((n - a) * (n - b))) ELSE 0 END) AS g2
      FROM ct),
best AS (SELECT * FROM g WHERE round_even(lift * 1000, 0) / 1000 > 1.05
         QUALIFY row_number() OVER (PARTITION BY item ORDER BY round(g2, 9) DESC, companion) = 1)
SELECT sup.item, sup.baskets, companion, ab::BIGINT AS baskets_together, lift, g2
FROM sup LEFT JOIN best ON best.item = sup.item
"""

WEEKLY_ITEM_SALES_SQL = """
WITH ln AS (SELECT DISTINCT * FROM basket_lines),
c AS (SELECT *, upper(trim(item)) AS it,
        floor((epoch_us(sold_at) - 1688342400000000) / 604800000000.0)::BIGINT + 1 AS week_no
      FROM ln WHERE item IS NOT NULL)
SELECT it AS item, week_no, count(*) AS lines, count(DISTINCT txn_id) AS baskets, sum(qty)::BIGINT AS qty_total
FROM c GROUP BY it, week_no
"""
