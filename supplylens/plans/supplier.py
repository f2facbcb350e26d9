"""Supplier-quality result tables, each read straight from the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.operators import supplier as sup
from supplylens.operators.cleaning import delivery_rows, inspection_rows
from supplylens.sources.tables import read_input


def inspections(spark: SparkSession, input_dir: str) -> DataFrame:
    return inspection_rows(read_input(spark, input_dir, "inspections"))


def deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    return delivery_rows(read_input(spark, input_dir, "lead_times"))


def p_chart_limits(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.p_chart_limits(inspections(spark, input_dir))


def p_chart_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.p_chart_violations(inspections(spark, input_dir))


def p_chart_run_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.p_chart_run_rule(inspections(spark, input_dir))


def vendor_defect_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.vendor_defect_rates(inspections(spark, input_dir))


def vendor_proportion_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.vendor_proportion_tests(inspections(spark, input_dir))


def vendor_lead_time_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.vendor_lead_time_tests(deliveries(spark, input_dir))


def vendor_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.vendor_scorecard(inspections(spark, input_dir), deliveries(spark, input_dir))


def vendor_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.vendor_tiers(vendor_scorecard(spark, input_dir))


def worst_vendor_p_chart(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.worst_vendor_p_chart(inspections(spark, input_dir))


def vendor_p_chart_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return sup.vendor_p_chart_series(inspections(spark, input_dir))


def vendor_defect_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Vendors whose weekly defect proportion trends upward (drift worse over time)."""
    return sup.vendor_defect_trend(inspections(spark, input_dir))


def approx_lead_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median and 90th percentile lead time per vendor from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per vendor and merges partial
    sketches across tasks, so a vendor with millions of deliveries costs no more
    memory than one with ten. With accuracy 10,000 the rank error is at most n/10,000.
    """
    d = deliveries(spark, input_dir)
    q = F.percentile_approx("lead_time_days", [0.5, 0.9], 10000)
    out = d.groupBy("vendor").agg(F.count(F.lit(1)).alias("n_deliveries"), q.alias("_q"))
    return out.select(
        "vendor", F.col("n_deliveries").cast("long"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests
_KEPT_SQL = """
WITH k AS (SELECT DISTINCT * FROM inspections WHERE defects IS NOT NULL AND sample_size <> 0),
lim AS (
  SELECT vendor, sum(defects)::DOUBLE / sum(sample_size) AS p_bar, avg(sample_size) AS n_bar,
    count(*) AS weeks, sum(sample_size) AS n, sum(defects) AS d
  FROM k GROUP BY vendor),
lim2 AS (
  SELECT *, p_bar + 3.0 * sqrt(p_bar * (1 - p_bar) / n_bar) AS ucl,
    greatest(p_bar - 3.0 * sqrt(p_bar * (1 - p_bar) / n_bar), 0.0) AS lcl
  FROM lim)
"""

P_CHART_LIMITS_SQL = _KEPT_SQL + """
SELECT vendor, round_even(p_bar * 10000, 0) / 10000 AS p_bar, round_even(ucl * 10000, 0) / 10000 AS ucl,
  round_even(lcl * 10000, 0) / 10000 AS lcl, weeks
FROM lim2
"""

P_CHART_VIOLATIONS_SQL = _KEPT_SQL + """
SELECT k.vendor, count(*) FILTER (WHERE defects::DOUBLE / sample_size > ucl OR defects::DOUBLE / sample_size < lcl)
  AS points_beyond_limits
FROM k JOIN lim2 USING (vendor) GROUP BY k.vendor
"""

P_CHART_RUN_RULE_SQL = _KEPT_SQL + """,
a AS (SELECT k.vendor, week_no,
  sum(CASE WHEN defects::DOUBLE / sample_size > p_bar THEN 1 ELSE 0 END)
    OVER (PARTITION BY k.vendor ORDER BY week_no ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS streak
  FROM k JOIN lim2 USING (vendor))
SELECT vendor, CASE WHEN max(streak) >= 8 THEN 'Yes' ELSE 'No' END AS run_8_up FROM a GROUP BY vendor
"""

_RATES_SQL = _KEPT_SQL + """,
r AS (SELECT vendor, n, d, d::DOUBLE / n AS defect_rate FROM lim),
b AS (SELECT vendor AS best_vendor, n AS n2, d AS d2 FROM r ORDER BY defect_rate, vendor LIMIT 1),
w AS (SELECT vendor AS worst_vendor FROM r ORDER BY defect_rate DESC, vendor LIMIT 1)
"""

VENDOR_DEFECT_RATES_SQL = _RATES_SQL + """
SELECT vendor, n, d, defect_rate, vendor = best_vendor AS is_best, vendor = worst_vendor AS is_worst
FROM r, b, w
"""

WORST_VENDOR_P_CHART_SQL = _RATES_SQL + """
SELECT k.vendor, week_no, defects::DOUBLE / sample_size AS p_hat, p_bar, ucl, lcl
FROM k JOIN lim2 USING (vendor) JOIN w ON k.vendor = w.worst_vendor
"""

_DELIVERIES_SQL = """
dl AS (SELECT DISTINCT * FROM lead_times WHERE lead_time_days IS NOT NULL),
lt AS (SELECT vendor, count(*) AS n_deliveries, avg(lead_time_days::DECIMAL(20,1))::DOUBLE AS mean_lt,
         stddev_samp(lead_time_days) AS sd
       FROM dl GROUP BY vendor)
"""

VENDOR_SCORECARD_SQL = _RATES_SQL + "," + _DELIVERIES_SQL + """,
c AS (SELECT r.vendor, r.defect_rate, round_even(lt.mean_lt * 100, 0) / 100 AS mean_lead_time
      FROM r LEFT JOIN lt USING (vendor)),
bd AS (SELECT min(defect_rate) AS qlo, max(defect_rate) AS qhi, min(mean_lead_time) AS dlo,
         max(mean_lead_time) AS dhi FROM c),
s AS (SELECT c.*,
  CASE WHEN qhi <> qlo THEN round_even(100 * (1 - (defect_rate - qlo) / (qhi - qlo)) * 10, 0) / 10 END AS quality_score,
  CASE WHEN dhi <> dlo THEN round_even(100 * (1 - (mean_lead_time - dlo) / (dhi - dlo)) * 10, 0) / 10 END AS delivery_score
  FROM c, bd),
t AS (SELECT *, round_even((0.6 * quality_score + 0.4 * delivery_score) * 10, 0) / 10 AS composite FROM s)
SELECT vendor, defect_rate, mean_lead_time, quality_score, delivery_score, composite,
  CASE WHEN composite <= 40 THEN 'Exit/PIP' WHEN composite <= 70 THEN 'Develop'
       WHEN composite IS NOT NULL THEN 'Preferred' END AS tier
FROM t
"""

VENDOR_TIERS_SQL = """
SELECT vendor, composite, tier FROM (""" + VENDOR_SCORECARD_SQL + ")"

VENDOR_P_CHART_SQL = _KEPT_SQL + """
SELECT vendor, round_even(p_bar * 10000, 0) / 10000 AS p_bar, round_even(ucl * 10000, 0) / 10000 AS ucl,
  round_even(lcl * 10000, 0) / 10000 AS lcl,
  (SELECT count(*) FROM k WHERE k.vendor = lim2.vendor
     AND (k.defects::DOUBLE / k.sample_size > lim2.ucl OR k.defects::DOUBLE / k.sample_size < lim2.lcl)) AS points_beyond_limits
FROM lim2
"""
