"""Demand result tables, each read straight from the input folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.functions.keys import WEEK_MICROS, WEEK_ONE_START_MICROS
from supplylens.functions.numeric import round_half_even
from supplylens.operators import demand as dm
from supplylens.operators import demand_evidence
from supplylens.operators import demand_trees as trees
from supplylens.operators import holt_winters as hw
from supplylens.operators import models, short_history
from supplylens.sources.sinks import run_output_dir, write_table
from supplylens.sources.tables import read_input
from supplylens.streaming.state import BucketTable

HORIZON = 12
BAND_Z = 1.96
FIXED_PARAMS = (0.3, 0.05, 0.2)
GBT_ROUNDS = 400
# Weeks after which past forecasts are replayed.
REPLAYED_FROM = tuple(range(104, 145, 4))


def loads(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "demand_weeks")


def dense_demand_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return dm.dense_series(loads(spark, input_dir))


def demand_series_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """How complete and punctual each series is, to decide which ones to forecast."""
    return demand_evidence.series_quality(loads(spark, input_dir))


def demand_event_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """What promotions and festival weeks add to each series."""
    return demand_evidence.event_uplift(loads(spark, input_dir))


def upsert_loads(spark: SparkSession, table_dir: str, new_loads: DataFrame) -> DataFrame:
    """Upsert ``new_loads`` into the keyed current-demand table stored at ``table_dir``.

    The table is dealt to buckets by week, so a load rewrites only those of its weeks. A merge
    keeps the latest load per (series_id, week_no), so re-applying loads leaves the table as it was.
    """
    table = BucketTable(spark, table_dir, by="week_no")
    last = table.latest_version()
    table.update(new_loads, dm.merge_loads, 0 if last is None else last + 1)
    return table.read()


def demand_history_upsert(spark: SparkSession, input_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current demand table after upserting every load, latest load per key winning.

    Upserting the same loads into the same ``table_dir`` again leaves the table unchanged.
    """
    target = os.path.join(run_output_dir(spark, "demand-history", table_dir), "current")
    return upsert_loads(spark, target, loads(spark, input_dir))


def demand_lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    return dm.lag_features(dense_demand_series(spark, input_dir))


def demand_rolling_means(spark: SparkSession, input_dir: str) -> DataFrame:
    return dm.rolling_means(dense_demand_series(spark, input_dir))


def demand_calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    return dm.calendar_features(dense_demand_series(spark, input_dir))


def demand_feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return dm.feature_table(dense_demand_series(spark, input_dir))


def demand_holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    return dm.holdout_split(dense_demand_series(spark, input_dir))


def forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seasonal-naive (lag 52) and 4-week-mean forecasts scored on each series' holdout."""
    feats = dm.mark_holdout(demand_feature_table(spark, input_dir)).where("_holdout")
    return dm.forecast_accuracy(feats, "demand_cartons", {"lag_52": "lag_52", "roll_mean_4": "roll_mean_4"})


def holt_winters_fixed_params(spark: SparkSession, input_dir: str) -> DataFrame:
    series = dense_demand_series(spark, input_dir)
    fc = hw.holt_winters(series, horizon=dm.HOLDOUT, holdout=dm.HOLDOUT, params=FIXED_PARAMS)
    return fc.select("series_id", "week_no", "actual", F.col("forecast").alias("holt_winters"))


def holt_winters_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """12-week forecast per series with smoothing parameters chosen on each series' history."""
    series = dense_demand_series(spark, input_dir)
    fc = hw.holt_winters(series, horizon=HORIZON)
    return fc.select(
        "series_id", "week_no", "step", F.col("forecast").alias("forecast_cartons"), "alpha", "beta", "gamma"
    )


def forecast_bands(fc: DataFrame, z: float = BAND_Z) -> DataFrame:
    f = round_half_even(F.col("forecast"))
    return fc.select(
        "series_id",
        "week_no",
        f.alias("forecast_cartons"),
        round_half_even(f - F.lit(z) * F.col("resid_sd")).alias("lo_95"),
        round_half_even(f + F.lit(z) * F.col("resid_sd")).alias("hi_95"),
    )


def demand_forecast_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    series = dense_demand_series(spark, input_dir)
    return forecast_bands(hw.holt_winters(series, horizon=HORIZON, params=FIXED_PARAMS))


def training_features(series: DataFrame, features: DataFrame) -> DataFrame:
    """The feature table relative to each series' mean demand before its holdout."""
    return trees.relative_features(features, trees.mean_demand(series, dm.LAST_WEEK - dm.HOLDOUT))


def gbt_demand_model(relative: DataFrame, rounds: int = GBT_ROUNDS):
    """Pooled boosted trees on training weeks of every series."""
    return trees.fit_trees(dm.mark_holdout(relative).where(~F.col("_holdout")), rounds)


def backtest(series: DataFrame, relative: DataFrame, model) -> DataFrame:
    """Holdout actuals beside Holt-Winters (26 weeks ahead) and boosted-tree (one step) forecasts."""
    hw_fc = hw.holt_winters(series, horizon=dm.HOLDOUT, holdout=dm.HOLDOUT)
    test = dm.mark_holdout(relative).where("_holdout")
    scored = trees.predictions(model, test).select("series_id", "week_no", F.col("predicted").alias("_gb"))
    joined = hw_fc.join(scored, ["series_id", "week_no"], "left")
    return joined.select(
        "series_id",
        "week_no",
        F.col("actual").cast("long"),
        F.col("forecast").alias("_hw"),
        "_gb",
    )


def demand_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    series = dense_demand_series(spark, input_dir)
    relative = training_features(series, dm.feature_table(series))
    bt = backtest(series, relative, gbt_demand_model(relative))
    return bt.select(
        "series_id", "week_no", "actual",
        round_half_even(F.col("_hw"), 1).alias("holt_winters"),
        round_half_even(F.col("_gb"), 1).alias("gradient_boosting"),
    )


def gbt_feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    series = dense_demand_series(spark, input_dir)
    model = gbt_demand_model(training_features(series, dm.feature_table(series)))
    return models.importance_table(spark, model.featureImportances.toArray().tolist(), dm.FEATURES)


def winning_models(tested: DataFrame, series: DataFrame) -> DataFrame:
    """The model with the lower holdout MAPE for each series that is long enough to forecast.

    Weeks without demand don't count. Holt-Winters wins ties, and where there is no MAPE.
    """
    def error(forecast: str):
        return F.avg(F.when(F.col("actual") != 0, F.abs(F.col("actual") - F.col(forecast)) / F.col("actual"))) * 100

    errors = tested.groupBy("series_id").agg(error("_hw").alias("mape_holt_winters"), error("_gb").alias("mape_gradient_boosting"))
    long_enough = series.groupBy("series_id").agg(F.count("*").alias("weeks")).where(F.col("weeks") >= hw.MIN_FIT_WEEKS)
    trees_win = F.col("mape_gradient_boosting") < F.col("mape_holt_winters")
    return long_enough.join(errors, "series_id", "left").select(
        "series_id",
        "mape_holt_winters",
        "mape_gradient_boosting",
        F.when(trees_win, "gradient_boosting").otherwise("holt_winters").alias("model"),
    )


def winning_model_forecast_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                               rounds: int = GBT_ROUNDS) -> DataFrame:
    """Forecast every series by the model that did better on its last 26 weeks, refitted on all weeks.

    Writes both models' errors with the winner of each series, the series too short to fit, and
    the 12-week forecast with its 95% band, which is returned.
    """
    out = run_output_dir(spark, "winning-forecast", output_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, os.path.join(out, name)))

    series = stored(dense_demand_series(spark, input_dir), "series")
    features = stored(dm.feature_table(series), "features")
    relative = training_features(series, features)
    tested = stored(backtest(series, relative, gbt_demand_model(relative, rounds)), "backtest")
    winners = stored(winning_models(tested, series), "winners")
    write_table(hw.short_series(series), os.path.join(out, "short_series"))

    def won_by(model: str) -> DataFrame:
        return series.join(winners.where(F.col("model") == model), "series_id", "left_semi")

    smoothed = hw.holt_winters(won_by("holt_winters"), horizon=HORIZON).select("series_id", "week_no", "forecast", "resid_sd")
    scales = trees.mean_demand(series)
    relative = trees.relative_features(features, scales)
    refitted = trees.fit_trees(relative, rounds)
    residual = F.col("demand_cartons") - F.col("predicted")
    spread = trees.predictions(refitted, relative).groupBy("series_id").agg(F.stddev_pop(residual).alias("resid_sd"))
    grown = trees.forecast_ahead(won_by("gradient_boosting"), scales, refitted, HORIZON).join(spread, "series_id")
    forecasts = smoothed.unionByName(grown)
    return stored(
        forecast_bands(forecasts).join(winners.select("series_id", "model"), "series_id").select(
            "series_id", "week_no", "model", "forecast_cartons", "lo_95", "hi_95"
        ),
        "forecast",
    )


def short_history_forecast_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Twelve-week forecasts with bands for the series too short for the other models.

    Writes the season index that they borrow from the long series, and the forecast, which is returned.
    """
    out = run_output_dir(spark, "short-history-forecast", output_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, os.path.join(out, name)))

    usable = stored(short_history.usable_weeks(loads(spark, input_dir)), "usable_weeks")
    index = stored(short_history.season_index(usable), "season_index")
    return stored(forecast_bands(short_history.short_forecasts(usable, index, HORIZON)), "forecast")


def replayed_forecasts(demand: DataFrame, origins: Sequence[int] = REPLAYED_FROM) -> DataFrame:
    """The 12-week forecasts and bands as they would have been made at the end of each week in ``origins``.

    Only loads of weeks up to then count that had arrived by the end of the week after. All origins
    are fitted in one go, a series counting as another one at each of them.
    """
    in_time = F.filter(
        F.array(*map(F.lit, origins)),
        lambda o: (F.col("week_no") <= o) & (F.unix_micros("loaded_at") < WEEK_ONE_START_MICROS + (o + 1).cast("long") * WEEK_MICROS),
    )
    known = demand.withColumn("_origin", F.explode(in_time)).withColumn(
        "series_id", F.concat(F.lpad(F.col("_origin").cast("string"), 4, "0"), "series_id")
    )
    origin = F.substring("series_id", 1, 4).cast("int")
    bands = forecast_bands(hw.holt_winters(dm.dense_series(known, last_week=origin), horizon=HORIZON, params=FIXED_PARAMS))
    return bands.withColumn("origin", origin).withColumn("series_id", F.expr("substring(series_id, 5)")).withColumn(
        "weeks_ahead", (F.col("week_no") - F.col("origin")).cast("int")
    )


def forecast_error_by_horizon_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """How forecast errors grow with distance, and how often the 95% band holds.

    Replays forecasts from past weeks with the data known then. Writes each one beside the actual
    demand, and returns the errors for every number of weeks ahead.
    """
    out = run_output_dir(spark, "forecast-errors", output_dir)
    actual = dense_demand_series(spark, input_dir).select("series_id", "week_no", F.col("demand_cartons").alias("actual"))
    replayed = replayed_forecasts(loads(spark, input_dir)).join(actual, ["series_id", "week_no"])
    replayed = spark.read.parquet(write_table(replayed, os.path.join(out, "replayed")))
    error = F.abs(F.col("actual") - F.col("forecast_cartons")) / F.col("actual")
    errors = replayed.where("actual <> 0").groupBy("weeks_ahead").agg(
        F.count("*").alias("n_forecasts"),
        (100 * F.avg(error)).alias("mape"),
        (100 * (F.sum("forecast_cartons") / F.sum("actual") - 1)).alias("bias_pct"),
        F.avg(F.col("actual").between(F.col("lo_95"), F.col("hi_95")).cast("double")).alias("band_coverage"),
    )
    steps = spark.range(1, HORIZON + 1).select(F.col("id").cast("int").alias("weeks_ahead"))
    table = steps.join(errors, "weeks_ahead", "left").na.fill(0, ["n_forecasts"])
    return spark.read.parquet(write_table(table, os.path.join(out, "errors")))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests
_DENSE_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_weeks),
cur AS (SELECT series_id, week_no, demand_cartons, promo_flag FROM d
        QUALIFY row_number() OVER (PARTITION BY series_id, week_no ORDER BY loaded_at DESC) = 1),
f AS (SELECT series_id, min(week_no) AS first_week FROM cur GROUP BY series_id),
sp AS (SELECT series_id, w AS week_no FROM f, range(first_week, 157) t(w)),
dense AS (
  SELECT sp.series_id, sp.week_no::BIGINT AS week_no,
    (DATE '2023-07-03' + INTERVAL (7 * (sp.week_no - 1)) DAY)::DATE AS week_start,
    coalesce(cur.demand_cartons, 0)::BIGINT AS demand_cartons,
    coalesce(cur.promo_flag, 0)::INT AS promo_flag,
    CASE WHEN (sp.week_no - 1) % 52 BETWEEN 40 AND 43 THEN 1 ELSE 0 END::INT AS festival_flag,
    cur.series_id IS NULL AS is_filled
  FROM sp LEFT JOIN cur ON sp.series_id = cur.series_id AND sp.week_no = cur.week_no)
"""

DENSE_DEMAND_SERIES_SQL = _DENSE_SQL + "SELECT * FROM dense"

DEMAND_HISTORY_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_weeks)
SELECT series_id, week_no, week_start, demand_cartons, promo_flag, festival_flag, loaded_at
FROM d QUALIFY row_number() OVER (PARTITION BY series_id, week_no ORDER BY loaded_at DESC) = 1
"""

DEMAND_SERIES_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_weeks),
w AS (SELECT series_id, week_no, count(*) AS loads,
        count(*) FILTER (WHERE epoch_us(loaded_at) >= epoch_us((week_start + INTERVAL 14 DAY)::TIMESTAMP)) AS late,
        max_by({'cartons': demand_cartons}, loaded_at).cartons IS NULL AS empty
      FROM d GROUP BY series_id, week_no),
s AS (SELECT series_id, (157 - min(week_no))::BIGINT AS weeks, count(*) AS loaded_weeks,
        count(*) FILTER (WHERE empty) AS null_weeks, count(*) FILTER (WHERE loads > 1) AS resent_weeks,
        sum(loads)::BIGINT AS loads, sum(late)::BIGINT AS late_loads
      FROM w GROUP BY series_id)
SELECT series_id, weeks, weeks - loaded_weeks AS filled_weeks, null_weeks, resent_weeks, loads, late_loads,
  (weeks - loaded_weeks) / weeks AS filled_share, resent_weeks / weeks AS resent_share,
  late_loads / loads AS late_share, weeks >= 104 AS enough_weeks
FROM s
"""

_FEATURES_SQL = _DENSE_SQL + """,
feat AS (
  SELECT series_id, week_no, demand_cartons,
    lag(demand_cartons, 1) OVER w AS lag_1, lag(demand_cartons, 2) OVER w AS lag_2,
    lag(demand_cartons, 4) OVER w AS lag_4, lag(demand_cartons, 13) OVER w AS lag_13,
    lag(demand_cartons, 52) OVER w AS lag_52,
    CASE WHEN count(demand_cartons) OVER w4 = 4 THEN avg(demand_cartons) OVER w4 END AS roll_mean_4,
    CASE WHEN count(demand_cartons) OVER w13 = 13 THEN avg(demand_cartons) OVER w13 END AS roll_mean_13,
    (week_no % 52)::BIGINT AS week_of_year,
    sin(2 * pi() * (week_no % 52) / 52) AS sin_w, cos(2 * pi() * (week_no % 52) / 52) AS cos_w,
    promo_flag, festival_flag
  FROM dense
  WINDOW w AS (PARTITION BY series_id ORDER BY week_no),
    w4 AS (PARTITION BY series_id ORDER BY week_no ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
    w13 AS (PARTITION BY series_id ORDER BY week_no ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING))
"""

DEMAND_LAG_FEATURES_SQL = _FEATURES_SQL + """
SELECT series_id, week_no, demand_cartons, lag_1, lag_2, lag_4, lag_13, lag_52 FROM feat"""

DEMAND_ROLLING_MEANS_SQL = _FEATURES_SQL + "SELECT series_id, week_no, roll_mean_4, roll_mean_13 FROM feat"

DEMAND_CALENDAR_FEATURES_SQL = _FEATURES_SQL + "SELECT series_id, week_no, week_of_year, sin_w, cos_w FROM feat"

_TABLE_SQL = _FEATURES_SQL + """,
tbl AS (SELECT series_id, week_no, demand_cartons, lag_1, lag_2, lag_4, lag_13, lag_52, roll_mean_4,
  roll_mean_13, sin_w, cos_w, promo_flag, festival_flag FROM feat
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_4 IS NOT NULL AND lag_13 IS NOT NULL
    AND lag_52 IS NOT NULL AND roll_mean_4 IS NOT NULL AND roll_mean_13 IS NOT NULL)
"""

DEMAND_FEATURE_TABLE_SQL = _TABLE_SQL + "SELECT * FROM tbl"

DEMAND_HOLDOUT_SPLIT_SQL = _DENSE_SQL + """
SELECT series_id, week_no,
  CASE WHEN week_no > max(week_no) OVER (PARTITION BY series_id) - 26 THEN 'test' ELSE 'train' END AS split
FROM dense
"""

FORECAST_ACCURACY_SQL = _TABLE_SQL + """,
ho AS (SELECT * FROM tbl WHERE week_no > 130),
lg AS (SELECT series_id, 'lag_52' AS model, demand_cartons::DOUBLE AS a, lag_52::DOUBLE AS f FROM ho
       UNION ALL SELECT series_id, 'roll_mean_4', demand_cartons::DOUBLE, roll_mean_4 FROM ho)
SELECT series_id, model,
  round_even(100 * avg(CASE WHEN a <> 0 THEN abs(a - f) / a END) * 100, 0) / 100 AS mape_holdout_pct,
  round_even(sqrt(avg((a - f) * (a - f))) * 10, 0) / 10 AS rmse_holdout,
  count(*) AS n_weeks
FROM lg GROUP BY series_id, model
"""

SHORT_HISTORY_FORECAST_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_weeks),
cur AS (SELECT series_id, week_no, demand_cartons::DOUBLE AS y FROM d
        QUALIFY row_number() OVER (PARTITION BY series_id, week_no ORDER BY loaded_at DESC) = 1),
f AS (SELECT series_id, 157 - min(week_no) AS weeks FROM cur GROUP BY series_id),
u AS (SELECT cur.*, weeks, (week_no - 1) % 52 AS pos FROM cur JOIN f USING (series_id) WHERE y IS NOT NULL),
li AS (SELECT *, regr_intercept(y, week_no) OVER w + regr_slope(y, week_no) OVER w * week_no AS line
       FROM u WHERE weeks >= 104 WINDOW w AS (PARTITION BY series_id)),
ix AS (SELECT pos, avg(y / line) AS s
       FROM (SELECT *, min(line) OVER (PARTITION BY series_id) AS lowest FROM li) WHERE lowest > 0 GROUP BY pos),
r AS (SELECT u.*, s FROM u LEFT JOIN ix USING (pos) WHERE weeks < 104
      QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY week_no DESC) <= 13),
lv AS (SELECT series_id, avg(y / s) AS level FROM r GROUP BY series_id),
sd AS (SELECT series_id, level, stddev_pop(y - level * s) AS sd FROM r JOIN lv USING (series_id) GROUP BY series_id, level),
fc AS (SELECT f.series_id, w AS week_no, round_even(level * s, 0) AS fc, sd
       FROM f LEFT JOIN sd USING (series_id), range(157, 169) t(w) LEFT JOIN ix ON pos = (w - 1) % 52 WHERE weeks < 104)
SELECT series_id, week_no::BIGINT AS week_no, fc AS forecast_cartons,
  round_even(fc - 1.96::DOUBLE * sd, 0) AS lo_95, round_even(fc + 1.96::DOUBLE * sd, 0) AS hi_95
FROM fc
"""
