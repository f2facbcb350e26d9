"""Weekly demand series: current values, gap filling, features, holdout split, accuracy.

A series is a long table keyed (series_id, week_no). Every windowed feature is
partitioned by series, and a series spans at most the 156 weeks of the calendar,
so no window task grows with the number of series; Spark spreads series over
tasks by hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.numeric import round_half_even

LAST_WEEK = 156
SEASON = 52
LAGS = (1, 2, 4, 13, 52)
ROLLING = (4, 13)
HOLDOUT = 26
FIRST_MONDAY = "2023-07-03"
# Festival weeks: positions 40 to 43 (0-based) within each 52-week season.
FESTIVAL_POSITIONS = (40, 43)

FEATURES = (
    "lag_1", "lag_2", "lag_4", "lag_13", "lag_52", "roll_mean_4", "roll_mean_13",
    "sin_w", "cos_w", "promo_flag", "festival_flag",
)


def current_loads(demand: DataFrame) -> DataFrame:
    """Latest load per (series_id, week_no); exact resends count once.

    ``max_by`` is an aggregate, so Spark combines partial maxima map-side rather
    than sorting every load of a key. Rows equal on (series_id, week_no, loaded_at)
    are copies, so resends need no separate pass: any of them is the latest row.
    """
    latest = demand.groupBy("series_id", "week_no").agg(
        F.max_by(
            F.struct("week_start", "demand_cartons", "promo_flag", "festival_flag", "loaded_at"), "loaded_at"
        ).alias("_row")
    )
    return latest.select("series_id", "week_no", "_row.*")


def festival_flag(week_no: Column) -> Column:
    pos = F.pmod(week_no - 1, F.lit(SEASON))
    return ((pos >= FESTIVAL_POSITIONS[0]) & (pos <= FESTIVAL_POSITIONS[1])).cast("int")


def dense_series(demand: DataFrame, last_week: int | Column = LAST_WEEK) -> DataFrame:
    """One row per series and week from the series' first week through ``last_week``.

    Missing weeks are filled with 0 demand and no promotion and flagged; a null
    demand figure counts as 0. Calendar columns are derived from the week number.
    """
    current = current_loads(demand)
    first = current.groupBy("series_id").agg(F.min("week_no").alias("_first"))
    spine = first.select(
        "series_id", F.explode(F.sequence(F.col("_first"), F.lit(last_week).cast("long"))).alias("week_no")
    )
    joined = spine.join(current, ["series_id", "week_no"], "left")
    return joined.select(
        "series_id",
        F.col("week_no").cast("long").alias("week_no"),
        F.date_add(F.lit(FIRST_MONDAY).cast("date"), ((F.col("week_no") - 1) * 7).cast("int")).alias("week_start"),
        F.coalesce(F.col("demand_cartons"), F.lit(0)).cast("long").alias("demand_cartons"),
        F.coalesce(F.col("promo_flag"), F.lit(0)).cast("int").alias("promo_flag"),
        festival_flag(F.col("week_no")).alias("festival_flag"),
        F.col("loaded_at").isNull().alias("is_filled"),
    )


def _by_series() -> Window:
    return Window.partitionBy("series_id").orderBy("week_no")


def lag_columns(lags=LAGS) -> dict[str, Column]:
    w = _by_series()
    return {f"lag_{k}": F.lag("demand_cartons", k).over(w) for k in lags}


def rolling_columns(windows=ROLLING) -> dict[str, Column]:
    """Mean of the previous n weeks, excluding the current one; null until n exist."""
    out = {}
    for n in windows:
        frame = _by_series().rowsBetween(-n, -1)
        out[f"roll_mean_{n}"] = F.when(
            F.count("demand_cartons").over(frame) == n, F.avg("demand_cartons").over(frame)
        )
    return out


def calendar_columns(season: int = SEASON, week_no: Column | None = None) -> dict[str, Column]:
    woy = F.pmod(F.col("week_no") if week_no is None else week_no, F.lit(season)).cast("long")
    angle = F.lit(2.0 * math.pi) * woy / F.lit(float(season))
    return {"week_of_year": woy, "sin_w": F.sin(angle), "cos_w": F.cos(angle)}


def lag_features(series: DataFrame) -> DataFrame:
    return series.select("series_id", "week_no", "demand_cartons", *[c.alias(n) for n, c in lag_columns().items()])


def rolling_means(series: DataFrame) -> DataFrame:
    return series.select("series_id", "week_no", *[c.alias(n) for n, c in rolling_columns().items()])


def calendar_features(series: DataFrame) -> DataFrame:
    return series.select("series_id", "week_no", *[c.alias(n) for n, c in calendar_columns().items()])


def feature_table(series: DataFrame) -> DataFrame:
    """Target and the eleven model features; warm-up weeks (any null lag or mean) dropped.

    All windows share one partitioning and ordering, so Spark evaluates them in a
    single shuffle and sort.
    """
    cal = calendar_columns()
    cols = {**lag_columns(), **rolling_columns(), "sin_w": cal["sin_w"], "cos_w": cal["cos_w"]}
    wide = series.select(
        "series_id", "week_no", "demand_cartons", *[c.alias(n) for n, c in cols.items()], "promo_flag", "festival_flag"
    )
    needed = [f"lag_{k}" for k in LAGS] + [f"roll_mean_{n}" for n in ROLLING]
    return wide.dropna(subset=needed)


def holdout_split(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """'test' for the last ``holdout`` weeks of each series, 'train' before."""
    last = F.max("week_no").over(Window.partitionBy("series_id"))
    return series.select(
        "series_id", "week_no", F.when(F.col("week_no") > last - holdout, "test").otherwise("train").alias("split")
    )


def mark_holdout(df: DataFrame, holdout: int = HOLDOUT, last_week: int = LAST_WEEK) -> DataFrame:
    """Flag holdout weeks of dense series, which all end at ``last_week``."""
    return df.withColumn("_holdout", F.col("week_no") > F.lit(last_week - holdout))


def forecast_accuracy(scored: DataFrame, actual: str, models: dict[str, str], keys=("series_id",)) -> DataFrame:
    """MAPE (percent, 2 places; zero actuals skipped) and RMSE (1 place) per key and model."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(name).alias("model"), F.col(col).cast("double").alias("_f")) for name, col in models.items()])
    )
    long = scored.select(*keys, F.col(actual).cast("double").alias("_a"), stack.alias("_m")).select(
        *keys, "_a", "_m.model", "_m._f"
    )
    ape = F.when(F.col("_a") != 0, F.abs(F.col("_a") - F.col("_f")) / F.col("_a"))
    agg = long.groupBy(*keys, "model").agg(
        F.avg(ape).alias("_mape"),
        F.avg((F.col("_a") - F.col("_f")) ** 2).alias("_mse"),
        F.count(F.lit(1)).alias("n_weeks"),
    )
    return agg.select(
        *keys,
        "model",
        round_half_even(F.lit(100.0) * F.col("_mape"), 2).alias("mape_holdout_pct"),
        round_half_even(F.sqrt(F.col("_mse")), 1).alias("rmse_holdout"),
        F.col("n_weeks").cast("long"),
    )


UPSERT_COLUMNS = ("series_id", "week_no", "week_start", "demand_cartons", "promo_flag", "festival_flag", "loaded_at")


def merge_loads(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Upsert ``loads`` into the keyed ``current`` table: per (series_id, week_no) the row
    with the greatest loaded_at wins, nulls included.

    The merge is a union followed by a per-key latest-row aggregate, so applying the
    same loads again, or in any split into batches, yields the same table.
    """
    rows = loads.select(*UPSERT_COLUMNS)
    if current is not None:
        rows = current.select(*UPSERT_COLUMNS).unionByName(rows)
    return current_loads(rows).select(*UPSERT_COLUMNS)
