"""What the weekly demand loads tell about a series: how complete it is, and what events add.

Both results look at the loads as they came, not at the gap-filled series, so a filled
week never passes for an observed one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.operators import demand as dm
from supplylens.operators.cleaning import without_repeats

LATE_DAYS = 14
LEAST_WEEKS = 2 * dm.SEASON
REGRESSORS = ("week_no", "sin_w", "cos_w", "promo_flag", "festival_flag")


def series_quality(demand: DataFrame, last_week: int = dm.LAST_WEEK) -> DataFrame:
    """Filled, null and resent weeks and late loads of each series.

    A load is late from ``LATE_DAYS`` days after the start of its week, a full week after the
    week ended. Loads are summed up by week first, so only one row a week reaches a series.
    """
    due = (F.unix_date("week_start") + LATE_DAYS).cast("long") * 86400
    weeks = without_repeats(demand, "demand_weeks").groupBy("series_id", "week_no").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.unix_seconds("loaded_at") >= due).alias("late"),
        F.max_by("demand_cartons", "loaded_at").isNull().alias("empty"),
    )
    series = weeks.groupBy("series_id").agg(
        (F.lit(last_week + 1) - F.min("week_no")).cast("long").alias("weeks"),
        F.count(F.lit(1)).alias("loaded_weeks"),
        F.count_if("empty").alias("null_weeks"),
        F.count_if(F.col("loads") > 1).alias("resent_weeks"),
        F.sum("loads").alias("loads"),
        F.sum("late").alias("late_loads"),
    ).withColumn("filled_weeks", F.col("weeks") - F.col("loaded_weeks"))
    return series.select(
        "series_id", "weeks", "filled_weeks", "null_weeks", "resent_weeks", "loads", "late_loads",
        (F.col("filled_weeks") / F.col("weeks")).alias("filled_share"),
        (F.col("resent_weeks") / F.col("weeks")).alias("resent_share"),
        (F.col("late_loads") / F.col("loads")).alias("late_share"),
        (F.col("weeks") >= LEAST_WEEKS).alias("enough_weeks"),
    )


def event_uplift(demand: DataFrame, last_week: int = dm.LAST_WEEK) -> DataFrame:
    """Cartons a week that promotions and festival weeks add, beside trend and season.

    Least squares for each series over its loaded weeks with a demand figure, at most one row
    for each week of the calendar. The figures are null where the weeks can't tell the effects
    apart: too few weeks, constant demand, or no week with (or none without) the event.
    """
    calendar = dm.calendar_columns()
    weeks = dm.current_loads(demand).where(F.col("week_no") <= last_week).select(
        "series_id", "week_no", F.col("demand_cartons").cast("double").alias("demand_cartons"),
        calendar["sin_w"].alias("sin_w"), calendar["cos_w"].alias("cos_w"),
        F.coalesce("promo_flag", F.lit(0)).alias("promo_flag"),
        dm.festival_flag(F.col("week_no")).alias("festival_flag"),
    )

    def fitted(series: pd.DataFrame) -> pd.DataFrame:
        used = series.dropna(subset=["demand_cartons"]).sort_values("week_no")
        y = used["demand_cartons"].to_numpy()
        x = np.column_stack([np.ones(len(used)), used[list(REGRESSORS)].to_numpy(float)])
        n, k = x.shape
        figures = [None] * 6
        if n > k and y.min() < y.max() and np.linalg.matrix_rank(x) == k:
            q, r = np.linalg.qr(x)
            inverse = np.linalg.inv(r)
            coefficients = inverse @ (q.T @ y)
            variance = ((y - x @ coefficients) ** 2).sum() / (n - k)
            errors = np.sqrt((inverse**2).sum(axis=1) * variance)
            with np.errstate(divide="ignore"):
                figures = [f for i in (k - 2, k - 1) for f in (
                    coefficients[i], 100 * coefficients[i] / y.mean(), coefficients[i] / errors[i])]
        return pd.DataFrame([[series["series_id"].iloc[0], n, *figures]])

    return weeks.groupBy("series_id").applyInPandas(
        fitted,
        "series_id string, n_weeks long, promo_cartons double, promo_pct double, promo_t double, "
        "festival_cartons double, festival_pct double, festival_t double",
    )
