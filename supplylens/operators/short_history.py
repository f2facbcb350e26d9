"""Forecasts for series too short to show a season of their own, which they borrow from the long ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.numeric import safe_div
from supplylens.operators import demand as dm

LONG_WEEKS = 104
LEVEL_WEEKS = 13


def season_position(week_no):
    return F.pmod(week_no - 1, F.lit(dm.SEASON)).cast("int")


def usable_weeks(demand: DataFrame, last_week: int = dm.LAST_WEEK) -> DataFrame:
    """Weeks with a demand figure, each with ``weeks``, the length of its series up to ``last_week``.

    A series without any figure keeps one row, whose week and demand are null.
    """
    known = dm.current_loads(demand).groupBy("series_id").agg(
        F.min("week_no").alias("_first"),
        # A series has at most one entry for each week of the calendar.
        F.collect_list(F.when(F.col("demand_cartons").isNotNull(), F.struct("week_no", "demand_cartons"))).alias("_known"),
    )
    return known.select(
        "series_id", (last_week + 1 - F.col("_first")).alias("weeks"), F.explode_outer("_known").alias("_week")
    ).select("series_id", "weeks", "_week.week_no", F.col("_week.demand_cartons").cast("double").alias("demand"))


def season_index(usable: DataFrame) -> DataFrame:
    """``season_index`` per position in the season: the mean ratio of demand to trend over all long series.

    The trend is a series' least-squares line. Series without a unique line, or with one that
    isn't above 0 in all their weeks, are left out.
    """
    series = Window.partitionBy("series_id")
    line = F.regr_intercept("demand", "week_no").over(series) + F.regr_slope("demand", "week_no").over(series) * F.col("week_no")
    trended = usable.where((F.col("weeks") >= LONG_WEEKS) & F.col("week_no").isNotNull()).withColumn("_line", line)
    kept = trended.withColumn("_lowest", F.min("_line").over(series)).where("_lowest > 0")
    return kept.groupBy(season_position(F.col("week_no")).alias("position")).agg(F.avg(F.col("demand") / F.col("_line")).alias("season_index"))


def short_forecasts(usable: DataFrame, index: DataFrame, horizon: int, last_week: int = dm.LAST_WEEK) -> DataFrame:
    """``forecast`` and ``resid_sd`` of every short series for the ``horizon`` weeks after ``last_week``.

    The level is the mean of demand over index in the last 13 weeks with a figure. What can't be
    computed, as without any such week, is null.
    """
    recent = Window.partitionBy("series_id").orderBy(F.desc("week_no"))
    # At most one row for each position in the season.
    index = F.broadcast(index)
    last = (
        usable.where(F.col("weeks") < LONG_WEEKS)
        .withColumn("_recency", F.row_number().over(recent))
        .where(F.col("_recency") <= LEVEL_WEEKS)
        .withColumn("position", season_position(F.col("week_no")))
        .join(index, "position", "left")
        .withColumn("_ratio", safe_div(F.col("demand"), F.col("season_index")))
    )
    series = Window.partitionBy("series_id")
    complete = F.count("_ratio").over(series) == F.count(F.lit(1)).over(series)
    levels = last.withColumn("level", F.when(complete, F.avg("_ratio").over(series))).groupBy("series_id").agg(
        F.first("level").alias("level"),
        F.stddev_pop(F.col("demand") - F.col("level") * F.col("season_index")).alias("resid_sd"),
    )
    ahead = levels.withColumn("week_no", F.explode(F.sequence(F.lit(last_week + 1).cast("long"), F.lit(last_week + horizon).cast("long"))))
    return ahead.withColumn("position", season_position(F.col("week_no"))).join(index, "position", "left").select(
        "series_id", "week_no", (F.col("level") * F.col("season_index")).alias("forecast"), "resid_sd"
    )
