from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from supplylens.operators import short_history
from supplylens.plans import demand
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck
from tests.test_demand import _brute_holt_winters


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_short_series_borrow_the_season(spark, tmp_path, scale):
    d = data_dir(scale)
    found = demand.short_history_forecast_run(spark, d, str(tmp_path))
    assert found.count() > 0
    assert_matches(found, d, demand.SHORT_HISTORY_FORECAST_SQL, ["series_id", "week_no"])


def test_short_series_without_figures(spark):
    rows = [("S", 100, None, 1), ("L", 1, 5, 1), ("L", 2, 5, 1)]
    loads = spark.createDataFrame(rows, "series_id string, week_no long, demand_cartons long, loaded_at long").selectExpr(
        "*", "current_date() as week_start", "0 as promo_flag", "0 as festival_flag"
    )
    usable = short_history.usable_weeks(loads)
    found = short_history.short_forecasts(usable, short_history.season_index(usable), 12).collect()
    assert [(r.series_id, r.forecast) for r in found] == [("S", None)] * 12


def replay(loads, origin):
    """Forecast, band and distance for every long series, from the loads known after week ``origin``."""
    start = pd.Timestamp("2023-07-03")
    known = loads[(loads.week_no <= origin) & (loads.loaded_at < start + timedelta(days=7 * (origin + 1)))]
    current = known.sort_values("loaded_at").groupby(["series_id", "week_no"]).tail(1)
    for series_id, weeks in current.groupby("series_id"):
        by_week = weeks.set_index("week_no").demand_cartons.fillna(0)
        y = [float(by_week.get(w, 0)) for w in range(by_week.index.min(), origin + 1)]
        if len(y) < 104:
            continue
        level, trend, season, fitted = _brute_holt_winters(y, 0.3, 0.05, 0.2)
        end, sd = len(y), np.std(np.array(y) - fitted)
        for h in range(1, 13):
            forecast = np.rint(level[end] + h * trend[end] + season[end - 52 + 1 + (h - 1) % 52])
            yield series_id, origin + h, h, forecast, np.rint(forecast - 1.96 * sd), np.rint(forecast + 1.96 * sd)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_errors_of_replayed_forecasts(spark, tmp_path, scale):
    d = data_dir(scale)
    found = demand.forecast_error_by_horizon_run(spark, d, str(tmp_path)).toPandas().set_index("weeks_ahead").sort_index()
    assert found.index.tolist() == list(range(1, 13))
    loads = duck(d, "SELECT DISTINCT * FROM demand_weeks")
    loads["loaded_at"] = pd.to_datetime(loads.loaded_at).dt.tz_localize(None)
    rows = [row for origin in range(104, 145, 4) for row in replay(loads, origin)]
    replayed = pd.DataFrame(rows, columns=["series_id", "week_no", "ahead", "forecast", "lo", "hi"])
    actual = duck(d, demand.DENSE_DEMAND_SERIES_SQL)[["series_id", "week_no", "demand_cartons"]]
    both = replayed.merge(actual, on=["series_id", "week_no"])
    both = both[both.demand_cartons != 0]
    assert found.n_forecasts.sum() == len(both) > 0
    for ahead, part in both.groupby("ahead"):
        got, y = found.loc[ahead], part.demand_cartons
        assert got.mape == pytest.approx(100 * ((y - part.forecast).abs() / y).mean())
        assert got.bias_pct == pytest.approx(100 * (part.forecast.sum() / y.sum() - 1))
        assert got.band_coverage == pytest.approx(y.between(part.lo, part.hi).mean())
