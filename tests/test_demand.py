import numpy as np
import pytest

from supplylens.plans import demand
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (demand.dense_demand_series, demand.DENSE_DEMAND_SERIES_SQL, ["series_id", "week_no"]),
    (demand.demand_history_upsert, demand.DEMAND_HISTORY_UPSERT_SQL, ["series_id", "week_no"]),
    (demand.demand_lag_features, demand.DEMAND_LAG_FEATURES_SQL, ["series_id", "week_no"]),
    (demand.demand_rolling_means, demand.DEMAND_ROLLING_MEANS_SQL, ["series_id", "week_no"]),
    (demand.demand_calendar_features, demand.DEMAND_CALENDAR_FEATURES_SQL, ["series_id", "week_no"]),
    (demand.demand_feature_table, demand.DEMAND_FEATURE_TABLE_SQL, ["series_id", "week_no"]),
    (demand.demand_holdout_split, demand.DEMAND_HOLDOUT_SPLIT_SQL, ["series_id", "week_no"]),
    (demand.forecast_accuracy, demand.FORECAST_ACCURACY_SQL, ["series_id", "model"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, key, scale):
    d = data_dir(scale)
    assert_matches(query(spark, d), d, sql, key)


def _brute_holt_winters(y, alpha, beta, gamma, m=52):
    """Direct transcription of the recursion with dict-indexed states, for checking."""
    T = len(y)
    l = {0: sum(y[:m]) / m}
    b = {0: (sum(y[m:2 * m]) / m - l[0]) / m}
    s = {i - m: ((y[i - 1] - l[0]) + (y[i + m - 1] - l[0] - m * b[0])) / 2 for i in range(1, m + 1)}
    fitted = []
    for t in range(1, T + 1):
        fitted.append(l[t - 1] + b[t - 1] + s[t - m])
        l[t] = alpha * (y[t - 1] - s[t - m]) + (1 - alpha) * (l[t - 1] + b[t - 1])
        b[t] = beta * (l[t] - l[t - 1]) + (1 - beta) * b[t - 1]
        s[t] = gamma * (y[t - 1] - l[t - 1] - b[t - 1]) + (1 - gamma) * s[t - m]
    return l, b, s, fitted


def test_holt_winters_fixed_params_matches_recursion(spark):
    d = data_dir()
    got = demand.holt_winters_fixed_params(spark, d).toPandas()
    dense = duck(d, demand.DENSE_DEMAND_SERIES_SQL).sort_values(["series_id", "week_no"])
    checked = 0
    for sid, grp in dense.groupby("series_id"):
        y = grp["demand_cartons"].astype(float).tolist()
        train = y[:-26]
        mine = got[got.series_id == sid].sort_values("week_no")
        if len(train) < 104:
            assert mine.empty
            continue
        l, b, s, _ = _brute_holt_winters(train, 0.3, 0.05, 0.2)
        T = len(train)
        want = [l[T] + h * b[T] + s[T - 52 + 1 + (h - 1) % 52] for h in range(1, 27)]
        np.testing.assert_allclose(mine["holt_winters"].to_numpy(), want, rtol=1e-9)
        assert mine["actual"].tolist() == [int(v) for v in y[-26:]]
        checked += 1
    assert checked > 0


def test_forecast_bands_match_recursion(spark):
    d = data_dir()
    got = demand.demand_forecast_bands(spark, d).toPandas()
    dense = duck(d, demand.DENSE_DEMAND_SERIES_SQL).sort_values(["series_id", "week_no"])
    for sid, grp in list(dense.groupby("series_id"))[:5]:
        y = grp["demand_cartons"].astype(float).tolist()
        mine = got[got.series_id == sid].sort_values("week_no")
        if len(y) < 104:
            assert mine.empty
            continue
        l, b, s, fitted = _brute_holt_winters(y, 0.3, 0.05, 0.2)
        T = len(y)
        sd = np.std(np.array(y) - np.array(fitted))
        f = np.rint([l[T] + h * b[T] + s[T - 52 + 1 + (h - 1) % 52] for h in range(1, 13)])
        np.testing.assert_allclose(mine["forecast_cartons"].to_numpy(), f)
        np.testing.assert_allclose(mine["lo_95"].to_numpy(), np.rint(f - 1.96 * sd))
        np.testing.assert_allclose(mine["hi_95"].to_numpy(), np.rint(f + 1.96 * sd))
        assert mine["week_no"].tolist() == list(range(157, 169))
