import numpy as np
import pytest

from supplylens.functions.distributions import t_quantile
from supplylens.operators.companions import item_companions
from supplylens.operators.demand_evidence import event_uplift


def test_t_quantiles_match_published_tables():
    published = {(0.975, 1): 12.7062, (0.975, 2): 4.3027, (0.975, 10): 2.2281, (0.95, 30): 1.6973, (0.975, 10**9): 1.95996}
    for (p, dof), value in published.items():
        assert t_quantile(p, dof) == pytest.approx(value, abs=6e-5)
        assert t_quantile(1 - p, dof) == pytest.approx(-value, abs=6e-5)


def test_companions_of_a_few_baskets(spark):
    pairs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (4, "c")], "txn_id long, item string")
    found = {r["item"]: r for r in item_companions(pairs).collect()}
    assert (found["a"]["companion"], found["b"]["companion"], found["c"]["companion"]) == ("b", "a", None)
    assert found["a"]["lift"] == pytest.approx(4 / 3) and found["a"]["g2"] == pytest.approx(1.726, abs=1e-3)
    assert found["c"]["baskets"] == 1 and found["c"]["g2"] is None


def test_event_uplift_finds_the_effects_that_demand_was_made_with(spark):
    # Demand is made up: 200 cartons, 30 more in promotions, 50 more in festival weeks, and noise.
    random = np.random.default_rng(5)
    rows = []
    for week in range(1, 157):
        promo, festival = int(week % 9 == 0), int(40 <= (week - 1) % 52 <= 43)
        for series in ("full", "without promotions"):
            promoted = promo if series == "full" else 0
            cartons = None if week == 7 else int(200 + 30 * promoted + 50 * festival + random.integers(-3, 4))
            rows.append((series, week, cartons, promoted, festival))
    made = spark.createDataFrame(rows, "series_id string, week_no long, demand_cartons long, promo_flag int, festival_flag int")
    loads = made.selectExpr("*", "date '2023-07-03' AS week_start", "timestamp '2023-07-10 00:00:00' AS loaded_at")
    found = event_uplift(loads).toPandas().set_index("series_id")
    assert found.loc["full", "n_weeks"] == 155
    assert found.loc["full", "promo_cartons"] == pytest.approx(30, abs=2)
    assert found.loc["full", "festival_cartons"] == pytest.approx(50, abs=3)
    assert found.loc["full", "promo_t"] > 10
    assert found.loc["without promotions"].drop("n_weeks").isna().all()
