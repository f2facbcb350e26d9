import numpy as np
import pytest
from supplylens.operators import growing_models as growing
from supplylens.plans import delays
from tests.conftest import data_dir


def separate_fit(x, y):
    """The same penalised model fitted on its own, by plain Newton steps."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty
        weights = weights - np.linalg.solve(hessian, design.T @ (p - y) + penalty @ weights)
    return weights


def auc(label, score):
    late, on_time = score[label == 1], score[label == 0]
    if not len(late) or not len(on_time):
        return None
    return np.mean((late[:, None] > on_time) + 0.5 * (late[:, None] == on_time))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarterly_models_equal_separate_fits(spark, tmp_path, scale):
    found = delays.delay_model_quarterly_run(spark, data_dir(scale), str(tmp_path)).toPandas().set_index("quarter")
    rows = delays.model_set(spark, data_dir(scale)).toPandas()
    start = np.datetime64("2023-07-03")
    quarters = ((rows.booked_at.to_numpy() - start) // np.timedelta64(91, "D") + 1).astype(int)
    assert sorted(found.index) == sorted(q for q in set(quarters) if q >= 5)

    numeric = rows[list(delays.dl.NUMERIC)].to_numpy(float)
    dummies = np.column_stack(
        [rows[c] == level for c in ("weather", "carrier") for level in sorted(rows[c].unique())[1:]]
    ).astype(float)
    late = rows.delayed.to_numpy()
    odds = spark.read.parquet(str(tmp_path / "odds_ratios")).toPandas()
    for q, got in found.iterrows():
        before, now = quarters < q, quarters == q
        mean, deviation = numeric[before].mean(axis=0), numeric[before].std(axis=0)
        x = np.column_stack([(numeric - mean) / deviation, dummies])
        weights = separate_fit(x[before], late[before])
        np.testing.assert_allclose(odds[odds.quarter == q].coefficient, weights[1:], atol=1e-7)
        score = 1 / (1 + np.exp(-weights[0] - x[now] @ weights[1:]))
        hits = ((score >= 0.5) & (late[now] == 1)).sum()
        assert (got.n_train, got.n_test, got.n_delayed) == (before.sum(), now.sum(), late[now].sum())
        assert got.precision == pytest.approx(hits / max((score >= 0.5).sum(), 1))
        assert got.recall == pytest.approx(hits / max(late[now].sum(), 1))
        assert got.roc_auc == pytest.approx(auc(late[now], score))


def test_gaps_constant_features_and_no_history(spark):
    # Periods 1, 3 and 4 have rows; x is constant until 3, and "rare" is 0 until then.
    random = np.random.default_rng(1)
    rows = [(p, 1.0 if p < 3 else float(random.normal()), float(p == 3), int(random.random() < 0.4)) for p in (1, 3, 4) for _ in range(50)]
    frame = spark.createDataFrame(rows, "period int, x double, rare double, late int")
    models = growing.fit_growing(frame, ["x"], ["rare"], "late", "period", 2)
    assert [(m.period, m.n_train) for m in models] == [(3, 50), (4, 100)]
    assert models[0].weights[1:].tolist() == [0, 0]
    assert growing.fit_growing(frame, ["x"], ["rare"], "late", "period", 5) == []
    assert growing.score_periods(frame, ["x", "rare"], "period", models).count() == 100
