"""Splits by a literal cut, stored plans, vendor charts, service by category and the normality test."""

import math

import pytest
from pyspark.sql import functions as F

from supplylens.functions.keys import split_hash
from supplylens.operators import features
from supplylens.plans import delays, demand
from tests.conftest import data_dir


@pytest.mark.parametrize("rows", [1, 7, 500])
def test_split_takes_the_first_hashes(spark, rows):
    df = spark.createDataFrame([(f"k{i}", i % 3 if i % 5 else None) for i in range(rows)], "id string, kind int")
    got = features.hashed_split(df, "id", ["kind"]).withColumn("h", split_hash("id")).collect()
    assert len(got) == rows
    for kind in {r.kind for r in got}:
        ordered = sorted((r for r in got if r.kind == kind), key=lambda r: (r.h, r.id))
        cut = math.ceil(0.25 * len(ordered))
        assert [r.split for r in ordered] == ["test"] * cut + ["train"] * (len(ordered) - cut)


def test_split_within_one_hash_goes_by_key(spark, monkeypatch):
    monkeypatch.setattr(features, "split_hash", lambda key, seed: F.lit(5).cast("long"))
    got = features.hashed_split(spark.createDataFrame([(x,) for x in "hgfedcba"], "id string"), "id")
    assert {r.id for r in got.where("split = 'test'").collect()} == {"a", "b"}


def test_split_of_an_empty_table(spark):
    assert features.hashed_split(spark.createDataFrame([], "id string"), "id").count() == 0


def test_upserting_the_same_loads_again_changes_nothing(spark, tmp_path):
    first = sorted(demand.demand_history_upsert(spark, data_dir("sf0.001"), str(tmp_path)).collect(), key=str)
    again = sorted(demand.demand_history_upsert(spark, data_dir("sf0.001"), str(tmp_path)).collect(), key=str)
    assert first == again and first


def test_new_shipments_are_scored_by_a_model_of_earlier_ones(spark, tmp_path):
    got = delays.delay_risk_scoring(spark, data_dir(), str(tmp_path), trees=10).collect()
    shipments = delays.model_set(spark, data_dir())
    latest = shipments.agg(F.max("booked_at")).first()[0]
    assert 0 < len(got) <= 15
    assert all((latest - r.booked_at).total_seconds() < 28 * 86400 for r in got)
    risks = [r.delay_risk for r in got]
    assert risks == sorted(risks, reverse=True) and 0 <= min(risks) and max(risks) <= 1


def test_roc_curves_of_fitted_models(spark):
    curves = delays.delay_model_roc_curves(spark, data_dir(), trees=10).toPandas()
    assert set(curves.model) == {"logistic", "random_forest"}
    for _, curve in curves.sort_values("point_no").groupby("model"):
        assert curve.point_no.tolist() == list(range(len(curve)))
        assert curve.fpr.is_monotonic_increasing and curve.tpr.is_monotonic_increasing
        assert curve.fpr.iloc[-1] == curve.tpr.iloc[-1] == 1
        area = ((curve.tpr + curve.tpr.shift()) / 2 * curve.fpr.diff()).sum()
        assert area > 0.6


def test_calibration_of_fitted_models(spark):
    found = delays.delay_risk_calibration(spark, data_dir(), trees=10).toPandas()
    tests = {m: s.select("label", "score").toPandas() for m, s in delays.scored_tests(spark, data_dir(), trees=10).items()}
    assert len(found) == 20
    for model, bands in found.groupby("model"):
        risk, label = (tests[model].score * 1000).round() / 1000, tests[model].label
        assert bands.shipments.sum() == len(risk)
        for row in bands.itertuples():
            inside = (risk >= (row.band - 1) / 10) & ((risk < row.band / 10) | (row.band == 10))
            assert row.shipments == inside.sum()
            if inside.any():
                assert row.mean_risk == pytest.approx(risk[inside].mean())
                assert row.observed_share == pytest.approx(label[inside].mean())
            else:
                assert row.mean_risk != row.mean_risk and row.observed_share != row.observed_share
