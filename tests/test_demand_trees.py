import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from supplylens.operators import demand as dm
from supplylens.plans import demand
from tests.conftest import data_dir


class WeightedLags:
    """Stands in for fitted trees: a sum of features with known weights."""

    WEIGHTS = {"lag_1": 0.5, "lag_2": 0.2, "lag_52": 0.1, "roll_mean_4": 0.15, "festival_flag": 3.0, "sin_w": 0.25}

    def transform(self, rows):
        at = {name: vector_to_array("features")[i] for i, name in enumerate(dm.FEATURES)}
        return rows.withColumn("prediction", sum((at[name] * w for name, w in self.WEIGHTS.items()), F.lit(0.0)))


def test_winners(spark):
    tested = spark.createDataFrame(
        [("A", 10, 9.0, 10.0), ("A", 0, 5.0, 500.0), ("B", 10, 9.0, 11.0), ("C", 0, 1.0, 1.0)],
        "series_id string, actual long, _hw double, _gb double",
    )
    weeks = {"A": 130, "B": 130, "C": 130, "D": 104, "E": 103}
    series = spark.createDataFrame([(s,) for s, n in weeks.items() for _ in range(n)], "series_id string")
    found = {r.series_id: r.model for r in demand.winning_models(tested, series).collect()}
    assert found == {"A": "gradient_boosting", "B": "holt_winters", "C": "holt_winters", "D": "holt_winters"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_by_the_better_model(spark, tmp_path, scale):
    folder, out = data_dir(scale), str(tmp_path)
    forecast = demand.winning_model_forecast_run(spark, folder, out, rounds=10).toPandas()
    weeks = demand.dense_demand_series(spark, folder).groupBy("series_id").count().toPandas().set_index("series_id")["count"]
    assert set(forecast.series_id) == set(weeks[weeks >= 104].index)
    assert set(spark.read.parquet(f"{out}/short_series").toPandas().series_id) == set(weeks[weeks < 104].index)
    by_series = forecast.groupby("series_id")
    assert (by_series.week_no.apply(sorted).map(tuple) == tuple(range(157, 169))).all()
    assert (by_series.model.nunique() == 1).all()
    width = forecast.hi_95 - forecast.lo_95
    assert (width.groupby(forecast.series_id).agg(np.ptp) <= 2).all()
    assert (forecast[["forecast_cartons", "lo_95", "hi_95"]] % 1 == 0).all(axis=None)
    winners = spark.read.parquet(f"{out}/winners").toPandas().set_index("series_id")
    assert (winners.model == "gradient_boosting").eq(winners.mape_gradient_boosting < winners.mape_holt_winters).all()
