"""Shipment delay result tables, each read straight from the input folder."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.functions.keys import quarter
from supplylens.functions.numeric import round_half_even, safe_div
from supplylens.operators import classification as clf
from supplylens.operators import delays as dl
from supplylens.operators import features as feat
from supplylens.operators import growing_models as growing
from supplylens.operators import models
from supplylens.operators.cleaning import shipment_model_set
from supplylens.operators.forest import load_forest
from supplylens.sources.sinks import run_output_dir, write_table
from supplylens.sources.tables import read_input

FOREST_TREES = 400
NEW_DAYS = 28
# Models need a full year of history.
FIRST_TESTED_QUARTER = 5


def model_set(spark: SparkSession, input_dir: str) -> DataFrame:
    return shipment_model_set(read_input(spark, input_dir, "shipments"))


def split_set(spark: SparkSession, input_dir: str) -> DataFrame:
    return dl.split(model_set(spark, input_dir))


def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    return split_set(spark, input_dir).select("shipment_id", "delayed", "split")


def standardize_delay_features(spark: SparkSession, input_dir: str) -> DataFrame:
    enc, z_cols, _ = dl.encoded(split_set(spark, input_dir))
    return enc.select("shipment_id", *z_cols)


def one_hot_encode_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    enc, _, dummies = dl.encoded(split_set(spark, input_dir))
    return enc.select("shipment_id", *dummies)


def stand_in_scored(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test shipments scored with the planted-coefficient risk."""
    test = split_set(spark, input_dir).where(F.col("split") == "test")
    return test.withColumn("score", dl.planted_risk()).withColumn("label", F.col("delayed"))


def delay_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return clf.confusion_matrix(stand_in_scored(spark, input_dir))


def delay_classification_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    return clf.classification_metrics(stand_in_scored(spark, input_dir), "stand_in")


def delay_roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    return clf.roc_curve(stand_in_scored(spark, input_dir))


def delay_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    return clf.roc_auc(stand_in_scored(spark, input_dir))


def watchlist(scored: DataFrame, n: int = dl.WATCHLIST) -> DataFrame:
    """The ``n`` highest rounded risks, ties by shipment id (a distributed top-n)."""
    ranked = scored.withColumn("delay_risk", round_half_even(F.col("score"), 3))
    return ranked.orderBy(F.col("delay_risk").desc(), F.col("shipment_id").asc()).limit(n).select(
        "shipment_id", "distance_km", "weather", "carrier", "border_toll_halts", "festival_window", "delay_risk"
    )


def delay_risk_watchlist(spark: SparkSession, input_dir: str) -> DataFrame:
    scored = model_set(spark, input_dir).withColumn("score", dl.planted_risk())
    return watchlist(scored)


def logistic_fit(spark: SparkSession, input_dir: str):
    enc, z_cols, dummies = dl.encoded(split_set(spark, input_dir))
    model, cols = dl.fit_logistic(enc, z_cols, dummies)
    return enc, model, cols


def coefficient_table(spark: SparkSession, model, cols: list[str]) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(cols, model.coefficients.toArray().tolist())
    ]
    df = spark.createDataFrame(rows, "term string, coefficient double")
    return df.withColumn("odds_ratio", F.when(F.col("term") != "intercept", F.exp("coefficient")))


def logistic_delay_model(spark: SparkSession, input_dir: str) -> DataFrame:
    _, model, cols = logistic_fit(spark, input_dir)
    return coefficient_table(spark, model, cols)


def odds_ratios(coefficients: DataFrame) -> DataFrame:
    return coefficients.where(F.col("term") != "intercept").select(
        F.col("term").alias("feature"), round_half_even(F.col("odds_ratio"), 3).alias("odds_ratio")
    ).orderBy(F.col("odds_ratio").desc(), F.col("feature"))


def delay_odds_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    return odds_ratios(logistic_delay_model(spark, input_dir))


def forest_fit(spark: SparkSession, input_dir: str, trees: int = FOREST_TREES):
    enc, _, dummies = dl.encoded(split_set(spark, input_dir))
    return enc, dl.fit_forest(enc, dummies, trees=trees)


def forest_delay_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Holdout delay probabilities from the random forest."""
    enc, forest = forest_fit(spark, input_dir)
    scored = dl.score_forest(forest, enc.where(F.col("split") == "test"))
    return scored.select("shipment_id", "delayed", F.col("score").alias("p_delayed"))


def delay_forest_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    _, forest = forest_fit(spark, input_dir)
    return models.importance_table(spark, forest.importances(), forest.features)


def roc_curves(scored: dict[str, DataFrame]) -> DataFrame:
    """ROC points per model over its scored rows; scores count as equal if they agree to 9 places."""
    curves = []
    for model, rows in scored.items():
        rows = rows.select("label", round_half_even(F.col("score"), 9).alias("score")).checkpoint(eager=True)
        curves.append(clf.roc_curve(rows).select(F.lit(model).alias("model"), "*"))
    return functools.reduce(DataFrame.unionByName, curves)


def scored_tests(spark: SparkSession, input_dir: str, trees: int = FOREST_TREES) -> dict[str, DataFrame]:
    """Test shipments scored by the fitted logistic and forest models."""
    enc, z_cols, dummies = dl.encoded(split_set(spark, input_dir))
    test = enc.where(F.col("split") == "test")
    logit, logit_cols = dl.fit_logistic(enc, z_cols, dummies)
    forest = dl.fit_forest(enc, dummies, trees=trees)
    return {"logistic": dl.score(logit, test, logit_cols), "random_forest": dl.score_forest(forest, test)}


def delay_model_roc_curves(spark: SparkSession, input_dir: str, trees: int = FOREST_TREES) -> DataFrame:
    """ROC curves of the fitted logistic and forest models on test shipments."""
    return roc_curves(scored_tests(spark, input_dir, trees))


def delay_risk_calibration(spark: SparkSession, input_dir: str, trees: int = FOREST_TREES) -> DataFrame:
    """Whether the models' delay risks can be read as probabilities: predicted beside observed share per risk band."""
    tables = [
        clf.calibration(scored).select(
            F.lit(model).alias("model"), "band", F.col("rows").alias("shipments"), F.col("mean_score").alias("mean_risk"), "observed_share"
        )
        for model, scored in scored_tests(spark, input_dir, trees).items()
    ]
    return functools.reduce(DataFrame.unionByName, tables)


def delay_risk_scoring(spark: SparkSession, input_dir: str, model_dir: str | None = None,
                       n: int = dl.WATCHLIST, trees: int = FOREST_TREES, new_days: int = NEW_DAYS) -> DataFrame:
    """The ``n`` highest delay risks among newly booked shipments.

    Shipments booked in the last ``new_days`` days up to the latest booking are new. The
    forest learns from all earlier ones, is saved with its list of features to a model
    folder in the shared directory and loaded back, as a scoring job would.
    """
    shipments = model_set(spark, input_dir)
    latest = shipments.agg(F.max("booked_at")).scalar()
    new = F.col("booked_at") > latest - F.make_dt_interval(F.lit(new_days))
    enc, _, dummies = dl.encoded(shipments.withColumn("split", F.when(new, "test").otherwise("train")))
    path = os.path.join(run_output_dir(spark, "delay-model", model_dir), "forest")
    dl.fit_forest(enc, dummies, trees=trees, folder=path)
    scored = dl.score_forest(load_forest(spark, path), enc.where(F.col("split") == "test"))
    top = scored.withColumn("delay_risk", round_half_even(F.col("score"), 3)).orderBy(
        F.col("delay_risk").desc(), F.col("shipment_id")
    ).limit(n)
    return top.select("shipment_id", "booked_at", "distance_km", "weather", "carrier", "delay_risk")


def delay_model_quarterly_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                              first_quarter: int = FIRST_TESTED_QUARTER) -> DataFrame:
    """How well a delay model warns in each quarter if it is trained anew on all shipments before it.

    Writes the scored shipments and the odds ratios of every quarter, and the metrics table, which
    is returned: training and test sizes, precision and recall at a risk of one half, and ROC AUC.
    """
    out = run_output_dir(spark, "quarterly-delay-model", output_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, os.path.join(out, name)))

    shipments = model_set(spark, input_dir).withColumn("quarter", quarter("booked_at")).where("quarter > 0")
    encoded, dummies = feat.one_hot(shipments, dl.CATEGORICAL)
    features = [*dl.NUMERIC, *dummies]
    rows = stored(encoded.select("shipment_id", "quarter", dl.LABEL, *features), "model_rows")
    fitted = growing.fit_growing(rows, dl.NUMERIC, dummies, dl.LABEL, "quarter", first_quarter)

    odds = [(m.period, name, float(w)) for m in fitted for name, w in zip(features, m.weights[1:])]
    write_table(
        spark.createDataFrame(odds, "quarter int, feature string, coefficient double").withColumn("odds_ratio", F.exp("coefficient")),
        os.path.join(out, "odds_ratios"),
    )
    scored = growing.score_periods(rows, features, "quarter", fitted).select(
        "quarter", "shipment_id", F.col(dl.LABEL).alias("label"), "score"
    )
    scored = stored(scored, "scored")
    warned, late = F.col("score") >= clf.THRESHOLD, F.col("label") == 1
    counts = scored.groupBy("quarter").agg(
        F.count("*").alias("n_test"), F.count_if(late).alias("n_delayed"), F.count_if(warned).alias("_warned"),
        F.count_if(warned & late).alias("_hits"),
    )
    sizes = spark.createDataFrame([(m.period, m.n_train) for m in fitted], "quarter int, n_train long")
    metrics = counts.join(F.broadcast(sizes), "quarter").join(clf.roc_auc_by(scored, "quarter"), "quarter").select(
        "quarter",
        "n_train",
        "n_test",
        "n_delayed",
        F.coalesce(safe_div(F.col("_hits"), F.col("_warned")), F.lit(0.0)).alias("precision"),
        F.coalesce(safe_div(F.col("_hits"), F.col("n_delayed")), F.lit(0.0)).alias("recall"),
        "roc_auc",
    )
    return stored(metrics, "metrics")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests
_MODEL_SET_SQL = """
WITH s AS (SELECT DISTINCT * FROM shipments),
m AS (SELECT * REPLACE (CASE lower(trim(weather)) WHEN 'clear' THEN 'Clear' WHEN 'rain' THEN 'Rain'
        WHEN 'fog' THEN 'Fog' END AS weather) FROM s),
ms AS (SELECT *, ('0x' || substr(md5('7|' || shipment_id), 1, 8))::UBIGINT AS h,
         1 / (1 + exp(-(-4.4::DOUBLE + 0.0016::DOUBLE * distance_km + 0.16::DOUBLE * congestion_index
           + 0.85::DOUBLE * (weather = 'Rain')::INT + 1.5::DOUBLE * (weather = 'Fog')::INT
           + 0.09::DOUBLE * truck_age_yrs + 0.16::DOUBLE * border_toll_halts + 0.02::DOUBLE * load_tonnes
           + 0.55::DOUBLE * (carrier = 'CarrierC')::INT + 0.7::DOUBLE * festival_window))) AS p
       FROM m WHERE weather IS NOT NULL AND congestion_index IS NOT NULL),
sp AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY delayed ORDER BY h, shipment_id)
          <= ceil(0.25 * count(*) OVER (PARTITION BY delayed)) THEN 'test' ELSE 'train' END AS split FROM ms),
te AS (SELECT * FROM sp WHERE split = 'test')
"""

STRATIFIED_SPLIT_SQL = _MODEL_SET_SQL + "SELECT shipment_id, delayed, split FROM sp"

STANDARDIZE_DELAY_FEATURES_SQL = _MODEL_SET_SQL + """,
st AS (SELECT avg(distance_km) m1, stddev_pop(distance_km) s1, avg(congestion_index) m2, stddev_pop(congestion_index) s2,
  avg(truck_age_yrs) m3, stddev_pop(truck_age_yrs) s3, avg(border_toll_halts) m4, stddev_pop(border_toll_halts) s4,
  avg(load_tonnes) m5, stddev_pop(load_tonnes) s5, avg(festival_window) m6, stddev_pop(festival_window) s6
  FROM sp WHERE split = 'train')
SELECT shipment_id,
  CASE WHEN s1 = 0 THEN 0 ELSE (distance_km - m1) / s1 END AS z_distance_km,
  CASE WHEN s2 = 0 THEN 0 ELSE (congestion_index - m2) / s2 END AS z_congestion_index,
  CASE WHEN s3 = 0 THEN 0 ELSE (truck_age_yrs - m3) / s3 END AS z_truck_age_yrs,
  CASE WHEN s4 = 0 THEN 0 ELSE (border_toll_halts - m4) / s4 END AS z_border_toll_halts,
  CASE WHEN s5 = 0 THEN 0 ELSE (load_tonnes - m5) / s5 END AS z_load_tonnes,
  CASE WHEN s6 = 0 THEN 0 ELSE (festival_window - m6) / s6 END AS z_festival_window
FROM sp, st
"""

ONE_HOT_ENCODE_DELAY_SQL = _MODEL_SET_SQL + """
SELECT shipment_id, (weather = 'Fog')::DOUBLE AS weather_Fog, (weather = 'Rain')::DOUBLE AS weather_Rain,
  (carrier = 'CarrierB')::DOUBLE AS carrier_CarrierB, (carrier = 'CarrierC')::DOUBLE AS carrier_CarrierC,
  (carrier = 'CarrierD')::DOUBLE AS carrier_CarrierD
FROM sp
"""

DELAY_CONFUSION_MATRIX_SQL = _MODEL_SET_SQL + """
SELECT a.actual, count(te.p) FILTER (WHERE te.p < 0.5) AS pred_on_time, count(te.p) FILTER (WHERE te.p >= 0.5) AS pred_delayed
FROM (VALUES (0), (1)) a(actual) LEFT JOIN te ON te.delayed = a.actual GROUP BY a.actual
"""

_AUC_SQL = _MODEL_SET_SQL + """,
auc AS (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END)
          / ((SELECT count(*) FROM te WHERE delayed = 1) * (SELECT count(*) FROM te WHERE delayed = 0)) AS roc_auc
        FROM te a JOIN te b ON a.delayed = 1 AND b.delayed = 0)
"""

DELAY_ROC_AUC_SQL = _AUC_SQL + """
SELECT roc_auc, (SELECT count(*) FROM te WHERE delayed = 1) AS n_pos, (SELECT count(*) FROM te WHERE delayed = 0) AS n_neg
FROM auc
"""

DELAY_CLASSIFICATION_METRICS_SQL = _AUC_SQL + """,
c AS (SELECT count(*) n, count(*) FILTER (WHERE p >= 0.5 AND delayed = 1) tp,
        count(*) FILTER (WHERE p >= 0.5 AND delayed = 0) fp, count(*) FILTER (WHERE p < 0.5 AND delayed = 1) fn,
        count(*) FILTER (WHERE p < 0.5 AND delayed = 0) tn FROM te),
r AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0.0) AS rc FROM c)
SELECT 'stand_in' AS model, round_even((tp + tn) / n * 1000, 0) / 1000 AS accuracy,
  round_even(pr * 1000, 0) / 1000 AS precision, round_even(rc * 1000, 0) / 1000 AS recall,
  round_even(coalesce(2 * pr * rc / nullif(pr + rc, 0), 0.0) * 1000, 0) / 1000 AS f1,
  round_even((SELECT roc_auc FROM auc) * 1000, 0) / 1000 AS roc_auc
FROM r
"""

DELAY_RISK_WATCHLIST_SQL = _MODEL_SET_SQL + """
SELECT shipment_id, distance_km, weather, carrier, border_toll_halts, festival_window,
  round_even(p * 1000, 0) / 1000 AS delay_risk
FROM ms ORDER BY delay_risk DESC, shipment_id LIMIT 15
"""
