"""Shipment delay risk: features, a planted-coefficient risk score, and model fitting.

The model set, split and encodings are shared by the logistic and forest models
and by the fixed-coefficient score, which lets every evaluation be checked
exactly against SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.operators import features as feat
from supplylens.operators import forest, models
from supplylens.sources.sinks import ensure_checkpoint_dir

NUMERIC = ("distance_km", "congestion_index", "truck_age_yrs", "border_toll_halts", "load_tonnes", "festival_window")
CATEGORICAL = ("weather", "carrier")
LABEL = "delayed"
WATCHLIST = 15

# Log-odds of delay of the fixed-coefficient risk score, term by term in the order they
# are added: intercept, then (column, level or None for a numeric, weight).
PLANTED_INTERCEPT = -4.4
PLANTED_TERMS = (
    ("distance_km", None, 0.0016),
    ("congestion_index", None, 0.16),
    ("weather", "Rain", 0.85),
    ("weather", "Fog", 1.5),
    ("truck_age_yrs", None, 0.09),
    ("border_toll_halts", None, 0.16),
    ("load_tonnes", None, 0.02),
    ("carrier", "CarrierC", 0.55),
    ("festival_window", None, 0.7),
)


def planted_risk() -> Column:
    """Probability of delay under the planted logistic coefficients."""
    x = F.lit(PLANTED_INTERCEPT)
    for col, level, weight in PLANTED_TERMS:
        term = F.col(col) if level is None else (F.col(col) == level).cast("int")
        x = x + F.lit(weight) * term
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def split(model_set: DataFrame) -> DataFrame:
    """Stratified 75/25 split: the delayed share is the same in train and test."""
    return feat.hashed_split(model_set, "shipment_id", strata=[LABEL])


def encoded(split_set: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Standardized numerics (fitted on train) and drop-first dummies (train levels).

    The split table feeds several fits and aggregates, so it is checkpointed to the
    shared folder first: every later action reads it instead of redoing the split.
    """
    ensure_checkpoint_dir(split_set.sparkSession)
    split_set = split_set.checkpoint(eager=True)
    train = split_set.where(F.col("split") == "train")
    std = feat.standardize(split_set, NUMERIC, fit_on=train)
    enc, dummies = feat.one_hot(std, CATEGORICAL, fit_on=train)
    return enc, [f"z_{c}" for c in NUMERIC], dummies


def fit_logistic(enc: DataFrame, z_cols: list[str], dummies: list[str], c: float = 1.0):
    cols = z_cols + dummies
    return models.logistic_l2(enc.where(F.col("split") == "train"), cols, LABEL, c=c), cols


def fit_forest(enc: DataFrame, dummies: list[str], trees: int = 400, min_leaf: int = 5, folder: str | None = None) -> forest.Forest:
    """A forest whose nodes each try as many features as the square root of their number."""
    cols = list(NUMERIC) + dummies
    train = enc.where(F.col("split") == "train")
    return forest.fit_forest(train, cols, LABEL, trees, min_leaf, tries=math.ceil(math.sqrt(len(cols))), folder=folder)


def score_forest(fitted: forest.Forest, df: DataFrame) -> DataFrame:
    """Adds the forest's ``score`` (probability of delay) and ``label`` to every row of ``df``."""
    return fitted.transform(df).withColumn("label", F.col(LABEL)).withColumnRenamed("prediction", "score")


def score(model, df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``score`` (probability of delay) and ``label`` to every row of ``df``."""
    out = model.transform(models.assemble(df, cols))
    return out.withColumn("score", models.positive_probability()).withColumn("label", F.col(LABEL)).drop(
        "features", "rawPrediction", "probability", "prediction"
    )
