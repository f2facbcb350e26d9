"""Whole analysis jobs: each reads its inputs, computes every result table, writes them
as one dataset per table and returns its headline table read back from storage.

Tables that several later results depend on (the replenishment policy, clean demand
series, basket items) are written first and read back, which cuts the lineage so a
lost executor recomputes from stored files rather than from the raw inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.functions.numeric import round_half_even
from supplylens.operators import basket as bk
from supplylens.operators import classification as clf
from supplylens.operators import delays as dl
from supplylens.operators import demand as dm
from supplylens.operators import features as feat
from supplylens.operators import freight as fr
from supplylens.operators import holt_winters as hw
from supplylens.operators import inventory as inv
from supplylens.operators import models
from supplylens.operators import regression as reg
from supplylens.operators import segments as sg
from supplylens.operators import supplier as sup
from supplylens.operators.cleaning import (
    basket_line_rows, cycle_rows, delivery_rows, freight_model_set, inspection_rows, profile_rows,
    shipment_model_set, sku_rows,
)
from supplylens.plans import delays as delay_plans
from supplylens.plans import demand as demand_plans
from supplylens.plans import freight as freight_plans
from supplylens.plans import inventory as inventory_plans
from supplylens.sources.finished import FinishedAnalyses
from supplylens.sources.sinks import run_output_dir, write_table
from supplylens.sources.tables import read_input


def _stored(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    path = write_table(df, os.path.join(out, name))
    return spark.read.parquet(path)


def inventory_policy_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replenishment plan, ABC summary, service-level audit and lead-time demand histograms."""
    out = run_output_dir(spark, "inventory", output_dir)
    skus = sku_rows(read_input(spark, input_dir, "sku_master"))
    cycles = cycle_rows(read_input(spark, input_dir, "lead_cycles"))
    write_table(inv.unplannable(skus), os.path.join(out, "quarantined_skus"))
    policy = _stored(spark, inv.replenishment_plan(skus, keep_policy_columns=True), out, "policy")
    plan = inventory_plans.store_plan(policy.select(*inv.PLAN_COLUMNS), out)
    write_table(inv.service_level_check(policy, cycles), os.path.join(out, "service_level_check"))
    write_table(inv.lead_time_demand_histogram(cycles, plan), os.path.join(out, "lead_time_demand_histogram"))
    return plan


def supplier_quality_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Control charts, rate tests, lead-time tests, scorecard and the worst vendor's chart."""
    out = run_output_dir(spark, "supplier", output_dir)
    insp = _stored(spark, inspection_rows(read_input(spark, input_dir, "inspections")), out, "kept_inspections")
    deliveries = delivery_rows(read_input(spark, input_dir, "lead_times"))
    write_table(sup.spc_table(insp), os.path.join(out, "spc"))
    write_table(sup.vendor_proportion_tests(insp), os.path.join(out, "ztests"))
    write_table(sup.vendor_lead_time_tests(deliveries), os.path.join(out, "leadtime_tests"))
    write_table(sup.worst_vendor_p_chart(insp), os.path.join(out, "worst_vendor_p_chart"))
    return _stored(spark, sup.vendor_scorecard(insp, deliveries), out, "scorecard")


def basket_rules_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Item sets, supports, pair rules, how many have enough lift to be listed, and the top rules."""
    out = run_output_dir(spark, "basket", output_dir)
    pairs = _stored(spark, bk.basket_items(basket_line_rows(read_input(spark, input_dir, "basket_lines"))), out, "basket_items")
    write_table(bk.basket_item_sets(pairs), os.path.join(out, "item_sets"))
    write_table(bk.item_support(pairs), os.path.join(out, "item_support"))
    write_table(bk.pair_support(pairs), os.path.join(out, "pair_support"))
    rules = _stored(spark, bk.association_rules(pairs), out, "rules")
    lifted = rules.agg(F.count_if(F.col("lift") > bk.MIN_LIFT).alias("rules"))
    write_table(lifted, os.path.join(out, "rule_count"))
    return _stored(spark, bk.top_rules(rules), out, "top_rules")


def demand_forecast_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                        rounds: int = demand_plans.GBT_ROUNDS) -> DataFrame:
    """Backtest of Holt-Winters and boosted trees, their accuracy, and a 12-week forecast
    with 95% bands from Holt-Winters refitted on all history."""
    out = run_output_dir(spark, "demand", output_dir)
    series = _stored(spark, dm.dense_series(read_input(spark, input_dir, "demand_weeks")), out, "series")
    features = _stored(spark, dm.feature_table(series), out, "features")
    relative = demand_plans.training_features(series, features)
    model = demand_plans.gbt_demand_model(relative, rounds=rounds)
    bt = _stored(spark, demand_plans.backtest(series, relative, model), out, "_backtest_raw")
    write_table(
        bt.select("series_id", "week_no", "actual", round_half_even(F.col("_hw"), 1).alias("holt_winters"),
                  round_half_even(F.col("_gb"), 1).alias("gradient_boosting")),
        os.path.join(out, "backtest"),
    )
    metrics = dm.forecast_accuracy(bt, "actual", {"holt_winters": "_hw", "gradient_boosting": "_gb"})
    write_table(metrics, os.path.join(out, "metrics"))
    write_table(models.importance_table(spark, model.featureImportances.toArray().tolist(), dm.FEATURES), os.path.join(out, "feature_importance"))
    write_table(hw.short_series(series), os.path.join(out, "short_series"))
    fc = demand_plans.forecast_bands(hw.holt_winters(series, horizon=demand_plans.HORIZON))
    return _stored(spark, fc, out, "forecast")


def shipment_delay_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                       trees: int = delay_plans.FOREST_TREES) -> DataFrame:
    """Logistic and forest delay models: metrics, forest confusion, odds ratios,
    importances and the forest's watchlist over all shipments."""
    out = run_output_dir(spark, "delay", output_dir)
    split_set = _stored(spark, dl.split(shipment_model_set(read_input(spark, input_dir, "shipments"))), out, "split")
    enc, z_cols, dummies = dl.encoded(split_set)
    logit, logit_cols = dl.fit_logistic(enc, z_cols, dummies)
    forest = dl.fit_forest(enc, dummies, trees=trees)
    test = enc.where(F.col("split") == "test")
    logit_scored = dl.score(logit, test, logit_cols)
    forest_scored = dl.score_forest(forest, test)
    metrics = clf.classification_metrics(logit_scored, "logistic").unionByName(
        clf.classification_metrics(forest_scored, "random_forest")
    )
    write_table(clf.confusion_matrix(forest_scored), os.path.join(out, "confusion_rf"))
    write_table(delay_plans.roc_curves({"logistic": logit_scored, "random_forest": forest_scored}), os.path.join(out, "roc_curves"))
    coefs = delay_plans.coefficient_table(spark, logit, logit_cols)
    write_table(coefs, os.path.join(out, "coefficients"))
    write_table(delay_plans.odds_ratios(coefs), os.path.join(out, "odds_ratios"))
    write_table(models.importance_table(spark, forest.importances(), forest.features), os.path.join(out, "importance"))
    all_scored = dl.score_forest(forest, enc)
    write_table(delay_plans.watchlist(all_scored), os.path.join(out, "watchlist"))
    write_table(all_scored.agg(F.count(F.lit(1)).alias("rows_scored")), os.path.join(out, "rows_scored"))
    return _stored(spark, metrics, out, "metrics")


def freight_cost_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                     trees: int = freight_plans.FOREST_TREES) -> DataFrame:
    """OLS and forest cost models: drivers, fit, diagnostics, metrics, residuals and quotes
    for the new lanes (lanes with a level unseen in training are set aside)."""
    out = run_output_dir(spark, "freight", output_dir)
    sp = _stored(spark, fr.split(freight_model_set(read_input(spark, input_dir, "freight_moves"))), out, "split")
    lanes = freight_plans.lanes(spark, input_dir)
    train = sp.where(F.col("split") == "train")
    known = lanes
    for c in fr.CATEGORICAL:
        known = known.where(F.col(c).isin(feat.levels(train, c)))
    write_table(lanes.join(known.select("lane"), "lane", "left_anti"), os.path.join(out, "rejected_lanes"))
    enc, cols, enc_lanes = fr.design(sp, extra=known)
    fit = reg.ols_fit(enc.where(F.col("split") == "train"), cols, fr.LABEL)
    forest = fr.fit_forest(enc, cols, trees=trees)
    write_table(reg.coefficient_table(spark, fit), os.path.join(out, "coefficients"))
    write_table(reg.fit_statistics(spark, fit), os.path.join(out, "fit_statistics"))
    write_table(reg.residual_diagnostics(spark, enc.where(F.col("split") == "train"), fit, fr.LABEL, "shipment_id"),
                os.path.join(out, "residual_diagnostics"))
    test = forest.transform(enc.where(F.col("split") == "test")).select(
        "shipment_id", F.col(fr.LABEL), reg.prediction(fit.terms, fit.coef).alias("_ols"), F.col("prediction").alias("_rf")
    )
    write_table(reg.regression_metrics(test, fr.LABEL, {"ols": "_ols", "random_forest": "_rf"}), os.path.join(out, "metrics"))
    write_table(test.select("shipment_id", F.col(fr.LABEL).alias("actual"), F.col("_ols").alias("fitted"),
                            (F.col(fr.LABEL) - F.col("_ols")).alias("residual")), os.path.join(out, "residuals"))
    return _stored(spark, freight_plans.quotes(enc_lanes, fit, forest), out, "quotes")


def sku_segmentation_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """k swept from 2 to 7, best k by silhouette, SKU clusters with segment names."""
    out = run_output_dir(spark, "segments", output_dir)
    pts = _stored(spark, sg.standardized(profile_rows(read_input(spark, input_dir, "sku_profile"))), out, "profiles_z")
    rows, best_k, fitted = sg.cluster_sweep(pts)
    diag = spark.createDataFrame(rows, "k int, inertia double, silhouette double").withColumn("is_best", F.col("k") == best_k)
    write_table(diag, os.path.join(out, "diagnostics"))
    clustered = _stored(spark, sg.assign(fitted[best_k], pts), out, "clustered")
    names = sg.segment_names(sg.cluster_centers(clustered))
    profile = clustered.join(F.broadcast(names), "cluster")
    write_table(profile.select("sku_id", *sg.FEATURES, "cluster", "segment"), os.path.join(out, "profile"))
    write_table(sg.cluster_centers(clustered).join(F.broadcast(names), "cluster"), os.path.join(out, "centers"))
    write_table(sg.segment_sizes(profile), os.path.join(out, "segment_sizes"))
    return _stored(spark, profile.select("sku_id", "cluster", "segment"), out, "assignments")


def finished_analyses(spark: SparkSession, input_dir: str, output_dir: str, results: dict[str, str],
                      rounds: int, trees: int) -> dict[str, str]:
    """The result folder of each analysis: the one in ``results``, else one below ``output_dir`` that was
    made from the same input files, else that of a new run."""
    store = FinishedAnalyses(spark, output_dir)
    analyses = {
        "demand": (["demand_weeks"], lambda out: demand_forecast_run(spark, input_dir, out, rounds=rounds), f"rounds={rounds}"),
        "inventory": (["sku_master", "lead_cycles"], lambda out: inventory_policy_run(spark, input_dir, out), ""),
        "delay": (["shipments"], lambda out: shipment_delay_run(spark, input_dir, out, trees=trees), f"trees={trees}"),
        "supplier": (["inspections", "lead_times"], lambda out: supplier_quality_run(spark, input_dir, out), ""),
        "freight": (["freight_moves", "lanes"], lambda out: freight_cost_run(spark, input_dir, out, trees=trees), f"trees={trees}"),
        "segments": (["sku_profile"], lambda out: sku_segmentation_run(spark, input_dir, out), ""),
        "basket": (["basket_lines"], lambda out: basket_rules_run(spark, input_dir, out), ""),
    }
    return {
        name: results.get(name) or store.folder(name, input_dir, tables, run, settings)
        for name, (tables, run, settings) in analyses.items()
    }


def kpi_summary(spark: SparkSession, input_dir: str, output_dir: str | None = None, results: dict[str, str] | None = None,
                rounds: int = demand_plans.GBT_ROUNDS, trees: int = delay_plans.FOREST_TREES) -> DataFrame:
    """Three headline figures per analysis as (analysis, kpi, value) rows.

    Reads the figures from stored result tables; each is a small aggregate of one of them.
    ``results`` names the folders of analyses that are finished already. Others are run into
    ``output_dir``, where a later call finds them: with the same ``output_dir`` only analyses
    whose input files changed are run again.
    """
    out = run_output_dir(spark, "kpi", output_dir)
    folders = finished_analyses(spark, input_dir, out, results or {}, rounds, trees)

    def read(job: str, table: str) -> DataFrame:
        return spark.read.parquet(os.path.join(folders[job], table))

    forecast, plan, delay_metrics = read("demand", "forecast"), read("inventory", "plan"), read("delay", "metrics")
    card, quotes, assignments = read("supplier", "scorecard"), read("freight", "quotes"), read("segments", "assignments")

    def kpi(analysis: str, name: str, value_df: DataFrame) -> DataFrame:
        return value_df.select(F.lit(analysis).alias("analysis"), F.lit(name).alias("kpi"), F.col("value").cast("double"))

    metrics = read("demand", "metrics")
    top_sku = plan.orderBy(F.col("annual_value_inr").desc(), F.col("sku_id")).limit(1).select("sku_id")
    service = read("inventory", "service_level_check")
    abc = read("inventory", "abc_summary")
    fm = read("freight", "metrics")
    diag = read("segments", "diagnostics")
    parts = [
        kpi("demand", "mape_holt_winters", metrics.where("model = 'holt_winters'").agg(F.avg("mape_holdout_pct").alias("value"))),
        kpi("demand", "mape_gradient_boosting", metrics.where("model = 'gradient_boosting'").agg(F.avg("mape_holdout_pct").alias("value"))),
        kpi("demand", "horizon_weeks", forecast.agg(F.max("week_no") - F.min("week_no") + 1).toDF("value")),
        kpi("inventory", "skus", plan.agg(F.count(F.lit(1)).alias("value"))),
        kpi("inventory", "a_value_share_pct", abc.agg(F.coalesce(F.sum(F.when(F.col("abc_class") == "A", F.col("value_share_pct"))), F.lit(0.0)).alias("value"))),
        kpi("inventory", "top_sku_achieved", top_sku.join(service, "sku_id", "left").select(F.col("achieved").alias("value"))),
        kpi("delay", "forest_recall", delay_metrics.where("model = 'random_forest'").select(F.col("recall").alias("value"))),
        kpi("delay", "forest_roc_auc", delay_metrics.where("model = 'random_forest'").select(F.col("roc_auc").alias("value"))),
        kpi("delay", "rows_scored", read("delay", "rows_scored").select(F.col("rows_scored").alias("value"))),
        kpi("supplier", "vendors", card.agg(F.count(F.lit(1)).alias("value"))),
        kpi("supplier", "preferred_vendors", card.agg(F.count_if(F.col("tier") == "Preferred").alias("value"))),
        kpi("supplier", "exit_vendors", card.agg(F.count_if(F.col("tier") == "Exit/PIP").alias("value"))),
        kpi("freight", "ols_r2_test", fm.where("model = 'ols'").select(F.col("r2_test").alias("value"))),
        kpi("freight", "ols_mape_pct", fm.where("model = 'ols'").select(F.col("mape_pct").alias("value"))),
        kpi("freight", "lanes_quoted", quotes.agg(F.count(F.lit(1)).alias("value"))),
        kpi("segments", "best_k", diag.where("is_best").select(F.col("k").alias("value"))),
        kpi("segments", "skus", assignments.agg(F.count(F.lit(1)).alias("value"))),
        kpi("segments", "rules", read("basket", "rule_count").select(F.col("rules").alias("value"))),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return _stored(spark, result, out, "kpi_summary")
