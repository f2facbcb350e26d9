"""SKU segmentation result tables, each read straight from the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.operators import segments as sg
from supplylens.operators.cleaning import profile_rows
from supplylens.sources.sinks import ensure_checkpoint_dir
from supplylens.sources.tables import read_input


def profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Kept SKU profiles with their standardized features."""
    return sg.standardized(profile_rows(read_input(spark, input_dir, "sku_profile")))


def banded(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profiles with the stand-in clusters by bands of weekly picks."""
    return sg.pick_band_clusters(profiles(spark, input_dir))


def cluster_centers(spark: SparkSession, input_dir: str) -> DataFrame:
    return sg.cluster_centers(banded(spark, input_dir))


def name_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return sg.name_segments(banded(spark, input_dir))


def segment_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    return sg.segment_sizes(name_segments(spark, input_dir))


def cluster_silhouette(spark: SparkSession, input_dir: str) -> DataFrame:
    return sg.silhouette(sg.pick_band_clusters(stored_profiles(spark, input_dir)))


def stored_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardized profiles checkpointed to the shared folder: every k-means start and
    silhouette pass reads them instead of redoing the cleaning and scaling."""
    ensure_checkpoint_dir(spark)
    return profiles(spark, input_dir).checkpoint(eager=True)


def kmeans_segments(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """k-means (best of 10 starts) on standardized profiles, with cluster per SKU."""
    pts = stored_profiles(spark, input_dir)
    model, _ = sg.kmeans_best_of(pts, k)
    return sg.assign(model, pts).select("sku_id", "cluster", *sg.FEATURES)


def cluster_diagnostics(spark: SparkSession, input_dir: str) -> DataFrame:
    rows, best_k, _ = sg.cluster_sweep(stored_profiles(spark, input_dir))
    df = spark.createDataFrame(rows, "k int, inertia double, silhouette double")
    return df.withColumn("is_best", F.col("k") == best_k).orderBy("k")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for the tests
_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM sku_profile WHERE demand_cv IS NOT NULL),
c AS (SELECT *, CASE WHEN weekly_picks < 30 THEN 0 WHEN weekly_picks < 100 THEN 1 ELSE 2 END::INT AS cluster FROM p),
ce AS (SELECT cluster, round_even(avg(weekly_picks) * 10, 0) / 10 AS weekly_picks,
  round_even(avg(unit_value_inr) * 10, 0) / 10 AS unit_value_inr, round_even(avg(demand_cv) * 10, 0) / 10 AS demand_cv,
  round_even(avg(lead_time_days) * 10, 0) / 10 AS lead_time_days, count(*) AS skus FROM c GROUP BY cluster),
nm AS (SELECT cluster, CASE WHEN row_number() OVER (ORDER BY weekly_picks, cluster) = 1 THEN 'C-class: slow & steady'
         WHEN row_number() OVER (ORDER BY weekly_picks, cluster) = count(*) OVER () THEN 'A-class: fast & valuable'
         ELSE 'B-class: mid movers' END AS segment FROM ce)
"""

CLUSTER_CENTERS_SQL = _PROFILE_SQL + "SELECT * FROM ce"

NAME_SEGMENTS_SQL = _PROFILE_SQL + "SELECT sku_id, c.cluster, segment FROM c JOIN nm USING (cluster)"

SEGMENT_SIZES_SQL = _PROFILE_SQL + "SELECT segment, count(*) AS skus FROM c JOIN nm USING (cluster) GROUP BY segment"
