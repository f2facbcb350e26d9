import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplylens.functions.distributions import t_quantile
from supplylens.plans import basket, supplier
from supplylens.sources import checked
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck


def test_t_quantile_matches_tail():
    assert t_quantile(0.975, 214) == pytest.approx(1.9711, abs=1e-4)
    assert t_quantile(0.975, 1e6) == pytest.approx(1.959964, abs=1e-5)


def test_lead_time_quantiles_are_within_rank_tolerance(spark):
    d = data_dir()
    got = supplier.approx_lead_time_quantiles(spark, d).toPandas().set_index("vendor")
    raw = duck(d, "SELECT DISTINCT * FROM lead_times WHERE lead_time_days IS NOT NULL")
    for vendor, grp in raw.groupby("vendor"):
        vals = np.sort(grp.lead_time_days.to_numpy())
        n = len(vals)
        assert got.loc[vendor, "n_deliveries"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(vals == got.loc[vendor, col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_top_items_exact_counts(spark):
    d = data_dir()
    got = basket.approx_top_items(spark, d).toPandas()
    want = duck(d, "WITH l AS (SELECT DISTINCT * FROM basket_lines) SELECT upper(trim(item)) AS item, count(*) AS c "
                   "FROM l WHERE item IS NOT NULL GROUP BY 1 ORDER BY c DESC, item LIMIT 20")
    assert got["item"].tolist() == want["item"].tolist()
    assert got["est_lines"].tolist() == want["c"].tolist()
    assert got["rank"].tolist() == list(range(1, 21))


def test_weekly_baskets_within_five_percent(spark):
    d = data_dir()
    got = basket.approx_weekly_baskets_per_item(spark, d).toPandas().set_index(["item", "week_no"])
    want = duck(d, "WITH l AS (SELECT DISTINCT * FROM basket_lines) SELECT upper(trim(item)) AS item, "
                   "floor((epoch_us(sold_at) - 1688342400000000) / 604800000000.0)::BIGINT + 1 AS week_no, "
                   "count(DISTINCT txn_id) AS n FROM l WHERE item IS NOT NULL GROUP BY 1, 2").set_index(["item", "week_no"])
    assert len(got) == len(want)
    joined = got.join(want)
    assert ((joined.est_baskets - joined.n).abs() <= 0.05 * joined.n).all()


def test_weekly_baskets_need_no_sorted_lines(spark, capsys):
    basket.approx_weekly_baskets_per_item(spark, data_dir()).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_frequent_itemsets_match_brute_force(spark):
    d = data_dir()
    got = basket.frequent_itemsets(spark, d).toPandas()
    sets = duck(d, basket.BASKET_ITEM_SETS_SQL)
    baskets = [set(x) for x in sets["items"]]
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    want = {}
    frontier = [(i,) for i in items]
    while frontier:
        nxt = []
        for cand in frontier:
            c = sum(1 for b in baskets if set(cand) <= b)
            if c >= 0.05 * n:
                want[cand] = c
                nxt.append(cand)
        frontier = sorted({tuple(sorted(set(a) | {x})) for a in nxt for x in items if x > a[-1]})
    assert {tuple(r["items"]): r["baskets"] for _, r in got.iterrows()} == want
    assert all(math.isclose(r["support"], r["baskets"] / n) for _, r in got.iterrows())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checked_inputs_counts(spark, scale, tmp_path):
    d = data_dir(scale)
    got = checked.load_checked_inputs(spark, d, str(tmp_path / "checked"))
    assert_matches(got, d, checked.LOAD_CHECKED_INPUTS_SQL, ["table_name"])
    kept = spark.read.parquet(str(tmp_path / "checked" / "shipments"))
    assert set(kept.columns) >= {"table_name", "quarantined"}


def test_checked_inputs_rejects_wrong_type(spark, tmp_path):
    from supplylens.sources.tables import SchemaMismatch, read_input

    bad = spark.read.parquet(os.path.join(data_dir(), "lanes.parquet")).withColumn("distance_km", F.col("distance_km").cast("string"))
    bad.write.parquet(str(tmp_path / "lanes.parquet"))
    with pytest.raises(SchemaMismatch):
        read_input(spark, str(tmp_path), "lanes")


def test_vendor_defect_trend_matches_polyfit(spark):
    d = data_dir()
    got = supplier.vendor_defect_trend(spark, d).toPandas().set_index("vendor")
    kept = duck(d, "SELECT DISTINCT * FROM inspections WHERE defects IS NOT NULL AND sample_size <> 0")
    checked = 0
    for vendor, grp in kept.groupby("vendor"):
        x = grp.week_no.to_numpy(float)
        y = (grp.defects / grp.sample_size).to_numpy(float)
        row = got.loc[vendor]
        if len(x) < 3 or np.ptp(x) == 0:
            assert row.slope_per_week is None or np.isnan(row.slope_per_week)
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert row.slope_per_week == pytest.approx(slope, rel=1e-6, abs=1e-12)
        resid = y - (slope * x + intercept)
        se = np.sqrt(resid @ resid / (len(x) - 2) / np.sum((x - x.mean()) ** 2))
        if se > 0:
            assert row.t_stat == pytest.approx(np.round(slope / se, 2), abs=0.011)
        checked += 1
    assert checked > 0
    assert set(got.drifting.dropna()) <= {"Yes", "No"}
