import os

import pytest
from pyspark.sql import functions as F

from supplylens.plans import supplier
from supplylens.sources.sinks import write_results
from supplylens.sources.tables import SchemaMismatch, load_table
from tests.conftest import data_dir


def test_write_results_round_trip(spark, tmp_path):
    d = data_dir()
    bundle = {"scorecard": supplier.vendor_scorecard(spark, d), "limits": supplier.p_chart_limits(spark, d)}
    paths = write_results(bundle, str(tmp_path / "out"))
    for name, df in bundle.items():
        back = spark.read.parquet(paths[name])
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_load_with_declared_schema(spark, tmp_path):
    lanes = spark.read.parquet(os.path.join(data_dir(), "lanes.parquet"))
    path = str(tmp_path / "lanes.csv")
    lanes.write.option("header", "true").csv(path)
    back = load_table(spark, "lanes", path, "csv")
    assert back.schema == load_table(spark, "lanes", os.path.join(data_dir(), "lanes.parquet")).schema
    assert back.exceptAll(lanes.select(*back.columns)).count() == 0
    assert back.where(F.col("distance_km").isNull()).count() == 0


def test_csv_columns_are_found_by_name(spark, tmp_path):
    lanes = load_table(spark, "lanes", os.path.join(data_dir(), "lanes.parquet"))
    lanes.select(*reversed(lanes.columns)).write.option("header", "true").csv(str(tmp_path / "turned"))
    back = load_table(spark, "lanes", str(tmp_path / "turned"), "csv")
    assert sorted(back.collect()) == sorted(lanes.collect())
    lanes.drop("fuel_index").write.option("header", "true").csv(str(tmp_path / "short"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, "lanes", str(tmp_path / "short"), "csv")
