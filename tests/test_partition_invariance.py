import pytest

from supplylens.plans import basket, delays
from tests.conftest import data_dir

QUERIES = [
    (delays.stratified_split, ["shipment_id"]),
    (delays.delay_roc_curve, ["point_no"]),
    (basket.association_rules, ["rule"]),
]


@pytest.mark.parametrize("query,key", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_same_result_for_any_partition_count(spark, query, key):
    d = data_dir()
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(query(spark, d).toPandas().sort_values(key).reset_index(drop=True))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    a, b = results
    assert a.equals(b)
