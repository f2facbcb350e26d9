import numpy as np
import pytest

from supplylens.llm import queries, whitening
from tests.conftest import data_dir


def expected(vectors, fitted, components=4):
    mean = fitted.mean(axis=0)
    covariance = (fitted - mean).T @ (fitted - mean) / len(fitted)
    values, directions = np.linalg.eigh(covariance)
    best = np.argsort(-values)[:components]
    return (vectors - mean) @ directions[:, best] / np.sqrt(values[best]), values[best] / np.trace(covariance)


@pytest.mark.parametrize("count_copies", [False, True])
def test_same_as_on_one_machine(spark, count_copies):
    random = np.random.default_rng(3)
    distinct = random.integers(-300, 300, (400, 6)) * np.array([9, 7, 5, 3, 2, 1])
    # One vector has a third of all rows, many have a few.
    vectors = distinct[np.concatenate([np.zeros(300, int), random.integers(0, 400, 600)])]
    rows = [(i if i else None, v.tolist(), 0) for i, v in enumerate(vectors)]
    left_out = [(-1, None, 0), (-2, [], 0), (-3, [1, None, 1, 1, 1, 1], 0), (-4, [1, 2], 0)]
    frame = spark.createDataFrame(rows + left_out, "vec_id long, vector array<long>, total int")
    found = {r.vec_id or 0: r for r in whitening.whiten(frame, count_copies=count_copies).collect()}
    assert sorted(found) == list(range(900))

    fitted = vectors if count_copies else np.unique(vectors, axis=0)
    white, explained = expected(vectors, fitted)
    got = np.array([found[i].whitened for i in range(900)])
    signs = np.sign((got * white).sum(axis=0))
    np.testing.assert_allclose(got, white * signs, atol=1e-9)
    np.testing.assert_allclose(found[0].explained, explained)
    assert found[0].identity_error < 1e-9
    sums, total = fitted.sum(axis=0), len(fitted)
    assert all(int(found[i].deviation) == sum((total * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(vectors))


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], "vec_id long, vector array<long>")
    assert [(r.whitened, r.deviation, r.identity_error) for r in whitening.whiten(same).collect()] == [([None, None], 0, 0.0)] * 2
    line = spark.createDataFrame([(1, [0, 1]), (2, [4, 1])], "vec_id long, vector array<long>")
    found = whitening.whiten(line).collect()
    assert sorted(r.whitened[0] for r in found) == pytest.approx([-1, 1])
    assert all(r.whitened[1] is None for r in found)
    assert whitening.whiten(same.where("vec_id > 5")).count() == 0


def test_query_has_four_components_for_each_vector(spark):
    rows = queries.whitened_embeddings(spark, data_dir("sf0.001")).toPandas()
    assert rows.groupby("vec_id")["component"].apply(sorted).map(tuple).unique().tolist() == [(1, 2, 3, 4)]
    assert rows["identity_error"].max() < 1e-4
    assert (rows.groupby("component")["explained"].first().diff().dropna() <= 0).all()
