"""Whitening of whole-number vectors: uncorrelated components, each with a variance of one.

Copies are common in embedding tables, so equal vectors are grouped first. Each distinct vector
enters the covariance with a weight, its count or one, and is whitened once; the result is
joined back to all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import stored

#: Vectors that more than this share of the rows have are joined by broadcast; there are at most 1,000.
FREQUENT = 1 / 1000

#: Components with less than this share of the variance are rounding errors.
NO_VARIANCE = 1e-12


class Moments(NamedTuple):
    total: int  # summed weight
    sums: np.ndarray  # weighted sum of each dimension
    covariance: np.ndarray


def key_of(vector: Column) -> Column:
    """The SHA-256 of the vector's numbers, shorter to shuffle and compare than they are."""
    return F.unhex(F.sha2(F.array_join(vector.cast("array<string>"), ",").cast("binary"), 256))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A row for each list of ``vectors``, which are equally long."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def moments(rows: DataFrame) -> Moments:
    """Mean and covariance of the column ``vector`` under the column ``weight``.

    Vectors are centred before they are multiplied, each task its own ones. Spark adds up what
    the tasks found, so only one number for each pair of dimensions reaches the driver.
    """
    places = rows.select("weight", F.posexplode("vector").alias("at", "value")).groupBy("at")
    found = sorted(places.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("value"))).collect())
    total, sums = int(found[0][1]), np.array([row[2] for row in found])
    upper = np.triu_indices(len(sums))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros((len(sums), len(sums)))
        for batch in batches:
            centred = matrix(batch["vector"]) - sums / total
            part += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (*upper, part[upper])], ["i", "j", "part"])

    parts = rows.select("vector", "weight").mapInArrow(products, "i long, j long, part double")
    covariance = np.zeros((len(sums), len(sums)))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("part")).collect():
        covariance[i, j] = covariance[j, i] = value / total
    return Moments(total, sums, covariance)


def join_back(rows: DataFrame, distinct: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` joined to ``distinct`` on ``vector_key``, without the rows of a frequent vector meeting in one task."""
    frequent = distinct.where(F.col("copies") > n_rows * FREQUENT)
    others = rows.join(F.broadcast(frequent.select("vector_key")), "vector_key", "left_anti")
    return rows.join(F.broadcast(frequent), "vector_key").unionByName(
        others.join(distinct.where(F.col("copies") <= n_rows * FREQUENT), "vector_key")
    )


def whiten(rows: DataFrame, components: int = 4, count_copies: bool = False) -> DataFrame:
    """Whiten the column ``vector`` (array of long) of ``rows``, which are told by ``vec_id``.

    Distinct vectors count once for mean and covariance, or with ``count_copies`` as often as
    they occur. Components are the unit eigenvectors of the covariance by falling eigenvalue;
    as many are returned as asked for or as there are dimensions.

    Returns for each row ``vec_id``, ``total`` (the summed weight), ``deviation`` (the squared
    length of total * vector - sum of the vectors, exact), and with an entry for each component
    ``whitened`` and ``explained``, its share of the variance. ``identity_error``, the same in
    all rows, is the largest absolute entry of the covariance of ``whitened`` less the identity.

    Rows are left out if their vector is null, empty or holds a null, or isn't of the most
    frequent length (of equally frequent ones the smallest). A component without variance is
    null in ``whitened`` and left out of ``identity_error``. Repeated rows and null ids are kept;
    other columns are ignored; without rows to fit there are none in the result.
    """
    exact = "decimal(38,0)"
    empty = rows.sparkSession.createDataFrame(
        [], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, total long, deviation {exact}, "
        "whitened array<double>, explained array<double>, identity_error double",
    )
    keyed = (
        rows.select("vec_id", "vector")
        .where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
        .withColumn("vector_key", key_of(F.col("vector")))
    )
    distinct = stored(
        keyed.groupBy("vector_key", "vector")
        .agg(F.count("*").alias("copies"))
        .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")),
        "distinct-vectors",
    )
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.sum("copies").alias("copies"))
    common = lengths.orderBy(F.desc("copies"), "length").first()
    if common is None:
        return empty
    distinct = distinct.where(F.size("vector") == common["length"])

    total, sums, covariance = moments(distinct)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varied = values > trace * NO_VARIANCE
    scaled = directions / np.sqrt(np.where(varied, values, 1))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"])
            white = pa.array(((vectors - sums / total) @ scaled).ravel(), mask=np.tile(~varied, len(batch)))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(varied))
            squares, crossed = pa.array((vectors * vectors).sum(axis=1)), pa.array(vectors @ sums)
            yield pa.RecordBatch.from_arrays(
                [batch["vector_key"], batch["copies"], batch["weight"], squares, crossed, pa.ListArray.from_arrays(ends, white)],
                ["vector_key", "copies", "weight", "squares", "crossed", "whitened"],
            )

    white = stored(
        distinct.select("vector_key", "copies", "weight", "vector").mapInArrow(
            projected,
            "vector_key binary, copies long, weight long, squares long, crossed long, whitened array<double>",
        ),
        "whitened-vectors",
    )
    # Components without variance come last.
    error = 0.0
    if varied.any():
        checked = moments(white.select("weight", F.slice("whitened", 1, int(varied.sum())).alias("vector")))
        error = float(np.abs(checked.covariance - np.eye(len(checked.sums))).max())

    squared_sums = sum(int(s) ** 2 for s in sums)
    deviation = (
        f"cast(squares as {exact}) * {total} * {total} - cast(crossed as {exact}) * {total} * 2 + cast('{squared_sums}' as {exact})"
    )
    return join_back(keyed.select("vec_id", "vector_key"), white, common["copies"]).select(
        "vec_id",
        F.lit(total).cast("long").alias("total"),
        F.expr(deviation).cast(exact).alias("deviation"),
        "whitened",
        F.lit([float(v) / trace if trace else 0.0 for v in values]).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
