"""Positions and running totals over a global order, without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. The
operators here keep the work spread out:

* ``running_totals`` handles any order (for example value descending with ties by
  id, where one value may be shared by a third of the rows). Spark's range
  partitioner splits the rows into contiguous slices on the full sort key, so a
  hot value is cut across several slices; each task sums its own slice, the
  table is checkpointed so every later use sees the same slices, and the slice
  totals (one row per slice) are prefix-summed and broadcast back.
* ``consecutive_square_diffs`` sums squared differences of neighbouring rows in key
  order from one summary row per range slice.

Seeded train/test splits need only the position of one cut in hash order; see
``features.hashed_split``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens.sources.sinks import ensure_checkpoint_dir


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: dict[str, Column],
    slices: int | None = None,
) -> DataFrame:
    """Add ``_position`` and, per entry of ``values``, ``_cum_<name>``: the running total
    in the global ``order``, including the row itself, and ``_total_<name>``, the grand
    total (from the slice sums, so the input is not read again). ``order`` must be a
    total order (end it with a unique key) so that positions are reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(values)
    staged = df.withColumns({f"_v_{n}": values[n].cast("double") for n in names})
    ranged = (
        staged.repartitionByRange(n_slices, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
    )
    out_schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("_local_position", T.LongType())]
        + [T.StructField(f"_local_{n}", T.DoubleType()) for n in names]
    )

    def local_sums(batches):
        import numpy as np

        seen = 0
        carry = dict.fromkeys(names, 0.0)
        for pdf in batches:
            size = len(pdf)
            pdf["_local_position"] = np.arange(seen + 1, seen + size + 1, dtype="int64")
            seen += size
            for n in names:
                sums = pdf[f"_v_{n}"].fillna(0.0).to_numpy(dtype="float64").cumsum() + carry[n]
                if size:
                    carry[n] = float(sums[-1])
                pdf[f"_local_{n}"] = sums
            yield pdf

    local = ranged.mapInPandas(local_sums, out_schema).checkpoint(eager=True)
    per_slice = local.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("_slice_n"), *[F.sum(f"_v_{n}").alias(f"_slice_{n}") for n in names]
    )
    # One row per slice: a handful of rows, so an unpartitioned window is harmless here.
    ahead = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_slice.select(
        "_slice",
        F.coalesce(F.sum("_slice_n").over(ahead), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_slice_{n}").over(ahead), F.lit(0.0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_slice_{n}").over(everything).alias(f"_total_{n}") for n in names],
    )
    result = local.join(F.broadcast(offsets), "_slice").withColumn(
        "_position", F.col("_local_position") + F.col("_off_n")
    )
    for n in names:
        result = result.withColumn(f"_cum_{n}", F.col(f"_local_{n}") + F.col(f"_off_{n}"))
    drop = ["_slice", "_local_position", "_off_n"] + [c for n in names for c in (f"_v_{n}", f"_local_{n}", f"_off_{n}")]
    return result.drop(*drop)


def consecutive_square_diffs(df: DataFrame, order_col: str, value_col: str, slices: int | None = None) -> float:
    """Sum over consecutive rows in ``order_col`` order of (v_t - v_(t-1))^2.

    Rows are range-partitioned into ordered slices; each task sorts its slice and
    returns one summary row (first value, last value, inner sum). The summaries,
    one per slice, are joined up on the driver by adding the squared jump between
    neighbouring slices. ``order_col`` should be unique so the order is total.
    """
    spark = df.sparkSession
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.select(order_col, F.col(value_col).cast("double").alias("_v"))
        .repartitionByRange(n_slices, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_slice", F.spark_partition_id())
    )

    def summarize(batches):
        import numpy as np
        import pandas as pd

        first = last = None
        inner = 0.0
        count = 0
        slice_id = None
        for pdf in batches:
            if not len(pdf):
                continue
            v = pdf["_v"].to_numpy(dtype="float64")
            slice_id = int(pdf["_slice"].iloc[0])
            if last is None:
                first = float(v[0])
            else:
                inner += float((v[0] - last) ** 2)
            inner += float(np.sum(np.diff(v) ** 2))
            last = float(v[-1])
            count += len(v)
        if count:
            yield pd.DataFrame({"_slice": [slice_id], "first": [first], "last": [last], "inner": [inner], "n": [count]})

    parts = ranged.mapInPandas(summarize, "_slice int, first double, last double, inner double, n long").collect()
    parts.sort(key=lambda r: r["_slice"])
    total = 0.0
    previous = None
    for p in parts:
        total += p["inner"]
        if previous is not None:
            total += (p["first"] - previous) ** 2
        previous = p["last"]
    return total
