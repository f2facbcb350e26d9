"""Sharding along a Hilbert curve through several metadata columns.

Rows that are close in all columns are close on the curve, so each shard, a run of the curve,
covers a small range of every column, and a filter on any of them skips most shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import shared_path, stored

BITS = 5


def ordered_number(column: Column, kind: str) -> Column:
    """A number that sorts like the column; strings count by their first seven bytes."""
    if kind == "string":
        first = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(first, 16, 10).cast("double")
    return column.cast("double")


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates (rows x dimensions)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns and flips of the cubes passed through
        low = (1 << level) - 1
        for i in range(dims):
            flip = (x[i] >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):  # Gray code over the dimensions
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((x[-1] >> level) & 1 == 1, turn ^ ((1 << level) - 1), turn)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    ties: Sequence[str | Column],
    shards: int = 24,
    slices: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write every row to one of ``shards`` shards whose row counts differ by at most one.

    Each dimension, a number or string column, is cut into 2**5 ranges that hold about equally
    many rows; nulls come first. Rows are sorted by curve index, then by ``ties``, short values
    such as an id or a hash. The order is cut by row number, so a value that a third of the rows
    share spreads over several shards.

    Whole rows go to Parquet files in a folder for each shard below ``path``, which must not
    exist yet; without one, a new folder below ``spark.checkpoint.dir`` is taken. The files are
    in curve order and hold the value range of each column, so filters skip those outside.

    Returns the table of these files: ``rows`` with ``curve_index``, ``slot``, the position in
    the shard without gaps, and ``shard`` (from 0). Repeated rows keep a slot each. An empty
    table gives no rows.
    """
    kinds = dict(rows.dtypes)
    numbers = [ordered_number(F.col(f"`{d}`"), kinds[d]) for d in dimensions]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    found = rows.agg(*[F.percentile_approx(n, shares, 1000).alias(str(i)) for i, n in enumerate(numbers)]).first()
    bounds = [np.unique(np.array(b if b is not None else [], dtype=np.float64)) for b in found]

    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        cells = [
            np.where(c.isna(), 0, np.searchsorted(b, c.to_numpy(np.float64), side="right"))
            for b, c in zip(bounds, columns, strict=True)
        ]
        return pd.Series(curve_index(np.stack(cells, axis=1), BITS))

    spark = rows.sparkSession
    order = [F.col("curve_index"), *[F.col(f"`{t}`") if isinstance(t, str) else t for t in ties]]
    parts = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The only shuffle of whole rows. The id counts the rows of each slice in their order.
    slice_rows = stored(
        rows.withColumn("curve_index", index(*numbers))
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id()),
        "curve-slices",
    ).withColumn("_slice", F.shiftright("_row", 33).cast("int"))
    # One row for each slice reaches the driver.
    counts = sorted(map(tuple, slice_rows.groupBy("_slice").count().collect()))
    total = sum(n for _, n in counts)
    before = np.cumsum([0, *[n for _, n in counts]])
    offsets = spark.createDataFrame(
        [(s, int(b)) for (s, _), b in zip(counts, before, strict=False)], "_slice int, _before long"
    )
    position = F.col("_row").bitwiseAND((1 << 33) - 1) + F.col("_before")
    small, larger = divmod(total, shards)
    # The first ``larger`` shards hold one row more than the others.
    edge = larger * (small + 1)
    shard = F.when(F.col("_position") < edge, F.expr(f"_position div {small + 1}")).otherwise(
        larger + F.expr(f"(_position - {edge}) div {max(small, 1)}")
    )
    first = F.when(F.col("shard") <= larger, F.col("shard") * (small + 1)).otherwise(
        edge + (F.col("shard") - larger) * small
    )
    placed = (
        slice_rows.join(F.broadcast(offsets), "_slice")
        .withColumn("_position", position)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_position") - first).cast("long"))
        .drop("_slice", "_before", "_position", "_row")
    )
    path = path or shared_path(spark, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
