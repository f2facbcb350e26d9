"""A bit set of fixed size over hashed keys, to leave out rows that cannot join.

Its size doesn't depend on the number of keys, so it can be sent to every task. More keys
only let more rows through to the join that follows; no row that joins is ever left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build(frame: DataFrame, key: Column, bits: int) -> np.ndarray:
    """The set of all values of ``key``, a 64-bit hash, in 2**bits bits.

    Each task folds its keys into words of 64 bits before the shuffle, and at most
    2**bits / 64 words reach the driver.
    """
    place = F.shiftrightunsigned(key, 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    words = (
        frame.select(F.shiftright(place, 6).alias("word"), bit.alias("bit"))
        .where("word IS NOT NULL")
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    found = np.zeros(1 << (bits - 6), dtype=np.uint64)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def contains(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, False if it is surely not in the set."""
    bits = 6 + int(len(found)).bit_length() - 1
    place = hashes >> np.uint64(64 - bits)
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def maybe_in(found: np.ndarray, key: Column) -> Column:
    """False where ``key``, a 64-bit hash without nulls, is surely not in the set."""

    @F.pandas_udf("boolean")
    def known(keys: pd.Series) -> pd.Series:
        return pd.Series(contains(found, keys.to_numpy(np.int64).view(np.uint64)))

    return known(key)
