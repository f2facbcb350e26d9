"""Reproducible splits and model-input encodings shared by the model-based analyses."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from supplylens.functions.keys import split_hash

TEST_SHARE = 0.25
SEED = 7


class UnseenLevel(ValueError):
    """A categorical value that the training rows never showed."""


def _reach(groups: list[Row], by: str, need: int) -> tuple[Row, int]:
    """The group in which counts ``n``, added up in the order of ``by``, reach ``need``, and how many it adds."""
    groups = sorted(groups, key=lambda g: g[by])
    for group in groups:
        if need <= group["n"]:
            break
        need -= group["n"]
    return group, need


def hashed_split(df: DataFrame, key: str, strata: Sequence[str] = (), test_share: float = TEST_SHARE,
                 seed: int = SEED) -> DataFrame:
    """Add ``split``: within each stratum, rows ordered by the seeded hash of the key (then
    the key) are 'test' for the first ceil(test_share * n), 'train' after.

    Unlike ``randomSplit`` or ``sampleBy`` the result is exact in size and does not depend on
    partitioning or retries. Counts by the upper half of the hash, then by the lower half
    within the part that holds the cut, give the cut as a literal hash and key for each
    stratum. The split itself is a comparison with it, without a shuffle. Rows with the same
    key stay together; a null key is 'train'.
    """
    h = split_hash(key, seed)
    rows = df.select(key, *strata, h.alias("_h")).where("_h IS NOT NULL").withColumn("_high", F.shiftright("_h", 16))

    def by_stratum(counts: DataFrame) -> dict[tuple, list[Row]]:
        found: dict[tuple, list[Row]] = {}
        for row in counts.collect():
            found.setdefault(tuple(row[c] for c in strata), []).append(row)
        return found

    def within(stratum: tuple) -> Column:
        return functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(strata, stratum)], F.lit(True))

    parts = {
        stratum: _reach(groups, "_high", math.ceil(test_share * sum(g["n"] for g in groups)))
        for stratum, groups in by_stratum(rows.groupBy(*strata, "_high").agg(F.count(F.lit(1)).alias("n"))).items()
    }
    holds_cut = [within(stratum) & (F.col("_high") == part["_high"]) for stratum, (part, _) in parts.items()]
    edge = rows.where(functools.reduce(operator.or_, holds_cut, F.lit(False)))
    hashes = by_stratum(edge.groupBy(*strata, "_h").agg(F.count(F.lit(1)).alias("n"), F.max(key).alias("last")))
    test = F.lit(False)
    for stratum, groups in hashes.items():
        cut, need = _reach(groups, "_h", parts[stratum][1])
        last = cut["last"]
        if need < cut["n"]:
            last = edge.where(within(stratum) & (F.col("_h") == cut["_h"])).orderBy(key).offset(need - 1).first()[key]
        test = test | (within(stratum) & ((h < cut["_h"]) | ((h == cut["_h"]) & (F.col(key) <= last))))
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None, prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / population sd, fitted on ``fit_on`` (default: ``df``); 0 where sd is 0.

    The fit is one aggregate row used as a scalar subquery, so applying it needs no join.
    """
    source = df if fit_on is None else fit_on
    stats = source.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    )
    fitted = stats.select(F.struct(*stats.columns)).scalar()
    out = {}
    for c in cols:
        mean, sd = fitted[f"m_{c}"], fitted[f"s_{c}"]
        out[f"{prefix}{c}"] = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - mean) / sd)
    return df.withColumns(out)


def levels(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a categorical column (model-sized)."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def one_hot(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
            check: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Drop-first dummies named ``col_level`` with levels from ``fit_on`` (default ``df``).

    The alphabetically first level is the baseline. A level of ``check`` (default
    ``df``) missing from the fitted levels raises ``UnseenLevel``.
    """
    source = df if fit_on is None else fit_on
    target = df if check is None else check
    found = source.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    known_levels = {c: list(found[c]) for c in cols}
    unseen = target.agg(
        *[F.min(F.when(~F.col(c).isin(known_levels[c]), F.col(c))).alias(c) for c in cols]
    ).first()
    for c in cols:
        if unseen[c] is not None:
            raise UnseenLevel(f"{c}: level {unseen[c]!r} not seen in training rows")
    names: list[str] = []
    out = df
    for c in cols:
        known = known_levels[c]
        for level in known[1:]:
            name = f"{c}_{level}"
            out = out.withColumn(name, (F.col(c) == level).cast("double"))
            names.append(name)
    return out, names
