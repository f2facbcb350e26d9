"""Input hygiene shared by the analyses.

Feeds resend rows, pad or re-case category codes and leave gaps. Each function
here turns one raw table into the rows an analysis works on. Resent rows are
removed before anything else so that they never count twice.

The feeds guarantee that rows agreeing on a table's copy key are exact copies, so
dropping duplicates by that key removes exactly the repeated rows. Doing it by key
rather than with a whole-row ``distinct`` lets Catalyst read and shuffle only the
columns a query uses: the dedup becomes a hash aggregate on the key with
``first()`` for the used columns, planned as partial plus final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEATHER_LEVELS = ("Clear", "Rain", "Fog")

# Per table, the columns on which equal rows are promised to be exact copies.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "demand_weeks": ("series_id", "week_no", "loaded_at"),
    "sku_master": ("sku_id",),
    "lead_cycles": ("sku_id", "cycle_no"),
    "shipments": ("shipment_id",),
    "inspections": ("vendor", "week_no"),
    "lead_times": ("shipment_ref",),
    "freight_moves": ("shipment_id",),
    "sku_profile": ("sku_id",),
    "basket_lines": ("txn_id", "line_no"),
}


def without_repeats(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` with resent copies removed (one row per copy key).

    Row filters go before this call: copies agree on every column, so they pass or
    fail a filter together, and a filter below the dedup reaches the Parquet scan.
    """
    return df.dropDuplicates(list(COPY_KEYS[table]))


def canonical_level(col: Column, levels: tuple[str, ...]) -> Column:
    """Trimmed, case-insensitive match of ``col`` to one of ``levels``; null otherwise."""
    key = F.lower(F.trim(col))
    out = None
    for level in levels:
        out = (F.when(key == level.lower(), F.lit(level)) if out is None
               else out.when(key == level.lower(), F.lit(level)))
    return out


def capitalized(col: Column) -> Column:
    """Trimmed text with a capital first letter and the rest lower case."""
    t = F.trim(col)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def sku_rows(skus: DataFrame) -> DataFrame:
    return without_repeats(skus, "sku_master")


def cycle_rows(cycles: DataFrame) -> DataFrame:
    """Observed lead-time demand cycles; a cycle without a figure tells nothing."""
    return without_repeats(cycles.where(F.col("lead_time_demand").isNotNull()), "lead_cycles")


def shipment_model_set(shipments: DataFrame) -> DataFrame:
    """Shipments a delay model can use: canonical weather and a congestion reading."""
    usable = shipments.withColumn("weather", canonical_level(F.col("weather"), WEATHER_LEVELS)).where(
        F.col("weather").isNotNull() & F.col("congestion_index").isNotNull()
    )
    return without_repeats(usable, "shipments")


def freight_model_set(moves: DataFrame) -> DataFrame:
    """Freight moves a cost model can use: canonical vehicle codes and a known region."""
    usable = moves.where(F.col("region").isNotNull()).withColumn(
        "vehicle_type", F.upper(F.trim(F.col("vehicle_type")))
    )
    return without_repeats(usable, "freight_moves")


def inspection_rows(inspections: DataFrame) -> DataFrame:
    """Inspection weeks with a defect count and a non-empty sample."""
    usable = inspections.where(F.col("defects").isNotNull() & (F.col("sample_size") != 0))
    return without_repeats(usable, "inspections")


def delivery_rows(lead_times: DataFrame) -> DataFrame:
    return without_repeats(lead_times.where(F.col("lead_time_days").isNotNull()), "lead_times")


def profile_rows(profiles: DataFrame) -> DataFrame:
    """SKU profiles with a demand spread; SKUs without picks have none."""
    return without_repeats(profiles.where(F.col("demand_cv").isNotNull()), "sku_profile")


def item_lines(lines: DataFrame) -> DataFrame:
    """Till lines with a canonical item code (trimmed, upper case); lines without an item go, resent ones stay."""
    return lines.withColumn("item", F.upper(F.trim(F.col("item")))).where(F.col("item").isNotNull())


def basket_line_rows(lines: DataFrame) -> DataFrame:
    """The ``item_lines``, each once."""
    return without_repeats(item_lines(lines), "basket_lines")
