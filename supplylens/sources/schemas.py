"""Declared schemas of the supply-chain input tables.

Every analysis reads its inputs through these schemas, so a renamed column or a
changed type fails at load time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "demand_weeks": _schema(
        ("series_id", S), ("week_no", L), ("week_start", DT), ("demand_cartons", L),
        ("promo_flag", I), ("festival_flag", I), ("loaded_at", TS),
    ),
    "sku_master": _schema(
        ("sku_id", S), ("category", S), ("annual_demand_units", L), ("unit_cost_inr", L),
        ("ordering_cost_inr", L), ("holding_rate_pct", L), ("lead_time_days", L),
        ("daily_demand_std", D), ("service_level_target", D), ("updated_at", TS),
    ),
    "lead_cycles": _schema(("sku_id", S), ("cycle_no", L), ("lead_time_demand", D)),
    "shipments": _schema(
        ("shipment_id", S), ("booked_at", TS), ("distance_km", L), ("congestion_index", D),
        ("weather", S), ("truck_age_yrs", L), ("border_toll_halts", L), ("load_tonnes", D),
        ("carrier", S), ("festival_window", I), ("remarks", S), ("delayed", I),
    ),
    "inspections": _schema(
        ("vendor", S), ("week_no", L), ("sample_size", L), ("defects", L), ("reported_at", TS),
    ),
    "lead_times": _schema(
        ("vendor", S), ("shipment_ref", S), ("received_at", TS), ("lead_time_days", D),
    ),
    "freight_moves": _schema(
        ("shipment_id", S), ("moved_on", DT), ("distance_km", L), ("weight_tonnes", D),
        ("fuel_index", D), ("toll_plazas", L), ("vehicle_type", S), ("region", S),
        ("monsoon_flag", I), ("total_cost_inr", L),
    ),
    "lanes": _schema(
        ("lane", S), ("distance_km", L), ("weight_tonnes", D), ("fuel_index", D),
        ("toll_plazas", L), ("vehicle_type", S), ("region", S), ("monsoon_flag", I),
    ),
    "sku_profile": _schema(
        ("sku_id", S), ("weekly_picks", D), ("unit_value_inr", L), ("demand_cv", D),
        ("lead_time_days", L),
    ),
    "basket_lines": _schema(
        ("txn_id", L), ("line_no", I), ("item", S), ("qty", I), ("unit_price_inr", D),
        ("store_no", I), ("sold_at", TS), ("loaded_at", TS),
    ),
}

# Columns whose null does not make a row incomplete (free text that is mostly empty).
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {"shipments": frozenset({"remarks"})}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
