"""Checked loading of every input table: typed read, repeat removal, quarantine.

Each table is read against its declared schema (a missing column or a changed type
fails the job), exact repeats are removed, and each distinct row is tagged
complete or incomplete (a null in any column other than free-text remarks). One
write per table stores both kinds under ``<out>/<table>/quarantined=false|true``
with the table name on every row; the counts are then read back from the written
files, so the repeat removal runs once per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, TABLE_NAMES
from supplylens.sources.sinks import run_output_dir
from supplylens.sources.tables import read_input


def incomplete(df: DataFrame, name: str) -> F.Column:
    optional = OPTIONAL_COLUMNS.get(name, frozenset())
    cols = [f.name for f in SCHEMAS[name].fields if f.name not in optional]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def checked_table(spark: SparkSession, input_dir: str, name: str, out_dir: str) -> dict[str, int]:
    raw = read_input(spark, input_dir, name)
    rows_read = raw.count()
    tagged = raw.distinct().withColumn("table_name", F.lit(name)).withColumn("quarantined", incomplete(raw, name))
    path = os.path.join(out_dir, name)
    tagged.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    written = spark.read.parquet(path)
    grouped = written.groupBy(F.col("quarantined").cast("string").alias("q")).agg(F.count(F.lit(1)).alias("n"))
    counts = {r["q"].lower() == "true": r["n"] for r in grouped.collect()}
    distinct_rows = sum(counts.values())
    quarantined = counts.get(True, 0)
    return {
        "table_name": name,
        "rows_read": rows_read,
        "distinct_rows": distinct_rows,
        "rows_quarantined": quarantined,
        "rows_kept": distinct_rows - quarantined,
    }


def load_checked_inputs(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                        tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Check every input table and return one row of counts per table."""
    out = run_output_dir(spark, "checked-inputs", output_dir)
    rows = [checked_table(spark, input_dir, name, out) for name in tables]
    return spark.createDataFrame(
        [(r["table_name"], r["rows_read"], r["distinct_rows"], r["rows_quarantined"], r["rows_kept"]) for r in rows],
        "table_name string, rows_read long, distinct_rows long, rows_quarantined long, rows_kept long",
    )


def _sql_for(name: str) -> str:
    optional = OPTIONAL_COLUMNS.get(name, frozenset())
    nulls = " OR ".join(f"{f.name} IS NULL" for f in SCHEMAS[name].fields if f.name not in optional)
    cols = ", ".join(f.name for f in SCHEMAS[name].fields)
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, count(*) AS distinct_rows, "
        f"count(*) FILTER (WHERE {nulls}) AS rows_quarantined, count(*) FILTER (WHERE NOT ({nulls})) AS rows_kept "
        f"FROM (SELECT DISTINCT {cols} FROM {name})"
    )


LOAD_CHECKED_INPUTS_SQL = "\nUNION ALL\n".join(_sql_for(n) for n in TABLE_NAMES)
