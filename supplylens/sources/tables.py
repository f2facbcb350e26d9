"""Typed scans of the input tables with a required-column check."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from supplylens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def table_path(input_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(input_dir, f"{name}.{fmt}")


def check_schema(name: str, found: DataFrame) -> None:
    """Fail unless every declared column exists with its declared type."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in found.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {missing}")
    wrong = [
        f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if actual[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{name}: " + "; ".join(wrong))


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Load one named input table and project it onto its declared schema.

    The file's own schema is checked first (footer metadata only, no data scan), so
    a missing column or a changed type fails here. The result carries exactly the
    declared columns, which lets Catalyst prune everything a query does not use.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown input table {name!r}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        return _load_csv(reader, name, path)
    raw = reader.load(path)
    check_schema(name, raw)
    return raw.select(*[f.name for f in SCHEMAS[name].fields])


def _load_csv(reader: DataFrameReader, name: str, path: str) -> DataFrame:
    """Columns are found by their names in the header, in any order, and cast to the declared types."""
    raw = reader.option("header", "true").load(path)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {missing}")
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_input(spark: SparkSession, input_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load table ``name`` from a folder holding one file or dataset per table."""
    return load_table(spark, name, table_path(input_dir, name, fmt), fmt)
