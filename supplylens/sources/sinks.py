"""Persisting result bundles: one dataset per named result table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write one result table; the write is a distributed job with one file per task."""
    df.write.mode(mode).format(fmt).save(path)
    return path


def write_results(bundle: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write every table of a result bundle under ``path/<name>`` and return the paths."""
    return {name: write_table(df, os.path.join(path, name), fmt) for name, df in bundle.items()}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and result files.

    Read from ``spark.checkpoint.dir``; every executor and the driver can reach it,
    which a machine-local temporary folder would not guarantee on a cluster.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return location


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def run_output_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Folder for one run of ``job``: the given one, else a fresh folder in the shared dir."""
    if output_dir:
        return output_dir
    base = spark.conf.get("supplylens.output.dir", None) or os.path.join(shared_dir(spark), "supplylens-results")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")
