"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from supplylens.sources.sinks import shared_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path of that name below ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to the shared folder and read back.

    Later steps then start from files that survive lost executors, instead of computing
    the frame again. The files stay until the folder is cleaned, since the result reads them.
    """
    path = shared_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
