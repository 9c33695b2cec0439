"""Reading the model's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payback import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    Only the columns a query uses are read: Spark prunes the scan to them and
    pushes filters into the Parquet reader.
    """
    schema = schemas.INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_model_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three model inputs: scenarios, fees and periods."""
    return (
        read_table(spark, folder, "scenarios"),
        read_table(spark, folder, "fees"),
        read_table(spark, folder, "periods"),
    )
