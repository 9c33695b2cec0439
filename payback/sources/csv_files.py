"""Reading and writing the model's tables as headed CSV files.

Fields bind to the declared columns by position. Text comes back as it was: quotes, commas, backslashes, blanks and
line breaks survive, and an empty text (``""``) differs from a missing one (nothing between the commas). A value that
does not fit its column fails the load; it is never rounded or turned into null. A scenarios file without a
``comparison_id`` column holds a single comparison, which gets id 0.

Line breaks within text keep Spark from splitting a file, so write large tables as many files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payback import schemas
from payback.sources.catalog import PLAIN_CSV
from payback.sources.csv_intake import INTEGER, decimal_pattern

# The scenarios layout without a comparison id: one comparison per file.
SINGLE_COMPARISON = T.StructType([f for f in schemas.SCENARIOS.fields if f.name != "comparison_id"])

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _value(field: T.StructField) -> Column:
    """The typed value of a text column; raises an error for text that does not fit."""
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, T.DecimalType):
        pattern = decimal_pattern(field.dataType.scale)
    else:
        pattern = _DATE if isinstance(field.dataType, T.DateType) else INTEGER
    value = F.when(text.rlike(pattern), text.try_cast(field.dataType))
    misfit = F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(misfit).cast(field.dataType)).otherwise(value).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a headed CSV file, or of a folder of them, under ``schema``."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    # No text may stand for null: a missing value has no characters at all.
    rows = spark.read.schema(texts).options(header="true", multiLine="true", mode="FAILFAST", nullValue="\0", **PLAIN_CSV).csv(path)
    return rows.select(*(_value(f) for f in schema.fields))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files in the new folder ``path``, such that :func:`read_csv` returns the same rows."""
    df.write.options(header="true", dateFormat="yyyy-MM-dd", **PLAIN_CSV).csv(path)


def _header(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.text(path).limit(1).first()
    return [name.strip().strip('"').lstrip("﻿") for name in (first[0] if first else "").split(",")]


def read_scenarios_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scenario rows from CSV, with or without a leading ``comparison_id`` column."""
    if _header(spark, path)[:1] == ["comparison_id"]:
        return read_csv(spark, path, schemas.SCENARIOS)
    rows = read_csv(spark, path, SINGLE_COMPARISON)
    return rows.select(F.lit(0).cast("long").alias("comparison_id"), *SINGLE_COMPARISON.fieldNames())


def read_model_inputs_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``scenarios.csv``, ``fees.csv`` and ``periods.csv`` from ``folder``; each may be a folder of files."""
    return (
        read_scenarios_csv(spark, os.path.join(folder, "scenarios.csv")),
        read_csv(spark, os.path.join(folder, "fees.csv"), schemas.FEES),
        read_csv(spark, os.path.join(folder, "periods.csv"), schemas.PERIODS),
    )
