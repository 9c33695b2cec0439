"""The monthly calendar: consecutive first-of-month dates indexed from 1."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def period_spine(spark: SparkSession, start: datetime.date, n_months: int) -> DataFrame:
    """``month_index`` 1..n with ``period_start_date`` = start plus (index - 1) months.

    Generated on the executors with ``spark.range``; only the two parameters
    come from the driver.
    """
    first = start.replace(day=1)
    index = F.col("id").cast("int")
    return spark.range(1, n_months + 1).select(
        index.alias("month_index"),
        F.add_months(F.lit(first), index - F.lit(1)).alias("period_start_date"),
    )


def spine_like(periods: DataFrame) -> DataFrame:
    """A fresh spine with the same first date (of index 1) and length as ``periods``."""
    bounds = periods.agg(
        F.add_months(F.min_by("period_start_date", "month_index"), F.lit(1) - F.min("month_index")).alias("start"),
        F.max("month_index").alias("n"),
    ).first()
    return period_spine(periods.sparkSession, bounds["start"], int(bounds["n"] or 0))
