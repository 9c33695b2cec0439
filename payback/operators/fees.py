"""How fees changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEE_CHANGE_HISTORY_SQL = """
WITH dated AS (SELECT DISTINCT employer_size, fee_type, effective_from, amount_gbp FROM fee_history),
changes AS (
    SELECT * FROM dated
    WINDOW fee AS (PARTITION BY employer_size, fee_type ORDER BY effective_from)
    QUALIFY lag(amount_gbp) OVER fee IS DISTINCT FROM amount_gbp
)
SELECT employer_size, fee_type, effective_from AS valid_from, lead(effective_from) OVER fee AS valid_to,
       amount_gbp, CAST(amount_gbp - lag(amount_gbp) OVER fee AS DECIMAL(13, 2)) AS change_gbp
FROM changes
WINDOW fee AS (PARTITION BY employer_size, fee_type ORDER BY effective_from)
"""


def fee_change_history(history: DataFrame) -> DataFrame:
    """One row per fee and period in which its amount stayed the same.

    An amount applies until the fee's next date, ``valid_to`` (exclusive; null for the last). ``change_gbp``
    compares it with the period before. Sizes and fee types count as exact text, and restated amounts do
    not start a period.
    """
    by_date = Window.partitionBy("employer_size", "fee_type").orderBy("effective_from")
    dated = history.select("employer_size", "fee_type", "effective_from", "amount_gbp").distinct()
    before = F.lag("amount_gbp").over(by_date)
    changes = dated.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("amount_gbp")))
    return changes.select(
        "employer_size",
        "fee_type",
        F.col("effective_from").alias("valid_from"),
        F.lead("effective_from").over(by_date).alias("valid_to"),
        "amount_gbp",
        (F.col("amount_gbp") - F.col("_before")).alias("change_gbp"),
    )


def fees_in_force(history: DataFrame, periods: DataFrame) -> DataFrame:
    """The amount of every fee in each month of the calendar: the latest one effective by the month's first day.

    A fee without an entry by then has no row. Both inputs are small dimensions, so each month is joined to all
    earlier entries.
    """
    known = periods.join(history, F.col("effective_from") <= F.col("period_start_date"))
    latest = F.max_by("amount_gbp", "effective_from").alias("amount_gbp")
    return known.groupBy("month_index", "employer_size", "fee_type").agg(latest)
