"""Small input builders for tests."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

from payback import schemas

SPONSORED_ROW = (0, "sponsorship", "small_or_medium", 24, D("15000"), D("0.1"), D("2000"), D("5000"), D("3000"))
BASELINE_ROW = (0, "no_sponsorship", "small_or_medium", 24, D("15000"), D("0"), D("0"), D("5000"), D("3000"))

# The shipped fee schedule: licence, skills charge and visa contribution by employer size.
FEE_ROWS = [
    ("small_or_medium", "licence_fee", D("536"), "one_off"),
    ("small_or_medium", "immigration_skills_charge", D("364"), "yearly"),
    ("small_or_medium", "visa_cost_employer_contrib", D("1000"), "one_off"),
    ("large", "licence_fee", D("1476"), "one_off"),
    ("large", "immigration_skills_charge", D("1000"), "yearly"),
    ("large", "visa_cost_employer_contrib", D("1000"), "one_off"),
]


def month_start(index: int, first_year: int = 2025, first_month: int = 10) -> datetime.date:
    months = first_month - 1 + index - 1
    return datetime.date(first_year + months // 12, months % 12 + 1, 1)


def periods_rows(n: int = 60) -> list[tuple[int, datetime.date]]:
    """Consecutive month starts from October 2025, indexed from 1."""
    return [(i, month_start(i)) for i in range(1, n + 1)]


def frames(spark, scenarios=None, fees=None, periods=None):
    scenarios = [SPONSORED_ROW, BASELINE_ROW] if scenarios is None else scenarios
    fees = FEE_ROWS if fees is None else fees
    periods = periods_rows() if periods is None else periods
    return (
        spark.createDataFrame(scenarios, schemas.SCENARIOS),
        spark.createDataFrame(fees, schemas.FEES),
        spark.createDataFrame(periods, schemas.PERIODS),
    )


def with_values(row: tuple, **changes) -> tuple:
    names = schemas.SCENARIO_COLUMNS
    values = list(row)
    for name, value in changes.items():
        values[names.index(name)] = value
    return tuple(values)
