"""Decimal arithmetic for money and rates.

Spark rounds decimals half away from zero (``ROUND_HALF_UP`` on the magnitude),
which is the rounding every amount in the model uses. Dividing by a
``decimal(3,1)`` twelve yields ``decimal(17,6)`` for money and
``decimal(15,10)`` for rates, so monthly values carry exactly 6 and 10 places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWELVE = Decimal("12.0")


def per_month(yearly: Column) -> Column:
    """Yearly amount or rate divided by 12, rounded half away from zero.

    Money (2 places) comes out with 6 places and rates (6 places) with 10.
    """
    return yearly / F.lit(TWELVE)


def pence(value: Column) -> Column:
    """Round a decimal to 2 places, half away from zero."""
    return F.round(value, 2)


def pence_from_double(value: Column) -> Column:
    """Round a double to 6 places and then to 2, both half away from zero.

    The first step absorbs binary noise, so a value such as 1.005 rounds to
    1.01 in the way a decimal calculation would. Values too large for
    ``decimal(24,6)`` become null rather than failing the job.
    """
    return F.round(value.try_cast(T.DecimalType(24, 6)), 2)


def as_decimal(value: Column, precision: int, scale: int) -> Column:
    return value.cast(T.DecimalType(precision, scale))
