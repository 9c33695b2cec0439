"""The months of many comparisons at once, as arrays: one row per comparison, one column per month.

Amounts are whole pence or micro-pounds, rounded as the monthly model of :mod:`payback.operators.model` defines them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BENEFIT_TERMS = ("_base", "_growth_factor", "_loyalty")
TERMS = (*BENEFIT_TERMS, "_flat_c", "_hire_c", "_cycle", "_recurring_u", "_one_off_c")
_ROWS = 256  # comparisons whose months are worked through at once, so few that they stay in a core's cache
_MONEY = 10**18
_FAST = float(2**40)
_MARGIN = 1e-3

#: Values with a mark for those that are known, one for each comparison.
Known = tuple[np.ndarray, np.ndarray]


def _exact_pence(value: float) -> int | None:
    """Pence of a double by its decimal digits, rounded to 6 places and then to 2; None beyond the money range."""
    if not abs(value) < 1e18:
        return None
    micros = Decimal(repr(float(value))).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    pence = int(micros.quantize(Decimal("0.01"), ROUND_HALF_UP).scaleb(2))
    return pence if abs(pence) < _MONEY else None


def pence_of_doubles(values: np.ndarray) -> Known:
    """Pence of each amount. Digits are looked at only where binary noise could change the result."""
    scaled = np.abs(values * 1e6)
    small = scaled < _FAST
    if not small.all():
        scaled = np.where(small, scaled, 0)
    whole = np.floor(scaled)
    fraction = scaled - whole
    pence = np.copysign(np.floor((whole + (fraction > 0.5) + 5_000) / 10_000), values).astype(np.int64)
    known = np.ones(values.shape, bool)
    close = np.abs(fraction - 0.5) <= _MARGIN
    close[close] = whole[close] % 10_000 == 4_999  # only there a micro-pound decides a penny
    for at in zip(*np.nonzero(~small | close), strict=True):
        exact = _exact_pence(values[at])
        pence[at], known[at] = exact or 0, exact is not None
    return pence, known


def sponsored_benefits(terms: dict[str, Known], months: np.ndarray) -> Known:
    """The sponsored arm's benefit in pence; unknown beyond the money range and where a term is."""
    (base, b), (factor, g), (loyalty, s) = ((values[:, None], known[:, None]) for values, known in (terms[name] for name in BENEFIT_TERMS))
    with np.errstate(all="ignore"):
        benefit, in_range = pence_of_doubles(base * factor ** (months - 1.0) + loyalty)
    return benefit, b & g & s & in_range


def running_totals(terms: dict[str, Known], months: np.ndarray) -> tuple[Known, Known]:
    """Both arms' cumulative net in pence for each comparison (down) and month (across)."""
    (flat, f), (hire, h), (cycle, c), (recurring, r), (one_off, o) = (
        (values[:, None], known[:, None]) for values, known in (terms[name] for name in TERMS[len(BENEFIT_TERMS) :])
    )
    first = months == 1
    benefit, has_benefit = sponsored_benefits(terms, months)
    given = np.logical_and.reduce([terms[name][1] for name in BENEFIT_TERMS])[:, None]
    beyond = np.logical_or.accumulate(given & ~has_benefit, axis=1)
    # A comparison has two costs: the first month's and the others'. Only whole pence and what remains differ by month.
    costs = recurring + one_off * 10_000, recurring
    whole = benefit - np.where(first, *(cost // 10_000 for cost in costs))
    more, half = (np.where(first, *(test(cost % 10_000, 5_000) for cost in costs)) for test in (np.greater, np.equal))
    sponsored = whole - (more | (half & (whole <= 0)))
    hires = c & ((months - 1).astype(np.int32) % np.where(c, np.minimum(cycle, 2**31 - 1), 1).astype(np.int32) == 0)
    baseline = flat - np.where(hires, hire, 0)

    totals, seen = [], []
    for net, known in ((sponsored, has_benefit & r & (o | ~first)), (baseline, f & (h | ~hires))):
        net = np.where(known, net, 0)
        totals.append(np.cumsum(net, axis=1))
        seen.append(np.logical_or.accumulate(known, axis=1))
        if np.abs(net).max(initial=0) > _MONEY // max(len(months), 1):  # the sum may leave the range of a long
            seen[-1] &= ~np.logical_or.accumulate(np.abs(np.cumsum(net.astype(float), axis=1)) >= 2.0**63, axis=1)
    return (totals[0], seen[0] & ~beyond & (np.abs(totals[0]) < _MONEY)), (totals[1], seen[1])


def sponsored_total(terms: dict[str, Known], months: np.ndarray) -> Known:
    return running_totals(terms, months)[0]


def baseline_total(terms: dict[str, Known], months: np.ndarray) -> Known:
    return running_totals(terms, months)[1]


def monthly_leads(terms: dict[str, Known], months: np.ndarray) -> Known:
    """Sponsorship's lead in pence for each comparison (down) and month (across)."""
    (sponsored, s), (baseline, n) = running_totals(terms, months)
    return sponsored - baseline, s & n


def terms_of(batch: pa.RecordBatch, names: Sequence[str] = TERMS) -> dict[str, Known]:
    columns = {name: batch.column(batch.schema.get_field_index(name)) for name in names}
    return {
        name: (pc.fill_null(column, 0).to_numpy(zero_copy_only=False), column.is_valid().to_numpy(zero_copy_only=False))
        for name, column in columns.items()
    }


def calendar(periods: DataFrame) -> np.ndarray:
    """The months in order. The calendar is a small dimension."""
    return np.array(sorted(r[0] for r in periods.select("month_index").collect()), dtype=np.int64)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def by_month(names: Sequence[str], months: np.ndarray, work_out: Callable[[dict[str, Known], np.ndarray], Known]) -> Column:
    """An array with one whole number per month, null where it is unknown, from the columns ``names`` of a comparison."""

    def arrays(*columns: pa.Array) -> pa.Array:
        found = [work_out(terms_of(part, names), months) for part in slices([pa.RecordBatch.from_arrays(list(columns), list(names))])]
        values, known = (np.concatenate([part[k].ravel() for part in found]) if found else np.zeros(0, int) for k in (0, 1))
        ends = np.arange(len(columns[0]) + 1, dtype=np.int32) * len(months)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int64), mask=known == 0))

    return F.arrow_udf(arrays, "array<bigint>")(*names)
