"""How likely a comparison pays back when its assumptions are uncertain.

Six assumptions vary independently around their values. Each comparison is run under the same ``SAMPLES`` sets of
factors, which fill the six-dimensional cube evenly, so far fewer are needed than with random draws and a rerun gives
the same result. All samples of a comparison are worked through as arrays; no row per sample or month is ever made.

Between two hires a growing value bends the lead upwards, so the lead is highest in the first or the last month of that
time. Only these months are worked out, each from the sum of a geometric series. Comparisons with unknown amounts, a
shrinking value or amounts near the end of the money range are worked through month by month.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payback.operators import model

#: Uncertain assumptions vary by up to this share in both directions.
SPREAD = 0.2
SAMPLES = 2_048

_UNCERTAIN = [
    "s_base_value_add_year1_gbp",
    "s_growth_rate_yearly",
    "s_loyalty_saving_yearly_gbp",
    "n_base_value_add_year1_gbp",
    "n_recruitment_cost_per_hire_gbp",
    "n_training_cost_per_hire_gbp",
]
_CERTAIN = ["skills_charge_gbp", "licence_fee_gbp", "visa_cost_gbp", "n_rehire_cycle_months"]
#: From here on an amount is beyond the money range, and the running total is unknown.
_BEYOND = 1e16
_ROWS = 4  # comparisons whose samples are held at once, so few that they stay in a core's cache
#: Half a penny: the model compares amounts rounded to pence.
_AHEAD = 0.005


def even_factors(samples: int, dimensions: int, spread: float) -> np.ndarray:
    """Points that fill a cube around 1 evenly: the digits of 1, 2, 3, ... mirrored at the point, in a prime base for each axis."""
    places = np.zeros((dimensions, samples))
    for axis, base in enumerate((2, 3, 5, 7, 11, 13, 17, 19)[:dimensions]):
        rest, unit = np.arange(1, samples + 1), 1.0
        while rest.any():
            unit /= base
            rest, digit = np.divmod(rest, base)
            places[axis] += digit * unit
    return 1 + spread * (2 * places - 1)


def _varied(values: dict[str, np.ndarray], factors: np.ndarray) -> list[np.ndarray]:
    """Each uncertain assumption of each comparison (down) in each sample (across), yearly ones for a month."""
    return [values[name][:, None] * factor / (1 if "per_hire" in name else 12) for name, factor in zip(_UNCERTAIN, factors, strict=True)]


def lead_probabilities(values: dict[str, np.ndarray], months: list[int], factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of samples in which each comparison leads in some month, and in the last.

    ``values`` holds one number for each comparison, with NaN for unknown ones. As in the model, a month with an unknown
    net is left out of the running total, which is unknown until its first month.
    """
    base, growth, loyalty, flat, recruitment, training = _varied(values, factors)
    charge, licence, visa, cycle = (values[name][:, None] for name in _CERTAIN)
    totals = np.zeros((2, *base.shape))
    seen = np.zeros((2, *base.shape), bool)
    beyond = np.zeros(base.shape, bool)
    ever = np.zeros(base.shape, bool)
    ahead = ever
    for month in months:
        benefit = np.where(np.isnan(growth), np.nan, base * (1 + growth) ** (month - 1) + loyalty)  # NaN to the power 0 is 1
        beyond |= np.abs(benefit) >= _BEYOND
        sponsored = benefit - charge / 12 - (licence + visa if month == 1 else 0)
        hires = np.fmod(month - 1, np.where(cycle == 0, np.nan, np.abs(cycle))) == 0
        baseline = flat - np.where(hires, recruitment + training, 0)
        for arm, net in enumerate((sponsored, baseline)):
            known = ~np.isnan(net)
            totals[arm] += np.where(known, net, 0)
            seen[arm] |= known
        ahead = seen[0] & seen[1] & ~beyond & (totals[0] - totals[1] >= _AHEAD)
        ever = ever | ahead
    return ever.mean(1), ahead.mean(1)


def _bends_upwards(values: dict[str, np.ndarray], months: int, factors: np.ndarray) -> np.ndarray:
    """Which comparisons have all amounts, a value that does not shrink, and no month near the end of the money range."""
    base, growth, loyalty = (values[name] for name in _UNCERTAIN[:3])
    most = factors.max()
    highest = base * most * (1 + growth * most / 12) ** (months - 1) + np.abs(loyalty) * most
    known = ~np.isnan([values[name] for name in (*_UNCERTAIN, *_CERTAIN[:3])]).any(axis=0)
    return known & (base >= 0) & (growth >= 0) & (highest < _BEYOND)


def lead_probabilities_between_hires(
    values: dict[str, np.ndarray], cycle: int, months: int, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`lead_probabilities` for months 1 to ``months``, if all comparisons share the ``cycle`` and bend upwards.

    A ``cycle`` of 0 stands for a baseline that never hires.
    """
    base, growth, loyalty, flat, recruitment, training = _varied(values, factors)
    charge, licence, visa = (values[name][:, None] for name in _CERTAIN[:3])
    steady = loyalty - charge / 12 - flat  # what each month adds besides the growing value
    hire = recruitment + training if cycle else 0
    span = min(cycle or months, months)
    rate = np.log1p(growth)

    def grown(count: int) -> tuple[np.ndarray, np.ndarray]:
        """The sum of ``count`` months that start at 1, and how much the value rises in them."""
        rise = np.expm1(count * rate)
        return np.where(growth == 0, count, rise / growth), rise + 1

    whole, rise = grown(span)
    lead, value = -(licence + visa), base
    ever = np.zeros(base.shape, bool)
    for start in range(0, months, span):
        lead = lead + hire
        ever |= lead + value + steady >= _AHEAD
        count = min(span, months - start)
        lead = lead + value * (whole if count == span else grown(count)[0]) + count * steady
        ahead = lead >= _AHEAD
        ever |= ahead
        value = value * rise
    return ever.mean(1), ahead.mean(1)


def estimate_probabilities(values: dict[str, np.ndarray], months: list[int], factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`lead_probabilities` of any number of comparisons, each by the shortest way that is exact for it."""
    found = np.zeros((2, len(values[_UNCERTAIN[0]])))
    # Without one of these an arm has no net in any month, and so no lead.
    possible = ~np.isnan([values[name] for name in (*_UNCERTAIN[:4], _CERTAIN[0])]).any(axis=0)
    short = possible & _bends_upwards(values, len(months), factors) & (months == list(range(1, len(months) + 1))) & bool(months)
    cycles = np.nan_to_num(np.abs(values[_CERTAIN[3]])).astype(int)

    def parts(chosen: np.ndarray) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        rows = np.nonzero(chosen)[0]
        for at in range(0, len(rows), _ROWS):
            part = rows[at : at + _ROWS]
            yield part, {name: column[part] for name, column in values.items()}

    for cycle in np.unique(cycles[short]):
        for rows, own in parts(short & (cycles == cycle)):
            found[:, rows] = lead_probabilities_between_hires(own, int(cycle), len(months), factors)
    for rows, own in parts(possible & ~short):
        found[:, rows] = lead_probabilities(own, months, factors)
    return found[0], found[1]


def payback_risk(
    scenarios: DataFrame, fees: DataFrame, periods: DataFrame, spread: float = SPREAD, samples: int = SAMPLES
) -> DataFrame:
    """The probabilities that each comparison breaks even at some time, and that it leads at the end.

    The sponsored arm's starting value, growth and loyalty saving and the baseline's value, recruitment and training
    costs are each multiplied by a factor between 1 - ``spread`` and 1 + ``spread``. Fees and hire cycles are certain.
    """
    months = sorted(r[0] for r in periods.select("month_index").collect())  # the calendar is a small dimension
    factors = even_factors(samples, len(_UNCERTAIN), spread)
    inputs = model.comparison_inputs(scenarios, fees)
    spreadout = inputs.repartitionByRange(model.grid_partitions(inputs), "comparison_id")
    numbers: list[Column] = [F.col(name).cast("double").alias(name) for name in (*_UNCERTAIN, *_CERTAIN)]

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {name: batch.column(name).to_numpy(zero_copy_only=False).astype(float) for name in batch.schema.names[1:]}
            with np.errstate(all="ignore"):
                ever, last = estimate_probabilities(values, months, factors)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ever), pa.array(last)],
                ["comparison_id", "break_even_probability", "final_lead_probability"],
            )

    return spreadout.select("comparison_id", *numbers).mapInArrow(
        estimate, "comparison_id bigint, break_even_probability double, final_lead_probability double"
    )
