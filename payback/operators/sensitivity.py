"""What-if analyses: rerun the model with changed assumptions.

Sweeps cross each comparison with a short list of parameter values and run
the model once for each variant, after dealing the comparisons out evenly.

Threshold searches (the smallest growth rate, the largest fee multiplier at
which a comparison still breaks even) halve a bracket on the parameter grid,
for each comparison where its row lies.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payback.functions.money import as_decimal, pence
from payback.operators import model, outcomes

FEE_COLUMNS = list(model.FEE_COLUMNS.values())


def _scale_fees(inputs: DataFrame, multiplier: Column) -> DataFrame:
    """Every fee amount times ``multiplier``, rounded half away from zero to pence."""
    return inputs.withColumns({c: as_decimal(pence(F.col(c) * multiplier), 12, 2) for c in FEE_COLUMNS})


def _variants(scenarios: DataFrame, fees: DataFrame, name: str, values: Sequence, data_type: T.DataType, varied: Sequence[str]) -> DataFrame:
    """Cross each comparison with a literal list of parameter values (a bounded array).

    All monthly terms but the ``varied`` ones are the same for every value. They are worked out below a shuffle, since
    generated code would otherwise put them off into the loop over the values. It also deals the variants out evenly.
    """
    inputs = model.comparison_inputs(scenarios, fees)
    terms = {k: v for k, v in (model.monthly_charges() | model.monthly_terms()).items() if k not in varied}
    spread = inputs.withColumns(terms).repartitionByRange(model.grid_partitions(inputs), "comparison_id")
    return spread.withColumn(name, F.explode(F.array(*[F.lit(v).cast(data_type) for v in values])))


def _outcomes(inputs: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    return outcomes.outcomes(inputs, periods, keys)


def _resolved(prefix: str) -> Column:
    return F.col(f"{prefix}resolved")


FEE_MULTIPLIERS = (Decimal("1.00"), Decimal("1.25"), Decimal("1.50"), Decimal("2.00"))


def fee_shock_sensitivity(
    scenarios: DataFrame, fees: DataFrame, periods: DataFrame, multipliers: Sequence[Decimal] = FEE_MULTIPLIERS
) -> DataFrame:
    """Break-even month and final lead of every comparison under each fee multiplier."""
    inputs = _variants(scenarios, fees, "fee_multiplier", multipliers, T.DecimalType(4, 2), list(model.monthly_charges()))
    inputs = _scale_fees(inputs, F.col("fee_multiplier"))
    keys = ["comparison_id", "fee_multiplier"]
    return _outcomes(inputs, periods, keys).select(
        *keys, F.col("break_even_month").cast("int"), "final_advantage"
    )


REHIRE_CYCLES = (6, 12, 18, 24, 36, 48, 60)


def rehire_cycle_sweep(
    scenarios: DataFrame, fees: DataFrame, periods: DataFrame, cycles: Sequence[int] = REHIRE_CYCLES
) -> DataFrame:
    """Break-even and final lead per comparison with the baseline rehiring every ``c`` months."""
    inputs = _variants(scenarios, fees, "cycle", cycles, T.IntegerType(), ["_cycle"])
    inputs = inputs.withColumn(
        "n_rehire_cycle_months", F.when(_resolved("n_"), F.col("cycle")).otherwise(F.col("n_rehire_cycle_months"))
    )
    keys = ["comparison_id", "cycle"]
    return _outcomes(inputs, periods, keys).select(
        "comparison_id",
        F.col("cycle").alias("rehire_cycle_months"),
        F.col("break_even_month").cast("int"),
        "final_advantage",
    )


GROWTH_RATES = (Decimal("0"), Decimal("0.02"), Decimal("0.05"), Decimal("0.10"), Decimal("0.15"))


def growth_rate_sweep(
    scenarios: DataFrame, fees: DataFrame, periods: DataFrame, rates: Sequence[Decimal] = GROWTH_RATES
) -> DataFrame:
    """Break-even and final lead per comparison with the sponsored value growing at each rate."""
    inputs = _variants(scenarios, fees, "growth", rates, T.DecimalType(10, 6), ["_growth_factor"])
    inputs = inputs.withColumn(
        "s_growth_rate_yearly", F.when(_resolved("s_"), F.col("growth")).otherwise(F.col("s_growth_rate_yearly"))
    )
    keys = ["comparison_id", "growth"]
    return _outcomes(inputs, periods, keys).select(
        "comparison_id",
        F.col("growth").alias("growth_rate_yearly"),
        F.col("break_even_month").cast("int"),
        "final_advantage",
    )


# ---------------------------------------------------------------------------
# Threshold searches
# ---------------------------------------------------------------------------


GROWTH_GRID_STEPS = 10_000  # 0.0000 to 1.0000 in steps of 0.0001


def growth_needed_for_payback(scenarios: DataFrame, fees: DataFrame, periods: DataFrame) -> DataFrame:
    """Smallest yearly growth on the grid 0, 0.0001, ..., 1 at which each comparison breaks even.

    Null when no grid value works, or when the sponsored base value is null,
    zero or negative (then growth cannot help monotonically).
    """
    inputs = model.comparison_inputs(scenarios, fees).withColumns(model.monthly_charges() | model.monthly_terms())
    rates = (Decimal(index) / GROWTH_GRID_STEPS for index in range(GROWTH_GRID_STEPS + 1))
    factors = np.array([float(1 + (rate / 12).quantize(Decimal("1e-10"), ROUND_HALF_UP)) for rate in rates])

    def at_rate(values: dict[str, outcomes.Known], index: np.ndarray) -> dict[str, outcomes.Known]:
        base, given = values["_base"]
        return values | {"_base": (base, given & (base > 0)), "_growth_factor": (factors[index], np.ones(len(index), bool))}

    spread = inputs.repartitionByRange(model.grid_partitions(inputs), "comparison_id")
    found = outcomes.smallest_paying_index(spread, periods, outcomes.TERMS, at_rate, len(factors))
    rate = as_decimal(F.col("index").cast(T.DecimalType(10, 0)) / F.lit(Decimal(GROWTH_GRID_STEPS)), 10, 4)
    return found.select("comparison_id", rate.alias("required_growth_rate"))


FEE_GRID_STEPS = 10_000  # multipliers 0.00 to 100.00 in steps of 0.01


def max_fee_multiplier(scenarios: DataFrame, fees: DataFrame, periods: DataFrame) -> DataFrame:
    """Largest fee multiplier on 0.00, 0.01, ..., 100.00 with which each comparison still breaks even.

    Index i stands for multiplier (10000 - i) / 100, so breaking even is
    non-decreasing in the index and the smallest passing index is the
    largest passing multiplier. Null when even 0 fails.
    """
    in_pence = {f"_{name}": (F.col(name) * F.lit(100)).cast("long") for name in FEE_COLUMNS}
    inputs = model.comparison_inputs(scenarios, fees).withColumns(model.monthly_terms() | in_pence)

    def at_multiplier(values: dict[str, outcomes.Known], index: np.ndarray) -> dict[str, outcomes.Known]:
        scaled = {name: _quotient(values[f"_{name}"][0] * (FEE_GRID_STEPS - index), 100) for name in FEE_COLUMNS}
        given = {name: values[f"_{name}"][1] for name in FEE_COLUMNS}
        charge, licence, visa = "skills_charge_gbp", "licence_fee_gbp", "visa_cost_gbp"
        return values | {
            "_recurring_u": (_quotient(scaled[charge] * 10_000, 12), given[charge]),
            "_one_off_c": (scaled[licence] + scaled[visa], given[licence] & given[visa]),
        }

    names = [*(name for name in outcomes.TERMS if name not in model.monthly_charges()), *in_pence]
    spread = inputs.repartitionByRange(model.grid_partitions(inputs), "comparison_id")
    found = outcomes.smallest_paying_index(spread, periods, names, at_multiplier, FEE_GRID_STEPS + 1)
    multiplier = as_decimal((F.lit(FEE_GRID_STEPS) - F.col("index")).cast(T.DecimalType(10, 0)) / F.lit(Decimal(100)), 5, 2)
    return found.select("comparison_id", multiplier.alias("max_fee_multiplier"))


def _quotient(amount: np.ndarray, divisor: int) -> np.ndarray:
    """Whole amounts divided by an even number, rounded half away from zero."""
    return np.sign(amount) * ((np.abs(amount) + divisor // 2) // divisor)
