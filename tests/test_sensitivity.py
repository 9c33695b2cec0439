"""What-if sweeps and threshold searches, checked by direct evaluation at the answers."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from payback.operators import model, reports, sensitivity
from payback.sources.tables import read_model_inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return read_model_inputs(spark, os.path.join(data_root, "sf0.001"))


def outcome_at(inputs_df, periods, column, values):
    """Break-even per comparison with ``column`` set per comparison from ``values`` (a DataFrame)."""
    variant = inputs_df.join(values, "comparison_id").withColumn(column, F.col("_value"))
    wide = model.monthly_wide(variant, periods)
    return {r.comparison_id: r.break_even_month for r in reports.per_comparison_outcome(wide).collect()}


def test_fee_multiplier_one_reproduces_break_even(spark, inputs):
    scenarios, fees, periods = inputs
    shocked = sensitivity.fee_shock_sensitivity(scenarios, fees, periods).where(F.col("fee_multiplier") == D("1.00"))
    plain = {r.comparison_id: r.month_index for r in model.break_even(model.build_wide(scenarios, fees, periods)).collect()}
    got = {r.comparison_id: r.break_even_month for r in shocked.collect()}
    assert {k: v for k, v in got.items() if v is not None} == plain
    assert shocked.count() == scenarios.select("comparison_id").distinct().count()


def test_growth_needed_is_the_smallest_passing_rate(spark, inputs):
    scenarios, fees, periods = inputs
    answers = sensitivity.growth_needed_for_payback(scenarios, fees, periods)
    base = model.comparison_inputs(scenarios, fees)
    found = answers.where(F.col("required_growth_rate").isNotNull())
    at = found.select("comparison_id", F.col("required_growth_rate").cast("decimal(10,6)").alias("_value"))
    below = found.where(F.col("required_growth_rate") > 0).select(
        "comparison_id", (F.col("required_growth_rate") - D("0.0001")).cast("decimal(10,6)").alias("_value")
    )
    passing = outcome_at(base, periods, "s_growth_rate_yearly", at)
    failing = outcome_at(base, periods, "s_growth_rate_yearly", below)
    assert passing and all(month is not None for month in passing.values())
    assert all(month is None for month in failing.values())
    missing = answers.where(F.col("required_growth_rate").isNull()).select("comparison_id")
    top = outcome_at(base.where(F.col("s_base_value_add_year1_gbp") > 0), periods, "s_growth_rate_yearly",
                     missing.select("comparison_id", F.lit(D("1")).cast("decimal(10,6)").alias("_value")))
    assert all(month is None for month in top.values())


def test_max_fee_multiplier_is_the_largest_passing_multiplier(spark, inputs):
    scenarios, fees, periods = inputs
    answers = sensitivity.max_fee_multiplier(scenarios, fees, periods)
    base = model.comparison_inputs(scenarios, fees)

    def outcome(multipliers):
        variant = base.join(multipliers, "comparison_id")
        variant = variant.withColumns(
            {c: F.round(F.col(c) * F.col("_value"), 2).cast("decimal(12,2)") for c in sensitivity.FEE_COLUMNS}
        )
        wide = model.monthly_wide(variant, periods)
        return {r.comparison_id: r.break_even_month for r in reports.per_comparison_outcome(wide).collect()}

    found = answers.where(F.col("max_fee_multiplier").isNotNull())
    at = outcome(found.select("comparison_id", F.col("max_fee_multiplier").alias("_value")))
    above = outcome(
        found.where(F.col("max_fee_multiplier") < 100).select(
            "comparison_id", (F.col("max_fee_multiplier") + D("0.01")).alias("_value")
        )
    )
    assert at and all(month is not None for month in at.values())
    assert all(month is None for month in above.values())
    zero = outcome(answers.where(F.col("max_fee_multiplier").isNull()).select("comparison_id", F.lit(D("0")).alias("_value")))
    assert all(month is None for month in zero.values())


def test_sweeps_have_one_row_per_comparison_and_value(spark, inputs):
    scenarios, fees, periods = inputs
    n = scenarios.select("comparison_id").distinct().count()
    assert sensitivity.rehire_cycle_sweep(scenarios, fees, periods).count() == n * len(sensitivity.REHIRE_CYCLES)
    assert sensitivity.growth_rate_sweep(scenarios, fees, periods).count() == n * len(sensitivity.GROWTH_RATES)


def test_threshold_searches_read_their_rows_once(spark, inputs):
    """One pass finds the answers: no join of comparisons with themselves, and no stored state between rounds."""
    for search in (sensitivity.growth_needed_for_payback, sensitivity.max_fee_multiplier):
        plan = search(*inputs)._jdf.queryExecution().executedPlan().toString()
        assert "Scan ExistingRDD" not in plan and "SortMergeJoin" not in plan
        assert plan.count("MapInArrow") == 1
