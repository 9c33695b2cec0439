"""Outcomes of variants agree with the monthly grid and need no row for every month."""

from decimal import Decimal as D

from payback.operators import model, outcomes, reports, sensitivity
from tests.helpers import BASELINE_ROW, SPONSORED_ROW, frames, with_values

CHANGES = [
    {},
    {"growth_rate_yearly": D("0.03"), "base_value_add_year1_gbp": D("15001.50")},
    {"growth_rate_yearly": None},
    {"rehire_cycle_months": 0},
    {"rehire_cycle_months": -7},
    {"recruitment_cost_per_hire_gbp": None},
    {"employer_size": "unknown"},
    {"growth_rate_yearly": D("900"), "base_value_add_year1_gbp": D("9000000")},
    {"base_value_add_year1_gbp": D("-20000.01")},
]


def test_outcomes_equal_the_grid(spark):
    rows = [
        with_values(row, comparison_id=number, **change)
        for number, change in enumerate(CHANGES)
        for row in (SPONSORED_ROW, BASELINE_ROW)
    ]
    scenarios, fees, periods = frames(spark, scenarios=rows)
    inputs = model.comparison_inputs(scenarios, fees)
    found = outcomes.outcomes(inputs, periods, ["comparison_id"]).collect()
    expected = reports.per_comparison_outcome(model.monthly_wide(inputs, periods)).collect()
    assert sorted(found) == sorted(expected)
    assert len(found) == len(CHANGES)


def test_sweeps_sort_no_monthly_rows(spark):
    plan = sensitivity.rehire_cycle_sweep(*frames(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sweeps_work_out_unchanged_amounts_once(spark):
    """Above the shuffle, where each comparison has a row for every value, only the varied amount is left to divide."""
    for sweep, divisions in ((sensitivity.fee_shock_sensitivity, 1), (sensitivity.growth_rate_sweep, 1), (sensitivity.rehire_cycle_sweep, 0)):
        plan = sweep(*frames(spark))._jdf.queryExecution().executedPlan().toString()
        assert plan.partition("Exchange rangepartitioning")[0].count("/ 12.0") == divisions
