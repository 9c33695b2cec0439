"""Shape of the physical plans: one shuffle for the model, no Python in the hot path, pushdown."""

import os

from payback.operators import model
from payback.sources.tables import read_model_inputs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_constant_amounts_are_worked_out_before_the_months_multiply_the_rows(spark, data_root):
    scenarios, fees, periods = read_model_inputs(spark, os.path.join(data_root, "sf0.001"))
    above_shuffle, _, below = plan_text(model.cumulative_net(model.build_wide(scenarios, fees, periods))).partition("Exchange rangepartitioning")
    assert "/ 12.0" in below
    assert "/ 12.0" not in above_shuffle and "/ 100)" not in above_shuffle


def test_large_inputs_get_more_tasks(spark, data_root, monkeypatch):
    scenarios, fees, _ = read_model_inputs(spark, os.path.join(data_root, "sf0.001"))
    inputs = model.comparison_inputs(scenarios, fees)
    assert model.grid_partitions(inputs) == 8
    monkeypatch.setattr(model, "GRID_TASK_BYTES", 100)
    assert model.grid_partitions(inputs) > 50


def test_scan_reads_only_needed_columns(spark, data_root):
    scenarios, fees, periods = read_model_inputs(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(model.params_monthly(scenarios.where("comparison_id > 5")))
    assert "PushedFilters: [IsNotNull(comparison_id), GreaterThan(comparison_id,5)]" in plan
    assert "recruitment_cost_per_hire_gbp" not in plan
