"""Model queries over a folder of input tables.

Each function takes a Spark session and a folder holding ``scenarios``,
``fees`` and ``periods`` as Parquet, and returns a lazy DataFrame. They are
the entry points a scheduler or notebook calls; the operators they compose
live in :mod:`payback.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payback.operators import fees, model, predictor, reports, risk, valuation
from payback.session import ensure_checkpoint_dir
from payback.sources.tables import read_model_inputs, read_table


def wide_grid(spark: SparkSession, folder: str, in_place: bool = False) -> DataFrame:
    """Wide monthly grid of every comparison in the folder's scenarios. ``in_place`` suits windows over the months."""
    scenarios, fees, periods = read_model_inputs(spark, folder)
    return model.build_wide(scenarios, fees, periods, in_place)


def params_monthly(spark: SparkSession, folder: str) -> DataFrame:
    scenarios, _, _ = read_model_inputs(spark, folder)
    return model.params_monthly(scenarios)


def fee_lookup(spark: SparkSession, folder: str) -> DataFrame:
    scenarios, fees, _ = read_model_inputs(spark, folder)
    return model.fee_lookup(scenarios, fees)


def benefit_compound(spark: SparkSession, folder: str) -> DataFrame:
    return model.benefit_compound(wide_grid(spark, folder))


def benefit_flat(spark: SparkSession, folder: str) -> DataFrame:
    return model.benefit_flat(wide_grid(spark, folder))


def monthly_benefits(spark: SparkSession, folder: str) -> DataFrame:
    return model.monthly_benefits(wide_grid(spark, folder))


def cost_recurring(spark: SparkSession, folder: str) -> DataFrame:
    return model.cost_recurring(wide_grid(spark, folder))


def cost_one_off(spark: SparkSession, folder: str) -> DataFrame:
    return model.cost_one_off(wide_grid(spark, folder))


def cost_rehire_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return model.cost_rehire_cycle(wide_grid(spark, folder))


def monthly_costs(spark: SparkSession, folder: str) -> DataFrame:
    return model.monthly_costs(wide_grid(spark, folder))


def monthly_net(spark: SparkSession, folder: str) -> DataFrame:
    return model.monthly_net(wide_grid(spark, folder))


def annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return model.annual_summary(wide_grid(spark, folder))


def cumulative_net(spark: SparkSession, folder: str) -> DataFrame:
    return model.cumulative_net(wide_grid(spark, folder))


def cumulative_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return model.cumulative_advantage(wide_grid(spark, folder))


def break_even(spark: SparkSession, folder: str) -> DataFrame:
    return model.break_even(wide_grid(spark, folder))


def milestone_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return model.milestone_snapshot(wide_grid(spark, folder))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_kpis(wide_grid(spark, folder))


def cost_components_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cost_components_by_year(wide_grid(spark, folder))


def annual_advantage_wide(spark: SparkSession, folder: str) -> DataFrame:
    return reports.annual_advantage_wide(wide_grid(spark, folder))


def break_even_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.break_even_histogram(wide_grid(spark, folder))


def break_even_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.break_even_by_segment(wide_grid(spark, folder))


def cumulative_trough(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_trough(wide_grid(spark, folder))


def lead_reversals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lead_reversals(wide_grid(spark, folder, in_place=True))


def months_in_lead(spark: SparkSession, folder: str) -> DataFrame:
    return reports.months_in_lead(wide_grid(spark, folder))


def top_k_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_k_advantage(wide_grid(spark, folder), k=100)


def fee_exposure_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fee_exposure_by_size(wide_grid(spark, folder))


def advantage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.advantage_quantiles(wide_grid(spark, folder))


def break_even_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Screening-model predictions of break-even for every comparison, trained on 80% of them."""
    ensure_checkpoint_dir(spark)
    return predictor.break_even_predictor(*read_model_inputs(spark, folder))


def comparison_payback_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.comparison_payback_summary(wide_grid(spark, folder))


def retention_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retention_impact(read_table(spark, folder, "scenarios"), read_table(spark, folder, "periods"))


def fee_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fee_change_history(read_table(spark, folder, "fee_history"))


def discounted_payback(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.discounted_payback(wide_grid(spark, folder, in_place=True))


def break_even_by_fee_version(spark: SparkSession, folder: str) -> DataFrame:
    scenarios, history, periods = (read_table(spark, folder, name) for name in ("scenarios", "fee_history", "periods"))
    return valuation.break_even_by_fee_version(scenarios, history, periods)


def model_spot_checks(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.spot_checks(wide_grid(spark, folder))


def advantage_drivers(spark: SparkSession, folder: str) -> DataFrame:
    scenarios, fees, periods = read_model_inputs(spark, folder)
    return valuation.advantage_drivers(model.comparison_inputs(scenarios, fees), periods)


def payback_with_dated_fees(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.payback_with_dated_fees(*(read_table(spark, folder, name) for name in ("scenarios", "fee_history", "periods")))


def payback_risk(spark: SparkSession, folder: str) -> DataFrame:
    return risk.payback_risk(*read_model_inputs(spark, folder))
