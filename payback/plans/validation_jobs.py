"""Validation and intake queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payback.operators import model, validate
from payback.sources import csv_intake
from payback.sources import periods as periods_source
from payback.sources.tables import read_model_inputs, read_table


def _inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    scenarios, fees, periods = read_model_inputs(spark, folder)
    return {"scenarios": scenarios, "fees": fees, "periods": periods}


def input_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validate.input_row_counts(_inputs(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_not_null(_inputs(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_primary_key(read_table(spark, folder, "scenarios"))


def check_enum_domain(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_enum_domain(_inputs(spark, folder))


def check_type_fit(spark: SparkSession, folder: str) -> DataFrame:
    return csv_intake.check_type_fit(read_table(spark, folder, "scenario_csv"))


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    type_fit = csv_intake.check_type_fit(read_table(spark, folder, "scenario_csv"))
    return validate.validate_inputs(_inputs(spark, folder), type_fit)


def check_arm_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_arm_completeness(read_table(spark, folder, "scenarios"))


def check_period_spine(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_period_spine(read_table(spark, folder, "periods"))


def scenario_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return csv_intake.scenario_csv_rejects(read_table(spark, folder, "scenario_csv"))


def reconcile_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoints against the model, running the model only for comparisons they name.

    The semi-join on ``comparison_id`` shares the shuffle of the arm
    aggregate, so restricting the model costs no extra exchange.
    """
    scenarios, fees, periods = read_model_inputs(spark, folder)
    checkpoints = read_table(spark, folder, "checkpoints")
    named = checkpoints.select("comparison_id").distinct()
    relevant = scenarios.join(named, "comparison_id", "left_semi")
    cumulative = model.cumulative_net(model.build_wide(relevant, fees, periods))
    return validate.reconcile_checkpoints(checkpoints, cumulative)


def checkpoint_accuracy_by_analyst(spark: SparkSession, folder: str) -> DataFrame:
    return validate.checkpoint_accuracy_by_analyst(reconcile_checkpoints(spark, folder))


def period_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerate the calendar from its first date and length, as a replacement for a shipped file."""
    return periods_source.spine_like(read_table(spark, folder, "periods"))
