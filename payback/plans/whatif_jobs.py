"""What-if queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payback.operators import sensitivity
from payback.sources.tables import read_model_inputs


def fee_shock_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.fee_shock_sensitivity(*read_model_inputs(spark, folder))


def rehire_cycle_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.rehire_cycle_sweep(*read_model_inputs(spark, folder))


def growth_rate_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.growth_rate_sweep(*read_model_inputs(spark, folder))


def growth_needed_for_payback(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.growth_needed_for_payback(*read_model_inputs(spark, folder))


def max_fee_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.max_fee_multiplier(*read_model_inputs(spark, folder))
