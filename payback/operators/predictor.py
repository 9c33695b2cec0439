"""A screening model that predicts break-even from a comparison's assumptions.

Running the full monthly model is exact but costs a grid of comparisons times
months. For a quick screen of many new what-ifs, a random forest trained on
the model's own outcomes predicts whether a comparison breaks even and, if
so, in which month. Training is distributed with Spark MLlib; features are
the per-comparison assumptions and fees (one row per comparison), so the
training set is the size of the scenario table, not of the grid.

Comparisons are split into training and held-out sets by a hash of
``comparison_id``, so the split is stable across runs and partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payback.operators import model, outcomes

NUMERIC_FEATURES = [
    "s_base_value_add_year1_gbp",
    "s_growth_rate_yearly",
    "s_loyalty_saving_yearly_gbp",
    "n_base_value_add_year1_gbp",
    "n_rehire_cycle_months",
    "n_recruitment_cost_per_hire_gbp",
    "n_training_cost_per_hire_gbp",
    "licence_fee_gbp",
    "skills_charge_gbp",
    "visa_cost_gbp",
]

HOLDOUT_PERCENT = 20


def _features(inputs: DataFrame) -> DataFrame:
    """Numeric features with a missing-value flag each; nulls become 0 plus the flag."""
    columns: list[Column] = [F.col("comparison_id")]
    for name in NUMERIC_FEATURES:
        value = F.col(name).cast("double")
        columns.append(F.coalesce(value, F.lit(0.0)).alias(f"f_{name}"))
        columns.append(value.isNull().cast("double").alias(f"m_{name}"))
    columns.append((F.col("s_base_value_add_year1_gbp") - F.col("n_base_value_add_year1_gbp")).cast("double").alias("f_base_gap"))
    return inputs.select(*columns).fillna(0.0, subset=["f_base_gap"])


def labelled_comparisons(scenarios: DataFrame, fees: DataFrame, periods: DataFrame) -> DataFrame:
    """Per comparison: features, the model's outcome, and the held-out flag."""
    inputs = model.comparison_inputs(scenarios, fees)
    outcome = outcomes.outcomes(inputs, periods, model.KEY)
    rows = _features(inputs).join(outcome.select("comparison_id", "break_even_month"), "comparison_id", "left")
    holdout = F.pmod(F.xxhash64("comparison_id"), F.lit(100)) < F.lit(HOLDOUT_PERCENT)
    return rows.withColumns(
        {
            "breaks_even": F.col("break_even_month").isNotNull().cast("double"),
            "is_holdout": holdout,
        }
    )


def break_even_predictor(scenarios: DataFrame, fees: DataFrame, periods: DataFrame, seed: int = 7) -> DataFrame:
    """Train on the training split and predict every comparison.

    Returns one row per comparison: ``comparison_id, is_holdout,
    breaks_even, predicted_breaks_even, probability_breaks_even,
    break_even_month, predicted_break_even_month`` (the month prediction is
    null where the classifier predicts no break-even).
    """
    # Checkpointed once: both forests train on it and every comparison is scored from it.
    data = labelled_comparisons(scenarios, fees, periods).checkpoint()
    feature_columns = [c for c in data.columns if c.startswith(("f_", "m_"))]
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    training = data.where(~F.col("is_holdout"))

    classifier = Pipeline(
        stages=[
            assembler,
            RandomForestClassifier(
                labelCol="breaks_even", featuresCol="features", numTrees=40, maxDepth=10, seed=seed,
                probabilityCol="p", rawPredictionCol="raw", predictionCol="predicted_breaks_even",
            ),
        ]
    ).fit(training)
    scored = classifier.transform(data).drop("features")
    with_month = training.where(F.col("break_even_month").isNotNull()).withColumn("month", F.col("break_even_month").cast("double"))
    if with_month.isEmpty():  # nothing breaks even, so there is no month to learn
        scored = scored.withColumn("predicted_month", F.lit(None).cast("double"))
    else:
        forest = RandomForestRegressor(
            labelCol="month", featuresCol="features", numTrees=40, maxDepth=10, seed=seed, predictionCol="predicted_month"
        )
        scored = Pipeline(stages=[assembler, forest]).fit(with_month).transform(scored)
    return scored.select(
        "comparison_id",
        "is_holdout",
        F.col("breaks_even").cast("boolean").alias("breaks_even"),
        (F.col("predicted_breaks_even") == F.lit(1.0)).alias("predicted_breaks_even"),
        _second(F.col("p")).alias("probability_breaks_even"),
        F.col("break_even_month").cast("int").alias("break_even_month"),
        F.when(F.col("predicted_breaks_even") == F.lit(1.0), F.round(F.col("predicted_month")).cast("int")).alias(
            "predicted_break_even_month"
        ),
    )


def _second(vector: Column) -> Column:
    """Probability of the positive class from an MLlib probability vector."""
    return F.coalesce(F.get(vector_to_array(vector), F.lit(1)), F.lit(0.0))


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out comparisons whose break-even outcome is predicted correctly."""
    held = predictions.where(F.col("is_holdout"))
    return held.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg((F.col("breaks_even") == F.col("predicted_breaks_even")).cast("double")).alias("accuracy"),
        F.avg(
            F.when(
                F.col("breaks_even") & F.col("predicted_breaks_even"),
                F.abs(F.col("break_even_month") - F.col("predicted_break_even_month")).cast("double"),
            )
        ).alias("mean_abs_month_error"),
    )
