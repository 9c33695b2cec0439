"""The screening model, checked on held-out comparisons."""

import os

from pyspark.sql import functions as F

from payback.operators import predictor
from payback.sources.tables import read_model_inputs


def test_predictor_beats_majority_class_on_holdout(spark, data_root):
    inputs = read_model_inputs(spark, os.path.join(data_root, "sf0.01"))
    predictions = predictor.break_even_predictor(*inputs).cache()
    n = predictions.count()
    assert n == inputs[0].select("comparison_id").distinct().count()
    held = predictions.where(F.col("is_holdout"))
    majority = max(held.where(F.col("breaks_even")).count(), held.where(~F.col("breaks_even")).count()) / held.count()
    accuracy = predictor.holdout_accuracy(predictions).first()
    assert accuracy.n_holdout == held.count() > 0
    assert accuracy.accuracy >= 0.9 and accuracy.accuracy > majority
    assert accuracy.mean_abs_month_error is not None and accuracy.mean_abs_month_error < 6
