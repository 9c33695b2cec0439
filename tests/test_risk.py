"""Payback probabilities against the model itself, run under random assumptions."""

import os

import numpy as np
from pyspark.sql import functions as F

from payback.operators import model, risk
from payback.sources.tables import read_model_inputs

DRAWS = 900


def test_probabilities_match_the_model_under_random_draws(spark, data_root):
    scenarios, fees, periods = read_model_inputs(spark, os.path.join(data_root, "sf0.001"))
    estimated = {r[0]: r[1:] for r in risk.payback_risk(scenarios, fees, periods).collect()}
    assert len(estimated) == scenarios.select("comparison_id").distinct().count()
    assert all(0 <= last <= ever <= 1 for ever, last in estimated.values())
    open_cases = sorted(k for k, (ever, last) in estimated.items() if 0.05 < ever < 0.95 or 0.05 < last < 0.95)[:8]
    clear_cases = sorted(set(estimated) - set(open_cases))[:4]
    chosen = model.comparison_inputs(scenarios, fees).where(F.col("comparison_id").isin(open_cases + clear_cases))
    drawn = chosen.crossJoin(spark.range(DRAWS).withColumnRenamed("id", "draw"))
    for k, name in enumerate(risk._UNCERTAIN):
        # Six places keep a factor of a small amount exact enough.
        drawn = drawn.withColumn(name, (F.col(name) * (0.8 + 0.4 * F.rand(k))).cast("decimal(18,6)"))
    wide = model.monthly_wide(drawn, periods, keys=["comparison_id", "draw"])
    ahead = F.coalesce(F.col("lead_c") > 0, F.lit(False))
    draws = wide.groupBy("comparison_id", "draw").agg(F.max(ahead).alias("ever"), F.max_by(ahead, "month_index").alias("last"))
    shares = draws.groupBy("comparison_id").agg(*(F.avg(F.col(c).cast("int")) for c in ("ever", "last"))).collect()
    assert len(shares) == len(open_cases + clear_cases) and open_cases
    for comparison, ever, last in shares:
        assert np.allclose(estimated[comparison], (ever, last), atol=0.06), comparison


def test_reruns_agree_and_unknown_assumptions_never_lead(spark, data_root):
    scenarios, fees, periods = read_model_inputs(spark, os.path.join(data_root, "odd"))
    first = sorted(risk.payback_risk(scenarios, fees, periods).collect())
    assert first == sorted(risk.payback_risk(scenarios.repartition(7), fees, periods).collect())
    no_growth = scenarios.withColumn("growth_rate_yearly", F.lit(None).cast("decimal(10,6)"))
    assert {r[1] for r in risk.payback_risk(no_growth, fees, periods).collect()} == {0.0}


def test_factors_fill_the_range_evenly():
    factors = risk.even_factors(2_048, 6, 0.2)
    assert factors.shape == (6, 2_048) and factors.min() >= 0.8 and factors.max() <= 1.2
    halves = (factors > 1).astype(int)
    for a in range(6):
        for b in range(a):
            assert np.allclose(np.bincount(2 * halves[a] + halves[b], minlength=4) / 2_048, 0.25, atol=0.02)


def test_the_short_way_between_hires_agrees_with_every_month():
    draw = np.random.default_rng(5)
    n, months = 400, list(range(1, 61))
    names = (*risk._UNCERTAIN, *risk._CERTAIN)
    highest = (60_000, 0.15, 6_000, 70_000, 15_000, 7_500, 1_000, 1_476, 1_000)
    values = {name: draw.uniform(0, top, n) for name, top in zip(names, highest, strict=False)}
    values["n_rehire_cycle_months"] = draw.choice([0, 1, 6, 7, 24, 60, 61, -12, np.nan], n)
    values["s_growth_rate_yearly"][:60] = np.repeat([0, -0.1, np.nan], 20)
    values["n_recruitment_cost_per_hire_gbp"][60:80] = np.nan
    values["licence_fee_gbp"][80:100] = np.nan
    factors = risk.even_factors(256, 6, 0.2)
    with np.errstate(all="ignore"):
        for calendar in (months, months[3:], months[:1]):
            expected = risk.lead_probabilities(values, calendar, factors)
            assert np.array_equal(risk.estimate_probabilities(values, calendar, factors), expected)
        assert 0.1 < expected[0].mean() < 0.9


def test_short_way_works_out_few_months(monkeypatch):
    values = dict.fromkeys((*risk._UNCERTAIN, *risk._CERTAIN), np.full(3, 24.0))
    values["s_growth_rate_yearly"] = np.full(3, 0.1)
    monkeypatch.setattr(risk, "lead_probabilities", None)  # the way through every month is not taken
    assert len(risk.estimate_probabilities(values, list(range(1, 61)), risk.even_factors(64, 6, 0.2))[0]) == 3
