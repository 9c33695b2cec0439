"""Employers' plans against a plain sum over plans and months."""

import collections
import datetime
import os
from decimal import Decimal as D

import pytest

from payback import schemas
from payback.operators import employers, model
from payback.plans import pipeline_jobs
from payback.sources.tables import read_model_inputs, read_table


def _month(start, later):
    months = start.year * 12 + start.month - 1 + later
    return datetime.date(months // 12, months % 12 + 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    """The folder, the plans that count by employer, and both nets and the lead of every comparison and month."""
    folder = os.path.join(data_root, request.param)
    scenarios, fees, periods = read_model_inputs(spark, folder)
    grid = collections.defaultdict(dict)
    for r in model.build_wide(scenarios, fees, periods).collect():
        grid[r.comparison_id][r.month_index] = (r.s_net_gbp, r.n_net_gbp, r.sponsorship_minus_no)
    plans = collections.defaultdict(list)
    for r in set(read_table(spark, folder, "hiring_plans").collect()):
        if r.start_date and (r.n_hires or 0) >= 1 and r.comparison_id in grid:
            plans[r.employer_id].append(r)
    return folder, plans, grid


def _total(values):
    values = [v for v in values if v is not None]
    return sum(values, D(0)) if values else None


def test_cash_plan_matches_a_plain_sum(spark, case):
    folder, plans, grid = case
    expected = {}
    for employer, own in plans.items():
        months = collections.defaultdict(list)
        for p in own:
            for m, (sponsored, baseline, _) in grid[p.comparison_id].items():
                nets = (None if v is None else p.n_hires * v for v in (sponsored, baseline))
                months[_month(p.start_date, m - 1)].append((p.n_hires, *nets))
        for month, rows in months.items():
            hires, sponsored, baseline = zip(*rows, strict=True)
            expected[employer, month] = (sum(hires), _total(sponsored), _total(baseline))
    found = pipeline_jobs.employer_cash_plan(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)
    counted = sum(len(own) for own in plans.values())
    all_plans = read_table(spark, folder, "hiring_plans").select("plan_id").distinct().count()
    assert spark.table("payback_employers.plans_left_out").count() == all_plans - counted


def _plain_payback(own, grid):
    """Every plan's lead in every month from the first start to the last end."""
    first = min(_month(p.start_date, 0) for p in own)
    found = None
    for later in range(12 * 20):
        month, leads = _month(first, later), []
        for p in own:
            at = (month.year - p.start_date.year) * 12 + month.month - p.start_date.month + 1
            reached = [m for m in grid[p.comparison_id] if m <= at]
            lead = grid[p.comparison_id][max(reached)][2] if reached else None
            leads.append(None if lead is None else p.n_hires * lead)
        total = _total(leads)
        if found is None and total is not None and total > 0:
            found = (month, total)
    return (len(own), sum(p.n_hires for p in own), *(found or (None, None)), total)


def test_employers_pay_back_as_a_plain_walk_through_the_months_says(spark, case):
    folder, plans, grid = case
    found = {r.employer_id: tuple(r[1:]) for r in pipeline_jobs.employer_payback(spark, folder).collect()}
    assert found.keys() == plans.keys()
    for employer in sorted(plans, key=lambda e: len(plans[e]))[:150]:
        assert found[employer] == _plain_payback(plans[employer], grid), employer


def test_plans_that_start_years_apart(spark, case):
    folder, _, grid = case
    scenarios, fees, periods = read_model_inputs(spark, folder)
    ids = sorted(k for k, months in grid.items() if months[60][2] is not None)[:12]
    starts = [datetime.date(2015, 3, 31), datetime.date(2026, 4, 1), datetime.date(2030, 12, 15)]
    rows = [(k, k % 3, comparison, starts[k % 2 + k % 3 // 2], 1 + 5 * k) for k, comparison in enumerate(ids)]
    table = spark.createDataFrame(rows, schemas.HIRING_PLANS)
    merged = employers.merge_plans(employers.judge_plans(table, scenarios))
    found = {r.employer_id: tuple(r[1:]) for r in employers.employer_payback(merged, scenarios, fees, periods).collect()}
    own = collections.defaultdict(list)
    for r in table.collect():
        own[r.employer_id].append(r)
    assert found == {k: _plain_payback(p, grid) for k, p in own.items()}


def test_large_employers_are_spread_with_the_same_result(spark, case):
    folder, _, _ = case
    inputs = read_model_inputs(spark, folder)
    merged = employers.merge_plans(employers.judge_plans(read_table(spark, folder, "hiring_plans"), inputs[0]))
    for report in (employers.cash_plan, employers.employer_payback):
        assert set(report(merged, *inputs, many=2).collect()) == set(report(merged, *inputs).collect())


def test_months_are_added_up_where_they_are_made(spark, data_root, capsys):
    inputs = read_model_inputs(spark, os.path.join(data_root, "sf0.001"))
    plans = read_table(spark, os.path.join(data_root, "sf0.001"), "hiring_plans")
    employers.cash_plan(employers.merge_plans(employers.judge_plans(plans, inputs[0])), *inputs).explain()
    above_the_months = capsys.readouterr().out.split("BroadcastNestedLoopJoin")[0]
    assert "HashAggregate" in above_the_months and "Exchange" not in above_the_months
