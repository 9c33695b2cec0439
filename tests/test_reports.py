"""Reports without an SQL statement, against plain-Python versions over the model's own rows."""

import os
from collections import defaultdict
from decimal import Decimal as D

import pytest

from payback.operators import model, reports
from payback.sources.tables import read_model_inputs, read_table


@pytest.fixture(scope="module")
def grid(spark, data_root):
    scenarios, fees, periods = read_model_inputs(spark, os.path.join(data_root, "odd"))
    wide = model.build_wide(scenarios, fees, periods)
    rows = model.cumulative_advantage(wide).collect()
    by_comparison = defaultdict(list)
    for r in rows:
        by_comparison[r.comparison_id].append(r)
    for months in by_comparison.values():
        months.sort(key=lambda r: r.month_index)
    return wide, by_comparison


def test_top_k_ranks_by_final_lead_then_id(grid):
    wide, by_comparison = grid
    finals = [(months[-1].sponsorship_minus_no, cid) for cid, months in by_comparison.items() if months[-1].sponsorship_minus_no is not None]
    expected = sorted(finals, key=lambda p: (-p[0], p[1]))[:100]
    got = [(r.rank, r.comparison_id, r.final_advantage) for r in reports.top_k_advantage(wide).collect()]
    assert sorted(got) == [(i + 1, cid, lead) for i, (lead, cid) in enumerate(expected)]


def test_lead_reversals_and_months_in_lead(grid):
    wide, by_comparison = grid
    reversals = {r.comparison_id: r for r in reports.lead_reversals(wide).collect()}
    counts = {r.comparison_id: r for r in reports.months_in_lead(wide).collect()}
    for cid, months in by_comparison.items():
        leads = [(r.month_index, r.sponsorship_minus_no) for r in months]
        ahead = [m for m, v in leads if v is not None and v > 0]
        c = counts[cid]
        assert (c.n_ahead, c.n_behind, c.n_level, c.n_unknown) == (
            len(ahead),
            sum(1 for _, v in leads if v is not None and v < 0),
            sum(1 for _, v in leads if v is not None and v == 0),
            sum(1 for _, v in leads if v is None),
        )
        if not ahead:
            assert cid not in reversals
            continue
        first = ahead[0]
        behind = [m for m, v in leads if m > first and v is not None and v <= 0]
        r = reversals[cid]
        assert (r.break_even_month, r.n_months_behind_after, r.last_month_behind, r.final_advantage) == (
            first, len(behind), max(behind) if behind else None, leads[-1][1],
        )


def test_trough_is_lowest_total_at_its_first_month(spark, data_root, grid):
    wide, _ = grid
    cumulative = defaultdict(list)
    for r in model.cumulative_net(wide).collect():
        cumulative[(r.comparison_id, r.scenario_id)].append((r.month_index, r.cum_net_gbp))
    got = {(r.comparison_id, r.scenario_id): (r.trough_cum_net_gbp, r.trough_month_index) for r in reports.cumulative_trough(wide).collect()}
    for key, months in cumulative.items():
        values = [(v, m) for m, v in months if v is not None]
        assert got[key] == (min(values) if values else (None, None))


def test_segments_and_histogram_cover_every_comparison(grid):
    wide, by_comparison = grid
    segments = reports.break_even_by_segment(wide).collect()
    histogram = reports.break_even_histogram(wide).collect()
    assert sum(r.n_comparisons for r in segments) == len(by_comparison)
    assert sum(r.n_comparisons for r in histogram) == len(by_comparison)
    firsts = [next((r.month_index for r in months if r.sponsorship_minus_no is not None and r.sponsorship_minus_no > 0), None) for months in by_comparison.values()]
    assert sum(r.n_break_even for r in segments) == sum(1 for m in firsts if m is not None)
    assert {r.month_index: r.n_comparisons for r in histogram} == {m: firsts.count(m) for m in set(firsts)}


def test_quantiles_are_within_rank_tolerance(grid):
    wide, by_comparison = grid
    sizes = {r.comparison_id: r.employer_size for r in reports.final_advantage(wide).collect()}
    groups = defaultdict(list)
    for cid, months in by_comparison.items():
        if months[-1].sponsorship_minus_no is not None:
            groups[sizes[cid]].append(float(months[-1].sponsorship_minus_no))
    for row in reports.advantage_quantiles(wide).collect():
        values = sorted(groups[row.employer_size])
        n = len(values)
        assert row.n_comparisons == n
        for q, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_annual_wide_and_fee_exposure_add_up(grid):
    wide, _ = grid
    annual = {(r.comparison_id, r.scenario_id, r.year_num): r.net_gbp_year for r in model.annual_summary(wide).collect()}
    for r in reports.annual_advantage_wide(wide).collect():
        s, n = annual[(r.comparison_id, "sponsorship", r.year_num)], annual[(r.comparison_id, "no_sponsorship", r.year_num)]
        assert (r.sponsorship_net_year, r.no_sponsorship_net_year) == (s, n)
        assert r.advantage_year == (s - n if s is not None and n is not None else None)
    costs = defaultdict(D)
    for r in model.monthly_costs(wide).where("scenario_id = 'sponsorship'").collect():
        if r.cost_gbp is not None:
            costs[r.comparison_id] += r.cost_gbp
    total = sum(costs.values(), D(0))
    exposure = reports.fee_exposure_by_size(wide).collect()
    assert abs(sum((r.total_sponsored_cost_gbp or D(0)) for r in exposure) - total) <= D("0.01") * len(exposure)
