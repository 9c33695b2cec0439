"""The shipped single-comparison case and one-change edge cases."""

from decimal import Decimal as D

import pytest

from payback.operators import model, reports
from tests.helpers import BASELINE_ROW, FEE_ROWS, SPONSORED_ROW, frames, periods_rows, with_values


def wide_of(spark, **kwargs):
    return model.build_wide(*frames(spark, **kwargs))


def by_arm_month(df, value):
    return {(r["scenario_id"], r["month_index"]): r[value] for r in df.collect()}


# Expected (sponsored net, sponsored cumulative, baseline net, baseline cumulative, lead) at selected months.
GOLDEN_MONTHS = {
    1: ("-149.66", "-149.66", "-6750.00", "-6750.00", "6600.34"),
    2: ("1396.75", "1247.09", "1250.00", "-5500.00", "6747.09"),
    3: ("1407.26", "2654.35", "1250.00", "-4250.00", "6904.35"),
    12: ("1505.82", "15807.01", "1250.00", "7000.00", "8807.01"),
    24: ("1649.22", "34794.75", "1250.00", "22000.00", "12794.75"),
    25: ("1661.83", "36456.58", "-6750.00", "15250.00", "21206.58"),
    36: ("1807.64", "55599.44", "1250.00", "29000.00", "26599.44"),
    48: ("1982.64", "78411.30", "1250.00", "44000.00", "34411.30"),
    49: ("1998.03", "80409.33", "-6750.00", "37250.00", "43159.33"),
    60: ("2175.98", "103440.56", "1250.00", "51000.00", "52440.56"),
}

# Expected annual net per model year: (year_start, sponsored, baseline).
GOLDEN_YEARS = {
    1: ("2025-01-01", "15807.01", "7000.00"),
    2: ("2026-01-01", "18987.74", "15000.00"),
    3: ("2027-01-01", "20804.69", "7000.00"),
    4: ("2028-01-01", "22811.86", "15000.00"),
    5: ("2029-01-01", "25029.26", "7000.00"),
}


def test_cumulative_net_matches_golden(spark):
    wide = wide_of(spark)
    rows = model.cumulative_net(wide).collect()
    assert len(rows) == 120
    got = {(r.scenario_id, r.month_index): (r.net_gbp, r.cum_net_gbp) for r in rows}
    lead = {r.month_index: r.sponsorship_minus_no for r in model.cumulative_advantage(wide).collect()}
    for month, (s_net, s_cum, n_net, n_cum, adv) in GOLDEN_MONTHS.items():
        assert got[("sponsorship", month)] == (D(s_net), D(s_cum))
        assert got[("no_sponsorship", month)] == (D(n_net), D(n_cum))
        assert lead[month] == D(adv)


def test_annual_summary_matches_golden(spark):
    rows = model.annual_summary(wide_of(spark)).collect()
    assert len(rows) == 10
    got = {(r.scenario_id, r.year_num): (r.year_start, r.net_gbp_year) for r in rows}
    for year, (start, s_net, n_net) in GOLDEN_YEARS.items():
        assert got[("sponsorship", year)] == (start, D(s_net))
        assert got[("no_sponsorship", year)] == (start, D(n_net))


def test_break_even_is_month_one(spark):
    rows = model.break_even(wide_of(spark)).collect()
    assert [(r.month_index, str(r.period_start_date), r.sponsorship_minus_no) for r in rows] == [
        (1, "2025-10-01", D("6600.34"))
    ]


def test_annual_totals_add_up_to_last_cumulative(spark):
    wide = wide_of(spark)
    annual = model.annual_summary(wide).groupBy("scenario_id").sum("net_gbp_year").collect()
    last = by_arm_month(model.cumulative_net(wide), "cum_net_gbp")
    for row in annual:
        assert row[1] == last[(row.scenario_id, 60)]


def test_large_employer_fees(spark):
    wide = wide_of(spark, scenarios=[with_values(SPONSORED_ROW, employer_size="large"), BASELINE_ROW])
    costs = by_arm_month(model.monthly_costs(wide), "cost_gbp")
    assert costs[("sponsorship", 1)] == D("2559.333333")
    assert costs[("sponsorship", 2)] == D("83.333333")
    assert by_arm_month(model.monthly_net(wide), "net_gbp")[("sponsorship", 1)] == D("-1142.66")


@pytest.mark.parametrize(
    "change",
    [
        {"growth_rate_yearly": D("0.2"), "loyalty_saving_yearly_gbp": D("500")},
    ],
)
def test_baseline_ignores_growth_and_loyalty(spark, change):
    plain = model.cumulative_net(wide_of(spark)).collect()
    changed = model.cumulative_net(wide_of(spark, scenarios=[SPONSORED_ROW, with_values(BASELINE_ROW, **change)])).collect()
    assert sorted(plain) == sorted(changed)


def test_sponsored_ignores_hire_costs_and_periodicity(spark):
    plain = sorted(model.cumulative_net(wide_of(spark)).collect())
    hired = wide_of(spark, scenarios=[with_values(SPONSORED_ROW, recruitment_cost_per_hire_gbp=D("99999")), BASELINE_ROW])
    flipped_fees = [(s, t, a, "yearly" if p == "one_off" else "one_off") for s, t, a, p in FEE_ROWS]
    assert sorted(model.cumulative_net(hired).collect()) == plain
    assert sorted(model.cumulative_net(wide_of(spark, fees=flipped_fees)).collect()) == plain


def test_missing_skills_charge_nulls_sponsored_arm(spark):
    fees = [f for f in FEE_ROWS if not (f[0] == "small_or_medium" and f[1] == "immigration_skills_charge")]
    wide = wide_of(spark, fees=fees)
    cum = by_arm_month(model.cumulative_net(wide), "cum_net_gbp")
    assert all(cum[("sponsorship", m)] is None for m in range(1, 61))
    assert model.break_even(wide).count() == 0


def test_missing_licence_fee_nulls_month_one_only(spark):
    fees = [f for f in FEE_ROWS if not (f[0] == "small_or_medium" and f[1] == "licence_fee")]
    wide = wide_of(spark, fees=fees)
    cum = by_arm_month(model.cumulative_net(wide), "cum_net_gbp")
    assert cum[("sponsorship", 1)] is None
    assert cum[("sponsorship", 2)] == D("1396.75")
    assert [r.month_index for r in model.break_even(wide).collect()] == [2]


def test_missing_baseline_row_keeps_sixty_rows(spark):
    wide = wide_of(spark, scenarios=[SPONSORED_ROW])
    rows = [r for r in model.monthly_results(wide).collect() if r.scenario_id == "no_sponsorship"]
    assert len(rows) == 60
    assert all(r.benefit_gbp is None and r.cost_gbp == 0 and r.net_gbp is None for r in rows)


@pytest.mark.parametrize(
    ("cycle", "hire_months"),
    [(0, set()), (1, set(range(1, 61))), (61, {1}), (-12, {1, 13, 25, 37, 49}), (24, {1, 25, 49})],
)
def test_rehire_cycle(spark, cycle, hire_months):
    wide = wide_of(spark, scenarios=[SPONSORED_ROW, with_values(BASELINE_ROW, rehire_cycle_months=cycle)])
    costs = by_arm_month(model.monthly_costs(wide), "cost_gbp")
    assert {m for m in range(1, 61) if costs[("no_sponsorship", m)] == D("8000")} == hire_months
    assert all(costs[("no_sponsorship", m)] == 0 for m in range(1, 61) if m not in hire_months)


def test_short_calendar_year_two(spark):
    wide = wide_of(spark, periods=periods_rows(14))
    annual = {(r.scenario_id, r.year_num): r.net_gbp_year for r in model.annual_summary(wide).collect()}
    assert annual[("no_sponsorship", 2)] == D("2500.00")


def test_calendar_without_month_one(spark):
    wide = wide_of(spark, periods=periods_rows()[1:])
    costs = by_arm_month(model.monthly_costs(wide), "cost_gbp")
    assert costs[("sponsorship", 2)] == D("30.333333")
    assert min(m for m in range(2, 61) if costs[("no_sponsorship", m)] > 0) == 25


def test_all_zero_inputs_never_break_even(spark):
    zero = {
        "growth_rate_yearly": D("0"),
        "loyalty_saving_yearly_gbp": D("0"),
        "recruitment_cost_per_hire_gbp": D("0"),
        "training_cost_per_hire_gbp": D("0"),
    }
    fees = [(s, t, D("0"), p) for s, t, _, p in FEE_ROWS]
    wide = wide_of(spark, scenarios=[with_values(SPONSORED_ROW, **zero), with_values(BASELINE_ROW, **zero)], fees=fees)
    assert {r.sponsorship_minus_no for r in model.cumulative_advantage(wide).collect()} == {D("0.00")}
    assert model.break_even(wide).count() == 0


def test_repeated_and_conflicting_arm_rows(spark):
    repeated = model.break_even(wide_of(spark, scenarios=[SPONSORED_ROW, SPONSORED_ROW, BASELINE_ROW])).collect()
    assert [r.sponsorship_minus_no for r in repeated] == [D("6600.34")]
    conflicting = [SPONSORED_ROW, with_values(SPONSORED_ROW, base_value_add_year1_gbp=D("1")), BASELINE_ROW]
    wide = wide_of(spark, scenarios=conflicting)
    benefits = by_arm_month(model.monthly_benefits(wide), "benefit_gbp")
    assert benefits[("sponsorship", 1)] is None and benefits[("no_sponsorship", 1)] == D("1250.00")


def test_other_labels_only_create_the_comparison(spark):
    other = with_values(SPONSORED_ROW, comparison_id=7, scenario_id="Sponsorship")
    wide = wide_of(spark, scenarios=[SPONSORED_ROW, BASELINE_ROW, other])
    kpis = {r.comparison_id: r for r in reports.headline_kpis(wide).collect()}
    assert kpis[7].break_even_month is None and kpis[7].month1_advantage is None
    assert kpis[0].break_even_month == 1 and kpis[0].sponsorship_year3_net == D("20804.69")
    assert kpis[0].no_sponsorship_year5_net == D("7000.00")


def test_results_do_not_depend_on_other_comparisons(spark):
    alone = sorted(model.cumulative_net(wide_of(spark)).collect())
    others = [with_values(r, comparison_id=5) for r in (SPONSORED_ROW, BASELINE_ROW)]
    together = model.cumulative_net(wide_of(spark, scenarios=[SPONSORED_ROW, BASELINE_ROW, *others]))
    assert sorted(together.where("comparison_id = 0").collect()) == alone
