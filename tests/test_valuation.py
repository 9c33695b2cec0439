"""Discounting, fee versions and listings against plain-Python versions of the same figures."""

import collections
import datetime
import os
import re
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest

from payback import schemas
from payback.operators import model, reports, valuation
from payback.plans.model_jobs import advantage_drivers, wide_grid
from tests.helpers import BASELINE_ROW, FEE_ROWS, SPONSORED_ROW, frames, with_values


@pytest.fixture(scope="module")
def wide(spark, data_root):
    return wide_grid(spark, os.path.join(data_root, "sf0.001"))


def _rounded(value: float) -> D:
    return D(repr(value)).quantize(D("0.000001"), ROUND_HALF_UP).quantize(D("0.01"), ROUND_HALF_UP)


def test_present_values_match_a_plain_sum(wide):
    nets = collections.defaultdict(dict)
    for r in wide.select("comparison_id", "month_index", "s_net_gbp", "n_net_gbp").collect():
        nets[r[0]][r[1]] = r[2:]
    expected = {}
    for key, months in nets.items():
        for rate in valuation.DISCOUNT_RATES:
            totals, first = [None, None], None
            for m in sorted(months):
                for arm in (0, 1):
                    if months[m][arm] is not None:
                        value = _rounded(float(months[m][arm]) / (1 + float(rate) / 12) ** (m - 1))
                        totals[arm] = value + (totals[arm] or 0)
                if first is None and None not in totals and totals[0] > totals[1]:
                    first = m
            lead = None if None in totals else totals[0] - totals[1]
            expected[key, rate] = (*totals, lead, first)
    assert {(r[0], r[1]): tuple(r[2:]) for r in valuation.discounted_payback(wide).collect()} == expected


def test_undiscounted_values_equal_the_model(wide):
    found = valuation.discounted_payback(wide, [D(0)]).select("comparison_id", "break_even_month", "npv_advantage_gbp")
    plain = reports.per_comparison_outcome(wide).select("comparison_id", "break_even_month", "final_advantage")
    assert sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)


def test_each_fee_version_equals_a_run_with_its_fees(spark):
    dates = [datetime.date(2024, 1, 1), datetime.date(2025, 6, 15)]
    history = [(*row, dates[0]) for row in FEE_ROWS] + [("small_or_medium", "licence_fee", D("90000"), "one_off", dates[1])]
    scenarios, _, periods = frames(spark, [SPONSORED_ROW, BASELINE_ROW, with_values(SPONSORED_ROW, comparison_id=5)])
    found = valuation.break_even_by_fee_version(scenarios, spark.createDataFrame(history + history[:2], schemas.FEE_HISTORY), periods)
    expected = []
    for date, licence in zip(dates, (D("536"), D("90000")), strict=True):
        fees = spark.createDataFrame([("small_or_medium", "licence_fee", licence, "one_off"), *FEE_ROWS[1:]], schemas.FEES)
        for r in reports.per_comparison_outcome(model.build_wide(scenarios, fees, periods)).collect():
            expected.append((r.comparison_id, date, r.break_even_month, r.final_advantage))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_listings_take_any_series_months_and_arms(spark):
    wide = model.build_wide(*frames(spark))
    listings = [valuation.Listing("ends", "cum_net", (1, 60)), valuation.Listing("hires", "cost", 25, ("no_sponsorship",))]
    found = [tuple(r) for r in valuation.spot_checks(wide, listings).collect()]
    assert found == sorted(found)
    totals = {(r.scenario_id, r.month_index): r.cum_net_gbp for r in model.cumulative_net(wide).collect()}
    assert {(r[2], r[3]): r[5] for r in found if r[0] == "ends"} == {k: v for k, v in totals.items() if k[1] in (1, 60)}
    assert [r[3] for r in found if r[0] == "hires" and r[5]] == [1, 25]
    assert len(found) == 4 + 25


def test_causes_add_up_to_the_lead(spark, data_root, wide):
    folder = os.path.join(data_root, "sf0.001")
    monthly = model.params_monthly(spark.read.parquet(os.path.join(folder, "scenarios.parquet")))
    monthly = monthly.select("comparison_id", "scenario_id", "base_monthly_value", "loyalty_saving_monthly").distinct()
    params = {tuple(r[:2]): tuple(r) for r in monthly.collect()}
    months = collections.defaultdict(list)
    for r in wide.select("comparison_id", "s_benefit_gbp", "s_cost_gbp", "n_cost_gbp", "s_net_gbp", "n_net_gbp").collect():
        months[r[0]].append(r[1:])
    finals = {r.comparison_id: r.final_advantage for r in reports.per_comparison_outcome(wide).collect()}
    for r in advantage_drivers(spark, folder).collect():
        key, rows = r.comparison_id, months.pop(r.comparison_id)
        assert r.final_advantage == finals[key]
        if any(None in row[3:] for row in rows):
            assert set(r[1:7]) == {None}
            continue
        (_, _, base, loyalty), (_, _, flat, _) = params[key, "sponsorship"], params[key, "no_sponsorship"]
        n, (benefit, fees, hires) = len(rows), (sum(row[k] for row in rows) for k in range(3))
        causes = [n * (base - flat), benefit - n * (base + loyalty), n * loyalty, -fees, hires]
        assert list(r[1:6]) == [c.quantize(D("0.01"), ROUND_HALF_UP) for c in causes]
        assert sum(r[1:7]) == r.final_advantage
    assert not months


def test_dated_fees_apply_from_their_date(spark):
    """A charge that rises in month 30 alters costs from then on; licence and visa follow month 1's date alone."""
    scenarios, _, periods = frames(spark)
    starts = {r.month_index: r.period_start_date for r in periods.collect()}
    entries = [(*row, starts[1] - datetime.timedelta(days=400)) for row in FEE_ROWS]
    rise = ("small_or_medium", "immigration_skills_charge", D("1200"), "yearly", starts[29] + datetime.timedelta(days=3))
    late = ("small_or_medium", "licence_fee", D("99999"), "one_off", starts[1] + datetime.timedelta(days=1))

    def result(rows):
        return valuation.payback_with_dated_fees(scenarios, spark.createDataFrame(rows, schemas.FEE_HISTORY), periods).first()

    flat, risen = result(entries), result([*entries, *entries[:2], rise, late])
    monthly = [D("30.333333"), D("100")]
    assert flat.sponsored_cost_gbp == (60 * monthly[0] + 1536).quantize(D("0.01"), ROUND_HALF_UP)
    assert risen.sponsored_cost_gbp == (29 * monthly[0] + 31 * monthly[1] + 1536).quantize(D("0.01"), ROUND_HALF_UP)
    assert risen.break_even_month == flat.break_even_month
    unknown = result([e for e in entries if e[1] != "immigration_skills_charge"])
    assert unknown[1:] == (None, None, None, None)


def test_a_constant_history_gives_the_undated_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scenarios, fees, periods = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("scenarios", "fees", "periods"))
    history = fees.selectExpr("*", "DATE'2000-01-01' AS effective_from")
    found = valuation.payback_with_dated_fees(scenarios, history, periods)
    headline = reports.headline_kpis(model.build_wide(scenarios, fees, periods))
    columns = ["comparison_id", "break_even_month", "break_even_advantage"]
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, headline.select(columns).collect()))


def test_generated_code_of_discounting_is_compiled(spark):
    """Java only interprets methods of more than 8,000 bytes, which makes every row several times slower."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan has no generated code before it runs
    plan = valuation.discounted_payback(model.build_wide(*frames(session)))._jdf.queryExecution()
    code = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8_000
