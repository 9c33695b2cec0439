"""Values at the edge of the money range stay with the comparison that has them."""

from decimal import Decimal as D

from payback.operators import model
from tests.helpers import BASELINE_ROW, SPONSORED_ROW, frames, with_values


def _pair(comparison_id, **changes):
    return [with_values(SPONSORED_ROW, comparison_id=comparison_id, **changes), with_values(BASELINE_ROW, comparison_id=comparison_id)]


def test_runaway_growth_leaves_other_comparisons_unchanged(spark):
    alone = model.cumulative_advantage(model.build_wide(*frames(spark, scenarios=_pair(1))))
    steep = _pair(2, growth_rate_yearly=D("9.75")) + _pair(3, growth_rate_yearly=D("99.5"))
    wide = model.build_wide(*frames(spark, scenarios=_pair(1) + steep))
    both = model.cumulative_advantage(wide)
    assert sorted(both.where("comparison_id = 1").collect()) == sorted(alone.collect())

    months = {(r.comparison_id, r.month_index): r for r in wide.select("comparison_id", "month_index", "s_benefit_gbp", "s_cum_net_gbp").collect()}
    factor = 1 + float(round(D("9.75") / 12, 10))
    for m in (1, 30, 45):
        expected = 1250 * factor ** (m - 1) + 2000 / 12
        assert abs(float(months[2, m].s_benefit_gbp) - expected) <= 0.006 + expected * 1e-9
    assert months[3, 60].s_benefit_gbp is None and months[3, 60].s_cum_net_gbp is None
    years = {(r.comparison_id, r.scenario_id, r.year_num): r.net_gbp_year for r in model.annual_summary(wide).collect()}
    assert years[3, "sponsorship", 5] is None and years[3, "no_sponsorship", 5] is not None
    assert model.break_even(wide).count() == 3
