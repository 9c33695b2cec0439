"""Running totals of the monthly grid."""

from payback.operators import model
from tests.helpers import frames, periods_rows


def test_months_are_not_sorted_for_running_totals(spark, capsys):
    model.cumulative_advantage(model.build_wide(*frames(spark))).explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan
    assert "Sort [month_index" not in plan


def test_calendar_in_any_order_with_gaps(spark):
    months = [row for row in periods_rows(12) if row[0] not in (3, 4)]
    rows = model.cumulative_net(model.build_wide(*frames(spark, periods=months[::-1]))).collect()
    assert len(rows) == 2 * len(months)
    for arm in ("sponsorship", "no_sponsorship"):
        total = 0
        for row in sorted((r for r in rows if r.scenario_id == arm), key=lambda r: r.month_index):
            total += row.net_gbp
            assert row.cum_net_gbp == total
