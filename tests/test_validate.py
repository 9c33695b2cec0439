"""Input checks on deliberately damaged rows."""

import datetime
import os
from decimal import Decimal as D

from payback import schemas
from payback.operators import validate
from payback.sources.periods import period_spine, spine_like
from payback.sources.tables import read_table
from tests.helpers import BASELINE_ROW, FEE_ROWS, SPONSORED_ROW, periods_rows, with_values


def tables(spark, scenarios, fees=FEE_ROWS, periods=None):
    return {
        "scenarios": spark.createDataFrame(scenarios, schemas.SCENARIOS),
        "fees": spark.createDataFrame(fees, schemas.FEES),
        "periods": spark.createDataFrame(periods or periods_rows(), schemas.PERIODS),
    }


DAMAGED = [
    SPONSORED_ROW,
    SPONSORED_ROW,
    with_values(SPONSORED_ROW, base_value_add_year1_gbp=D("1")),
    with_values(BASELINE_ROW, employer_size=None),
    with_values(BASELINE_ROW, comparison_id=3, employer_size="huge"),
    with_values(BASELINE_ROW, comparison_id=4, scenario_id="Sponsorship", employer_size="Large"),
]


def test_not_null_counts_every_column(spark):
    rows = validate.check_not_null(tables(spark, DAMAGED)).collect()
    assert len(rows) == 15
    counts = {(r.table_name, r.column_name): r.n_null for r in rows}
    assert counts[("scenarios", "employer_size")] == 1
    assert sum(counts.values()) == 1


def test_primary_key_separates_repeats_from_conflicts(spark):
    rows = {(r.comparison_id, r.scenario_id): (r.n_rows, r.n_distinct_rows) for r in validate.check_primary_key(tables(spark, DAMAGED)["scenarios"]).collect()}
    assert rows == {(0, "sponsorship"): (3, 2)}


def test_enum_domain_is_exact(spark):
    fees = [*FEE_ROWS, ("medium", "licence_fee", D("610"), "one_off"), ("large", "Licence_Fee", D("1"), "one_off")]
    rows = {(r.table_name, r.column_name, r.value): r.n_rows for r in validate.check_enum_domain(tables(spark, DAMAGED, fees)).collect()}
    assert rows == {
        ("scenarios", "employer_size", "huge"): 1,
        ("scenarios", "employer_size", "Large"): 1,
        ("fees", "employer_size", "medium"): 1,
        ("fees", "fee_type", "Licence_Fee"): 1,
    }


def test_arm_completeness(spark):
    rows = {r.comparison_id: r for r in validate.check_arm_completeness(tables(spark, DAMAGED)["scenarios"]).collect()}
    assert set(rows) == {0, 3, 4}
    assert (rows[0].n_sponsorship_rows, rows[0].n_no_sponsorship_rows) == (3, 1)
    assert (rows[4].has_sponsorship, rows[4].has_no_sponsorship, rows[4].n_other_labels) == (False, False, 1)


def test_period_spine(spark):
    clean = validate.check_period_spine(tables(spark, [SPONSORED_ROW])["periods"])
    assert clean.count() == 0
    damaged = [p for p in periods_rows(12) if p[0] != 5] + [(7, datetime.date(2026, 5, 1)), (0, datetime.date(2025, 9, 1))]
    rows = {(r.month_index, r.problem) for r in validate.check_period_spine(tables(spark, [SPONSORED_ROW], periods=damaged)["periods"]).collect()}
    assert rows == {(5, "missing"), (7, "repeated"), (7, "date_mismatch"), (0, "out_of_range")}


def test_validate_inputs_orders_checks(spark):
    type_fit = spark.createDataFrame([("comparison_id", "C-7", 1)], "column_name string, value string, n_rows long")
    rows = validate.validate_inputs(tables(spark, DAMAGED), type_fit).collect()
    assert [r.check_order for r in rows] == sorted(r.check_order for r in rows)
    assert {r.check for r in rows} == {"not_null", "primary_key", "enum_domain", "type_fit"}
    key = [r for r in rows if r.check == "primary_key"]
    assert [(r.column_name, r.value, r.n_rows) for r in key] == [("comparison_id,scenario_id", "0|sponsorship", 3)]


def test_reconcile_fails_missing_rows(spark):
    cumulative = spark.createDataFrame(
        [(0, "sponsorship", 1, D("-149.66"))], "comparison_id long, scenario_id string, month_index int, cum_net_gbp decimal(18,2)"
    )
    checkpoints = spark.createDataFrame(
        [(0, "sponsorship", 1, D("-150.00"), D("1.00"), "ana"), (0, "sponsorship", 61, D("0"), D("1.00"), "ana")],
        schemas.CHECKPOINTS,
    )
    rows = sorted(validate.reconcile_checkpoints(checkpoints, cumulative).collect(), key=lambda r: r.month_index)
    assert (rows[0].diff_gbp, rows[0].ok) == (D("0.34"), True)
    assert (rows[1].actual_cum_net_gbp, rows[1].ok) == (None, False)
    accuracy = validate.checkpoint_accuracy_by_analyst(validate.reconcile_checkpoints(checkpoints, cumulative)).collect()
    assert [(r.n_checkpoints, r.n_ok, r.n_missing, r.ok_share) for r in accuracy] == [(2, 1, 1, 0.5)]


def test_generated_spine_round_trips_the_calendar(spark, data_root):
    shipped = read_table(spark, os.path.join(data_root, "sf0.01"), "periods")
    regenerated = spine_like(shipped)
    assert regenerated.exceptAll(shipped).count() == 0 and shipped.exceptAll(regenerated).count() == 0
    assert validate.check_period_spine(period_spine(spark, datetime.date(2025, 10, 1), 60)).count() == 0
    rows = period_spine(spark, datetime.date(2025, 10, 17), 14).collect()
    assert [(r.month_index, r.period_start_date) for r in rows] == periods_rows(14)
