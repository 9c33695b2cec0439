"""Jobs that write tables: exports round-trip, reloads are idempotent, refreshes equal rebuilds."""

import os

import pytest
from pyspark.sql import functions as F

from payback.operators import model
from payback.plans import pipeline_jobs
from payback.sources import catalog, csv_intake
from payback.sources.tables import read_model_inputs, read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cumulative_export_round_trips_sorted(spark, folder):
    exported = pipeline_jobs.cumulative_net_export(spark, folder)
    assert same(exported, model.cumulative_net(model.build_wide(*read_model_inputs(spark, folder))))
    n_rows = exported.count()
    location = catalog.export_location(spark, "`payback_reports`.`cumulative_net`")
    files = sorted(f for f in os.listdir(location.replace("file:", "")) if f.endswith(".csv"))
    keys = []
    for name in files:
        with open(os.path.join(location.replace("file:", ""), name)) as handle:
            lines = handle.read().splitlines()
        assert lines[0] == "comparison_id,scenario_id,month_index,period_start_date,net_gbp,cum_net_gbp"
        keys += [(int(c), s, int(m)) for c, s, m, *_ in (line.split(",") for line in lines[1:])]
    assert keys == sorted(keys) and len(keys) == n_rows
    # A rerun replaces the export's files rather than adding to them.
    assert pipeline_jobs.cumulative_net_export(spark, folder).count() == n_rows


def test_a_later_session_replaces_the_export(spark):
    """A new catalog does not know the table of an earlier session, but its folder is the same."""
    first = spark.range(5).selectExpr("id", "'old' AS name")
    db = pipeline_jobs.database(spark, "payback_reports")
    qualified = catalog.export_csv(first, db, "replaced", ["id"])
    folder = catalog.export_location(spark, qualified)
    spark.sql(f"DROP TABLE {qualified}")  # leaves the files
    later = spark.newSession()
    second = later.range(2).selectExpr("id", "'new' AS name")
    assert catalog.export_location(later, catalog.export_csv(second, db, "replaced", ["id"])) == folder
    assert same(catalog.read_export(later, qualified, second.schema), second)


def test_reload_twice_equals_input(spark, folder):
    reloaded = pipeline_jobs.scenario_table_reload(spark, folder)
    assert same(reloaded, read_table(spark, folder, "scenarios"))


def test_end_to_end_equals_break_even_of_accepted_rows(spark, folder):
    result = pipeline_jobs.payback_end_to_end(spark, folder)
    _, fees, periods = read_model_inputs(spark, folder)
    accepted = csv_intake.scenario_csv_load(read_table(spark, folder, "scenario_csv")).drop("file_name", "line_no")
    assert same(result, model.break_even(model.build_wide(accepted, fees, periods)))
    counts = {r.view_name: r.n_rows for r in spark.table("payback_pipeline.view_counts").collect()}
    assert set(counts) == {
        "v_params_monthly", "v_monthly_benefits_step1", "v_monthly_costs", "v_monthly_net",
        "v_annual_summary", "v_cumulative_net", "v_break_even_hint",
    }
    assert spark.sql("SELECT count(*) FROM v_break_even_hint WHERE sponsorship_minus_no > 0").first()[0] >= result.count()


def test_milestones_are_sorted_and_after_the_running_total(spark, folder):
    wide = model.build_wide(*read_model_inputs(spark, folder))
    rows = model.milestone_snapshot(wide).collect()
    keys = [(r.comparison_id, r.scenario_id, r.month_index) for r in rows]
    assert keys == sorted(keys) and {r.month_index for r in rows} <= {1, 12, 24, 36, 48, 60}
    full = {(r.comparison_id, r.scenario_id, r.month_index): r.cum_net_gbp for r in model.cumulative_net(wide).where(F.col("month_index") == 12).collect()}
    assert all(full[k] == r.cum_net_gbp for k, r in zip(keys, rows) if k[2] == 12)


def test_export_keeps_blanks_and_tells_empty_from_missing(spark):
    rows = spark.createDataFrame([(1, " lead"), (2, "trail "), (3, ""), (4, None), (5, 'a "b", c')], "id int, name string")
    qualified = catalog.export_csv(rows, pipeline_jobs.database(spark, "payback_reports"), "odd_texts", ["id"])
    assert same(catalog.read_export(spark, qualified, rows.schema), rows)


def test_stored_grid_holds_each_amount_once(spark, data_root):
    pipeline_jobs.publish_model_views(spark, os.path.join(data_root, "sf0.001"))
    stored = spark.table(f"`{pipeline_jobs.MODEL_DATABASE}`.`model_grid`")
    assert not [c for c in stored.columns if c.endswith("_gbp")]
    assert {"s_cum_net_c", "n_cum_net_c"} <= set(stored.columns)
