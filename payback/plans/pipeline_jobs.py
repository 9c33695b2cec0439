"""Whole jobs that write tables: model build, exports, reloads and refreshes.

Each job takes a Spark session and a folder of input tables. Output tables
live in databases under one output folder (see :func:`payback.session.output_root`),
which every session shares; a rerun, also in a later session, replaces their
contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payback import schemas
from payback.operators import employers, model, reports, revisions, stored_views, validate
from payback.plans import validation_jobs
from payback.session import output_root
from payback.sources import catalog, csv_files, csv_intake
from payback.sources.tables import read_model_inputs, read_table

MONTHLY_RESULTS = T.StructType(
    [
        T.StructField("comparison_id", T.LongType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("month_index", T.IntegerType()),
        T.StructField("period_start_date", T.DateType()),
        T.StructField("benefit_gbp", schemas.BENEFIT),
        T.StructField("cost_gbp", schemas.COST),
        T.StructField("net_gbp", schemas.NET),
        T.StructField("cum_net_gbp", schemas.NET),
    ]
)

ANNUAL_SUMMARY = T.StructType(
    [
        T.StructField("comparison_id", T.LongType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("year_num", T.IntegerType()),
        T.StructField("year_start", T.StringType()),
        T.StructField("net_gbp_year", schemas.NET),
    ]
)

CUMULATIVE_NET = T.StructType(
    [
        T.StructField("comparison_id", T.LongType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("month_index", T.IntegerType()),
        T.StructField("period_start_date", T.DateType()),
        T.StructField("net_gbp", schemas.NET),
        T.StructField("cum_net_gbp", schemas.NET),
    ]
)

MONEY18 = schemas.NET
DASHBOARD = T.StructType(
    [
        T.StructField("comparison_id", T.LongType()),
        T.StructField("employer_size", T.StringType()),
        T.StructField("rehire_cycle_months", T.IntegerType()),
        T.StructField("break_even_month", T.IntegerType()),
        T.StructField("break_even_advantage", MONEY18),
        T.StructField("month1_advantage", MONEY18),
        T.StructField("sponsorship_year3_net", MONEY18),
        T.StructField("no_sponsorship_year3_net", MONEY18),
        T.StructField("sponsorship_year5_net", MONEY18),
        T.StructField("no_sponsorship_year5_net", MONEY18),
        T.StructField("final_sponsorship_cum_net", MONEY18),
        T.StructField("final_no_sponsorship_cum_net", MONEY18),
        T.StructField("breaks_even", T.BooleanType()),
    ]
)

# Each job keeps its tables in its own database, so one job's reload never
# changes the tables another job's result reads.
MODEL_DATABASE = "payback_model"
REFRESH_DATABASE = "payback_refresh"
INPUT_DATABASE = "payback_inputs"
PIPELINE_DATABASE = "payback_pipeline"
MERGE_DATABASE = "payback_merge"
REPORT_DATABASE = "payback_reports"
INTAKE_DATABASE = "payback_intake"
VIEW_DATABASE = "payback_views"
FILES_DATABASE = "payback_files"
EMPLOYER_DATABASE = "payback_employers"


def database(spark: SparkSession, name: str) -> str:
    """Create ``name`` under the output folder if missing; returns the name."""
    catalog.create_database(spark, name, os.path.join(output_root(spark), f"{name}.db"))
    return name


# ---------------------------------------------------------------------------
# Model table
# ---------------------------------------------------------------------------


def write_monthly_results(spark: SparkSession, rows: DataFrame, db: str, name: str = "monthly_results") -> str:
    """Replace the monthly result table's contents with ``rows``."""
    qualified = catalog.create_table(spark, db, name, MONTHLY_RESULTS)
    catalog.reload_table(rows, qualified)
    return qualified


def model_monthly_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly result table for every comparison and arm, then read it back.

    Nothing is collected: executors write the table's files directly.
    """
    scenarios, fees, periods = read_model_inputs(spark, folder)
    rows = model.monthly_results(model.build_wide(scenarios, fees, periods))
    qualified = write_monthly_results(spark, rows, database(spark, MODEL_DATABASE))
    return spark.table(qualified)


#: Partitions of the refreshed table. A refresh rewrites those that hold a revised comparison.
REFRESH_BUCKETS = 64


def _in_buckets(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("comparison_id"), F.lit(REFRESH_BUCKETS)).cast("int"))


def _bucketed_results(scenarios: DataFrame, fees: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly results with their bucket. The grid is dealt by bucket, so each task writes few of them."""
    inputs = _in_buckets(model.comparison_inputs(scenarios, fees))
    return _in_buckets(model.monthly_results(model.monthly_wide(inputs, periods, keys=["bucket", "comparison_id"])))


def _buckets(rows: DataFrame) -> set[int]:
    return {r[0] for r in _in_buckets(rows.select("comparison_id")).select("bucket").distinct().collect()}


def incremental_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply revisions and recompute only the comparisons they touch.

    Starts from a full build of the monthly table. Comparisons named by a valid revision are recomputed on the merged
    scenarios; only the buckets that hold one are read and written again.
    """
    scenarios, fees, periods = read_model_inputs(spark, folder)
    changes = read_table(spark, folder, "scenario_revisions")
    db = database(spark, REFRESH_DATABASE)
    monthly = catalog.save_table(_bucketed_results(scenarios, fees, periods), db, "monthly_results", partition_by=["bucket"])

    merged = spark.table(catalog.save_table(revisions.scenario_revision_upsert(scenarios, changes), db, "scenarios_merged"))
    touched = spark.table(catalog.save_table(revisions.touched_comparisons(changes), db, "touched_comparisons"))
    buckets = _buckets(touched)
    recomputed = _bucketed_results(revisions.restrict(merged, touched, keep=True), fees, periods)
    stored = spark.table(monthly).where(F.col("bucket").isin(sorted(buckets)))
    catalog.replace_partitions(revisions.restrict(stored, touched, keep=False).unionByName(recomputed), monthly)
    for bucket in sorted(buckets - _buckets(merged)):  # all of its comparisons were removed
        spark.sql(f"ALTER TABLE {monthly} DROP IF EXISTS PARTITION (bucket = {bucket})")
    return spark.table(monthly).drop("bucket")


# ---------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------


def annual_summary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Annual summary as headed CSV files, sorted; returns the files read back."""
    scenarios, fees, periods = read_model_inputs(spark, folder)
    rows = model.annual_summary(model.build_wide(scenarios, fees, periods))
    qualified = catalog.export_csv(rows, database(spark, REPORT_DATABASE), "annual_summary", ["comparison_id", "scenario_id", "year_num"])
    return catalog.read_export(spark, qualified, ANNUAL_SUMMARY)


def cumulative_net_export(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cumulative net as headed CSV files, sorted; returns the files read back."""
    scenarios, fees, periods = read_model_inputs(spark, folder)
    rows = model.cumulative_net(model.build_wide(scenarios, fees, periods))
    qualified = catalog.export_csv(
        rows, database(spark, REPORT_DATABASE), "cumulative_net", ["comparison_id", "scenario_id", "month_index"]
    )
    return catalog.read_export(spark, qualified, CUMULATIVE_NET)


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Flat per-comparison extract for dashboards, written as headed CSV and read back."""
    scenarios, fees, periods = read_model_inputs(spark, folder)
    rows = reports.dashboard_extract(model.build_wide(scenarios, fees, periods))
    qualified = catalog.export_csv(rows, database(spark, REPORT_DATABASE), "dashboard_extract", ["comparison_id"])
    return catalog.read_export(spark, qualified, DASHBOARD)


# ---------------------------------------------------------------------------
# Catalog loads and views
# ---------------------------------------------------------------------------


def scenario_table_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Create and reload the typed input tables twice; the second run must change nothing."""
    scenarios, fees, periods = read_model_inputs(spark, folder)
    inputs = {"scenarios": scenarios, "fees": fees, "periods": periods}
    db = database(spark, INPUT_DATABASE)
    for _ in range(2):
        tables = catalog.reload_model_inputs(spark, db, inputs)
    catalog.save_table(catalog.table_row_counts(spark, tables), db, "load_counts")
    return spark.table(tables["scenarios"])


def model_views(scenarios: DataFrame, wide: DataFrame) -> dict[str, DataFrame]:
    """The seven named model views over the scenarios and their monthly grid."""
    return {
        "v_params_monthly": model.params_monthly(scenarios),
        "v_monthly_benefits_step1": model.monthly_benefits(wide),
        "v_monthly_costs": model.monthly_costs(wide),
        "v_monthly_net": model.monthly_net(wide),
        "v_annual_summary": model.annual_summary(wide),
        "v_cumulative_net": model.cumulative_net(wide),
        "v_break_even_hint": model.cumulative_advantage(wide),
    }


def _stored_grid(wide: DataFrame, db: str) -> DataFrame:
    """The monthly grid, stored once for all that read it. Only its whole numbers are written; amounts derive from them."""
    return model.with_amounts(wide.sparkSession.table(catalog.save_table(wide.select(*model.STORED_COLUMNS), db, "model_grid")))


def publish_model_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven model views for SQL users and report their row counts."""
    scenarios, fees, periods = read_model_inputs(spark, folder)
    # Six views read the grid, so it is built once and stored.
    grid = _stored_grid(model.build_wide(scenarios, fees, periods), database(spark, MODEL_DATABASE))
    return catalog.publish_views(model_views(scenarios, grid))


def stored_model_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model as stored views, then reload the scenarios below them with the revisions applied.

    Returns the annual summary as a session other than the publishing one reads it.
    """
    scenarios, fees, periods = read_model_inputs(spark, folder)
    db = database(spark, VIEW_DATABASE)
    tables = catalog.reload_model_inputs(spark, db, {"scenarios": scenarios, "fees": fees, "periods": periods})
    stored_views.publish_stored_views(spark, db)
    merged = revisions.scenario_revision_upsert(scenarios, read_table(spark, folder, "scenario_revisions"))
    catalog.reload_table(merged, tables["scenarios"])
    return spark.newSession().table(f"`{db}`.`v_annual_summary`")


# ---------------------------------------------------------------------------
# End to end
# ---------------------------------------------------------------------------


def payback_from_csv_files(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Load ``scenarios.csv``, ``fees.csv`` and ``periods.csv`` into the stored tables and return each break-even month.

    A value that does not fit its column stops the load. The row count of each table goes to ``load_counts``.
    """
    scenarios, fees, periods = csv_files.read_model_inputs_csv(spark, csv_folder)
    db = database(spark, FILES_DATABASE)
    tables = catalog.reload_model_inputs(spark, db, {"scenarios": scenarios, "fees": fees, "periods": periods})
    catalog.save_table(catalog.table_row_counts(spark, tables), db, "load_counts")
    return model.break_even(model.build_wide(*(spark.table(tables[name]) for name in ("scenarios", "fees", "periods"))))



def payback_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Intake to break-even in one job.

    1. Parse the CSV intake under the declared schema; rejected lines go to
       a quarantine table with their reasons.
    2. Replace the scenarios, fees and periods tables (scenarios become the
       accepted intake rows) and record their row counts.
    3. Write the validation report; failures are reported, not raised.
    4. Build the wide model once into a table, export annual and cumulative
       results as headed CSV, and publish the seven model views.
    5. Return each comparison's break-even month from the stored model.
    """
    intake = read_table(spark, folder, "scenario_csv")
    _, fees, periods = read_model_inputs(spark, folder)
    db = database(spark, PIPELINE_DATABASE)
    reports_db = db

    rejects = csv_intake.scenario_csv_rejects(intake)
    catalog.save_table(rejects, db, "intake_rejects")
    accepted = csv_intake.scenario_csv_load(intake).select(*schemas.SCENARIO_COLUMNS)
    tables = catalog.reload_model_inputs(spark, db, {"scenarios": accepted, "fees": fees, "periods": periods})
    catalog.save_table(catalog.table_row_counts(spark, tables), db, "load_counts")

    loaded = {name: spark.table(qualified) for name, qualified in tables.items()}
    report = validate.validate_inputs(loaded, csv_intake.check_type_fit(intake))
    catalog.save_table(report, db, "validation_report")

    grid = _stored_grid(model.build_wide(loaded["scenarios"], loaded["fees"], loaded["periods"]), db)
    catalog.export_csv(model.annual_summary(grid), reports_db, "annual_summary", ["comparison_id", "scenario_id", "year_num"])
    catalog.export_csv(
        model.cumulative_net(grid), reports_db, "cumulative_net", ["comparison_id", "scenario_id", "month_index"]
    )
    views = model_views(loaded["scenarios"], grid)
    catalog.save_table(catalog.publish_views(views), db, "view_counts")
    return model.break_even(grid)


def merged_scenarios_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios after the revision merge, written in place of the scenarios table."""
    scenarios = read_table(spark, folder, "scenarios")
    changes = read_table(spark, folder, "scenario_revisions")
    db = database(spark, MERGE_DATABASE)
    merged = revisions.scenario_revision_upsert(scenarios, changes)
    target = catalog.create_table(spark, db, "scenarios_merged", schemas.SCENARIOS)
    catalog.reload_table(merged, target)
    quarantined = revisions.revision_quarantine(changes)
    catalog.save_table(quarantined, db, "revision_quarantine")
    return spark.table(target)


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written in place of the table ``name`` of an earlier run, and read back."""
    return spark.table(catalog.save_table(rows, database(spark, INTAKE_DATABASE), name))


def scenario_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted intake lines as a typed table."""
    return _stored(spark, csv_intake.scenario_csv_load(read_table(spark, folder, "scenario_csv")), "scenario_rows")


def scenario_csv_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """The scenarios table after the accepted intake rows, replaced as a whole."""
    accepted = csv_intake.scenario_csv_load(read_table(spark, folder, "scenario_csv"))
    return _stored(spark, revisions.merge_intake(read_table(spark, folder, "scenarios"), accepted), "scenarios")


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The validation report of all inputs, stored as a table."""
    report = _stored(spark, validation_jobs.validate_inputs(spark, folder), "validation_report")
    return report.orderBy("check_order", "table_name", "column_name", "value")


# ---------------------------------------------------------------------------
# Employers
# ---------------------------------------------------------------------------


def _merged_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Store every plan with its verdict, and return those that count, added up."""
    judged = employers.judge_plans(read_table(spark, folder, "hiring_plans"), read_table(spark, folder, "scenarios"))
    plans = spark.table(catalog.save_table(judged, database(spark, EMPLOYER_DATABASE), "judged_plans"))
    return employers.merge_plans(plans)


def employer_cash_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every employer's monthly cash plan, stored as a table; plans left out go to ``plans_left_out`` with a reason."""
    merged = _merged_plans(spark, folder)
    db = database(spark, EMPLOYER_DATABASE)
    catalog.save_table(spark.table(f"`{db}`.`judged_plans`").where("reason IS NOT NULL"), db, "plans_left_out")
    rows = employers.cash_plan(merged, *read_model_inputs(spark, folder))
    return spark.table(catalog.save_table(rows, db, "cash_plan"))


def employer_payback(spark: SparkSession, folder: str) -> DataFrame:
    """When sponsoring pays back for each employer as a whole."""
    return employers.employer_payback(_merged_plans(spark, folder), *read_model_inputs(spark, folder))
