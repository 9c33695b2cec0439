"""The model's Spark plans against its SQL statement, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from payback.operators import model, model_sql, reports
from payback.sources.tables import read_model_inputs

CASES = {
    "params_monthly": (lambda s, f, p: model.params_monthly(s), model_sql.PARAMS_MONTHLY_SQL),
    "fee_lookup": (lambda s, f, p: model.fee_lookup(s, f), model_sql.FEE_LOOKUP_SQL),
    "monthly_benefits": (lambda s, f, p: model.monthly_benefits(model.build_wide(s, f, p)), model_sql.MONTHLY_BENEFITS_SQL),
    "monthly_costs": (lambda s, f, p: model.monthly_costs(model.build_wide(s, f, p)), model_sql.MONTHLY_COSTS_SQL),
    "monthly_net": (lambda s, f, p: model.monthly_net(model.build_wide(s, f, p)), model_sql.MONTHLY_NET_SQL),
    "cumulative_net": (lambda s, f, p: model.cumulative_net(model.build_wide(s, f, p)), model_sql.CUMULATIVE_NET_SQL),
    "cumulative_advantage": (
        lambda s, f, p: model.cumulative_advantage(model.build_wide(s, f, p)),
        model_sql.CUMULATIVE_ADVANTAGE_SQL,
    ),
    "break_even": (lambda s, f, p: model.break_even(model.build_wide(s, f, p)), model_sql.BREAK_EVEN_SQL),
    "annual_summary": (lambda s, f, p: model.annual_summary(model.build_wide(s, f, p)), model_sql.ANNUAL_SUMMARY_SQL),
    "headline_kpis": (lambda s, f, p: reports.headline_kpis(model.build_wide(s, f, p)), model_sql.HEADLINE_KPIS_SQL),
    "retention_impact": (lambda s, f, p: reports.retention_impact(s, p), model_sql.RETENTION_IMPACT_SQL),
    "months_in_lead": (lambda s, f, p: reports.months_in_lead(model.build_wide(s, f, p)), model_sql.MONTHS_IN_LEAD_SQL),
    "break_even_histogram": (
        lambda s, f, p: reports.break_even_histogram(model.build_wide(s, f, p)),
        model_sql.BREAK_EVEN_HISTOGRAM_SQL,
    ),
    "comparison_payback_summary": (
        lambda s, f, p: reports.comparison_payback_summary(model.build_wide(s, f, p)),
        model_sql.COMPARISON_PAYBACK_SUMMARY_SQL,
    ),
    "cost_components_by_year": (
        lambda s, f, p: reports.cost_components_by_year(model.build_wide(s, f, p)),
        model_sql.COST_COMPONENTS_BY_YEAR_SQL,
    ),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_set(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in ("scenarios", "fees", "periods"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, table_set, name, tmp_path):
    """Both results as multisets: Spark writes its rows, DuckDB takes the differences both ways."""
    folder, con = table_set
    build, sql = CASES[name]
    df = build(*read_model_inputs(spark, folder))
    out = str(tmp_path / name)
    df.write.parquet(out)
    columns = ", ".join(df.columns)
    spark_rows = f"SELECT {columns} FROM read_parquet('{out}/*.parquet')"
    sql_rows = f"SELECT {columns} FROM ({sql})"
    extra = con.execute(f"SELECT count(*) FROM ({spark_rows} EXCEPT ALL {sql_rows})").fetchone()[0]
    missing = con.execute(f"SELECT count(*) FROM ({sql_rows} EXCEPT ALL {spark_rows})").fetchone()[0]
    total = con.execute(f"SELECT count(*) FROM ({spark_rows})").fetchone()[0]
    assert (extra, missing) == (0, 0), f"{total} rows"
