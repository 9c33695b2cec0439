"""Loading the model inputs from CSV files."""

from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException

from payback import schemas
from payback.operators import model
from payback.sources.csv_files import read_csv, read_model_inputs_csv, write_csv
from tests.helpers import FEE_ROWS, periods_rows


def write_inputs(folder, scenario_lines):
    (folder / "scenarios.csv").write_text("\n".join(scenario_lines) + "\n")
    fees = ["employer_size,fee_type,amount_gbp,periodicity"] + [f"{s},{t},{a},{p}" for s, t, a, p in FEE_ROWS]
    (folder / "fees.csv").write_text("\n".join(fees) + "\n")
    periods = ["month_index,period_start_date"] + [f"{i},{d.isoformat()}" for i, d in periods_rows()]
    (folder / "periods.csv").write_text("\n".join(periods) + "\n")


SINGLE = [
    "scenario_id,employer_size,rehire_cycle_months,base_value_add_year1_gbp,growth_rate_yearly,"
    "loyalty_saving_yearly_gbp,recruitment_cost_per_hire_gbp,training_cost_per_hire_gbp",
    "sponsorship,small_or_medium,24,15000,0.1,2000,5000,3000",
    '"no_sponsorship",small_or_medium,24,15000,0,0,5000,3000',
]


def test_single_comparison_files_give_the_golden_break_even(spark, tmp_path):
    write_inputs(tmp_path, SINGLE)
    scenarios, fees, periods = read_model_inputs_csv(spark, str(tmp_path))
    assert sorted(r.comparison_id for r in scenarios.collect()) == [0, 0]
    assert (fees.count(), periods.count()) == (6, 60)
    rows = model.break_even(model.build_wide(scenarios, fees, periods)).collect()
    assert [(r.comparison_id, r.month_index, r.sponsorship_minus_no) for r in rows] == [(0, 1, D("6600.34"))]


def test_keyed_files_keep_their_ids(spark, tmp_path):
    keyed = ["comparison_id," + SINGLE[0]] + [f"7,{line}" for line in SINGLE[1:]]
    write_inputs(tmp_path, keyed)
    scenarios, _, _ = read_model_inputs_csv(spark, str(tmp_path))
    assert {r.comparison_id for r in scenarios.collect()} == {7}


def test_unparseable_value_fails_the_load(spark, tmp_path):
    # A deliberately corrupted amount, made up for the test.
    write_inputs(tmp_path, SINGLE[:2] + ["no_sponsorship,small_or_medium,24,abc,0,0,5000,3000"])
    scenarios, _, _ = read_model_inputs_csv(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="base_value_add_year1_gbp is not decimal"):
        scenarios.collect()


@pytest.mark.parametrize("value", ["15000.005", "1e3", " 15000", "99999999999.00", '""'])
def test_misfit_amounts_are_never_coerced(spark, tmp_path, value):
    write_inputs(tmp_path, SINGLE[:2] + [f"no_sponsorship,small_or_medium,24,{value},0,0,5000,3000"])
    with pytest.raises(PySparkException, match="is not decimal"):
        read_model_inputs_csv(spark, str(tmp_path))[0].collect()


def test_texts_and_missing_values_survive(spark, tmp_path):
    # Texts made up to be hard to write as CSV.
    texts = ["", None, " a ", "a,b", 'say "so"', '"', "back\\slash", "\\", 'end\\"', "two\nlines", "cr\rlf\r\n", "#x", "\t", "é𝄞", ","]
    rows = [(i, t, t, None if i % 3 else i, D(i), None, None, D("-0.01"), None) for i, t in enumerate(texts)] * 2
    table = spark.createDataFrame(rows, schemas.SCENARIOS)
    write_csv(table.repartition(3), str(tmp_path / "rows"))
    found = read_csv(spark, str(tmp_path / "rows"), schemas.SCENARIOS)
    assert found.exceptAll(table).count() == 0 and table.exceptAll(found).count() == 0
