"""Parsing of raw CSV intake lines."""

import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from payback import schemas
from payback.sources import csv_intake
from payback.sources.tables import read_table

HEADER = "﻿comparison_id,scenario_id,employer_size,rehire_cycle_months,base_value_add_year1_gbp," \
    "growth_rate_yearly,loyalty_saving_yearly_gbp,recruitment_cost_per_hire_gbp,training_cost_per_hire_gbp"
LONG_LABEL = "what_if_" + "x" * 70

# Intake lines made up for the test, with the kinds of damage seen in real files.
LINES = [
    HEADER,
    "1,sponsorship,small_or_medium,24,15000,0.1,2000,5000,3000\r",
    "",
    '2,"no_sponsorship",large,12,15000.00,.0975,0.0,5000,3000',
    "3,sponsorship,large,24.5,15000,0.1,2000,5000,3000",
    '4,sponsorship,large,24,"£15,700",0.1,2000,5000,3000',
    "5,sponsorship,,24,1,0.1,1,1,1",
    "6,sponsorship,large,24,1,0.1",
    "C-7,sponsorship,large,24,1,0.1,1,1,1",
    f'8,"{LONG_LABEL}",large,24,1,0.1,1,1,1',
    '9,"say ""hi"", ok",large,24,1,0.1,1,1,1',
    "10,sponsorship,huge,24,abc,0.1,1,1,1",
    "11,sponsorship,large,24,1.005,0.1,1,1,1",
    "12,sponsorship,large,24,12345678901,0.1,1,1,1",
    "13,sponsorship,large,24,1,12345.1,1,1,1",
    "14,sponsorship,large,99999999999,1,0.1,1,1,1",
    "\r",
    "-15,sponsorship,large,-6,+1,-0.5,1.,1,1",
]


def intake(spark):
    rows = [("intake/2026/01/01/batch_00000001.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, schemas.SCENARIO_CSV)


def test_accepted_lines_are_typed(spark):
    rows = {r.line_no: r for r in csv_intake.scenario_csv_load(intake(spark)).collect()}
    assert sorted(rows) == [2, 4, 11, 18]
    assert rows[2].base_value_add_year1_gbp == D("15000.00") and rows[2].training_cost_per_hire_gbp == D("3000.00")
    assert rows[4].scenario_id == "no_sponsorship" and rows[4].growth_rate_yearly == D("0.097500")
    assert rows[11].scenario_id == 'say "hi", ok'
    assert (rows[18].comparison_id, rows[18].rehire_cycle_months, rows[18].growth_rate_yearly) == (-15, -6, D("-0.5"))


def test_rejects_carry_first_reason(spark):
    got = {r.line_no: (r.reason, r.column_name) for r in csv_intake.scenario_csv_rejects(intake(spark)).collect()}
    assert got == {
        5: ("bad_value", "rehire_cycle_months"),
        6: ("bad_value", "base_value_add_year1_gbp"),
        7: ("empty_field", "employer_size"),
        8: ("field_count", None),
        9: ("bad_value", "comparison_id"),
        10: ("too_long", "scenario_id"),
        12: ("bad_value", "base_value_add_year1_gbp"),
        13: ("bad_value", "base_value_add_year1_gbp"),
        14: ("bad_value", "base_value_add_year1_gbp"),
        15: ("bad_value", "growth_rate_yearly"),
        16: ("bad_value", "rehire_cycle_months"),
    }


def test_accepted_and_rejected_cover_every_data_line(spark):
    df = intake(spark)
    accepted = csv_intake.scenario_csv_load(df).count()
    rejected = csv_intake.scenario_csv_rejects(df).count()
    assert accepted + rejected == len([line for line in LINES[1:] if line.rstrip("\r") != ""])


def test_type_fit_lists_misfit_values(spark):
    got = {(r.column_name, r.value): r.n_rows for r in csv_intake.check_type_fit(intake(spark)).collect()}
    assert got == {
        ("rehire_cycle_months", "24.5"): 1,
        ("base_value_add_year1_gbp", "£15,700"): 1,
        ("comparison_id", "C-7"): 1,
        ("scenario_id", LONG_LABEL): 1,
        ("base_value_add_year1_gbp", "abc"): 1,
        ("base_value_add_year1_gbp", "1.005"): 1,
        ("base_value_add_year1_gbp", "12345678901"): 1,
        ("growth_rate_yearly", "12345.1"): 1,
        ("rehire_cycle_months", "99999999999"): 1,
    }


def test_given_intake_splits_into_accepted_and_rejected(spark, data_root):
    for table_set in ("odd", "sf0.01"):
        raw = read_table(spark, os.path.join(data_root, table_set), "scenario_csv")
        text = F.regexp_replace(F.col("line"), "\r$", "")
        data_lines = raw.where((F.col("line_no") != 1) & (text != "")).select("file_name", "line_no").distinct()
        accepted = csv_intake.scenario_csv_load(raw).select("file_name", "line_no")
        rejected = csv_intake.scenario_csv_rejects(raw).select("file_name", "line_no")
        both = accepted.unionByName(rejected)
        assert accepted.join(rejected, ["file_name", "line_no"]).count() == 0
        assert both.distinct().exceptAll(data_lines).count() == 0 and data_lines.exceptAll(both.distinct()).count() == 0


def test_fields_with_commas_and_quotes_in_odd_places(spark):
    tail = ",small_or_medium,24,15000,0.1,2000,5000,3000"
    lines = {
        2: ",sponsorship" + tail,  # nine fields, the first one empty
        3: ",1,sponsorship" + tail,  # ten fields
        4: '1,sponsorship,small_or_medium,24,"15000"99,0.1,2000,5000,3000',
        5: '1,"a,b",small_or_medium,24,"15000",0.1,2000,5000,3000',
        6: '1,"' + "x" * 100_000 + '"' + tail,
        7: '1,"say ""hi"""' + tail,
    }
    intake = spark.createDataFrame([("f", n, line) for n, line in lines.items()], "file_name string, line_no int, line string")
    found = {r.line_no: (r.reason, r.column_name) for r in csv_intake.classify(intake).collect()}
    assert found == {
        2: ("empty_field", "comparison_id"),
        3: ("field_count", None),
        4: ("bad_value", "base_value_add_year1_gbp"),
        5: (None, None),
        6: ("too_long", "scenario_id"),
        7: (None, None),
    }
    assert {r.scenario_id for r in csv_intake.scenario_csv_load(intake).collect()} == {"a,b", 'say "hi"'}
