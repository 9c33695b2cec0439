"""Declared schemas, labels and domains of the model's tables.

Every read uses these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Arm labels. Matching is exact: case and white space matter.
SPONSORED = "sponsorship"
BASELINE = "no_sponsorship"
ARMS = (SPONSORED, BASELINE)

# Enumerated domains of the input tables.
EMPLOYER_SIZES = ("small_or_medium", "large")
FEE_TYPES = ("licence_fee", "immigration_skills_charge", "visa_cost_employer_contrib")
PERIODICITIES = ("one_off", "yearly")

# Fee types by the role they play in the sponsored arm's costs.
LICENCE_FEE = "licence_fee"
SKILLS_CHARGE = "immigration_skills_charge"
VISA_COST = "visa_cost_employer_contrib"

SCENARIO_ID_MAX_LENGTH = 64

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(10, 6)

# The seven assumption columns of a scenario row, in schema order.
ASSUMPTION_FIELDS = [
    T.StructField("employer_size", T.StringType()),
    T.StructField("rehire_cycle_months", T.IntegerType()),
    T.StructField("base_value_add_year1_gbp", MONEY),
    T.StructField("growth_rate_yearly", RATE),
    T.StructField("loyalty_saving_yearly_gbp", MONEY),
    T.StructField("recruitment_cost_per_hire_gbp", MONEY),
    T.StructField("training_cost_per_hire_gbp", MONEY),
]
ASSUMPTIONS = [f.name for f in ASSUMPTION_FIELDS]

SCENARIOS = T.StructType(
    [
        T.StructField("comparison_id", T.LongType()),
        T.StructField("scenario_id", T.StringType()),
        *ASSUMPTION_FIELDS,
    ]
)
SCENARIO_COLUMNS = SCENARIOS.fieldNames()
SCENARIO_KEY = ["comparison_id", "scenario_id"]

FEES = T.StructType(
    [
        T.StructField("employer_size", T.StringType()),
        T.StructField("fee_type", T.StringType()),
        T.StructField("amount_gbp", MONEY),
        T.StructField("periodicity", T.StringType()),
    ]
)

PERIODS = T.StructType(
    [
        T.StructField("month_index", T.IntegerType()),
        T.StructField("period_start_date", T.DateType()),
    ]
)

SCENARIO_CSV = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCENARIO_REVISIONS = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("comparison_id", T.LongType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("revised_by", T.StringType()),
        T.StructField("source", T.StringType()),
        *ASSUMPTION_FIELDS,
        T.StructField("note", T.StringType()),
    ]
)

CHECKPOINTS = T.StructType(
    [
        T.StructField("comparison_id", T.LongType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("month_index", T.IntegerType()),
        T.StructField("expected_cum_net_gbp", T.DecimalType(14, 2)),
        T.StructField("tolerance_gbp", MONEY),
        T.StructField("noted_by", T.StringType()),
    ]
)

FEE_HISTORY = T.StructType([*FEES.fields, T.StructField("effective_from", T.DateType())])

HIRING_PLANS = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("employer_id", T.LongType()),
        T.StructField("comparison_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("n_hires", T.IntegerType()),
    ]
)

INPUT_SCHEMAS = {
    "scenarios": SCENARIOS,
    "fees": FEES,
    "periods": PERIODS,
    "scenario_csv": SCENARIO_CSV,
    "scenario_revisions": SCENARIO_REVISIONS,
    "checkpoints": CHECKPOINTS,
    "fee_history": FEE_HISTORY,
    "hiring_plans": HIRING_PLANS,
}

# Result column types.
BENEFIT = T.DecimalType(18, 2)
COST = T.DecimalType(18, 6)
NET = T.DecimalType(18, 2)
