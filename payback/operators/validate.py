"""Data checks on the model's inputs.

Spark's file tables do not enforce ``NOT NULL``, primary keys or enumerations,
so these jobs report violations instead. They never raise: a dirty input is
reported and the load completes.

Each check is an aggregate that combines map-side before its shuffle, so a
key or value that holds a large share of the rows is counted in pieces and
never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payback import schemas
from payback.functions.money import as_decimal

S, N = schemas.SPONSORED, schemas.BASELINE


def input_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats and nulls included."""
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of nulls in every column of every table, zero counts included.

    One pass per table: a single aggregate of ``count_if(col IS NULL)`` per
    column, unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "n_null")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("n_null").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def check_primary_key(scenarios: DataFrame, key: Sequence[str] = schemas.SCENARIO_KEY) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct rows among them.

    Identical rows are first collapsed by grouping on every column (nulls
    group together), then counted per key; both aggregates combine map-side.
    """
    distinct_rows = scenarios.groupBy(*scenarios.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    return per_key.where(F.col("n_rows") > F.lit(1)).select(
        *key, F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long")
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: key columns and ``n_rows``."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > F.lit(1))


# (table, column, domain) triples checked by check_enum_domain.
ENUM_DOMAINS = [
    ("scenarios", "employer_size", schemas.EMPLOYER_SIZES),
    ("fees", "employer_size", schemas.EMPLOYER_SIZES),
    ("fees", "fee_type", schemas.FEE_TYPES),
    ("fees", "periodicity", schemas.PERIODICITIES),
]


def check_enum_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside their enumerated domain, exact match, nulls excluded."""
    parts = []
    for table, column, domain in ENUM_DOMAINS:
        value = F.col(column)
        bad = tables[table].where(value.isNotNull() & ~value.isin(list(domain)))
        counts = bad.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def check_arm_completeness(scenarios: DataFrame) -> DataFrame:
    """Comparisons without exactly one sponsored and one baseline row, or with other labels."""
    per_label = scenarios.groupBy("comparison_id", "scenario_id").agg(F.count(F.lit(1)).alias("n"))
    label = F.col("scenario_id")
    per_comparison = per_label.groupBy("comparison_id").agg(
        F.coalesce(F.sum(F.when(label == F.lit(S), F.col("n"))), F.lit(0)).alias("n_sponsorship_rows"),
        F.coalesce(F.sum(F.when(label == F.lit(N), F.col("n"))), F.lit(0)).alias("n_no_sponsorship_rows"),
        F.count(F.when(~label.isin(S, N) | label.isNull(), F.lit(1))).alias("n_other_labels"),
    )
    s_rows, n_rows = F.col("n_sponsorship_rows"), F.col("n_no_sponsorship_rows")
    incomplete = (s_rows != F.lit(1)) | (n_rows != F.lit(1)) | (F.col("n_other_labels") > F.lit(0))
    return per_comparison.where(incomplete).select(
        "comparison_id",
        (s_rows > F.lit(0)).alias("has_sponsorship"),
        (n_rows > F.lit(0)).alias("has_no_sponsorship"),
        s_rows.cast("long").alias("n_sponsorship_rows"),
        n_rows.cast("long").alias("n_no_sponsorship_rows"),
        F.col("n_other_labels").cast("long"),
    )


def check_period_spine(periods: DataFrame) -> DataFrame:
    """Problems with the calendar: missing, repeated, mis-dated and out-of-range indexes.

    The expected dates follow from the date of index 1. The range of
    expected indexes is generated with ``spark.range`` on the executors; only
    the largest index (one number) reaches the driver.
    """
    spark = periods.sparkSession
    m, d = F.col("month_index"), F.col("period_start_date")
    per_index = periods.groupBy("month_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count(d).alias("n_dates"),
    )
    # Date of index 1 when it has exactly one row; otherwise every index is mis-dated.
    anchor = per_index.agg(
        F.max(F.when((m == F.lit(1)) & (F.col("n") == F.lit(1)), F.col("first_date"))).alias("d1")
    )

    largest = periods.agg(F.max(m)).first()[0]
    expected = spark.range(1, (largest or 0) + 1).select(F.col("id").cast("int").alias("month_index"))
    missing = expected.join(per_index.select("month_index"), "month_index", "left_anti").select(
        "month_index", F.lit("missing").alias("problem")
    )
    repeated = per_index.where(F.col("n") > F.lit(1)).select("month_index", F.lit("repeated").alias("problem"))

    checked = per_index.where(m.isNotNull()).crossJoin(F.broadcast(anchor))
    expected_date = F.add_months(F.col("d1"), m - F.lit(1))
    wrong = (
        F.col("d1").isNull()
        | (F.col("n_dates") < F.col("n"))
        | (F.col("first_date") != expected_date)
        | (F.col("last_date") != expected_date)
    )
    mismatched = checked.where(wrong).select("month_index", F.lit("date_mismatch").alias("problem"))
    out_of_range = per_index.where(m < F.lit(1)).select("month_index", F.lit("out_of_range").alias("problem"))
    return missing.unionByName(repeated).unionByName(mismatched).unionByName(out_of_range)


def validate_inputs(tables: dict[str, DataFrame], type_fit: DataFrame) -> DataFrame:
    """One report of nulls, repeated keys, unknown enumeration values and misfit raw values.

    ``tables`` holds ``scenarios``, ``fees`` and ``periods``; ``type_fit`` is
    the raw-value check of the CSV intake. Only violations are reported.
    """
    nulls = check_not_null(tables).where(F.col("n_null") > F.lit(0)).select(
        F.lit(1).alias("check_order"),
        F.lit("not_null").alias("check"),
        "table_name",
        "column_name",
        F.lit(None).cast("string").alias("value"),
        F.col("n_null").alias("n_rows"),
    )
    keys = {
        "scenarios": schemas.SCENARIO_KEY,
        "fees": ["employer_size", "fee_type"],
        "periods": ["month_index"],
    }
    key_parts = []
    for table, key in keys.items():
        repeats = repeated_keys(tables[table], key)
        key_parts.append(
            repeats.select(
                F.lit(2).alias("check_order"),
                F.lit("primary_key").alias("check"),
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("column_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("value"),
                F.col("n_rows").cast("long"),
            )
        )
    enums = check_enum_domain(tables).select(
        F.lit(3).alias("check_order"), F.lit("enum_domain").alias("check"), "table_name", "column_name", "value", "n_rows"
    )
    misfits = type_fit.select(
        F.lit(4).alias("check_order"),
        F.lit("type_fit").alias("check"),
        F.lit("scenario_csv").alias("table_name"),
        "column_name",
        "value",
        "n_rows",
    )
    report = reduce(DataFrame.unionByName, [nulls, *key_parts, enums, misfits])
    return report.orderBy("check_order", "table_name", "column_name", "value")


def reconcile_checkpoints(checkpoints: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Each checkpoint with the model's running total, the difference and a pass flag.

    ``cumulative`` is the long-form cumulative net. A checkpoint whose
    comparison, arm or month has no model row gets a null actual and fails.
    """
    actual = cumulative.select(
        "comparison_id", "scenario_id", "month_index", F.col("cum_net_gbp").alias("actual_cum_net_gbp")
    )
    joined = checkpoints.join(actual, ["comparison_id", "scenario_id", "month_index"], "left")
    diff = as_decimal(F.col("actual_cum_net_gbp") - F.col("expected_cum_net_gbp"), 18, 2)
    out = joined.withColumn("diff_gbp", diff)
    ok = F.col("diff_gbp").isNotNull() & (F.abs(F.col("diff_gbp")) <= F.col("tolerance_gbp"))
    return out.select(
        "comparison_id",
        "scenario_id",
        "month_index",
        "expected_cum_net_gbp",
        "tolerance_gbp",
        "noted_by",
        "actual_cum_net_gbp",
        "diff_gbp",
        ok.alias("ok"),
    )


def checkpoint_accuracy_by_analyst(reconciled: DataFrame) -> DataFrame:
    """Per analyst: checkpoints noted, met and without a model value."""
    per_analyst = reconciled.groupBy("noted_by").agg(
        F.count(F.lit(1)).alias("n_checkpoints"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("n_ok"),
        F.count(F.when(F.col("actual_cum_net_gbp").isNull(), F.lit(1))).alias("n_missing"),
    )
    return per_analyst.withColumn("ok_share", (F.col("n_ok") / F.col("n_checkpoints")).cast("double"))
