"""Typed parsing of raw CSV intake lines.

The intake arrives as one row per text line: ``file_name``, ``line_no`` and
``line``. Each file is one CSV document whose first line is the header. Lines
are split, unquoted and type-checked with built-in Spark expressions only (a
regular-expression tokenizer, ``try_cast`` and patterns), so parsing runs in
whole-stage code generation on every executor and needs no Python worker.

Rules:

* the header (line 1) is skipped; a byte-order mark before it, a trailing
  carriage return on any line and empty lines are ignored;
* fields split on commas outside double quotes; a quoted field loses its
  quotes and reads ``""`` as one quote;
* a line is accepted when it has exactly nine fields, none empty, the ids and
  cycle are optionally signed integers in range, money and rates are plain
  decimals with at most 2 or 6 fraction digits that fit their type, and the
  arm label has at most 64 characters. Nothing is trimmed or recased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payback import schemas

# One field after its comma: text and double-quoted runs up to the next comma outside quotes. A quote that is
# never closed runs to the end. The possessive loops keep long fields off the stack.
_FIELD = r',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"$'
INTEGER = r"^[+-]?[0-9]+$"


def decimal_pattern(fraction_digits: int) -> str:
    """Plain decimals with at most so many fraction digits."""
    return rf"^[+-]?([0-9]+(\.[0-9]{{0,{fraction_digits}}})?|\.[0-9]{{1,{fraction_digits}}})$"


# Column checks in schema order: name, Spark type, text pattern (None for free text).
FIELD_RULES: list[tuple[str, T.DataType, str | None]] = [
    ("comparison_id", T.LongType(), INTEGER),
    ("scenario_id", T.StringType(), None),
    ("employer_size", T.StringType(), None),
    ("rehire_cycle_months", T.IntegerType(), INTEGER),
    ("base_value_add_year1_gbp", schemas.MONEY, decimal_pattern(2)),
    ("growth_rate_yearly", schemas.RATE, decimal_pattern(6)),
    ("loyalty_saving_yearly_gbp", schemas.MONEY, decimal_pattern(2)),
    ("recruitment_cost_per_hire_gbp", schemas.MONEY, decimal_pattern(2)),
    ("training_cost_per_hire_gbp", schemas.MONEY, decimal_pattern(2)),
]
FIELD_NAMES = [name for name, _, _ in FIELD_RULES]
N_FIELDS = len(FIELD_RULES)


def _unquote(field: Column) -> Column:
    quoted = field.rlike(_QUOTED)
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def _typed(text: Column, data_type: T.DataType, pattern: str | None) -> Column:
    """The parsed value, or null when the text does not fit the column."""
    if pattern is None:
        return text
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def _fits(text: Column, data_type: T.DataType, pattern: str | None, name: str) -> Column:
    """True when non-empty ``text`` is a valid value of the column."""
    if name == "scenario_id":
        return F.length(text) <= F.lit(schemas.SCENARIO_ID_MAX_LENGTH)
    if pattern is None:
        return F.lit(True)
    return _typed(text, data_type, pattern).isNotNull()


def data_lines(intake: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with their unquoted fields.

    Adds ``text`` (the line without a trailing carriage return) and ``fields``
    (array of unquoted field texts).
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    lines = intake.select("file_name", "line_no", "line", text.alias("text"))
    lines = lines.where((F.col("line_no") != F.lit(1)) & (F.col("text") != F.lit("")))
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(_FIELD), 1)
    return lines.withColumn("fields", F.transform(raw_fields, _unquote))


def _field(i: int) -> Column:
    return F.col("fields")[i]


def classify(intake: DataFrame) -> DataFrame:
    """Every data line with its verdict.

    Columns: ``file_name, line_no, line, fields, reason, column_name``;
    ``reason`` is null for accepted lines, otherwise the first that applies
    of ``field_count``, ``empty_field``, ``bad_value`` and ``too_long``.
    """
    lines = data_lines(intake)
    count_ok = F.size("fields") == F.lit(N_FIELDS)

    first_empty = F.coalesce(
        *[F.when(_field(i) == F.lit(""), F.lit(name)) for i, name in enumerate(FIELD_NAMES)]
    )
    first_bad = F.coalesce(
        *[
            F.when(~_fits(_field(i), dtype, pattern, name), F.lit(name))
            for i, (name, dtype, pattern) in enumerate(FIELD_RULES)
            if pattern is not None
        ]
    )
    too_long = F.length(_field(1)) > F.lit(schemas.SCENARIO_ID_MAX_LENGTH)

    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(first_empty.isNotNull(), F.lit("empty_field"))
        .when(first_bad.isNotNull(), F.lit("bad_value"))
        .when(too_long, F.lit("too_long"))
    )
    column = (
        F.when(~count_ok, F.lit(None).cast("string"))
        .when(first_empty.isNotNull(), first_empty)
        .when(first_bad.isNotNull(), first_bad)
        .when(too_long, F.lit("scenario_id"))
    )
    return lines.select("file_name", "line_no", "line", "fields", reason.alias("reason"), column.alias("column_name"))


def scenario_csv_load(intake: DataFrame) -> DataFrame:
    """Accepted intake lines as typed scenario rows, keyed by file and line."""
    accepted = classify(intake).where(F.col("reason").isNull())
    values = [
        _typed(_field(i), dtype, pattern).cast(dtype).alias(name) for i, (name, dtype, pattern) in enumerate(FIELD_RULES)
    ]
    return accepted.select("file_name", "line_no", *values)


def scenario_csv_rejects(intake: DataFrame) -> DataFrame:
    """Every data line that is not accepted, with the first reason and its column."""
    rejected = classify(intake).where(F.col("reason").isNotNull())
    return rejected.select("file_name", "line_no", "line", "reason", "column_name")


def check_type_fit(intake: DataFrame) -> DataFrame:
    """Non-empty field values of nine-field lines that do not fit their column.

    One row per column and offending value (after unquoting), with the number
    of fields holding it. The per-field rows are exploded from the nine
    checks and aggregated with map-side combining.
    """
    lines = data_lines(intake).where(F.size("fields") == F.lit(N_FIELDS))
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                _field(i).alias("value"),
                (~_fits(_field(i), dtype, pattern, name)).alias("misfit"),
            )
            for i, (name, dtype, pattern) in enumerate(FIELD_RULES)
        ]
    )
    fields = lines.select(F.inline(checks))
    misfits = fields.where(F.col("misfit") & (F.col("value") != F.lit("")))
    return misfits.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
