"""The monthly payback model.

Each comparison sets two arms side by side over the calendar:

* ``sponsorship``: benefit ``B * (1 + G)^(m - 1) + L`` with the monthly base
  value B, growth rate G and loyalty saving L; cost is the yearly skills
  charge spread over every month plus the licence and visa fees in month 1.
* ``no_sponsorship``: a flat benefit of the monthly base value; cost is
  recruitment plus training in month 1 and every rehire cycle after it.

Benefit is rounded to pence, cost keeps 6 places, net (benefit - cost) is
rounded to pence again and cumulative net is its running total.

Plan shape. Scenario rows are aggregated to one row per comparison (a shuffle
on ``comparison_id``, with map-side partial aggregation so a hot comparison
collapses before the shuffle). That row is joined to the broadcast fee
schedule, range-partitioned by ``comparison_id`` into a fixed number of partitions and
crossed with the broadcast calendar, giving one *wide* row per comparison and
month that carries both arms. Running totals are worked out before that, as one
array per comparison, so the months are never sorted. Every long-form series is
a projection of the wide grid, and every per-comparison report an aggregate on
the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payback import schemas
from payback.functions import series as arrays
from payback.functions.money import as_decimal, pence, pence_from_double, per_month

S, N = schemas.SPONSORED, schemas.BASELINE
KEY = ("comparison_id",)

# Prefixes of the sponsored and baseline arms' columns in the wide grid.
ARM_PREFIX = {S: "s_", N: "n_"}


# ---------------------------------------------------------------------------
# Monthly parameters
# ---------------------------------------------------------------------------


def params_monthly(scenarios: DataFrame) -> DataFrame:
    """One row per scenario row: yearly base value, growth and loyalty saving per month.

    The growth rate is divided by 12, not its twelfth root. All labels and
    repeated rows are kept; a null input gives a null output.
    """
    return scenarios.select(
        "comparison_id",
        "scenario_id",
        "employer_size",
        "rehire_cycle_months",
        as_decimal(per_month(F.col("base_value_add_year1_gbp")), 18, 6).alias("base_monthly_value"),
        as_decimal(per_month(F.col("growth_rate_yearly")), 18, 10).alias("growth_rate_monthly"),
        as_decimal(per_month(F.col("loyalty_saving_yearly_gbp")), 18, 6).alias("loyalty_saving_monthly"),
    )


# ---------------------------------------------------------------------------
# Arms
# ---------------------------------------------------------------------------


def resolve_arms(scenarios: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per comparison with both arms' assumptions side by side.

    The sponsored arm is the row labelled exactly ``sponsorship`` and the
    baseline the row labelled exactly ``no_sponsorship``; other labels only
    make the comparison exist. Identical repeated rows count once. An arm with
    no row, or with rows that differ in any assumption, has all values null.

    An arm's rows agree when the smallest equals the largest, compared over all
    assumptions with nulls as equal. Those aggregates merge map-side, so a
    comparison holding a large share of the rows is reduced before the shuffle
    and never gathered into one task.

    Output columns: ``keys``, then ``s_<assumption>`` and ``n_<assumption>``
    for the seven assumptions, ``s_rows`` / ``n_rows`` counting each arm's
    rows, and ``s_resolved`` / ``n_resolved``, true when the arm has rows and
    they agree.
    """
    aggregates: list[Column] = []
    for label, prefix in ARM_PREFIX.items():
        in_arm = F.col("scenario_id") == F.lit(label)
        values = F.when(in_arm, F.struct(*schemas.ASSUMPTIONS))
        aggregates += [
            F.count(values).alias(f"{prefix}rows"),
            F.min(values).alias(f"{prefix}low"),
            F.max(values).alias(f"{prefix}high"),
        ]
    summary = scenarios.groupBy(*keys).agg(*aggregates)

    columns: list[Column] = [F.col(k) for k in keys]
    for prefix in ARM_PREFIX.values():
        agree = F.col(f"{prefix}low").eqNullSafe(F.col(f"{prefix}high"))
        for name in schemas.ASSUMPTIONS:
            columns.append(F.when(agree, F.col(f"{prefix}low.{name}")).alias(f"{prefix}{name}"))
        columns.append(F.col(f"{prefix}rows"))
        columns.append((agree & (F.col(f"{prefix}rows") > F.lit(0))).alias(f"{prefix}resolved"))
    return summary.select(*columns)


# ---------------------------------------------------------------------------
# Fees
# ---------------------------------------------------------------------------

FEE_COLUMNS = {
    schemas.LICENCE_FEE: "licence_fee_gbp",
    schemas.SKILLS_CHARGE: "skills_charge_gbp",
    schemas.VISA_COST: "visa_cost_gbp",
}


def fee_schedule(fees: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per employer size (and ``keys``) with its three fee amounts.

    Sizes and fee types match exactly. Repeated (size, type) rows are copies,
    so taking the max picks their common amount. ``periodicity`` is ignored:
    a fee's timing follows its type.
    """
    amounts = [
        F.max(F.when(F.col("fee_type") == F.lit(fee_type), F.col("amount_gbp"))).alias(column)
        for fee_type, column in FEE_COLUMNS.items()
    ]
    return fees.groupBy(*keys, "employer_size").agg(*amounts)


def attach_fees(arms: DataFrame, schedule: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left-join the fee schedule on the sponsored arm's employer size.

    A comparison whose size has no fee row keeps null amounts. The schedule
    has one row per size (per ``keys`` variant); Spark broadcasts it below its
    own size threshold.
    """
    schedule = schedule.withColumnRenamed("employer_size", "s_employer_size")
    return arms.join(schedule, [*keys, "s_employer_size"], "left")


def fee_lookup(scenarios: DataFrame, fees: DataFrame) -> DataFrame:
    """The three sponsorship fees for each comparison's sponsored-arm size."""
    arms = resolve_arms(scenarios).select("comparison_id", "s_employer_size")
    return attach_fees(arms, fee_schedule(fees)).select(
        "comparison_id",
        F.col("s_employer_size").alias("employer_size"),
        *FEE_COLUMNS.values(),
    )


def comparison_inputs(scenarios: DataFrame, fees: DataFrame) -> DataFrame:
    """Resolved arms with their fees: the per-comparison input of the grid."""
    return attach_fees(resolve_arms(scenarios), fee_schedule(fees))


# ---------------------------------------------------------------------------
# Monthly grid
# ---------------------------------------------------------------------------


#: Bytes of input files whose months one task works through. A megabyte holds some hundred thousand scenario rows.
GRID_TASK_BYTES = 1 << 19


def grid_partitions(inputs: DataFrame) -> int:
    """Partitions for the monthly grid: the session's shuffle partitions, or more if the input files are large.

    The months of a task then fit its memory, so the running totals are sorted without spilling.
    """
    spark = inputs.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(file) for file in inputs.inputFiles()]
    size = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // GRID_TASK_BYTES)


def _year_num(month: Column) -> Column:
    return (F.floor((month - F.lit(1)) / F.lit(12)) + F.lit(1)).cast("int")


def monthly_charges() -> dict[str, Column]:
    """What the sponsorship fees of a row cost each month, and in the first."""
    return {
        "_recurring_u": _units(per_month(F.col("skills_charge_gbp")), 6),
        "_one_off_c": _units(F.col("licence_fee_gbp") + F.col("visa_cost_gbp"), 2),
    }


def monthly_terms() -> dict[str, Column]:
    """The other amounts that are the same in every month of a comparison."""
    return {
        "_base": per_month(F.col("s_base_value_add_year1_gbp")).cast("double"),
        "_growth_factor": (F.lit(1) + per_month(F.col("s_growth_rate_yearly"))).cast("double"),
        "_loyalty": per_month(F.col("s_loyalty_saving_yearly_gbp")).cast("double"),
        "_flat_c": _units(pence(per_month(F.col("n_base_value_add_year1_gbp"))), 2),
        "_hire_c": _units(F.col("n_recruitment_cost_per_hire_gbp") + F.col("n_training_cost_per_hire_gbp"), 2),
        "_cycle": F.nullif(F.abs(F.col("n_rehire_cycle_months").cast("long")), F.lit(0)),
    }


def monthly_wide(
    inputs: DataFrame,
    periods: DataFrame,
    keys: Sequence[str] = KEY,
    dated_fees: DataFrame | None = None,
    dealt_by: Sequence[str] | None = None,
    in_place: bool = False,
) -> DataFrame:
    """One row per comparison (per ``keys``) and period, with both arms' series.

    ``inputs`` is the output of :func:`comparison_inputs` (or a variant of it
    with extra key columns). With ``dated_fees``, a :func:`fee_schedule` by ``month_index``, each month is charged at
    its own fees and ``inputs`` need none. Rows that share the ``dealt_by`` columns, by default all ``keys``, lie in one
    partition. With ``in_place``, Spark also knows that they do, so that windows over the months and sums by ``dealt_by``
    need no shuffle; each month is then worked out in its own row, and running totals need a sort. Columns added per month:

    * ``s_benefit_gbp``, ``s_cost_recurring_gbp``, ``s_cost_one_off_gbp``,
      ``s_cost_gbp``, ``s_net_gbp``, ``s_cum_net_gbp`` for the sponsored arm;
    * ``n_benefit_gbp``, ``n_cost_gbp``, ``n_net_gbp``, ``n_cum_net_gbp`` for
      the baseline;
    * ``sponsorship_minus_no``, the lead of sponsorship's running total, and
      ``year_num``, the 12-month model year;
    * ``lead_before_c``, the lead in pence one month of the calendar earlier.

    Running totals skip null nets and stay null until the first non-null one.
    Columns a caller does not select are pruned, and so are the arrays behind
    them.
    """
    # Everything that is constant within a comparison is computed once per
    # comparison, before the calendar multiplies the rows. It must lie below
    # the shuffle: generated code evaluates a column where it is first used,
    # which above the shuffle is inside the loop over the months. The
    # per-comparison rows are range-partitioned on the key into an explicit number of
    # partitions: adaptive execution would otherwise coalesce the small
    # aggregate shuffle into a few tasks and leave the calendar expansion,
    # many times larger, to them. Range partitions hold equal numbers of
    # comparisons, and each comparison expands by the same factor, so tasks
    # stay balanced; they also satisfy the clustering the window needs.
    #
    # Per row, money is carried as exact whole numbers of micro-pounds
    # (cost) and pence (benefit, net, running totals), so the hot loop is
    # long arithmetic inside generated code; decimals are made only for the
    # columns a query selects.
    terms = monthly_terms() if dated_fees is not None else monthly_charges() | monthly_terms()
    per_comparison = inputs.withColumns(terms).repartitionByRange(grid_partitions(inputs), *(dealt_by or keys))
    m = F.col("month_index")
    months = arrays.calendar(periods)
    place = F.array_position(F.array(*[F.lit(int(month)) for month in months]).cast("array<int>"), m).cast("int") - F.lit(1)
    calendar = periods.select("month_index", "period_start_date", place.alias("_at"))

    # What compounds or adds up over the months is worked out as arrays, one per comparison, before the calendar
    # multiplies the rows. So no row per month is ever sorted.
    in_place = in_place or dated_fees is not None
    if not in_place:
        per_comparison = per_comparison.withColumns(
            {
                "_benefits": arrays.by_month(arrays.BENEFIT_TERMS, months, arrays.sponsored_benefits),
                "_s_totals": arrays.by_month(arrays.TERMS, months, arrays.sponsored_total),
                "_n_totals": arrays.by_month(arrays.TERMS, months, arrays.baseline_total),
            }
        )
    grid = per_comparison.crossJoin(F.broadcast(calendar))
    if dated_fees is not None:
        grid = attach_fees(grid, dated_fees.withColumns(monthly_charges()), ["month_index"])

    s_one_off_u = F.when(m == F.lit(1), F.col("_one_off_c") * F.lit(10_000)).otherwise(F.lit(0))

    # Baseline arm: flat benefit, a hire in month 1 and every |cycle| months after.
    hire_month = F.try_mod((m - F.lit(1)).cast("long"), F.col("_cycle")) == F.lit(0)
    n_cost_c = F.when(hire_month, F.col("_hire_c")).otherwise(F.lit(0))
    if in_place:
        compound = F.col("_base") * F.pow(F.col("_growth_factor"), (m - F.lit(1)).cast("double")) + F.col("_loyalty")
        grid = grid.withColumn("_compound", compound)
        benefit, has_terms, totals = pence_of_double("_compound"), F.col("_compound").isNotNull(), {}
    else:
        at, before = F.col("_at"), F.col("_at") - F.lit(1)
        benefit = F.get("_benefits", at)
        has_terms = reduce(and_, [F.col(name).isNotNull() for name in arrays.BENEFIT_TERMS])
        totals = {f"{arm}_cum_net_c": F.get(f"_{arm}_totals", at) for arm in ("s", "n")}
        totals["lead_before_c"] = F.get("_s_totals", before) - F.get("_n_totals", before)

    series = grid.select(
        *keys,
        "month_index",
        "period_start_date",
        _year_num(m).alias("year_num"),
        "s_employer_size",
        "n_rehire_cycle_months",
        "licence_fee_gbp",
        "skills_charge_gbp",
        "visa_cost_gbp",
        F.col("_recurring_u").alias("s_cost_recurring_u"),
        s_one_off_u.cast("long").alias("s_cost_one_off_u"),
        (F.col("_recurring_u") + s_one_off_u).cast("long").alias("s_cost_u"),
        F.col("_flat_c").alias("n_benefit_c"),
        n_cost_c.cast("long").alias("n_cost_c"),
        benefit.alias("s_benefit_c"),
        (has_terms & benefit.isNull()).alias("s_beyond"),
        *[total.alias(name) for name, total in totals.items()],
    )
    series = series.withColumns(
        {
            "s_net_c": _net_pence("s_benefit_c", "s_cost_u"),
            "n_net_c": F.col("n_benefit_c") - F.col("n_cost_c"),
        }
    )
    if in_place:
        series = series.withColumns(_running_totals(keys))
        lead = F.col("s_cum_net_c") - F.col("n_cum_net_c")
        series = series.withColumn("lead_before_c", F.lag(lead).over(Window.partitionBy(*keys).orderBy("month_index")))
    return with_amounts(series)


def _running_totals(keys: Sequence[str]) -> dict[str, Column]:
    """Both arms' cumulative net from the rows of the months."""
    running = Window.partitionBy(*keys).orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        # After a month beyond the money range the running total is unknown, not the sum of the other months.
        "s_cum_net_c": F.when(~F.max("s_beyond").over(running), _in_range(F.try_sum("s_net_c").over(running))),
        "n_cum_net_c": F.sum("n_net_c").over(running),
    }


#: The columns from which :func:`with_amounts` makes all others of the grid that the monthly and yearly series need.
STORED_COLUMNS = (
    *KEY,
    "month_index",
    "period_start_date",
    "year_num",
    "s_cost_recurring_u",
    "s_cost_one_off_u",
    "s_cost_u",
    "n_benefit_c",
    "n_cost_c",
    "s_benefit_c",
    "s_beyond",
    "s_net_c",
    "n_net_c",
    "s_cum_net_c",
    "n_cum_net_c",
)


def with_amounts(series: DataFrame) -> DataFrame:
    """Add the lead, and each whole number of pence or micro-pounds as a decimal amount in pounds."""
    series = series.withColumn("lead_c", F.col("s_cum_net_c") - F.col("n_cum_net_c"))
    return series.withColumns(
        {
            "s_benefit_gbp": from_units(F.col("s_benefit_c"), 2),
            "s_cost_recurring_gbp": from_units(F.col("s_cost_recurring_u"), 6),
            "s_cost_one_off_gbp": from_units(F.col("s_cost_one_off_u"), 6),
            "s_cost_gbp": from_units(F.col("s_cost_u"), 6),
            "n_benefit_gbp": from_units(F.col("n_benefit_c"), 2),
            "n_cost_gbp": from_units(F.col("n_cost_c") * F.lit(10_000), 6),
            "s_net_gbp": from_units(F.col("s_net_c"), 2),
            "n_net_gbp": from_units(F.col("n_net_c"), 2),
            "s_cum_net_gbp": from_units(F.col("s_cum_net_c"), 2),
            "n_cum_net_gbp": from_units(F.col("n_cum_net_c"), 2),
            "sponsorship_minus_no": from_units(F.col("lead_c"), 2),
        }
    )


# Doubles below 2^40 micro-pounds (about a million pounds) carry at least
# 12 fraction bits after scaling, so their rounding error stays far below the
# margin kept around half a micro-pound.
_FAST_LIMIT = float(2**40)
_TIE_MARGIN = 1e-3


def _units(value: Column, scale: int) -> Column:
    """Exact whole number of 10^-scale units of a decimal amount (computed per comparison)."""
    return (value * F.lit(10**scale)).cast("long")


def _in_range(units: Column) -> Column:
    """The amount if it fits 18 digits, else null: one comparison beyond the money range must not stop the others."""
    return F.when((units > F.lit(-(10**18))) & (units < F.lit(10**18)), units)


def from_units(units: Column, scale: int) -> Column:
    """A whole number of 10^-scale units as decimal(18, scale)."""
    # A product is exact and, unlike a quotient, needs no long division for every row.
    return (units.try_cast(T.DecimalType(18, 0)) * F.lit(Decimal(1).scaleb(-scale))).cast(T.DecimalType(18, scale))


def net_total(arm: str, months: Column | None = None) -> Column:
    """Sum of an arm's net (``s_`` or ``n_``) over the chosen months; null if a month lies beyond the money range."""
    chosen = F.lit(True) if months is None else months
    total = F.try_sum(F.when(chosen, F.col(f"{arm}net_c")))
    return F.when(~F.max(F.col("s_beyond") & chosen), total) if arm == "s_" else total


def _net_pence(benefit: str, cost: str) -> Column:
    """Pence benefit minus micro-pound cost, rounded half away from zero.

    The cost is split into whole pence and a rest, so no product can leave the range of a long.
    """
    whole = F.expr(f"`{benefit}` - floor(`{cost}` / 10000D)")
    rest = F.pmod(F.col(cost), F.lit(10_000))
    down = (rest > F.lit(5_000)) | ((rest == F.lit(5_000)) & (whole <= F.lit(0)))
    return whole - F.when(down, F.lit(1)).otherwise(F.lit(0))


def pence_of_double(name: str) -> Column:
    """Pence of a double amount: rounded to 6 places, then to 2, both half away from zero.

    Matches :func:`pence_from_double` exactly. The common case is decided in
    double arithmetic: scaled to micro-pounds, a value well inside the fast
    range whose fraction is not within the margin of one half rounds the
    same way as its decimal form. Values near a tie or out of range take the
    decimal path.
    """
    value = F.col(name)
    scaled = F.abs(value * F.lit(1e6))
    whole = F.floor(scaled)
    fraction = scaled - whole
    micros = whole + F.when(fraction > F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    pence_magnitude = F.floor((micros + F.lit(5_000)) / F.lit(10_000))
    fast = (F.signum(value) * pence_magnitude).cast("long")
    exact = (pence_from_double(value) * F.lit(100)).try_cast(T.DecimalType(18, 0)).cast("long")
    clear = (scaled < F.lit(_FAST_LIMIT)) & (F.abs(fraction - F.lit(0.5)) > F.lit(_TIE_MARGIN))
    return F.when(value.isNull(), F.lit(None).cast("long")).when(clear, fast).otherwise(exact)


def build_wide(scenarios: DataFrame, fees: DataFrame, periods: DataFrame, in_place: bool = False) -> DataFrame:
    """The wide monthly grid for every comparison in ``scenarios``; see :func:`monthly_wide`."""
    return monthly_wide(comparison_inputs(scenarios, fees), periods, in_place=in_place)


# ---------------------------------------------------------------------------
# Long-form series (one row per comparison, arm and month)
# ---------------------------------------------------------------------------


def to_long(wide: DataFrame, measures: dict[str, tuple[Column, Column]], keys: Sequence[str] = KEY) -> DataFrame:
    """Unpivot per-arm columns of the wide grid into one row per arm.

    ``measures`` maps an output column to its (sponsored, baseline) expressions.
    Rows come out as ``keys, scenario_id, month_index, period_start_date, *measures``.
    """
    arms = []
    for label, index in ((S, 0), (N, 1)):
        arms.append(
            F.struct(
                F.lit(label).alias("scenario_id"),
                *[pair[index].alias(name) for name, pair in measures.items()],
            )
        )
    exploded = wide.select(*keys, "month_index", "period_start_date", F.inline(F.array(*arms)))
    return exploded.select(*keys, "scenario_id", "month_index", "period_start_date", *measures)


def _pair(name: str, sponsored: str | None = None, baseline: str | None = None) -> tuple[Column, Column]:
    return F.col(sponsored or f"s_{name}"), F.col(baseline or f"n_{name}")


def benefit_compound(wide: DataFrame) -> DataFrame:
    return wide.select("comparison_id", "month_index", "period_start_date", F.col("s_benefit_gbp").alias("benefit_gbp"))


def benefit_flat(wide: DataFrame) -> DataFrame:
    return wide.select("comparison_id", "month_index", "period_start_date", F.col("n_benefit_gbp").alias("benefit_gbp"))


def cost_recurring(wide: DataFrame) -> DataFrame:
    return wide.select(
        "comparison_id", "month_index", "period_start_date", F.col("s_cost_recurring_gbp").alias("cost_gbp")
    )


def cost_one_off(wide: DataFrame) -> DataFrame:
    return wide.select("comparison_id", "month_index", "period_start_date", F.col("s_cost_one_off_gbp").alias("cost_gbp"))


def cost_rehire_cycle(wide: DataFrame) -> DataFrame:
    return wide.select("comparison_id", "month_index", "period_start_date", F.col("n_cost_gbp").alias("cost_gbp"))


def monthly_benefits(wide: DataFrame) -> DataFrame:
    return to_long(wide, {"benefit_gbp": _pair("benefit_gbp")})


def monthly_costs(wide: DataFrame) -> DataFrame:
    return to_long(wide, {"cost_gbp": _pair("cost_gbp")})


def monthly_net(wide: DataFrame) -> DataFrame:
    return to_long(wide, {"net_gbp": _pair("net_gbp")})


def cumulative_net(wide: DataFrame) -> DataFrame:
    return to_long(wide, {"net_gbp": _pair("net_gbp"), "cum_net_gbp": _pair("cum_net_gbp")})


def monthly_results(wide: DataFrame) -> DataFrame:
    """Benefit, cost, net and cumulative net per comparison, arm and month."""
    return to_long(
        wide,
        {
            "benefit_gbp": _pair("benefit_gbp"),
            "cost_gbp": _pair("cost_gbp"),
            "net_gbp": _pair("net_gbp"),
            "cum_net_gbp": _pair("cum_net_gbp"),
        },
    )


def cumulative_advantage(wide: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Both arms' running totals per comparison and month, and sponsorship's lead."""
    return wide.select(
        *keys,
        "month_index",
        "period_start_date",
        F.col("s_cum_net_gbp").alias("sponsorship_cum_net"),
        F.col("n_cum_net_gbp").alias("no_sponsorship_cum_net"),
        "sponsorship_minus_no",
    )


def break_even(wide: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """First month whose lead is strictly above zero, one row per comparison that has one.

    A shuffle-free aggregate: the grid is already partitioned on the key.
    """
    ahead = wide.where(F.col("lead_c") > F.lit(0))
    firsts = ahead.groupBy(*keys).agg(
        F.min("month_index").alias("month_index"),
        F.min_by("period_start_date", "month_index").alias("period_start_date"),
        F.min_by("lead_c", "month_index").alias("lead_c"),
    )
    return firsts.select(*keys, "month_index", "period_start_date", from_units(F.col("lead_c"), 2).alias("sponsorship_minus_no"))


def annual_wide(wide: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Both arms' net per comparison and 12-month model year.

    ``year_start`` names 1 January of the calendar year in which the block's
    earliest period starts; the date is formatted after ``min`` so the
    aggregate stays a hash aggregate.
    """
    yearly = wide.groupBy(*keys, "year_num").agg(
        F.min("period_start_date").alias("first_period"),
        net_total("s_").alias("s_net_year"),
        net_total("n_").alias("n_net_year"),
    )
    return yearly.select(
        *keys,
        "year_num",
        F.date_format("first_period", "yyyy-01-01").alias("year_start"),
        from_units(F.col("s_net_year"), 2).alias("s_net_gbp_year"),
        from_units(F.col("n_net_year"), 2).alias("n_net_gbp_year"),
    )


def annual_summary(wide: DataFrame) -> DataFrame:
    """Net per comparison, arm and model year, labelled with its starting calendar year."""
    yearly = annual_wide(wide)
    arms = [
        F.struct(F.lit(S).alias("scenario_id"), F.col("s_net_gbp_year").alias("net_gbp_year")),
        F.struct(F.lit(N).alias("scenario_id"), F.col("n_net_gbp_year").alias("net_gbp_year")),
    ]
    return yearly.select("comparison_id", "year_num", "year_start", F.inline(F.array(*arms))).select(
        "comparison_id", "scenario_id", "year_num", "year_start", "net_gbp_year"
    )


MILESTONE_MONTHS = (1, 12, 24, 36, 48, 60)


def milestone_snapshot(wide: DataFrame, months: Sequence[int] = MILESTONE_MONTHS) -> DataFrame:
    """Cumulative rows at the listed months, sorted by comparison, arm and month.

    The month filter sits above the running total, so month 12 still sums
    months 1 to 11; filtering the long form after the window keeps that order.
    """
    rows = cumulative_net(wide).where(F.col("month_index").isin(list(months)))
    return rows.orderBy("comparison_id", "scenario_id", "month_index")
