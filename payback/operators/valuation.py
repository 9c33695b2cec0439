"""What a comparison is worth under discounting and under other fee schedules, and listings for checking the model by eye."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payback import schemas
from payback.functions.money import per_month
from payback.operators import fees, model, outcomes

DISCOUNT_RATES = (Decimal("0.000"), Decimal("0.035"), Decimal("0.100"))


def discounted_payback(wide: DataFrame, rates: Sequence[Decimal] = DISCOUNT_RATES) -> DataFrame:
    """Net present value of both arms and the discounted break-even month, per comparison and yearly discount rate.

    A month's net is discounted monthly from month 1 and rounded to pence. Months without a net are skipped. A value
    beyond the money range makes the arm's value unknown from then on. All rates share one pass over the grid.
    """
    running = Window.partitionBy(*model.KEY).orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The window stands before the discounting, which makes two methods of the generated code. As one, they pass the size
    # up to which Java compiles a method, and every row is then interpreted.
    known = ~F.max("s_beyond").over(running)
    values = wide.select(*model.KEY, "month_index", "s_net_c", "n_net_c", known.alias("known"))
    for k, rate in enumerate(rates):
        factor = F.pow(F.lit(1 + float(rate) / 12), (F.col("month_index") - 1).cast("double"))
        for arm in ("s", "n"):
            name = f"{arm}_{k}"
            if rate:
                values = values.withColumn(name, F.col(f"{arm}_net_c") / F.lit(100.0) / factor)
                values = values.withColumn(name, model.pence_of_double(name))
            else:
                values = values.withColumn(name, F.col(f"{arm}_net_c"))
    totals = {f"s_{k}": F.when(F.col("known"), F.try_sum(f"s_{k}").over(running)) for k in range(len(rates))}
    totals |= {f"n_{k}": F.try_sum(f"n_{k}").over(running) for k in range(len(rates))}
    values = values.withColumns(totals)

    aggregates, rows = [], []
    for k, rate in enumerate(rates):
        lead = F.col(f"s_{k}") - F.col(f"n_{k}")
        aggregates += [F.max_by(f"{arm}_{k}", "month_index").alias(f"{arm}_{k}") for arm in ("s", "n")]
        aggregates.append(F.min(F.when(lead > 0, F.col("month_index"))).alias(f"month_{k}"))
        rows.append(
            F.struct(
                F.lit(rate).cast("decimal(4,3)").alias("discount_rate"),
                model.from_units(F.col(f"s_{k}"), 2).alias("sponsorship_npv_gbp"),
                model.from_units(F.col(f"n_{k}"), 2).alias("no_sponsorship_npv_gbp"),
                model.from_units(lead, 2).alias("npv_advantage_gbp"),
                F.col(f"month_{k}").alias("break_even_month"),
            )
        )
    return values.groupBy(*model.KEY).agg(*aggregates).select(*model.KEY, F.inline(F.array(*rows)))


def advantage_drivers(inputs: DataFrame, periods: DataFrame) -> DataFrame:
    """Split each comparison's final lead into its causes, as for a waterfall chart.

    ``inputs`` comes from :func:`payback.operators.model.comparison_inputs`. Starting value, growth, loyalty, fees and
    avoided hiring costs are rounded to pence at the end; ``rounding_gbp`` is what then remains of the lead. The causes
    are null where an arm lacks a month's net.
    """
    yearly = ["s_base_value_add_year1_gbp", "s_loyalty_saving_yearly_gbp", "n_base_value_add_year1_gbp"]
    keys = [*model.KEY, *yearly]  # constant within a comparison, so they ride along with its key
    exact = "decimal(38,0)"  # whole micro-pounds
    sums = model.monthly_wide(inputs, periods, keys=keys).groupBy(*keys).agg(
        F.count("*").cast(exact).alias("n"),
        F.bool_and(F.col("s_net_c").isNotNull() & F.col("n_net_c").isNotNull()).alias("complete"),
        (F.sum(F.col("s_benefit_c").cast("decimal(20,0)")) * 10_000).cast(exact).alias("benefit"),
        F.sum(F.col("s_cost_u").cast("decimal(20,0)")).cast(exact).alias("fees"),
        (F.sum(F.col("n_cost_c").cast("decimal(20,0)")) * 10_000).cast(exact).alias("hires"),
        model.from_units(F.max_by("lead_c", "month_index"), 2).alias("final_advantage"),
    )
    base, loyalty, flat = ((per_month(F.col(c)) * 1_000_000).cast("decimal(20,0)") for c in yearly)
    n = F.col("n").cast("decimal(10,0)")
    causes = {
        "starting_value_gbp": n * (base - flat),
        "growth_gbp": F.col("benefit") - n * (base + loyalty),
        "loyalty_gbp": n * loyalty,
        "fees_gbp": -F.col("fees"),
        "hire_costs_avoided_gbp": F.col("hires"),
    }
    pounds = {k: F.when(F.col("complete"), F.round(v * F.lit(Decimal("0.000001")), 2).try_cast("decimal(18,2)")) for k, v in causes.items()}
    rest = reduce(lambda left, cause: left - F.col(cause), causes, F.col("final_advantage")).try_cast("decimal(18,2)")
    return sums.withColumns(pounds).select(*model.KEY, *causes, rest.alias("rounding_gbp"), "final_advantage")


def fee_versions(history: DataFrame) -> DataFrame:
    """The fees in force on each date on which any fee changed.

    A change names only some fees; the others carry on. The history is a small dimension, so each date is joined to
    all entries before it.
    """
    dates = history.select(F.col("effective_from").alias("version")).distinct()
    known = dates.join(history, F.col("effective_from") <= F.col("version"))
    latest = known.groupBy("version", "employer_size", "fee_type").agg(F.max_by("amount_gbp", "effective_from").alias("amount_gbp"))
    return latest.withColumnRenamed("version", "effective_from")


def payback_with_dated_fees(scenarios: DataFrame, history: DataFrame, periods: DataFrame) -> DataFrame:
    """Break-even, final lead and sponsorship cost of every comparison when fees change on their dates.

    Each month's skills charge is a twelfth of the yearly amount in force; licence and visa are charged in month 1.
    A fee without an entry by then is unknown, not zero.
    """
    schedule = model.fee_schedule(fees.fees_in_force(history, periods), ["month_index"])
    wide = model.monthly_wide(model.resolve_arms(scenarios), periods, dated_fees=schedule)
    ahead = F.when(F.col("lead_c") > 0, F.col("month_index"))
    totals = wide.groupBy(*model.KEY).agg(
        F.min(ahead).alias("break_even_month"),
        F.min_by("lead_c", ahead).alias("break_even_c"),
        F.max_by("lead_c", "month_index").alias("final_c"),
        F.sum(F.col("s_cost_u").cast("decimal(20,0)")).alias("cost_u"),
    )
    return totals.select(
        *model.KEY,
        "break_even_month",
        model.from_units(F.col("break_even_c"), 2).alias("break_even_advantage"),
        model.from_units(F.col("final_c"), 2).alias("final_advantage"),
        F.round(F.col("cost_u") * F.lit(Decimal("0.000001")), 2).cast("decimal(20,2)").alias("sponsored_cost_gbp"),
    )


def break_even_by_fee_version(scenarios: DataFrame, history: DataFrame, periods: DataFrame) -> DataFrame:
    """Break-even month and final lead of every comparison under each fee schedule that has applied or is announced.

    A schedule's fees apply to all months. A fee that has no entry yet is unknown, not zero.
    """
    schedule = model.fee_schedule(fee_versions(history), ["effective_from"])
    arms = model.resolve_arms(scenarios).crossJoin(history.select("effective_from").distinct())
    keys = [*model.KEY, "effective_from"]
    inputs = model.attach_fees(arms, schedule, ["effective_from"])
    return outcomes.outcomes(inputs, periods, keys).select(*keys, "break_even_month", "final_advantage")


@dataclass(frozen=True)
class Listing:
    """A monthly ``series`` (benefit, cost, net or cum_net) cut to some months and arms.

    ``months`` names single months, or all up to one if it is a number.
    """

    name: str
    series: str
    months: int | tuple[int, ...]
    arms: tuple[str, ...] = (schemas.SPONSORED, schemas.BASELINE)

    def covers(self) -> Column:
        month = F.col("month_index")
        return month <= self.months if isinstance(self.months, int) else month.isin(*self.months)


SPOT_CHECKS = (
    Listing("benefit_start", "benefit", 6),
    Listing("benefit_ends", "benefit", (1, 60)),
    Listing("sponsorship_cost", "cost", 6, (schemas.SPONSORED,)),
    Listing("no_sponsorship_cost", "cost", 30, (schemas.BASELINE,)),
    Listing("net_start", "net", 6),
)


def spot_checks(wide: DataFrame, listings: Sequence[Listing] = SPOT_CHECKS) -> DataFrame:
    """The listings' values in order, one row per listing, comparison, arm and month. The grid is read once for all."""
    entries = [
        F.when(
            listing.covers(),
            F.struct(
                F.lit(listing.name).alias("listing"),
                F.lit(arm).alias("scenario_id"),
                F.col(f"{model.ARM_PREFIX[arm]}{listing.series}_gbp").try_cast("decimal(18,6)").alias("value_gbp"),
            ),
        )
        for listing in listings
        for arm in listing.arms
    ]
    covered = wide.where(reduce(or_, [listing.covers() for listing in listings]))
    rows = covered.select(*model.KEY, "month_index", "period_start_date", F.inline(F.array_compact(F.array(*entries))))
    columns = ["listing", *model.KEY, "scenario_id", "month_index"]
    return rows.select(*columns, "period_start_date", "value_gbp").orderBy(*columns)
