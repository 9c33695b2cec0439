"""What employers' hiring plans cost and bring, month by month and as a whole.

A plan hires some workers in one month on the assumptions of one comparison. Plans of an employer that share the month and
the comparison act alike, so they are added up before the model's months multiply them. Each plan then takes its
comparison's assumptions to the task of its employer, where the months are made and added up, so no row per month is
shuffled. Only an employer with very many plans is spread over tasks, and its months are summed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payback.operators import model

#: Sums over an employer: up to 28 digits.
TOTAL = "decimal(28,2)"

#: Employers with more plans than this are spread over tasks.
MANY_PLANS = 10_000

_PLAN = ["employer_id", "comparison_id", "start_month", "n_hires"]


def judge_plans(plans: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each plan once, with the ``reason`` for leaving it out; null for plans that count."""
    known = scenarios.select("comparison_id").distinct().withColumn("_known", F.lit(True))
    return (
        plans.dropDuplicates(["plan_id"])
        .join(known, "comparison_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("start_date").isNull(), "missing_start_date")
            .when(F.col("n_hires").isNull(), "missing_hires")
            .when(F.col("n_hires") < 1, "no_hires")
            .when(F.col("_known").isNull(), "unknown_comparison"),
        )
        .select("plan_id", "employer_id", "comparison_id", "start_date", "n_hires", "reason")
    )


def merge_plans(judged: DataFrame) -> DataFrame:
    """Plans that count, added up by employer, comparison and first month."""
    start = F.trunc("start_date", "month").alias("start_month")
    return judged.where("reason IS NULL").groupBy("employer_id", "comparison_id", start).agg(
        F.count("*").alias("n_plans"), F.sum("n_hires").alias("n_hires")
    )


def _for_employers(
    merged: DataFrame, scenarios: DataFrame, fees: DataFrame, periods: DataFrame, report: Callable[[DataFrame], DataFrame], many: int
) -> DataFrame:
    """``report`` on the months of every plan. It gets all of an employer's months at once."""
    plans = merged.select(*_PLAN).join(model.comparison_inputs(scenarios, fees), "comparison_id")
    large = F.broadcast(merged.groupBy("employer_id").count().where(F.col("count") > many))
    whole = model.monthly_wide(plans.join(large, "employer_id", "left_anti"), periods, _PLAN, dealt_by=["employer_id"], in_place=True)
    spread = model.monthly_wide(plans.join(large, "employer_id", "left_semi"), periods, _PLAN, in_place=True)
    return report(whole).unionByName(report(spread))


def _calendar_month() -> Column:
    return F.add_months("start_month", F.col("month_index") - 1)


def _times_hires(amount: str) -> Column:
    return F.try_sum(F.col("n_hires").cast("decimal(18,0)") * F.col(amount))


def cash_plan(merged: DataFrame, scenarios: DataFrame, fees: DataFrame, periods: DataFrame, many: int = MANY_PLANS) -> DataFrame:
    """Hires at work and both arms' net per employer and calendar month.

    ``merged`` comes from :func:`merge_plans`. A plan's model month m falls m - 1 months after its first month.
    Unknown nets are skipped; a sum of none is null.
    """

    def report(months: DataFrame) -> DataFrame:
        return months.groupBy("employer_id", _calendar_month().alias("month_start")).agg(
            F.sum("n_hires").alias("n_hires"),
            _times_hires("s_net_gbp").try_cast(TOTAL).alias("sponsorship_net_gbp"),
            _times_hires("n_net_gbp").try_cast(TOTAL).alias("no_sponsorship_net_gbp"),
        )

    return _for_employers(merged, scenarios, fees, periods, report, many)


def employer_payback(
    merged: DataFrame, scenarios: DataFrame, fees: DataFrame, periods: DataFrame, many: int = MANY_PLANS
) -> DataFrame:
    """When sponsoring pays back for each employer across all of its plans.

    A plan's lead is a step function of the calendar: it starts with the first model month and keeps its last value. Only its
    changes are added up by employer and month; one running sum over the months then gives the employer's lead.
    """
    found = _for_employers(merged, scenarios, fees, periods, _first_lead, many)
    sizes = merged.groupBy("employer_id").agg(F.sum("n_plans").alias("n_plans"), F.sum("n_hires").alias("n_hires"))
    return sizes.join(found, "employer_id", "left").select(
        "employer_id", "n_plans", "n_hires", "break_even_month", "break_even_lead_gbp", "final_lead_gbp"
    )


def _first_lead(months: DataFrame) -> DataFrame:
    lead, before = F.col("sponsorship_minus_no"), model.from_units(F.col("lead_before_c"), 2)
    steps = months.select(
        *_PLAN,
        "month_index",
        (F.coalesce(lead, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("decimal(19,2)").alias("change"),
        (lead.isNotNull().cast("decimal(18,0)") - before.isNotNull().cast("decimal(18,0)")).cast("decimal(18,0)").alias("known"),
    )
    changes = steps.groupBy("employer_id", _calendar_month().alias("month")).agg(
        _times_hires("change").alias("change"), _times_hires("known").alias("known")
    )
    so_far = Window.partitionBy("employer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "employer_id", "month", F.when(F.sum("known").over(so_far) > 0, F.try_sum("change").over(so_far)).try_cast(TOTAL).alias("lead")
    )
    ahead = F.when(F.col("lead") > 0, F.col("month"))
    return totals.groupBy("employer_id").agg(
        F.min(ahead).alias("break_even_month"),
        F.min_by("lead", ahead).alias("break_even_lead_gbp"),
        F.max_by("lead", "month").alias("final_lead_gbp"),
    )
