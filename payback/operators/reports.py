"""Reports over the monthly grid.

Every per-comparison report here is one aggregate over the wide grid of
:mod:`payback.operators.model`. The grid is already partitioned on
``comparison_id``, so these aggregates add no shuffle. Only the reports that regroup
comparisons by segment or rank them shuffle, and they do so on one row per
comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payback import schemas
from payback.functions.money import as_decimal, pence
from payback.operators import model

S, N = schemas.SPONSORED, schemas.BASELINE

# Per-comparison attributes carried by every grid row. They are constant
# within a comparison, so grouping by them as well as the key keeps the
# aggregates hash-based and shuffle-free.
SEGMENT = ("comparison_id", "s_employer_size", "n_rehire_cycle_months")


def _lead(col: str = "lead_c") -> Column:
    return F.col(col)


def _final(value: str) -> Column:
    """Value at the largest month_index of the comparison."""
    return F.max_by(value, "month_index")


def _money(units: Column) -> Column:
    """Whole pence (from the grid's integer columns) as decimal(18,2)."""
    return model.from_units(units, 2)


def per_comparison_outcome(wide: DataFrame, keys: Sequence[str] = model.KEY) -> DataFrame:
    """Break-even month and lead, and the final lead, one row per comparison.

    ``break_even_month`` is the first month whose lead is above zero (null if
    none); ``final_advantage`` is the lead at the largest month.
    """
    ahead_month = F.when(_lead() > F.lit(0), F.col("month_index"))
    return wide.groupBy(*keys).agg(
        F.min(ahead_month).alias("break_even_month"),
        _money(F.min_by(_lead(), ahead_month)).alias("break_even_advantage"),
        _money(_final("lead_c")).alias("final_advantage"),
    )


def headline_kpis(wide: DataFrame) -> DataFrame:
    """One headline row per comparison.

    Break-even month and lead, the lead in month 1, and the year-3 and year-5
    net of each arm, in a single aggregate over the grid.
    """
    ahead_month = F.when(_lead() > F.lit(0), F.col("month_index"))
    year = F.col("year_num")

    def year_net(arm: str, n: int) -> Column:
        return _money(model.net_total(arm, year == F.lit(n)))

    return wide.groupBy("comparison_id").agg(
        F.min(ahead_month).alias("break_even_month"),
        _money(F.min_by(_lead(), ahead_month)).alias("break_even_advantage"),
        _money(F.max(F.when(F.col("month_index") == F.lit(1), _lead()))).alias("month1_advantage"),
        year_net("s_", 3).alias("sponsorship_year3_net"),
        year_net("n_", 3).alias("no_sponsorship_year3_net"),
        year_net("s_", 5).alias("sponsorship_year5_net"),
        year_net("n_", 5).alias("no_sponsorship_year5_net"),
    )


def dashboard_extract(wide: DataFrame) -> DataFrame:
    """Headline figures plus the segment columns and final running totals."""
    ahead_month = F.when(_lead() > F.lit(0), F.col("month_index"))
    year = F.col("year_num")

    def year_net(arm: str, n: int) -> Column:
        return _money(model.net_total(arm, year == F.lit(n)))

    rows = wide.groupBy(*SEGMENT).agg(
        F.min(ahead_month).alias("break_even_month"),
        _money(F.min_by(_lead(), ahead_month)).alias("break_even_advantage"),
        _money(F.max(F.when(F.col("month_index") == F.lit(1), _lead()))).alias("month1_advantage"),
        year_net("s_", 3).alias("sponsorship_year3_net"),
        year_net("n_", 3).alias("no_sponsorship_year3_net"),
        year_net("s_", 5).alias("sponsorship_year5_net"),
        year_net("n_", 5).alias("no_sponsorship_year5_net"),
        _money(_final("s_cum_net_c")).alias("final_sponsorship_cum_net"),
        _money(_final("n_cum_net_c")).alias("final_no_sponsorship_cum_net"),
    )
    return rows.select(
        "comparison_id",
        F.col("s_employer_size").alias("employer_size"),
        F.col("n_rehire_cycle_months").alias("rehire_cycle_months"),
        *[c for c in rows.columns if c not in SEGMENT],
        F.col("break_even_month").isNotNull().alias("breaks_even"),
    )


def cost_components_by_year(wide: DataFrame) -> DataFrame:
    """Each arm's yearly cost split into skills charge, one-off fees and rehires.

    Sums run over the unrounded monthly costs and are rounded to pence at the end.
    """
    yearly = wide.groupBy("comparison_id", "year_num").agg(
        F.sum("s_cost_recurring_gbp").alias("s_skills"),
        F.sum("s_cost_one_off_gbp").alias("s_one_off"),
        F.sum("s_cost_gbp").alias("s_total"),
        F.sum("n_cost_gbp").alias("n_rehire"),
    )
    zero = F.lit(0)

    def money(c: Column) -> Column:
        return as_decimal(pence(c), 18, 2)

    arms = [
        F.struct(
            F.lit(S).alias("scenario_id"),
            money(F.col("s_skills")).alias("skills_charge_gbp"),
            money(F.col("s_one_off")).alias("one_off_fees_gbp"),
            money(zero).alias("rehire_cost_gbp"),
            money(F.col("s_total")).alias("total_cost_gbp"),
        ),
        F.struct(
            F.lit(N).alias("scenario_id"),
            money(zero).alias("skills_charge_gbp"),
            money(zero).alias("one_off_fees_gbp"),
            money(F.col("n_rehire")).alias("rehire_cost_gbp"),
            money(F.col("n_rehire")).alias("total_cost_gbp"),
        ),
    ]
    return yearly.select("comparison_id", "year_num", F.inline(F.array(*arms))).select(
        "comparison_id",
        "scenario_id",
        "year_num",
        "skills_charge_gbp",
        "one_off_fees_gbp",
        "rehire_cost_gbp",
        "total_cost_gbp",
    )


def annual_advantage_wide(wide: DataFrame) -> DataFrame:
    """Both arms' annual net side by side with sponsorship's lead per model year."""
    yearly = model.annual_wide(wide)
    return yearly.select(
        "comparison_id",
        "year_num",
        "year_start",
        F.col("s_net_gbp_year").alias("sponsorship_net_year"),
        F.col("n_net_gbp_year").alias("no_sponsorship_net_year"),
        as_decimal(F.col("s_net_gbp_year") - F.col("n_net_gbp_year"), 18, 2).alias("advantage_year"),
    )


def break_even_histogram(wide: DataFrame) -> DataFrame:
    """Number of comparisons breaking even in each month; null month counts those that never do."""
    outcome = wide.groupBy("comparison_id").agg(
        F.min(F.when(_lead() > F.lit(0), F.col("month_index"))).alias("month_index")
    )
    return outcome.groupBy("month_index").agg(F.count(F.lit(1)).alias("n_comparisons"))


def break_even_by_segment(wide: DataFrame) -> DataFrame:
    """Break-even rate and mean break-even month by sponsored size and baseline cycle."""
    outcome = wide.groupBy(*SEGMENT).agg(
        F.min(F.when(_lead() > F.lit(0), F.col("month_index"))).alias("break_even_month"),
    )
    segments = outcome.groupBy(
        F.col("s_employer_size").alias("employer_size"), F.col("n_rehire_cycle_months").alias("rehire_cycle_months")
    ).agg(
        F.count(F.lit(1)).alias("n_comparisons"),
        F.count("break_even_month").alias("n_break_even"),
        F.avg("break_even_month").alias("avg_break_even_month"),
    )
    return segments.select(
        "employer_size",
        "rehire_cycle_months",
        "n_comparisons",
        "n_break_even",
        (F.col("n_break_even") / F.col("n_comparisons")).cast("double").alias("share_break_even"),
        F.col("avg_break_even_month").cast("double").alias("avg_break_even_month"),
    )


def cumulative_trough(wide: DataFrame) -> DataFrame:
    """Lowest running total of each arm and the earliest month it is reached.

    ``min`` over (running total, month) structs breaks ties towards the earlier
    month. The grid arrives sorted by comparison and month from the window, so
    the sort-based aggregate this needs adds no sort of its own.
    """

    def trough(arm: str) -> Column:
        cum = F.col(f"{arm}cum_net_c")
        return F.min(F.when(cum.isNotNull(), F.struct(cum.alias("cum"), F.col("month_index").alias("month"))))

    rows = wide.groupBy("comparison_id").agg(trough("s_").alias("s"), trough("n_").alias("n"))
    arms = [
        F.struct(
            F.lit(S).alias("scenario_id"),
            _money(F.col("s.cum")).alias("trough_cum_net_gbp"),
            F.col("s.month").alias("trough_month_index"),
        ),
        F.struct(
            F.lit(N).alias("scenario_id"),
            _money(F.col("n.cum")).alias("trough_cum_net_gbp"),
            F.col("n.month").alias("trough_month_index"),
        ),
    ]
    return rows.select("comparison_id", F.inline(F.array(*arms)))


def lead_reversals(wide: DataFrame) -> DataFrame:
    """For comparisons that break even, how often the lead is lost afterwards.

    A running flag marks the months at or after the first lead; it shares the
    running-total window's partitioning and order.
    """
    running = (
        Window.partitionBy("comparison_id")
        .orderBy("month_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = wide.withColumn("has_led", F.max((_lead() > F.lit(0)).cast("int")).over(running) == F.lit(1))
    behind_after = F.col("has_led") & (_lead() <= F.lit(0))
    rows = flagged.groupBy("comparison_id").agg(
        F.min(F.when(_lead() > F.lit(0), F.col("month_index"))).alias("break_even_month"),
        F.count(F.when(behind_after, F.lit(1))).alias("n_months_behind_after"),
        F.max(F.when(behind_after, F.col("month_index"))).alias("last_month_behind"),
        _money(_final("lead_c")).alias("final_advantage"),
    )
    return rows.where(F.col("break_even_month").isNotNull())


def months_in_lead(wide: DataFrame) -> DataFrame:
    """Months sponsorship is ahead, behind, level or unknown, per comparison."""
    lead = _lead()
    return wide.groupBy("comparison_id").agg(
        F.count(F.when(lead > F.lit(0), F.lit(1))).alias("n_ahead"),
        F.count(F.when(lead < F.lit(0), F.lit(1))).alias("n_behind"),
        F.count(F.when(lead == F.lit(0), F.lit(1))).alias("n_level"),
        F.count(F.when(lead.isNull(), F.lit(1))).alias("n_unknown"),
    )


def final_advantage(wide: DataFrame) -> DataFrame:
    """Lead at the largest month per comparison, with the sponsored arm's size."""
    rows = wide.groupBy("comparison_id", "s_employer_size").agg(
        _money(_final("lead_c")).alias("final_advantage"),
    )
    return rows.withColumnRenamed("s_employer_size", "employer_size")


def top_k_advantage(wide: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` comparisons with the largest final lead, ties to the smaller id.

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps its best ``k``
    rows and only those meet in the final merge. The rank window then runs on
    at most ``k`` rows.
    """
    finals = final_advantage(wide).where(F.col("final_advantage").isNotNull())
    best = finals.orderBy(F.col("final_advantage").desc(), F.col("comparison_id").asc()).limit(k)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("final_advantage").desc(), F.col("comparison_id").asc())),
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "comparison_id", "final_advantage")


def fee_exposure_by_size(wide: DataFrame) -> DataFrame:
    """Total sponsored-arm cost and fee coverage by the sponsored arm's employer size."""
    per_comparison = wide.groupBy("comparison_id", F.col("s_employer_size").alias("employer_size")).agg(
        (
            F.max(F.col("licence_fee_gbp").isNotNull().cast("int"))
            * F.max(F.col("skills_charge_gbp").isNotNull().cast("int"))
            * F.max(F.col("visa_cost_gbp").isNotNull().cast("int"))
        ).alias("has_fees"),
        F.sum("s_cost_gbp").alias("cost"),
    )
    groups = per_comparison.groupBy("employer_size").agg(
        F.count(F.lit(1)).alias("n_comparisons"),
        F.sum("has_fees").cast("long").alias("n_with_fees"),
        F.sum("cost").alias("cost"),
    )
    return groups.select(
        "employer_size",
        "n_comparisons",
        "n_with_fees",
        as_decimal(pence(F.col("cost")), 20, 2).alias("total_sponsored_cost_gbp"),
    )


def advantage_quantiles(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the final lead by sponsored size.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a dominant size never gathers its values into one task. With
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    finals = final_advantage(wide).where(F.col("final_advantage").isNotNull())
    groups = finals.groupBy("employer_size").agg(
        F.count(F.lit(1)).alias("n_comparisons"),
        F.percentile_approx(
            F.col("final_advantage").cast("double"), [0.1, 0.5, 0.9], accuracy
        ).alias("q"),
    )
    return groups.select(
        "employer_size",
        "n_comparisons",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def comparison_payback_summary(wide: DataFrame) -> DataFrame:
    """Horizon totals per comparison and arm: benefit, cost and net, for budgeting.

    Benefit and net sum the pence-rounded monthly values; cost sums the
    unrounded monthly costs and is rounded to pence at the end. Sums skip
    nulls and are null when every month is null.
    """
    totals = wide.groupBy("comparison_id").agg(
        F.sum("s_benefit_gbp").alias("s_benefit"),
        F.sum("s_cost_gbp").alias("s_cost"),
        F.sum("s_net_gbp").alias("s_net"),
        F.sum("n_benefit_gbp").alias("n_benefit"),
        F.sum("n_cost_gbp").alias("n_cost"),
        F.sum("n_net_gbp").alias("n_net"),
        F.count(F.lit(1)).alias("n_months"),
    )

    def arm(label: str, prefix: str) -> Column:
        return F.struct(
            F.lit(label).alias("scenario_id"),
            as_decimal(F.col(f"{prefix}benefit"), 20, 2).alias("total_benefit_gbp"),
            as_decimal(pence(F.col(f"{prefix}cost")), 20, 2).alias("total_cost_gbp"),
            as_decimal(F.col(f"{prefix}net"), 20, 2).alias("total_net_gbp"),
        )

    return totals.select("comparison_id", "n_months", F.inline(F.array(arm(S, "s_"), arm(N, "n_")))).select(
        "comparison_id", "scenario_id", "n_months", "total_benefit_gbp", "total_cost_gbp", "total_net_gbp"
    )


def retention_impact(scenarios: DataFrame, periods: DataFrame) -> DataFrame:
    """Hires that a sponsored worker who stays for the whole calendar saves each comparison.

    The baseline hires in the first month and after every cycle. Hires are counted once for each
    distinct cycle, of which there are few, and joined to the comparisons.
    """
    cycle = F.nullif(F.abs(F.col("n_rehire_cycle_months").cast("long")), F.lit(0))
    cycles = model.resolve_arms(scenarios).select("comparison_id", cycle.alias("cycle"))
    hires = F.count(F.when((F.col("month_index") - F.lit(1)) % F.col("cycle") == F.lit(0), F.lit(1)))
    known = cycles.select("cycle").where(F.col("cycle").isNotNull()).distinct()
    counted = known.crossJoin(periods.select("month_index")).groupBy("cycle").agg(hires.cast("int").alias("hires"), F.count("*").alias("months"))
    ratio = F.round(F.col("months").cast("decimal(12,0)") / F.col("cycle").cast("decimal(12,0)"), 2)
    return cycles.join(counted, "cycle", "left").select(
        "comparison_id",
        F.col("hires").alias("baseline_hires"),
        F.when(F.col("hires").isNotNull(), F.greatest(F.col("hires") - F.lit(1), F.lit(0))).alias("hires_avoided"),
        ratio.cast("decimal(12,2)").alias("retention_ratio"),
    )
