"""The model as SQL views over stored tables.

A DataFrame cannot outlive its session, so these views state the model as SQL text. They read the tables
``scenarios``, ``fees`` and ``periods`` of their database, give the same rows as the operators in
:mod:`payback.operators.model`, and follow every reload of the tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: One row for each comparison and month with both arms' amounts. Rows of an arm that differ leave it unknown, and
#: an amount beyond 16 digits leaves the running total unknown from that month on.
MODEL_GRID_SQL = """
WITH arm_rows AS (
    SELECT comparison_id, scenario_id,
           STRUCT(employer_size, rehire_cycle_months, base_value_add_year1_gbp AS base, growth_rate_yearly AS growth,
                  loyalty_saving_yearly_gbp AS loyalty, recruitment_cost_per_hire_gbp AS recruitment,
                  training_cost_per_hire_gbp AS training) AS assumptions
    FROM {db}.scenarios
),
extremes AS (
    SELECT comparison_id,
           MIN(assumptions) FILTER (WHERE scenario_id = 'sponsorship') AS s_min,
           MAX(assumptions) FILTER (WHERE scenario_id = 'sponsorship') AS s_max,
           MIN(assumptions) FILTER (WHERE scenario_id = 'no_sponsorship') AS n_min,
           MAX(assumptions) FILTER (WHERE scenario_id = 'no_sponsorship') AS n_max
    FROM arm_rows
    GROUP BY comparison_id
),
arms AS (
    SELECT comparison_id, IF(s_min <=> s_max, s_min, NULL) AS s, IF(n_min <=> n_max, n_min, NULL) AS n FROM extremes
),
fee_schedule AS (
    SELECT employer_size,
           MAX(amount_gbp) FILTER (WHERE fee_type = 'licence_fee') AS licence,
           MAX(amount_gbp) FILTER (WHERE fee_type = 'immigration_skills_charge') AS skills,
           MAX(amount_gbp) FILTER (WHERE fee_type = 'visa_cost_employer_contrib') AS visa
    FROM {db}.fees
    GROUP BY employer_size
),
monthly AS (
    SELECT comparison_id, month_index, period_start_date,
           CAST(s.base / 12.0BD AS DOUBLE) * POWER(CAST(1 + s.growth / 12.0BD AS DOUBLE), month_index - 1)
               + CAST(s.loyalty / 12.0BD AS DOUBLE) AS compound,
           CAST(skills / 12.0BD AS DECIMAL(18, 6)) + IF(month_index = 1, licence + visa, 0) AS s_cost,
           CAST(ROUND(n.base / 12.0BD, 2) AS DECIMAL(18, 2)) AS n_benefit,
           IF(TRY_MOD(month_index - 1, ABS(CAST(n.rehire_cycle_months AS BIGINT))) = 0, n.recruitment + n.training, 0) AS n_cost
    FROM arms LEFT JOIN fee_schedule ON fee_schedule.employer_size = arms.s.employer_size CROSS JOIN {db}.periods
),
amounts AS (
    SELECT comparison_id, month_index, period_start_date, compound,
           TRY_CAST(ROUND(TRY_CAST(compound AS DECIMAL(24, 6)), 2) AS DECIMAL(18, 2)) AS s_benefit,
           CAST(s_cost AS DECIMAL(18, 6)) AS s_cost, n_benefit, CAST(n_cost AS DECIMAL(18, 6)) AS n_cost
    FROM monthly
),
nets AS (
    SELECT *, compound IS NOT NULL AND s_benefit IS NULL AS beyond,
           TRY_CAST(ROUND(s_benefit - s_cost, 2) AS DECIMAL(18, 2)) AS s_net,
           TRY_CAST(ROUND(n_benefit - n_cost, 2) AS DECIMAL(18, 2)) AS n_net
    FROM amounts
)
SELECT comparison_id, month_index, period_start_date, s_benefit, s_cost, s_net, n_benefit, n_cost, n_net, beyond,
       IF(MAX(beyond) OVER months, NULL, TRY_CAST(TRY_SUM(s_net) OVER months AS DECIMAL(18, 2))) AS s_cum_net,
       TRY_CAST(TRY_SUM(n_net) OVER months AS DECIMAL(18, 2)) AS n_cum_net
FROM nets
WINDOW months AS (PARTITION BY comparison_id ORDER BY month_index ROWS UNBOUNDED PRECEDING)
"""


def _by_arm(**amounts: str) -> str:
    """A row for each arm; each amount is a column of the grid without its ``s_`` or ``n_``."""
    sponsored, baseline = (", ".join(f"{arm}{column}" for column in amounts.values()) for arm in ("s_", "n_"))
    stacked = f"STACK(2, 'sponsorship', {sponsored}, 'no_sponsorship', {baseline}) AS (scenario_id, {', '.join(amounts)})"
    return (
        f"SELECT comparison_id, scenario_id, month_index, period_start_date, {', '.join(amounts)} "
        f"FROM (SELECT comparison_id, month_index, period_start_date, {stacked} FROM {{db}}.model_grid)"
    )


PARAMS_MONTHLY_SQL = """
SELECT comparison_id, scenario_id, employer_size, rehire_cycle_months,
       CAST(base_value_add_year1_gbp / 12.0BD AS DECIMAL(18, 6)) AS base_monthly_value,
       CAST(growth_rate_yearly / 12.0BD AS DECIMAL(18, 10)) AS growth_rate_monthly,
       CAST(loyalty_saving_yearly_gbp / 12.0BD AS DECIMAL(18, 6)) AS loyalty_saving_monthly
FROM {db}.scenarios
"""

ANNUAL_SUMMARY_SQL = """
WITH years AS (
    SELECT comparison_id, CAST(FLOOR((month_index - 1) / 12) AS INT) + 1 AS year_num,
           DATE_FORMAT(MIN(period_start_date), 'yyyy-01-01') AS year_start,
           IF(MAX(beyond), NULL, TRY_CAST(TRY_SUM(s_net) AS DECIMAL(18, 2))) AS s_year,
           TRY_CAST(TRY_SUM(n_net) AS DECIMAL(18, 2)) AS n_year
    FROM {db}.model_grid
    GROUP BY comparison_id, CAST(FLOOR((month_index - 1) / 12) AS INT) + 1
)
SELECT comparison_id, scenario_id, year_num, year_start, net_gbp_year
FROM (
    SELECT comparison_id, year_num, year_start,
           STACK(2, 'sponsorship', s_year, 'no_sponsorship', n_year) AS (scenario_id, net_gbp_year)
    FROM years
)
"""

BREAK_EVEN_HINT_SQL = """
SELECT comparison_id, month_index, period_start_date, s_cum_net AS sponsorship_cum_net,
       n_cum_net AS no_sponsorship_cum_net, TRY_CAST(s_cum_net - n_cum_net AS DECIMAL(18, 2)) AS sponsorship_minus_no
FROM {db}.model_grid
"""

#: View names with their statements, in the order in which they can be created.
STORED_VIEWS = {
    "model_grid": MODEL_GRID_SQL,
    "v_params_monthly": PARAMS_MONTHLY_SQL,
    "v_monthly_benefits_step1": _by_arm(benefit_gbp="benefit"),
    "v_monthly_costs": _by_arm(cost_gbp="cost"),
    "v_monthly_net": _by_arm(net_gbp="net"),
    "v_annual_summary": ANNUAL_SUMMARY_SQL,
    "v_cumulative_net": _by_arm(net_gbp="net", cum_net_gbp="cum_net"),
    "v_break_even_hint": BREAK_EVEN_HINT_SQL,
}


def publish_stored_views(spark: SparkSession, database: str) -> None:
    """Create the seven model views, and the grid they share, in ``database``; replaces views of the same names.

    Other sessions of the same catalog can query them. With a metastore as catalog they outlive the application.
    """
    for name, statement in STORED_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {statement.format(db=f'`{database}`')}")
