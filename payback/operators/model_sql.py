"""The model stated as plain SQL over the ``scenarios``, ``fees`` and ``periods`` tables.

These statements say what the model's queries return in a form a second
engine (DuckDB) can run over the same tables, so the Spark plans can be
checked against an independent evaluation. Division is done in double and
rounded to the same scale as the Spark decimals; compounding is in double and
rounded to 6 places before pence, as in the model.
"""

# Shared prefix: the wide monthly grid of every comparison, both arms per row.
MONTHLY_GRID_CTE = """
WITH arm_rows AS (
    SELECT DISTINCT comparison_id, scenario_id, employer_size, rehire_cycle_months,
           base_value_add_year1_gbp, growth_rate_yearly, loyalty_saving_yearly_gbp,
           recruitment_cost_per_hire_gbp, training_cost_per_hire_gbp
    FROM scenarios
    WHERE scenario_id IN ('sponsorship', 'no_sponsorship')
),
arms AS (
    SELECT comparison_id, scenario_id,
           MIN(employer_size) AS employer_size,
           MIN(rehire_cycle_months) AS rehire_cycle_months,
           MIN(base_value_add_year1_gbp) AS base,
           MIN(growth_rate_yearly) AS growth,
           MIN(loyalty_saving_yearly_gbp) AS loyalty,
           MIN(recruitment_cost_per_hire_gbp) AS recruitment,
           MIN(training_cost_per_hire_gbp) AS training
    FROM arm_rows
    GROUP BY comparison_id, scenario_id
    HAVING COUNT(*) = 1
),
fee_schedule AS (
    SELECT employer_size,
           MAX(CASE WHEN fee_type = 'licence_fee' THEN amount_gbp END) AS licence,
           MAX(CASE WHEN fee_type = 'immigration_skills_charge' THEN amount_gbp END) AS skills,
           MAX(CASE WHEN fee_type = 'visa_cost_employer_contrib' THEN amount_gbp END) AS visa
    FROM fees
    GROUP BY employer_size
),
inputs AS (
    SELECT c.comparison_id,
           s.employer_size AS s_size,
           CAST(ROUND(CAST(s.base AS DOUBLE) / 12, 6) AS DECIMAL(18, 6)) AS s_b,
           CAST(ROUND(CAST(s.growth AS DOUBLE) / 12, 10) AS DECIMAL(18, 10)) AS s_g,
           CAST(ROUND(CAST(s.loyalty AS DOUBLE) / 12, 6) AS DECIMAL(18, 6)) AS s_l,
           n.rehire_cycle_months AS n_cycle,
           CAST(ROUND(CAST(n.base AS DOUBLE) / 12, 6) AS DECIMAL(18, 6)) AS n_b,
           n.recruitment + n.training AS n_hire,
           f.licence, f.skills, f.visa
    FROM (SELECT DISTINCT comparison_id FROM scenarios) c
    LEFT JOIN arms s ON s.comparison_id = c.comparison_id AND s.scenario_id = 'sponsorship'
    LEFT JOIN arms n ON n.comparison_id = c.comparison_id AND n.scenario_id = 'no_sponsorship'
    LEFT JOIN fee_schedule f ON f.employer_size = s.employer_size
),
series AS (
    SELECT i.comparison_id, i.s_size, i.n_cycle, p.month_index, p.period_start_date,
           CAST(FLOOR((p.month_index - 1) / 12) AS INTEGER) + 1 AS year_num,
           CAST(ROUND(CAST(CAST(i.s_b AS DOUBLE) * POWER(CAST(1 + i.s_g AS DOUBLE), p.month_index - 1)
                           + CAST(i.s_l AS DOUBLE) AS DECIMAL(24, 6)), 2) AS DECIMAL(18, 2)) AS s_benefit,
           CAST(ROUND(CAST(i.skills AS DOUBLE) / 12, 6) AS DECIMAL(18, 6)) AS s_recurring,
           CAST(CASE WHEN p.month_index = 1 THEN i.licence + i.visa ELSE 0 END AS DECIMAL(18, 6)) AS s_one_off,
           CAST(ROUND(i.n_b, 2) AS DECIMAL(18, 2)) AS n_benefit,
           CAST(CASE WHEN (p.month_index - 1) % NULLIF(ABS(i.n_cycle), 0) = 0 THEN i.n_hire ELSE 0 END
                AS DECIMAL(18, 6)) AS n_cost
    FROM inputs i CROSS JOIN periods p
),
nets AS (
    SELECT *, s_recurring + s_one_off AS s_cost,
           CAST(ROUND(s_benefit - (s_recurring + s_one_off), 2) AS DECIMAL(18, 2)) AS s_net,
           CAST(ROUND(n_benefit - n_cost, 2) AS DECIMAL(18, 2)) AS n_net
    FROM series
),
grid AS (
    SELECT *,
           CAST(SUM(s_net) OVER w AS DECIMAL(18, 2)) AS s_cum,
           CAST(SUM(n_net) OVER w AS DECIMAL(18, 2)) AS n_cum
    FROM nets
    WINDOW w AS (PARTITION BY comparison_id ORDER BY month_index ROWS UNBOUNDED PRECEDING)
),
wide AS (
    SELECT *, CAST(ROUND(s_cum - n_cum, 2) AS DECIMAL(18, 2)) AS lead FROM grid
)
"""

PARAMS_MONTHLY_SQL = """
SELECT comparison_id, scenario_id, employer_size, rehire_cycle_months,
       CAST(ROUND(CAST(base_value_add_year1_gbp AS DOUBLE) / 12, 6) AS DECIMAL(18, 6)) AS base_monthly_value,
       CAST(ROUND(CAST(growth_rate_yearly AS DOUBLE) / 12, 10) AS DECIMAL(18, 10)) AS growth_rate_monthly,
       CAST(ROUND(CAST(loyalty_saving_yearly_gbp AS DOUBLE) / 12, 6) AS DECIMAL(18, 6)) AS loyalty_saving_monthly
FROM scenarios
"""

FEE_LOOKUP_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, s_size AS employer_size, licence AS licence_fee_gbp,
       skills AS skills_charge_gbp, visa AS visa_cost_gbp
FROM inputs
"""

MONTHLY_NET_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, 'sponsorship' AS scenario_id, month_index, period_start_date, s_net AS net_gbp FROM wide
UNION ALL
SELECT comparison_id, 'no_sponsorship', month_index, period_start_date, n_net FROM wide
"""

MONTHLY_COSTS_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, 'sponsorship' AS scenario_id, month_index, period_start_date, s_cost AS cost_gbp FROM wide
UNION ALL
SELECT comparison_id, 'no_sponsorship', month_index, period_start_date, n_cost FROM wide
"""

MONTHLY_BENEFITS_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, 'sponsorship' AS scenario_id, month_index, period_start_date, s_benefit AS benefit_gbp FROM wide
UNION ALL
SELECT comparison_id, 'no_sponsorship', month_index, period_start_date, n_benefit FROM wide
"""

CUMULATIVE_NET_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, 'sponsorship' AS scenario_id, month_index, period_start_date,
       s_net AS net_gbp, s_cum AS cum_net_gbp FROM wide
UNION ALL
SELECT comparison_id, 'no_sponsorship', month_index, period_start_date, n_net, n_cum FROM wide
"""

CUMULATIVE_ADVANTAGE_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, month_index, period_start_date, s_cum AS sponsorship_cum_net,
       n_cum AS no_sponsorship_cum_net, lead AS sponsorship_minus_no
FROM wide
"""

BREAK_EVEN_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, month_index, period_start_date, lead AS sponsorship_minus_no
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY comparison_id ORDER BY month_index) AS rn
      FROM wide WHERE lead > 0)
WHERE rn = 1
"""

ANNUAL_SUMMARY_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, scenario_id, year_num, year_start, net_gbp_year FROM (
    SELECT comparison_id, 'sponsorship' AS scenario_id, year_num,
           STRFTIME(MIN(period_start_date), '%Y') || '-01-01' AS year_start,
           CAST(SUM(s_net) AS DECIMAL(18, 2)) AS net_gbp_year
    FROM wide GROUP BY comparison_id, year_num
    UNION ALL
    SELECT comparison_id, 'no_sponsorship', year_num,
           STRFTIME(MIN(period_start_date), '%Y') || '-01-01',
           CAST(SUM(n_net) AS DECIMAL(18, 2))
    FROM wide GROUP BY comparison_id, year_num
)
"""

HEADLINE_KPIS_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id,
       MIN(CASE WHEN lead > 0 THEN month_index END) AS break_even_month,
       ARG_MIN(lead, CASE WHEN lead > 0 THEN month_index END) AS break_even_advantage,
       MAX(CASE WHEN month_index = 1 THEN lead END) AS month1_advantage,
       CAST(SUM(CASE WHEN year_num = 3 THEN s_net END) AS DECIMAL(18, 2)) AS sponsorship_year3_net,
       CAST(SUM(CASE WHEN year_num = 3 THEN n_net END) AS DECIMAL(18, 2)) AS no_sponsorship_year3_net,
       CAST(SUM(CASE WHEN year_num = 5 THEN s_net END) AS DECIMAL(18, 2)) AS sponsorship_year5_net,
       CAST(SUM(CASE WHEN year_num = 5 THEN n_net END) AS DECIMAL(18, 2)) AS no_sponsorship_year5_net
FROM wide
GROUP BY comparison_id
"""

MONTHS_IN_LEAD_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id,
       COUNT(CASE WHEN lead > 0 THEN 1 END) AS n_ahead,
       COUNT(CASE WHEN lead < 0 THEN 1 END) AS n_behind,
       COUNT(CASE WHEN lead = 0 THEN 1 END) AS n_level,
       COUNT(CASE WHEN lead IS NULL THEN 1 END) AS n_unknown
FROM wide
GROUP BY comparison_id
"""

BREAK_EVEN_HISTOGRAM_SQL = MONTHLY_GRID_CTE + """
SELECT month_index, COUNT(*) AS n_comparisons
FROM (SELECT comparison_id, MIN(CASE WHEN lead > 0 THEN month_index END) AS month_index
      FROM wide GROUP BY comparison_id)
GROUP BY month_index
"""

COST_COMPONENTS_BY_YEAR_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, 'sponsorship' AS scenario_id, year_num,
       CAST(ROUND(SUM(s_recurring), 2) AS DECIMAL(18, 2)) AS skills_charge_gbp,
       CAST(ROUND(SUM(s_one_off), 2) AS DECIMAL(18, 2)) AS one_off_fees_gbp,
       CAST(0 AS DECIMAL(18, 2)) AS rehire_cost_gbp,
       CAST(ROUND(SUM(s_cost), 2) AS DECIMAL(18, 2)) AS total_cost_gbp
FROM wide GROUP BY comparison_id, year_num
UNION ALL
SELECT comparison_id, 'no_sponsorship', year_num, 0, 0,
       CAST(ROUND(SUM(n_cost), 2) AS DECIMAL(18, 2)), CAST(ROUND(SUM(n_cost), 2) AS DECIMAL(18, 2))
FROM wide GROUP BY comparison_id, year_num
"""

COMPARISON_PAYBACK_SUMMARY_SQL = MONTHLY_GRID_CTE + """
SELECT comparison_id, 'sponsorship' AS scenario_id, COUNT(*) AS n_months,
       CAST(SUM(s_benefit) AS DECIMAL(20, 2)) AS total_benefit_gbp,
       CAST(ROUND(SUM(s_cost), 2) AS DECIMAL(20, 2)) AS total_cost_gbp,
       CAST(SUM(s_net) AS DECIMAL(20, 2)) AS total_net_gbp
FROM wide GROUP BY comparison_id
UNION ALL
SELECT comparison_id, 'no_sponsorship', COUNT(*),
       CAST(SUM(n_benefit) AS DECIMAL(20, 2)),
       CAST(ROUND(SUM(n_cost), 2) AS DECIMAL(20, 2)),
       CAST(SUM(n_net) AS DECIMAL(20, 2))
FROM wide GROUP BY comparison_id
"""

RETENTION_IMPACT_SQL = """
WITH baseline AS (SELECT DISTINCT * FROM scenarios WHERE scenario_id = 'no_sponsorship'),
cycles AS (
    SELECT comparison_id, CASE WHEN count(*) = 1 THEN nullif(abs(max(rehire_cycle_months)), 0) END AS cycle
    FROM baseline GROUP BY comparison_id
),
counted AS (
    SELECT comparison_id, any_value(cycle) AS cycle, count(*) AS months,
           count(*) FILTER (WHERE (month_index - 1) % cycle = 0) AS hires
    FROM cycles CROSS JOIN periods WHERE cycle IS NOT NULL GROUP BY comparison_id
)
SELECT comparison_id, CAST(hires AS INT) AS baseline_hires, CAST(hires - 1 AS INT) AS hires_avoided,
       CAST(round(months / cycle, 2) AS DECIMAL(12, 2)) AS retention_ratio
FROM (SELECT DISTINCT comparison_id FROM scenarios) LEFT JOIN counted USING (comparison_id)
"""
