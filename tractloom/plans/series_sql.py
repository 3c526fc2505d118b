"""Equivalent DuckDB queries for the rent time series jobs."""

from tractloom.plans.inputs_sql import ESTIMATE_VIEWS, positive, year_columns_sql

RENTS_BY_YEAR = f"""
WITH {ESTIMATE_VIEWS},
versions AS (
    SELECT DISTINCT estimate_id, state || county || tract AS geoid, year, {positive('rent')} AS v
    FROM survey_estimates
)
SELECT geoid, {year_columns_sql('avg(v * factor)')}
FROM versions JOIN factors USING (year) WHERE geoid IS NOT NULL AND v IS NOT NULL GROUP BY geoid
"""

YEARLY_CHANGES = f"""
WITH {ESTIMATE_VIEWS}
SELECT r.geoid, r.year, r.real_rent, r.real_rent / earlier.real_rent AS year_ratio,
       r.real_rent / arg_min(r.real_rent, r.year) OVER (PARTITION BY r.geoid) AS first_ratio
FROM real_rents r LEFT JOIN real_rents earlier ON earlier.geoid = r.geoid AND earlier.year = r.year - 1
"""

GAPLESS_SERIES = f"""
WITH {ESTIMATE_VIEWS},
calendar AS (SELECT geoid, unnest(range(min(year), max(year) + 1))::INT AS year FROM real_rents GROUP BY geoid)
SELECT c.geoid, c.year,
       a.real_rent + (b.real_rent - a.real_rent) * (c.year - a.year) / greatest(b.year - a.year, 1) AS real_rent,
       a.year < c.year AS filled
FROM calendar c ASOF JOIN real_rents a ON a.geoid = c.geoid AND a.year <= c.year
ASOF JOIN real_rents b ON b.geoid = c.geoid AND b.year >= c.year
"""

RENT_TRENDS = f"""
WITH {ESTIMATE_VIEWS}
SELECT geoid, count(*)::INT AS n_years, exp(covar_pop(ln(real_rent), year) / var_pop(year)) AS yearly_factor,
       exp(avg(ln(real_rent))) * pow(yearly_factor, 2023 - avg(year)) AS fitted_2023
FROM real_rents GROUP BY geoid HAVING n_years >= 3
"""

FASTEST_RISING_TRACTS = f"""
WITH {ESTIMATE_VIEWS}
SELECT b.state, b.county,
       (row_number() OVER (PARTITION BY b.state, b.county ORDER BY b.rent / a.rent DESC, geoid))::INT AS place,
       geoid, b.real_rent / a.real_rent AS real_ratio
FROM real_rents a JOIN real_rents b USING (geoid) WHERE a.year = 2009 AND b.year = 2023 QUALIFY place <= 10
"""

SIGNIFICANT_CHANGES = f"""
WITH {ESTIMATE_VIEWS},
measured AS (
    SELECT geoid, year, {positive('rent')} * factor AS r, {positive('rent_moe')} * factor AS m
    FROM current_rows JOIN factors USING (year) WHERE r IS NOT NULL AND m IS NOT NULL
)
SELECT geoid, a.r AS rent_2018, b.r AS rent_2023, sqrt(a.m * a.m + b.m * b.m) AS change_moe,
       CASE WHEN b.r - a.r > change_moe THEN 'up' WHEN a.r - b.r > change_moe THEN 'down'
            ELSE 'unclear' END AS verdict
FROM measured a JOIN measured b USING (geoid) WHERE a.year = 2018 AND b.year = 2023
"""
