"""DuckDB reference queries for the rent distribution jobs."""

from tractloom.plans.inputs_sql import ESTIMATE_VIEWS

AREA_MEDIANS = f"""
WITH {ESTIMATE_VIEWS}
SELECT area_level, area_code, year, count(*) AS n_tracts, median(real_rent) AS median_rent
FROM (SELECT *, unnest(['county', 'state', 'all']) AS area_level,
             unnest([state || county, state, 'all']) AS area_code FROM real_rents)
GROUP BY ALL
"""

RENT_OUTLIERS = f"""
WITH {ESTIMATE_VIEWS},
gaps AS (SELECT *, ln(rent) - median(ln(rent)) OVER (PARTITION BY state, county, year) AS gap FROM rents),
spreads AS (SELECT *, median(abs(gap)) OVER (PARTITION BY state, county, year) AS spread FROM gaps)
SELECT geoid, year, rent, abs(gap) / nullif(spread, 0) AS score, CASE WHEN gap > 0 THEN 'high' ELSE 'low' END AS side
FROM spreads WHERE score > 5
"""

MAP_CLASSES = f"""
WITH {ESTIMATE_VIEWS},
pool AS (SELECT geoid, year, round_even(real_rent, 0) AS map_rent FROM real_rents),
ranked AS (
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY map_rent) - 1) // count(*) OVER ())::INT AS map_class FROM pool
)
SELECT *, max(map_rent) OVER (PARTITION BY map_class) AS class_top FROM ranked
"""

REAL_RENT_LISTS = f"""
WITH {ESTIMATE_VIEWS}
SELECT year, list(real_rent) AS rents FROM real_rents GROUP BY year
"""
