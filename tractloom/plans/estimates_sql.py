"""DuckDB SQL equivalents of the jobs that process raw estimate rows."""

from tractloom.plans.inputs_sql import (
    ESTIMATE_VIEWS,
    IN_CITY_COUNTIES,
    number,
    positive,
)

CLEAN_OBSERVATIONS = f"""
SELECT estimate_id, state || county || tract AS geoid, year,
       {number('e.rent')} AS rent, {positive('e.rent')} AS masked_rent
FROM survey_estimates e WHERE state = '36' AND county {IN_CITY_COUNTIES}
"""

MEASURE_QUALITY = f"""
WITH texts AS (
    SELECT state, year, unnest(['rent', 'rent_moe', 'income', 'renters', 'rooms', 'year_built']) AS measure,
           unnest([rent, rent_moe, income, renters, rooms, year_built]) AS raw
    FROM (SELECT DISTINCT * FROM survey_estimates)
)
SELECT state, year, measure, count(*) - count(raw) AS n_null, count(raw) - count(v) AS n_junk,
       count(*) FILTER (v < 0) AS n_marker, count(*) FILTER (v = 0) AS n_zero,
       count(*) FILTER (v > 0) AS n_positive,
       min(v) FILTER (v > 0) AS min_value, max(v) FILTER (v > 0) AS max_value
FROM (SELECT *, {number('raw')} AS v FROM texts) GROUP BY state, year, measure
"""

CURRENT_ESTIMATES = f"""
WITH {ESTIMATE_VIEWS}
SELECT geoid, year, estimate_id, {number('rent')} AS rent FROM current_rows
"""

EXACT_TRACT_COVERAGE = f"""
SELECT state, year, count(*) AS n_rows, count(DISTINCT state || county || tract) AS n_tracts
FROM survey_estimates WHERE state || county || tract IS NOT NULL AND {number('rent')} > 0
GROUP BY CUBE (state, year)
"""
