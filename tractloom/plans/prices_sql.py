"""DuckDB reference queries for the price index jobs."""

from tractloom.plans.inputs_sql import ESTIMATE_VIEWS, PRICE_FILE_VIEWS, number

INDEX_FILE_FAULTS = f"""
WITH {PRICE_FILE_VIEWS},
needed AS (SELECT file_name, unnest(list_append(range(2009, 2024), 2025)) AS year FROM price_files),
found AS (
    SELECT file_name, year, count(line_no) AS n_lines, count(*) FILTER (cpi > 0) AS n_sound
    FROM needed LEFT JOIN price_lines USING (file_name, year) GROUP BY ALL
)
SELECT file_name, bool_or(year = 2025 AND n_lines > 0) AS has_base,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (n_lines = 0), '') AS missing_years,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (n_lines > 1), '') AS repeated_years,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (n_sound < n_lines), '') AS bad_years,
       bool_and(n_lines = 1 AND n_sound = 1) AS usable
FROM found GROUP BY file_name
"""

CONSTANT_DOLLAR_RENTS = f"""
WITH {ESTIMATE_VIEWS}
SELECT DISTINCT estimate_id, state || county || tract AS geoid, year,
       {number('e.rent')} AS rent, {number('e.rent')} * factor AS rent_adj
FROM survey_estimates e JOIN factors USING (year)
"""

ANNUAL_PRICE_LEVELS = """
SELECT state, year, count(*)::INT AS n_months, avg(cpi) AS cpi, count(*) = 12 AS is_final
FROM (
    SELECT * FROM price_readings WHERE month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY state, year, month ORDER BY released_at DESC, reading_id DESC) = 1
)
WHERE cpi > 0 AND isfinite(cpi) GROUP BY state, year
"""

REGIONAL_CONSTANT_RENTS = f"""
WITH {ESTIMATE_VIEWS}, levels AS ({ANNUAL_PRICE_LEVELS}),
series AS (
    SELECT state, y.year, base.cpi / y.cpi AS factor
    FROM levels y JOIN levels base USING (state) WHERE base.year = 2025
)
SELECT geoid, r.year, coalesce(own.state, '00') AS series, rent * coalesce(own.factor, nation.factor) AS rent_adj
FROM rents r LEFT JOIN series own ON own.state = r.state AND own.year = r.year
LEFT JOIN series nation ON nation.state = '00' AND nation.year = r.year
WHERE r.year BETWEEN 2009 AND 2023
"""
