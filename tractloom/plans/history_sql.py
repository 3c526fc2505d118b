"""DuckDB SQL equivalents of the jobs that process stored responses."""

from tractloom.plans.inputs_sql import RESPONSE_VIEWS

RESPONSE_VERDICTS = f"""
WITH {RESPONSE_VIEWS}
SELECT response_id, verdict, CASE WHEN verdict = 'usable' THEN len(cells) - 1 END::INT AS n_rows,
       CASE WHEN verdict <> 'usable' THEN left(body, 500) END AS excerpt
FROM responses
"""

YEAR_COVERAGE = f"""
WITH {RESPONSE_VIEWS},
wanted AS (SELECT state, unnest(range(2009, 2024))::INT AS year FROM (SELECT DISTINCT state FROM responses))
SELECT state, year, count(DISTINCT page) AS n_pages, count(DISTINCT page) FILTER (verdict = 'usable') AS n_loaded,
       CASE WHEN n_pages = 0 THEN 'not_requested' WHEN n_loaded = 0 THEN 'unavailable'
            WHEN n_loaded < n_pages THEN 'partial' ELSE 'complete' END AS coverage
FROM wanted LEFT JOIN responses USING (state, year) GROUP BY state, year
"""

RESUMED_HISTORY_TOTALS = f"""
WITH {RESPONSE_VIEWS}
SELECT state, year, count(*) AS n_rows, count(*) FILTER (rent > 0) AS n_rents,
       coalesce(sum(rent) FILTER (rent > 0), 0) AS rent_sum, CASE WHEN year <= 2015 THEN 1 ELSE 2 END AS run_no
FROM observations WHERE is_newest AND year BETWEEN 2009 AND 2023 GROUP BY state, year
"""

REFETCH_CHANGES = f"""
WITH {RESPONSE_VIEWS},
listed AS (
    SELECT year, state, page, geoid, is_newest, max(rent) AS rent FROM observations
    WHERE is_oldest <> is_newest AND geoid IS NOT NULL GROUP BY ALL
)
SELECT year, state, page, geoid,
       CASE WHEN a.is_newest IS NULL THEN 'added' WHEN b.is_newest IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS outcome,
       a.rent AS old_rent, b.rent AS new_rent
FROM (FROM listed WHERE NOT is_newest) a FULL JOIN (FROM listed WHERE is_newest) b USING (year, state, page, geoid)
WHERE outcome <> 'revised' OR a.rent IS DISTINCT FROM b.rent
"""
