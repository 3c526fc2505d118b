"""DuckDB SQL for yearly district statistics."""

from tractloom.plans.inputs_sql import ESTIMATE_VIEWS, number, positive

DISTRICT_YEAR_MEDIANS = f"""
WITH {ESTIMATE_VIEWS}
SELECT district_code, district_name, year, count(*) AS n_tracts, median({number('rent')}) AS median_rent
FROM current_rows JOIN (SELECT DISTINCT * FROM district_members) USING (geoid)
WHERE district_code IS NOT NULL AND district_name IS NOT NULL GROUP BY ALL
"""

DISTRICT_RENT_LISTS = f"""
WITH {ESTIMATE_VIEWS}
SELECT district_code, year, list(rent) AS rents FROM rents JOIN members USING (geoid) GROUP BY ALL
"""

DISTRICT_RENTS_WITH_MARGINS = f"""
WITH {ESTIMATE_VIEWS},
counted AS (
    SELECT district_code, year, {positive('rent')} * factor AS r, {positive('rent_moe')} * factor AS m
    FROM current_rows JOIN members USING (geoid) JOIN factors USING (year) WHERE r IS NOT NULL AND m IS NOT NULL
)
SELECT district_code, year, count(*) AS n_tracts, median(r) AS median_rent, list([r, m]) AS rents_and_margins
FROM counted GROUP BY ALL
"""

MARKER_IMPACT = f"""
WITH {ESTIMATE_VIEWS}
SELECT district_code, year, count(*) FILTER (v < 0) AS n_markers, count(*) FILTER (v > 0) AS n_rents,
       median(v) AS raw_median, median(v) FILTER (v > 0) AS masked_median
FROM (SELECT *, {number('rent')} AS v FROM current_rows) JOIN members USING (geoid)
GROUP BY district_code, year HAVING n_markers > 0
"""

RENTER_WEIGHTED_MEDIANS = f"""
WITH {ESTIMATE_VIEWS},
counted AS (
    SELECT district_code, year, {positive('rent')} AS r, {positive('renters')} AS w
    FROM current_rows JOIN members USING (geoid) WHERE r IS NOT NULL AND w IS NOT NULL
), running AS (
    SELECT *, sum(w) OVER (PARTITION BY district_code, year ORDER BY r) AS so_far,
           sum(w) OVER (PARTITION BY district_code, year) AS total
    FROM counted
)
SELECT district_code, year, count(*) AS n_tracts, sum(w) AS total_renters,
       min(r) FILTER (so_far >= total / 2) AS weighted_median
FROM running GROUP BY district_code, year
"""

POOLED_BRACKET_MEDIANS = f"""
WITH {ESTIMATE_VIEWS},
counts AS (
    SELECT district_code, year, unnest(brackets) AS n,
           unnest([0, 500, 750, 1000, 1250, 1500, 2000, 3000]) AS low,
           unnest([500, 250, 250, 250, 250, 500, 1000, 0]) AS width
    FROM current_rows JOIN members USING (geoid)
    WHERE len(brackets) = 8 AND list_count(brackets) = 8 AND list_min(brackets) >= 0
), pooled AS (
    SELECT district_code, year, low, width, sum(n) AS held,
           sum(sum(n)) OVER (PARTITION BY district_code, year ORDER BY low) AS so_far,
           (sum(sum(n)) OVER (PARTITION BY district_code, year))::BIGINT AS households
    FROM counts GROUP BY district_code, year, low, width
)
SELECT district_code, year, households, low + width * (households / 2 - (so_far - held)) / held AS median_rent,
       low = 3000 AS top_coded
FROM pooled WHERE so_far >= households / 2 AND so_far - held < households / 2
"""

MEASURE_MEDIANS = f"""
WITH {ESTIMATE_VIEWS},
texts AS (
    SELECT geoid, year, unnest(['rent', 'income', 'renters', 'rooms', 'year_built']) AS measure,
           unnest([rent, income, renters, rooms, year_built]) AS raw
    FROM current_rows
)
SELECT district_code, year, measure, count(*) AS n_tracts,
       median(v) * CASE WHEN measure IN ('rent', 'income') THEN factor ELSE 1 END AS median_value
FROM (SELECT *, {number('raw')} AS v FROM texts) JOIN members USING (geoid) JOIN factors USING (year)
WHERE v > 0 GROUP BY district_code, year, measure, factor
"""

RENT_BURDENS = f"""
WITH {ESTIMATE_VIEWS}
SELECT district_code, year, count(*) AS n_tracts, median(12 * r / i) AS median_burden,
       count(*) FILTER (40 * r > i) AS n_burdened
FROM (SELECT *, {number('rent')} AS r, {number('income')} AS i FROM current_rows) JOIN members USING (geoid)
WHERE r > 0 AND i > 0 GROUP BY district_code, year
"""
