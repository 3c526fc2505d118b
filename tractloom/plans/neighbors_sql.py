"""DuckDB reference queries for the tract adjacency jobs."""

from tractloom.plans.inputs_sql import ESTIMATE_VIEWS, vertex_views

_NEIGHBOR_VIEWS = f"""{vertex_views('tract_shapes', 'geoid')},
neighbors AS (
    SELECT a.geoid AS a, b.geoid AS b, sum(a.feet) AS feet
    FROM edges a JOIN edges b USING (segment) WHERE a.geoid <> b.geoid AND a.feet > 0 GROUP BY ALL
)"""

SHARED_BORDERS = f"""
WITH {_NEIGHBOR_VIEWS},
touching AS (
    SELECT DISTINCT p.geoid AS a, q.geoid AS b FROM vertices p JOIN vertices q USING (lon, lat)
    WHERE p.geoid < q.geoid
)
SELECT a AS geoid_a, b AS geoid_b, coalesce(feet, 0) AS shared_ft FROM touching LEFT JOIN neighbors USING (a, b)
"""

SMOOTHED_RENTS = f"""
WITH {ESTIMATE_VIEWS}, {_NEIGHBOR_VIEWS}
SELECT a AS geoid, year, max(rent) FILTER (a = b) AS own_rent, count(*)::INT AS n_rents,
       median(rent) AS smoothed_rent
FROM (SELECT a, b FROM neighbors UNION SELECT geoid, geoid FROM tract_shapes) JOIN rents ON rents.geoid = b
GROUP BY a, year
"""

RENT_AUTOCORRELATION = f"""
WITH {ESTIMATE_VIEWS}, {_NEIGHBOR_VIEWS},
centred AS (
    SELECT geoid, statefp AS state, year, rent, rent - avg(rent) OVER (PARTITION BY statefp, year) AS d
    FROM rents JOIN (SELECT DISTINCT geoid, statefp FROM tract_shapes) USING (geoid)
), singles AS (
    SELECT state, year, count(*) AS n_tracts, CASE WHEN min(rent) < max(rent) THEN sum(d * d) END AS squares
    FROM centred GROUP BY state, year
), pairs AS (
    SELECT p.state, p.year, count(*) AS n, sum(p.d * q.d) AS products
    FROM neighbors JOIN centred p ON p.geoid = a
    JOIN centred q ON q.geoid = b AND q.state = p.state AND q.year = p.year WHERE a < b GROUP BY ALL
)
SELECT state, year, n_tracts, coalesce(n, 0) AS n_pairs, n_tracts / n * products / squares AS morans_i
FROM singles LEFT JOIN pairs USING (state, year)
"""

HIGH_RENT_REGIONS = f"""
WITH RECURSIVE {ESTIMATE_VIEWS}, {_NEIGHBOR_VIEWS},
expensive AS (
    SELECT geoid, rent FROM rents WHERE year = 2023 AND geoid IN (SELECT geoid FROM tract_shapes)
    QUALIFY 4 * count(*) OVER (ORDER BY rent) >= 3 * count(*) OVER ()
), links AS MATERIALIZED (
    SELECT a, b FROM neighbors WHERE a IN (SELECT geoid FROM expensive) AND b IN (SELECT geoid FROM expensive)
), reached(geoid, origin) AS (
    SELECT geoid, geoid FROM expensive UNION SELECT b, origin FROM reached JOIN links ON a = geoid WHERE origin < b
)
SELECT geoid, region_id, count(*) OVER (PARTITION BY region_id) AS n_tracts,
       median(rent) OVER (PARTITION BY region_id) AS region_rent
FROM expensive JOIN (SELECT geoid, min(origin) AS region_id FROM reached GROUP BY geoid) USING (geoid)
"""
