"""Equivalent DuckDB queries for the zone geometry jobs."""

from tractloom.plans.inputs_sql import IN_CITY_COUNTIES, vertex_views

TRACTS_AS_ZONES = f"""
WITH {vertex_views('tract_shapes', 'geoid')},
city AS (SELECT DISTINCT geoid FROM tract_shapes WHERE statefp = '36' AND countyfp {IN_CITY_COUNTIES})
SELECT geoid AS nta_code, 'Tract ' || geoid AS nta_name, CASE WHEN count(x) > 0 THEN 2263 END AS srid,
       count(x)::INT AS n_vertices, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM city LEFT JOIN vertices USING (geoid) GROUP BY geoid
"""

ZONE_VERTICES_IN_DEGREES = f"""
WITH {vertex_views('zone_shapes', 'zone_id')}
SELECT zone_id, polygon_no, ring_no, vertex_no, lon, lat FROM vertices
"""

ZONE_MEASURES = f"""
WITH {vertex_views('zone_shapes', 'zone_id')},
triangles AS (
    SELECT *, ((x - x0) * (y2 - y0) - (x2 - x0) * (y - y0)) / 2 AS area
    FROM edges JOIN (SELECT zone_id, min(x) AS x0, min(y) AS y0 FROM edges GROUP BY ALL) USING (zone_id)
), weighted AS (
    SELECT *, area * sign(sum(area) OVER (PARTITION BY zone_id, polygon_no, ring_no))
                   * CASE WHEN ring_no = 1 THEN 1 ELSE -1 END AS mass
    FROM triangles
)
SELECT zone_id, sum(mass) AS area_sqft, sum(feet) AS perimeter_ft,
       sum(mass * (x0 + x + x2) / 3) / sum(mass) AS centroid_x,
       sum(mass * (y0 + y + y2) / 3) / sum(mass) AS centroid_y
FROM zone_shapes LEFT JOIN weighted USING (zone_id) GROUP BY zone_id
"""
