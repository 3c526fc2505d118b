"""DuckDB reference queries for the tract boundary jobs."""

from tractloom.plans.inputs_sql import number, vertex_views

BROKEN_ATTRIBUTE_RULES = f"""
WITH coded AS (
    SELECT *, coalesce(regexp_full_match(tractce, '[0-9]{{6}}')
                       AND try_cast(tractce AS INT) BETWEEN 100 AND 998999, false) AS sound_code
    FROM tract_shapes
), checks AS (
    SELECT geoid, unnest(map_entries(MAP {{
        'geoid': geoid = statefp || countyfp || tractce,
        'tract_code': sound_code,
        'name': NOT sound_code OR name = ltrim(tractce[1:4], '0')
                || CASE WHEN tractce[5:6] = '00' THEN '' ELSE '.' || tractce[5:6] END,
        'feature_class': mtfcc = 'G5020',
        'status': funcstat = 'S',
        'area': aland BETWEEN 0 AND 9999999 AND awater BETWEEN 0 AND 9999999,
        'internal_point': abs({number('intptlat')}) <= 90 AND abs({number('intptlon')}) <= 180
    }})) AS result FROM coded
)
SELECT DISTINCT geoid, result.key AS broken_rule FROM checks WHERE NOT coalesce(result.value, false)
"""

PROJECTED_TRACT_VERTICES = f"""
WITH {vertex_views('tract_shapes', 'geoid')}
SELECT geoid, polygon_no, ring_no, vertex_no, x, y FROM vertices
"""
