"""DuckDB reference queries for the publishing jobs."""

from tractloom.plans.inputs_sql import (
    ESTIMATE_VIEWS,
    HAS_GEOMETRY,
    number,
    vertex_views,
    year_columns_sql,
)

_GEOMETRY_TYPE = f"""CASE WHEN NOT {HAS_GEOMETRY} THEN NULL WHEN len(geometry.polygons) = 1 THEN 'Polygon'
                          ELSE 'MultiPolygon' END"""

_ZONE_BBOX_VIEWS = f"""{vertex_views('zone_shapes', 'zone_id')},
boxes AS (
    SELECT zone_id, count(*) AS n, min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
    FROM vertices GROUP BY zone_id
)"""


def _tile_index_sql(normalized_coord: str) -> str:
    return f"least(greatest(floor({normalized_coord} * pow(2, zoom)), 0), pow(2, zoom) - 1)::INT"


def _tile_x_sql(lon: str) -> str:
    return _tile_index_sql(f"({lon} + 180) / 360")


def _tile_y_sql(lat: str) -> str:
    return _tile_index_sql(
        f"(1 - ln(tan(radians({lat})) + 1 / cos(radians({lat}))) / pi()) / 2"
    )


TRACT_FEATURES = f"""
WITH {ESTIMATE_VIEWS},
wide AS (SELECT geoid, {year_columns_sql('max(round_even(real_rent, 0))')} FROM real_rents GROUP BY geoid)
SELECT t.geoid AS nta_code, row_number() OVER (ORDER BY t.geoid) AS feature_no, 'Tract ' || t.geoid AS nta_name,
       {_GEOMETRY_TYPE} AS geometry_type,
       CASE WHEN {HAS_GEOMETRY} THEN len(flatten(flatten(geometry.polygons))) ELSE 0 END::INT AS n_vertices,
       wide.* EXCLUDE (geoid)
FROM (SELECT DISTINCT geoid, geometry FROM tract_shapes) t LEFT JOIN wide ON wide.geoid = t.geoid
"""

ZONE_FEATURES = f"""
WITH {_ZONE_BBOX_VIEWS}
SELECT zone_id, nta_code, nta_name, layer, {_GEOMETRY_TYPE} AS geometry_type,
       coalesce(n, 0)::INT AS n_vertices, west, south, east, north
FROM zone_shapes LEFT JOIN boxes USING (zone_id)
"""

DISTRICT_FEATURES = f"""
WITH {ESTIMATE_VIEWS},
spellings AS (
    SELECT district_code, district_name FROM district_members WHERE district_name IS NOT NULL
    GROUP BY district_code, district_name
    QUALIFY row_number() OVER (PARTITION BY district_code ORDER BY count(*) DESC, district_name) = 1
), medians AS (
    SELECT district_code, year, round_even(median(rent) * factor, 0) AS dollars
    FROM real_rents JOIN members USING (geoid) GROUP BY district_code, year, factor
)
SELECT district_code AS nta_code, district_name AS nta_name, {year_columns_sql('max(dollars)')}
FROM (SELECT DISTINCT district_code FROM members JOIN tract_shapes USING (geoid) WHERE {HAS_GEOMETRY})
LEFT JOIN spellings USING (district_code) LEFT JOIN medians USING (district_code)
GROUP BY district_code, district_name
"""

ZONE_TILES = f"""
WITH {_ZONE_BBOX_VIEWS},
zoomed AS (SELECT *, unnest(range(8, 15))::INT AS zoom FROM boxes),
strips AS (SELECT *, unnest(generate_series({_tile_x_sql('west')}, {_tile_x_sql('east')}))::INT AS tile_x FROM zoomed),
tiles AS (SELECT *, unnest(generate_series({_tile_y_sql('north')}, {_tile_y_sql('south')}))::INT AS tile_y FROM strips)
SELECT zoom, tile_x, tile_y, zone_id, count(*) OVER (PARTITION BY zoom, tile_x, tile_y) AS n_in_tile FROM tiles
"""

TILE_MEDIANS = f"""
WITH {ESTIMATE_VIEWS},
points AS (
    SELECT DISTINCT geoid, {number('intptlon')} AS lon, {number('intptlat')} AS lat,
           unnest(range(8, 15))::INT AS zoom
    FROM tract_shapes WHERE abs(lon) <= 180 AND abs(lat) <= 85
)
SELECT zoom, {_tile_x_sql('lon')} AS tile_x, {_tile_y_sql('lat')} AS tile_y, year,
       count(*) AS n_tracts, median(real_rent) AS median_rent
FROM real_rents JOIN points USING (geoid) GROUP BY ALL
"""
