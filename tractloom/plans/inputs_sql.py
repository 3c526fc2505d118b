"""Shared DuckDB CTEs over the input tables, for use in a ``WITH`` clause."""


def number(column: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    cast_sql = f"try_cast(trim({column}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({cast_sql}) THEN {cast_sql} END)"


def positive(column: str) -> str:
    return f"(CASE WHEN {number(column)} > 0 THEN {number(column)} END)"


def year_columns_sql(agg_sql: str) -> str:
    """Return SQL that pivots the aggregate ``agg_sql`` by year into columns ``rent_2009`` to ``rent_2023``."""
    return ", ".join(
        f"{agg_sql} FILTER (year = {year}) AS rent_{year}" for year in range(2009, 2024)
    )


IN_CITY_COUNTIES = "IN ('005', '047', '061', '081', '085')"

HAS_GEOMETRY = (
    "coalesce(geometry.srid IS NOT NULL AND len(geometry.polygons) > 0, false)"
)

ESTIMATE_VIEWS = f"""
current_rows AS (
    SELECT *, state || county || tract AS geoid FROM survey_estimates
    WHERE state || county || tract IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geoid, year ORDER BY fetched_at DESC, estimate_id DESC) = 1
), rents AS (
    SELECT * FROM (SELECT geoid, year, state, county, {positive('rent')} AS rent FROM current_rows)
    WHERE rent IS NOT NULL
), factors AS (
    SELECT year::INT AS year, (SELECT cpi FROM price_index WHERE year = 2025) / cpi AS factor
    FROM price_index WHERE year BETWEEN 2009 AND 2023
), real_rents AS (
    SELECT *, rent * factor AS real_rent FROM rents JOIN factors USING (year)
), members AS (
    SELECT DISTINCT geoid, district_code FROM district_members
    WHERE geoid IS NOT NULL AND district_code IS NOT NULL
)"""

RESPONSE_VIEWS = f"""
documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM survey_responses
), tabulated AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN from_json(document, '[["VARCHAR"]]') END AS cells
    FROM documents
), responses AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN cells IS NULL OR len(cells) = 0 OR list_count(cells) < len(cells) THEN 'malformed'
        WHEN list_unique([len(line) FOR line IN cells]) > 1 THEN 'ragged'
        WHEN NOT list_has_all(cells[1], ['B25064_001E', 'county', 'tract']) THEN 'missing_field'
        ELSE 'usable' END AS verdict
    FROM tabulated
), usable AS (
    SELECT *,
           row_number() OVER (PARTITION BY year, state, page ORDER BY fetched_at, response_id) = 1 AS is_oldest,
           row_number() OVER (PARTITION BY year, state, page
                              ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_newest
    FROM responses WHERE verdict = 'usable'
), data_lines AS (
    SELECT response_id, year, state, page, is_oldest, is_newest, cells[1] AS header,
           unnest(cells[2:]) AS line, unnest(range(1, len(cells)))::INT AS row_no
    FROM usable
), observations AS (
    SELECT *, line[list_position(header, 'county')] AS county,
           state || county || line[list_position(header, 'tract')] AS geoid,
           line[list_position(header, 'B25064_001E')] AS raw_rent, {number('raw_rent')} AS rent
    FROM data_lines
)"""

# Match a quoted field, or an unquoted field up to the next comma.
_CSV_FIELD_PATTERN = ',("(?:[^"]|"")*"|[^,]*)'

PRICE_FILE_VIEWS = f"""
csv_files AS (
    SELECT file_name,
           [[trim(field, '"') FOR field IN regexp_extract_all(',' || line, '{_CSV_FIELD_PATTERN}', 1)]
            FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\\r?\\n') IF line <> ''] AS lines
    FROM price_files
), csv_lines AS (
    SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS line, unnest(range(1, len(lines)))::INT AS line_no
    FROM csv_files WHERE list_has_all(lines[1], ['year', 'cpi'])
), price_lines AS (
    SELECT file_name, line_no, CASE WHEN y = floor(y) AND y BETWEEN 0 AND 9999 THEN y::INT END AS year, cpi
    FROM (SELECT *, {number("line[list_position(header, 'year')]")} AS y,
                 {number("line[list_position(header, 'cpi')]")} AS cpi FROM csv_lines)
)"""


def _lambert_t_sql(latitude: str) -> str:
    e_sin_lat = f"e * sin(radians({latitude}))"
    return f"(tan(pi() / 4 - radians({latitude}) / 2) / pow((1 - {e_sin_lat}) / (1 + {e_sin_lat}), e / 2))"


def _lambert_m_sql(latitude: str) -> str:
    return (
        f"(cos(radians({latitude})) / sqrt(1 - pow(e * sin(radians({latitude})), 2)))"
    )


def vertex_views(table: str, key: str) -> str:
    """Return CTEs for a table's geometry ``vertices`` (in degrees and feet) and the ``edges`` between them.

    The inverse projection computes latitude iteratively, whereas the library uses a series expansion.
    """
    return f"""
cone AS (
    SELECT sqrt(2 / 298.257222101 - 1 / pow(298.257222101, 2)) AS e,
           ln({_lambert_m_sql('41 + 2 / 60')} / {_lambert_m_sql('40 + 40 / 60')})
               / ln({_lambert_t_sql('41 + 2 / 60')} / {_lambert_t_sql('40 + 40 / 60')}) AS n,
           6378137 / 1200 * 3937 * {_lambert_m_sql('41 + 2 / 60')} / n / pow({_lambert_t_sql('41 + 2 / 60')}, n) AS k,
           k * pow({_lambert_t_sql('40 + 10 / 60')}, n) AS apex
), polygons AS (
    SELECT {key}, geometry.srid AS srid, unnest(geometry.polygons) AS polygon,
           generate_subscripts(geometry.polygons, 1)::INT AS polygon_no
    FROM (SELECT DISTINCT {key}, geometry FROM {table} WHERE {HAS_GEOMETRY})
), rings AS (
    SELECT * EXCLUDE (polygon), unnest(polygon) AS ring, generate_subscripts(polygon, 1)::INT AS ring_no
    FROM polygons
), positions AS (
    SELECT * EXCLUDE (ring), unnest(ring) AS v, generate_subscripts(ring, 1)::INT AS vertex_no FROM rings
), vertices AS (
    SELECT {key}, polygon_no, ring_no, vertex_no,
           CASE WHEN srid = 2263 THEN v[1]
                ELSE 984250 + k * pow({_lambert_t_sql('v[2]')}, n) * sin(n * radians(v[1] + 74)) END AS x,
           CASE WHEN srid = 2263 THEN v[2]
                ELSE apex - k * pow({_lambert_t_sql('v[2]')}, n) * cos(n * radians(v[1] + 74)) END AS y,
           CASE WHEN srid = 2263 THEN degrees(atan2(v[1] - 984250, apex - v[2]) / n) - 74 ELSE v[1] END AS lon,
           pow(sqrt(pow(v[1] - 984250, 2) + pow(apex - v[2], 2)) / k, 1 / n) AS t,
           CASE WHEN srid = 2263 THEN degrees(list_reduce(range(12)::DOUBLE[], lambda phi, step:
                    pi() / 2 - 2 * atan(t * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2))))
                ELSE v[2] END AS lat
    FROM (SELECT *, constants.* FROM (SELECT *, (SELECT cone FROM cone) AS constants FROM positions))
), edges AS (
    SELECT *, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2, sqrt(pow(x2 - x, 2) + pow(y2 - y, 2)) AS feet,
           list_sort([[x, y], [x2, y2]]) AS segment
    FROM vertices WINDOW ring AS (PARTITION BY {key}, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
)"""
