"""DuckDB reference queries for the jobs that map old tracts to new ones."""

from tractloom.plans.inputs_sql import ESTIMATE_VIEWS

HARMONIZED_RENTS = f"""
WITH {ESTIMATE_VIEWS}
SELECT new_geoid AS geoid, year, count(*) AS n_sources, sum(rent * shared_land) / sum(shared_land) AS rent
FROM rents JOIN tract_changes ON geoid = old_geoid WHERE year < 2020 AND shared_land > 0
GROUP BY new_geoid, year
UNION ALL
SELECT geoid, year, 1, rent FROM rents WHERE year >= 2020 AND geoid IN (SELECT new_geoid FROM tract_changes)
"""

STABLE_TRACT_GROUPS = """
WITH RECURSIVE links(a, b) AS (
    SELECT old_geoid, new_geoid FROM tract_changes UNION SELECT new_geoid, old_geoid FROM tract_changes
), reached(geoid, origin) AS (
    SELECT a, a FROM links UNION SELECT b, origin FROM reached JOIN links ON a = geoid WHERE origin < b
), grouped AS (SELECT geoid, min(origin) AS group_id FROM reached GROUP BY geoid)
SELECT geoid, group_id,
       count(*) FILTER (geoid IN (SELECT old_geoid FROM tract_changes)) OVER (PARTITION BY group_id) AS n_old,
       count(*) FILTER (geoid IN (SELECT new_geoid FROM tract_changes)) OVER (PARTITION BY group_id) AS n_new
FROM grouped
"""
