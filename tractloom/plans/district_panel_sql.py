"""DuckDB reference queries for the district panel's contents after updates."""

from tractloom.plans.inputs_sql import ESTIMATE_VIEWS, PRICE_FILE_VIEWS

PANEL_WITH_NEW_YEAR = f"""
WITH {ESTIMATE_VIEWS}
SELECT district_code, year, round_even(median(rent) * factor, 0) AS rent_adj,
       CASE WHEN year = 2023 THEN 2 ELSE 1 END AS run_no
FROM real_rents JOIN members USING (geoid) GROUP BY district_code, year, factor
"""

RESTATED_PANEL = f"""
WITH {ESTIMATE_VIEWS}, {PRICE_FILE_VIEWS},
editions AS (
    SELECT y.year, max(base.cpi / y.cpi) FILTER (file_name = 'cpi.csv' AND y.year < 2024) AS first_factor,
           max(base.cpi / y.cpi) FILTER (file_name = 'cpi_final.csv') AS final_factor
    FROM price_lines y JOIN price_lines base USING (file_name) WHERE base.year = 2025 GROUP BY y.year
)
SELECT district_code, year, round_even(median(rent) * first_factor, 0) AS old_rent,
       round_even(median(rent) * final_factor, 0) AS new_rent,
       CASE WHEN old_rent IS NULL THEN 'added' WHEN old_rent = new_rent THEN 'same' ELSE 'changed' END AS outcome
FROM rents JOIN members USING (geoid) JOIN editions USING (year)
WHERE year BETWEEN 2009 AND 2024 GROUP BY district_code, year, first_factor, final_factor
"""
