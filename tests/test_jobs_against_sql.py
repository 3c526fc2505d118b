"""End-to-end job tests on the shared tables, checked against equivalent DuckDB SQL queries."""

import numpy as np
import pytest

from tests.support.compare import assert_matches_sql, run_sql
from tractloom.plans import (
    boundaries,
    boundaries_sql,
    crosswalks,
    crosswalks_sql,
    distributions,
    distributions_sql,
    district_panel,
    district_panel_sql,
    districts,
    districts_sql,
    estimates,
    estimates_sql,
    history,
    history_sql,
    neighbors,
    neighbors_sql,
    prices,
    prices_sql,
    publishing,
    publishing_sql,
    series,
    series_sql,
    zones,
    zones_sql,
)

EXPECTED_SQL_BY_JOB = {
    history.response_validation: history_sql.RESPONSE_VERDICTS,
    history.year_coverage_gaps: history_sql.YEAR_COVERAGE,
    history.rent_history_resume: history_sql.RESUMED_HISTORY_TOTALS,
    history.refetch_changes: history_sql.REFETCH_CHANGES,
    boundaries.tract_attribute_checks: boundaries_sql.BROKEN_ATTRIBUTE_RULES,
    boundaries.project_to_plane: boundaries_sql.PROJECTED_TRACT_VERTICES,
    zones.identity_zones: zones_sql.TRACTS_AS_ZONES,
    zones.unproject_to_lonlat: zones_sql.ZONE_VERTICES_IN_DEGREES,
    zones.outline_measures: zones_sql.ZONE_MEASURES,
    prices.price_index_validation: prices_sql.INDEX_FILE_FAULTS,
    prices.constant_dollar_rents: prices_sql.CONSTANT_DOLLAR_RENTS,
    prices.annual_index_from_monthly: prices_sql.ANNUAL_PRICE_LEVELS,
    prices.regional_constant_rents: prices_sql.REGIONAL_CONSTANT_RENTS,
    estimates.clean_observations: estimates_sql.CLEAN_OBSERVATIONS,
    estimates.estimate_quality_profile: estimates_sql.MEASURE_QUALITY,
    estimates.current_estimates_upsert: estimates_sql.CURRENT_ESTIMATES,
    crosswalks.harmonized_tract_rents: crosswalks_sql.HARMONIZED_RENTS,
    crosswalks.stable_tract_groups: crosswalks_sql.STABLE_TRACT_GROUPS,
    districts.district_year_median: districts_sql.DISTRICT_YEAR_MEDIANS,
    districts.sentinel_impact: districts_sql.MARKER_IMPACT,
    districts.renter_weighted_median: districts_sql.RENTER_WEIGHTED_MEDIANS,
    districts.pooled_bracket_median: districts_sql.POOLED_BRACKET_MEDIANS,
    districts.multi_measure_panel: districts_sql.MEASURE_MEDIANS,
    districts.district_rent_burden: districts_sql.RENT_BURDENS,
    district_panel.new_year_append: district_panel_sql.PANEL_WITH_NEW_YEAR,
    district_panel.index_revision_restate: district_panel_sql.RESTATED_PANEL,
    series.rent_year_pivot: series_sql.RENTS_BY_YEAR,
    series.yearly_real_change: series_sql.YEARLY_CHANGES,
    series.series_gap_fill: series_sql.GAPLESS_SERIES,
    series.tract_rent_trend: series_sql.RENT_TRENDS,
    series.fastest_rising_tracts: series_sql.FASTEST_RISING_TRACTS,
    series.significant_rent_change: series_sql.SIGNIFICANT_CHANGES,
    distributions.county_state_medians: distributions_sql.AREA_MEDIANS,
    distributions.rent_outliers: distributions_sql.RENT_OUTLIERS,
    distributions.rent_map_classes: distributions_sql.MAP_CLASSES,
    neighbors.tract_adjacency: neighbors_sql.SHARED_BORDERS,
    neighbors.neighbor_smoothed_rents: neighbors_sql.SMOOTHED_RENTS,
    neighbors.neighbor_rent_autocorrelation: neighbors_sql.RENT_AUTOCORRELATION,
    neighbors.high_rent_regions: neighbors_sql.HIGH_RENT_REGIONS,
    publishing.geojson_export: publishing_sql.TRACT_FEATURES,
    publishing.zone_feature_lines: publishing_sql.ZONE_FEATURES,
    publishing.map_tile_index: publishing_sql.ZONE_TILES,
    publishing.tile_rent_pyramid: publishing_sql.TILE_MEDIANS,
    publishing.district_rent_map: publishing_sql.DISTRICT_FEATURES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL_BY_JOB[job])


def test_smoothing_matches_sql_when_neighbor_list_limit_is_exceeded(spark, data_dir):
    smoothed_df = neighbors.neighbor_smoothed_rents(spark, data_dir, most_listed=4)
    assert_matches_sql(smoothed_df, data_dir, neighbors_sql.SMOOTHED_RENTS)


def test_approximate_median_rank_error_is_within_one_percent(spark, tables):
    groups = {
        row[:2]: np.array(row[2])
        for row in run_sql(tables, districts_sql.DISTRICT_RENT_LISTS)[1]
    }
    for code, year, n_rents, median in districts.approx_district_median(
        spark, tables
    ).collect():
        rents = groups.pop((code, year))
        assert n_rents == len(rents)
        assert max((rents < median).mean(), (rents > median).mean()) <= 0.51
    assert not groups


def test_legend_break_rank_error_is_within_half_a_percent(spark, tables):
    rents_by_year = {
        year: np.array(rents)
        for year, rents in run_sql(tables, distributions_sql.REAL_RENT_LISTS)[1]
    }
    rows = distributions.approx_legend_breaks(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (year, decile) for year in sorted(rents_by_year) for decile in range(1, 10)
    ]
    for year, decile, n_rents, value in rows:
        assert n_rents == len(rents_by_year[year])
        assert (rents_by_year[year] < value - 0.01).sum() <= (
            decile / 10 + 0.005
        ) * n_rents + 1
        assert (rents_by_year[year] <= value + 0.01).sum() >= (
            decile / 10 - 0.005
        ) * n_rents - 1


def test_tract_coverage_is_within_five_percent(spark, tables):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(tables, estimates_sql.EXACT_TRACT_COVERAGE)[1]
    }
    for state, year, n_rows, approx_n_tracts in estimates.approx_tract_coverage(
        spark, tables
    ).collect():
        exact_n_rows, n_tracts = exact_counts.pop((state, year))
        assert n_rows == exact_n_rows
        assert abs(approx_n_tracts - n_tracts) <= max(2, 0.05 * n_tracts)
    assert not exact_counts
