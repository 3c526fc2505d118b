import math
import statistics

import numpy as np
import pytest

from tests.support import plain_jobs as plain
from tests.support.builders import make_estimate, write_tables
from tests.support.compare import assert_same_rows, read_table_rows
from tractloom.models.forecast import RentForecaster, RentHistory
from tractloom.models.imputation import RentImputer
from tractloom.models.regression import fit_weights
from tractloom.plans.inputs import read_rents
from tractloom.plans.modelling import (
    next_year_rent_forecast,
    rent_trajectory_clusters,
    suppressed_rent_model,
)
from tractloom.storage.store import Store


def median_relative_error(pairs) -> float:
    return statistics.median(
        abs(predicted / actual - 1) for predicted, actual in pairs if actual
    )


def write_modified_rents(output_dir, data_dir, should_modify) -> str:
    rows = [
        {**row, "rent": "77"} if should_modify(row) else row
        for row in read_table_rows(data_dir, "survey_estimates")
    ]
    return write_tables(output_dir, survey_estimates=rows)


def test_forecast_beats_last_rent_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    rents = plain.rents(data_dir)
    forecasts_df = next_year_rent_forecast(spark, data_dir, str(tmp_path / "model"))
    rows = forecasts_df.collect()
    expected = [
        (geoid, rent, rents.get((geoid, 2023)))
        for (geoid, year), rent in rents.items()
        if year == 2022
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    error = median_relative_error((row.forecast_rent, row.actual_rent) for row in rows)
    assert error < 0.97 * median_relative_error(
        (row.last_rent, row.actual_rent) for row in rows
    )

    metadata = Store(spark, str(tmp_path / "model")).notes
    expected_forecasts = forecasts_df.select("geoid", "forecast_rent").collect()
    assert metadata["errors"]["forecast"] == pytest.approx(error, rel=0.05)
    assert_same_rows(
        RentForecaster(**metadata["forecaster"]).predict(
            RentHistory.of(read_rents(spark, data_dir), 2022)
        ),
        expected_forecasts,
    )
    modified_dir = write_modified_rents(
        tmp_path / "tables", data_dir, lambda row: row["year"] > 2022
    )
    assert_same_rows(
        next_year_rent_forecast(spark, modified_dir).select("geoid", "forecast_rent"),
        expected_forecasts,
    )


def test_imputation_beats_median_baseline_without_holdout_leakage(
    spark, data_dir, tmp_path
):
    rents = plain.rents(data_dir)
    predictions_df = suppressed_rent_model(spark, data_dir, str(tmp_path / "model"))
    rows = predictions_df.collect()
    keys = [
        key
        for key in plain.current_rows(data_dir)
        if key[1] in plain.YEARS and (key[0][-1] in "05" or key not in rents)
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, rents.get(key)) for key in keys]
    )
    median_by_year = {
        y: statistics.median(
            rent
            for (geoid, year), rent in rents.items()
            if year == y and geoid[-1] not in "05"
        )
        for y in plain.YEARS
    }
    error = median_relative_error((row.predicted_rent, row.actual_rent) for row in rows)
    assert error < 0.4 * median_relative_error(
        (median_by_year[row.year], row.actual_rent) for row in rows
    )

    store = Store(spark, str(tmp_path / "model"))
    assert store.notes["errors"]["held_out"] == pytest.approx(error, rel=0.05)
    outlier_df = spark.sql(
        "SELECT '99' state, '999' county, 2020 year, 1e300 income, NULL renters, NULL rooms, NULL year_built"
    )
    assert 0 < RentImputer.load(store).predict(outlier_df).first().predicted_rent < 1e5
    modified_dir = write_modified_rents(
        tmp_path / "tables",
        data_dir,
        lambda row: (row["tract"] or "").endswith(("0", "5")),
    )
    assert_same_rows(
        suppressed_rent_model(spark, modified_dir).drop("actual_rent"),
        predictions_df.drop("actual_rent").collect(),
    )


def test_clusters_explain_most_trajectory_variance(spark, data_dir, tmp_path):
    rents = plain.rents(data_dir)
    factors = plain.load_inflation_factors(data_dir)
    rows = rent_trajectory_clusters(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.geoid for row in rows) == sorted(
        {
            geoid
            for geoid, _ in rents
            if all((geoid, year) in rents for year in plain.YEARS)
        }
    )
    log_rents = np.log(
        [
            [rents[row.geoid, year] * factors[year] for year in plain.YEARS]
            for row in rows
        ]
    )
    trajectories = (log_rents - np.median(log_rents, axis=1, keepdims=True)).clip(
        -0.5, 0.5
    )
    labels = np.array([row.cluster_no - 1 for row in rows])
    centroids = np.array(
        [trajectories[labels == label].mean(axis=0) for label in range(4)]
    )
    distances = np.linalg.norm(trajectories[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.5 * (
        (trajectories - trajectories.mean(axis=0)) ** 2
    ).sum()
    stored_clusters = (
        Store(spark, str(tmp_path)).read("clusters").orderBy("cluster_no").collect()
    )
    assert [row.n_tracts for row in stored_clusters] == np.bincount(labels).tolist()
    assert np.allclose([row.mean_shape for row in stored_clusters], centroids)


def test_models_handle_single_constant_series(spark, tmp_path):
    rows = [make_estimate(year, "36005000101", year, "1000") for year in plain.YEARS]
    rows.append(make_estimate(1, "36005000100", 2020, None))
    data_dir = write_tables(
        tmp_path,
        survey_estimates=rows,
        price_index=[(year, 1.0) for year in range(2009, 2026)],
    )
    assert_same_rows(
        next_year_rent_forecast(spark, data_dir),
        [("36005000101", 1000.0, 1000.0, 1000.0)],
    )
    assert_same_rows(
        suppressed_rent_model(spark, data_dir), [("36005000100", 2020, None, 1000.0)]
    )
    (assignment,) = rent_trajectory_clusters(spark, data_dir).collect()
    assert math.isclose(assignment.distance, 0, abs_tol=1e-12)


@pytest.mark.parametrize("n_rows", [1, 4, 500])
def test_fit_weights_handles_any_row_count(spark, n_rows):
    df = spark.range(1, n_rows + 1)
    assert fit_weights(df, ["id", "0"], "2 * id") == pytest.approx([2, 0], abs=1e-3)
    assert fit_weights(df, ["id", "id"], "2 * id") == pytest.approx([1, 1], abs=1e-3)


def test_fit_weights_logs_empty_training_set(spark, caplog):
    assert (
        fit_weights(spark.range(0), ["id"], "id") == [0]
        and "no examples" in caplog.text
    )
