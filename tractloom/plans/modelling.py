"""Jobs that fit a model, evaluate it on held-out rents, and store it with its error metrics."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tractloom.functions.values import positive_number
from tractloom.models.forecast import RentForecaster, RentHistory
from tractloom.models.imputation import PREDICTORS, RentImputer
from tractloom.models.trajectories import cluster_trajectories, normalize_trajectories
from tractloom.operators.estimates import current_estimates
from tractloom.plans.inputs import read_estimates, read_real_rents, read_rents
from tractloom.scope import NATION, Scope
from tractloom.storage.scratch import materialize, materialize_and_measure
from tractloom.storage.store import open_store, publish_table

log = logging.getLogger(__name__)

_HOLDOUT_FILTER = "right(geoid, 1) IN ('0', '5')"


def _median_error_sql(prediction_col: str) -> str:
    return f"percentile_approx(abs({prediction_col} / actual_rent - 1), 0.5)"


def next_year_rent_forecast(
    spark: SparkSession, data_dir: str, out: str | None = None, year: int = NATION.end
) -> DataFrame:
    """Forecast each tract's rent for ``year`` from prior years, and return it alongside the actual rent.

    The store's ``notes`` record the ``forecaster`` parameters (restore with ``RentForecaster(**params)``) and
    the median relative ``errors`` of the forecast and of a naive baseline that repeats the prior year's rent.
    """
    scope = Scope(RentHistory.years_until(year - 1)[0], year)
    rents = materialize(
        read_rents(spark, data_dir, scope).select("geoid", "year", "rent")
    )
    history = RentHistory.of(rents, year - 1)
    forecaster = RentForecaster.fit(history)
    previous_rents = rents.filter(f"year = {year - 1}").selectExpr(
        "geoid", "rent AS last_rent"
    )
    actual_rents = rents.filter(f"year = {year}").selectExpr(
        "geoid", "rent AS actual_rent"
    )
    forecasts, errors = materialize_and_measure(
        previous_rents.join(actual_rents, "geoid", "left").join(
            forecaster.predict(history), "geoid"
        ),
        forecast=_median_error_sql("forecast_rent"),
        repeating_last_rent=_median_error_sql("last_rent"),
    )
    open_store(spark, out, "rent-forecast").commit(
        forecaster=asdict(forecaster), errors=errors
    )
    log.info("median relative errors for %d: %s", year, errors)
    return forecasts


def suppressed_rent_model(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = NATION
) -> DataFrame:
    """Impute missing rents and, for evaluation, predict rents for the holdout set (GEOIDs ending in 0 or 5).

    The model and its median relative error are saved to the store. Restore the model with ``RentImputer.load``.
    """
    measures = {name: positive_number(name) for name in ("rent", *PREDICTORS)}
    estimates = materialize(
        current_estimates(read_estimates(spark, data_dir, scope), **measures)
    )
    imputer = RentImputer.fit(
        estimates.filter(f"rent IS NOT NULL AND NOT {_HOLDOUT_FILTER}"), scope.years
    )
    scored_estimates = imputer.predict(
        estimates.filter(f"rent IS NULL OR {_HOLDOUT_FILTER}")
    )
    predictions, errors = materialize_and_measure(
        scored_estimates.selectExpr(
            "geoid", "year", "rent AS actual_rent", "predicted_rent"
        ),
        held_out=_median_error_sql("predicted_rent"),
    )
    store = open_store(spark, out, "rent-imputer")
    store.notes["errors"] = errors
    imputer.save(store)
    log.info("median relative error on held-out tracts: %s", errors["held_out"])
    return predictions


def rent_trajectory_clusters(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    scope: Scope = NATION,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster tracts with a complete history by normalized rent trajectory, and store cluster sizes and centroids."""
    trajectories = normalize_trajectories(
        read_real_rents(spark, data_dir, scope), "real_rent", scope.years
    )
    assignments, clusters = cluster_trajectories(trajectories, n_clusters)
    publish_table(clusters, "clusters", out)
    return assignments
