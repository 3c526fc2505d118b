"""Impute a tract's suppressed rent from its other measures.

In log space, rent is the county mean, plus a year effect, plus a weighted sum of the predictors'
deviations from their county means. A missing predictor is treated as equal to the mean. A county with
no training data falls back to the means of its state, and then to the overall means.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tractloom.errors import InputError
from tractloom.models.regression import (
    log_to_dollars_sql,
    fit_weights,
    clamp_sql,
    weighted_sum_sql,
)
from tractloom.operators.skew import broadcast_if_small
from tractloom.storage.scratch import materialize_and_measure
from tractloom.storage.store import Store

PREDICTORS = ("income", "renters", "rooms", "year_built")

# Log values this far from their county mean are mostly caused by misplaced digits.
_OUTLIER_LIMIT = 1.5


@dataclass(frozen=True)
class RentImputer:
    """A fitted imputation model: a DataFrame of county and state means, the overall means, and the weights."""

    places: DataFrame
    n_places: int
    overall_means: list[float | None]
    years: list[int]
    weights: list[float]

    @classmethod
    def fit(cls, df: DataFrame, years: Sequence[int]) -> RentImputer:
        """Fit the model to rows with ``state``, ``county``, ``year``, a known ``rent`` and the predictors."""
        means_sql = ", ".join(f"avg(ln({name}))" for name in ("rent", *PREDICTORS))
        place_means, metrics = materialize_and_measure(
            df.rollup("state", "county").agg(expr(f"array({means_sql}) AS means")),
            overall="max(IF(state IS NULL, means, NULL))",
            n_places="count(*)",
        )
        if metrics["overall"] is None:
            raise InputError("there are no rents to learn from")
        model = cls(
            place_means, metrics["n_places"], list(metrics["overall"]), list(years), []
        )
        examples = model._with_means(df).filter(
            f"abs(ln(rent) - means[0]) < {_OUTLIER_LIMIT}"
        )
        return replace(
            model, weights=fit_weights(examples, model._terms(), "ln(rent) - means[0]")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rent``, in nominal dollars for each row's year."""
        offset = clamp_sql(
            weighted_sum_sql(self._terms(), self.weights), 2 * _OUTLIER_LIMIT
        )
        return self._with_means(df).selectExpr(
            *df.columns,
            log_to_dollars_sql(f"means[0] + {offset}") + " AS predicted_rent",
        )

    def save(self, store: Store) -> None:
        store.replace("place_means", self.places)
        store.commit(
            imputer={
                name: value for name, value in vars(self).items() if name != "places"
            }
        )

    @classmethod
    def load(cls, store: Store) -> RentImputer:
        return cls(store.read("place_means"), **store.notes["imputer"])

    def _terms(self) -> list[str]:
        deviations = [
            clamp_sql(f"ln({name}) - means[{i}]", _OUTLIER_LIMIT)
            for i, name in enumerate(PREDICTORS, start=1)
        ]
        return deviations + [f"IF(year = {year}, 1D, 0D)" for year in self.years]

    def _with_means(self, df: DataFrame) -> DataFrame:
        place_means = broadcast_if_small(self.places, self.n_places)
        county_means = place_means.withColumnRenamed("means", "county_means")
        state_means = place_means.filter("county IS NULL").selectExpr(
            "state", "means AS state_means"
        )
        return (
            df.join(county_means, ["state", "county"], "left")
            .join(state_means, "state", "left")
            .withColumn(
                "means",
                coalesce("county_means", "state_means", lit(self.overall_means)),
            )
        )
