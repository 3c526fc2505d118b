"""Forecast next year's rent for each tract.

In log space, the forecast is the last rent, plus the latest market growth, plus a weighted sum of the
tract's excess growth relative to the market over the last one, two, three and five years. The weights
capture short-term mean reversion and long-term momentum. They are fitted to the latest change only:
local booms end, and weights fitted to earlier years would keep extrapolating them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tractloom.functions.values import double_literal
from tractloom.models.regression import (
    log_to_dollars_sql,
    fit_weights,
    clamp_sql,
    weighted_sum_sql,
)
from tractloom.operators.panel import pivot_years
from tractloom.storage.scratch import materialize_and_measure

_LOOKBACKS = (1, 2, 3, 5)
# An annual change in log rent this large is treated as an outlier, such as a misplaced digit, not a trend.
_GROWTH_LIMIT = 0.3


@dataclass(frozen=True)
class RentHistory:
    """Each tract's log rents up to ``last_year``, and the market's year-over-year growth."""

    tracts: DataFrame
    last_year: int
    growth: dict[int, float]

    @staticmethod
    def years_until(last_year: int) -> range:
        return range(last_year - 1 - max(_LOOKBACKS), last_year + 1)

    @classmethod
    def of(cls, rents: DataFrame, last_year: int) -> RentHistory:
        """Build the history from ``(geoid, year, rent)`` rows, ignoring years after ``last_year``."""
        years = cls.years_until(last_year)
        log_rents = rents.filter(f"year BETWEEN {years[0]} AND {last_year}").selectExpr(
            "geoid", "year", "ln(rent) AS log"
        )
        changes = (f"log_{year} - log_{year - 1}" for year in years[1:])
        means_sql = ", ".join(
            f"coalesce(avg(IF(abs({change}) < {_GROWTH_LIMIT}, {change}, NULL)), 0)"
            for change in changes
        )
        tracts, metrics = materialize_and_measure(
            pivot_years(log_rents, ["geoid"], "log", years, "log_"),
            growth=f"array({means_sql})",
        )
        return cls(tracts, last_year, dict(zip(years[1:], metrics["growth"])))

    def lead_sql(self, year: int, lookback: int) -> str:
        """Return SQL for a tract's excess growth over the market in the ``lookback`` years up to ``year``."""
        market_growth = sum(
            self.growth[past_year] for past_year in range(year - lookback + 1, year + 1)
        )
        return f"(log_{year} - log_{year - lookback} - {double_literal(market_growth)})"

    def terms(self, year: int) -> list[str]:
        """Return one excess growth term per lookback. Nulls and outliers fall back to a shorter lookback, then 0."""
        terms = ["0D"]
        for lookback in _LOOKBACKS:
            excess_growth = self.lead_sql(year, lookback)
            terms.append(
                f"IF(abs({excess_growth}) < {_GROWTH_LIMIT} * sqrt({lookback}), {excess_growth}, {terms[-1]})"
            )
        return terms[1:]


@dataclass(frozen=True)
class RentForecaster:
    """A forecast model with one fitted weight per lookback. It can also be applied to any later history."""

    weights: list[float]

    @classmethod
    def fit(cls, history: RentHistory) -> RentForecaster:
        target = history.lead_sql(history.last_year, 1)
        examples = history.tracts.filter(f"abs({target}) < {_GROWTH_LIMIT}")
        return cls(fit_weights(examples, history.terms(history.last_year - 1), target))

    def predict(self, history: RentHistory) -> DataFrame:
        """Return next year's ``(geoid, forecast_rent)`` for each tract with a rent in the history's last year."""
        year = history.last_year
        growth = double_literal(history.growth[history.last_year])
        # If only the last value is an outlier, base the forecast on the previous year's value.
        is_outlier = f"abs({history.lead_sql(year, 1)}) > 2 * {_GROWTH_LIMIT} AND abs({history.lead_sql(year - 1, 1)}) < {_GROWTH_LIMIT}"
        level = f"IF({is_outlier}, log_{year - 1} + {growth}, log_{year})"
        excess_growth = clamp_sql(
            weighted_sum_sql(history.terms(year), self.weights), _GROWTH_LIMIT
        )
        return history.tracts.filter(f"log_{year} IS NOT NULL").selectExpr(
            "geoid",
            log_to_dollars_sql(f"{level} + {growth} + {excess_growth}")
            + " AS forecast_rent",
        )
