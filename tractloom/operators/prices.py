"""Convert amounts to constant dollars using a strictly validated price index."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, rint, when

from tractloom.errors import InputError
from tractloom.functions.values import double_literal
from tractloom.operators.skew import broadcast_if_small
from tractloom.operators.versions import newest
from tractloom.storage.scratch import materialize_and_measure

_INVALID_YEAR_MESSAGE = "the price index needs exactly one positive cpi for "
_IS_VALID_CPI = "cpi > 0 AND cpi < double('inf')"


@dataclass(frozen=True)
class PriceIndex:
    """Yearly price levels. Years match exactly: nothing is interpolated or carried forward."""

    levels: Mapping[int, float]
    base_year: int

    def __post_init__(self) -> None:
        self.require([self.base_year])

    @classmethod
    def from_table(cls, table: DataFrame, base_year: int) -> PriceIndex:
        """Load ``(year, cpi)`` rows. A year with duplicate rows or an invalid CPI is treated as missing.

        At most one row for each of the years 0 to 9999 is collected to the driver. The factors are inlined
        in query plans as literals, so conversion needs neither a join nor a broadcast.
        """
        valid_levels = (
            table.filter("year BETWEEN 0 AND 9999")
            .groupBy("year")
            .agg(expr("IF(count(*) = 1, max(cpi), NULL) AS cpi"))
            .filter(_IS_VALID_CPI)
        )
        return cls(dict(sorted(valid_levels.collect())), base_year)

    def require(self, years: Iterable[int]) -> None:
        """Raise ``InputError`` listing any of ``years`` that are missing from the index."""
        missing = sorted(set(years) - set(self.levels))
        if missing:
            raise InputError(_INVALID_YEAR_MESSAGE + ", ".join(map(str, missing)))

    def factor(self, year: int) -> float:
        """Return the factor that converts ``year`` dollars to base-year dollars."""
        self.require([year])
        return self.levels[self.base_year] / self.levels[year]

    def real(self, amount: str, year: str = "year") -> Column:
        """Convert ``amount`` to base-year dollars. An unknown year fails the job, even if the amount is null.

        The check is embedded in the expression. As a separate filter, the optimizer could run it after a
        downstream filter has discarded the offending rows.
        """
        factor_cases = " ".join(
            f"WHEN {y} THEN {double_literal(self.factor(y))}" for y in self.levels
        )
        return expr(f"""CASE WHEN {year} IN ({', '.join(map(str, self.levels))})
                     THEN ({amount}) * (CASE {year} {factor_cases} END)
                     ELSE raise_error(concat('{_INVALID_YEAR_MESSAGE}', {year})) END""")

    def real_whole_dollars(self, amount: str, year: str = "year") -> Column:
        """Convert with ``real``, then round once to whole dollars, half to even."""
        return rint(self.real(amount, year))


def annual_levels(readings: DataFrame) -> DataFrame:
    """Average monthly releases into ``(state, year, n_months, cpi)``.

    Only the latest release for each month is used. If its CPI is invalid, the month is excluded,
    because the earlier release has been withdrawn.
    """
    latest_readings = newest(
        readings.filter("month BETWEEN 1 AND 12"),
        ["state", "year", "month"],
        "released_at",
        "reading_id",
    )
    return (
        latest_readings.filter(_IS_VALID_CPI)
        .groupBy("state", "year")
        .agg(expr("int(count(*)) AS n_months"), expr("avg(cpi) AS cpi"))
    )


def with_regional_prices(
    rows: DataFrame,
    amount: str,
    levels: DataFrame,
    base_year: int,
    national_code: str = "00",
) -> DataFrame:
    """Add ``series`` and ``real_amount``, adjusting for inflation by each row's ``state`` and ``year``.

    Each CPI series has its own base period, so both levels must come from the same series. The state series
    is used if it covers both years, with the national series as a fallback. If neither does, the job fails.
    """
    base_level = f"max(IF(year = {base_year:d}, cpi, NULL)) OVER (PARTITION BY state)"
    factors, metrics = materialize_and_measure(
        levels.selectExpr("state", "year", f"{base_level} / cpi AS own_factor"),
        n_rows="count(*)",
    )
    factors = broadcast_if_small(factors, metrics["n_rows"])
    national_factors = factors.filter(col("state") == national_code).selectExpr(
        "year", "own_factor AS national_factor"
    )
    missing_series_error = (
        f"raise_error(concat('no price series covers both {base_year} and ', year))"
    )
    return (
        rows.join(factors, ["state", "year"], "left")
        .join(national_factors, "year", "left")
        .select(
            *rows.columns,
            when(isnull("own_factor"), national_code)
            .otherwise(col("state"))
            .alias("series"),
            expr(
                f"coalesce(own_factor, national_factor, {missing_series_error}) * {amount} AS real_amount"
            ),
        )
    )
