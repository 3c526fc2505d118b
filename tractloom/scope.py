"""The year range and geographic area that a job covers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

# Census variables: median gross rent and its 90 percent margin of error.
RENT_VARIABLE = "B25064_001E"
RENT_MARGIN_VARIABLE = "B25064_001M"

# FIPS codes of New York State and New York City's five counties.
CITY_STATE = "36"
CITY_COUNTIES = ("005", "047", "061", "081", "085")

# Estimates before this year are keyed by the previous tract boundaries.
BOUNDARY_CHANGE_YEAR = 2020


@dataclass(frozen=True)
class Scope:
    """An inclusive year range, a base year for inflation adjustment, and a geographic filter.

    Setting ``state`` or ``counties`` to None disables that filter.
    """

    start: int = 2009
    end: int = 2023
    base_year: int = 2025
    state: str | None = None
    counties: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start year {self.start} lies after end year {self.end}")

    @property
    def years(self) -> range:
        return range(self.start, self.end + 1)

    def has_year(self, column: str = "year") -> Column:
        return expr(f"{column} BETWEEN {self.start:d} AND {self.end:d}")

    def has_state(self, column: str = "state") -> Column:
        return lit(True) if self.state is None else col(column) == self.state

    def may_have_state(self, column: str = "state") -> Column:
        """Like ``has_state``, but also true where the state is null."""
        return self.has_state(column) | col(column).isNull()

    def has_county(self, column: str = "county") -> Column:
        return (
            lit(True)
            if self.counties is None
            else col(column).isin(list(self.counties))
        )

    def has_place(
        self, state_column: str = "state", county_column: str = "county"
    ) -> Column:
        return self.has_state(state_column) & self.has_county(county_column)


NATION = Scope()
CITY = Scope(state=CITY_STATE, counties=CITY_COUNTIES)
