"""Expressions that derive numbers, keys and dates from raw columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, rint

# Matches a plain decimal number. Spark's cast alone would also accept "NaN", "Infinity" and "12d".
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def double_literal(value: float) -> str:
    """Return an exact SQL double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so it is evaluated once. Use in ``select`` or ``withColumn``.

    The optimizer inlines a plain expression into every filter that references its result, which
    repeats expensive work. Generator output is not inlined.
    """
    return explode(array(value))


def _parse_number_above(text_col: str, lower_bound: str) -> Column:
    value = f"try_cast({text_col} AS double)"
    return expr(
        f"""CASE WHEN {text_col} RLIKE r'{_NUMBER_PATTERN}'
                  AND {value} > {lower_bound} AND {value} < double('inf') THEN {value} END"""
    )


def number(text_col: str) -> Column:
    """Parse a string column as a finite double, or null if invalid. Negative sentinel values are preserved."""
    return _parse_number_above(text_col, "double('-inf')")


def positive_number(text_col: str) -> Column:
    """Like ``number``, but also return null for zero and negative values, including "unavailable" sentinels."""
    return _parse_number_above(text_col, "0")


def round_to_dollars(amount: str) -> Column:
    """Round half to even to avoid biasing totals upward. The result is still a double."""
    return rint(amount)


def geoid(state: str = "state", county: str = "county", tract: str = "tract") -> Column:
    """Concatenate the state, county and tract codes as-is into a GEOID, or return null if any is null."""
    return expr(f"concat({state}, {county}, {tract})")


def tract_label(geoid_col: str = "geoid") -> Column:
    """Return the display name for a tract used as its own zone."""
    return expr(f"concat('Tract ', {geoid_col})")


def utc_date(timestamp: str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = 86_400_000_000
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"
    )
