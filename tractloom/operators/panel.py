"""Aggregate tract observations to one row per zone with a column per year."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, expr

from tractloom.functions.values import round_to_dollars
from tractloom.operators.prices import PriceIndex
from tractloom.operators.quantiles import exact_median
from tractloom.operators.skew import broadcast_if_small
from tractloom.parallel import scanned_bytes, small_tasks, task_count
from tractloom.storage.scratch import materialize, materialize_and_measure

ZONE_KEYS = ("nta_code", "nta_name")
# Below this input size, the extra jobs that compute zone sizes cost more than they save.
_FEW_BYTES = 4 << 20
_MOST_GATHERED_TRACTS = 5000
# Limits memory use: a task that aggregates whole groups holds their histogram in hash tables and a sort at once.
_COLLECTED_VALUES_PER_TASK = 150_000


def zone_medians(
    observations: DataFrame,
    crosswalk: DataFrame,
    keys: Sequence[str] = ZONE_KEYS,
    value: str = "rent",
) -> DataFrame:
    """Compute the exact ``median`` per zone and year, with matched (``n_rows``) and non-null (``n_values``) counts.

    This is an unweighted median of tract medians, not the rent of the median household. A tract counts
    once in each of its zones. Tracts missing from the crosswalk or mapped to a null key are dropped.

    Overlapping zones fan out the observations, and a histogram does not reduce a small zone's row count.
    Small zones are therefore shuffled once, by zone key; only large zones are aggregated across tasks.
    """

    def join_observations(tract_zones: DataFrame) -> DataFrame:
        return (
            observations.select("geoid", "year", value)
            .join(tract_zones, "geoid")
            .select(*keys, "year", value)
        )

    def compute_medians(rows: DataFrame) -> DataFrame:
        return exact_median(rows, [*keys, "year"], value, counts={"n_rows": "true"})

    members = crosswalk.select("geoid", *keys).dropna().distinct()
    if scanned_bytes(observations) < _FEW_BYTES:
        return compute_medians(join_observations(members))
    members = materialize(members)
    zone_sizes = members.groupBy(*keys).agg(expr("count(*) AS n_tracts"))
    large_zones, metrics = materialize_and_measure(
        zone_sizes.filter(f"n_tracts > {_MOST_GATHERED_TRACTS}").select(*keys),
        n_zones="count(*)",
    )
    if not metrics["n_zones"]:
        return compute_medians(join_observations(members).repartition(*keys))
    large_zones = broadcast_if_small(large_zones, metrics["n_zones"])
    small_zone_rows, large_zone_rows = (
        join_observations(members.join(large_zones, list(keys), how))
        for how in ("left_anti", "left_semi")
    )
    return compute_medians(small_zone_rows.repartition(*keys)).union(
        compute_medians(large_zone_rows)
    )


def measure_medians(
    observations: DataFrame,
    members: DataFrame,
    key: str,
    measures: Sequence[str],
    n_years: int,
) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` for each zone, year and ``measure`` with a non-null value.

    ``observations`` has one row per ``geoid`` and ``year``, with a column for each of the ``measures``.
    ``members`` holds distinct, non-null pairs of ``geoid`` and the zone's ``key``.

    Small zones are shuffled once in wide format, then unpivoted and aggregated within the same task.
    Only large zones are aggregated across tasks, as histograms.
    """

    def compute_medians(rows: DataFrame) -> DataFrame:
        # Unlike unpivot, stack preserves the input partitioning.
        stack_args = ", ".join(f"'{name}', `{name}`" for name in measures)
        unpivoted = rows.selectExpr(
            key, "year", f"stack({len(measures)}, {stack_args}) AS (measure, amount)"
        )
        return exact_median(
            unpivoted.filter("amount IS NOT NULL"), [key, "year", "measure"], "amount"
        )

    if scanned_bytes(observations) < _FEW_BYTES:
        return compute_medians(observations.join(members, "geoid"))
    members = materialize(members)
    is_large = f"n_tracts > {_MOST_GATHERED_TRACTS}"
    zone_sizes, metrics = materialize_and_measure(
        members.groupBy(key).agg(expr("count(*) AS n_tracts")),
        n_large=f"count_if({is_large})",
        n_gathered=f"coalesce(sum(IF({is_large}, 0, n_tracts)), 0)",
    )
    n_values = metrics["n_gathered"] * n_years * len(measures)
    n_partitions = max(
        task_count(members.sparkSession), n_values // _COLLECTED_VALUES_PER_TASK + 1
    )
    if not metrics["n_large"]:
        return compute_medians(
            observations.join(members, "geoid").repartition(n_partitions, key, "year")
        )

    large_zones = broadcast_if_small(
        zone_sizes.filter(is_large).selectExpr(key, "true AS is_large"),
        metrics["n_large"],
    )
    joined = observations.join(
        members.join(large_zones, key, "left").fillna({"is_large": False}), "geoid"
    )
    with small_tasks(joined):
        # Sort by is_large so that each filter below can skip non-matching data pages.
        joined = materialize(
            joined.select(key, "year", *measures, "is_large").sortWithinPartitions(
                "is_large"
            )
        )
    small_zone_rows = joined.filter("NOT is_large").repartition(
        n_partitions, key, "year"
    )
    return compute_medians(small_zone_rows).union(
        compute_medians(joined.filter("is_large"))
    )


def pivot_years(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    years: Iterable[int] | None = None,
    prefix: str = "rent_",
) -> DataFrame:
    """Pivot years into ascending columns such as ``rent_2009``, averaging duplicates per key and year.

    Keys with only null values are dropped. If ``years`` is omitted, an extra job finds the years with
    a non-null value, so a year that is null everywhere gets no column.
    """
    non_null_rows = rows.filter(f"{value} IS NOT NULL")
    if years is None:
        years = non_null_rows.agg(collect_set("year")).first()[0]
    year_aggs = [
        expr(f"avg({value}) FILTER (WHERE year = {year:d}) AS `{prefix}{year}`")
        for year in sorted(set(years))
    ]
    # Filtered aggregates need one shuffle, whereas DataFrame.pivot needs two.
    return (
        non_null_rows.groupBy(*keys).agg(*year_aggs)
        if year_aggs
        else non_null_rows.select(*keys).distinct()
    )


def attach_panel(
    zones: DataFrame,
    panel: DataFrame,
    on: Sequence[str] = ZONE_KEYS,
    prefix: str = "rent_",
    suffixes: tuple[str, str] | None = None,
) -> DataFrame:
    """Left join the yearly columns onto ``zones``, rounded to whole dollars. Zones without data get nulls.

    A non-key column present on both sides is taken from ``zones``. If ``suffixes`` is given, both
    are kept and renamed instead.
    """
    shared_columns = [
        name for name in panel.columns if name in zones.columns and name not in on
    ]
    if suffixes:
        zones = zones.withColumnsRenamed(
            {name: name + suffixes[0] for name in shared_columns}
        )
        panel = panel.withColumnsRenamed(
            {name: name + suffixes[1] for name in shared_columns}
        )
    else:
        panel = panel.drop(*shared_columns)
    rounded = {
        name: round_to_dollars(name)
        for name in panel.columns
        if name.startswith(prefix)
    }
    return zones.join(panel.withColumns(rounded), list(on), "left").select(
        *zones.columns, *(name for name in panel.columns if name not in on)
    )


@dataclass(frozen=True)
class ZonePanel:
    """Zone rows with a ``rent_<year>`` column for every year, plus coverage statistics."""

    zones: DataFrame
    n_zone_years: int
    empty_columns: list[str]


def build_zone_panel(
    observations: DataFrame,
    crosswalk: DataFrame,
    zones: DataFrame,
    index: PriceIndex,
    years: Sequence[int],
    keys: Sequence[str] = ZONE_KEYS,
) -> ZonePanel:
    """Aggregate ``(geoid, year, rent)`` to yearly medians in whole base-year dollars for every zone row.

    Raises ``InputError`` listing any of ``years`` that have a zone observation but are missing from the index.
    """
    return build_panel_from_medians(
        zone_medians(observations, crosswalk, keys), zones, index, years, keys
    )


def build_panel_from_medians(
    medians: DataFrame,
    zones: DataFrame,
    index: PriceIndex,
    years: Sequence[int],
    keys: Sequence[str] = ZONE_KEYS,
) -> ZonePanel:
    """Build the same panel as ``build_zone_panel`` from a nominal-dollar ``median`` per zone and year."""
    years = sorted(set(years))
    rent_columns = [f"rent_{year}" for year in years]
    year_aggs = (
        expr(f"max(median) FILTER (WHERE year = {year:d}) AS rent_{year}")
        for year in years
    )
    per_zone = medians.groupBy(*keys)
    # Spark can split a skewed join key when the other side is a materialized table, but not an aggregate.
    nominal_rents, metrics = materialize_and_measure(
        per_zone.agg(*year_aggs, collect_list("year").alias("observed")),
        n_zone_years="coalesce(sum(size(observed)), 0)",
        n_observed=f"array({', '.join(f'count_if(array_contains(observed, {year:d}))' for year in years)})",
        n_valued=f"array({', '.join(f'count({column})' for column in rent_columns)})",
    )
    observed_years = [
        year for year, n_zones in zip(years, metrics["n_observed"]) if n_zones
    ]
    index.require(observed_years)
    real_rents = {
        f"rent_{year}": col(f"rent_{year}") * index.factor(year)
        for year in observed_years
    }
    return ZonePanel(
        zones=attach_panel(
            zones, nominal_rents.drop("observed").withColumns(real_rents), keys
        ),
        n_zone_years=metrics["n_zone_years"],
        empty_columns=[
            column
            for column, n_zones in zip(rent_columns, metrics["n_valued"])
            if not n_zones
        ],
    )
