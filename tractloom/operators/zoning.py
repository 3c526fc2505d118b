"""Cluster similar tracts into contiguous zones using Ward's method with size constraints.

In each round, every undersized zone proposes a merge with its lowest-cost neighbour. Mutual proposals
are merged, and zones that propose to such a pair or to a zone of at least the minimum size join it
while capacity allows. Costs are compared by order of magnitude, with a hash as tie-breaker, so that even
a smooth rent gradient produces many mutual pairs and the algorithm converges in few rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tractloom.operators.adjacency import symmetrize_pairs
from tractloom.storage.scratch import materialize, materialize_and_measure

# Decimal sums are order-independent, which keeps the zone assignments deterministic.
_TOTAL_TYPE = "decimal(28, 9)"
_ROUNDS_PER_PLAN = 8


@dataclass(frozen=True)
class ZoneSizeLimits:
    """Size limits in tracts. A zone grows to ``least`` and exceeds ``most`` only to absorb an undersized zone."""

    least: int = 8
    most: int = 20


def design_zones(
    tracts: DataFrame, pairs: DataFrame, limits: ZoneSizeLimits = ZoneSizeLimits()
) -> DataFrame:
    """Assign ``(geoid, region, value)`` tracts to zones and return ``(geoid, value, zone)``.

    A zone stays within its region, such as a county, unless it is undersized and has no remaining
    neighbour there. Only zones with no neighbours, such as islands, stay undersized. A tract with a
    null value merges with a neighbour at zero cost. A zone's ID is the geoid of one of its tracts.
    """
    tracts = materialize(tracts.select("geoid", "region", "value"))
    singleton_sql = _zone_struct_sql(
        "geoid", "region", "1L", "bigint(value IS NOT NULL)", "coalesce(value, 0)"
    )
    zones = tracts.selectExpr("geoid", f"{singleton_sql} AS zone")
    edges = (
        symmetrize_pairs(pairs)
        .join(zones.toDF("geoid", "a"), "geoid")
        .join(zones.toDF("neighbor", "b"), "neighbor")
    )
    assignments = tracts.selectExpr("geoid", "value", "geoid AS zone")
    for round_no in count(1):
        active_edges = (
            edges.select("a", "b")
            .filter(f"a.id != b.id AND a.size < {limits.least}")
            .distinct()
        )
        edges, metrics = materialize_and_measure(active_edges, n_links="count(*)")
        if not metrics["n_links"]:
            return assignments
        merges = materialize(_resolve_merges(_propose_merges(edges, limits), limits))
        for endpoint in "ab":
            joined = edges.join(merges, expr(f"{endpoint}.id = old_id"), "left")
            edges = joined.withColumn(endpoint, coalesce("merged", endpoint)).select(
                "a", "b"
            )
        joined = assignments.join(merges, expr("zone = old_id"), "left")
        assignments = joined.selectExpr(
            "geoid", "value", "coalesce(merged.id, zone) AS zone"
        )
        if round_no % _ROUNDS_PER_PLAN == 0:
            assignments = materialize(assignments)


def _zone_struct_sql(
    zone_id: str, region: str, size: str, n_values: str, total: str
) -> str:
    return f"""named_struct('id', {zone_id}, 'region', {region}, 'size', {size}, 'n_values', {n_values},
                            'total', CAST({total} AS {_TOTAL_TYPE}))"""


def _propose_merges(edges: DataFrame, limits: ZoneSizeLimits) -> DataFrame:
    """Select the best neighbour ``b`` for each undersized zone ``a``. The pair's ``rank`` is symmetric."""
    mean_diff = "try_divide(double(a.total), a.n_values) - try_divide(double(b.total), b.n_values)"
    # Ward's criterion: the increase in the sum of squared deviations caused by merging the two zones.
    cost = f"coalesce(pow({mean_diff}, 2) * try_divide(a.n_values * b.n_values, a.n_values + b.n_values), 0)"
    rank = f"""named_struct(
        'strain', CASE WHEN NOT a.region <=> b.region THEN 2 WHEN a.size + b.size > {limits.most} THEN 1 ELSE 0 END,
        'cost', floor(log2({cost} + 1e-12)),
        'draw', xxhash64(least(a.id, b.id), greatest(a.id, b.id)))"""
    return (
        edges.groupBy("a")
        .agg(expr(f"min(struct({rank} AS rank, b)) AS best"))
        .select("a", "best.*")
    )


def _resolve_merges(proposals: DataFrame, limits: ZoneSizeLimits) -> DataFrame:
    """Return ``(old_id, merged)`` for every zone that is merged in this round."""
    proposed_pairs = proposals.selectExpr(
        "least(a.id, b.id) AS root", "greatest(a.id, b.id) AS other"
    )
    mutual_pairs = proposed_pairs.groupBy("root", "other").count().filter("count = 2")
    pair_roots = mutual_pairs.selectExpr(
        "explode(array(root, other)) AS partner", "root"
    )
    eligible = proposals.join(pair_roots, expr("b.id = partner"), "left").filter(
        f"root IS NOT NULL OR b.size >= {limits.least}"
    )
    # Target zones have a null rank, so they sort first and are always accepted.
    endpoints = eligible.selectExpr(
        "coalesce(root, b.id) AS root", "stack(2, a, rank, b, NULL) AS (zone, rank)"
    )
    candidates = endpoints.groupBy("root", "zone").agg(
        expr("IF(count(rank) = count(*), min(rank), NULL) AS rank")
    )
    window_sql = "OVER (PARTITION BY root ORDER BY rank NULLS FIRST, zone.id)"
    accepted = candidates.selectExpr(
        "*", f"sum(zone.size) {window_sql} AS size_so_far"
    ).filter(f"rank IS NULL OR rank.strain > 0 OR size_so_far <= {limits.most}")
    sums = (
        f"sum(zone.{field}) OVER (PARTITION BY root)"
        for field in ("size", "n_values", "total")
    )
    region = "max(IF(zone.id = root, zone.region, NULL)) OVER (PARTITION BY root)"
    return accepted.selectExpr(
        "zone.id AS old_id", f"{_zone_struct_sql('root', region, *sums)} AS merged"
    )
