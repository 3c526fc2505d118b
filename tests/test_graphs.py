import math
import random
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support import plain_jobs as plain
from tests.support.builders import frame
from tests.support.compare import assert_same_rows
from tests.support.plain_geometry import find_connected_components, find_neighbors
from tractloom.operators.components import connected_components
from tractloom.operators.fill import fill_from_neighbors
from tractloom.operators.zoning import ZoneSizeLimits, design_zones
from tractloom.plans.neighbors import contiguous_zone_design


def group_by_label(pairs) -> list[set]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return sorted(groups.values(), key=min)


def make_grid_edges(width, height):
    node_ids = {(x, y): f"{x:02}-{y:02}" for x in range(width) for y in range(height)}
    return [
        (node_id, node_ids[neighbor])
        for (x, y), node_id in node_ids.items()
        for neighbor in ((x + 1, y), (x, y + 1))
        if neighbor in node_ids
    ]


def to_adjacency(edges):
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return neighbors


def test_connected_components_handles_chain_and_star_exceeding_task_limit(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10**12), 4500)
    edges = [
        *pairwise(nodes[:3000]),
        *((nodes[3000], leaf) for leaf in nodes[3001:4490]),
    ]
    edges += [*((node, node) for node in nodes[4490:]), *edges[:50]]
    rng.shuffle(edges)
    actual = connected_components(
        frame(spark, "a bigint, b bigint", edges).repartition(6), links_per_task=500
    ).collect()
    assert len(actual) == len(nodes)
    assert group_by_label(actual) == sorted(
        find_connected_components(nodes, to_adjacency(edges)), key=min
    )


def test_connected_components_handles_empty_input(spark):
    assert connected_components(frame(spark, "a string, b string", [])).isEmpty()


@pytest.mark.parametrize(
    "links_per_task", [10_000, 60], ids=["inside tasks", "by joins"]
)
def test_fill_from_neighbors_matches_reference_implementation(spark, links_per_task):
    edges = [*make_grid_edges(6, 5), ("island a", "island b")]
    neighbors = {**to_adjacency(edges), "alone": set()}
    values_by_year = {
        2020: {"00-00": 100.0, "05-04": 900.0, "02-00": 350.0},
        2021: {"island a": 7.0},
    }
    rows = [
        (geoid, year, values.get(geoid))
        for year, values in values_by_year.items()
        for geoid in neighbors
    ]
    expected = [
        (geoid, year, *result)
        for year, values in values_by_year.items()
        for geoid, result in plain.impute_from_neighbors(values, neighbors).items()
    ]
    values_df = frame(spark, "geoid string, year int, value double", rows)
    edges_df = frame(spark, "geoid_a string, geoid_b string", edges)
    assert_same_rows(fill_from_neighbors(values_df, edges_df, links_per_task), expected)


def run_zone_design(spark, rows, edges, size_limits):
    tracts_df = frame(spark, "geoid string, region string, value double", rows)
    assignments = design_zones(
        tracts_df, frame(spark, "geoid_a string, geoid_b string", edges), size_limits
    ).collect()
    assert sorted(row.geoid for row in assignments) == sorted(row[0] for row in rows)
    return group_by_label((row.geoid, row.zone) for row in assignments)


def test_zones_do_not_cross_rent_discontinuity(spark):
    rows = [
        (f"{x:02}-{y:02}", "county", (x >= 5) + y / 100)
        for x in range(10)
        for y in range(6)
    ]
    for zone in run_zone_design(
        spark, rows, make_grid_edges(10, 6), ZoneSizeLimits(least=4, most=30)
    ):
        assert len(zone) >= 4 and len({geoid < "05" for geoid in zone}) == 1


def test_undersized_zones_are_merged_and_result_is_independent_of_partitioning(
    spark, settings
):
    rows = [
        (f"{x:02}-{y:02}", "county", None if x == y else x * y / 50)
        for x in range(19)
        for y in range(18)
    ]
    rows += [("exclave", "other county", 1.0), ("no outline", "county", 1.0)]
    edges = [*make_grid_edges(19, 18), ("03-03", "exclave")]
    zones = run_zone_design(spark, rows, edges, ZoneSizeLimits(least=4, most=9))
    assert [zone for zone in zones if len(zone) < 4] == [{"no outline"}]
    assert all(
        len(find_connected_components(zone, to_adjacency(edges))) == 1 for zone in zones
    )
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rerun_zones = run_zone_design(
        spark, rows[::-1], edges[::-1], ZoneSizeLimits(least=4, most=9)
    )
    assert set(map(frozenset, rerun_zones)) == set(map(frozenset, zones))


def test_designed_zones_are_contiguous_well_sized_and_more_homogeneous_than_counties(
    spark, data_dir
):
    tracts = plain.tracts(data_dir)
    rents = plain.rents(data_dir)
    neighbors = find_neighbors(
        {geoid: tract["shape"] for geoid, tract in tracts.items()}
    )
    rows = contiguous_zone_design(spark, data_dir).collect()
    zones = group_by_label((row.geoid, row.zone_code) for row in rows)

    def get_rents(group):
        return [rents[geoid, 2023] for geoid in group if (geoid, 2023) in rents]

    def sum_squared_deviations(groups):
        return sum(
            len(values) * statistics.pvariance(map(math.log, values))
            for values in map(get_rents, groups)
            if values
        )

    expected = [
        (
            geoid,
            rents.get((geoid, 2023)),
            min(zone),
            len(zone),
            statistics.median(get_rents(zone) or [None]),
        )
        for zone in zones
        for geoid in zone
    ]
    assert_same_rows(rows, expected)
    assert {row.geoid for row in rows} == set(tracts)
    assert all(len(find_connected_components(zone, neighbors)) == 1 for zone in zones)
    if len(tracts) > 500:
        assert sum(len(zone) for zone in zones if 8 <= len(zone) <= 30) > 0.9 * len(
            tracts
        )
        assert sum_squared_deviations(zones) < sum_squared_deviations(
            group_by_label((geoid, geoid[:5]) for geoid in tracts)
        )
