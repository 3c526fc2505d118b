from statistics import NormalDist

import numpy as np
import pytest

from tests.support.builders import frame
from tests.support.compare import run_sql
from tractloom.operators.intervals import median_intervals
from tractloom.operators.quantiles import exact_cuts
from tractloom.plans.districts import district_rent_intervals
from tractloom.plans.districts_sql import DISTRICT_RENTS_WITH_MARGINS

ESTIMATES_SCHEMA = "area string, tract int, value double, deviation double"


def intervals(spark, rows, n_partitions=1, **options):
    result_df = median_intervals(
        frame(spark, ESTIMATES_SCHEMA, rows).repartition(n_partitions),
        ["area"],
        ["tract"],
        **options
    )
    return {row.area: row for row in result_df.collect()}


def test_intervals_match_normal_quantiles_when_median_is_normally_distributed(spark):
    groups = {
        "alone": ([(1000, 50)], NormalDist(1000, 50)),
        "pair": ([(1000, 30), (1010, 40)], NormalDist(1005, 25)),
        "far apart": ([(0, 1), (1000, 20), (9000, 1)], NormalDist(1000, 20)),
        "gap in the middle": (
            [(0, 1), (1000, 60), (5000, 80), (9000, 1)],
            NormalDist(3000, 50),
        ),
    }
    rows = [
        (name, i, *map(float, estimate))
        for name, (estimates, _) in groups.items()
        for i, estimate in enumerate(estimates)
    ]
    actual = intervals(
        spark,
        [*rows, ("alone", 1, None, 1.0), ("alone", 2, 1.0, None), (None, 0, 1.0, 1.0)],
    )
    assert set(actual) == set(groups)
    for name, (estimates, dist) in groups.items():
        assert actual[name][1:3] == (len(estimates), dist.mean)
        assert [
            dist.cdf(actual[name].low),
            dist.cdf(actual[name].high),
        ] == pytest.approx([0.05, 0.95], abs=0.02)
    assert intervals(spark, []) == {}


def test_intervals_are_identical_when_groups_are_split_across_tasks(spark):
    rng = np.random.default_rng(0)
    sizes = {"hot": 400, "odd": 77, "tied": 90, "small": 6}
    rows = [
        (
            name,
            i,
            3501.0 if name == "tied" else rng.normal(1500, 300),
            rng.uniform(1, 200),
        )
        for name, size in sizes.items()
        for i in range(size)
    ]
    assert intervals(spark, rows[::-1], 5, n_draws=201, chunk_rows=25) == intervals(
        spark, rows, n_draws=201
    )


def test_split_group_prunes_most_simulated_values_before_exact_quantiles(
    spark, monkeypatch
):
    rng, row_counts = np.random.default_rng(2), []
    rows = [("hot", i, rng.normal(1500, 300), rng.uniform(1, 200)) for i in range(6000)]

    def spy_exact_cuts(df, *args):
        row_counts.append(df.count())
        return exact_cuts(df, *args)

    monkeypatch.setattr("tractloom.operators.intervals.exact_cuts", spy_exact_cuts)
    assert intervals(spark, rows, n_draws=99, chunk_rows=300) == intervals(
        spark, rows, n_draws=99, chunk_rows=6000
    )
    assert 0 < sum(row_counts) < 0.02 * 100 * len(rows)


def test_district_intervals_agree_with_an_independent_simulation(spark, data_dir):
    groups = {
        row[:2]: row[2:] for row in run_sql(data_dir, DISTRICT_RENTS_WITH_MARGINS)[1]
    }
    rng, tail_probs = np.random.default_rng(1), []
    for code, year, n_tracts, median, low, high in district_rent_intervals(
        spark, data_dir
    ).collect():
        count, exact_median, estimates = groups.pop((code, year))
        assert (n_tracts, median) == (
            count,
            pytest.approx(exact_median, rel=1e-12),
        ) and low <= high
        rents, margins = np.array(estimates).T
        medians = np.median(rng.normal(rents, margins / 1.645, (4000, count)), axis=1)
        tail_probs.append([np.mean(medians < low), np.mean(medians > high)])
    tail_probs = np.array(tail_probs)
    assert not groups and tail_probs.mean(axis=0) == pytest.approx(
        [0.05, 0.05], abs=0.003
    )
    assert np.mean(((tail_probs < 0.02) | (tail_probs > 0.09)).any(axis=1)) <= 0.005
