"""Tests for the multi-measure panel using synthetic rows."""

import re

import pytest

from tests.support.builders import make_estimate, write_tables
from tests.support.compare import assert_same_rows
from tractloom.operators import panel, quantiles
from tractloom.plans.districts import multi_measure_panel

A = "36005000100"
B = "36005000200"
C = "36005000300"
ESTIMATES = [
    make_estimate(1, A, 2020, "900", 0, rooms="9"),
    *[make_estimate(2, A, 2020, "100", 1, rooms="3", income="900000")] * 2,
    make_estimate(3, B, 2020, "-666666666", rooms="4", income="900002"),
    make_estimate(4, C, 2020, "300", rooms="x", income="900001"),
    make_estimate(5, C, 2021, None),
    {**make_estimate(6, C, 2020, "7", 9), "tract": None},
]
MEMBERS = [(tract, "wide", "Wide") for tract in (A, B, C, C, None)] + [
    (B, "one", "One"),
    (A, None, "None"),
]
EXPECTED_MEDIANS = [
    ("wide", 2020, "rent", 2, 400.0),
    ("wide", 2020, "income", 3, 1_800_002.0),
    ("wide", 2020, "rooms", 2, 3.5),
    ("one", 2020, "income", 1, 1_800_004.0),
    ("one", 2020, "rooms", 1, 4.0),
]


@pytest.fixture(autouse=True)
def sized_districts(monkeypatch):
    monkeypatch.setattr(panel, "_FEW_BYTES", 0)


def build_panel(spark, folder, members=MEMBERS):
    prices = [(2020, 100.0), (2025, 200.0)]
    tables = write_tables(
        folder, survey_estimates=ESTIMATES, district_members=members, price_index=prices
    )
    return multi_measure_panel(spark, tables)


@pytest.mark.parametrize("most_gathered", [0, 2, 3])
def test_edge_case_medians_are_independent_of_district_size_threshold(
    spark, tmp_path, monkeypatch, most_gathered
):
    monkeypatch.setattr(panel, "_MOST_GATHERED_TRACTS", most_gathered)
    assert_same_rows(build_panel(spark, tmp_path), EXPECTED_MEDIANS)


def test_panel_is_empty_without_district_members(spark, tmp_path):
    assert build_panel(spark, tmp_path, members=[]).count() == 0


def test_small_districts_are_not_shuffled_by_measure(spark, tmp_path, monkeypatch):
    plans = []
    original_materialize = quantiles.materialize_and_measure

    def spy_materialize(df, **aggregates):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **aggregates)

    monkeypatch.setattr(quantiles, "materialize_and_measure", spy_materialize)
    build_panel(spark, tmp_path)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plans[0])
    assert sum("district_code" in keys for keys in shuffle_keys) == 1
    assert not any("measure" in keys for keys in shuffle_keys)
