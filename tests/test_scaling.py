"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, spark_partition_id

from tests.support.builders import body, box, feet, write_file, zones
from tests.support.compare import assert_same_rows
from tractloom.functions.geometry import with_srid
from tractloom.operators import panel, quantiles
from tractloom.operators.crosswalk import (
    build_crosswalk,
    nearest_for_uncontained,
    point_crosswalk,
    prepare_join_sides,
    share_crosswalk,
)
from tractloom.operators.skew import join_groups
from tractloom.operators.spatial_join import within_pairs
from tractloom.parallel import run_concurrently
from tractloom.plans.inputs import read_real_rents
from tractloom.scope import CITY
from tractloom.sources.responses import (
    get_latest_usable_responses,
    parse_responses,
    read_response_files,
)
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import materialize


@pytest.fixture
def plan_of(settings, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "join", [build_crosswalk, share_crosswalk, point_crosswalk, nearest_for_uncontained]
)
def test_spatial_joins_use_equi_joins_without_python_udfs(
    spark, data_dir, plan_of, join
):
    plan = plan_of(
        join(
            read_table(spark, data_dir, "tract_shapes"),
            read_table(spark, data_dir, "zone_shapes"),
        )
    )
    assert "SortMergeJoin" in plan
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoop", "Broadcast", "Python", "Arrow")
    )


@pytest.mark.parametrize("join", [build_crosswalk, share_crosswalk, point_crosswalk])
def test_exploded_join_sides_are_not_broadcast_above_row_limit(
    spark, data_dir, plan_of, settings, monkeypatch, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    monkeypatch.setattr("tractloom.operators.skew._MOST_BROADCAST_ROWS", 0)
    plan = plan_of(
        join(
            read_table(spark, data_dir, "tract_shapes"),
            read_table(spark, data_dir, "zone_shapes"),
        )
    )
    assert not any(
        "Generate" in subplan.partition("FileScan")[0]
        for subplan in plan.split("BroadcastExchange")[1:]
    )


def test_current_rents_are_pruned_filtered_and_preaggregated_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(read_real_rents(spark, data_dir, CITY))
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Sort" not in plan
    assert "partial_max_by" in plan and "income" not in plan
    assert all(
        pushed_filter in plan
        for pushed_filter in (
            "EqualTo(state,36)",
            "In(county,",
            "LessThanOrEqual(year,2023)",
        )
    )


def test_response_files_share_partitions_and_are_parsed_once(spark, tmp_path, plan_of):
    n_tasks = spark.sparkContext.defaultParallelism
    for page in range(100 * n_tasks):
        write_file(tmp_path / "year=2020" / f"page={page}.json", body())
    responses_df = read_response_files(spark, str(tmp_path), CITY)
    assert responses_df.sparkSession is spark
    assert responses_df.select(spark_partition_id()).distinct().count() <= n_tasks + 1
    assert (
        plan_of(get_latest_usable_responses(parse_responses(responses_df))).count(
            "from_json"
        )
        == 1
    )


def test_join_groups_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({"spark.sql.shuffle.partitions": "64"})
    df = spark.range(600_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 1000) AS key")
    group_counts_df = materialize(df.filter("key != 7").groupBy("key").count())
    joined_df = join_groups(df, group_counts_df, ["key"], size="count", spread_by="id")
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if(isnull("count")))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 600_000
        and sum(row[2] for row in partition_counts) == 400
    )
    assert max(row[1] for row in partition_counts) < 80_000


def test_concurrent_steps_inherit_job_group_and_complete_when_one_fails(spark):
    sc, job_group_ids = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark,
                lambda: 1 / 0,
                lambda: job_group_ids.append(sc.getLocalProperty("spark.jobGroup.id")),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_group_ids == ["nightly"]


def test_skewed_zone_is_salted_in_proportion_to_load(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "64"})
    zone_geometries = {
        str(i): feet([box(5000 * i, 0, 5000 * i + 1000, 1000)]) for i in range(100)
    }
    corners_sql = ", ".join(f"array(x + {dx}, y + {dy})" for dx, dy in box(0, 0, 1, 1))
    tracts_df = spark.range(40_000).selectExpr(
        "string(id) AS geoid", "id % 200 + 10D AS x", "id DIV 200 + 10D AS y"
    )
    join_sides = prepare_join_sides(
        tracts_df.select(
            "geoid",
            with_srid(f"array(array(array({corners_sql})))", 2263).alias("geometry"),
        ),
        zones(spark, zone_geometries),
    )
    max_rows_per_key = {}
    original_join = type(tracts_df).join

    def spy_join(left_df, right_df, *args):
        for join_keys in (
            ("cell_level", "cell_x", "cell_y", "cell_salt"),
            ("b_id", "band", "salt"),
        ):
            if set(join_keys) <= set(left_df.columns):
                max_rows_per_key[join_keys[-1]] = (
                    left_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0]
                )
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(type(tracts_df), "join", spy_join)
    assert within_pairs(*join_sides).count() == 40_000
    assert (
        set(max_rows_per_key) == {"cell_salt", "salt"}
        and max(max_rows_per_key.values()) <= 2 * 40_000 / 64
    )


@pytest.mark.parametrize("join", [build_crosswalk, share_crosswalk, point_crosswalk])
def test_salting_preserves_spatial_join_results(
    spark, data_dir, settings, monkeypatch, join
):
    tables = read_table(spark, data_dir, "tract_shapes"), read_table(
        spark, data_dir, "zone_shapes"
    )
    unsalted_rows = join(*tables).collect()
    settings({"spark.sql.shuffle.partitions": "64"})
    monkeypatch.setattr("tractloom.operators.spatial_join._SMALLEST_SHARE", 1)
    assert_same_rows(join(*tables), unsalted_rows)


def test_only_large_zone_histograms_are_shuffled(spark, plan_of, monkeypatch):
    rents_df = spark.range(120).selectExpr(
        "string(id % 40) AS geoid", "id DIV 40 AS year", "nullif(id % 17, 0) AS rent"
    )
    crosswalk_df = spark.range(50).selectExpr(
        "string(id % 40) AS geoid", "explode(array(id % 8, -1, NULL)) AS zone"
    )
    expected = panel.zone_medians(rents_df, crosswalk_df, ["zone"]).collect()
    shuffled_by_zone = {}
    original_bracket_cuts = quantiles._bracket_cuts

    def spy_bracket_cuts(*args):
        groups_df = original_bracket_cuts(*args)
        is_shuffled = any(
            "Exchange" in line and "year" in line
            for line in plan_of(groups_df).splitlines()
        )
        shuffled_by_zone.update({row.zone: is_shuffled for row in groups_df.collect()})
        return groups_df

    monkeypatch.setattr(quantiles, "_bracket_cuts", spy_bracket_cuts)
    monkeypatch.setattr(panel, "_FEW_BYTES", 0)
    for max_tracts in (5, 40):
        monkeypatch.setattr(panel, "_MOST_GATHERED_TRACTS", max_tracts)
        assert_same_rows(
            panel.zone_medians(rents_df, crosswalk_df, ["zone"]), expected, 0
        )
        assert shuffled_by_zone == {
            -1: max_tracts < 40,
            **dict.fromkeys(range(8), False),
        }
