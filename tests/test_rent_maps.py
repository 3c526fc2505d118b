import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import builders as build
from tests.support.builders import (
    block,
    body,
    make_nad83_geometry,
    make_estimate,
    frame,
    write_file,
)
from tests.support.compare import assert_same_rows
from tractloom import cli
from tractloom.errors import InputError
from tractloom.operators.panel import attach_panel, pivot_years
from tractloom.operators.prices import PriceIndex, annual_levels, with_regional_prices
from tractloom.plans import rent_maps
from tractloom.plans.boundaries import ingest_boundaries
from tractloom.scope import CITY, Scope
from tractloom.storage.store import Store

CPI_BY_YEAR = {2009: 200.0, 2022: 280.0, 2023: 300.0, 2025: 300.0}
CPI_CSV = "year,cpi\n" + "".join(f"{year},{cpi}\n" for year, cpi in CPI_BY_YEAR.items())


def properties(path) -> list[dict]:
    return [
        feature["properties"]
        for feature in json.loads(Path(path).read_text(encoding="utf-8"))["features"]
    ]


@pytest.fixture
def landed(tmp_path):
    """Write raw responses, a boundary archive and a CPI file for three tracts; the third has no geometry."""
    responses_by_year = {
        2009: body(
            ("36005000100", "1000"),
            ("36005000100", "1200"),
            ("36047000100", "N/A"),
            ("36061009900", "2000"),
        ),
        2022: body(("36005000100", None)),
        2023: body(
            ("36005000100", "1000"),
            ("36005000100", 1001),
            ("36047000100", "1500"),
            ("36047000100", "-666666666"),
        ),
        2024: body(("36005000100", None)),
    }
    for year, text in responses_by_year.items():
        write_file(tmp_path / "responses" / f"year={year}" / "answer.json", text)
    boundaries = [
        ("36047000100", block(1, 0)),
        ("36005000100", block(0, 0)),
        ("36081000100", None),
        ("36001000100", block(9, 9)),
    ]
    write_file(
        tmp_path / "archives" / "tracts.zip",
        build.make_zip_bytes(build.make_layer_files(boundaries)),
    )
    return (
        str(tmp_path / "responses"),
        str(tmp_path / "archives"),
        write_file(tmp_path / "index.csv", CPI_CSV),
    )


def test_tract_map_reuses_boundaries_on_rerun_and_preserves_output_on_failure(
    spark, landed, tmp_path
):
    output_path = str(tmp_path / "maps" / "tracts.geojson")
    run = rent_maps.run_tract_map(spark, *landed, output_path)
    assert run.row_counts == {
        "observations": 9,
        "crosswalk": 3,
        "zone_years": 5,
        "zones": 3,
    }
    assert properties(output_path) == [
        {
            "nta_code": "36005000100",
            "nta_name": "Tract 36005000100",
            "rent_2009": 1650,
            "rent_2023": 1000,
        },
        {
            "nta_code": "36047000100",
            "nta_name": "Tract 36047000100",
            "rent_2009": None,
            "rent_2023": -333332583,
        },
        {
            "nta_code": "36081000100",
            "nta_name": "Tract 36081000100",
            "rent_2009": None,
            "rent_2023": None,
        },
    ]

    initial_store = Store(spark, f"{output_path}.work/boundaries")
    options = [
        arg
        for pair in zip(("--responses", "--archives", "--index"), landed)
        for arg in pair
    ]
    assert (
        cli.main(["tract-map", *options, "--out", output_path, "--mask", "-666666666"])
        == 0
    )
    assert properties(output_path)[1]["rent_2023"] == 1500
    rerun_store = Store(spark, f"{output_path}.work/boundaries")
    assert all(
        initial_store.folders(name) == rerun_store.folders(name)
        for name in ("archives", "tracts", "crosswalk")
    )

    published_bytes = Path(output_path).read_bytes()
    with pytest.raises(InputError, match="for 2024"):
        rent_maps.run_tract_map(spark, *landed, output_path, replace(CITY, end=2024))
    assert (
        cli.main(["tract-map", *options, "--out", output_path, "--base-year", "2030"])
        == 1
    )
    assert Path(output_path).read_bytes() == published_bytes


def test_replaced_archive_is_reingested(spark, landed, tmp_path):
    paths = landed[1], str(tmp_path / "store")
    assert ingest_boundaries(spark, *paths).count() == 3
    write_file(
        tmp_path / "archives" / "tracts.zip",
        build.make_zip_bytes(build.make_layer_files([("36061000100", block(0, 0))])),
    )
    assert_same_rows(
        ingest_boundaries(spark, *paths).select("geoid"), [("36061000100",)]
    )


def test_tract_map_rerun_uses_only_specified_archives(spark, landed, tmp_path):
    output_path = str(tmp_path / "tracts.geojson")
    layer_files = build.make_layer_files([("36005000100", block(0, 0))])
    write_file(tmp_path / "fewer" / "one.zip", build.make_zip_bytes(layer_files))
    for archives_dir, n_features in (
        (landed[1], 3),
        (str(tmp_path / "fewer"), 1),
        (landed[1], 3),
    ):
        rent_maps.run_tract_map(spark, landed[0], archives_dir, landed[2], output_path)
        assert len(properties(output_path)) == n_features


def test_nationwide_map_resumes_after_last_completed_stage(
    spark, landed, tmp_path, monkeypatch
):
    zones = [
        (1, "A", "both", "market", make_nad83_geometry([block(-1, -1, 4, 3)])),
        (2, "B", "east", "borough", make_nad83_geometry([block(1, 0)])),
    ]
    build.write_parquet(tmp_path / "zones.parquet", "zone_shapes", zones)
    args = (
        *landed[:2],
        str(tmp_path / "zones.parquet"),
        landed[2],
        str(tmp_path / "out"),
        Scope(2022, 2023),
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(rent_maps, "link_outlines", raise_interrupt)
        rent_maps.run_nationwide_map(spark, *args)
    monkeypatch.setattr(
        rent_maps,
        "load_observations",
        lambda *_: pytest.fail("a finished stage ran again"),
    )
    run = rent_maps.run_nationwide_map(spark, *args)

    assert run.row_counts == {
        "observations": 5,
        "tracts": 4,
        "crosswalk": 5,
        "zone_years": 3,
        "zones": 2,
    }
    rents_by_partition = {
        Path(partition_dir).name: [
            json.loads(part_file.read_text())["properties"]["rent_2023"]
            for part_file in Path(partition_dir).glob("part-*")
        ]
        for partition_dir in run.paths
    }
    assert rents_by_partition == {"layer=market": [1001], "layer=borough": [1500]}


def write_zone_map_tables(output_dir, zone_geometry):
    def make_tract(geoid, shell):
        return {
            "geoid": geoid,
            "statefp": geoid[:2],
            "countyfp": geoid[2:5],
            "geometry": make_nad83_geometry([shell]),
        }

    return build.write_tables(
        output_dir,
        survey_estimates=[
            make_estimate(1, "36005000100", 2009, "5000"),
            make_estimate(2, "36005000100", 2009, "1000"),
            make_estimate(3, "36005000200", 2009, "2000"),
            make_estimate(5, "36005000100", 2023, "700"),
            make_estimate(4, "36005000100", 2023, "-666666666", fetched=1),
            make_estimate(6, "07005000100", 2009, "9000"),
        ],
        tract_shapes=[
            make_tract("36005000100", block(0, 0)),
            make_tract("36005000200", block(2, 0)),
            make_tract("07005000100", block(0, 1)),
        ],
        zone_shapes=[
            (1, "A", "a", "neighborhood", zone_geometry),
            (2, "A", "a", "neighborhood", None),
            (3, "A", None, "x", zone_geometry),
        ],
        price_index=CPI_BY_YEAR.items(),
    )


def test_zone_map_rebuilds_crosswalk_when_zones_change(spark, tmp_path):
    output_path = str(tmp_path / "zones.geojson")
    for width, rent in ((3.5, 1500), (5, 2250)):
        rent_maps.run_zone_map(
            spark,
            write_zone_map_tables(
                tmp_path / str(width), make_nad83_geometry([block(-1, -1, width, 4)])
            ),
            output_path,
        )
        assert properties(output_path) == [
            {"zone_id": 1, "nta_code": "A", "nta_name": "a", "rent_2009": rent},
            {"zone_id": 2, "nta_code": "A", "nta_name": "a", "rent_2009": rent},
            {"zone_id": 3, "nta_code": "A", "nta_name": None, "rent_2009": None},
        ]


def test_zone_map_cli_reads_zones_from_geojson(spark, tmp_path, capsys):
    geometry = {"type": "Polygon", "coordinates": [block(-1, -1, 5, 4)]}
    feature = {
        "type": "Feature",
        "properties": {"nta_code": "Z", "nta_name": "z"},
        "geometry": geometry,
    }
    zones_path = write_file(
        tmp_path / "zones.geojson",
        json.dumps({"type": "FeatureCollection", "features": [feature]}),
    )
    command = [
        "zone-map",
        "--data",
        write_zone_map_tables(tmp_path / "in", None),
        "--out",
        str(tmp_path / "map.geojson"),
    ]
    assert cli.main([*command, "--zones", zones_path]) == 0
    assert properties(command[-1]) == [
        {"zone_id": 1, "nta_code": "Z", "nta_name": "z", "rent_2009": 2250}
    ]
    assert (
        cli.main([*command, "--zones", write_file(tmp_path / "other.json", "{}")]) == 1
    )
    assert "not a FeatureCollection" in capsys.readouterr().err


def test_zone_map_validates_schema_and_crs(spark, tmp_path):
    data_dir = write_zone_map_tables(
        tmp_path, {"srid": 3857, "polygons": [[block(0, 0)]]}
    )
    output_path = tmp_path / "zones.geojson"
    with pytest.raises(InputError, match="EPSG:3857"):
        rent_maps.run_zone_map(spark, data_dir, str(output_path))
    with pytest.raises(InputError, match="zone_id should be bigint but is missing"):
        rent_maps.run_zone_map(
            spark,
            data_dir,
            str(output_path),
            zones_path=f"{data_dir}/tract_shapes.parquet",
        )
    assert not output_path.exists()


def test_cli_runs_table_job_by_name(spark, tmp_path):
    data_dir = write_zone_map_tables(tmp_path / "in", None)
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["run", "identity_zones", "--data", data_dir, "--out", output_path])
        == 0
    )
    assert (
        spark.read.parquet(output_path).count()
        == Store(spark, f"{output_path}.store").read("zones").count()
        == 2
    )


def test_price_index_rejects_years_with_duplicate_invalid_or_missing_cpi(spark):
    rows = [
        (2019, 5.0),
        (2019, 5.0),
        (2020, 0.0),
        (2021, None),
        (2022, float("nan")),
        (2023, 4.0),
        (2025, 8.0),
        (None, 1.0),
    ]
    price_index = PriceIndex.from_table(frame(spark, "price_index", rows), 2025)
    with pytest.raises(InputError, match="for 2019, 2020, 2021, 2022, 2024$"):
        price_index.require(range(2019, 2026))
    rents_df = frame(
        spark,
        "geoid string, year int, rent double",
        [("1", 2023, 3.0), ("1", 2024, None)],
    ).repartition(2)
    with pytest.raises(Exception, match="positive cpi for 2024"):
        pivot_years(
            rents_df.withColumn("real", price_index.real("rent")),
            ["geoid"],
            "real",
            [2023],
        ).collect()


def test_regional_prices_never_mix_cpi_series(spark):
    cpi_levels = [
        ("00", 2020, 100.0),
        ("00", 2025, 200.0),
        ("36", 2020, 10.0),
        ("36", 2025, 30.0),
        ("07", 2020, 1.0),
    ]
    readings = [
        (i, state, year, 1, cpi, build.make_timestamp(0))
        for i, (state, year, cpi) in enumerate(cpi_levels)
    ]
    excluded_readings = [
        (8, "07", 2025, 1, 9.0, build.make_timestamp(0)),
        (7, "07", 2025, 1, None, build.make_timestamp(1)),
        (9, "07", 2025, 13, 9.0, build.make_timestamp(0)),
    ]
    annual_cpi_df = annual_levels(
        frame(spark, "price_readings", readings + excluded_readings)
    )

    def adjust_for_inflation(*rows):
        return with_regional_prices(
            frame(spark, "state string, year int, rent double", rows),
            "rent",
            annual_cpi_df,
            2025,
        ).collect()

    assert_same_rows(
        adjust_for_inflation(("36", 2020, 5.0), ("07", 2020, 5.0)),
        [("36", 2020, 5.0, "36", 15.0), ("07", 2020, 5.0, "00", 10.0)],
    )
    with pytest.raises(Exception, match="covers both 2025 and 2019"):
        adjust_for_inflation(("36", 2019, 5.0))


def test_pivot_averages_values_and_drops_all_null_rows_and_columns(spark):
    df = frame(
        spark,
        "zone string, year int, v double",
        [("a", 2011, 1.0), ("a", 2011, 2.0), ("a", 2009, 4.0), ("b", 2010, None)],
    )
    wide_df = pivot_years(df, ["zone"], "v", prefix="y")
    assert wide_df.columns == ["zone", "y2009", "y2011"]
    assert_same_rows(wide_df, [("a", 4.0, 1.5)])
    assert pivot_years(df.filter("v IS NULL"), ["zone"], "v").columns == ["zone"]


def test_conflicting_columns_use_zone_values_or_get_suffixes(spark):
    zones_df = frame(
        spark, "nta_code string, nta_name string", [("A", "new"), ("B", "bare")]
    )
    wide_df = frame(
        spark, "nta_code string, nta_name string, rent_2009 double", [("A", "old", 2.5)]
    )
    assert_same_rows(
        attach_panel(zones_df, wide_df, on=["nta_code"]),
        [("A", "new", 2.0), ("B", "bare", None)],
    )
    suffixed_df = attach_panel(
        zones_df, wide_df, on=["nta_code"], suffixes=("_x", "_y")
    )
    assert suffixed_df.columns == ["nta_code", "nta_name_x", "nta_name_y", "rent_2009"]
