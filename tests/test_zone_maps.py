"""Tests for maps from user-supplied zone files, harmonized maps and incremental refresh. Invalid files are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import builders as build
from tests.support import plain_jobs as plain
from tests.support.builders import (
    block,
    make_nad83_geometry,
    make_estimate,
    write_file,
    make_zone_geojson,
)
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.plain_geometry import Shape, project
from tractloom import cli
from tractloom.errors import InputError
from tractloom.operators import containment
from tractloom.plans.map_refresh import refresh_zone_map
from tractloom.plans.rent_maps import harmonized_zone_rent_map, run_zone_map
from tractloom.plans.zone_files import mended_zone_file_rent_map, run_zone_file_maps
from tractloom.scope import Scope
from tractloom.storage.store import Store

ONE_YEAR = Scope(2019, 2019)


def around(start_column, n_tracts):
    """Return a ring enclosing ``n_tracts`` consecutive tracts from ``write_tract_row_tables``."""
    return block(start_column - 0.25, -1, n_tracts + 0.5, 3)


def write_tract_row_tables(data_dir, rents, columns=None, zones=(), **overrides):
    """Write input tables for a row of tracts, with a CPI that doubles between 2019 and the base year."""
    columns = columns or {name: column for column, name in enumerate(rents)}
    fips_codes = {"statefp": "36", "countyfp": "005"}
    tracts = [
        {
            "geoid": f"36005{name}",
            **fips_codes,
            "geometry": make_nad83_geometry([block(x, 0)]),
        }
        for name, x in columns.items()
    ]
    default_tables = {
        "survey_estimates": [
            make_estimate(i, f"36005{name}", 2019, str(rents[name]))
            for i, name in enumerate(rents)
        ],
        "tract_shapes": tracts + tracts[:1],
        "zone_shapes": [
            (zone_id, code, code, "test", points and make_nad83_geometry([points]))
            for zone_id, code, points in zones
        ],
        "price_index": [(2019, 100.0), (2020, 200.0), (2025, 200.0)],
    }
    return build.write_tables(data_dir, **(default_tables | overrides))


def features(path):
    return json.loads(Path(path).read_text())["features"]


def read_rents(path, key="nta_code"):
    return [
        (feature["properties"][key], feature["properties"]["rent_2019"])
        for feature in features(path)
    ]


@pytest.mark.parametrize("split_bytes", [128, 10**6])
def test_writes_one_map_per_zone_file(spark, tmp_path, split_bytes):
    overlapping = [[block(-1, -1, 2.75, 3)], [block(1.25, -2, 2.25, 5)]]
    files = {
        "a/name=my zones.json&id=1.json": make_zone_geojson(
            ("Z", [[around(0, 2)]]),
            ("OPEN", [[around(0, 4)[:-1]]]),
            ("Z", [[around(1, 2)]]),
            (None, [[around(0, 1)]]),
        ),
        "b/name=my zones.json&id=2.json": make_zone_geojson(
            ("Z", [[around(1, 2)]]), ("BOTH", overlapping), ("NULL", None)
        ),
        "id=3.json": make_zone_geojson(),
        "id=4.json": "",
        "id=5.json": make_zone_geojson(("Z", [[around(0, 1)]]))[:-9],
    }
    for name, text in files.items():
        write_file(tmp_path / "zones" / name, text)
    data_dir = write_tract_row_tables(
        tmp_path / "tables", {"a": 100, "b": 200, "c": 700, "d": 900}
    )
    run = run_zone_file_maps(
        spark,
        data_dir,
        str(tmp_path / "zones"),
        str(tmp_path / "out"),
        ONE_YEAR,
        split_bytes,
    )

    first_map, second_map = sorted(Path(*run.paths).iterdir())
    assert (first_map.name, second_map.name) == (
        "my_zones.1.geojson",
        "my_zones.2.geojson",
    )
    assert read_rents(first_map) == [("Z", 400), ("Z", 400), (None, None)]
    assert read_rents(second_map) == [("Z", 900), ("BOTH", 400)]
    assert features(second_map)[1]["geometry"] == {
        "type": "MultiPolygon",
        "coordinates": overlapping,
    }
    assert run.row_counts == dict(
        observations=4,
        files=5,
        readable_files=2,
        features=7,
        crosswalk=8,
        zone_years=3,
        zones=5,
        maps=2,
    )
    store = Store(spark, str(tmp_path / "out" / "tables"))
    assert_same_rows(store.read("rejected_files").select("file_id"), [(3,), (4,), (5,)])
    rejected_df = store.read("rejected_features").select(
        "file_id", "feature_no", "verdict"
    )
    assert_same_rows(rejected_df, [(1, 2, "open_ring"), (2, 3, "no_polygon")])


def test_mend_option_includes_repaired_zones_in_maps(spark, tmp_path):
    geometries = {
        "sound": [[around(0, 1)]],
        "open": [[around(0, 2)[:-1]]],
        "line": [[around(0, 3)[:2]]],
        "feet": [[[project(*point) for point in around(1, 2)]]],
        "stray hole": [[around(2, 1), around(0, 1)]],
    }
    write_file(tmp_path / "zones" / "id=1.json", make_zone_geojson(*geometries.items()))
    write_file(
        tmp_path / "zones" / "id=2.json",
        make_zone_geojson(("open", [[around(2, 1)[:-1]]])),
    )
    input_args = [
        "--data",
        write_tract_row_tables(tmp_path / "in", {"a": 100, "b": 200, "c": 700}),
        "--zones",
        str(tmp_path / "zones"),
    ]
    assert (
        cli.main(
            ["zone-file-maps", *input_args, "--out", str(tmp_path / "out"), "--mend"]
        )
        == 0
    )

    first_map, second_map = sorted((tmp_path / "out" / "maps").iterdir())
    assert read_rents(first_map) == [
        ("sound", 200),
        ("open", 300),
        ("feet", 900),
        ("stray hole", 1400),
    ]
    assert [defect for defect, _ in read_rents(first_map, "mended_fault")] == [
        None,
        "open_ring",
        "out_of_range",
        "stray_hole",
    ]
    assert read_rents(second_map) == [("open", 1400)]
    valid_coords, _, reprojected_coords, _ = (
        feature["geometry"]["coordinates"] for feature in features(first_map)
    )
    assert valid_coords == geometries["sound"][0]
    assert all(
        any(point == pytest.approx(corner, abs=1e-8) for corner in around(1, 2))
        for point in reprojected_coords[0]
    )
    rejected_df = Store(spark, str(tmp_path / "out" / "tables")).read(
        "rejected_features"
    )
    assert_same_rows(
        rejected_df.select("file_id", "feature_no", "verdict"), [(1, 3, "short_ring")]
    )


def test_repaired_maps_match_brute_force_on_output_geometries(
    spark, data_dir, tmp_path
):
    result_df = mended_zone_file_rent_map(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path / "tables"))
    zones = [row.asDict(recursive=True) for row in store.read("zone_rents").collect()]
    for zone in zones:
        zone.update(
            shape=Shape.in_plane(zone["geometry"]),
            key=(zone["file_id"], zone["nta_code"], zone["nta_name"]),
        )
    tracts = plain.tracts(data_dir)
    memberships = [
        (geoid, zone["key"])
        for geoid in tracts
        for zone in plain.find_containing_zones(tracts[geoid]["shape"], zones)
    ]
    rents = [(*key, rent) for key, rent in plain.rents(data_dir).items()]
    medians = plain.compute_yearly_medians(
        rents, memberships, plain.load_inflation_factors(data_dir)
    )
    expected = [
        (
            z["file_id"],
            z["feature_no"],
            *z["key"][1:],
            z["mended_fault"],
            *medians[z["key"]],
        )
        for z in zones
    ]
    assert_same_rows(result_df, expected, 0)

    processed_df = result_df.select("file_id", "feature_no").union(
        store.read("rejected_features")["file_id", "feature_no"]
    )
    assert_same_rows(
        processed_df,
        [
            (f["file_id"], f["feature_no"])
            for f in plain.load_submitted_features(data_dir)
        ],
    )
    assert any(zone["mended_fault"] for zone in zones)


def test_zone_map_repairs_zone_file_geometries(spark, tmp_path):
    geometries = {
        "sound": [[around(0, 2)[::-1]]],
        "open": [[around(0, 2)[:-1]]],
        "feet": [[[project(*point) for point in around(1, 2)]]],
        "stray hole": [[around(2, 1), around(0, 1)]],
        "doubled": [[around(0, 1)], [around(0, 1)]],
        "line": [[around(0, 3)[:2]]],
    }
    zones_path = write_file(
        tmp_path / "zones.geojson", make_zone_geojson(*geometries.items())
    )
    out = str(tmp_path / "map.geojson")
    run_zone_map(
        spark,
        write_tract_row_tables(tmp_path / "tables", {"a": 100, "b": 200, "c": 700}),
        out,
        ONE_YEAR,
        zones_path,
    )
    assert read_rents(out) == list(zip(geometries, [300, 300, 900, 1400, 200, None]))
    assert (
        features(out)[0]["geometry"]["coordinates"] == geometries["sound"][0]
        and features(out)[-1]["geometry"] is None
    )


def test_harmonization_preserves_history_of_split_and_merged_tracts(spark, tmp_path):
    rents = {"split": 1000, "left": 500, "sliver": 9999, "outside": 300, "bare": 7777}
    changes = [("split", "east", 10), ("split", "west", 30), ("left", "merged", 30)]
    changes += [
        ("sliver", "merged", 0),
        ("unrented", "merged", 60),
        ("unrented", "bare", 5),
    ]
    estimates = [
        make_estimate(i, f"36005{name}", 2019, str(rent))
        for i, (name, rent) in enumerate(rents.items())
    ]
    crosswalk = [
        (f"36005{old}", f"36005{new}", land_area) for old, new, land_area in changes
    ]
    data_dir = write_tract_row_tables(
        tmp_path,
        rents,
        {"east": 0, "west": 1, "merged": 2, "outside": 3, "bare": 4},
        [
            (1, "SPLIT", around(0, 2)),
            (2, "MERGED", around(2, 1)),
            (3, "SAME", around(3, 1)),
            (4, "BARE", around(4, 1)),
        ],
        survey_estimates=[
            *estimates,
            make_estimate(9, "36005east", 2020, "1234"),
            make_estimate(8, "36119abroad", 2019, "900"),
        ],
        tract_changes=[*crosswalk, ("36119abroad", "36005merged", 10)],
    )
    out = str(tmp_path / "map.geojson")
    year_args = ["--start", "2019", "--end", "2020"]
    assert (
        cli.main(
            ["zone-map", "--harmonize", "--data", data_dir, "--out", out, *year_args]
        )
        == 0
    )
    assert read_rents(out) == [
        ("SPLIT", 2000),
        ("MERGED", 1200),
        ("SAME", 600),
        ("BARE", None),
    ]
    assert [feature["properties"]["rent_2020"] for feature in features(out)] == [
        1234,
        None,
        None,
        None,
    ]


def test_harmonized_map_matches_brute_force(spark, data_dir):
    rents, sources = dict(plain.rents(data_dir)), {}
    for row in read_table_rows(data_dir, "tract_changes"):
        sources.setdefault(row["new_geoid"], []).append(
            (row["old_geoid"], row["shared_land"])
        )
    for geoid, year in (
        (geoid, year) for geoid in sources for year in range(2009, 2020)
    ):
        source_rents = [
            (plain.rents(data_dir).get((old, year)), area)
            for old, area in sources[geoid]
            if area > 0
        ]
        total_area = sum(area for rent, area in source_rents if rent)
        rents[geoid, year] = (
            sum(rent * area for rent, area in source_rents if rent) / total_area
            if total_area
            else None
        )
    zones_by_tract = plain.zones_around(data_dir)
    memberships = [
        (geoid, (zone["nta_code"], zone["nta_name"]))
        for geoid in zones_by_tract
        for zone in zones_by_tract[geoid]
    ]
    observations = [(*key, rent) for key, rent in rents.items()]
    medians = plain.compute_yearly_medians(
        observations, memberships, plain.load_inflation_factors(data_dir)
    )
    labels = [
        (z["zone_id"], z["layer"], z["nta_code"], z["nta_name"])
        for z in plain.zones(data_dir)
    ]
    assert_same_rows(
        harmonized_zone_rent_map(spark, data_dir),
        [(*label, *medians[label[2:]]) for label in labels],
        0,
    )


def test_refresh_checks_only_changed_geometries_and_reuses_unaffected_medians(
    spark, tmp_path, monkeypatch
):
    store_dir = str(tmp_path / "store")
    out = str(tmp_path / "map.geojson")
    rents = {"a": 100, "b": 200, "c": 300, "d": 400, "e": 500, "f": 600, "g": 700}
    columns = dict(zip(rents, (0, 1, 10, 11, 20, 30, 40)))
    unchanged_zones = [
        (1, "STEADY", around(0, 2)),
        (2, "GAINS", around(20, 2)),
        (3, "REVISED", around(40, 1)),
        (4, "NO", None),
    ]
    initial_dir = write_tract_row_tables(
        tmp_path / "1",
        rents,
        columns,
        [*unchanged_zones, (5, "REDRAWN", around(10, 1)), (6, "ID", around(30, 1))],
    )
    refresh_zone_map(spark, initial_dir, store_dir, out, scope=ONE_YEAR)
    assert read_rents(out, "zone_id") == [
        (1, 300),
        (2, 1000),
        (3, 1400),
        (4, None),
        (5, 600),
        (6, 1200),
    ]

    join_input_sizes = []
    within_pairs = containment.within_pairs

    def within_pairs_spy(inner, outer):
        join_input_sizes.append((inner.n_rows, outer.n_rows))
        return within_pairs(inner, outer)

    monkeypatch.setattr(containment, "within_pairs", within_pairs_spy)
    zones = [*unchanged_zones, (5, "REDRAWN", around(11, 1)), (7, "ID", around(30, 1))]
    updated_inputs = rents | {"g": 750, "new": 900}, columns | {"new": 21}, zones
    run = refresh_zone_map(
        spark,
        write_tract_row_tables(tmp_path / "2", *updated_inputs),
        store_dir,
        out,
        scope=ONE_YEAR,
    )
    assert read_rents(out, "zone_id") == [
        (1, 300),
        (2, 1400),
        (3, 1500),
        (4, None),
        (5, 800),
        (7, 1200),
    ]
    # The new tract is checked against its zone and the redrawn zone, then the redrawn zone against one existing tract.
    assert join_input_sizes == [(1, 2), (1, 1)]
    assert (run.row_counts["recomputed_zones"], run.row_counts["valued_zones"]) == (
        3,
        5,
    )
    changes = [
        (1, "kept", 2, 0, 0),
        (2, "kept", 2, 1, 0),
        (3, "kept", 1, 0, 0),
        (4, "kept", 0, 0, 0),
    ]
    changes += [(5, "redrawn", 1, 1, 1), (6, "removed", 0, 0, 1), (7, "added", 1, 1, 0)]
    assert_same_rows(Store(spark, store_dir).read("zone_changes"), changes)

    published_bytes = Path(out).read_bytes()
    version = Store(spark, store_dir).version
    missing_cpi_dir = write_tract_row_tables(
        tmp_path / "3", *updated_inputs[:2], zones[:2], price_index=[(2025, 1.0)]
    )
    with pytest.raises(InputError, match="2019"):
        refresh_zone_map(spark, missing_cpi_dir, store_dir, out, scope=ONE_YEAR)
    assert (
        Path(out).read_bytes(),
        Store(spark, store_dir).version,
        len(join_input_sizes),
    ) == (published_bytes, version, 2)
