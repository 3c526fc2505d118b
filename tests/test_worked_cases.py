"""End-to-end job tests on small synthetic inputs with hand-computed results, including ties and boundary values."""

import json
import math
from pathlib import Path

from tests.support.builders import (
    block,
    body,
    make_timestamp,
    make_nad83_geometry,
    make_estimate,
    response,
    ring,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tests.support.plain_geometry import Shape
from tractloom.plans import (
    boundaries,
    distributions,
    districts,
    history,
    neighbors,
    prices,
    publishing,
    series,
    zones,
)
from tractloom.scope import Scope
from tractloom.storage.store import Store

A, B, C, D, E = (f"3600500{number}00" for number in ("01", "02", "03", "04", "05"))
CONSTANT_CPI = [(year, 100.0) for year in range(2009, 2026)]


def make_adjacent_tracts(*geoids):
    return [
        {
            "geoid": geoid,
            "statefp": geoid[:2],
            "countyfp": geoid[2:5],
            "geometry": make_nad83_geometry([block(column, 0)]),
        }
        for column, geoid in enumerate(geoids)
    ]


def make_estimates(*rows):
    return [
        make_estimate(i, geoid, year, rent, **dict(*overrides))
        for i, (geoid, year, rent, *overrides) in enumerate(rows)
    ]


def test_refetch_changes_compares_first_and_latest_responses(spark, tmp_path):
    responses = [
        response(1, body((A, "900"), (B, "5"), (B, "7"), (C, None), (D, "1"))),
        response(2, body((A, "1")), fetched=1),
        response(3, body((A, "900.0"), (B, "5"), (C, "N/A"), (E, "-1")), fetched=1),
        response(4, "[[", fetched=2),
        *[response(5, body((A, "3")), page=1)] * 2,
    ]
    result_df = history.refetch_changes(
        spark, write_tables(tmp_path, survey_responses=responses)
    )
    changes = [
        (B, "revised", 7.0, 5.0),
        (D, "withdrawn", 1.0, None),
        (E, "added", None, -1.0),
    ]
    assert_same_rows(result_df, [(2020, "36", 0, *change) for change in changes])


def test_year_coverage_reports_gaps_and_requests_to_retry(spark, tmp_path):
    attempts = [
        (2020, 0, 200),
        (2020, 0, 500),
        (2021, 0, 200),
        (2021, 1, None),
        (2021, 1, 500),
        (2022, 4, 404),
    ]
    rows = [
        response(i, body(), year, page, status)
        for i, (year, page, status) in enumerate(attempts)
    ]
    out = str(tmp_path / "out")
    result_df = history.year_coverage_gaps(
        spark, write_tables(tmp_path, survey_responses=rows), out, Scope(2020, 2023)
    )
    expected_coverage = [
        (1, 1, "complete"),
        (2, 1, "partial"),
        (1, 0, "unavailable"),
        (0, 0, "not_requested"),
    ]
    assert_same_rows(
        result_df,
        [
            ("36", year, *counts)
            for year, counts in enumerate(expected_coverage, start=2020)
        ],
    )
    retry_df = Store(spark, out).read("requests_to_repeat").select("year", "page")
    assert_same_rows(retry_df, [(2021, 1), (2022, 4), (2023, None)])


def test_price_index_validation_checks_only_required_years(spark, tmp_path):
    files = [
        ("sound", "cpi,year\n1,2022\n2,2023\n3,2025\n0,1999\n0,1999"),
        ("faulty", "year,cpi\n2022,1\n2022,1\n2023,0"),
        ("empty", ""),
    ]
    result_df = prices.price_index_validation(
        spark, write_tables(tmp_path, price_files=files), Scope(2022, 2023)
    )
    expected = [
        ("sound", True, "", "", "", True),
        ("faulty", False, "2025", "2022", "2023", False),
        ("empty", False, "2022,2023,2025", "", "", False),
    ]
    assert_same_rows(result_df, expected)


def test_tract_attribute_checks_at_boundary_values(spark, tmp_path):
    def make_tract(code, name, **overrides):
        codes = {
            "geoid": f"36005{code}",
            "statefp": "36",
            "countyfp": "005",
            "tractce": code,
            "name": name,
        }
        boundary_values = {
            "aland": 0,
            "awater": 9999999,
            "intptlat": "+90",
            "intptlon": "-180",
        }
        return {
            **codes,
            "mtfcc": "G5020",
            "funcstat": "S",
            **boundary_values,
            **overrides,
        }

    invalid_tract = make_tract(
        "000200", "2.00", aland=10**7, funcstat=None, intptlat="90.1"
    )
    rows = [
        make_tract("000100", "1"),
        make_tract("998999", "9989.99"),
        make_tract("000099", "any"),
        invalid_tract,
        invalid_tract,
    ]
    rows += [
        make_tract("999000", "9990"),
        make_tract("000300", "3", statefp="34", mtfcc="g5020"),
    ]
    violations = {
        "000099": ["tract_code"],
        "999000": ["tract_code"],
        "000200": ["name", "area", "status", "internal_point"],
        "000300": ["geoid", "feature_class"],
    }
    result_df = boundaries.tract_attribute_checks(
        spark, write_tables(tmp_path, tract_shapes=rows)
    )
    assert_same_rows(
        result_df,
        [
            (f"36005{code}", rule)
            for code, rules in violations.items()
            for rule in rules
        ],
    )


def test_pooled_median_within_bracket_at_boundary_and_top_coded(spark, tmp_path):
    counts = [
        (A, 2020, [1, 1, 0, 0, 0, 0, 0, 0]),
        (B, 2020, [0, 3, 1, 0, 0, 0, 0, 0]),
        (A, 2021, [2, 0, 0, 0, 0, 0, 0, 2]),
        (B, 2021, [9, -1, 0, 0, 0, 0, 0, 0]),
        (A, 2022, [1, 0, 0, 0, 0, 0, 0, 2]),
        (A, 2023, [0] * 8),
    ]
    rows = make_estimates(
        *(
            (geoid, year, None, {"brackets": brackets})
            for geoid, year, brackets in counts
        )
    )
    data_dir = write_tables(
        tmp_path,
        survey_estimates=rows,
        district_members=[(g, "D", None) for g in (A, A, B)],
    )
    expected = [
        ("D", 2020, 6, 625.0, False),
        ("D", 2021, 4, 500.0, False),
        ("D", 2022, 3, 3000.0, True),
    ]
    assert_same_rows(districts.pooled_bracket_median(spark, data_dir), expected)


def test_outliers_are_scored_by_median_absolute_deviation(spark, tmp_path):
    log2_offsets = {2020: [-6, -1, -1, 0, 0, 0, 1, 4, 7], 2021: [0, 0, 0, 9]}
    rents = [
        (f"36005{i:06}", year, str(2 ** (10 + n)))
        for year in log2_offsets
        for i, n in enumerate(log2_offsets[year])
    ]
    result_df = distributions.rent_outliers(
        spark, write_tables(tmp_path, survey_estimates=make_estimates(*rents))
    )
    assert_same_rows(
        result_df,
        [
            ("36005000000", 2020, 16.0, 6.0, "low"),
            ("36005000008", 2020, 131072.0, 7.0, "high"),
        ],
    )


def test_change_equal_to_margin_of_error_is_not_significant(spark, tmp_path):
    estimates_2023 = {
        A: ("250", "40"),
        B: ("251", "40"),
        C: ("150", "40"),
        D: ("149", "40"),
        E: ("900", "0"),
    }
    rows = [(geoid, 2018, "100", {"rent_moe": "15"}) for geoid in estimates_2023]
    rows += [
        (geoid, 2023, rent, {"rent_moe": margin})
        for geoid, (rent, margin) in estimates_2023.items()
    ]
    cpi_rows = [(2018, 50.0), (2023, 100.0), (2025, 100.0)]
    data_dir = write_tables(
        tmp_path, survey_estimates=make_estimates(*rows), price_index=cpi_rows
    )
    verdicts = {A: "unclear", B: "up", C: "unclear", D: "down"}
    expected = [
        (geoid, 200.0, float(estimates_2023[geoid][0]), 50.0, verdict)
        for geoid, verdict in verdicts.items()
    ]
    assert_same_rows(series.significant_rent_change(spark, data_dir), expected)


def test_autocorrelation_of_clustered_alternating_and_constant_rents(spark, tmp_path):
    rents_by_year = {2020: "1133", 2021: "1313", 2022: "2222", 2023: "1030"}
    rows = make_estimates(
        *(
            (geoid, year, rent)
            for year in rents_by_year
            for geoid, rent in zip((A, B, C, D), rents_by_year[year])
        )
    )
    data_dir = write_tables(
        tmp_path,
        survey_estimates=rows,
        tract_shapes=make_adjacent_tracts(A, B, C, D) * 2,
    )
    expected = [
        (2020, 4, 3, 1 / 3),
        (2021, 4, 3, -1.0),
        (2022, 4, 3, None),
        (2023, 2, 0, None),
    ]
    assert_same_rows(
        neighbors.neighbor_rent_autocorrelation(spark, data_dir),
        [("36", *row) for row in expected],
    )


def test_district_map_dissolves_tracts_into_one_feature(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        survey_estimates=make_estimates(
            (A, 2020, "1000"), (B, 2020, "1001"), (C, 2020, "9")
        ),
        tract_shapes=make_adjacent_tracts(A, B, C),
        district_members=[
            (A, "D", "Dale"),
            (B, "D", "Dale"),
            (B, "D", "DALE"),
            (E, "no outline", None),
        ],
        price_index=CONSTANT_CPI,
    )
    result_df = publishing.district_rent_map(
        spark, data_dir, str(tmp_path / "out"), Scope(2020, 2021)
    )
    assert_same_rows(result_df, [("D", "Dale", 1000.0, None)])
    (feature,) = (
        json.loads(row.value)
        for row in Store(spark, str(tmp_path / "out")).read("features").collect()
    )
    assert feature["properties"] == {
        "nta_code": "D",
        "nta_name": "Dale",
        "rent_2020": 1000,
        "rent_2021": None,
    }
    (shell,) = feature["geometry"]["coordinates"]
    assert (
        len(shell) == 7 and Shape([[shell]]).area == Shape([[block(0, 0, 2, 1)]]).area
    )


def test_annual_index_is_written_as_csv_partitioned_by_state(spark, tmp_path):
    readings = [
        (1, 1, 9.0),
        (2, 1, 10.0),
        (3, 2, 20.0),
        (4, 3, math.inf),
        (5, 13, 99.0),
    ]
    rows = [
        (i, "36", 2020, month, cpi, make_timestamp(0)) for i, month, cpi in readings
    ] + [(6, "00", 2021, 1, 5.0, make_timestamp(0))]
    out = Path(tmp_path, "out")
    result_df = prices.annual_index_from_monthly(
        spark, write_tables(tmp_path, price_readings=rows), str(out)
    )
    assert_same_rows(
        result_df, [("36", 2020, 2, 15.0, False), ("00", 2021, 1, 5.0, False)]
    )
    csv_by_partition = {
        file.parent.name: file.read_text() for file in out.glob("*/*.csv")
    }
    assert csv_by_partition == {
        "state=36": "year,cpi\n2020,15.0\n",
        "state=00": "year,cpi\n2021,5.0\n",
    }


def test_invalid_features_are_quarantined(spark, tmp_path):
    bowtie = ring((0, 0), (1, 1), (1, 0), (0, 1))
    features = [
        {"geometry": {"type": "Polygon", "coordinates": [shell]}}
        for shell in (block(0, 0), bowtie)
    ]
    files = [
        (
            1,
            "zones.geojson",
            json.dumps({"type": "FeatureCollection", "features": features}),
        )
    ]
    zones.outline_validation(
        spark, write_tables(tmp_path, zone_files=files), str(tmp_path / "out")
    )
    rejected_df = Store(spark, str(tmp_path / "out")).read("rejected_features")
    assert_same_rows(
        rejected_df.select("file_id", "feature_no", "verdict"),
        [(1, 2, "self_crossing")],
    )
