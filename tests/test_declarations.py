"""Tests for the encodings and coordinate systems declared by shapefiles, using synthetic archives."""

import pytest

from tests.support import builders as build
from tests.support.builders import block, write_file
from tests.support.compare import assert_same_rows
from tests.support.plain_geometry import project
from tractloom.plans.boundaries import ingest_declared_shapefiles
from tractloom.storage.store import Store

GEOGRAPHIC_WKT = """GEOGCS["a",DATUM["b",SPHEROID["c",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],
    UNIT["Degree",0.0174532925199433]]"""
STATE_PLANE_WKT = f"""PROJCS["No ""name"" [yet]",{GEOGRAPHIC_WKT},PROJECTION["Lambert_Conformal_Conic"],
    PARAMETER["False_Easting",984250.0],PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-74.0],
    PARAMETER["Standard_Parallel_1",41.03333333333333],PARAMETER["Standard_Parallel_2",40.66666666666666],
    PARAMETER["Latitude_Of_Origin",40.16666666666666],UNIT["Foot_US",0.3048006096012192]]"""
STATE_PLANE_WKT2 = """PROJCRS["d",BASEGEOGCRS["e",DATUM["f",ELLIPSOID["g",6378137,298.257222101,
    LENGTHUNIT["metre",1]]],PRIMEM["Greenwich",0]],CONVERSION["h",METHOD["Lambert Conic Conformal (2SP)"],
    PARAMETER["Latitude of false origin",40.1666666666667,ANGLEUNIT["degree",0.0174532925199433]],
    PARAMETER["Longitude of false origin",-82.2222222222222,ANGLEUNIT["grad",0.015707963267949]],
    PARAMETER["Latitude of 1st standard parallel",40.6666666666667],
    PARAMETER["Latitude of 2nd standard parallel",41.0333333333333],
    PARAMETER["Easting at false origin",300000,LENGTHUNIT["metre",1]]],CS[Cartesian,2],
    AXIS["easting (X)",east,LENGTHUNIT["US survey foot",0.304800609601219]],
    AXIS["northing (Y)",north,LENGTHUNIT["US survey foot",0.304800609601219]]]"""
LOCAL_GRID_WKT = 'LOCAL_CS["Site grid",LOCAL_DATUM["Site",0],UNIT["Meter",1.0]]'


def test_ingest_normalizes_encoding_and_crs_and_rejects_unsupported_archives(
    spark, tmp_path
):
    rings = [block(0, 0, 3, 3)[::-1], block(1, 1)]
    dbf = build.make_dbf_bytes(
        [{"GEOID": "1", "NAMELSAD": "Doña"}, {"GEOID": "2", "NAMELSAD": ""}]
    )
    default_layer = {"t.shp": build.make_shp_bytes([rings, None]), "t.dbf": dbf}
    state_plane_layer = {
        "t.shp": build.make_shp_bytes(
            [[[project(*point) for point in points] for points in rings], None]
        ),
        "t.dbf": dbf.replace("Doña".encode(), "Doña ".encode("latin-1")),
        "t.prj": STATE_PLANE_WKT.encode(),
        "t.cpg": b"88591",
    }
    local_prj = LOCAL_GRID_WKT.encode()
    for i, members in enumerate(
        [
            default_layer | {"u.prj": local_prj},
            state_plane_layer,
            default_layer | {"t.prj": local_prj},
            default_layer | {"t.cpg": b"hex"},
        ]
    ):
        write_file(tmp_path / "in" / f"id={i}.zip", build.make_zip_bytes(members))

    expected = []
    for archive_id, encoding_and_srid in enumerate(
        [("UTF-8", 4269), ("ISO-8859-1", 2263)]
    ):
        expected.append(
            (
                archive_id,
                1,
                *encoding_and_srid,
                "1",
                "Doña",
                10,
                *rings[0][0],
                *rings[0][2],
            )
        )
        expected.append((archive_id, 2, *encoding_and_srid, "2", None, 0, *[None] * 4))
    assert_same_rows(
        ingest_declared_shapefiles(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        expected,
        1e-12,
    )
    store = Store(spark, str(tmp_path / "out"))
    assert {
        row.srid for row in store.read("tracts").select("geometry.srid").collect()
    } == {4269}
    crs_rejection, encoding_rejection = sorted(
        store.read("rejected_archives").collect()
    )
    assert (crs_rejection.verdict, encoding_rejection.verdict) == (
        "other_system",
        "other_encoding",
    )
    assert "Site grid" in crs_rejection.problem and "hex" in encoding_rejection.problem
