"""Builders for small synthetic inputs: geometries, tables, response bodies and shapefiles."""

from __future__ import annotations

import io
import json
import struct
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractloom.functions.geometry import GEOMETRY_TYPE
from tractloom.sources.tables import SCHEMAS

HEADER = ["NAME", "B25064_001E", "state", "county", "tract"]


def make_timestamp(day_offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def ring(*points) -> list[list[float]]:
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def box(xmin, ymin, xmax, ymax) -> list[list[float]]:
    """Return a rectangle as a counter-clockwise ring."""
    return ring((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def block(column, row, width=1, height=1) -> list[list[float]]:
    """Return a rectangle in degrees on a city-block grid whose corners are exactly representable as doubles."""
    return box(
        -74 + column / 256,
        40.5 + row / 256,
        -74 + (column + width) / 256,
        40.5 + (row + height) / 256,
    )


def feet(*polygons) -> dict:
    return {"srid": 2263, "polygons": list(polygons)}


def make_nad83_geometry(*polygons) -> dict:
    return {"srid": 4269, "polygons": list(polygons)}


MISSING_GEOMETRIES = [
    None,
    make_nad83_geometry(),
    {"srid": 4269, "polygons": None},
    {"srid": None, "polygons": [[block(0, 0)]]},
]


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts, given a DDL schema or input table name. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def tracts(spark: SparkSession, geometries) -> DataFrame:
    pairs = geometries.items() if isinstance(geometries, dict) else geometries
    return frame(spark, f"geoid string, geometry {GEOMETRY_TYPE}", pairs)


def zones(spark: SparkSession, geometries: dict) -> DataFrame:
    rows = [
        (i, code, code, "test", geometry)
        for i, (code, geometry) in enumerate(geometries.items())
    ]
    return frame(spark, "zone_shapes", rows)


def write_parquet(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def make_estimate(estimate_id, geoid, year, rent, fetched=0, **overrides) -> dict:
    fips_codes = {
        "state": geoid[:2],
        "county": geoid[2:5] or None,
        "tract": geoid[5:] or None,
    }
    timestamps = {
        "fetched_at": make_timestamp(fetched),
        "landed_at": make_timestamp(fetched),
    }
    return {
        "estimate_id": estimate_id,
        "year": year,
        "rent": rent,
        **fips_codes,
        **timestamps,
        **overrides,
    }


def body(*rents) -> str:
    """Build a valid response body with one data row per ``(geoid, rent)``."""
    return json.dumps(
        [
            HEADER,
            *(
                ["a tract", rent, geoid[:2], geoid[2:5], geoid[5:]]
                for geoid, rent in rents
            ),
        ]
    )


def response(
    response_id, text, year=2020, page=0, status=200, fetched=0, state="36"
) -> tuple:
    return (response_id, year, state, page, status, text, make_timestamp(fetched))


def make_zone_geojson(*features) -> str:
    """Build a FeatureCollection with one feature per ``(code, polygons)``, using the code as its name."""
    members = [
        {
            "type": "Feature",
            "properties": {"nta_code": code, "nta_name": code},
            "geometry": polygons and {"type": "MultiPolygon", "coordinates": polygons},
        }
        for code, polygons in features
    ]
    return json.dumps({"type": "FeatureCollection", "features": members})


def make_shp_bytes(shapes) -> bytes:
    """Build a ``.shp`` file with one record per list of rings, written as is. None becomes a null shape."""
    records = b""
    for record_number, rings in enumerate(shapes, start=1):
        content = struct.pack("<i", 0)
        if rings is not None:
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            coords = [value for points in rings for point in points for value in point]
            struct_format = f"<i32xii{len(ring_offsets)}i{len(coords)}d"
            content = struct.pack(
                struct_format, 5, len(rings), len(coords) // 2, *ring_offsets, *coords
            )
        records += struct.pack(">ii", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(records) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + records
    )


def make_shx_bytes(shp: bytes) -> bytes:
    """Build the ``.shx`` index for a ``.shp`` file."""
    entries, word_offset = [], 50
    while 2 * word_offset < len(shp):
        (length,) = struct.unpack_from(">4xi", shp, 2 * word_offset)
        entries.append(struct.pack(">ii", word_offset, length))
        word_offset += 4 + length
    return (
        shp[:24]
        + struct.pack(">i", 50 + 4 * len(entries))
        + shp[28:100]
        + b"".join(entries)
    )


def make_dbf_bytes(records: list[dict], width: int = 24) -> bytes:
    names = list(records[0]) if records else ["GEOID"]
    header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(names), 1 + width * len(names)
    )
    fields = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width) for name in names
    )
    rows = b"".join(
        b" " + b"".join(record[name].encode().ljust(width) for name in names)
        for record in records
    )
    return header + fields + b"\r" + rows + b"\x1a"


def make_layer_files(features, stem: str = "tracts") -> dict[str, bytes]:
    """Build a layer's ``.shp`` and ``.dbf`` files with one record per ``(geoid, counter-clockwise ring or None)``."""
    return {
        f"{stem}.shp": make_shp_bytes(
            [shell and [shell[::-1]] for _, shell in features]
        ),
        f"{stem}.dbf": make_dbf_bytes(
            [{"COUNTYFP": geoid[2:5], "GEOID": geoid} for geoid, _ in features]
        ),
    }


def make_zip_bytes(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
