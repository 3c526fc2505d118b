"""Decode zipped or unpacked boundary shapefiles on the executors."""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tractloom.functions.geometry import POLYGONS_TYPE, with_srid
from tractloom.functions.projection import NAD83, STATE_PLANE, to_lonlat
from tractloom.operators.rings import polygons_to_arrow
from tractloom.operators.versions import newest
from tractloom.sources import landing
from tractloom.sources.declarations import (
    UnknownEncoding,
    UnknownSystem,
    declared_encoding,
    declared_srid,
)
from tractloom.sources.shapefile import read_attributes, read_shapes

# Tract shapefile attributes. The field names are uppercase in the .dbf.
ATTRIBUTES = (
    "geoid",
    "statefp",
    "countyfp",
    "tractce",
    "name",
    "namelsad",
    "mtfcc",
    "funcstat",
    "aland",
    "awater",
    "intptlat",
    "intptlon",
)

_ARCHIVE_COLUMNS = ("archive_id", "file_name", "state", "fetched_at")
_REPORT_COLUMNS = (
    "sheet",
    "verdict",
    "problem",
    "n_records",
    "n_null_shapes",
    "n_wanted",
)
# Decoded record columns: the layer's encoding and SRID, the 1-based record number, and raw attributes and polygons.
RECORD_COLUMNS = ("encoding", "source_srid", "record_no", *ATTRIBUTES, "polygons")
RECORD_SCHEMA = f"""encoding string, source_srid int, record_no int,
    {', '.join(f'{name} string' for name in ATTRIBUTES)}, polygons {POLYGONS_TYPE}"""
_DECODED_SCHEMA = f"""archive_id bigint, file_name string, state string, fetched_at timestamp,
    sheet string, verdict string, problem string, n_records int, n_null_shapes int, n_wanted int, {RECORD_SCHEMA}"""
_RECORDS_PER_BATCH = 10_000
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_archive_files(
    spark: SparkSession, root: str, state: str | None = None
) -> DataFrame:
    """Read the ZIP files and unpacked shapefile folders under ``root`` as archives.

    Versions of the same boundary file share a ``name`` tag or a file name. A folder ``x`` is treated
    as a version of ``x.zip``. If ``state`` is given, files tagged with other states are filtered out.
    """
    files_df = landing.read_files(spark, root)
    zip_files_df = files_df.filter("name ILIKE '%.zip'")
    archives_df = zip_files_df.unionByName(
        _group_unpacked_folders(files_df), allowMissingColumns=True
    ).select(
        landing.file_id().alias("archive_id"),
        expr(f"coalesce({landing.tag_sql('name')}, name) AS file_name"),
        landing.extract_state_tag().alias("state"),
        landing.extract_fetch_time().alias("fetched_at"),
        "content",
        "members",
    )
    return (
        archives_df
        if state is None
        else archives_df.filter(col("state").isNull() | (col("state") == state))
    )


def _group_unpacked_folders(files_df: DataFrame) -> DataFrame:
    """Return one row per folder, with its first layer's component files (at most five) in ``members``."""
    layers_df = (
        files_df.filter("name RLIKE '[.](shp|shx|dbf|prj|cpg)$'")
        .groupBy(expr("left(path, length(path) - 4) AS stem"))
        .agg(
            expr("collect_list(struct(name, content)) AS members"),
            expr("max(modified_at) AS modified_at"),
            expr("bool_or(name LIKE '%.shp') AS has_shp"),
        )
    )
    return (
        layers_df.groupBy(expr("regexp_replace(stem, '/[^/]*$', '') AS path"))
        .agg(
            expr(
                "min_by(members, struct(NOT has_shp, concat(stem, '.shp'))) AS members"
            ),
            expr("max(modified_at) AS modified_at"),
        )
        .withColumn("name", expr("concat(substring_index(path, '/', -1), '.zip')"))
    )


def decode_archives(
    archives_df: DataFrame, counties: Collection[str] | None = None
) -> DataFrame:
    """Decode each archive once, into a report row and one row per record of its first layer.

    Split the result with ``get_archive_reports`` and ``get_archive_records``. Corrupt content and
    unknown encodings or coordinate systems are recorded in the report instead of raising an error.
    If ``counties`` is given, records are filtered to those counties, and ``n_wanted`` counts the matches.

    If an archive has no state, each record supplies its own, and the first record's state prefixes
    the ``sheet`` key. This keeps identically named files from different states distinct.
    """
    payload_columns = [
        column for column in ("content", "members") if column in archives_df.columns
    ]
    decode = partial(_decode_batches, counties=counties)
    return archives_df.select(*_ARCHIVE_COLUMNS, *payload_columns).mapInArrow(
        decode, _DECODED_SCHEMA
    )


def get_archive_reports(decoded_df: DataFrame) -> DataFrame:
    """Return each archive's status (``verdict``), error message (``problem``) and, if readable, record counts."""
    return decoded_df.filter("record_no = 0").select(
        *_ARCHIVE_COLUMNS, *_REPORT_COLUMNS
    )


def get_archive_records(decoded_df: DataFrame, srid: int = NAD83) -> DataFrame:
    """Return the records of readable archives, with their attributes and a lon/lat geometry tagged with ``srid``."""
    return (
        normalize_records(decoded_df.filter("record_no > 0"), srid)
        .withColumn("state", expr("coalesce(state, statefp, left(geoid, 2))"))
        .select(
            "archive_id",
            "file_name",
            "sheet",
            "state",
            *RECORD_COLUMNS[:-1],
            "geometry",
        )
    )


def normalize_records(records_df: DataFrame, srid: int = NAD83) -> DataFrame:
    """Cast areas to bigint and replace ``polygons`` with a lon/lat ``geometry``, reprojecting State Plane input."""
    area_casts = {
        name: expr(f"try_cast(try_cast({name} AS decimal(38, 0)) AS bigint)")
        for name in ("aland", "awater")
    }
    reprojected = to_lonlat(
        f"named_struct('srid', {STATE_PLANE}, 'polygons', polygons)"
    )["polygons"]
    lonlat_polygons = when(col("source_srid") == STATE_PLANE, reprojected).otherwise(
        col("polygons")
    )
    normalized_df = records_df.withColumns({**area_casts, "polygons": lonlat_polygons})
    return normalized_df.withColumn("geometry", with_srid("polygons", srid)).drop(
        "polygons"
    )


def get_latest_readable_reports(reports_df: DataFrame) -> DataFrame:
    """Return the report of the latest readable archive per ``sheet``, ignoring newer unreadable downloads."""
    return newest(
        reports_df.filter("verdict = 'readable'"), ["sheet"], "fetched_at", "archive_id"
    )


@dataclass
class _Layer:
    verdict: str
    problem: str | None = None
    shapes: list = field(default_factory=list)
    attributes: list = field(default_factory=lambda: [[] for _ in ATTRIBUTES])
    encoding: str | None = None
    srid: int | None = None

    def column(self, name: str) -> list:
        return self.attributes[ATTRIBUTES.index(name)]

    def report(self, file_name: str, state: str | None) -> tuple:
        states = (
            code or (geoid or "")[:2]
            for code, geoid in zip(self.column("statefp"), self.column("geoid"))
        )
        sheet_key = (
            file_name if state is not None else f"{next(states, '')}/{file_name}"
        )
        counts = (
            (len(self.shapes), self.shapes.count(None))
            if self.problem is None
            else (None, None)
        )
        return (sheet_key, self.verdict, self.problem, *counts)


def _open_archive(content: bytes | None, members: list[dict] | None) -> _Layer:
    if members is not None:
        files = {member["name"]: member["content"] for member in members}
        return _read_first_layer(files, files.get)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except _ZIP_ERRORS:
        return _Layer("not_zip", "the content is not a complete ZIP file")
    with archive:
        return _read_first_layer(archive.namelist(), archive.read)


def _read_first_layer(
    member_names: Collection[str], read_member: Callable[[str], bytes]
) -> _Layer:
    shp = min((name for name in member_names if name.endswith(".shp")), default=None)
    if shp is None:
        stem = min(member_names, default="*").rsplit(".", 1)[0]
        return _Layer("no_shp", f"{stem}.shp is missing")
    dbf = shp.removesuffix(".shp") + ".dbf"
    if dbf not in member_names:
        return _Layer("no_dbf", f"{dbf} is missing")

    def read_sidecar(suffix: str) -> bytes:
        name = shp.removesuffix(".shp") + suffix
        return read_member(name) if name in member_names else b""

    try:
        srid = declared_srid(read_sidecar(".prj"))
        encoding = declared_encoding(read_sidecar(".cpg"))
        shapes = read_shapes(read_member(shp))
        attributes = read_attributes(
            read_member(dbf), [name.upper() for name in ATTRIBUTES], encoding
        )
    except UnknownSystem as exc:
        return _Layer(
            "other_system",
            f"{shp} is in {exc}, not in NAD83 or WGS84 degrees or in EPSG:{STATE_PLANE}",
        )
    except UnknownEncoding as encoding_error:
        return _Layer(
            "other_encoding",
            f"{dbf} is encoded as {encoding_error}, which is no known code page",
        )
    except (struct.error, *_ZIP_ERRORS) as decode_error:
        return _Layer("bad_records", f"{shp} cannot be decoded: {decode_error}")
    if len(shapes) != len(attributes[0]):
        return _Layer(
            "bad_records",
            f"{shp} has {len(shapes)} records and {dbf} {len(attributes[0])}",
        )
    return _Layer("readable", None, shapes, attributes, encoding, srid)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], counties: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch["content"]
        members = (
            batch["members"]
            if "members" in batch.schema.names
            else pa.nulls(len(batch))
        )
        layers, n_records = {}, 0
        for row_idx in range(len(batch)):
            layers[row_idx] = _open_archive(
                contents[row_idx].as_py(), members[row_idx].as_py()
            )
            n_records += len(layers[row_idx].shapes)
            if n_records >= _RECORDS_PER_BATCH or row_idx == len(batch) - 1:
                yield _build_decoded_batch(batch, layers, counties)
                layers, n_records = {}, 0


def _build_decoded_batch(
    archives: pa.RecordBatch,
    layers: dict[int, _Layer],
    counties: Collection[str] | None,
) -> pa.RecordBatch:
    """Build an output batch from layers keyed by row index in ``archives``. Record 0 of each layer is its report."""
    archive_indices, reports, record_numbers, shapes = [], [], [], []
    attributes = [[] for _ in ATTRIBUTES]
    for row_idx, layer in layers.items():
        selected_indices = [
            i
            for i, county in enumerate(layer.column("countyfp"))
            if counties is None or county in counties
        ]
        report = layer.report(
            archives["file_name"][row_idx].as_py(), archives["state"][row_idx].as_py()
        )
        archive_indices += [row_idx] * (len(selected_indices) + 1)
        reports += [(*report, len(selected_indices), layer.encoding, layer.srid)] * (
            len(selected_indices) + 1
        )
        record_numbers += [0, *(i + 1 for i in selected_indices)]
        for column, values in zip(
            [shapes, *attributes], [layer.shapes, *layer.attributes]
        ):
            column += [None, *(values[i] for i in selected_indices)]
    report_types = (
        pa.string(),
        pa.string(),
        pa.string(),
        pa.int32(),
        pa.int32(),
        pa.int32(),
        pa.string(),
        pa.int32(),
    )
    columns = [
        *archives.select(_ARCHIVE_COLUMNS).take(archive_indices).columns,
        *(
            pa.array(values, data_type)
            for values, data_type in zip(zip(*reports), report_types)
        ),
        pa.array(record_numbers, pa.int32()),
        *(pa.array(values, pa.string()) for values in attributes),
        polygons_to_arrow(shapes),
    ]
    return pa.RecordBatch.from_arrays(
        columns, [*_ARCHIVE_COLUMNS, *_REPORT_COLUMNS, *RECORD_COLUMNS]
    )
