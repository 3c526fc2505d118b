"""Read and parse stored estimates API responses: JSON arrays of rows whose first row is the header."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, expr, lit, when

from tractloom.errors import InputError
from tractloom.functions.documents import parse_strict_json
from tractloom.functions.values import evaluate_once, geoid, number
from tractloom.operators.skew import broadcast_if_small
from tractloom.operators.versions import newest
from tractloom.scope import RENT_VARIABLE, Scope
from tractloom.sources import landing
from tractloom.sources.json_ranges import (
    RANGE_BYTES,
    WHOLE_FILE_SPAN,
    read_array_elements,
)
from tractloom.sources.listing import list_files
from tractloom.storage.files import HadoopFiles
from tractloom.storage.scratch import materialize_and_measure

REQUEST_KEYS = ("year", "state", "page")
EXCERPT_LENGTH = 500
_YEAR_EXPR = "try_cast(regexp_extract(path, '.*/year=(-?[0-9]+)/') AS int) AS year"


def _list_year_folders(
    spark: SparkSession, root: str, years: Collection[int] | None
) -> list[str]:
    storage = HadoopFiles(spark, root)
    if not storage.exists(root):
        raise InputError(f"the response folder {root} does not exist")
    names = [name for name in storage.names(root) if name.startswith("year=")]
    requested_names = names if years is None else {f"year={year}" for year in years}
    return [f"{root}/{name}" for name in names if name in requested_names]


def read_response_files(
    spark: SparkSession, root: str, scope: Scope | None = None
) -> DataFrame:
    """Read ``<root>/year=YYYY/*.json`` into the responses table schema.

    If ``scope`` is set, only its year partitions are listed and files tagged with other states are not
    opened. A missing ``status`` tag defaults to 200; ``status=none`` indicates a timeout. A file
    without a ``page`` tag is treated as a separate request.
    """
    files_df = landing.read_files(
        spark, _list_year_folders(spark, root, scope and scope.years)
    )
    responses_df = files_df.filter("name ILIKE '%.json'").select(
        landing.file_id().alias("response_id"),
        expr(_YEAR_EXPR),
        landing.extract_state_tag().alias("state"),
        expr(
            f"coalesce(try_cast({landing.tag_sql('page')} AS bigint), xxhash64(name)) AS page"
        ),
        expr(
            f"try_cast(coalesce({landing.tag_sql('status')}, '200') AS int) AS http_status"
        ),
        expr("string(content) AS body"),
        landing.extract_fetch_time().alias("fetched_at"),
    )
    return responses_df.filter(scope.may_have_state()) if scope else responses_df


def read_large_responses(
    spark: SparkSession,
    root: str,
    years: Collection[int] | None = None,
    range_bytes: int = RANGE_BYTES,
    variable: str = RENT_VARIABLE,
) -> DataFrame:
    """Read the data rows of ``<root>/year=YYYY/*.json``, splitting each file across multiple tasks.

    Each row has ``year``, a 1-based ``row_no``, and the raw ``name``, ``value``, ``state``, ``county`` and
    ``tract`` fields, resolved from its file's header. A ``state`` tag in the file name overrides that field.
    Raises ``InputError`` naming the file if it is malformed, has ragged rows or lacks a required field.
    """
    if not (folders := _list_year_folders(spark, root, years)):
        raise InputError(f"{root} has no folder for any of the wanted years")
    listing = list_files(spark, folders)
    files_df = listing.files.filter("name ILIKE '%.json'")
    elements_df = read_array_elements(
        files_df.selectExpr(*WHOLE_FILE_SPAN), listing.uri, range_bytes
    )
    parsed_df, metrics = materialize_and_measure(
        elements_df.select(
            "path",
            "position",
            parse_strict_json("element", "array<string>").alias("cells"),
        ),
        fault="min(IF(cells IS NULL, concat(path, ' is malformed in row ', position), NULL))",
    )
    if metrics["fault"]:
        raise InputError(metrics["fault"])

    fields = {
        "name": "NAME",
        "value": variable,
        "state": "state",
        "county": "county",
        "tract": "tract",
    }
    width_check_df = parsed_df.groupBy("path").agg(
        expr("min(size(cells)) < max(size(cells)) AS is_ragged")
    )
    headers_df, metrics = materialize_and_measure(
        files_df.select(
            "path", expr(_YEAR_EXPR), landing.extract_state_tag().alias("tagged_state")
        )
        .join(width_check_df, "path", "left")
        .join(parsed_df.filter("position = 0"), "path", "left")
        .withColumns(
            {
                f"{field}_at": array_position("cells", name).cast("int")
                for field, name in fields.items()
            }
        )
        .drop("position", "cells"),
        n_files="count(*)",
        fault=f"""min(path || CASE WHEN is_ragged THEN ' has rows of unequal length'
            WHEN nvl(least(value_at, county_at, tract_at), 0) = 0
            THEN ' has no header that names {variable}, county and tract' END)""",
    )
    if metrics["fault"]:
        raise InputError(metrics["fault"])
    field_exprs = (f"get(cells, {field}_at - 1) AS {field}" for field in fields)
    rows_df = parsed_df.filter("position > 0").join(
        broadcast_if_small(headers_df, metrics["n_files"]), "path"
    )
    records_df = rows_df.selectExpr(
        "year", "position AS row_no", "tagged_state", *field_exprs
    )
    return records_df.withColumn("state", coalesce("tagged_state", "state")).drop(
        "tagged_state"
    )


def parse_responses(
    responses_df: DataFrame,
    variable: str = RENT_VARIABLE,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and validate ``body``, replacing it with ``verdict``, ``n_rows``, ``excerpt`` and ``records``.

    A response is ``usable`` if it has status 200, rows of equal length and a header containing
    ``variable``, ``county`` and ``tract``. Its records hold those fields as ``value``, ``county`` and
    ``tract``, plus ``state`` and ``extra_fields`` (record field to header name). Fields are resolved from
    each body's header, so column order doesn't matter. Unusable responses keep only an excerpt.
    """
    required_fields = {"value": variable, "county": "county", "tract": "tract"}
    fields = {**required_fields, "state": "state", **(extra_fields or {})}
    parsed_body = parse_strict_json(
        "IF(http_status = 200, body, NULL)", "array<array<string>>"
    )
    header = expr("get(cells, 0)")
    indexed_df = responses_df.withColumn(
        "cells", evaluate_once(parsed_body)
    ).withColumns(
        {f"{field}_at": array_position(header, name) for field, name in fields.items()}
    )
    verdict_sql = f"""CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status != 200 THEN 'http_error'
        WHEN cells IS NULL OR size(cells) = 0 OR exists(cells, line -> line IS NULL) THEN 'malformed'
        WHEN exists(cells, line -> size(line) != size(cells[0])) THEN 'ragged'
        WHEN 0 IN ({', '.join(f'{field}_at' for field in required_fields)}) THEN 'missing_field'
        ELSE 'usable' END"""
    struct_args = ", ".join(
        f"'{field}', get(line, int({field}_at) - 1)" for field in fields
    )
    return indexed_df.withColumn("verdict", expr(verdict_sql)).selectExpr(
        *(column for column in responses_df.columns if column != "body"),
        "verdict",
        "IF(verdict = 'usable', size(cells) - 1, NULL) AS n_rows",
        f"IF(verdict = 'usable', NULL, left(body, {EXCERPT_LENGTH})) AS excerpt",
        f"""IF(verdict = 'usable',
               transform(slice(cells, 2, size(cells)), line -> named_struct({struct_args})), NULL) AS records""",
    )


def rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the deduplicated unusable responses for quarantine, with their status, verdict and excerpt."""
    return parsed_df.filter("verdict != 'usable'").drop("records", "n_rows").distinct()


def get_latest_usable_responses(
    parsed_df: DataFrame, usual_state: str | None = None
) -> DataFrame:
    """Return the latest usable response for each request. A failed retry never supersedes a usable response.

    If the request's state is null, deduplication falls back to the first data row's state, then ``usual_state``.
    """
    usable_df = parsed_df.filter("verdict = 'usable'").select(
        *REQUEST_KEYS, "response_id", "fetched_at", "records"
    )
    keyed_df = usable_df.withColumn(
        "about", coalesce("state", expr("get(records, 0).state"), lit(usual_state))
    )
    return newest(
        keyed_df, ["year", "about", "page"], "fetched_at", "response_id"
    ).select(*usable_df.columns)


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per ``record``, with its response's columns and a 1-based ``row_no``."""
    response_columns = [column for column in parsed_df.columns if column != "records"]
    # posexplode_outer stops Spark from inferring a non-empty filter that would evaluate the records twice.
    exploded_df = parsed_df.selectExpr(
        *response_columns, "posexplode_outer(records) AS (position, record)"
    )
    return exploded_df.filter("position IS NOT NULL").selectExpr(
        *response_columns, "position + 1 AS row_no", "record"
    )


def observations(
    parsed_df: DataFrame,
    null_values: Sequence[float] = (),
    usual_state: str | None = None,
) -> DataFrame:
    """Return the data rows with ``county``, ``geoid`` and numeric ``rent`` columns.

    ``state`` comes from the request, falling back to the row's state and then ``usual_state``. Rent is
    null for non-numeric text and for values in ``null_values``. The API's negative sentinel values
    are retained unless they are listed there.
    """
    rent = number("record.value")
    if null_values:
        rent = when(~rent.isin([float(value) for value in null_values]), rent)
    derived_columns = {
        "county": expr("record.county"),
        "geoid": geoid("state", "record.county", "record.tract"),
        "rent": rent,
    }
    state = coalesce("state", expr("record.state"), lit(usual_state))
    return (
        explode_records(parsed_df)
        .withColumn("state", state)
        .withColumns(derived_columns)
        .drop("record")
    )
