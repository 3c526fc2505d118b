"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractloom.errors import InputError
from tractloom.functions.geometry import GEOMETRY_TYPE

SCHEMAS = {
    "survey_estimates": """estimate_id bigint, year int, state string, county string, tract string,
        name string, rent string, rent_moe string, income string, renters string, rooms string,
        year_built string, brackets array<int>, fetched_at timestamp, landed_at timestamp""",
    "survey_responses": """response_id bigint, year int, state string, page bigint,
        http_status int, body string, fetched_at timestamp""",
    "tract_archives": """archive_id bigint, file_name string, state string, content binary,
        fetched_at timestamp""",
    "tract_shapes": f"""geoid string, statefp string, countyfp string, tractce string, name string,
        namelsad string, mtfcc string, funcstat string, aland bigint, awater bigint,
        intptlat string, intptlon string, geometry {GEOMETRY_TYPE}""",
    "zone_shapes": f"""zone_id bigint, nta_code string, nta_name string, layer string,
        geometry {GEOMETRY_TYPE}""",
    "zone_files": "file_id bigint, file_name string, content string",
    "district_members": "geoid string, district_code string, district_name string",
    "tract_changes": "old_geoid string, new_geoid string, shared_land bigint",
    "price_index": "year bigint, cpi double",
    "price_files": "file_name string, content string",
    "price_readings": """reading_id bigint, state string, year int, month int, cpi double,
        released_at timestamp""",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_validated_table(
    spark: SparkSession, path: str, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Read ``columns`` from the Parquet table at ``path``, validating them against the ``table_name`` schema.

    The schema is inferred because, with an explicit schema, a missing column would silently be read as null.
    """
    df, columns = spark.read.parquet(path), list(columns)
    actual_types = dict(df.dtypes)
    expected_schema = StructType.fromDDL(SCHEMAS[table_name])
    expected_types = {
        column: expected_schema[column].dataType.simpleString() for column in columns
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise InputError(
            f"{path} does not fit the {table_name} schema: {'; '.join(mismatches)}"
        )
    return df.select(*columns)
