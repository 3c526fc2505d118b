"""Read price index CSV files, resolving columns from each file's own header.

Spark's CSV reader applies a single header to all files in a scan by position, so it would swap
the columns of a file that lists ``cpi`` first. It also does not provide line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractloom.functions.values import number
from tractloom.operators.prices import PriceIndex
from tractloom.sources import landing

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
# Matches a non-empty CSV record. Quoted fields may contain line breaks.
_LINE_PATTERN = rf"(?:(?<![^,\n]){_QUOTED_PATTERN}|[^,\r\n]++|,)++"
# Matches a field and its leading comma.
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?[^,]*+)"


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file, or all files in a folder, into ``file_name`` and text ``content`` columns."""
    return landing.scan_files(spark, path).selectExpr(
        f"coalesce({landing.tag_sql('name')}, name) AS file_name",
        "string(content) AS content",
    )


def _fields_sql(line_sql: str) -> str:
    return f"""transform(regexp_extract_all(concat(',', {line_sql}), r'{_FIELD_PATTERN}', 1), field ->
        IF(field LIKE '"%"%', replace(regexp_replace(field, r'(?s)^"(.*)"', '$1'), '""', '"'), field))"""


def parse_price_files(files_df: DataFrame) -> DataFrame:
    """Parse each data line into ``(file_name, line_no, year, cpi)``. Unparseable values become null.

    Files whose header is missing ``year`` or ``cpi`` produce no rows. Rows are not validated
    here: duplicate years and zero or negative CPI values are retained.
    """
    strip_bom_sql = r"regexp_replace(content, r'^\x{FEFF}', '')"
    lines_df = (
        files_df.selectExpr(
            "file_name",
            f"regexp_extract_all({strip_bom_sql}, r'{_LINE_PATTERN}', 0) AS lines",
        )
        .withColumn("header", expr(_fields_sql("get(lines, 0)")))
        .selectExpr(
            "file_name",
            "int(array_position(header, 'year')) - 1 AS year_at",
            "int(array_position(header, 'cpi')) - 1 AS cpi_at",
            "posexplode(slice(lines, 2, size(lines))) AS (position, line)",
        )
        .filter("year_at >= 0 AND cpi_at >= 0")
        .withColumn("fields", expr(_fields_sql("line")))
    )
    parsed_df = lines_df.withColumns(
        {"year": number("get(fields, year_at)"), "cpi": number("get(fields, cpi_at)")}
    )
    return parsed_df.selectExpr(
        "file_name",
        "position + 1 AS line_no",
        "IF(year BETWEEN 0 AND 9999 AND year = rint(year), int(year), NULL) AS year",
        "cpi",
    )


def read_price_index(spark: SparkSession, path: str, base_year: int) -> PriceIndex:
    """Load one ``year,cpi`` file, failing if it has no valid value for the base year."""
    # The file is read by a single task anyway, and coalesce(1) avoids a shuffle when grouping by year.
    return PriceIndex.from_table(
        parse_price_files(read_price_files(spark, path)).coalesce(1), base_year
    )
