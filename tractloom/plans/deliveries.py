"""Ingestion of statewide files: one shapefile per state, and one response per state and year.

A single file can be too large for one executor, so each is split into byte ranges and read in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from tractloom.errors import raising_input_errors
from tractloom.functions.geometry import vertex_count
from tractloom.functions.values import geoid, number
from tractloom.parallel import run_concurrently
from tractloom.sources import landing
from tractloom.sources.json_ranges import RANGE_BYTES
from tractloom.sources.layers import read_layers
from tractloom.sources.responses import read_large_responses
from tractloom.storage.scratch import releasing_steps
from tractloom.storage.store import open_store

log = logging.getLogger(__name__)


@releasing_steps()
def ingest_statewide_files(
    spark: SparkSession,
    responses_dir: str,
    shapes_dir: str,
    out: str | None = None,
    years: Collection[int] | None = None,
    counties: Collection[str] | None = None,
    split_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Load the ``observations`` and ``tracts`` tables and match each observation to its shapefile record.

    Reads responses from ``<responses_dir>/year=YYYY/`` and unpacked shapefiles from anywhere under ``shapes_dir``.
    The state comes from the ``state`` tag in the file name, falling back to each row's own value. All years and
    counties are loaded by default. Every data row is retained with its ``row_no`` in the source file. Non-numeric
    rents become null, and sentinel values are preserved. A truncated or malformed file fails the load with an error
    naming the file, leaving the store unchanged.

    Returns the observations with the ``record_no`` and ``n_vertices`` of the first tract record matching on state
    and geoid. Both are null if there is no match.
    """
    store = open_store(spark, out, "deliveries")

    def load_rents() -> int:
        responses = read_large_responses(spark, responses_dir, years, split_bytes)
        filtered = (
            responses
            if counties is None
            else responses.filter(col("county").isin(list(counties)))
        )
        parsed_cols = geoid().alias("geoid"), number("value").alias("rent")
        return store.replace(
            "observations",
            filtered.select("state", "year", "row_no", "name", *parsed_cols),
            by="year",
        )

    def load_tracts() -> int:
        state = expr(
            f"coalesce({landing.tag_sql('state', 'file_name')}, statefp, left(geoid, 2))"
        )
        with raising_input_errors():
            records = read_layers(spark, shapes_dir, counties, split_bytes)
            return store.replace("tracts", records.withColumn("state", state))

    n_observations, n_tracts = run_concurrently(spark, load_rents, load_tracts)
    store.commit(row_counts={"observations": n_observations, "tracts": n_tracts})
    log.info("loaded %d observations and %d tracts", n_observations, n_tracts)

    first_records = (
        store.read("tracts")
        .groupBy("state", "geoid")
        .agg(
            F.min("record_no").cast("long").alias("record_no"),
            min_by(vertex_count(), "record_no").alias("n_vertices"),
        )
    )
    observations = store.read("observations")
    # Exclude null geoids from the join: they never match and would skew a single partition.
    joined = observations.filter("geoid IS NOT NULL").join(
        first_records, ["state", "geoid"], "left"
    )
    return observations.filter("geoid IS NULL").unionByName(
        joined, allowMissingColumns=True
    )
