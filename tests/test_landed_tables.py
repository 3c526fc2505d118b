"""Tests for file-based and streaming jobs on the full shared tables, written in a fetcher's landing zone layout."""

from collections import Counter, defaultdict
from datetime import timezone
from urllib.parse import urlencode

import pytest

from tests.support import plain_jobs as plain
from tests.support.builders import write_file, write_parquet
from tests.support.compare import assert_same_rows, run_sql, read_table_rows
from tractloom.plans import district_panel_sql, rent_maps
from tractloom.plans.inputs import load_price_index, read_district_members
from tractloom.sources.tables import table_path
from tractloom.storage.store import Store
from tractloom.streaming.estimates import follow_district_rents, follow_revision_alerts
from tractloom.streaming.responses import follow_fetch_health, follow_observations
from tractloom.streaming.runner import Inbox


@pytest.fixture(scope="module")
def landed(data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")

    def build_file_stem(row, **tags):
        fetched_at_micros = round(
            row["fetched_at"].replace(tzinfo=timezone.utc).timestamp() * 1e6
        )
        return urlencode({"state": row["state"], **tags, "at": fetched_at_micros})

    for row in read_table_rows(data_dir, "survey_responses"):
        stem = build_file_stem(
            row, id=row["response_id"], page=row["page"], status=row["http_status"]
        )
        write_file(
            root / "responses" / f"year={row['year']}" / f"{stem}.json",
            row["body"] or "",
        )
    for row in read_table_rows(data_dir, "tract_archives"):
        stem = build_file_stem(row, id=row["archive_id"], name=row["file_name"])
        write_file(root / "archives" / f"{stem}.zip", row["content"] or "")
    cpi_csv = next(
        row["content"]
        for row in read_table_rows(data_dir, "price_files")
        if row["file_name"] == "cpi.csv"
    )
    return (
        str(root / "responses"),
        str(root / "archives"),
        write_file(root / "index.csv", cpi_csv),
    )


def test_tract_map_and_intermediate_tables(spark, data_dir, landed, tmp_path):
    run = rent_maps.run_tract_map(
        spark, *landed, str(tmp_path / "map.geojson"), work_dir=str(tmp_path)
    )
    records = plain.load_city_records(data_dir)
    rents = plain.load_city_observations(data_dir)
    assert_same_rows(Store(spark, f"{tmp_path}/history").read("observations"), rents)
    tracts_df = (
        Store(spark, f"{tmp_path}/boundaries")
        .read("tracts")
        .select("archive_id", "record_no", "geoid")
    )
    assert_same_rows(
        tracts_df, [(r["archive_id"], r["record_no"], r["geoid"]) for r in records]
    )
    memberships = [
        (r["geoid"], (zone["geoid"],))
        for r in records
        for zone in plain.find_containing_zones(r["shape"], records)
    ]
    medians = plain.compute_yearly_medians(
        rents, memberships, plain.load_inflation_factors(data_dir, "cpi.csv")
    )
    expected = [(r["geoid"], *medians[r["geoid"],]) for r in records]
    assert_same_rows(run.zones.drop("nta_name", "geometry"), expected, 0)


def test_nationwide_map(spark, data_dir, landed, tmp_path):
    zones = plain.zones(data_dir)
    memberships = [
        (record["geoid"], (zone["nta_code"], zone["nta_name"]))
        for archive in plain.get_latest_readable_archives(
            plain.archives(data_dir)
        ).values()
        for record in archive["records"]
        for zone in plain.find_containing_zones(record["shape"], zones)
    ]
    positive_rents = [
        row[2:] for row in plain.load_response_rents(data_dir) if row[4] and row[4] > 0
    ]
    medians = plain.compute_yearly_medians(
        positive_rents, memberships, plain.load_inflation_factors(data_dir, "cpi.csv")
    )
    inputs = (*landed[:2], table_path(data_dir, "zone_shapes"), landed[2])
    result_df = rent_maps.run_nationwide_map(spark, *inputs, str(tmp_path)).zones
    expected = [
        (z["zone_id"], *medians[z["nta_code"], z["nta_name"]])
        for z in read_table_rows(data_dir, "zone_shapes")
    ]
    assert_same_rows(
        result_df.drop("layer", "nta_code", "nta_name", "geometry"), expected, 0
    )


@pytest.fixture
def streamed(spark, data_dir, tmp_path):
    """Return a helper that streams a full table as one large micro-batch and two small ones."""

    def run_stream(start_query, table, *args) -> Store:
        rows = read_table_rows(data_dir, table)
        for batch_id, batch in enumerate(
            [[row for i, row in enumerate(rows) if i % 20 > 1], rows[::20], rows[1::10]]
        ):
            write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", table, batch)
        inbox = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
        start_query(spark, inbox, str(tmp_path / "store"), *args).awaitTermination()
        return Store(spark, str(tmp_path / "store"))

    return run_stream


def test_streamed_observations(data_dir, streamed):
    result_df = streamed(follow_observations, "survey_responses").read("observations")
    assert_same_rows(
        result_df.select("geoid", "year", "rent"),
        [row[2:] for row in plain.load_response_rents(data_dir)],
    )


def test_streamed_fetch_counts(data_dir, streamed):
    responses = {
        row["response_id"]: row for row in read_table_rows(data_dir, "survey_responses")
    }
    counts = Counter(
        (row["state"], row["fetched_at"].date()) for row in responses.values()
    )
    result_df = streamed(follow_fetch_health, "survey_responses").read("fetch_health")
    assert_same_rows(
        result_df.select("state", "fetch_day", "n_responses"),
        [(*key, n) for key, n in counts.items()],
    )


def test_streamed_district_rents(spark, data_dir, streamed):
    static_inputs = (
        read_district_members(spark, data_dir),
        load_price_index(spark, data_dir),
        range(2009, 2024),
    )
    result_df = streamed(
        follow_district_rents, "survey_estimates", *static_inputs
    ).read("district_rents")
    _, panel = run_sql(data_dir, district_panel_sql.PANEL_WITH_NEW_YEAR)
    assert_same_rows(result_df.drop("n_rents"), [row[:3] for row in panel])


def test_streamed_alerts(data_dir, streamed):
    versions = defaultdict(set)
    rents = plain.rents(data_dir)
    for row in read_table_rows(data_dir, "survey_estimates"):
        versions[f"{row['state']}{row['county']}{row['tract']}", row["year"]].add(
            row["estimate_id"]
        )
    alerts = (
        streamed(follow_revision_alerts, "survey_estimates")
        .read("alerts")
        .filter("year < 2024")
        .collect()
    )
    assert len({row[:2] for row in alerts}) == len(alerts) > 0
    assert all(
        (row.n_versions, row.last_rent) == (len(versions[row[:2]]), rents.get(row[:2]))
        for row in alerts
    )
