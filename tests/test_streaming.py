import os
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    body,
    make_timestamp,
    make_estimate,
    frame,
    response,
    write_parquet,
)
from tests.support.compare import assert_same_rows
from tractloom.operators.prices import PriceIndex
from tractloom.storage.store import Store
from tractloom.streaming.estimates import follow_district_rents, follow_revision_alerts
from tractloom.streaming.responses import follow_fetch_health, follow_observations
from tractloom.streaming.runner import Inbox, build_key_filter, read_matching_rows

A = "36005000100"
B = "36005000200"
C = "36005000300"


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes one input file and runs a streaming query to completion.

    If ``crash_point`` is given, the query first fails at that point and is then restarted.
    """
    input_dir = tmp_path / "inbox"
    store_root = str(tmp_path / "store")
    original_commit = Store.commit

    def run_batch(start_query, table, rows, crash_point=None) -> Store:
        def crashing_commit(store, **metadata):
            if crash_point == "after the commit":
                original_commit(store, **metadata)
            raise OSError("made-up crash")

        file_index = len(list(input_dir.glob("*")))
        write_parquet(input_dir / f"{file_index}.parquet", table, rows)
        # Set each file's mtime a year before the previous one to simulate late-arriving files.
        os.utime(
            input_dir / f"{file_index}.parquet",
            (make_timestamp(-365 * file_index).timestamp(),) * 2,
        )
        if crash_point:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(Store, "commit", crashing_commit)
                start_query(spark, Inbox(str(input_dir)), store_root).awaitTermination()
        start_query(spark, Inbox(str(input_dir)), store_root).awaitTermination()
        return Store(spark, store_root)

    return run_batch


def test_newer_response_replaces_all_rows_for_its_request(deliver):
    run_batch = partial(deliver, follow_observations, "survey_responses")
    failed_response = response(3, "busy", page=1, status=503, fetched=9)
    run_batch(
        [
            response(1, body((A, "1"), (B, "2")), fetched=1),
            response(2, body((C, "3")), page=1),
            failed_response,
        ]
    )
    run_batch(
        [
            response(4, body(), fetched=5),
            failed_response,
            response(5, body((A, "x"), (A, -1)), year=2021),
        ],
        "before the commit",
    )
    store = run_batch([response(6, body((A, "too late")), fetched=3)])
    actual_df = store.read("observations").select(
        "response_id", "row_no", "geoid", "year", "rent"
    )
    assert_same_rows(
        actual_df, [(2, 1, C, 2020, 3.0), (5, 1, A, 2021, None), (5, 2, A, 2021, -1.0)]
    )
    assert_same_rows(
        store.read("rejected_responses").select("response_id", "excerpt"), [(3, "busy")]
    )


def test_one_new_response_writes_only_its_own_rows(deliver):
    run_batch = partial(deliver, follow_observations, "survey_responses")
    store_before = run_batch(
        [response(page, body((A, "1")), page=page) for page in range(300)]
    )
    store_after = run_batch([response(900, body((A, "2")), page=7, fetched=1)])
    assert all(
        store_before.folders(name) == store_after.folders(name)
        for name in ("observations", "requests")
    )
    assert store_after.read("observations.changes").count() == 2
    assert_same_rows(
        store_after.read("observations").groupBy("rent").count(), [(1.0, 299), (2.0, 1)]
    )


def test_batch_key_filter_prunes_parquet_pages(spark, tmp_path):
    geoid_expr = "format_string('%02d%09d', id % 4, id * 7919 % 600000) AS geoid"
    df = spark.range(600_000).selectExpr(geoid_expr, "2020 AS year", "id AS rent")
    store = Store(spark, str(tmp_path))
    store.upsert("current", df.select("geoid", "year"), df, by="year")
    batch_df = df.filter("rent IN (1, 3)")
    assert_same_rows(
        read_matching_rows(store, "current", batch_df, ["geoid", "year"], [2020]),
        batch_df.collect(),
    )

    filtered_df = store.read("current").filter(
        build_key_filter(batch_df.select("geoid", "year"), [2020])
    )
    assert len(filtered_df.collect()) == 2
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000


@pytest.mark.parametrize("n_keys", [0, 100, 200])
def test_matching_rows_are_found_regardless_of_key_distribution(
    spark, tmp_path, n_keys
):
    df = spark.range(256).selectExpr(
        "format_string('%02x0', id) AS geoid", "2020 AS year", "id AS rent"
    )
    store = Store(spark, str(tmp_path))
    batch_df = df.filter(f"rent < {n_keys}")
    store.upsert("current", df.select("geoid", "year"), df, by="year")
    assert_same_rows(
        read_matching_rows(store, "current", batch_df, ["geoid", "year"], [2020]),
        batch_df.collect(),
    )


def test_fetches_are_counted_exactly_once_by_fetch_date(deliver):
    run_batch = partial(deliver, follow_fetch_health, "survey_responses")
    valid_response = response(1, body(), fetched=0.99)
    run_batch(
        [valid_response, valid_response, response(2, None, status=None, fetched=400)],
        "after the commit",
    )
    store = run_batch(
        [
            valid_response,
            response(3, "[", fetched=0),
            response(4, "", status=500, fetched=0.5),
        ],
        "before the commit",
    )
    expected = [
        ("36", date(2025, 1, 1), 3, 1, 0, 1, 1),
        ("36", date(2026, 2, 5), 1, 0, 1, 0, 0),
    ]
    assert_same_rows(store.read("fetch_health").drop("year"), expected)
    assert store.read("seen_ids").count() == 4 and not os.path.exists(
        f"{store.root}/checkpoint/state"
    )


def test_revision_retracts_superseded_rent(spark, deliver):
    members_df = frame(
        spark,
        "geoid string, district_code string",
        [(A, "both"), (B, "both"), (B, "one"), (C, "other")],
    )
    start_query = partial(
        follow_district_rents,
        members=members_df,
        index=PriceIndex({2020: 1.0, 2025: 2.0}, 2025),
        years=range(2020, 2021),
    )
    first_batch = [
        make_estimate(1, A, 2020, "100", 1),
        make_estimate(2, B, 2020, "200", 1),
        make_estimate(3, C, 2020, "5", 1),
        make_estimate(4, C, 2024, "5"),
    ]
    store = deliver(start_query, "survey_estimates", first_batch)
    assert_same_rows(
        store.read("district_rents"),
        [("both", 2020, 2, 300.0), ("one", 2020, 1, 400.0), ("other", 2020, 1, 10.0)],
    )
    store = deliver(
        start_query,
        "survey_estimates",
        [
            make_estimate(5, B, 2020, "-666666666", 2),
            make_estimate(6, A, 2020, "9", 0),
            first_batch[1],
        ],
    )
    assert_same_rows(
        store.read("district_rents"),
        [("both", 2020, 1, 200.0), ("other", 2020, 1, 10.0)],
    )


def test_alerts_open_and_close_regardless_of_arrival_order(deliver):
    run_batch = partial(deliver, follow_revision_alerts, "survey_estimates")
    first_batch = [
        make_estimate(1, A, 2020, "100", 1),
        make_estimate(2, A, 2020, "106", 2),
        make_estimate(3, B, 2020, "50", 5),
        make_estimate(4, C, 2019, "70", 1),
    ]
    assert_same_rows(
        run_batch(first_batch).read("alerts"), [(A, 2020, 2, 100.0, 106.0, "moved")]
    )
    second_batch = [
        make_estimate(5, A, 2020, "105", 3),
        make_estimate(6, B, 2020, "N/A", 0),
        make_estimate(7, C, 2019, "0", 1),
        *first_batch,
    ]
    expected = [
        (B, 2020, 2, None, 50.0, "supplied"),
        (C, 2019, 2, 70.0, None, "withdrawn"),
    ]
    assert_same_rows(
        run_batch(second_batch, "after the commit").read("alerts"), expected
    )


def test_large_batch_is_merged_into_base_table_and_small_batch_is_upserted(deliver):
    def make_versions(start, n_tracts, rent):
        return [
            make_estimate(start + i, f"36005{i:06d}", 2020, rent, start)
            for i in range(n_tracts)
        ]

    run_batch = partial(deliver, follow_revision_alerts, "survey_estimates")
    run_batch(make_versions(0, 40, "100"))
    large_batch_store = run_batch(make_versions(100, 20, "200") * 2)
    assert not large_batch_store.has("ends.changes") and not large_batch_store.has(
        "alerts.changes"
    )
    assert large_batch_store.read("alerts").count() == 20

    small_batch_store = run_batch(
        make_versions(900, 1, "100") + make_versions(100, 2, "200")
    )
    assert small_batch_store.folders("ends") == large_batch_store.folders("ends")
    assert_same_rows(
        small_batch_store.read("alerts").groupBy("n_versions", "alert").count(),
        [(2, "moved", 19)],
    )

    final_store = run_batch(make_versions(200, 15, None), "before the commit")
    expected = [(3, "withdrawn", 14), (2, "moved", 5)]
    assert_same_rows(
        final_store.read("alerts").groupBy("n_versions", "alert").count(), expected
    )
    assert final_store.read("ends").count() == 40


def test_versions_with_null_year_are_not_merged_across_batches(deliver):
    run_batch = partial(deliver, follow_revision_alerts, "survey_estimates")
    run_batch([make_estimate(0, "36", 2020, "5")])
    run_batch(
        [make_estimate(1, A, None, "100", 1), make_estimate(2, A, None, "200", 2)]
    )
    run_batch([make_estimate(3, A, None, "100", 3), make_estimate(4, B, 2020, None, 1)])
    store = run_batch([make_estimate(5, B, 2020, "70", 2)] * 2)
    expected = [
        (A, None, 2, 100.0, 200.0, "moved"),
        (B, 2020, 2, None, 70.0, "supplied"),
    ]
    assert_same_rows(store.read("alerts"), expected)
