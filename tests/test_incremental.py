import pytest

from tests.support import builders as build
from tests.support.builders import (
    block,
    body,
    make_timestamp,
    make_estimate,
    frame,
    response,
)
from tests.support.compare import assert_same_rows
from tractloom.errors import InputError
from tractloom.operators.prices import PriceIndex
from tractloom.plans.boundaries import refresh_boundaries
from tractloom.plans.district_panel import index_revision_restate, update_panel
from tractloom.plans.estimates import upsert_estimates
from tractloom.plans.history import load_unfinished_years
from tractloom.scope import Scope
from tractloom.storage.store import Store

A, B = "36005000100", "36005000200"


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the test's store, simulating a new run."""
    return lambda: Store(spark, str(tmp_path))


def stop(*_, **__):
    raise KeyboardInterrupt


def test_upsert_ignores_late_and_replayed_rows_and_recovers_from_interruption(
    spark, reopen, monkeypatch
):
    first_batch = [
        make_estimate(5, A, 2019, "100", 5),
        make_estimate(6, A, 2020, "200", 5),
        make_estimate(7, B, 2020, "300", 5),
        make_estimate(8, "36", 2020, "1"),
    ]
    second_batch = [
        make_estimate(9, A, 2020, "late", 1),
        make_estimate(10, B, 2020, None, 5),
        first_batch[-1],
    ]
    first_batch, second_batch = (
        frame(spark, "survey_estimates", rows) for rows in (first_batch, second_batch)
    )

    def read_current():
        return reopen().read("current").select("estimate_id", "rent")

    upsert_estimates(first_batch, reopen())
    unchanged_partition = reopen().folders("current")[0]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", stop)
        upsert_estimates(second_batch, reopen())
    assert_same_rows(read_current(), [(5, 100.0), (6, 200.0), (7, 300.0)])

    upsert_estimates(second_batch, reopen())
    assert unchanged_partition.endswith(
        "year=2019"
    ) and unchanged_partition in reopen().folders("current")
    upsert_estimates(first_batch, reopen())
    assert_same_rows(read_current(), [(5, 100.0), (6, 200.0), (10, None)])
    assert_same_rows(reopen().read("unkeyed_estimates").select("estimate_id"), [(8,)])


def test_refresh_replaces_boundaries_per_file_and_skips_processed_archives(
    spark, reopen
):
    def make_archive(archive_id, name, *geoids):
        content = build.make_zip_bytes(
            build.make_layer_files([(geoid, block(0, 0)) for geoid in geoids])
        )
        return (archive_id, name, "36", content, make_timestamp(archive_id))

    initial_archives = [
        make_archive(1, "shrinks", "a", "b"),
        make_archive(2, "stays", "c"),
        make_archive(3, "empties", "d"),
    ]
    refresh_boundaries(frame(spark, "tract_archives", initial_archives), reopen())
    # Corrupt the already processed archives so that decoding them again would quarantine them.
    corrupted_archives = [(*row[:3], b"junk", row[4]) for row in initial_archives]
    new_archives = [
        make_archive(4, "shrinks", "b"),
        (5, "stays", "36", None, make_timestamp(5)),
        make_archive(6, "empties"),
        make_archive(0, "stays", "old"),
    ]
    refresh_boundaries(
        frame(spark, "tract_archives", corrupted_archives + new_archives), reopen()
    )
    assert_same_rows(
        reopen().read("tracts").select("archive_id", "geoid"), [(4, "b"), (2, "c")]
    )
    assert_same_rows(reopen().read("rejected_archives").select("archive_id"), [(5,)])
    assert reopen().read("archives").count() == 7


def test_new_archive_writes_only_changes_and_removing_it_restores_previous_version(
    spark, reopen
):
    def make_archive(archive_id, name, geoid):
        return (
            archive_id,
            name,
            "36",
            build.make_zip_bytes(build.make_layer_files([(geoid, block(0, 0))])),
            make_timestamp(archive_id),
        )

    def refresh_and_read(archives):
        refresh_boundaries(frame(spark, "tract_archives", archives), reopen())
        return sorted(
            row.geoid for row in reopen().read("tracts").collect()
        ), reopen().folders("tracts")

    initial_archives = [make_archive(i, f"{i}.zip", "old") for i in range(200)]
    _, folders = refresh_and_read(initial_archives)
    assert refresh_and_read([*initial_archives, make_archive(500, "7.zip", "new")]) == (
        ["new"] + ["old"] * 199,
        folders,
    )
    assert reopen().read("tracts.changes").count() == 2
    assert refresh_and_read(initial_archives) == (["old"] * 200, folders)


def test_restatement_is_idempotent(spark, data_dir, tmp_path):
    first_result = index_revision_restate(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(
        index_revision_restate(spark, data_dir, str(tmp_path)), first_result
    )


def test_resumed_load_skips_finished_years(spark, reopen):
    def make_responses(rent):
        return frame(
            spark,
            "survey_responses",
            [response(year, body((A, rent)), year) for year in (2018, 2019, 2021)],
        )

    load_unfinished_years(make_responses("1"), reopen(), Scope(2018, 2018))
    load_unfinished_years(
        make_responses("2"), reopen(), Scope(2018, 2021), years_per_commit=2
    )
    assert reopen().notes["finished_years"] == [2018, 2019, 2020, 2021]
    assert_same_rows(
        reopen().read("observations").select("year", "rent", "run_no"),
        [(2018, 1.0, 1), (2019, 2.0, 2), (2021, 2.0, 2)],
    )


def test_update_panel_upserts_and_restates_years_and_rejects_missing_cpi(spark, reopen):
    members_df = frame(spark, "geoid string, district_code string", [(A, "D")])

    def run_update(rent, cpi_by_year, years):
        estimates_df = frame(
            spark,
            "survey_estimates",
            [make_estimate(year, A, year, rent) for year in (2022, 2023, 2024)],
        )
        update_panel(
            reopen(), estimates_df, members_df, PriceIndex(cpi_by_year, 2025), years
        )

    def read_panel():
        return reopen().read("panel").select("year", "rent_adj", "run_no")

    cpi_by_year = {2022: 1.0, 2023: 2.0, 2025: 2.0}
    run_update("100.25", cpi_by_year, [2022, 2023])
    run_update("500", cpi_by_year, [2023])
    assert_same_rows(read_panel(), [(2022, 200.0, 1), (2023, 500.0, 2)])

    version = reopen().version
    for incomplete_cpi, years in (
        (cpi_by_year, [2024]),
        ({2023: 2.0, 2025: 2.0}, [2023]),
    ):
        with pytest.raises(InputError):
            run_update("1", incomplete_cpi, years)
    assert reopen().version == version

    run_update("7", {2022: 1.0, 2023: 10.0, 2024: 5.0, 2025: 10.0}, [2024])
    assert_same_rows(
        read_panel(), [(2022, 1002.0, 3), (2023, 500.0, 2), (2024, 14.0, 3)]
    )
    assert reopen().read("wide").first().asDict() == {
        "district_code": "D",
        "rent_2022": 1002,
        "rent_2023": 500,
        "rent_2024": 14,
    }
