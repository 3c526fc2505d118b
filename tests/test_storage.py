import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.builders import (
    MISSING_GEOMETRIES,
    block,
    make_nad83_geometry,
    feet,
    frame,
    tracts,
)
from tests.support.compare import assert_same_rows
from tractloom import cli
from tractloom.errors import InputError
from tractloom.sinks.geojson import write_collection
from tractloom.sources.geojson import read_written_collection
from tractloom.storage.files import HadoopFiles
from tractloom.storage.scratch import materialize, releasing_steps, get_scratch_root
from tractloom.storage.store import Store


def make_yearly_df(spark, *rows):
    return frame(spark, "year int, label string", rows)


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert (
        store.replace(
            "panel",
            make_yearly_df(spark, (2019, "a"), (2020, "b"), (2021, "c")),
            by="year",
        )
        == 3
    )
    store.commit(step=1)
    original_folders = store.folders("panel")

    store.replace_partitions(
        "panel",
        make_yearly_df(spark, (2020, "new"), (2019, "not asked for")),
        "year",
        [2020, 2021],
    )
    store.append("log", make_yearly_df(spark, (2020, "changed")))
    reader = Store(spark, str(tmp_path))
    assert (
        reader.folders("panel") == original_folders
        and not reader.has("log")
        and len(reader.superseded_folders()) == 1
    )

    store.commit(step=2)
    reader = Store(spark, str(tmp_path))
    assert_same_rows(reader.read("panel"), [(2019, "a"), (2020, "new")])
    assert (
        reader.notes == {"step": 2}
        and reader.has("log")
        and reader.folders("panel")[0] == original_folders[0]
    )


def test_empty_table_preserves_schema(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.replace("panel", make_yearly_df(spark), by="year") == 0
    assert (
        store.read("panel").dtypes == [("year", "int"), ("label", "string")]
        and store.read("panel").isEmpty()
    )


def test_store_loads_latest_commit_and_compacts_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tractloom.storage.store._MOST_APPENDS", 3)
    for version in range(10):
        store = Store(spark, str(tmp_path))
        assert store.version == version
        store.append("log", make_yearly_df(spark, (version, "entry")))
        store.commit()
    assert len(store.folders("log")) <= 3
    assert_same_rows(store.read("log"), [(version, "entry") for version in range(10)])


def test_upserts_do_not_rewrite_base_table_until_compaction(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("tractloom.storage.store._MOST_APPENDS", 3)
    store, expected = Store(spark, str(tmp_path)), [
        (year, "old") for year in range(100)
    ]
    store.replace("panel", make_yearly_df(spark, *expected))
    original_folders = store.folders("panel")
    for year, labels in ((1, "ab"), (2, ""), (1, "c"), (200, "d"), (2, "e"), (200, "")):
        rows = [(year, label) for label in labels]
        store.upsert(
            "panel",
            make_yearly_df(spark, (year, "")).select("year"),
            make_yearly_df(spark, *rows),
        )
        expected = [row for row in expected if row[0] != year] + rows
    store.commit()
    assert store.folders("panel") == original_folders
    assert_same_rows(Store(spark, str(tmp_path)).read("panel"), expected)

    assert (
        cli.main(["compact", "--out", str(tmp_path)]) == 0
        and original_folders[0] in capsys.readouterr().out.split()
    )
    assert_same_rows(
        spark.read.parquet(*Store(spark, str(tmp_path)).folders("panel")), expected
    )


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.commit()
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.commit()


def test_only_data_materialized_inside_context_is_deleted(spark):
    def get_file_path(df):
        (path,) = df.inputFiles()
        return Path(path.removeprefix("file:"))

    outer_path = get_file_path(materialize(spark.range(1, numPartitions=1)))
    with releasing_steps():
        inner_path = get_file_path(materialize(spark.range(1, numPartitions=1)))
        assert inner_path.exists() and inner_path.is_relative_to(
            get_scratch_root(spark)
        )
    assert outer_path.exists() and not inner_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_session) == "hdfs:///scratch"


def test_publish_overwrites_existing_file_when_rename_fails(spark, tmp_path):
    target = tmp_path / "map.geojson"
    target.write_text("earlier")
    fs = HadoopFiles(spark, str(target))
    fs._system.rename = lambda *_: False
    with fs.publishing(str(target)) as stream:
        stream.write(b"later")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["later"]


def test_failed_publish_preserves_existing_file(spark, tmp_path):
    target = tmp_path / "map.geojson"
    target.write_text("earlier")
    with pytest.raises(ZeroDivisionError), HadoopFiles(spark, str(target)).publishing(
        str(target)
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    failing_df = tracts(spark, {"1": None}).withColumn(
        "rent", raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        write_collection(failing_df, str(target), ["geoid"])
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]


def test_collection_is_valid_geojson_in_degrees(spark, tmp_path):
    geometries = {
        'a "quoted"\\\n  東': make_nad83_geometry([block(0, 0)]),
        "b": make_nad83_geometry([block(0, 0)], [block(2, 2)]),
        "c": feet([[[984250.0, 212521.887]] * 4]),
        **{f"d{i}": geometry for i, geometry in enumerate(MISSING_GEOMETRIES)},
    }
    target = tmp_path / "new" / "folder" / "map.geojson"
    write_collection(
        tracts(spark, geometries).withColumn("rent", lit(None).cast("double")),
        str(target),
        ["geoid"],
    )
    features = json.loads(target.read_text(encoding="utf-8"))["features"]
    assert [feature["properties"] for feature in features] == [
        {"geoid": geoid, "rent": None} for geoid in geometries
    ]
    polygon, multipolygon, reprojected, *missing = (
        feature["geometry"] for feature in features
    )
    assert polygon == {"type": "Polygon", "coordinates": [block(0, 0)]}
    assert multipolygon == {
        "type": "MultiPolygon",
        "coordinates": [[block(0, 0)], [block(2, 2)]],
    }
    assert (
        reprojected["coordinates"][0][0] == pytest.approx([-74, 40.75])
        and missing == [None] * 4
    )

    write_collection(tracts(spark, {}), str(target), ["geoid"])
    assert json.loads(target.read_text()) == {
        "type": "FeatureCollection",
        "features": [],
    }


@pytest.mark.parametrize("is_mounted", [True, False])
def test_feature_order_is_preserved_across_parts_and_splits(
    spark, settings, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(HadoopFiles, "is_mounted", lambda _: is_mounted)
    monkeypatch.setattr("tractloom.sinks.collections.PART_BYTES", 5003)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    target = str(tmp_path / "map.geojson")
    write_collection(
        tracts(
            spark,
            {
                f"{i * 7 % 300:03}": make_nad83_geometry([block(i, 0)])
                for i in range(300)
            },
        ),
        target,
        ["geoid"],
    )
    assert (
        len(json.loads(Path(target).read_text())["features"]) == 300
        and len(list(tmp_path.iterdir())) == 1
    )
    actual_df = read_written_collection(spark, target, "geoid string").select(
        "geoid", "feature_no"
    )
    assert_same_rows(actual_df, [(f"{i:03}", i + 1) for i in range(300)])
