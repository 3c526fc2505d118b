from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df
from tractloom.llm.blocks import DocumentBlocks
from tractloom.llm.decontamination import find_contamination
from tractloom.llm.documents import salt_duplicate_texts
from tractloom.llm.jaccard_join import TuningConfig, drop_near_duplicates
from tractloom.llm.substring_dedup import remove_repeated_passages
from tractloom.llm.token_files import read_token_files, write_token_files
from tractloom.operators import skew
from tractloom.storage.scratch import materialize

ROWS = (
    [(7, "one row again and again")] * 1001
    + [(None, None)] * 700
    + [(8, "again and again")]
    + EDGE_CASE_ROWS
)


@pytest.fixture(scope="module")
def documents(spark):
    return make_corpus_df(spark, ROWS)


@pytest.mark.parametrize("part_bytes, most_rows", [(1, 1), (320, 10)])
def test_salting_preserves_all_rows(documents, part_bytes, most_rows):
    rows = salt_duplicate_texts(documents, part_bytes)[0].collect()
    assert Counter((row.doc.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert max(Counter((row.doc, row.part) for row in rows).values()) == most_rows


def test_duplicate_rows_are_distributed_across_blocks(documents):
    block_counts_df = DocumentBlocks(documents, 4000).apply(
        lambda block: pa.table({"n_rows": [len(block)]}), "n_rows long"
    )
    sizes = [row.n_rows for row in block_counts_df.collect()]
    assert sum(sizes) == len(ROWS) and max(sizes) < 350


def test_duplicate_rows_get_same_result_across_blocks(documents):
    cleaned_df = remove_repeated_passages(documents, 3, block_bytes=4000).filter(
        "doc_id IN (7, 8)"
    )
    assert Counter((row.doc_id, row.n_removed) for row in cleaned_df.collect()) == {
        (7, 0): 1001,
        (8, 3): 1,
    }


def test_rows_are_partially_deduplicated_before_shuffle(
    documents, settings, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "_SMALLEST_HOT_GROUP", 5)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    deduplicated_df = drop_near_duplicates(
        materialize(documents), tuning=TuningConfig(block_bytes=4000)
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    pre_shuffle_plan = plan[plan.index("1, Partial") :].partition("FileScan")[0]
    assert "Exchange" not in pre_shuffle_plan
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        row: 1 for row in ROWS if row[0] != 2**63 - 1
    }


def test_reports_every_duplicate_of_contaminated_row(spark, documents):
    benchmark_df = spark.createDataFrame(
        [(1, "row again and")], "item_id long, text string"
    )
    contaminated_df = find_contamination(documents, benchmark_df).filter(
        "size(hit_words) > 0"
    )
    assert Counter(
        (row.doc_id, *row.hit_words) for row in contaminated_df.collect()
    ) == {(7, 1, 2, 3): 1001}


def test_duplicate_rows_are_distributed_across_token_shards(spark, documents, tmp_path):
    sizes = [
        shard.n_documents
        for shard in write_token_files(
            documents, str(tmp_path), shard_bytes=8000
        ).collect()
    ]
    assert sum(sizes) == len(ROWS) and max(sizes) < 500
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
