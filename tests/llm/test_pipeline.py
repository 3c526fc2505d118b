from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_corpus_df
from tests.support.compare import read_table_rows
from tractloom.llm.token_files import read_token_files
from tractloom.sources.tables import table_path

STORY = "the old miller and the young baker met at the river and talked there about the weather and the harvest for hours"
QUESTION = "which of the three brothers was the first to cross the bridge"
# The same synthetic paragraph in Italian, Dutch and Portuguese, for which the shared dataset has no training data.
UNSEEN_LANGUAGE_TEXTS = [
    "La mattina presto il vecchio mugnaio scendeva al fiume per controllare la ruota del mulino, mentre i bambini "
    "del paese correvano lungo la strada verso la scuola. Nessuno sapeva quanto sarebbe durata quella stagione di "
    "piogge, ma tutti speravano in un buon raccolto prima dell'inverno.",
    "Vroeg in de ochtend liep de oude molenaar naar de rivier om het rad van de molen te bekijken, terwijl de "
    "kinderen van het dorp over de weg naar school renden. Niemand wist hoe lang het regenseizoen zou duren, maar "
    "iedereen hoopte op een goede oogst voor de winter.",
    "De manhã cedo o velho moleiro descia ao rio para verificar a roda do moinho, enquanto as crianças da aldeia "
    "corriam pela estrada em direção à escola. Ninguém sabia quanto tempo duraria aquela estação de chuvas, mas "
    "todos esperavam uma boa colheita antes do inverno.",
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}),
        table_path(tmp_path, "benchmark"),
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = [
        (1, STORY, "en", "a"),
        (2, STORY + " again", "en", "a"),
        (3, f"the teacher asked them {QUESTION} that morning", "en", "a"),
        (4, "1234 5678", "en", "a"),
        (5, None, None, None),
        (6, "ο καιρός είναι καλός και τα παιδιά παίζουν", None, "a"),
        (7, "the other weather there", None, "b"),
    ]
    make_corpus_df(spark, rows, "lang", "source").write.parquet(
        table_path(folder, "documents")
    )
    summary = corpus_pipeline.run(spark, folder, f"{folder}/tokens")
    assert sorted(row.doc_id for row in summary.collect()) == [1, 7, 7, 7]
    assert read_token_files(spark, f"{folder}/tokens").count() == 4


def test_language_filter_keeps_short_text_and_drops_unseen_or_excluded_languages(
    spark, data_dir
):
    labelled = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_table_rows(data_dir, "documents")
        if row["text"]
    ]
    unlabelled = [
        (-1 - i, text, None)
        for i, text in enumerate(["Good morning everyone", *UNSEEN_LANGUAGE_TEXTS])
    ]
    docs = make_corpus_df(spark, labelled + unlabelled, "lang")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.filter_languages(spark, docs, data_dir).collect()
    }
    assert {doc_id for doc_id in retained_ids if doc_id < 0} == {-1} and len(
        retained_ids
    ) > 0.99 * len(labelled)
    lang_counts = Counter(
        row.lang
        for row in corpus_pipeline.filter_languages(
            spark, docs, data_dir, ["de"]
        ).collect()
    )
    assert lang_counts["de"] > 0.95 * max(
        lang_counts.total(), sum(lang == "de" for *_, lang in labelled)
    )


def test_many_duplicates_do_not_inflate_language_score_threshold(spark, data_dir):
    labelled = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_table_rows(data_dir, "documents")
        if row["text"]
    ]
    duplicates = [
        (-1 - i, f"{STORY} {QUESTION} {'x' * (i % 9)}", "en")
        for i in range(len(labelled) // 2)
    ]
    filtered_df = corpus_pipeline.filter_languages(
        spark, make_corpus_df(spark, labelled + duplicates, "lang"), data_dir
    )
    assert filtered_df.filter("doc_id >= 0").count() > 0.99 * len(labelled)


@pytest.mark.parametrize(
    "name, n_kept",
    [
        ("language_id", 7),
        ("near_duplicates", 9),
        ("decontamination", 11),
        ("source_mix", 7),
        ("token_files", 11),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, folder, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(*row, None, None) for row in EDGE_CASE_ROWS]
    actual = stage(
        spark, make_corpus_df(spark, rows, "lang", "source"), folder
    ).collect()
    assert len(actual) == n_kept
    assert name == "token_files" or Counter(map(tuple, actual)) <= Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )
    assert (
        stage(spark, make_corpus_df(spark, [], "lang", "source"), folder).collect()
        == []
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_do_not_truncate_long_text(spark, folder, name):
    row = (1, " the river" * 200_000, "en", "a")
    (actual,) = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus_df(spark, [row], "lang", "source"), folder
    ).collect()
    assert actual.n_tokens == 400_001 if name == "token_files" else actual[:4] == row


def test_token_files_are_evenly_mixed_with_duplicates_spread_out(spark, folder):
    rows = [(i, f"text {i}") for i in range(600)] + [
        (i, f"text {i}") for i in range(600, 800)
    ] * 3
    summary = corpus_pipeline.write_tokens(spark, make_corpus_df(spark, rows), folder)
    ids = [row.doc_id for row in summary.orderBy("start").collect()]
    assert (
        sorted(ids) == sorted(row[0] for row in rows)
        and sum(a == b for a, b in zip(ids, ids[1:])) < 10
    )
    assert all(
        120 < sum(i >= 600 for i in ids[start : start + 300]) < 180
        for start in range(0, 1200, 300)
    )
