import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_words,
)
from tests.support.compare import read_table_rows
from tractloom.errors import InputError
from tractloom.llm import queries
from tractloom.llm.toxicity import (
    TrainingConfig,
    fit_ftrl,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic phrases: a unigram, a bigram and a skip-gram. The clean phrases reorder the words of the last two.
TOXIC_TEMPLATES = ("grumbler {}", "sour plum {}", "dull {} spoon")
CLEAN_TEMPLATES = ("plum sour {}", "spoon {} dull", "{}")


@pytest.fixture(scope="module")
def examples():
    rng, rows = random.Random(0), []
    for doc_id in range(1500):
        phrase = rng.choice(
            TOXIC_TEMPLATES if doc_id % 4 == 0 else CLEAN_TEMPLATES
        ).format(*generate_words(rng, 1))
        rows.append(
            (
                doc_id,
                " ".join([*generate_words(rng, 12), phrase, *generate_words(rng, 12)]),
            )
        )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (4, 1),
        (9001, 0),
        (77777, 1),
    ]
    return (
        rows + EDGE_CASE_ROWS,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + edge_case_labels,
    )


def fit(spark, rows, labels, **options):
    return train_toxicity(
        make_corpus_df(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        TrainingConfig(**options),
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit(spark, *examples)


def test_detects_learned_unigrams_bigrams_and_skip_grams_anywhere_in_text(spark, model):
    filler = "unseen " * 100_000
    templates = [*(template.upper() for template in TOXIC_TEMPLATES), *CLEAN_TEMPLATES]
    rows = list(enumerate(filler + template.format("new") for template in templates))
    scores = dict(
        score_toxicity(make_corpus_df(spark, rows), model)
        .select("doc_id", "toxicity")
        .collect()
    )
    assert [scores[i] > 0.5 for i in range(6)] == [True] * 3 + [False] * 3


def test_weights_match_reference_ftrl():
    rng = random.Random(1)
    config = TrainingConfig(epochs=3, l1=0.5, l2=0.2)
    examples = [
        sorted(
            {*rng.sample(range(1, 60), rng.randrange(6)), *[0] * (rng.random() < 0.7)}
        )
        for _ in range(300)
    ]
    labels = [int(bool({1, 2, 3, 4} & set(example))) for example in examples]
    doc_freq = Counter(feature for example in examples for feature in example)
    z = Counter()
    n = Counter()
    feature_values = {
        i: min(math.log((doc_freq[i] + 1) / 301, 0.05), 1) for i in range(60)
    } | {"intercept": 3.0}

    def compute_weight(i):
        soft_thresholded = max(abs(z[i]) - config.l1 * (i != "intercept"), 0)
        return -math.copysign(soft_thresholded, z[i]) / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for example, label in list(zip(examples, labels)) * config.epochs:
        weights = {i: compute_weight(i) for i in (*example, "intercept")}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * feature_values[i] for i in weights)))
            - label
        )
        for i in weights:
            gradient = error * feature_values[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / config.alpha
                * weights[i]
            )
            n[i] += gradient**2
    fitted_weights, intercept = fit_ftrl(
        [np.array(e, int) for e in examples], np.array(labels), 60, config
    )
    assert [*fitted_weights, intercept] == pytest.approx(
        [compute_weight(i) * feature_values[i] for i in feature_values]
    ) and 0 in fitted_weights


def test_weights_are_sparse_and_independent_of_row_order_and_partitioning(
    spark, settings, examples, model
):
    assert len(model.features) < len(fit(spark, *examples, l1=0.0).features) / 10
    settings(
        {
            "spark.sql.shuffle.partitions": "37",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    retrained = fit(
        spark, examples[0][::-1], examples[1][::-1], max_weights=len(model.weights)
    )
    assert [*retrained.features, *retrained.weights, retrained.intercept] == [
        *model.features,
        *model.weights,
        model.intercept,
    ]


def test_limits_sample_size_and_rejects_oversized_model(spark, examples, model):
    assert not len(fit(spark, *examples, max_sample_bytes=1).features)
    with pytest.raises(InputError, match="max_weights"):
        fit(spark, *examples, max_weights=len(model.weights) - 1)


def test_edge_case_rows_keep_columns_and_empty_texts_get_intercept_only_score(
    spark, model
):
    scored_df = score_toxicity(
        make_corpus_df(spark, EDGE_CASE_ROWS), model, into="size"
    )
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.size < 0.5 for row in rows)
    assert [row.size for row in rows if not row.text] == pytest.approx(
        [1 / (1 + np.exp(-model.intercept))] * 3
    )


def test_all_scores_are_one_half_without_training_data(spark):
    empty_model = fit(spark, [], [])
    assert {
        row.toxicity
        for row in score_toxicity(
            make_corpus_df(spark, EDGE_CASE_ROWS), empty_model
        ).collect()
    } == {0.5}
    assert score_toxicity(make_corpus_df(spark, []), empty_model).collect() == []


def test_report_is_accurate_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    report = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in report
    )
    assert all(row.predicted == (row.score >= 0.5) for row in report)
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in report
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.03 and np.mean(toxic_preds) > 0.6
