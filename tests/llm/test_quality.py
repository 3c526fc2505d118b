import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus_df,
    generate_words,
    reference_split_words,
)
from tests.support.compare import read_table_rows
from tractloom.llm import queries
from tractloom.llm.quality import (
    fit_ranking,
    sample_preference_pairs,
    score_quality,
    compute_strength_quantile,
    train_quality,
)
from tractloom.llm.text_features import FEATURES, text_features
from tractloom.storage.scratch import materialize

LABELS_SCHEMA = "doc_id long, quality int"


def make_features_df(spark, rows):
    return materialize(
        make_corpus_df(spark, rows).withColumn("features", text_features("text"))
    )


def generate_text(rng, is_high_quality):
    """Generate synthetic sentences, or low-quality text that is all caps, keyword-stuffed or symbol-heavy."""
    words = generate_words(rng, rng.randint(30, 200))
    if is_high_quality:
        return " ".join(word + "." * (pos % 9 == 8) for pos, word in enumerate(words))
    return rng.choice(
        [" ".join(words).upper(), " ".join(words[:2] * 40), " $$ ".join(words)]
    )


def test_features_match_reference_counts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One two two, THREE.\n#4 one two\n" + "x" * 30),
        (2, "spam and eggs " * 50_000),
    ]
    for row in make_features_df(spark, rows).collect():
        actual = dict(zip(FEATURES, row.features))
        text, words = f"{row.text or ''}\n", reference_split_words(
            ascii_lower(row.text)
        )
        word_feature_counts = {
            "short_word": sum(len(word.encode()) <= 3 for word in words),
            "long_word": sum(len(word.encode()) >= 24 for word in words),
            "word_said_twice": sum(a == b for a, b in zip(words, words[1:])),
            "commonest_word": max(Counter(words).values(), default=0),
            "repeated_run_of_2": sum(
                n - 1 for n in Counter(zip(words, words[1:])).values()
            ),
        }
        expected = {
            name: n / max(len(words), 1) for name, n in word_feature_counts.items()
        } | {
            "capital": sum(map(str.isupper, text)) / len(text),
            "root_digit": (sum(map(str.isdigit, text)) / len(text)) ** 0.5,
            "capital_opening": sum(word[0].isupper() for word in text.split())
            / max(len(text.split()), 1),
        }
        assert {name: actual[name] for name in expected} == pytest.approx(expected)
        assert len(row.features) == len(FEATURES) and all(
            0 <= value <= 1 for value in row.features
        )


def test_ranking_matches_gradient_descent_and_recovers_true_weights(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([4.0, -2.0, 0.0])
    features = rng.random((200, 3))
    ids = rng.integers(200, size=(70_000, 2))
    # Simulate key skew: the first document appears in a third of all pairs.
    ids[::3, 0] = 0
    first_wins = rng.random(len(ids)) < 1 / (
        1 + np.exp((features[ids[:, 1]] - features[ids[:, 0]]) @ true_weights)
    )
    ids = np.where(first_wins[:, None], ids, ids[:, ::-1])
    feature_diffs = features[ids[:, 0]] - features[ids[:, 1]]
    ref_weights = np.zeros(3)
    for _ in range(300):
        ref_weights += 20 * (
            1 / (1 + np.exp(feature_diffs @ ref_weights)) @ feature_diffs / len(ids)
            - 1e-4 * ref_weights
        )
    documents = spark.createDataFrame(
        enumerate(features.tolist()), "doc_id long, features array<double>"
    )
    pairs = spark.createDataFrame(
        [*ids.tolist(), [None, 1], [1, 999]], "winner long, loser long"
    )
    weights = fit_ranking(documents.union(documents.limit(9)), pairs)
    assert weights == pytest.approx(ref_weights, abs=1e-6) and weights == pytest.approx(
        true_weights, abs=0.15
    )


@pytest.mark.parametrize("rare", [0, 1])
def test_preference_pairs_scale_with_labels_and_prefer_high_quality(spark, rare):
    label_by_id = {
        doc_id: rare if doc_id % 10 == 0 else 1 - rare for doc_id in range(1000)
    }
    labels = [*label_by_id.items(), (None, 1), (2000, None), (2001, 7), (rare, 1)]
    pairs = sorted(
        sample_preference_pairs(spark.createDataFrame(labels, LABELS_SCHEMA)).collect()
    )
    assert len(pairs) == 3 * 900 and {
        (label_by_id[winner], label_by_id[loser]) for winner, loser in pairs
    } == {(1, 0)}
    assert {doc_id for pair in pairs for doc_id in pair} == set(label_by_id)
    assert (
        sorted(
            sample_preference_pairs(
                spark.createDataFrame(labels[::-1], LABELS_SCHEMA).repartition(5)
            ).collect()
        )
        == pairs
    )


def test_threshold_is_exact_quantile_and_does_not_split_ties(spark):
    strengths = spark.createDataFrame(
        [(float(value),) for value in (-3, 1, 2, 2, 2, 2, 5, 6, 7, 9)],
        "strength double",
    )
    assert [
        compute_strength_quantile(strengths, q) for q in (0, 0.1, 0.4, 0.65, 1)
    ] == [-3, -1, 2, 5, 10]


def test_detects_unseen_low_quality_text_despite_label_shift(spark):
    rng = random.Random(0)
    documents = make_features_df(
        spark,
        [*((i, generate_text(rng, i % 10 > 0)) for i in range(1000)), *EDGE_CASE_ROWS],
    )
    labels = spark.createDataFrame(
        [(i, int(i % 10 > 0)) for i in range(500) if i % 10 < 2], LABELS_SCHEMA
    )
    scored_df = score_quality(documents, train_quality(documents, labels), into="size")
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "features"]
    scores = [(row.doc_id, row.size) for row in scored_df.collect()]
    assert len(scores) == 1000 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {i for i, score in scores if i in range(1000) and score < 0.5} == set(
        range(0, 1000, 10)
    )

    distinct_df = documents.filter("doc_id BETWEEN 0 AND 999")
    strict_scores_df = score_quality(
        distinct_df, train_quality(distinct_df, labels, drop_share=0.25), pass_mark=0.3
    )
    assert strict_scores_df.filter("quality < 0.3").count() == 250


@pytest.mark.parametrize(
    "rows, labels", [([], []), (EDGE_CASE_ROWS, [(9004, 1), (9005, 1), (77, 0)])]
)
def test_scores_equal_threshold_without_preference_pairs(spark, rows, labels):
    documents = make_features_df(spark, rows)
    model = train_quality(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.quality for row in score_quality(documents, model, pass_mark=0.3).collect()
    ] == [0.3] * len(rows)


def test_report_is_accurate_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    report = queries.quality_scores(spark, data_dir).collect()
    assert len(report) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in report
    )
    assert all(row.predicted == (row.score >= 0.3) for row in report)
    low_quality_preds, high_quality_preds = (
        [
            row.predicted
            for row in report
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(low_quality_preds) < 0.05 and np.mean(high_quality_preds) > 0.98
