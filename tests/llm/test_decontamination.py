import random
import re

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_corpus_sql,
    make_corpus_df,
    generate_words,
)
from tests.support.compare import assert_same_rows
from tractloom.llm import decontamination, queries, queries_sql
from tractloom.llm.decontamination import drop_contaminated, find_contamination
from tractloom.operators import skew


def split_alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_benchmark_df(spark, items):
    return make_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_contamination(rows, items, window_words, min_containment):
    def positional_shingles(words):
        return {(i, *words[i : i + 3]) for i in range(max(len(words) - 2, 1))}

    item_windows = [
        (
            item_id,
            min(len(words), window_words),
            positional_shingles(words[i : i + window_words]),
        )
        for item_id, words in (
            (item_id, split_alphanumeric_words(text)) for item_id, text in items
        )
        for i in range(max(len(words) - window_words + 1, bool(words)))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = (
            split_alphanumeric_words(text),
            set(),
            set(),
        )
        sizes = {size for _, size, _ in item_windows}
        doc_windows = {
            n: [
                positional_shingles(words[i : i + n]) for i in range(len(words) - n + 1)
            ]
            for n in sizes
        }
        for item_id, size, item_shingles in item_windows:
            for start, doc_shingles in enumerate(doc_windows[size]):
                if len(item_shingles & doc_shingles) >= min_containment * len(
                    item_shingles
                ):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("length, containment", [(10, 1.0), (10, 0.5), (1000, 0.75)])
def test_contamination_matches_brute_force(spark, monkeypatch, length, containment):
    monkeypatch.setattr(skew, "_SMALLEST_HOT_GROUP", 5)
    rng = random.Random(length)
    passages = [
        generate_words(rng, n_words, 12) for n_words in (1, 2, 3, 4, 9, 10, 11, 25, 40)
    ] + [["la"] * 14]
    items = [(i + 5, ", ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        items[6],
        (100, items[7][1]),
        (None, "has these few words"),
        (101, None),
        (102, "?!"),
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(120):
        excerpt = rng.choice(passages)[rng.randrange(2) :][: rng.randrange(8, 45)]
        excerpt = [word if rng.random() < 0.95 else "typo" for word in excerpt]
        words = (
            generate_words(rng, rng.randrange(3), 12)
            + excerpt
            + generate_words(rng, rng.randrange(3), 12)
        )
        rows.append(
            (
                doc_id,
                rng.choice([" ", "-\n", "_"])
                .join(words)
                .replace("w", rng.choice("wW")),
            )
        )
    actual = find_contamination(
        make_corpus_df(spark, rows),
        make_benchmark_df(spark, items),
        length,
        min_containment=containment,
    )
    assert_same_rows(actual, reference_contamination(rows, items, length, containment))


def test_drops_only_contaminated_rows_including_match_at_end_of_text(spark):
    rows = [
        (1, "filler " * 150_000 + "What is two plus two?"),
        (2, "what is two plus three"),
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, "what is two plus two"), (2, "quite another text")]
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in rows[1:]
        if "another" not in (row[1] or "")
    ]
    assert_same_rows(
        drop_contaminated(make_corpus_df(spark, rows), benchmark_df), expected
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), (EDGE_CASE_ROWS, [])])
def test_empty_tables(spark, rows, items):
    actual = find_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(actual, reference_contamination(rows, items, 10, 1))


def test_report_matches_sql(spark, data_dir):
    report = queries.benchmark_contamination(spark, data_dir)
    assert_matches_corpus_sql(report, data_dir, queries_sql.BENCHMARK_CONTAMINATION)


def test_candidate_count_does_not_grow_with_items_sharing_a_prompt(spark, monkeypatch):
    prompt = "read the passage below and choose the one answer that fits best"
    candidate_counts = []
    original_verify = decontamination._verified

    def verify_spy(candidates):
        candidate_counts.append(candidates.count())
        return original_verify(candidates)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    documents = make_corpus_df(spark, [(i, f"{i} {prompt} now") for i in range(50)])
    for n_items in (1, 200):
        items = spark.createDataFrame(
            [(i, f"{prompt} q{i}") for i in range(n_items)], "item_id long, text string"
        )
        actual = decontamination.find_contamination(documents, items).collect()
        assert {(len(row.hit_words), len(row.item_ids)) for row in actual} == {
            (12, n_items)
        }
    assert candidate_counts == [150, 150]
