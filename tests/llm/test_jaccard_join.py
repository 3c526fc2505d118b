import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_corpus_sql,
    make_corpus_df,
    generate_words,
    reference_split_words,
)
from tests.support.compare import assert_same_rows
from tractloom.errors import InputError
from tractloom.llm import jaccard_join, queries, queries_sql
from tractloom.llm.arrays import sizes_to_offsets, mix64
from tractloom.llm.candidates import candidate_pairs, compute_parity_sketches
from tractloom.llm.jaccard_join import (
    TuningConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_classes,
)
from tractloom.llm.signatures import prefix_signatures

SMALL_PARTITION_TUNING = TuningConfig(
    block_bytes=4000, class_limits=(3, 12), sets_per_slice=4
)
SPARSE_GROUP_TUNING = TuningConfig(
    class_limits=(3, 12), sets_per_slice=2, tight_signatures=10**6
)


def shingle_set(text, n):
    words = reference_split_words(ascii_lower(text))
    return (
        frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)))
        if words
        else frozenset()
    )


def links(x, y, threshold):
    return bool(x & y) and Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold))


def reference_similarity_classes(rows, threshold, n):
    sets, labels = [shingle_set(text, n) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and links(sets[a], sets[b], threshold):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            len(shingles),
            min(
                (other_id for other_label, other_id in members if other_label == label),
                default=None,
            ),
        )
        for (doc_id, _), shingles, label in zip(rows, sets, labels)
    ]


def generate_near_duplicates(seed):
    """Generate texts by editing a few words of earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [generate_words(rng, n_words) for n_words in (2, 9, 34, 66, 70)]
    for _ in range(110):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_words(
                rng, rng.randrange(2), 8
            )
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("threshold", ["0.1", "0.5", "0.8", "0.9", "1"])
@pytest.mark.parametrize("class_limits", [(), (0,), (0, 0), (20, 45)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold, class_limits):
    rng = random.Random(threshold)
    sets = [
        frozenset(rng.sample(range(size), size - rng.randrange(size // 3 + 1)))
        | {1000 + rng.randrange(200)}
        for size in (1, 3, 7, 17, 35, 70, 140)
        for _ in range(12)
    ]
    sets += sets[::7]
    doc_freq = Counter(token for tokens in sets for token in tokens)
    postings = [
        (token, doc_freq[token], i)
        for i, tokens in enumerate(sets)
        for token in tokens
        if doc_freq[token] > 1
    ]
    tokens, frequencies, set_indices = np.array(postings).T
    sizes = np.array(list(map(len, sets)))
    signatures, size_bounds, counts = prefix_signatures(
        mix64(tokens.astype(np.uint64) + np.uint64(1)),
        frequencies,
        set_indices,
        sizes,
        Fraction(threshold),
        class_limits,
    )
    bounds_by_set = [
        dict(zip(signatures[start:end], size_bounds[start:end]))
        for start, end in pairwise(sizes_to_offsets(counts))
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if links(sets[a], sets[b], threshold)
    ]
    assert similar_pairs
    for a, b in similar_pairs:
        assert any(
            bound >= sizes[b] and bounds_by_set[b].get(sig, 0) >= sizes[a]
            for sig, bound in bounds_by_set[a].items()
        )


def test_sketch_hamming_distance_is_bounded_by_symmetric_difference():
    rng = random.Random(0)
    sets = [set(rng.sample(range(1, 60), 50)) for _ in range(30)]
    tokens = mix64(np.array([token for tokens in sets for token in tokens], np.uint64))
    sketches = compute_parity_sketches(tokens, np.repeat(np.arange(30), 50), 30).view(
        np.uint64
    )
    for a, b in combinations(range(30), 2):
        assert (
            len(sets[a] ^ sets[b]) / 2
            <= np.bitwise_count(sketches[a] ^ sketches[b]).sum()
            <= len(sets[a] ^ sets[b])
        )


def test_token_combinations_yield_fewer_false_candidates_than_single_tokens():
    rng = random.Random(0)
    tokens = mix64(
        np.array([rng.sample(range(1, 400), 40) for _ in range(300)], np.uint64).ravel()
    )
    args = (
        tokens,
        np.full(len(tokens), 30),
        np.repeat(np.arange(300), 40),
        np.full(300, 40),
        Fraction(4, 5),
    )

    def count_candidates(class_limits):
        return sum(
            n * (n - 1)
            for n in Counter(prefix_signatures(*args, class_limits)[0]).values()
        )

    assert count_candidates((2, 3)) < count_candidates((100, 200)) / 4


@pytest.mark.parametrize(
    "threshold, n, tuning",
    [
        (0.9, 3, TuningConfig()),
        (0.8, 5, SMALL_PARTITION_TUNING),
        (0.9, 2, SMALL_PARTITION_TUNING),
        (0.9, 2, SPARSE_GROUP_TUNING),
    ],
)
def test_similarity_classes_match_brute_force(spark, threshold, n, tuning):
    rows = generate_near_duplicates(n) + EDGE_CASE_ROWS
    assert_same_rows(
        find_similarity_classes(make_corpus_df(spark, rows), threshold, n, tuning),
        reference_similarity_classes(rows, threshold, n),
    )


def test_templated_pages_yield_few_candidate_pairs_without_duplicates(
    spark, monkeypatch
):
    rng, captured = random.Random(0), []
    rows = [
        (
            i,
            " ".join(
                f"w{pos}" + (f"-{rng.randrange(7)}" if pos % 25 == 12 else "")
                for pos in range(200)
            ),
        )
        for i in range(400)
    ]

    def candidate_pairs_spy(*args):
        pairs = candidate_pairs(*args)
        captured.extend(
            frozenset(map(bytes, pair))
            for pair in pairs.select("visitor.set_id", "host.set_id").collect()
        )
        return pairs

    monkeypatch.setattr(jaccard_join, "candidate_pairs", candidate_pairs_spy)
    classes = find_similarity_classes(
        make_corpus_df(spark, rows),
        0.9,
        3,
        TuningConfig(class_limits=(16, 256), sets_per_slice=16),
    )
    assert_same_rows(classes, reference_similarity_classes(rows, 0.9, 3))
    assert 0 < len(captured) == len(set(captured)) < len(rows)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = generate_near_duplicates(7) + [(2000, None), (2001, "")]
    min_id_by_set = {
        shingle_set(text, 3): doc_id
        for doc_id, text in sorted(rows, reverse=True)
        if text
    }
    pairs, membership = find_similar_pairs(
        make_corpus_df(spark, rows), 0.8, 3, SMALL_PARTITION_TUNING
    )
    expected = [
        (min_id_by_set[x], min_id_by_set[y], len(x & y) / len(x | y))
        for x, y in combinations(sorted(min_id_by_set, key=min_id_by_set.get), 2)
        if links(x, y, 0.8)
    ]
    assert_same_rows(pairs, expected)
    assert_same_rows(
        membership,
        [
            (doc_id, min_id_by_set.get(shingle_set(text, 3), doc_id))
            for doc_id, text in rows
        ],
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    long_doc = generate_words(random.Random(1), 120_000, 10**9)
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, ten_words),
        (2, ten_words[:-2]),
        (3, ten_words[4:]),
        (5, " ".join(long_doc)),
        (4, " ".join(long_doc[50:])),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, rows), threshold=0.9, shingle_words=1
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = {row for row in rows if row[0] not in (2, 5, 2**63 - 1)}
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_table_and_invalid_threshold(spark):
    assert find_similarity_classes(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(InputError):
        find_similarity_classes(make_corpus_df(spark, []), threshold=0)


def test_report_matches_sql(spark, data_dir):
    report = queries.near_duplicate_classes(spark, data_dir)
    assert_matches_corpus_sql(report, data_dir, queries_sql.NEAR_DUPLICATE_CLASSES)
