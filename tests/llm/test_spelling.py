import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, make_corpus_df
from tests.support.compare import assert_same_rows, read_table_rows
from tractloom.errors import InputError
from tractloom.llm.letter_trie import ShardBoundaries, Lexicon, paths_of
from tractloom.llm.spelling import group_spellings, extract_words


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_letter_runs(text):
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def reference_spelling_groups(words, min_chars=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_chars and n >= min_count
    }
    words_by_affixes = defaultdict(set)
    neighbors = defaultdict(set)
    corrections = {}
    for word in counts:
        for edit_pos in range(2 * len(word) + 1):
            words_by_affixes[word[: edit_pos // 2], word[(edit_pos + 1) // 2 :]].add(
                word
            )
    for similar_words in words_by_affixes.values():
        for word in similar_words:
            neighbors[word] |= similar_words - {word}
    for word, n in counts.items():
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def make_word_counts_df(spark, words):
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string()), "n": [7] * len(words)})
    ).repartition(3)


def test_trie_finds_exactly_the_pairs_at_edit_distance_one():
    rng = random.Random(0)
    # "a" and "n" map to the same letter group, and a letter's count wraps around at 16 occurrences.
    words = {"".join(rng.choices("anbé😀", k=rng.randint(1, 5))) for _ in range(500)}
    words = sorted(
        words | {"a" * n + suffix for n in range(14, 19) for suffix in ("", "b")}
    )
    paths = paths_of(pa.array(words)).to_numpy()
    pair_indices = Lexicon(pa.array(words), paths).near(pa.array(words), paths)
    assert list(zip(*pair_indices)) == [
        (i, j)
        for i, a in enumerate(words)
        for j, b in enumerate(words)
        if edit_distance(a, b) == 1
    ]


def test_skewed_leaf_is_distributed_evenly_across_shards():
    paths = paths_of(pa.array(map("".join, permutations("abcdefg")))).to_numpy()
    shard_ids = ShardBoundaries(paths[:4]).homes(
        paths, np.random.default_rng(0).integers(-(2**62), 2**62, len(paths))
    )
    assert len(set(paths)) == 1 and np.bincount(shard_ids) == pytest.approx(
        [len(paths) / 5] * 5, rel=0.1
    )


@pytest.mark.parametrize("words_per_shard", [100_000, 150])
def test_groups_match_brute_force_regardless_of_shard_size(spark, words_per_shard):
    rng = random.Random(1)
    vocabulary = [
        "".join(rng.choices("anbcé😀", k=rng.randint(1, 6))) for _ in range(1500)
    ]
    vocabulary += map("".join, permutations("anbcé😀"))
    words = [
        word for word in vocabulary for _ in range(int(rng.paretovariate(1)) % 200)
    ]
    groups_df = group_spellings(
        make_word_counts_df(spark, [*words, None, ""]),
        1,
        1,
        words_per_shard=words_per_shard,
    )
    assert_same_rows(groups_df, reference_spelling_groups(words, 1, 1))


def test_corrections_break_ties_by_code_point_and_resolve_to_root(spark):
    counts = {"chain" + "s" * step: 3 << step for step in range(7)}
    counts |= {
        "tiedx": 3,
        "tiedé": 6,
        "tiedz": 6,
        "close": 3,
        "closer": 5,
        "rarer": 2,
        "tiny": 9,
    }
    groups_df = group_spellings(
        make_word_counts_df(spark, list(Counter(counts).elements()))
    )
    rows = {row.word: tuple(row)[1:] for row in groups_df.collect()}
    assert rows["chain"] == ("chains", "chainssssss", 3, 1, 6)
    assert rows["tiedx"] == ("tiedz", "tiedz", 3, 2, 6) and rows["tiedé"] == (
        None,
        "tiedé",
        6,
        2,
        None,
    )
    assert rows["close"] == (None, "close", 3, 1, None) and not {"rarer", "tiny"} & set(
        rows
    )


def test_detects_typo_in_very_long_word(spark):
    word = "".join(random.Random(2).choices("abcdé", k=300_000))
    typo = word[:123_456] + word[123_457:]
    non_neighbor = f"x{word}x"
    rows = [
        (i, text) for i, text in enumerate([word] * 6 + [typo] * 3 + [non_neighbor] * 3)
    ]
    groups_df = group_spellings(extract_words(make_corpus_df(spark, rows))).select(
        "word", "root", "n_near"
    )
    assert_same_rows(
        groups_df, [(word, word, 1), (typo, word, 1), (non_neighbor, non_neighbor, 0)]
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    words = [word for _, text in EDGE_CASE_ROWS for word in reference_letter_runs(text)]
    assert_same_rows(
        group_spellings(extract_words(make_corpus_df(spark, EDGE_CASE_ROWS)), 1, 1),
        reference_spelling_groups(words, 1, 1),
    )
    assert group_spellings(extract_words(make_corpus_df(spark, []))).collect() == []
    with pytest.raises(InputError, match="dominance"):
        group_spellings(make_word_counts_df(spark, ["circular"]), dominance=1)


def test_full_table_matches_brute_force(spark, data_dir):
    words = [
        word
        for row in read_table_rows(data_dir, "documents")
        for word in reference_letter_runs(row["text"])
    ]
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert_same_rows(
        group_spellings(extract_words(documents_df)), reference_spelling_groups(words)
    )
