import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df
from tractloom.llm.arrays import mix64
from tractloom.llm.fingerprints import (
    MIN_POPULARITY,
    WINDOW_BYTES,
    fingerprint,
    digest_similarity,
    select_features,
    compute_window_rarity,
)
from tractloom.llm.words import hash_bytes


def generate_text(seed, n_chars):
    return "".join(random.Random(seed).choices("eeettaaoinshrdlu   é.", k=n_chars))


def reference_filter_chain(text):
    """Return the set bits of each Bloom filter: up to 160 distinct features in text order, five bits per feature."""
    content = text.encode()
    starts = select_features(
        np.frombuffer(content, np.uint8), np.array([0, len(content)])
    )
    windows = (
        [content]
        if 0 < len(content) < WINDOW_BYTES
        else [content[pos : pos + WINDOW_BYTES] for pos in starts]
    )
    chain = []
    for i, window in enumerate(dict.fromkeys(windows)):
        if i % 160 == 0:
            chain.append(set())
        hash_value = int(
            mix64(
                hash_bytes(
                    np.frombuffer(window, np.uint8),
                    np.array([0]),
                    np.array([len(window)]),
                )
            )[0]
        )
        chain[-1] |= {hash_value >> shift & 2047 for shift in range(0, 55, 11)}
    return chain


def reference_similarity(left, right):
    def estimate_overlap(a, b):
        observed = len(a & b)
        expected = len(a) * len(b) / 2048
        is_significant = observed >= max(
            expected + 4 * math.sqrt(expected), min(len(a), len(b), 5)
        )
        return (
            round(2048 * (observed - expected) / (2048 - len(a | b)))
            if is_significant
            else 0
        )

    def count_matched_bits(chain, other_chain):
        return sum(
            min(sum(estimate_overlap(a, b) for b in other_chain), len(a)) for a in chain
        )

    n_bits = sum(map(len, left + right))
    return (
        (count_matched_bits(left, right) + count_matched_bits(right, left)) / n_bits
        if n_bits
        else 1
    )


def test_filter_chains_and_similarity_match_reference(spark):
    a = generate_text(1, 9000)
    b = generate_text(2, 5000)
    texts = ["", "short", a, b, a + b, b + a + b, a[:300]]
    pairs_df = make_corpus_df(
        spark, [(0, left, right) for left in texts for right in texts], "other"
    )
    digests = pairs_df.select(
        "text", "other", fingerprint("text").alias("a"), fingerprint("other").alias("b")
    )
    chains = {text: reference_filter_chain(text) for text in texts}
    assert len(chains[a + b]) > 2
    for text, other, digest, similarity in digests.select(
        "text", "other", "a", digest_similarity("a", "b")
    ).collect():
        filters = np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(-1, 2048)
        assert [set(np.flatnonzero(bits).tolist()) for bits in filters] == chains[text]
        assert similarity == pytest.approx(
            reference_similarity(chains[text], chains[other])
        )


def test_window_rarity_matches_entropy_formula():
    content = (
        generate_text(0, 500) + "=" * 80 + bytes(range(40, 120)).decode()
    ).encode()
    for start, rank in enumerate(
        compute_window_rarity(np.frombuffer(content, np.uint8))
    ):
        probabilities = [
            n / WINDOW_BYTES
            for n in Counter(content[start : start + WINDOW_BYTES]).values()
        ]
        entropy = -sum(p * math.log2(p) for p in probabilities)
        assert rank == pytest.approx(
            1 + 1000 * abs(entropy - 3.7) if entropy > 0.5 else 0, abs=3
        )


def test_selects_features_by_popularity_independently_per_text():
    texts = [
        generate_text(n, n).encode() for n in (700, 0, 5, 31, 32, 33, 40, 64, 300)
    ] + [b"a" * 90]
    offsets = np.cumsum([0, *map(len, texts)])
    expected = []
    for text, offset in zip(texts, offsets):
        ranks = compute_window_rarity(np.frombuffer(text, np.uint8))
        windows = (
            range(max(start, 0), min(start + WINDOW_BYTES, len(ranks)))
            for start in range(-99, len(ranks))
        )
        popularity = Counter(
            max(window, key=ranks.__getitem__) for window in windows if window
        )
        expected += [
            offset + start
            for start in sorted(popularity)
            if popularity[start] >= MIN_POPULARITY
        ]
    assert (
        list(select_features(np.frombuffer(b"".join(texts), np.uint8), offsets))
        == expected
    )


def test_digest_depends_only_on_text(spark):
    rows = [
        (i, generate_text(i % 7, 40 * (i % 7) ** 3)) for i in range(40)
    ] + EDGE_CASE_ROWS
    actual = (
        make_corpus_df(spark, rows)
        .select("text", fingerprint("text").alias("digest"))
        .collect()
    )
    pairs = {(row.text or "", bytes(row.digest)) for row in actual}
    assert len(actual) == len(rows) and ("", b"") in pairs
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


def test_similarity_estimates_fraction_of_shared_content(spark):
    cases = [
        (None, "", 1),
        ("hi", "hi", 1),
        ("hi", "ho", 0),
        (None, "hi", 0),
        ("hi", generate_text(1, 400_000), 0),
    ]
    for n in (3000, 40_000, 400_000):
        a, b, c = (generate_text(seed, n // 2) for seed in range(3))
        cases += [
            (a + b, a + b, 1),
            (a + b, b + a, 0.97),
            (a + b, a + c, 0.5),
            (a + b, c + a, 0.5),
            (a, c, 0),
        ]
    pairs_df = make_corpus_df(
        spark, [(i, left, right) for i, (left, right, _) in enumerate(cases)], "other"
    )
    digests = pairs_df.select(
        "doc_id", fingerprint("text").alias("a"), fingerprint("other").alias("b")
    )
    for i, score_ab, score_ba in digests.select(
        "doc_id", digest_similarity("a", "b"), digest_similarity("b", "a")
    ).collect():
        expected = cases[i][2]
        assert (
            score_ab
            == score_ba
            == pytest.approx(expected, abs=0.12 if 0 < expected < 1 else 0)
        ), i


def test_null_digests_and_empty_table(spark):
    nulls_df = spark.createDataFrame([(None, None), (None, b"")], "a binary, b binary")
    assert [
        row[0] for row in nulls_df.select(digest_similarity("a", "b")).collect()
    ] == [1, 1]
    assert make_corpus_df(spark, []).select(fingerprint("text")).collect() == []
