import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ascii_lower
from tractloom.llm.arrays import pieces
from tractloom.llm.bit_filter import BloomFilter
from tractloom.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    NON_SPACE_WORD_PATTERN,
    TokenizedTexts,
    alphanumeric,
    non_space,
)

TEXTS = st.lists(
    st.none() | st.text("aZz09 \t\n\x0b\x0e\x00\x1c/:@[`{\x7fé 😀", max_size=40),
    min_size=1,
    max_size=6,
)


@given(
    TEXTS,
    st.sampled_from(
        [(non_space, NON_SPACE_WORD_PATTERN), (alphanumeric, ALPHANUMERIC_WORD_PATTERN)]
    ),
)
@settings(deadline=None)
def test_words_match_regex_and_hash_by_content(texts, word_rule):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], word_rule[0], lower=True
    )
    expected = [re.findall(word_rule[1], ascii_lower(text)) for text in texts]
    actual = [
        bytes(tokenized.content[start:end]).decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert actual == sum(expected, []) and list(tokenized.counts) == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(tokenized.hashes))
        == len(set(zip(actual, tokenized.hashes)))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = ["a" * i + "b" + "a" * (30 - i) for i in range(31)] + [
        "a" * n for n in range(1, 40)
    ]
    assert len(set(TokenizedTexts(pa.array([" ".join(variants)])).hashes)) == len(
        variants
    )


def test_batch_slices_cover_all_rows_without_splitting_long_text():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "f"])
    assert list(pieces(texts, 10)) == [slice(0, 3), slice(3, 6)]


def test_spark_bloom_filter_matches_local_build_and_has_no_false_negatives(spark):
    tokens_df = spark.range(3000).selectExpr("xxhash64(id) AS token")
    hashes = tokens_df.toArrow()["token"].to_numpy().view(np.uint64)
    bloom_filter = BloomFilter.of_column(tokens_df, "token", 3000)
    assert np.array_equal(bloom_filter.words, BloomFilter.of(hashes).words)
    assert (
        len(bloom_filter.find(hashes)) == 3000
        and len(bloom_filter.find(hashes * np.uint64(12345))) < 5
    )
