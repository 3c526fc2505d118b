import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_words
from tractloom.errors import InputError
from tractloom.llm.jaccard_join import TuningConfig, find_similarity_classes
from tractloom.llm.substring_dedup import remove_repeated_passages
from tractloom.llm.tallies import pack_requests, bucket_spans_per_hop


@pytest.fixture(scope="module")
def documents(spark):
    """Build synthetic near-duplicate text pairs that all end with the same passage, plus edge-case rows."""
    rng, rows = random.Random(0), []
    passage = generate_words(rng, 15)
    for doc_id in range(0, 80, 2):
        words = generate_words(rng, 60) + passage
        rows += [
            (doc_id, " ".join(words)),
            (doc_id + 1, " ".join(["new", *words[rng.randrange(30) :]])),
        ]
    return make_corpus_df(spark, rows + EDGE_CASE_ROWS)


def test_hops_are_added_only_when_needed():
    assert [bucket_spans_per_hop(n, 10) for n in (1, 10, 11, 100, 101)] == [
        [1],
        [1],
        [4, 1],
        [10, 1],
        [25, 5, 1],
    ]
    with pytest.raises(InputError):
        bucket_spans_per_hop(10, 1)


@pytest.mark.parametrize("n_buckets", [7, 64, 90])
def test_routes_entries_to_target_bucket_with_bounded_fan_in_and_fan_out(n_buckets):
    keys_by_bucket = dict.fromkeys(
        range(n_buckets), np.arange(n_buckets, dtype=np.int32)
    )
    for span in bucket_spans_per_hop(n_buckets, 5):
        rows = [
            row
            for sender, keys in keys_by_bucket.items()
            for row in pack_requests(sender, keys, keys, keys, span).to_pylist()
        ]
        assert all(
            max(Counter(row[endpoint] for row in rows).values()) <= 5
            for endpoint in ("sender", "receiver")
        )
        keys_by_bucket = {
            row["receiver"]: np.frombuffer(row["keys"], np.int32) for row in rows
        }
    assert {receiver: list(keys) for receiver, keys in keys_by_bucket.items()} == {
        n: [n] for n in range(n_buckets)
    }


def test_multi_hop_routing_does_not_change_removed_passages(documents):
    single_hop, multi_hop = (
        Counter(
            map(str, remove_repeated_passages(documents, 13, 1500, fan_out).collect())
        )
        for fan_out in (100, 3)
    )
    assert (
        multi_hop == single_hop
        and sum("n_removed=0," not in row for row in single_hop) == 79
    )


def test_multi_hop_routing_does_not_change_similarity_classes(documents):
    single_hop, multi_hop = (
        Counter(
            find_similarity_classes(
                documents, tuning=TuningConfig(block_bytes=1500, fan_out=fan_out)
            ).collect()
        )
        for fan_out in (100, 5)
    )
    assert multi_hop == single_hop and any(
        row.doc_id == (row.component_id or 0) + 1 for row in single_hop
    )
