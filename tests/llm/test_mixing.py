import heapq
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, make_corpus_df, reference_split_words
from tests.support.compare import assert_same_rows, read_table_rows
from tractloom.llm import queries
from tractloom.llm.mixing import cyclic_weights, mix_documents, named_weights, plan_mix

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    pending_weights, targets = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while pending_weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(pending_weights.values())
        )
        capped = {
            name: 3 * sizes[name]
            for name in pending_weights
            if scale * pending_weights[name] > 3 * sizes[name]
        }
        targets |= capped or {
            name: scale * weight for name, weight in pending_weights.items()
        }
        pending_weights = {
            name: weight
            for name, weight in pending_weights.items()
            if name not in targets
        }
    return targets


def apportion_by_highest_quotient(targets, n_blocks):
    allocation = Counter()
    quotient_heap = [(-target, name or "", name) for name, target in targets.items()]
    heapq.heapify(quotient_heap)
    for _ in range(n_blocks):
        _, tiebreaker, name = heapq.heappop(quotient_heap)
        allocation[name] += 1
        heapq.heappush(
            quotient_heap,
            (-targets[name] / (2 * allocation[name] + 1), tiebreaker, name),
        )
    return allocation


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", "", None], [50, 9, 2, 9, 9, 3, 9, 1], k=900
    )
    edge_cases = [
        (None, "a", 30),
        (7, "B", None),
        (8, "hot", 40_000),
        (9, "void", 0),
        (10, "a", 5),
        (10, "a", 5),
    ]
    return [
        (100 + i, source, rng.randrange(400)) for i, source in enumerate(sources)
    ] + edge_cases


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        spark.createDataFrame(rows, DOC_SIZES_SCHEMA),
        cyclic_weights(1, 2, 3),
        block_words=50,
        blocks_per_shard=400,
    )


def test_caps_targets_and_allocates_blocks_by_highest_quotient(mix):
    sources = {row.source: row for row in mix.sources.collect()}
    targets = {name: row.target for name, row in sources.items()}
    assert targets == pytest.approx(
        reference_targets({name: row.source_size for name, row in sources.items()})
    )
    assert sum(row.target == 3 * row.source_size > 0 for row in sources.values()) >= 2
    quotas = mix.shard_quotas().collect()
    allocation = Counter()
    for shard in range(sources["hot"].n_shards - 1):
        allocation.update(
            {row.source: row.n_blocks for row in quotas if row.shard == shard}
        )
        assert allocation == apportion_by_highest_quotient(targets, allocation.total())


def test_tiny_source_does_not_affect_block_size_or_shard_count(spark):
    sizes_df = spark.createDataFrame(
        [(1, "a", 5 * 10**12), (2, "b", 10**13), (3, "tiny", 5)], DOC_SIZES_SCHEMA
    )
    sources = plan_mix(sizes_df, cyclic_weights(1, 2, 3)).sources.collect()
    assert {(row.block_words, row.n_shards) for row in sources} == {
        (1024, -(-15 * 10**12 // 2**24))
    }
    assert [(row.n_blocks, row.quota) for row in sources if row.source == "tiny"] == [
        (1, 15)
    ]


def test_id_and_size_ties_are_broken_by_content_not_input_order(spark):
    rows = [(None, f"text {i}", "only") for i in range(20)]
    samples = [
        mix_documents(
            make_corpus_df(spark, input_rows, "source").coalesce(1),
            cyclic_weights(1),
            share=0.5,
        ).collect()
        for input_rows in (rows, rows[::-1])
    ]
    assert sorted(samples[0]) == sorted(samples[1]) and len(samples[0]) == 10


def test_sources_approximate_targets_with_balanced_epochs(mix, rows):
    by_source = defaultdict(list)
    for row in mix.takes.collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for group in by_source.values():
        assert (
            sum(row.taken for row in group)
            == group[0].quota
            == pytest.approx(group[0].target, rel=0.01)
        )
        epochs = [row.taken / row.size for row in group if row.size] or [0]
        assert (
            max(epochs) <= 3
            and max(epochs) - min(epochs) <= 1
            and sum(n % 1 > 0 for n in epochs) <= 1
        )


def test_pieces_fill_each_shard_to_its_quota(mix):
    sources = {row.source: row for row in mix.sources.collect()}
    word_counts = Counter()
    for piece in mix.pieces().collect():
        assert (
            0 <= piece.first_word < piece.first_word + piece.n_words <= piece.row.size
        )
        word_counts[piece.shard, piece.source, piece.block] += piece.n_words
    for (_, name, block), n_words in word_counts.items():
        assert n_words == min(
            sources[name].block_words,
            sources[name].quota - block * sources[name].block_words,
        )
    quotas = Counter(
        {(row.shard, row.source): row.n_blocks for row in mix.shard_quotas().collect()}
    )
    assert (
        quotas == Counter(key[:2] for key in word_counts)
        and sources["hot"].n_shards > 2
    )
    for shard, name in quotas:
        n_words = sum(n for key, n in word_counts.items() if key[:2] == (shard, name))
        assert (
            abs(n_words - sources[name].quota / sources[name].n_shards)
            < sources[name].block_words
        )


def test_sampling_depends_on_seed_not_order_or_partitioning(spark, settings, mix, rows):
    def collect_sample(plan):
        return Counter(map(tuple, plan.takes.select("row.doc_id", "taken").collect()))

    settings({"spark.sql.shuffle.partitions": "37"})
    reordered_df = spark.createDataFrame(rows[::-1], DOC_SIZES_SCHEMA).repartition(5)
    assert collect_sample(
        plan_mix(reordered_df, cyclic_weights(1, 2, 3))
    ) == collect_sample(mix)
    assert collect_sample(
        plan_mix(reordered_df, cyclic_weights(1, 2, 3), seed=1)
    ) != collect_sample(mix)


def test_mixing_preserves_whole_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, long_text, None),
        (None, long_text, "kept"),
        (3, long_text, "unwanted"),
        (4, None, "kept"),
        (5, "", None),
    ]
    mixed_df = mix_documents(
        make_corpus_df(spark, rows, "source"),
        named_weights({None: 2, "kept": 1, "absent": 5}),
    )
    assert_same_rows(mixed_df, [(*rows[i], *CONFLICTING_COLUMNS) for i in (0, 0, 1)])


@pytest.mark.parametrize("rows", [[], [(1, "", "a"), (2, None, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    assert (
        mix_documents(
            make_corpus_df(spark, rows, "source"), cyclic_weights(1)
        ).collect()
        == []
    )


def test_report_covers_all_documents(spark, data_dir):
    documents = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    sizes = Counter()
    sampled_words = Counter()
    report = queries.source_mix(spark, data_dir).collect()
    for row in report:
        assert (
            row.size
            == len(reference_split_words(documents.pop(row.doc_id)["text"]))
            >= row.taken / 3
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    assert not documents and {row.source: row.source_size for row in report} == sizes
    assert {row.source: row.target for row in report} == pytest.approx(
        reference_targets(sizes)
    )
    assert sampled_words == pytest.approx(
        {name: float(target) for name, target in reference_targets(sizes).items()},
        rel=0.01,
    )
