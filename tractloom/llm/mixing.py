"""Mix data sources to target weights in pure Spark SQL.

The mix consists of blocks with a fixed word count, allocated to sources by the Sainte-Laguë method:
each block goes to the source with the highest ``target / (2 * blocks allocated + 1)``. A source gets no
more blocks once it reaches its target, and its last block may be partial. Splitting the allocation
sequence at equal intervals of the inverse quotient gives every shard a whole number of blocks from each
source without generating a row per block. Each source fills its blocks by cycling through its documents
in a seeded order, so no document repeats until all have been sampled once.

Only the sources table, which has one row per source, is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    regexp_count,
    row_number,
    shiftright,
    struct,
    when,
)

from tractloom.errors import InputError
from tractloom.llm.words import NON_SPACE_WORD_PATTERN
from tractloom.parallel import task_count
from tractloom.storage.scratch import materialize

WeightFn = Callable[[Column], Column]

# A document's start offset in each epoch, in words from the start of its source's quota.
_EPOCH_STARTS_SQL = "sequence(start, quota - 1, source_size)"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(NON_SPACE_WORD_PATTERN)), lit(0)).cast(
        "long"
    )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Assign weights by source name. The key None matches the null source."""
    return lambda source: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(float(default)),
    )


def cyclic_weights(*weights: float) -> WeightFn:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    return lambda source: get(
        lit([float(weight) for weight in weights]),
        (row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % len(weights),
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sources`` has one row per source, with its ``source_size``, ``target``, ``n_blocks`` and ``quota``
    (the words in those blocks). ``takes`` has one row per input ``row``, with its source's columns,
    ``taken`` (words sampled, including repeats) and ``shards`` (the shard where each repeat starts).
    """

    sources: DataFrame
    takes: DataFrame

    def shard_quotas(self) -> DataFrame:
        """Return ``(shard, source, n_blocks)``: the block count for each shard and source."""
        shards = self.sources.selectExpr(
            "*", "explode(sequence(0, n_shards - 1)) AS shard"
        )
        n_blocks_sql = f"{_first_block_sql('shard + 1')} - {_first_block_sql('shard')}"
        return shards.selectExpr("shard", "source", f"{n_blocks_sql} AS n_blocks")

    def pieces(self) -> DataFrame:
        """Return ``(shard, source, block, row, first_word, n_words)``: the text spans in each block."""
        epochs = self.takes.filter("taken > 0").selectExpr(
            "*", f"explode({_EPOCH_STARTS_SQL}) AS low"
        )
        spans = epochs.selectExpr("*", "least(low + size, quota) AS high")
        blocks = spans.selectExpr(
            "*",
            "explode(sequence(low DIV block_words, (high - 1) DIV block_words)) AS block",
        )
        start_sql = "greatest(low, block * block_words)"
        end_sql = "least(high, (block + 1) * block_words)"
        return blocks.selectExpr(
            f"{_shard_sql('block')} AS shard",
            "source",
            "block",
            "row",
            f"{start_sql} - low AS first_word",
            f"{end_sql} - {start_sql} AS n_words",
        )


def _shard_sql(block: str) -> str:
    """Build SQL that assigns a source's block to a shard by bucketing its inverse quotient into equal intervals."""
    return f"least((2 * CAST({block} AS decimal(19)) + 1) * (block_words * n_shards) DIV (2 * quota), n_shards - 1)"


def _first_block_sql(shard: str) -> str:
    """Build SQL for the number of blocks allocated to a source before ``shard``: its proportional share, rounded."""
    share_sql = f"(2 * CAST({shard} AS decimal(19)) * quota + block_words * n_shards - 1) DIV (2 * block_words * n_shards)"
    return f"IF({shard} = n_shards, n_blocks, {share_sql})"


def plan_mix(
    document_sizes: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = 1024,
    blocks_per_shard: int = 16_384,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a word budget of ``share`` times the input's total word count.

    ``document_sizes`` must have ``doc_id``, ``source`` and ``size``, and is read twice. Targets are
    proportional to the weights but capped at ``max_epochs`` times a source's size, with the excess
    redistributed by weight. At most one document per source is partially sampled. The result is
    deterministic for a given seed, regardless of partitioning.

    The null source is treated like any other. Null sizes and null or negative weights count as 0.
    Duplicate rows and rows with null ids are separate documents; ties on id and size are broken by
    content hash. Additional columns are passed through in ``row``.
    Empty input produces an empty mix.
    """
    if share < 0 or min(max_epochs, block_words, blocks_per_shard) <= 0:
        raise InputError(
            "the share must not be negative, and epochs, block and shard sizes must be positive"
        )
    # Range-bucket the seeded order (the "lane" column) to spread a skewed source across all tasks in the same order.
    bucket_bits = task_count(document_sizes.sparkSession).bit_length() + 2
    bucketed = document_sizes.selectExpr(
        "struct(*) AS row",
        "named_struct('source', string(source)) AS origin",
        "greatest(bigint(size), 0) AS size",
        f"xxhash64({seed:d}L, doc_id, size) AS draw",
        "xxhash64(string(struct(*))) AS content",
    ).withColumn("lane", shiftright("draw", 64 - bucket_bits))
    bucket_sizes = materialize(
        bucketed.groupBy("origin", "lane").agg(F.sum("size").alias("lane_size"))
    )

    source_sizes = bucket_sizes.groupBy("origin").agg(
        F.sum("lane_size").alias("source_size")
    )
    weighted = source_sizes.withColumn(
        "weight", greatest(weight_fn(col("origin.source")).cast("double"), lit(0.0))
    )
    sources = materialize(
        _apportion(
            _compute_targets(weighted, share, max_epochs), block_words, blocks_per_shard
        )
    )

    bucket_offsets = bucket_sizes.selectExpr(
        "origin",
        "lane",
        "sum(lane_size) OVER (PARTITION BY origin ORDER BY lane) - lane_size AS lane_start",
    )
    bucket_window = "OVER (PARTITION BY origin, lane ORDER BY draw, content ROWS UNBOUNDED PRECEDING)"
    with_offsets = bucketed.join(
        bucket_offsets.join(sources, "origin"), ["origin", "lane"]
    ).selectExpr(
        "row",
        "size",
        *sources.columns,
        f"lane_start + sum(size) {bucket_window} - size AS start",
    )
    taken_sql = "if(size = 0, 0, quota DIV source_size * size + least(greatest(quota % source_size - start, 0), size))"
    shards_sql = f"if(taken = 0, array(), transform({_EPOCH_STARTS_SQL}, low -> {_shard_sql('low DIV block_words')}))"
    allocations = with_offsets.selectExpr("*", f"{taken_sql} AS taken").selectExpr(
        "*", f"{shards_sql} AS shards"
    )
    return MixPlan(sources.drop("origin"), allocations.drop("origin"))


def mix_documents(documents: DataFrame, weight_fn: WeightFn, **options) -> DataFrame:
    """Return each document, with all its columns, once for every time the mix samples it.

    Text is never truncated: a partial copy is included if at least half of it is sampled. Documents with
    no words contribute nothing and are dropped. ``options`` are passed to ``plan_mix``.
    """
    with_sizes = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        struct("*").alias("document"),
    )
    n_copies_sql = "int((2 * taken + size) DIV greatest(2 * size, 1))"
    copies = plan_mix(with_sizes, weight_fn, **options).takes.selectExpr(
        "row.document", f"explode(array_repeat(0, {n_copies_sql}))"
    )
    return copies.select("document.*")


def _compute_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute capped word targets by water-filling.

    The level (words per unit weight) is the highest obtained by capping any prefix of the sources,
    ordered by ``cap / weight``.
    """
    capped = sources.selectExpr("*", f"source_size * {float(max_epochs)}D AS cap")
    asc_window = "OVER (ORDER BY try_divide(cap, weight) NULLS LAST, origin ROWS UNBOUNDED PRECEDING)"
    desc_window = "OVER (ORDER BY try_divide(cap, weight) DESC NULLS FIRST, origin DESC ROWS UNBOUNDED PRECEDING)"
    remaining_words_sql = (
        f"sum(source_size) OVER () * {float(share)}D - (sum(cap) {asc_window} - cap)"
    )
    return capped.selectExpr(
        "*", f"try_divide({remaining_words_sql}, sum(weight) {desc_window}) AS level"
    ).selectExpr(
        "origin",
        "source_size",
        "cap",
        "least(cap, weight * coalesce(max(level) OVER (), 0)) AS target",
    )


def _apportion(
    targets: DataFrame, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Compute the per-source quota, block and shard counts used by ``_shard_sql`` and ``_first_block_sql``."""
    return targets.selectExpr(
        "*", "least(floor(target + 0.5), floor(cap)) AS quota"
    ).selectExpr(
        "origin",
        "origin.source",
        "source_size",
        "target",
        f"{block_words:d}L AS block_words",
        f"(quota + {block_words - 1:d}) DIV {block_words:d} AS n_blocks",
        "quota",
        f"greatest(sum(quota) OVER () - 1, 0) DIV {block_words * blocks_per_shard:d}L + 1 AS n_shards",
    )
