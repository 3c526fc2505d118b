"""Corpus-wide aggregates over the hash at every word position, without a Spark row per position.

Documents are grouped into blocks of a few megabytes. Each block pre-aggregates its hashes and shuffles
them as one packed row per hash bucket. A second grouping aggregates them across the corpus and returns
the results in the same order, to be co-grouped with the block's texts. Each hash therefore costs a few
bytes of shuffle, and no group receives even the most frequent hash more than a few thousand times (see
``tallies``).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit

from tractloom.llm.arrays import get_bytes_and_offsets, is_run_start
from tractloom.llm.documents import salt_duplicate_texts
from tractloom.llm.tallies import (
    REQUEST_SCHEMA,
    FAN_OUT,
    KeyedAggregator,
    pack_requests,
    bucket_spans_per_hop,
)
from tractloom.parallel import task_count

BLOCK_BYTES = 4 << 20
# Smaller blocks would increase parallelism, but pack only a few dozen hashes into each row.
_MIN_BLOCK_BYTES = 512 << 10
_PARTS_PER_BLOCK = 2
_BLOCKS_PER_BUCKET = 2


class DocumentBlocks:
    """Documents hash-partitioned into blocks by salted key, to avoid skew from duplicates and hot sources.

    Callbacks passed to the methods receive a block as an Arrow table of ``doc`` and ``text``, followed
    by one byte array per response DataFrame. Use ``lookup_hash_values`` to read those arrays.
    All groupings in a query reuse a single shuffle of the texts.
    """

    def __init__(
        self,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ):
        self._texts, n_bytes = salt_duplicate_texts(
            documents, block_bytes // _PARTS_PER_BLOCK
        )
        self._fan_out = fan_out
        min_blocks = min(
            2 * task_count(documents.sparkSession), n_bytes // _MIN_BLOCK_BYTES
        )
        self._n_blocks = max(math.ceil(n_bytes / block_bytes), min_blocks)

    def _grouped(self) -> GroupedData:
        block_sql = f"int(pmod(xxhash64(doc, part), {self._n_blocks})) AS block"
        return self._texts.selectExpr(block_sql, "doc AS doc", "text AS text").groupBy(
            "block"
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        if not responses:
            return self._grouped().applyInArrow(lambda block: func(block), schema)
        response_indices = range(len(responses))

        def apply_with_responses(
            block: pa.Table, block_responses: pa.Table
        ) -> pa.Table:
            block_responses = block_responses.sort_by("receiver")
            payloads = (
                block_responses["values"].filter(pc.equal(block_responses["turn"], i))
                for i in response_indices
            )
            return func(
                block, *(get_bytes_and_offsets(payload)[0] for payload in payloads)
            )

        all_responses = reduce(
            DataFrame.union,
            (df.withColumn("turn", lit(i)) for i, df in enumerate(responses)),
        )
        return (
            self._grouped()
            .cogroup(all_responses.groupBy("sender"))
            .applyInArrow(apply_with_responses, schema)
        )

    def count(self, get_hashes: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return uint32 responses with the number of occurrences of each hash across all blocks.

        Hashes within a bucket are keyed on only 32 bits, so collisions inflate about one count in three
        thousand. Counts are never too low, and every block gets the same count for the same hash.
        """

        def compute_partial_counts(block: pa.Table) -> tuple[np.ndarray, ...]:
            hashes, counts = np.unique(get_hashes(block), return_counts=True)
            return hashes, hashes.astype(np.uint32), counts.astype(np.uint32)

        return self._aggregate(
            compute_partial_counts, KeyedAggregator(np.uint32, np.uint32, np.add)
        )

    def minimum(
        self, get_entries: Callable[..., tuple[np.ndarray, ...]], *responses: DataFrame
    ) -> DataFrame:
        """Return int64 responses with the minimum value for each hash across all blocks.

        ``get_entries`` returns primary hashes, secondary hashes of the same items, and values. The primary
        hash selects the bucket and the secondary is the key within it, so collisions stay rare in any corpus.
        """

        def compute_partial_minimums(*block_and_responses) -> tuple[np.ndarray, ...]:
            hashes, keys, values = get_entries(*block_and_responses)
            order = np.argsort(hashes)
            run_starts = np.flatnonzero(is_run_start(hashes[order]))
            return (
                hashes[order[run_starts]],
                keys[order[run_starts]],
                np.minimum.reduceat(values[order], run_starts),
            )

        return self._aggregate(
            compute_partial_minimums,
            KeyedAggregator(np.uint64, np.int64, np.minimum),
            *responses,
        )

    def _aggregate(
        self,
        pre_aggregate: Callable,
        aggregator: KeyedAggregator,
        *responses: DataFrame,
    ) -> DataFrame:
        n_buckets = math.ceil(self._n_blocks / _BLOCKS_PER_BUCKET)
        first_span, *remaining_spans = bucket_spans_per_hop(n_buckets, self._fan_out)

        def build_requests(block: pa.Table, *prior_responses: np.ndarray) -> pa.Table:
            hashes, keys, values = pre_aggregate(block, *prior_responses)
            buckets = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            return pack_requests(
                block["block"][0].as_py(),
                buckets.astype(np.int32),
                keys,
                values,
                first_span,
            )

        return aggregator.answers(
            self.apply(build_requests, REQUEST_SCHEMA, *responses), remaining_spans
        )


def lookup_hash_values(
    response_bytes: np.ndarray, dtype: type, hashes: np.ndarray
) -> np.ndarray:
    """Return the aggregated value for each hash. ``hashes`` must be the same hashes the block emitted."""
    return response_bytes.view(dtype)[np.unique(hashes, return_inverse=True)[1]]
