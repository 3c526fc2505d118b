"""Tree aggregation of packed entries that returns the aggregated values to each sender.

An entry is a (bucket, key, value) triple. Each sender packs its entries into one row per receiver. With
more than ``FAN_OUT`` buckets, those rows would be nearly empty, and a hot key's bucket would receive a
row from every sender. Entries are then routed through intermediate nodes, each partially aggregating a
range of buckets for a subset of senders. Results return along the same route and do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tractloom.errors import InputError
from tractloom.llm.arrays import to_binary_column, get_bytes_and_offsets, is_run_start

FAN_OUT = 4096
REQUEST_SCHEMA = "receiver int, sender int, buckets binary, keys binary, values binary"
_RESPONSE_SCHEMA = "sender int, receiver int, values binary"


def bucket_spans_per_hop(n_buckets: int, fan_out: int = FAN_OUT) -> list[int]:
    """Return the number of buckets per receiver at each hop, with at most ``fan_out`` receivers per sender."""
    if fan_out < 2:
        raise InputError("the fan-out must be at least 2")
    n_hops = next(hops for hops in count(1) if fan_out**hops >= n_buckets)
    branching_factor = next(
        factor for factor in count(1) if factor**n_hops >= n_buckets
    )
    return [branching_factor**hops_left for hops_left in reversed(range(n_hops))]


def pack_requests(
    sender: int, buckets: np.ndarray, keys: np.ndarray, values: np.ndarray, span: int
) -> pa.Table:
    """Pack entries into one ``REQUEST_SCHEMA`` row per receiver. Entries must be sorted by their int32 bucket."""
    receivers = buckets - buckets % span + sender % span
    group_starts = np.flatnonzero(is_run_start(receivers))
    sizes = np.diff(group_starts, append=len(receivers))
    return pa.table(
        {
            "receiver": receivers[group_starts],
            "sender": np.full(len(group_starts), sender, np.int32),
            "buckets": (
                to_binary_column(buckets, sizes)
                if span > 1
                else pa.nulls(len(group_starts), pa.binary())
            ),
            "keys": to_binary_column(keys, sizes),
            "values": to_binary_column(values, sizes),
        }
    )


@dataclass(frozen=True)
class KeyedAggregator:
    """Aggregates values by bucket and key. Results saturate at the maximum of ``value_type``."""

    key_type: type
    value_type: type
    combine: np.ufunc

    def answers(self, requests: DataFrame, spans: Sequence[int]) -> DataFrame:
        """Return aggregated ``(sender, receiver, values)`` per request. ``spans`` covers the remaining hops."""

        def group_by_receiver() -> GroupedData:
            # Re-alias the columns so the requests can be cogrouped with a DataFrame derived from them.
            return requests.selectExpr(
                *(f"`{name}` AS `{name}`" for name in requests.columns)
            ).groupBy("receiver")

        if not spans:
            return group_by_receiver().applyInArrow(
                lambda rows: self._answer(rows), _RESPONSE_SCHEMA
            )
        partial_aggregates = group_by_receiver().applyInArrow(
            lambda rows: self._pass_on(rows, spans[0]), REQUEST_SCHEMA
        )
        cogrouped = group_by_receiver().cogroup(
            self.answers(partial_aggregates, spans[1:]).groupBy("sender")
        )
        return cogrouped.applyInArrow(
            lambda rows, responses: self._pass_back(rows, responses), _RESPONSE_SCHEMA
        )

    def _answer(self, rows: pa.Table) -> pa.Table:
        keys = _unpack_column(rows, "keys", self.key_type).astype(np.uint64)
        order = np.argsort(keys)
        is_group_start = is_run_start(keys[order])
        return self._reply(
            rows, order, is_group_start, self._totals(rows, order, is_group_start)
        )

    def _pass_on(self, rows: pa.Table, span: int) -> pa.Table:
        buckets, keys, order, is_group_start = self._merged(rows)
        return pack_requests(
            rows["receiver"][0].as_py(),
            buckets,
            keys,
            self._totals(rows, order, is_group_start),
            span,
        )

    def _pass_back(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, order, is_group_start = self._merged(rows)
        return self._reply(
            rows,
            order,
            is_group_start,
            _unpack_column(responses.sort_by("receiver"), "values", self.value_type),
        )

    def _merged(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each group's bucket and key, the entries' sort order, and a mask of group starts in that order."""
        buckets = _unpack_column(rows, "buckets", np.int32)
        keys = _unpack_column(rows, "keys", self.key_type)
        order = np.lexsort((keys, buckets))
        is_group_start = is_run_start(buckets[order], keys[order])
        return (
            buckets[order[is_group_start]],
            keys[order[is_group_start]],
            order,
            is_group_start,
        )

    def _totals(
        self, rows: pa.Table, order: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        values = _unpack_column(rows, "values", self.value_type)[order]
        aggregates = self.combine.reduceat(
            values, np.flatnonzero(is_group_start), dtype=np.int64
        )
        return np.minimum(aggregates, np.iinfo(self.value_type).max).astype(
            self.value_type
        )

    def _reply(
        self,
        rows: pa.Table,
        order: np.ndarray,
        is_group_start: np.ndarray,
        aggregates: np.ndarray,
    ) -> pa.Table:
        values = np.empty(len(order), self.value_type)
        values[order] = aggregates[np.cumsum(is_group_start) - 1]
        packed = to_binary_column(
            values, np.diff(get_bytes_and_offsets(rows["values"])[1]) // values.itemsize
        )
        return pa.table(
            {"sender": rows["sender"], "receiver": rows["receiver"], "values": packed}
        )


def _unpack_column(rows: pa.Table, column: str, item_type: type) -> np.ndarray:
    return get_bytes_and_offsets(rows[column])[0].view(item_type)
