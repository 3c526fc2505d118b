"""Stream files from an input directory and apply each micro-batch to a store exactly once.

Streaming state is kept in the store's tables rather than in Spark's state store. Late data must never
be dropped, so the state grows without bound, and storing it as Parquet keeps it off the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, substring
from pyspark.sql.streaming import StreamingQuery

from tractloom.sources.tables import SCHEMAS
from tractloom.storage.scratch import materialize_and_measure, releasing_steps
from tractloom.storage.store import Store

# Called with the store, a micro-batch, and the distinct years in that batch.
MergeFunction = Callable[[Store, DataFrame, list[int]], None]
_MAX_KEY_RANGES = 128


@dataclass(frozen=True)
class Inbox:
    """An input directory of Parquet files, read as a streaming source.

    If ``poll_every`` is set to a trigger interval such as ``"5 minutes"``, the job keeps running.
    Otherwise it processes the available files and then stops.
    """

    path: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFileAge", "36500d"
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )


def start_merge_stream(
    changes_df: DataFrame, inbox: Inbox, root: str, merge_fn: MergeFunction
) -> StreamingQuery:
    """Start a query that merges each micro-batch of ``changes_df`` into the store at ``root``.

    ``changes_df`` must have a ``year`` column. The batch ID is committed atomically with the changes to
    all tables, so an already committed batch is skipped if Spark replays it after a restart.
    """
    spark = changes_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, root)
        if batch_id <= store.notes.get("last_batch", -1):
            return
        with releasing_steps():
            # Read the batch back in the caller's session, where adaptive query execution is not disabled.
            materialized_df, metrics = materialize_and_measure(
                batch_df, spark, years="collect_set(year)"
            )
            merge_fn(store, materialized_df, sorted(metrics["years"]))
            store.commit(last_batch=batch_id)

    trigger = (
        {"processingTime": inbox.poll_every}
        if inbox.poll_every
        else {"availableNow": True}
    )
    writer = changes_df.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def deduplicate_batch(store: Store, batch_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on ``id_col`` within the batch and against earlier batches, adding new IDs to ``seen_ids``.

    That table's files are sorted, so a batch reads only the row groups that overlap its ID range.
    """
    min_id, max_id = batch_df.agg(F.min(id_col), F.max(id_col)).first()
    seen_ids_df = store.read("seen_ids", like=batch_df.select(id_col)).filter(
        col(id_col).between(min_id, max_id)
    )
    deduplicated_df = batch_df.dropDuplicates([id_col]).join(
        seen_ids_df, id_col, "left_anti"
    )
    store.append("seen_ids", deduplicated_df.select(id_col), sorted_by=id_col)
    return deduplicated_df


def read_matching_rows(
    store: Store,
    table_name: str,
    batch_df: DataFrame,
    key_cols: list[str],
    years: list[int],
) -> DataFrame:
    """Read the stored rows that match ``batch_df`` on ``key_cols``. ``years`` must cover every year in the batch."""
    stored_df = store.read(table_name, like=batch_df).filter(
        build_key_filter(batch_df.select(*key_cols), years)
    )
    return stored_df.join(batch_df.select(*key_cols), key_cols, "left_semi").select(
        *batch_df.columns
    )


def build_key_filter(keys_df: DataFrame, years: list[int]) -> Column:
    """Build a predicate that covers every key in ``keys_df`` and can be pushed down to Parquet.

    Upserted tables are sorted by key, so min/max statistics let a scan skip all but the pages near these
    keys. The first key column other than ``year`` starts with a state code, and each state contributes one
    key range. To keep the predicate small, it filters on year alone if there are more than
    ``_MAX_KEY_RANGES`` ranges.
    """
    key_cols = [name for name in keys_df.columns if name != "year"]
    year_filter = col("year").isin(years)
    bounds = (array(F.min(name), F.max(name)).alias(name) for name in key_cols)
    key_ranges = (
        keys_df.groupBy(substring(key_cols[0], 1, 2))
        .agg(*bounds)
        .limit(_MAX_KEY_RANGES + 1)
        .collect()
    )
    if not 0 < len(key_ranges) <= _MAX_KEY_RANGES:
        return year_filter
    return year_filter & _balanced_or(
        [
            reduce(and_, (col(name).between(*key_range[name]) for name in key_cols))
            for key_range in key_ranges
        ]
    )


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since Spark and Parquet traverse filters recursively."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )
