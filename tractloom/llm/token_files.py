"""Read and write a corpus as flat token id files that a training loop can memory-map.

Each shard stores a contiguous range of documents in three headerless little-endian files::

    <name>.tokens    all token ids, as uint16 if the vocabulary fits and uint32 otherwise
    <name>.offsets   uint64: each document's start offset in .tokens, followed by the total token count
    <name>.docs      int64: document ids; documents with a null id come last and are not listed

The ``manifest`` Parquet table lists each shard with ``base``, the token count of all preceding shards.
Each task attempt writes uniquely named files, and only those in the manifest belong to the corpus. The
manifest is written last, so executor loss or an aborted job cannot leave a partial corpus that looks complete.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, when, xxhash64

from tractloom.errors import InputError
from tractloom.llm.arrays import to_binary_column, to_list_column, is_run_start, pieces
from tractloom.llm.documents import readable, salt_duplicate_texts
from tractloom.llm.encoding import Encoder
from tractloom.llm.vocabularies import broadcast_vocabulary
from tractloom.session import setting
from tractloom.storage.files import HadoopFiles

_BYTES_PER_ENCODE_BATCH = 2 << 20
_MIN_SHARD_BYTES = 1 << 20
_PARTS_PER_SHARD = 4
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 48 << 20,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write in ascending ``doc_id`` order and return the manifest.

    With ``shuffle_seed``, documents are written in a reproducible pseudo-random order instead. This spreads
    out duplicate rows and makes each shard a representative sample of the corpus, as training requires.

    ``folder`` must be new, and on a file system that both Spark and pyarrow can access from every executor.
    Each shard holds about ``shard_bytes`` of text, even with skewed text lengths. A null text is treated as empty
    and encodes to ``end_id`` alone. Null ids sort last, ties on id are broken by text hash, and duplicate rows
    are preserved. Other columns are ignored. Empty input produces no shards.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise InputError("the end id must fit 32 unsigned bits")
    if HadoopFiles(spark, folder).exists(f"{folder}/manifest"):
        raise InputError(f"{folder} already holds a corpus")
    definition = broadcast_vocabulary(spark, tokenizer_file, "byte_bpe_50k.json")
    texts, n_bytes = salt_duplicate_texts(
        documents, shard_bytes // _PARTS_PER_SHARD if shuffle_seed is None else 1
    )
    min_shards = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_SHARD_BYTES)
    sort_keys = [asc_nulls_last("doc_id"), col("text_hash"), col("part")]
    if shuffle_seed is not None:
        sort_keys.insert(0, xxhash64(lit(shuffle_seed), "doc_id", "text_hash", "part"))
    padded = _add_padding_rows(
        texts, bytes_per_row=math.ceil(n_bytes / max(documents.count(), 1) / 2)
    )
    partitioned = padded.repartitionByRange(
        max(math.ceil(n_bytes / shard_bytes), min_shards), *sort_keys
    )
    write = partial(
        _write_shard,
        uri=HadoopFiles(spark, folder).qualified(folder),
        definition=definition,
        end_id=end_id,
    )
    shards = (
        partitioned.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(
            write,
            "shard long, name string, dtype string, n_documents long, n_tokens long",
        )
    )
    manifest = shards.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS base"
    )
    with setting(
        spark,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BYTES_PER_ENCODE_BATCH),
    ):
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _add_padding_rows(texts: DataFrame, bytes_per_row: int) -> DataFrame:
    """Add key-only padding rows so that range partitioning, which balances row counts, also balances bytes."""
    rows = texts.selectExpr(
        "*",
        f"explode(sequence(0, nvl(octet_length(text), 0) DIV {bytes_per_row})) AS ballast",
    )
    return rows.select(
        "doc.doc_id",
        "doc.text_hash",
        "part",
        when(rows.ballast == 0, readable("text")).alias("text"),
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document, where ``start`` is its global token offset.

    ``ids`` is an array by default. With ``packed``, it is little-endian uint32 bytes, which is much faster.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    read = partial(
        _read_shards, uri=HadoopFiles(spark, folder).qualified(folder), packed=packed
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return manifest.repartitionById(
        max(manifest.count(), 1), col("shard").cast("int")
    ).mapInArrow(read, schema)


@contextmanager
def _open_shard_files(
    open_file: Callable[[str], pa.NativeFile], stem: str
) -> Iterator[list[pa.NativeFile]]:
    with ExitStack() as stack:
        yield [
            stack.enter_context(open_file(f"{stem}.{suffix}"))
            for suffix in ("tokens", "offsets", "docs")
        ]


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, definition: Broadcast[str], end_id: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition.value)
    dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    n_documents = n_tokens = 0
    with _open_shard_files(filesystem.open_output_stream, f"{folder}/{name}") as (
        tokens_file,
        offsets_file,
        docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in (
            batch.filter(batch["text"].is_valid())
            for batch in chain([first_batch], batches)
        ):
            for rows in (
                batch[chunk] for chunk in pieces(batch["text"], _BYTES_PER_ENCODE_BATCH)
            ):
                token_ids, sizes = encoder.encode(rows["text"])
                tokens_file.write(
                    np.insert(token_ids.astype(dtype), np.cumsum(sizes), end_id)
                )
                offsets_file.write((n_tokens + np.cumsum(sizes + 1)).astype("<u8"))
                docs_file.write(rows["doc_id"].drop_null().to_numpy().astype("<i8"))
                n_documents += len(rows)
                n_tokens += len(token_ids) + len(rows)
    manifest_entry = {
        "shard": shard,
        "name": name,
        "dtype": dtype,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_shards(
    manifest: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with _open_shard_files(open_file, f"{folder}/{shard['name']}") as (
            tokens_file,
            offsets_file,
            docs_file,
        ):
            offsets = np.frombuffer(offsets_file.read(), "<u8").astype(np.int64)
            non_null_ids = pa.array(np.frombuffer(docs_file.read(), "<i8"))
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(shard["n_documents"] - len(non_null_ids), pa.int64()),
                ]
            )
            bytes_per_token = np.dtype(shard["dtype"]).itemsize
            if (
                len(offsets) != len(doc_ids) + 1
                or tokens_file.size() != bytes_per_token * shard["n_tokens"]
            ):
                raise InputError(
                    f"the files of {shard['name']} do not have the sizes in the manifest"
                )
            batch_starts = np.flatnonzero(
                is_run_start(offsets[:-1] // _TOKENS_PER_READ)
            )
            for start, end in pairwise([*batch_starts, len(doc_ids)]):
                sizes = np.diff(offsets[start : end + 1])
                token_ids = np.frombuffer(
                    tokens_file.read_buffer(bytes_per_token * int(sizes.sum())),
                    shard["dtype"],
                )
                column = (
                    to_binary_column(token_ids.astype("<u4"), sizes)
                    if packed
                    else to_list_column(token_ids.astype(np.int64), sizes)
                )
                global_offsets = shard["base"] + offsets[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": global_offsets,
                        "n_tokens": sizes,
                        "ids": column,
                    }
                )
