"""Parse large single-line or multiline JSON documents in parallel by byte range.

A task that starts mid-document does not know its nesting depth or whether it is inside a string, so
parsing takes two passes. The first summarizes each range for both starting states (outside and inside
a string), recording the net depth change and the number of commas at the shallowest level. A prefix sum
over these summaries, one small row per range, then gives each range its actual parser state and the index
of its first element. The second pass extracts the elements that start in each range. This is the two-pass
approach in Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019.

A *span* is a row with a file's ``path`` and ``location`` from a listing, and the ``start`` and ``end``
byte offsets of one array or object. A file has at most one span.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, takewhile

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tractloom.errors import InputError
from tractloom.parallel import task_count
from tractloom.storage.scratch import materialize_and_measure

RANGE_BYTES = 8 << 20
WHOLE_FILE_SPAN = ("path", "location", "0L AS start", "size AS end")

_RANGE_SCHEMA = "path string, location string, low long, high long"
# Net depth change, depth and count of the shallowest commas, and depth and prefix of the shallowest
# non-whitespace bytes. All depths are relative to the start of the range.
_RANGE_SUMMARY_TYPE = pa.struct(
    {
        **dict.fromkeys(("rise", "comma_level", "n_commas", "outer_level"), pa.int64()),
        "outer": pa.string(),
    }
)
_MEMBER_NAME_PATTERN = re.compile(
    rb'\s*("(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*")\s*:\s*'
)
# Scanning uses about 30 bytes of memory per input byte, so ranges are scanned in small chunks.
# Reads use a larger size because each read from an object store is a separate request.
_STRETCH_BYTES = 1 << 18
_READ_BYTES = 2 << 20
_LOOKAHEAD_BYTES = 1 << 14
_PREFIX_BYTES = 64


def _build_byte_lookup(values: dict[bytes, int]) -> np.ndarray:
    table = np.zeros(256, np.int8)
    for characters, value in values.items():
        table[list(characters)] = value
    return table


_DEPTH_DELTA = _build_byte_lookup({b"[{": 1, b"]}": -1})
_IS_WHITESPACE = _build_byte_lookup({b" \t\r\n": 1}).view(bool)


def read_array_elements(
    spans_df: DataFrame, uri: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Return ``(path, position, element)`` rows with the 0-based index and JSON text of each array element.

    If a span is not exactly one complete array, strict mode raises an ``InputError`` naming the file; otherwise
    the span produces one row with a null position and element. Element contents are not validated. Each task
    needs a few megabytes of memory plus its largest element, regardless of file size or ``range_bytes``.
    """
    ranges_df, malformed_df = _resolve_range_states(
        spans_df, uri, "[]", range_bytes, strict
    )
    elements_df = ranges_df.mapInArrow(
        partial(_elements, uri=uri), "path string, position long, element binary"
    )
    decoded_df = elements_df.selectExpr(
        "path", "position", "string(element) AS element"
    )
    return (
        decoded_df
        if strict
        else decoded_df.unionByName(malformed_df, allowMissingColumns=True)
    )


def find_object_members(
    spans_df: DataFrame, uri: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the value span, key (``name``) and value prefix (``opening``) of each member of each span's object.

    Values are not loaded in full, so they can be any size. An empty object produces one row with a null name.
    A span that is not exactly one complete object produces no rows.
    """
    schema = "path string, location string, cut long, name string, start long, opening string"
    ranges_df, _ = _resolve_range_states(spans_df, uri, "{}", range_bytes, strict=False)
    delimiters_df = ranges_df.mapInArrow(partial(_members, uri=uri), schema)
    members_df = delimiters_df.selectExpr(
        "* EXCEPT (cut)", "lead(cut) OVER (PARTITION BY location ORDER BY cut) AS end"
    )
    return members_df.where("end IS NOT NULL")


def read_with_empty_array(uri: str) -> Column:
    """Return a column with each file's text, replacing the array at its span with ``[]``."""

    @arrow_udf("binary")
    def read_envelopes(
        locations: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        spans = pa.record_batch({"location": locations, "start": starts, "end": ends})
        documents = [
            file.read_at(span["start"], 0)
            + b"[]"
            + file.read_at(file.size() - span["end"], span["end"])
            for span, file in _iter_open_files(iter([spans]), uri)
        ]
        return pa.array(documents, pa.binary())

    return read_envelopes("location", "start", "end").cast("string")


def _resolve_range_states(
    spans_df: DataFrame, uri: str, brackets: str, range_bytes: int, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the byte ranges of complete spans and the ``path`` of each malformed span.

    Each range includes its initial parser state and the number of top-level commas before it.
    """
    n_tasks = task_count(spans_df.sparkSession)
    summary_ddl = from_arrow_type(_RANGE_SUMMARY_TYPE).simpleString()
    summaries_df = (
        spans_df.selectExpr(
            "*",
            f"explode(sequence(start, greatest(end - 1, start), {range_bytes:d}L)) AS low",
        )
        .selectExpr(
            "path", "location", "low", f"least(low + {range_bytes:d}L, end) AS high"
        )
        .repartition(n_tasks, "location", "low")
        .mapInArrow(
            partial(_summaries, uri=uri),
            f"{_RANGE_SCHEMA}, n_quotes long, readings array<{summary_ddl}>",
        )
    )
    window_spec = "PARTITION BY location ORDER BY low"
    file_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )

    def sum_preceding(value_sql: str) -> str:
        return f"(sum({value_sql}) OVER ({window_spec}) - {value_sql})"

    resolved_df, metrics = materialize_and_measure(
        summaries_df.selectExpr(
            "*", f"{sum_preceding('n_quotes')} % 2 = 1 AS in_string"
        )
        .selectExpr("*", "readings[int(in_string)] AS own")
        .selectExpr("*", f"{sum_preceding('own.rise')} AS depth")
        .selectExpr(
            "* EXCEPT (n_quotes, readings, own)",
            f"{sum_preceding('IF(depth + own.comma_level = 1, own.n_commas, 0)')} AS n_commas",
            f"""array_join(collect_list(IF(depth + own.outer_level <= 0, own.outer, NULL)) {file_window}, '')
                = '{brackets}' AS is_whole""",
        ),
        broken="min(IF(is_whole, NULL, path))",
        n_ranges="count(*)",
    )
    if strict and metrics["broken"]:
        raise InputError(
            f"{metrics['broken']} is cut off or malformed: it lacks one complete {brackets} of JSON"
        )
    ranges_df = resolved_df.where("is_whole").repartition(
        min(n_tasks, max(metrics["n_ranges"], 1)), "location", "low"
    )
    return ranges_df, resolved_df.where("NOT is_whole").select("path").distinct()


class _Chunk:
    """A chunk of a file, with the running parity of unescaped quotes at each byte."""

    def __init__(self, content: bytes, low: int, is_escaped: bool):
        self.content = np.frombuffer(content, np.uint8)
        self.low = low
        # In a run of backslashes, every other one escapes the byte after it.
        backslashes = np.append(
            np.full(int(is_escaped), -1), np.flatnonzero(self.content == ord("\\"))
        )
        run_starts = np.maximum.accumulate(
            np.where(np.diff(backslashes, prepend=-3) > 1, backslashes, -1)
        )
        escaped_offsets = backslashes[(backslashes - run_starts) % 2 == 0] + 1
        is_quote = np.append(self.content == ord('"'), False)
        is_quote[escaped_offsets] = False
        self.escapes_next = len(content) in escaped_offsets[-1:]
        self.n_quotes = int(np.count_nonzero(is_quote))
        self._flipped = np.logical_xor.accumulate(is_quote[:-1])

    def levels(
        self, in_string: bool, depth: int = 0
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the nesting depth of each byte, a mask of commas outside strings, and the final depth."""
        outside_string = self._flipped == in_string
        deltas = _DEPTH_DELTA.take(self.content) * outside_string
        depths = depth + np.cumsum(deltas, dtype=np.int32)
        return (
            depths - (deltas > 0),
            outside_string & (self.content == ord(",")),
            depth + int(deltas.sum()),
        )


def _read_chunks(
    file: pa.NativeFile, low: int, high: int, read_bytes: int = _READ_BYTES
) -> Iterator[_Chunk]:
    """Yield bytes ``[low, high)`` as chunks. Read sizes start at ``read_bytes`` and double up to ``_READ_BYTES``."""
    n_backslashes = 0
    while n_backslashes < low and file.read_at(1, low - n_backslashes - 1) == b"\\":
        n_backslashes += 1
    is_escaped = n_backslashes % 2 == 1
    while low < high and (content := file.read_at(min(read_bytes, high - low), low)):
        for offset in range(0, len(content), _STRETCH_BYTES):
            chunk = _Chunk(
                content[offset : offset + _STRETCH_BYTES], low + offset, is_escaped
            )
            is_escaped = chunk.escapes_next
            yield chunk
        low = low + len(content)
        read_bytes = min(2 * read_bytes, _READ_BYTES)


def _iter_open_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[dict, pa.NativeFile]]:
    filesystem, _ = FileSystem.from_uri(uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(row["location"]) as file:
            yield row, file


@dataclass
class _RangeSummary:
    """Accumulator for the ``_RANGE_SUMMARY_TYPE`` fields over the chunks of a range."""

    rise: int
    comma_level: int
    n_commas: int
    outer_level: int
    outer: str

    def extend(
        self, chunk: _Chunk, is_non_whitespace: np.ndarray, in_string: bool
    ) -> None:
        levels, is_comma, self.rise = chunk.levels(in_string, self.rise)
        if (
            min_level := int(levels[is_comma].min(initial=self.comma_level))
        ) < self.comma_level:
            self.comma_level, self.n_commas = min_level, 0
        if (
            min_level := int(levels[is_non_whitespace].min(initial=self.outer_level))
        ) < self.outer_level:
            self.outer_level, self.outer = min_level, ""
        self.n_commas += int(np.count_nonzero(levels[is_comma] == self.comma_level))
        outer_bytes = chunk.content[is_non_whitespace & (levels == self.outer_level)]
        self.outer += outer_bytes[: 3 - len(self.outer)].tobytes().decode("latin-1")


def _summaries(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    for row, file in _iter_open_files(batches, uri):
        n_quotes, sentinel_level = 0, row["high"] - row["low"] + 1
        summaries = [
            _RangeSummary(0, sentinel_level, 0, sentinel_level, "") for _ in range(2)
        ]
        for chunk in _read_chunks(file, row["low"], row["high"]):
            is_non_whitespace = ~_IS_WHITESPACE.take(chunk.content)
            for initial_parity, summary in enumerate(summaries):
                summary.extend(
                    chunk, is_non_whitespace, (initial_parity + n_quotes) % 2 == 1
                )
            n_quotes += chunk.n_quotes
        batch = pa.RecordBatch.from_pylist([{**row, "n_quotes": n_quotes}])
        yield batch.append_column(
            "readings",
            pa.array([list(map(vars, summaries))], pa.list_(_RANGE_SUMMARY_TYPE)),
        )


def _iter_delimiters(
    file: pa.NativeFile, row: dict
) -> Iterator[tuple[_Chunk, np.ndarray]]:
    """Yield each chunk with the offsets of its top-level brackets and commas, continuing past the end of the range."""
    in_string, depth = row["in_string"], row["depth"]
    lookahead_chunks = _read_chunks(file, row["high"], file.size(), _LOOKAHEAD_BYTES)
    for chunk in chain(_read_chunks(file, row["low"], row["high"]), lookahead_chunks):
        levels, is_comma, depth = chunk.levels(in_string, depth)
        is_delimiter = is_comma & (levels == 1) | (levels == 0) & ~_IS_WHITESPACE.take(
            chunk.content
        )
        yield chunk, np.flatnonzero(is_delimiter)
        in_string ^= chunk.n_quotes % 2 == 1


def _iter_element_buffers(
    file: pa.NativeFile, row: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield copied buffers and delimiter offsets for the elements that start in a range, as they are completed."""
    pending = []
    for chunk, delimiters in _iter_delimiters(file, row):
        if is_lookahead := chunk.low >= row["high"]:
            if not pending or pending[0][0] == ord("]"):
                return
            delimiters = delimiters[:1]
        if len(delimiters):
            offsets = (
                np.append(0, sum(map(len, pending)) + delimiters)
                if pending
                else delimiters
            )
            if len(offsets) > 1:
                yield np.concatenate([*pending, chunk.content]), offsets
            if is_lookahead:
                return
            pending = [chunk.content[delimiters[-1] :]]
        elif pending:
            pending.append(chunk.content)


def _elements(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    for row, file in _iter_open_files(batches, uri):
        n_commas = row["n_commas"]
        for content, offsets in _iter_element_buffers(file, row):
            is_first = content[offsets[0]] == ord("[")
            if (
                is_first
                and content[offsets[1]] == ord("]")
                and _IS_WHITESPACE[content[offsets[0] + 1 : offsets[1]]].all()
            ):
                break
            # Replace delimiters with spaces so the elements form a contiguous buffer that Arrow can use without copying.
            content[offsets] = ord(" ")
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
            elements = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            ).cast(pa.binary())
            positions = n_commas + (not is_first) + np.arange(len(elements))
            n_commas = int(positions[-1])
            paths = pa.repeat(row["path"], len(elements))
            yield pa.record_batch(
                {"path": paths, "position": positions, "element": elements}
            )


def _members(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    for row, file in _iter_open_files(batches, uri):
        range_chunks = takewhile(
            lambda item: item[0].low < row["high"], _iter_delimiters(file, row)
        )
        for delimiter_offset in (
            chunk.low + offset
            for chunk, offsets in range_chunks
            for offset in offsets.tolist()
        ):
            lookahead = file.read_at(_LOOKAHEAD_BYTES, delimiter_offset + 1)
            match = _MEMBER_NAME_PATTERN.match(lookahead)
            name, value_offset = (
                (json.loads(match[1].decode(errors="replace")), match.end())
                if match
                else (None, 0)
            )
            yield pa.record_batch(
                {
                    "path": [row["path"]],
                    "location": [row["location"]],
                    "cut": [delimiter_offset],
                    "name": pa.array(
                        [name and name.encode(errors="replace")], pa.string()
                    ),
                    "start": [delimiter_offset + 1 + value_offset],
                    "opening": [
                        lookahead[value_offset : value_offset + _PREFIX_BYTES].decode(
                            errors="replace"
                        )
                    ],
                }
            )
