"""Exact and near-duplicate line removal in pure Spark SQL.

Two lines are within ``k`` edits if deleting at most one character at each of ``k`` marked positions makes
them equal. Each line emits these deletion variants as hash keys (Bocek, Hunt and Stiller, "Fast Similarity
Search in Large Dictionaries", 2007). Keys encode the positions, so all lines sharing a key are near
duplicates. Each is verified only against the earliest line for its key, which avoids enumerating pairs.

The number of variants grows with line length. For one edit, most are pruned before they are generated:
a variant with its edit in a given segment can only match a line that is identical outside that segment.
Lines are therefore narrowed to the segments that have such a candidate, and only those emit variants.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from tractloom.errors import InputError
from tractloom.llm.documents import select_keyed_texts
from tractloom.operators.skew import join_groups
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
)

_LINES_SQL = r"split(text, '\n')"
# Lengths are rounded down to a multiple of this so that near duplicates are split at the same offsets.
_LENGTH_BAND_WIDTH = 8
_PARTS_PER_ROUND = 16
_MAX_SEGMENT_CHARS = 64
_MAX_KEYS_PER_LINE = 10**9


def deduplicate_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Deduplicate lines and return ``(doc_id, n_lines, n_removed, kept_text, removed)`` for every input row.

    Text is split on line feeds and compared without normalization. A line of any length is removed if an
    earlier one, by id and then line number, is within ``max_edits`` insertions, deletions or substitutions.
    Matching runs against the input, so the earlier line may also be removed. ``removed`` lists zero-based
    line numbers. Pruning is disabled above one edit, where a line of ``n`` characters generates up to
    ``(2n) ** max_edits`` keys; a line that would need over a billion raises ``InputError``.

    Blank lines are kept. Null text has no lines and stays null; empty text is one blank line. Null ids
    sort last, and different texts sharing an id are ordered by hash. Duplicate rows are treated as the
    same document and get the same result. Other columns are ignored, and empty input produces an empty
    result.
    """
    if max_edits < 0:
        raise InputError("max_edits must not be negative")
    texts = select_keyed_texts(documents)
    removals = materialize_result(
        documents.sparkSession, lambda: _find_lines_to_remove(texts, max_edits)
    )
    with_removals = texts.join(removals, "doc", "left").selectExpr(
        "doc.doc_id",
        "text",
        r"coalesce(octet_length(text) - octet_length(replace(text, '\n', '')) + 1, 0) AS n_lines",
        "coalesce(numbers, array()) AS removed",
        f"if(numbers IS NULL, NULL, {_LINES_SQL}) AS lines",
    )
    kept_lines_sql = "transform(array_except(sequence(0, n_lines - 1), removed), number -> lines[number])"
    return with_removals.selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(size(removed)) AS n_removed",
        rf"if(lines IS NULL, text, array_join({kept_lines_sql}, '\n')) AS kept_text",
        "removed",
    )


def _find_lines_to_remove(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(doc, numbers)``: the duplicate line numbers of each document that has any."""
    lines = (
        texts.selectExpr("doc", f"posexplode({_LINES_SQL}) AS (number, rest)")
        .filter(r"ascii(rest) > 32 OR rest RLIKE '\\S'")
        .selectExpr(
            "struct(doc, number) AS place",
            "0L AS context",
            "rest",
            "length(rest) AS n_chars",
        )
    )
    digest_cols = ["digest", "second_digest"]
    hashed = materialize(
        lines.selectExpr(
            "place",
            "xxhash64(rest) AS digest",
            "xxhash64(n_chars, rest) AS second_digest",
            f"{_half_keys_sql()} AS halves",
        )
    )
    earliest = hashed.groupBy(*digest_cols).agg(
        expr("min(struct(place, halves)) AS first"), expr("count(*) AS n")
    )
    distinct = materialize(earliest)
    duplicate_groups = distinct.filter("n > 1").selectExpr(
        *digest_cols, "first.place AS earliest", "n"
    )
    exact_matches = join_groups(
        hashed.drop("halves"), duplicate_groups, digest_cols, "n", "place", "inner"
    )
    duplicates = exact_matches.filter("place > earliest").select("place")
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(texts, distinct.select("first.*"), max_edits)
        )
    return _group_line_numbers(duplicates)


def _group_line_numbers(positions: DataFrame) -> DataFrame:
    return (
        positions.select("place.*")
        .groupBy("doc")
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` of an earlier line."""
    if max_edits == 1:
        distinct_lines = _filter_shared_contexts(
            distinct_lines.selectExpr("place", "explode(halves) AS context")
        )
    candidates = texts.join(_group_line_numbers(distinct_lines), "doc")
    # Use a generator instead of a projection so each text is split once, not once per candidate line.
    segments = candidates.selectExpr(
        "doc", "numbers", f"explode(array({_LINES_SQL})) AS lines"
    ).selectExpr(
        "doc",
        "inline(transform(numbers, number -> named_struct('number', number, 'rest', lines[number])))",
    )
    segments = segments.selectExpr(
        "struct(doc, number) AS place", "0L AS context", "rest"
    )
    variants = _explode_variants(
        (
            _narrow_segments(segments)
            if max_edits == 1
            else _materialize_segments(segments, max_edits)
        ),
        max_edits,
    )

    join_keys = ["context", "variant"]
    groups = variants.groupBy(*join_keys).agg(
        expr("min(struct(place, rest)) AS first"), expr("count(*) AS n")
    )
    matches = join_groups(
        variants, materialize(groups.filter("n > 1")), join_keys, "n", "place", "inner"
    )
    return matches.filter(
        f"place > first.place AND levenshtein(rest, first.rest, {max_edits:d}) >= 0"
    ).select("place")


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``context`` occurs more than once."""
    shared_contexts = materialize(df.groupBy("context").count().filter("count > 1"))
    return join_groups(
        df, shared_contexts, ["context"], "count", "place", "inner"
    ).select(*df.columns)


def _context_hash_sql(base_length: str, start: str, end: str) -> str:
    """Build SQL that hashes the text outside the segment from ``start`` to ``end`` of ``base_length``.

    The suffix is measured from the end of the text, so the segment absorbs any difference in length.
    """
    return f"xxhash64(context, {base_length}, {start}, left(rest, {start}), right(rest, {base_length} - {end}))"


def _half_keys_sql() -> str:
    """Build SQL for the context hashes of a line's two halves.

    A line at the lower bound of its length band also gets the hashes for the previous band.
    """

    def keys_sql(base_length: str) -> str:
        midpoint = f"int({base_length} / 2)"
        return f"{_context_hash_sql(base_length, '0', midpoint)}, {_context_hash_sql(base_length, midpoint, base_length)}"

    current_band = keys_sql(f"(n_chars - n_chars % {_LENGTH_BAND_WIDTH})")
    previous_band = keys_sql(f"(n_chars - {_LENGTH_BAND_WIDTH})")
    return f"if(n_chars % {_LENGTH_BAND_WIDTH} = 0, array({current_band}, {previous_band}), array({current_band}))"


def _materialize_segments(segments: DataFrame, max_edits: int) -> DataFrame:
    materialized, metrics = materialize_and_measure(
        segments, longest="coalesce(max(length(rest)), 0)"
    )
    if math.comb(2 * metrics["longest"] + max_edits, max_edits) > _MAX_KEYS_PER_LINE:
        raise InputError(
            f"a line of {metrics['longest']} characters has too many variants within {max_edits} edits"
        )
    return materialized


def _narrow_segments(segments: DataFrame) -> DataFrame:
    """Repeatedly split long segments, keeping only the parts whose surrounding text matches another's."""
    short_segments = []
    while True:
        segments, metrics = materialize_and_measure(
            segments, longest="coalesce(max(length(rest)), 0)"
        )
        short_segments.append(segments.filter(f"length(rest) <= {_MAX_SEGMENT_CHARS}"))
        if metrics["longest"] <= _MAX_SEGMENT_CHARS:
            return reduce(DataFrame.union, short_segments)
        # A segment exactly at the limit is both kept and split, since its match may be one character longer.
        segments = _filter_shared_contexts(
            _split_segments(segments.filter(f"length(rest) >= {_MAX_SEGMENT_CHARS}"))
        )


def _split_segments(segments: DataFrame) -> DataFrame:
    base_lengths_sql = f"array_distinct(array(n_chars - n_chars % {_LENGTH_BAND_WIDTH}, n_chars - 1 - (n_chars - 1) % {_LENGTH_BAND_WIDTH}))"
    return (
        segments.selectExpr("*", "length(rest) AS n_chars")
        .selectExpr("*", f"explode({base_lengths_sql}) AS base")
        .selectExpr(
            "*",
            f"least({_PARTS_PER_ROUND}, base DIV {2 * _LENGTH_BAND_WIDTH}) AS n_parts",
        )
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .selectExpr(
            "*",
            "int(part * base DIV n_parts) AS low",
            "int((part + 1) * base DIV n_parts) AS high",
        )
        .selectExpr(
            "place",
            f"{_context_hash_sql('base', 'low', 'high')} AS context",
            "substring(rest, low + 1, high - low + n_chars - base) AS rest",
        )
    )


def _explode_variants(segments: DataFrame, max_edits: int) -> DataFrame:
    """Emit a ``variant`` hash for each way to mark ``max_edits`` positions, deleting at most one character at each."""
    variants = segments.selectExpr("*", "0L AS variant", "rest AS tail")
    for _ in range(max_edits):
        variants = variants.selectExpr(
            "*", "explode(sequence(0, 2 * length(tail))) AS gap"
        ).selectExpr(
            *segments.columns,
            "xxhash64(variant, left(tail, shiftright(gap, 1))) AS variant",
            "substring(tail, shiftright(gap + 1, 1) + 1) AS tail",
        )
    return variants.selectExpr(*segments.columns, "xxhash64(variant, tail) AS variant")
