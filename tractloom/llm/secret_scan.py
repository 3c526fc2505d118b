"""Detect credentials in text using known patterns and tokenization efficiency.

A byte-pair encoding (BPE) vocabulary averages several characters per token on natural text, but
fewer than two on a random string. Digests and identifiers also look random but are not secrets, so
an allowlist excludes them before that check.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from itertools import accumulate
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tractloom.llm.documents import readable
from tractloom.llm.vocabularies import broadcast_vocabulary

# Secret kind -> (regex whose only capture group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{20,})={0,2}"
# A run of printable ASCII, excluding surrounding quotes, brackets and sentence punctuation.
_PUNCTUATED_PATTERN = (
    r"""([!#-&*+/-9=?-Z\\^_a-z|~-][!-~]{18,}[!#-&*+/-9=?-Z\\^_a-z|~-])"""
)
# Punctuation also splits tokens in ordinary text, so scale down the threshold for these candidates.
_PUNCTUATED_FACTOR = 0.82
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{12,}")
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )  # digests
    | (?i: md5 | sha-?[0-9]+ ) - .+                                # digests that name their algorithm
    | (?i: [0-9a-f]{8} (?: -[0-9a-f]{4} ){3} -[0-9a-f]{12} )       # UUIDs
    | [0-9TZ+/_-]+                                                 # numbers, dates and rulers
    | [_/-]* (?: (?: [A-Z]?[a-z]{1,15}[0-9]{0,4} | [A-Z]{1,15}[0-9]{0,4} | [0-9]+ ) (?: [_/-]+ | $ ) )+  # names, paths
    """,
    re.VERBOSE,
)
# The pre-tokenization regex that public byte-level vocabularies apply before BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
# BPE merging is quadratic in the length of an unbroken run, so long candidates are encoded in chunks.
_CHARS_PER_CALL = 1024


def find_secrets(
    documents: DataFrame,
    ranks_file: str | None = None,
    max_chars_per_token: float = 1.9,
    into: str = "secrets",
    whole_assignments: bool = False,
) -> DataFrame:
    """Scan each full text and add or replace column ``into`` with ``array<struct<kind, start, end>>`` spans.

    Spans are end-exclusive code point offsets, sorted by start and then in ``SECRET_KINDS`` order. Known
    patterns match leftmost first and may overlap one another. An assignment's span covers only its value.
    A ``random`` span is a run of 20 or more Base64 characters that is not covered by a known pattern, is
    not a digest or identifier, and has at most ``max_chars_per_token`` under the tiktoken ranks in
    ``ranks_file``. A run with other punctuation also qualifies if it overlaps no other span, is at least
    one-third letters, and meets a threshold about 20% lower. Null or empty texts have no spans. All rows
    and other columns are preserved.

    With ``whole_assignments``, an assignment's span covers the full match, from the keyword through the value.
    """
    ranks = broadcast_vocabulary(
        documents.sparkSession, ranks_file, "byte_bpe_50k.tiktoken"
    )

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _SecretScanner(ranks.value, max_chars_per_token, whole_assignments).spans,
            batches,
        )

    return documents.withColumn(into, scan(readable("text")))


class _SecretScanner:
    def __init__(self, ranks: str, max_chars_per_token: float, whole_assignments: bool):
        self._ranks = ranks
        self._max_chars_per_token = max_chars_per_token
        self._whole_assignments = whole_assignments
        self._encoding = None

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, min_chars) in SECRET_PATTERNS.items():
            for row, matches in _find_matches(texts, pattern):
                spans_by_row[row] += [
                    (kind, *match.span(1))
                    for match in matches
                    if len(match[1]) >= min_chars
                ]
                spans_by_row[row].sort(key=_span_start)
        for row, matches in _find_matches(texts, _CANDIDATE_PATTERN):
            known_spans = spans_by_row[row]
            max_ends = [0, *accumulate((end for _, _, end in known_spans), max)]
            uncovered = (
                m
                for m in matches
                if max_ends[bisect_right(known_spans, m.start(), key=_span_start)]
                < m.end()
            )
            random_spans = [
                (RANDOM_KIND, *match.span())
                for match in uncovered
                if self._looks_random(match[1])
            ]
            spans_by_row[row] = sorted(known_spans + random_spans, key=_span_start)
        for row, matches in _find_matches(texts, _PUNCTUATED_PATTERN):
            known_spans = spans_by_row[row]
            max_ends = [0, *accumulate((end for _, _, end in known_spans), max)]
            disjoint = (
                m
                for m in matches
                if max_ends[bisect_right(known_spans, m.end() - 1, key=_span_start)]
                <= m.start()
            )
            random_spans = [
                (RANDOM_KIND, *match.span())
                for match in disjoint
                if self._looks_like_a_password(match[1])
            ]
            spans_by_row[row] = sorted(known_spans + random_spans, key=_span_start)
        if self._whole_assignments:
            for row, matches in _find_matches(texts, SECRET_PATTERNS["assign"][0]):
                full_spans = {
                    ("assign", *match.span(1)): ("assign", *match.span())
                    for match in matches
                }
                spans_by_row[row] = sorted(
                    (full_spans.get(span, span) for span in spans_by_row[row]),
                    key=_span_sort_key,
                )
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

    def _looks_random(self, candidate: str) -> bool:
        return (
            not _ALLOWLIST_PATTERN.fullmatch(candidate)
            and self._chars_per_token(candidate) <= self._max_chars_per_token
        )

    def _looks_like_a_password(self, candidate: str) -> bool:
        remainder = _IDENTIFIER_PATTERN.sub(
            lambda match: "" if _ALLOWLIST_PATTERN.fullmatch(match[0]) else match[0],
            candidate,
        )
        is_eligible = 20 <= len(remainder) <= 3 * sum(map(str.isalpha, remainder))
        return (
            is_eligible
            and self._chars_per_token(remainder)
            <= _PUNCTUATED_FACTOR * self._max_chars_per_token
        )

    def _chars_per_token(self, candidate: str) -> float:
        if self._encoding is None:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, self._ranks.splitlines())
            }
            self._encoding = tiktoken.Encoding(
                "secret_scan",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        chunks = (
            candidate[start : start + _CHARS_PER_CALL]
            for start in range(0, len(candidate), _CHARS_PER_CALL)
        )
        return len(candidate) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def _span_start(span: tuple[str, int, int]) -> int:
    return span[1]


def _span_sort_key(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], SECRET_KINDS.index(span[0])


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Prefilter the batch with Arrow's linear-time regex search, then locate the matches in Python."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, compiled.finditer(texts[row].as_py())
