import hashlib
import os
import random
import re
import string

import pytest
from tokenizers import Tokenizer

from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_corpus_df
from tests.support.compare import assert_same_rows, read_table_rows
from tractloom.llm import queries
from tractloom.llm.secret_scan import find_secrets

# All credentials in this file are fake test data.
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "Token",
    "api_key",
    "APIKEY",
    "paſſword",
    "toKen",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "\n",
    "AKIA",
]
FRAGMENTS += ["EXAMPLE0", "0123456789ab", "abcde", "f", "x.y"]


def plain_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts):
    rows = (
        find_secrets(make_corpus_df(spark, list(enumerate(texts))))
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(3000)]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert pattern_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_spans_use_code_point_offsets_in_long_text(spark):
    text = "😀 " * 200_000 + 'token = "' + "0a" * 12 + '"'
    assert scan_secret_spans(spark, [text]) == [
        [("assign", 400_009, 400_033), ("hex", 400_009, 400_033)]
    ]


def test_detects_random_strings_by_token_count(spark):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (24, 40, 5000)
        for _ in range(20)
    ]
    assert scan_secret_spans(spark, [f"use {key} here" for key in keys]) == [
        [("random", 4, 4 + len(key))] for key in keys
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.printable[:62] + "!@#$%^&*",
        string.printable[:94],
    ],
)
def test_key_recall_is_at_least_90_percent_per_alphabet(spark, alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert sum(
        map(bool, scan_secret_spans(spark, [f'use "{key}", please' for key in keys]))
    ) >= 0.9 * len(keys)


def test_chars_per_token_check_matches_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rng = random.Random(3)
    candidates = [
        "".join(rng.choices(["the", "ing", *"ghijklmnopqrstuvwxyz"], k=20))
        for _ in range(500)
    ]
    expected = [
        len(text) / len(tokenizer.encode(text, add_special_tokens=False)) <= 1.9
        for text in candidates
    ]
    assert (
        list(map(bool, scan_secret_spans(spark, candidates))) == expected
        and 50 < sum(expected) < 450
    )


def test_ignores_digests_identifiers_and_prose(spark):
    non_secrets = [
        hashlib.sha1(b"x").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "123e4567-e89b-12d3-a456-426614174000",
        "12345678901234567890123",
        "AbstractSingletonProxyFactoryBean",
        "usr/lib/x86_64-linux-gnu/libxcb",
        "MAX_RETRY_BACKOFF_MS_V2",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 5000,
        "token = ${FROM_ENVIRONMENT}",
        "https://example.org/search?query=rent&page=2",
        "mailto:first.last@example.org",
        "request_id=123e4567-e89b-12d3-a456-426614174000;",
        "2025-03-01T12:30:45.123456+01:00",
    ]
    assert scan_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)


def test_handles_edge_case_rows_and_empty_table(spark):
    result_df = find_secrets(
        make_corpus_df(spark, EDGE_CASE_ROWS), into=CONFLICTING_COLUMNS[0]
    )
    assert_same_rows(
        result_df, [(*row, [], *CONFLICTING_COLUMNS[1:]) for row in EDGE_CASE_ROWS]
    )
    assert scan_secret_spans(spark, []) == []


def test_report_matches_reference_regexes(spark, data_dir):
    report = {
        row.doc_id: row for row in queries.secret_spans(spark, data_dir).collect()
    }
    for document in read_table_rows(data_dir, "documents"):
        row, spans = report.pop(document["doc_id"]), plain_spans(
            document["text"], whole=True
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not report


def test_report_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        '😀 Token = "' + "0a" * 12 + '"': "assign:2:35,hex:11:35",
        "API_KEY:AKIA" + "EXAMPLE0" * 2: "assign:0:28,access:8:28",
        "password = short": "",
    }
    make_corpus_df(spark, list(enumerate(expected))).select(
        "doc_id", "text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    digests = [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
    assert [(row.spans, row.base_sha256) for row in report] == digests
