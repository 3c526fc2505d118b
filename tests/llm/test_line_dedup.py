import random
from os.path import commonprefix

import pytest

from tests.llm.support import make_corpus_df
from tests.support.compare import assert_same_rows, read_table_rows
from tractloom.errors import InputError
from tractloom.llm import queries
from tractloom.llm.line_dedup import deduplicate_lines


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def reference_dedup(rows, max_edits):
    seen, lines_by_length, results = set(), {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = text.split("\n") if text is not None else [], []
        for line_number, line in enumerate(lines):
            if not line.strip():
                continue
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                candidate for n in lengths for candidate in lines_by_length.get(n, ())
            )
            if line in seen or any(
                is_within_edit_distance(line, candidate, max_edits)
                for candidate in candidates
            ):
                removed.append(line_number)
            seen.add(line)
            lines_by_length.setdefault(len(line), set()).add(line)
        kept_text = text and "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id, text] = doc_id, len(lines), len(removed), kept_text, removed
    return [results[row] for row in rows]


def generate_misspelled_lines(seed, lengths, n_lines):
    """Generate documents of synthetic lines, each an earlier line with a few typos anywhere, including either end."""
    rng = random.Random(seed)
    lines = ["".join(rng.choices("abc é😀", k=length)) for length in lengths]
    while len(lines) < n_lines:
        line = rng.choice(lines)
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [0, len(line), len(line) // 2, rng.randrange(len(line) + 1)]
            )
            line = (
                line[:pos]
                + rng.choice(["", "a", "x", "😀"])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, n_lines, 5)]
    return rows + [
        rows[3],
        (None, rows[0][1]),
        (-1, None),
        (-2, ""),
        (-3, "\n \n\n \n"),
        (5, "same id\nsame id\n"),
    ]


@pytest.mark.parametrize(
    "max_edits, lengths",
    [
        (1, [3, 15, 16, 17, 24, 63, 64, 65, 72, 128, 255, 900, 1000, 1500]),
        (1, [1, 2, 7, 8, 9]),
        (2, [3, 6, 12]),
        (0, [20]),
    ],
)
def test_deduplication_matches_brute_force(spark, max_edits, lengths):
    rows = generate_misspelled_lines(
        max_edits, lengths * 3, 500 if max_edits == 1 else 100
    )
    actual = deduplicate_lines(make_corpus_df(spark, rows), max_edits)
    assert_same_rows(actual, reference_dedup(rows, max_edits))


def test_typo_in_very_long_line(spark):
    line = "".join(random.Random(0).choices("abcdé ", k=300_000))
    rows = [(1, line), (2, line[:123_456] + line[123_457:]), (3, "x" + line + "x")]
    actual = deduplicate_lines(make_corpus_df(spark, rows))
    assert_same_rows(actual.select("doc_id", "n_removed"), [(1, 0), (2, 1), (3, 0)])
    with pytest.raises(InputError, match="300002 characters"):
        deduplicate_lines(make_corpus_df(spark, rows), max_edits=2)


def test_deduplicates_short_lines_and_breaks_id_ties_by_text_hash(spark):
    documents = make_corpus_df(
        spark,
        [
            (1, "Page 1 of 20"),
            (2, "Page 2 of 20"),
            (3, "Copyright 2023"),
            (3, "Copyright 2024"),
        ],
    )
    lowest_hash_text = (
        documents.filter("doc_id = 3")
        .selectExpr("min_by(text, xxhash64(text))")
        .first()[0]
    )
    deduplicated_df = deduplicate_lines(documents).select("doc_id", "kept_text")
    assert_same_rows(
        deduplicated_df, [(1, "Page 1 of 20"), (2, ""), (3, lowest_hash_text), (3, "")]
    )


def test_empty_table(spark):
    assert deduplicate_lines(make_corpus_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        queries.repeated_lines(spark, data_dir),
        [row[:4] for row in reference_dedup(rows, 1)],
    )
