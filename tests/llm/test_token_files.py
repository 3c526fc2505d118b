import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_words
from tests.support.compare import assert_same_rows, read_table_rows
from tractloom.errors import InputError
from tractloom.llm import queries
from tractloom.llm.encoding import Encoder
from tractloom.llm.token_files import read_token_files, write_token_files

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\x00",
    "\x1c",
    "\x85",
    " ",
    " ",
    "᠎",
    " ",
]
FRAGMENTS += [
    " ",
    " ",
    "　",
    "the",
    "é",
    "À",
    "'s",
    "'",
    "ll",
    "12",
    ".",
    "…",
    "😀",
    "漢",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_whole_text_tokenization(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)]
        for _ in range(3)
    ] + [[""]]
    encoder = Encoder(get_tokenizer_path(name).read_text())
    for texts in [batches[-1], *batches]:
        ids, sizes = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(token_ids) for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected


@pytest.mark.parametrize("end_id, dtype", [(0, "<u2"), (70_000, "<u4")])
def test_files_round_trip_in_id_order(spark, tmp_path, encode, end_id, dtype):
    rng = random.Random(1)
    output_dir = tmp_path / "a corpus"
    rows = [
        (i, " ".join(generate_words(rng, rng.randrange(60))))
        for i in rng.sample(range(900), 200)
    ]
    rows += [(950, " ".join(generate_words(rng, 40_000))), *EDGE_CASE_ROWS]
    manifest = sorted(
        write_token_files(
            make_corpus_df(spark, rows),
            str(output_dir),
            end_id=end_id,
            shard_bytes=120_000,
        ).collect()
    )
    (output_dir / "shard-000000-lostattempt.tokens").write_bytes(
        b"left by a lost executor"
    )

    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored_rows],
        [(i, [*encode(text), end_id]) for i, text in rows],
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in stored_rows] == list(
        np.cumsum([0] + [row.n_tokens for row in stored_rows])[:-1]
    )

    assert len(manifest) > 2 and {shard.dtype for shard in manifest} == {dtype}
    mmap_tokens = np.concatenate(
        [
            np.memmap(output_dir / f"{shard.name}.tokens", dtype, "r")
            for shard in manifest
        ]
    )
    assert list(mmap_tokens) == [token for row in stored_rows for token in row.ids]
    start_offsets = [
        shard.base + np.fromfile(output_dir / f"{shard.name}.offsets", "<u8")[:-1]
        for shard in manifest
    ]
    assert list(np.concatenate(start_offsets)) == [row.start for row in stored_rows]


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert write_token_files(make_corpus_df(spark, []), str(tmp_path)).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError):
        write_token_files(make_corpus_df(spark, EDGE_CASE_ROWS), str(tmp_path))


def test_rejects_truncated_shard(spark, tmp_path):
    write_token_files(make_corpus_df(spark, EDGE_CASE_ROWS), str(tmp_path))
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(Exception, match="sizes in the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_report_matches_reference_tokenizer(spark, data_dir, encode):
    expected, offset = [], 0
    for row in sorted(
        read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, data_dir), expected)


def test_long_texts_with_consecutive_ids_are_distributed_across_shards(spark, tmp_path):
    rows = [(i, " word" * (4000 if 2000 <= i < 2100 else 4)) for i in range(5000)]
    shards = write_token_files(
        make_corpus_df(spark, rows), str(tmp_path), shard_bytes=200_000
    ).collect()
    assert sum(shard.n_documents for shard in shards) == len(rows)
    assert max(shard.n_tokens for shard in shards) * len(" word") <= 2 * 200_000
