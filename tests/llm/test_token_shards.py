"""Tests for token shards: the wavelet matrix against NumPy, the encoder against `tokenizers`, and round trips."""

import os
import struct
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybook.llm.queries import SHARD_TOKENIZER_FILE, document_shard_entries
from tallybook.llm.shard_file import TokenShard
from tallybook.llm.text_encoder import TextEncoder
from tallybook.llm.token_shards import (
    count_tokens,
    find_token,
    read_documents,
    read_span,
    write_token_shards,
)
from tallybook.llm.wavelet import WaveletMatrix
from tests.llm.corpus import documents, make_unique_words, with_conflicting_columns
from tests.support import assert_rows_equal, inject_failure

TEXT_FRAGMENTS = [
    *"aZéÉßİǅƓΣJ\u030c\u0307 \t\n\v\x1c\x85\xa0\u2003.,!'s1漢\U0001f388\0",
    "the",
    "'ll",
    "<|endoftext|>",
]


def make_reference_encoder(name=SHARD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture
def encoder():
    return TextEncoder.from_file(SHARD_TOKENIZER_FILE, end_id=1)


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 140_000])
@pytest.mark.parametrize("ids_below", [1, 2, 300, 2**32])
def test_wavelet_matrix_queries_match_numpy(length, ids_below):
    rng = np.random.default_rng(0)
    ids = rng.integers(ids_below, size=length, dtype=np.uint32)
    matrix = WaveletMatrix.of(ids)
    sample_indices = rng.permutation(length)[:600]
    assert np.array_equal(matrix.decode(), ids) and np.array_equal(
        matrix.access(sample_indices), ids[sample_indices]
    )
    for token in {0, 1, -1, 2**33, *ids[-2:].tolist()}:
        positions = [
            position
            for batch in matrix.occurrences(token)
            for position in batch.tolist()
        ]
        assert positions == np.flatnonzero(ids == token).tolist() and matrix.count(
            token
        ) == len(positions)
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )
    with pytest.raises(IndexError):
        matrix.access([length])


@pytest.mark.parametrize("name", [SHARD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    encoder = TextEncoder.from_file(name, end_id=1)
    reference_encode = make_reference_encoder(name)
    latin_text = st.text(st.characters(max_codepoint=0x260))

    @settings(max_examples=150, deadline=None)
    @given(
        st.lists(
            st.one_of(
                st.text(),
                latin_text,
                st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            ),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(
            pa.chunked_array([texts[:1], texts[1:]], pa.string())
        ).to_pylist() == [packed(reference_encode(text)) for text in texts]

    assert_matches_reference()


def test_rejects_corrupt_shard_file():
    content = TokenShard(
        [None, 7], np.array([400, 600]), WaveletMatrix.of(np.arange(1000) ** 2 % 997)
    ).to_bytes()
    assert TokenShard.from_bytes(content).doc_ids == [None, 7]
    # Flip one bit to simulate corruption.
    flipped = content[:200] + bytes([content[200] ^ 1]) + content[201:]
    for corrupted in (
        b"",
        content[:-9],
        content[:-9] + b"\n",
        flipped,
        b"X" + content[1:],
    ):
        with pytest.raises(ValueError, match="token shard"):
            TokenShard.from_bytes(corrupted)


def test_edge_case_rows_round_trip_in_order_and_are_searchable(
    as_if_large, encoder, tmp_path
):
    spark = as_if_large
    path = str(tmp_path / "shards")
    reference_encode = make_reference_encoder()
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "the end"),
        (3, "the end"),
        (4, " ".join(make_unique_words(0, 60_000))),
    ]
    rows += [
        (2**40 + n, f"The {' '.join(make_unique_words(n, 30))} the.") for n in range(60)
    ]
    write_token_shards(
        with_conflicting_columns(documents(spark, rows[::-1])),
        path,
        encoder,
        shard_bytes=1,
    )

    ids = [reference_encode(text) for _, text in rows]
    entries = list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )
    assert_rows_equal(
        read_documents(spark, path),
        [
            (doc_id, offset, len(tokens), packed(tokens))
            for doc_id, offset, tokens in entries
        ],
    )

    corpus = sum(ids, [])
    query_token = reference_encode("the")[0]
    assert_rows_equal(
        count_tokens(spark, path, [1, query_token, query_token, 70_000]),
        [(n, corpus.count(n)) for n in (1, query_token, 70_000)],
    )
    occurrences = [
        (offset + n, doc_id, n)
        for doc_id, offset, tokens in entries
        for n, token in enumerate(tokens)
        if token == query_token
    ]
    assert_rows_equal(find_token(spark, path, query_token), occurrences)
    assert_rows_equal(
        read_span(spark, path, len(corpus) - 3_000, 2**40),
        list(enumerate(corpus))[-3_000:],
    )

    files = sorted(
        Path(path).glob("shard=*/*/part-*"),
        key=lambda file: int(file.parts[-3].partition("=")[2]),
    )
    last_shard = TokenShard.from_bytes(files[-1].read_bytes())
    assert len(files) > 3 and sum(file.stat().st_size for file in files) < 2 * len(
        corpus
    )
    assert last_shard.document(len(last_shard.doc_ids) - 1).tolist() == ids[-1]


def test_failed_write_leaves_no_output_and_empty_input_writes_no_shards(
    spark, encoder, tmp_path
):
    path = str(tmp_path / "shards")
    with pytest.raises(Exception, match="stopped on purpose"):
        write_token_shards(inject_failure(documents(spark, ["one"])), path, encoder)
    write_token_shards(documents(spark, []), path, encoder)
    assert (
        read_documents(spark, path).isEmpty()
        and count_tokens(spark, path, [1]).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ["one"]), path, encoder)


def test_sample_shard_entries_match_reference_encoder(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    ids = list(map(make_reference_encoder(), docs.text))
    expected = zip(
        docs.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, map(packed, ids)),
    )
    assert_rows_equal(document_shard_entries(spark, sample_dir), expected)
