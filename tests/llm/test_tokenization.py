"""Tests that token IDs match tiktoken regardless of chunking and decode back to the original text."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.queries import VOCABULARY_FILE, document_token_digests
from tallybook.llm.tokenization import (
    SPLIT_PATTERN,
    ChunkingConfig,
    decode_tokens,
    encode_documents,
)
from tallybook.llm.vocabulary import Vocabulary
from tests.llm.corpus import documents, make_unique_words, with_conflicting_columns
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [*" \n\t\r'lsx1!é漢\x00\x1c\x85\xa0\u0301\u2028\U0001f388"]
TEXT_FRAGMENTS += [
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "\ua7ce",
    "\U000323b0",
    "\U00011de0",
    "a" * 60,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    | st.text(st.characters(codec="utf-8"))
)
def test_bpe_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    ids, _ = vocabulary.encode(ChunkingConfig().split(text))
    assert (
        ids.tobytes() == expected_ids(text) and vocabulary.decode(ids) == text.encode()
    )


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS[:-1]), min_size=10).map("".join),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_chunks_partition_text_and_match_unchunked_split_when_in_sync(
    text, overlap, extra_stride
):
    chunking = ChunkingConfig(overlap + extra_stride, overlap)
    starts = range(0, len(text), chunking.stride)
    pieces, in_sync = zip(
        *(
            chunking.own_pieces(
                text[start : start + chunking.stride + overlap], start == 0
            )
            for start in starts
        )
    )
    assert "".join(sum(pieces, [])) == text
    assert not all(in_sync) or sum(pieces, []) == chunking.split(text)


def test_encodes_long_cjk_pieces_without_spaces(vocabulary, expected_ids):
    rng = random.Random(0)
    text = "。".join(
        "".join(rng.choices("日本語のこれはです中国人", k=length))
        for length in range(1, 200)
    )
    assert vocabulary.encode(ChunkingConfig().split(text))[0].tobytes() == expected_ids(
        text
    )


@pytest.mark.parametrize("members", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(members):
    characters = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=members, mergeable_ranks=ranks, special_tokens={}
    )
    pieces = ChunkingConfig(pattern=rf"(?s){members}\x00|.").split(
        "\0".join(characters)
    )
    expected = set(bytes(encoding.encode_ordinary(characters)).decode())
    assert {piece[0] for piece in pieces if len(piece) == 2} == expected


def test_ordinary_prose_always_resynchronises():
    text = " ".join(make_unique_words(0, 3_000))
    chunking = ChunkingConfig(100, 60)
    assert all(
        chunking.own_pieces(text[start : start + 160], start == 0)[1]
        for start in range(0, len(text) - 160, 100)
    )


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(stride=40, overlap=24)],
    ids=["usual", "tiny"],
)
def test_edge_case_rows_round_trip(as_if_large, vocabulary, expected_ids, chunking):
    rng = random.Random(0)
    long_text = " ".join(make_unique_words(0, 30_000))
    texts = [None, "", long_text, "ab" * 40_000, " " * 70_000 + "x"]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(120))) for _ in range(100)
    ]
    rows = [
        *enumerate(texts),
        (2, long_text),
        (None, long_text),
        (None, long_text[1:]),
        (None, "x"),
        (None, "x"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(as_if_large, rows)), vocabulary, chunking
    )
    expected = [
        (doc_id, len(ids := expected_ids(text)) // 4, ids, (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.withColumn("decoded", decode_tokens("token_ids", vocabulary)),
        expected,
    )


def test_handles_empty_input(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()


def test_rejects_incomplete_vocabulary_and_unknown_ids():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Vocabulary({bytes([byte]): byte + 1 for byte in range(256)}).decode(
            np.array([0])
        )


def test_sample_token_digests_match_tiktoken(spark, sample_dir, expected_ids):
    expected = []
    for doc in pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples():
        ids = expected_ids(doc.text)
        digests = (
            hashlib.sha256(payload).hexdigest() for payload in (ids, doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids) // 4, *digests))
    assert_rows_equal(document_token_digests(spark, sample_dir), expected)
