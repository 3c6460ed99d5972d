"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pandas as pd

from tallybook.llm.credentials import (
    MASK,
    SecretScanConfig,
    find_secrets,
    mask_secrets,
    summarize_secrets,
)
from tallybook.llm.queries import document_secrets
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows_equal

ACCESS_KEY = "AKIA" + "TESTONLY12345678"
HEX_SECRET = "0123456789abcdef" * 2
OWN_TOKEN = "zz_Qm7Lx2Vw9Rt4Yp8Kn3Hs"
COPIED_TOKEN = "zz_Jd5Gb1Tc6Ne0Wu2Xo7Ai"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_CREDENTIAL_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_scan(text):
    spans = sorted(
        (match.start(), rule_idx, f"{name}:{match.start()}:{match.end()}")
        for rule_idx, (name, pattern, group, min_length) in enumerate(
            REFERENCE_CREDENTIAL_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return *(
        sum(span[1] == rule_idx for span in spans) for rule_idx in range(3)
    ), ",".join(span[2] for span in spans)


def test_base_spans_match_reference_scan_on_edge_cases(as_if_large):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "abc",
        "\U0001f388",
        "é",
    ]
    fragments += ["AKIA", "e", "token=", ACCESS_KEY, HEX_SECRET, HEX_SECRET[:23]]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        "token=token: abcdefgh",
        None,
        "",
        "é " * 500_000 + f"secret={HEX_SECRET} " * 3_000,
    ]
    rows = [
        *enumerate(texts),
        (None, HEX_SECRET),
        (None, HEX_SECRET),
        (None, f" {HEX_SECRET}"),
        (0, ACCESS_KEY),
    ]
    summary = summarize_secrets(
        with_conflicting_columns(documents(as_if_large, rows, ["a", None] * len(rows)))
    )
    expected = [(doc_id, *plain_scan(text)) for doc_id, text in rows]
    assert_rows_equal(
        summary.select("doc_id", "n_assign", "n_access", "n_hex", "base_spans"),
        expected,
    )
    assert all(
        set(row.base_spans.split(",")) <= {"", *row.spans.split(",")}
        for row in summary.collect()
    )


def test_ownership_distinguishes_example_from_live_credentials(as_if_large):
    example_text = f"{ACCESS_KEY} {COPIED_TOKEN}"
    leaked_text = f"{HEX_SECRET} {OWN_TOKEN}"
    texts = [example_text] * 12 + [leaked_text] * 30 + ["password: changeme"]
    docs = documents(
        as_if_large, texts, [f"owner{n % 6}" for n in range(12)] + ["one owner"] * 31
    )
    expected = [
        ("access", 12, 6, "example"),
        ("hex", 30, 1, "live"),
        ("owned", 30, 1, "live"),
        ("assign", 1, 1, "placeholder"),
    ]
    assert_rows_equal(
        find_secrets(docs)
        .select("kind", "repositories", "owners", "verdict")
        .distinct(),
        expected,
    )
    expected_texts = [(example_text,), (f"{MASK} {MASK}",), ("password: changeme",)]
    assert_rows_equal(
        mask_secrets(docs, live_only=True).select("text").distinct(), expected_texts
    )
    by_source = find_secrets(docs, SecretScanConfig(repository_column="source"))
    assert_rows_equal(
        by_source.where("kind = 'access'").select("repositories", "verdict").distinct(),
        [(6, "live")],
    )


def test_masks_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        f'é token = "{HEX_SECRET}" and {ACCESS_KEY}.': f'é {MASK}" and {MASK}.',
        f"{OWN_TOKEN} {HEX_SECRET}": f"{MASK} {MASK}",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in cases] * 2)
    )
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert_rows_equal(
        masked.select("text", "row"), [(text, "extra") for text in cases.values()] * 2
    )


def test_masking_does_not_shuffle_clean_rows(as_if_large):
    texts = [f"plain text {i}" if i % 10 else f"key {HEX_SECRET}" for i in range(60)]
    docs = documents(as_if_large, texts, partitions=1)
    masked = (
        mask_secrets(docs).selectExpr("text", "spark_partition_id() AS task").collect()
    )
    assert len({partition_id for text, partition_id in masked if MASK not in text}) == 1
    assert sorted(text for text, _ in masked) == sorted(
        text.replace(HEX_SECRET, MASK) for text in texts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_secrets(documents(spark, [])).isEmpty()
        and mask_secrets(documents(spark, [])).isEmpty()
    )


def test_document_secrets_matches_reference_scan_on_sample_data(spark, large_dir):
    docs = pd.read_parquet(f"{large_dir}/documents.parquet")
    scans = zip(docs.doc_id, map(plain_scan, docs.text))
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, (*counts, spans) in scans
    ]
    result = document_secrets(spark, large_dir)
    assert_rows_equal(result.select(result.columns[:5]), expected)
