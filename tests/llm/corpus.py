"""Helpers for building small test corpora. All texts are synthetic."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that operators use internally.
CONFLICTING_COLUMNS = "_row _rows block count document end epoch gaps rank row score shard start tokens toxic vector words".split()


def make_unique_words(seed, num_words: int) -> list[str]:
    """Generate deterministic random words that are unlikely to overlap with those of another seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("ghjklmnpqruvwxyz", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def replace_words(words: list[str], indices, prefix: str = "changed") -> list[str]:
    """Return a copy of `words` with each word at `indices` replaced by `prefix` followed by its index."""
    return [f"{prefix}{i}" if i in indices else word for i, word in enumerate(words)]


def documents(spark, texts, sources=None, partitions: int = 3):
    """Build a documents DataFrame from a list of texts or (doc_id, text) pairs. A text may be a list of words."""
    pairs = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    pairs = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    sources = sources or ["web"] * len(pairs)
    records = [
        (doc_id, text, None, source, len(text or ""))
        for (doc_id, text), source in zip(pairs, sources)
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def reference_edit_distance(left, right):
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
