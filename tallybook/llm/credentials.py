"""Detect secrets in text and use ownership counts to distinguish live credentials from widely copied examples.

A value that appears across many repositories and owners is assumed to come from a tutorial or test suite. A
random-looking value with only a few owners is probably live. Only built-in Spark functions are used, and extracted
values leave their source row only as SHA-256 fingerprints.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallybook.llm.batches import sanitize_text
from tallybook.llm.spans import find_span_gaps
from tallybook.operators.joins import lookup_join
from tallybook.storage import materialize, scratch_space

MASK = "[SECRET]"


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Candidates are the leftmost non-overlapping matches whose `value_group` has at least `shortest` characters.
    """

    name: str
    pattern: str
    value_group: int
    shortest: int
    # Prefilter: every match contains one of these substrings, which are much cheaper to check than the regex.
    clues: tuple[str, ...] = ("",)


# Candidates from these rules are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        shortest=6,
        clues=(":", "="),
    ),
    SecretRule(
        "access", "AKIA[A-Z0-9]{16,}", value_group=0, shortest=20, clues=("AKIA",)
    ),
    SecretRule("hex", "[0-9a-f]{24,}", value_group=0, shortest=24),
)
# Other long tokens mixing digits, uppercase and lowercase are reported only if classified as live.
OWNED_TOKEN_RULE = SecretRule(
    "owned",
    r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*[0-9])(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+",
    value_group=0,
    shortest=20,
    clues=tuple("0123456789"),
)
SECRET_RULES = (*BASE_RULES, OWNED_TOKEN_RULE)

# Keywords that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    "(?i)change_?me|dummy|example|passw|placeholder|redacted|sample|xxxx|your[_-]"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class SecretScanConfig:
    """Input column names, and the minimum owner and repository counts for classifying a value as an example.

    By default each document is a repository, owned by its source. Null counts as a distinct owner or repository.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    repository_column: str = "doc_id"
    owner_column: str = "source"
    example_owners: int = 5
    example_repositories: int = 10

    def document(self) -> Column:
        """Return a composite key of id and text hash that distinguishes documents with null or duplicate ids."""
        text_hash = xxhash64(sanitize_text(self.text_column))
        return struct(
            col(self.id_column).alias("doc_id"), text_hash.alias("text_hash")
        ).alias("document")


def find_secrets(
    docs: DataFrame, scan: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return one row per secret span: document, kind, start, end, fingerprint, repositories, owners and verdict.

    Offsets are zero-based, in code points and end-exclusive. The verdict is "example", "placeholder" or "live".
    Texts are scanned in full. Null and empty texts have no spans, and spans from duplicate rows are deduplicated.
    """
    with scratch_space(docs.sparkSession, "secret-scan") as store:
        candidates = store(_find_candidates(docs, scan))
        by_owner = (
            candidates.select("fingerprint", "owner", "repository")
            .distinct()
            .groupBy("fingerprint", "owner")
        )
        ownership = by_owner.count().groupBy("fingerprint")
        ownership = store(
            ownership.agg(
                F.sum("count").alias("repositories"), count("*").alias("owners")
            )
        )

        is_example = (col("owners") >= scan.example_owners) & (
            col("repositories") >= scan.example_repositories
        )
        verdict = (
            when(is_example, "example")
            .when(col("looks_random"), "live")
            .otherwise("placeholder")
        )
        is_base = col("kind") != OWNED_TOKEN_RULE.name
        window = Window.partitionBy("document").orderBy("start", _kind_order())
        inside_base = F.max(when(is_base, col("end")).otherwise(0)).over(window) >= col(
            "end"
        )
        spans = (
            lookup_join(
                _with_offsets(candidates),
                ownership,
                "fingerprint",
                raw_facts=candidates,
            )
            .withColumns({"verdict": verdict, "inside_base": inside_base})
            .filter(is_base | ((col("verdict") == "live") & ~col("inside_base")))
            .select(
                "document",
                "kind",
                "start",
                "end",
                "fingerprint",
                "repositories",
                "owners",
                "verdict",
            )
        )
        return materialize(spans, "secrets")


def summarize_secrets(
    docs: DataFrame, scan: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return one summary row per input row: doc_id, n_KIND for each kind, n_live, n_example, base_spans and spans.

    The last two are comma-separated kind:start:end entries sorted by start and then rule order. Both are empty
    strings if no secrets are found.
    """
    counts = {f"n_{kind.name}": col("kind") == kind.name for kind in SECRET_RULES}
    counts |= {
        f"n_{verdict}": col("verdict") == verdict for verdict in ("live", "example")
    }
    entry = struct(
        "start", _kind_order(), concat_ws(":", "kind", "start", "end").alias("span")
    )
    lists = {
        "base_spans": when(col("kind") != OWNED_TOKEN_RULE.name, entry),
        "spans": entry,
    }
    aggregations = [
        count_if(condition).alias(name) for name, condition in counts.items()
    ] + [
        array_join(sort_array(collect_list(expr))["span"], ",").alias(name)
        for name, expr in lists.items()
    ]
    # Materialize before joining so that adaptive query execution can split skewed join keys across tasks.
    stats = materialize(
        find_secrets(docs, scan).groupBy("document").agg(*aggregations), "secret-counts"
    )
    summary = (
        docs.select(scan.document())
        .join(stats, "document", "left")
        .select("document.doc_id", *counts, *lists)
    )
    return summary.fillna({**dict.fromkeys(counts, 0), **dict.fromkeys(lists, "")})


def mask_secrets(
    docs: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    live_only: bool = False,
) -> DataFrame:
    """Return `docs` with each span from `find_secrets` replaced by MASK. Overlapping spans share a single mask.

    A widely leaked key looks like an example, so examples and placeholders are also masked unless `live_only` is set.
    Texts without spans, including nulls, are unchanged. Only rows with a candidate are joined to the spans, so the
    rest of the corpus is never shuffled, regardless of the number of spans.
    """
    spans = find_secrets(docs, scan)
    if live_only:
        spans = spans.filter(col("verdict") == "live")
    keyed_df = docs.select(
        scan.document(),
        struct("*").alias("row"),
        sanitize_text(scan.text_column).alias("text"),
    )
    row = col("row")
    text = col("text")
    has_candidate = reduce(or_, map(_has_match, SECRET_RULES))
    gap_texts = transform(
        "gaps", lambda gap: substr(text, gap["start"] + 1, gap["end"] - gap["start"])
    )
    masked = concat_ws(MASK, gap_texts, substr(text, col("last_end") + 1))
    gaps = materialize(find_span_gaps(spans, "document", "start", "end"), "secret-gaps")
    masked_df = (
        keyed_df.filter(has_candidate)
        .join(gaps, "document", "left")
        .withColumn("text", make_valid_utf8(row[scan.text_column]))
        .select(
            when(isnull("gaps"), row)
            .otherwise(row.withField(scan.text_column, masked))
            .alias("row")
        )
    )
    return (
        keyed_df.filter(~has_candidate).select("row.*").union(masked_df.select("row.*"))
    )


def _kind_order() -> Column:
    return array_position(lit([kind.name for kind in SECRET_RULES]), col("kind"))


def _has_match(kind: SecretRule) -> Column:
    text = col("text")
    return reduce(or_, map(text.contains, kind.clues)) & text.rlike(kind.pattern)


def _extract_matches(kind: SecretRule) -> Column:
    """Extract a rule's matches from the text, each with its length and the length of the preceding gap."""
    matches = regexp_extract_all("text", lit(kind.pattern), 0).alias("match")
    gap_lengths = transform(split("text", kind.pattern), lambda gap: length(gap)).alias(
        "gap"
    )

    def to_struct(pair: Column, index: Column) -> Column:
        value = regexp_extract(pair["match"], kind.pattern, kind.value_group)
        return struct(
            lit(kind.name).alias("kind"),
            index.alias("number"),
            pair["gap"].alias("gap"),
            length(pair["match"]).alias("length"),
            when(length(value) >= kind.shortest, value).alias("value"),
        )

    return when(
        _has_match(kind), transform(arrays_zip(matches, gap_lengths), to_struct)
    ).otherwise(array())


def _find_candidates(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """Return one row per match. Values that are too short get a null fingerprint but are kept to compute offsets."""
    ownership_columns = col(scan.repository_column).alias("repository"), col(
        scan.owner_column
    ).alias("owner")
    texts = docs.select(
        scan.document(),
        *ownership_columns,
        sanitize_text(scan.text_column).alias("text"),
    )
    has_enough_distinct_chars = (
        size(array_distinct(split("value", ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    looks_random = has_enough_distinct_chars & ~col("value").rlike(_PLACEHOLDER_PATTERN)
    return (
        texts.select(
            "document",
            "repository",
            "owner",
            inline(concat(*map(_extract_matches, SECRET_RULES))),
        )
        .filter(col("length").isNotNull())
        .withColumns({"fingerprint": sha2("value", 256), "looks_random": looks_random})
        .drop("value")
    )


def _with_offsets(candidates: DataFrame) -> DataFrame:
    """Add start and end offsets from the running sum of gap and match lengths per document and kind."""
    window = Window.partitionBy("document", "kind").orderBy("number")
    return (
        candidates.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .withColumn("start", col("end") - col("length"))
        .filter(col("fingerprint").isNotNull())
    )
