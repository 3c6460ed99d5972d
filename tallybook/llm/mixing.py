"""Temperature-based source mixing: sample a training set that upweights small sources.

A source with share p of the tokens gets a weight proportional to p ** exponent. An exponent of 1 keeps the natural
distribution, and 0 makes it uniform. A source's token quota is its weight times the budget, and is filled with full
epochs followed by one partial epoch. Documents are hashed into blocks, which are reshuffled every epoch. The partial
epoch takes whole blocks, then individual documents, until the quota is met. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallybook.functions.exact import integer_divide
from tallybook.llm.batches import sanitize_text
from tallybook.llm.words import WORD_PATTERN
from tallybook.operators.joins import lookup_join
from tallybook.operators.ordering import with_running_aggregates
from tallybook.storage import materialize, scratch_space

# Each job evaluates every midpoint of six bisection steps, so three jobs find the exponent to within 2**-18.
_MIDPOINTS = 2**6
_BISECTION_JOBS = 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings and input columns. Tokens are whitespace-separated words unless `tokens_column` is set.

    `evenness` interpolates the target entropy between the natural (0) and uniform (1) distributions.
    `max_epochs` limits how often a source may be repeated, and takes precedence over `evenness`.
    `budget` is the number of tokens to sample, as a multiple of the corpus token count.
    """

    evenness: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 100_000
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"
    tokens_column: str | None = None

    def __post_init__(self):
        if not (
            0 <= self.evenness <= 1
            and 0 < self.budget <= self.max_epochs
            and self.block_tokens > 0
        ):
            raise ValueError(
                f"needs 0 <= evenness <= 1, 0 < budget <= max_epochs and positive blocks: {self}"
            )


def mixing_schedule(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per sample: doc_id, source, n_tokens, epoch (0-based), position, source weight and exponent.

    Sorting by position, which ranges from 0 to about 1, interleaves the sources' blocks according to their weights.
    Each source meets its quota to within half a document of any length. A null source is treated as a separate source.
    Rows without tokens are never sampled, rows of one source with equal or null ids are sampled together, and empty
    input returns no rows. Sampling depends on the seed and the ids, never on the partitioning.
    """
    id_columns = col(mixture.id_column).alias("doc_id"), col(
        mixture.source_column
    ).alias("source")
    token_counts = _count_tokens(docs, mixture, *id_columns)
    samples = _sample_by_plan(
        token_counts, _build_sampling_plan(token_counts, mixture), mixture
    )
    epoch_fraction = _block_order(col("epoch"), mixture) / 2.0**64 + 0.5
    position = (col("epoch") + epoch_fraction) * col("source_tokens") / col("quota")
    return samples.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        position.alias("position"),
        "weight",
        "exponent",
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `mixing_schedule` samples it."""
    if mixture.tokens_column:
        has_tokens = col(mixture.tokens_column) > 0
    else:
        has_tokens = sanitize_text(mixture.text_column).rlike(WORD_PATTERN)
    keyed_docs = docs.filter(has_tokens).select(
        struct("*").alias("row"), *_sampling_keys(mixture)
    )
    return _sample_by_plan(
        keyed_docs, _build_sampling_plan(_count_tokens(docs, mixture), mixture), mixture
    ).select("row.*")


def _sampling_keys(mixture: MixtureConfig) -> tuple[Column, Column]:
    """Return a non-null string key for the source and a deterministic pseudorandom rank for the document."""
    source_key = coalesce(
        concat(lit("="), col(mixture.source_column).cast("string")), lit("")
    )
    return source_key.alias("source_key"), xxhash64(
        lit(mixture.seed), mixture.id_column
    ).alias("rank")


def _block_order(epoch: Column, mixture: MixtureConfig) -> Column:
    return xxhash64(lit(mixture.seed), "source_key", epoch, pmod("rank", "blocks"))


def _count_tokens(
    docs: DataFrame, mixture: MixtureConfig, *columns: Column
) -> DataFrame:
    if mixture.tokens_column:
        n_tokens = col(mixture.tokens_column)
    else:
        n_tokens = regexp_count(sanitize_text(mixture.text_column), lit(WORD_PATTERN))
    token_counts = docs.select(
        *columns, *_sampling_keys(mixture), n_tokens.cast("bigint").alias("n_tokens")
    )
    return materialize(token_counts, "token-counts").filter(col("n_tokens") > 0)


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the weight entropy, unnormalized weight sum and maximum upsampling factor, sorted by exponent."""
    source_tokens = col("source_tokens")
    exponent = col("exponent")
    weight_sum = F.sum(F.pow(source_tokens, exponent))
    stats = (
        sources.withColumn("exponent", explode(lit(exponents)))
        .groupBy(exponent)
        .agg(
            (
                log(weight_sum)
                - F.sum(F.pow(source_tokens, exponent) * exponent * log(source_tokens))
                / weight_sum
            ).alias("entropy"),
            weight_sum.alias("total"),
            (
                F.max(F.pow(source_tokens, exponent - 1))
                * F.sum(source_tokens)
                / weight_sum
            ).alias("boost"),
            F.sum(source_tokens).alias("corpus_tokens"),
        )
    )
    return sorted(stats.collect())


def _bisect_exponent(sources: DataFrame, mixture: MixtureConfig) -> Row:
    """Return stats for the largest exponent that meets the target entropy, raised if needed to satisfy `max_epochs`.

    Entropy and repetition both decrease as the exponent increases, so one bisection handles both constraints.
    """

    def exceeds_max_epochs(point: Row) -> bool:
        return point.boost * mixture.budget > mixture.max_epochs + _ROUNDING_TOLERANCE

    low, high, target_entropy = 0.0, 1.0, None
    for _ in range(_BISECTION_JOBS):
        points = _evaluate_exponents(
            sources,
            [low + (high - low) * step / _MIDPOINTS for step in range(_MIDPOINTS + 1)],
        )
        if not points:
            return Row(exponent=1.0, total=1.0, corpus_tokens=0)
        if target_entropy is None:
            target_entropy = (
                points[-1].entropy
                + mixture.evenness * (points[0].entropy - points[-1].entropy)
                - _ROUNDING_TOLERANCE
            )
        low_index = max(
            (
                i
                for i, point in enumerate(points)
                if point.entropy >= target_entropy or exceeds_max_epochs(point)
            ),
            default=0,
        )
        if low_index == _MIDPOINTS:
            return points[low_index]
        low, high = points[low_index].exponent, points[low_index + 1].exponent
    return (
        points[low_index + 1]
        if exceeds_max_epochs(points[low_index])
        else points[low_index]
    )


def _build_sampling_plan(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's weight, quota, full_epochs and partial-epoch cutoff (last_block and last_rank)."""
    with scratch_space(token_counts.sparkSession, "mixing") as store:
        source_totals = store(
            token_counts.groupBy("source_key").agg(
                F.sum("n_tokens").alias("source_tokens")
            )
        )
        solution = _bisect_exponent(source_totals, mixture)
        weight = F.pow("source_tokens", lit(solution.exponent)) / solution.total
        quota = F.round(weight * (mixture.budget * solution.corpus_tokens)).cast(
            "bigint"
        )
        sources = source_totals.withColumns(
            {
                "exponent": lit(solution.exponent),
                "weight": weight,
                "quota": quota,
                "full_epochs": integer_divide(quota, col("source_tokens")),
                "remainder": quota % col("source_tokens"),
                "blocks": ceil(col("source_tokens") / mixture.block_tokens),
            }
        )
        partial_epoch_order = _block_order(col("full_epochs"), mixture)
        doc_blocks = lookup_join(token_counts, sources, "source_key").withColumn(
            "block", partial_epoch_order
        )

        # A large source has too many blocks for one task, so compute the running sum over sorted ranges.
        blocks = store(
            doc_blocks.groupBy("source_key", "remainder", "block").agg(
                F.sum("n_tokens").alias("tokens")
            )
        )
        remaining_quota = col("remainder") - col("tokens_before")
        last_blocks = store(
            with_running_aggregates(
                blocks, [col("block")], ["source_key"], sums=["tokens"]
            )
            .filter((remaining_quota > 0) & (remaining_quota <= col("tokens")))
            .select(
                "source_key",
                col("block").alias("last_block"),
                remaining_quota.alias("room"),
            )
        )
        running_tokens = F.sum("tokens").over(
            Window.partitionBy("source_key").orderBy("rank")
        )
        last_ranks = (
            lookup_join(doc_blocks, last_blocks, "source_key", raw_facts=token_counts)
            .filter(col("block") == col("last_block"))
            .groupBy("source_key", "last_block", "room", "rank")
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn(
                "taken",
                when(running_tokens - col("tokens") / 2 <= col("room"), col("rank")),
            )
            .groupBy("source_key", "last_block")
            .agg(F.max("taken").alias("last_rank"))
        )
        return materialize(
            sources.join(last_ranks, "source_key", "left"), "mixing-plan"
        )


def _sample_by_plan(
    df: DataFrame, plan: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Emit each row once per epoch that samples it, based only on its rank and its source's plan."""
    block = _block_order(col("full_epochs"), mixture)
    last_block = col("last_block")
    in_partial_epoch = (block < last_block) | (
        (block == last_block) & (col("rank") <= col("last_rank"))
    )
    n_epochs = col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    with_plan = lookup_join(df, plan, "source_key")
    return with_plan.withColumn(
        "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
    )
