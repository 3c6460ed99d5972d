"""Queries that run each operator on its full input table with production settings.

A data directory contains documents (doc_id, text, lang, source, n_chars), labels (doc_id, toxic),
pages (page_id, url, html) and embeddings (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, length, sha2, transform, when

from tallybook.llm.approximate_search import build_graph_index, search_graph_index
from tallybook.llm.credentials import summarize_secrets
from tallybook.llm.exact_search import exact_top_k
from tallybook.llm.language_id import fit_language_model, identify_language
from tallybook.llm.main_text import extract_main_text
from tallybook.llm.minhash import SimilarityConfig
from tallybook.llm.mixing import mixing_schedule
from tallybook.llm.near_duplicates import near_duplicate_groups
from tallybook.llm.text_encoder import TextEncoder
from tallybook.llm.token_shards import read_documents, write_token_shards
from tallybook.llm.tokenization import decode_tokens, encode_documents
from tallybook.llm.toxicity import toxicity_score
from tallybook.llm.toxicity_training import fit_toxicity_model
from tallybook.llm.vocabulary import Vocabulary
from tallybook.sources.tables import table_path
from tallybook.storage import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARD_TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, 3)
    prediction = identify_language("text", fit_language_model(docs.filter(~held_out)))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by type and classification, spans, and a digest of the base spans."""
    summary = summarize_secrets(read_corpus_table(spark, data_dir, "documents"))
    base_columns = (
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        sha2("base_spans", 256).alias("base_sha256"),
    )
    return summary.select(*base_columns, "spans", "n_owned", "n_live", "n_example")


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(VOCABULARY_FILE)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(decode_tokens("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def exact_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th id, quantizing embeddings to steps of 1/256."""

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(component.cast("double") * 256)
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return exact_top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized training set with more evenly balanced sources."""
    return mixing_schedule(read_corpus_table(spark, data_dir, "documents"))


def approximate_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th id, using a graph index over all embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_graph_index(
        build_graph_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth are held out from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_shard_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token shards and read back each document's offset, token count and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/shards"
    encoder = TextEncoder.from_file(SHARD_TOKENIZER_FILE, SHARD_END_ID)
    write_token_shards(read_corpus_table(spark, data_dir, "documents"), path, encoder)
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
