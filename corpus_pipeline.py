"""Pipeline that turns raw documents into a tokenized training set.

Every stage takes (spark, docs, sf_dir), where sf_dir is the data directory, and all but the last preserve the schema
of the documents table. Each stage's output is written as Parquet and read back as the next stage's input. All stages
process texts of any length without truncation, and return an empty table for empty input.

    spark-submit corpus_pipeline.py DATA_DIR FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from tallybook.llm.credentials import MASK, mask_secrets
from tallybook.llm.mixing import mix_sources
from tallybook.llm.near_duplicates import drop_near_duplicates
from tallybook.llm.queries import VOCABULARY_FILE, read_corpus_table
from tallybook.llm.tokenization import encode_documents
from tallybook.llm.toxicity import drop_toxic
from tallybook.llm.toxicity_training import fit_toxicity_model
from tallybook.llm.vocabulary import Vocabulary
from tallybook.session import build_session
from tallybook.storage import (
    register_folder_inputs,
    publish_missing,
    create_scratch_folder,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Null and empty texts are kept."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the row with the smallest id in each cluster.

    Documents with no words and rows with a null id are never treated as duplicates. Rows that share an id are
    treated as one document, keeping the maximum text value.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute n_chars for masked texts. No rows are dropped, and clean rows are unchanged."""
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return mask_secrets(docs).withColumn("n_chars", n_chars)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the input word count. Drop texts with no words."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and packed token_ids for every row, including duplicates.

    Null and empty texts produce no tokens.
    """
    return encode_documents(docs, Vocabulary.from_file(VOCABULARY_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", even_out_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final output.

    Each stage's output is published under the stage name in `folder`, which defaults to a scratch directory. An
    interrupted run resumes after the last completed stage, provided that its input is unchanged.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = folder or create_scratch_folder(spark, "corpus")
    register_folder_inputs(
        spark, folder, documents=docs, labels=read_corpus_table(spark, sf_dir, "labels")
    )
    for name, stage in STAGES:
        docs = publish_missing(
            spark, folder, {name: partial(stage, spark, docs, sf_dir)}
        )[name]
    return docs


def main() -> None:
    """Run the pipeline from the command line, and show the size of the training set."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training set."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("folder", help="where the table of each stage is published")
    args = parser.parse_args()
    encoded = run(build_session(), args.data_dir, args.folder)
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
