"""Tests that operators return the same results when every input task fails partway through and is retried."""

import pytest
from pyspark import TaskContext

from tallybook.llm.conversation_repair import repair_conversations, repaired_turns
from tallybook.llm.credentials import mask_secrets
from tallybook.llm.mixing import mixing_schedule
from tallybook.llm.near_duplicates import near_duplicate_groups
from tallybook.llm.queries import SHARD_TOKENIZER_FILE
from tallybook.llm.text_encoder import TextEncoder
from tallybook.llm.token_shards import read_documents, write_token_shards
from tallybook.storage import create_scratch_folder
from tests.llm.corpus import documents, replace_words, make_unique_words
from tests.support import assert_rows_equal


def inject_transient_failure(df):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def through_shards(docs):
    path = f"{create_scratch_folder(docs.sparkSession, 'trial')}/shards"
    write_token_shards(
        docs, path, TextEncoder.from_file(SHARD_TOKENIZER_FILE, end_id=1)
    )
    return read_documents(docs.sparkSession, path)


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, mask_secrets, mixing_schedule, through_shards]
)
def test_task_retries_do_not_change_results(spark, operator):
    # The password is fake.
    texts = [
        [*replace_words(make_unique_words(i % 9, 90), {i}), "password=k9Vq2xTz71"]
        for i in range(60)
    ]
    docs = documents(spark, texts, ["large", "large", "small"] * 20)
    assert_rows_equal(operator(inject_transient_failure(docs)), operator(docs))


def test_task_retries_do_not_change_segmented_conversation_repair(spark):
    # The chat turns are synthetic.
    records = [
        (1, turn, ["user", "assistant"][turn % 3 % 2], f"Line {turn % 50}.")
        for turn in range(70)
    ]
    turns_df = spark.createDataFrame(
        records, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(2)
    retried_df = repair_conversations(
        inject_transient_failure(turns_df), segment_turns=16
    )
    assert_rows_equal(
        repaired_turns(retried_df), repaired_turns(repair_conversations(turns_df))
    )
