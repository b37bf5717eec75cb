"""Test that results are independent of task retries, row order and the census fan-in setting."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skytally.llm.census import FAN_IN_SETTING
from skytally.llm.chunk_dedup import remove_repeated_chunks
from skytally.llm.decontamination import find_benchmark_leaks
from skytally.llm.jaccard_join import jaccard_components
from skytally.llm.packing import pack_documents
from skytally.llm.queries import PACKING_TOKENIZER
from skytally.llm.suffix_dedup import remove_repeated_passages
from skytally.session import changed_settings
from tests.llm.samples import documents, replace_random_words, prose
from tests.support.frames import frame

PASSAGE = prose(500, 60)
ROWS = [
    *((doc_id, prose(doc_id, 80)) for doc_id in range(10)),
    *((doc_id, f"{prose(doc_id, 40)} {PASSAGE}") for doc_id in range(10, 20)),
    *(
        (doc_id, replace_random_words(prose(doc_id % 3, 80), doc_id % 2, doc_id))
        for doc_id in range(20, 30)
    ),
]


def with_failing_first_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted all batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return df.mapInArrow(fail_first_attempt, df.schema)


def find_passage(docs: DataFrame) -> DataFrame:
    benchmark_df = frame(docs.sparkSession, [(1, PASSAGE)], "item_id long, text string")
    return find_benchmark_leaks(docs, benchmark_df)


def pack_short_sequences(docs: DataFrame) -> DataFrame:
    return pack_documents(docs, PACKING_TOKENIZER, end_id=2, capacity=128)


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_passages,
        remove_repeated_chunks,
        jaccard_components,
        find_passage,
        pack_short_sequences,
    ],
)
def test_results_are_independent_of_retries_row_order_and_fan_in(spark, operator):
    expected = operator(documents(spark, ROWS)).collect()
    with changed_settings(spark, {FAN_IN_SETTING: 2}):
        actual = operator(
            with_failing_first_attempts(documents(spark, ROWS[::-1]))
        ).collect()
    assert len(expected) >= len(ROWS)
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
