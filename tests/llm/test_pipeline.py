"""Test the pipeline on a corpus with one targeted case per stage, plus edge-case rows."""

import pytest

import corpus_pipeline
from skytally.operators.pinning import checkpoint_state
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import ids_of, sequence_sizes
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

BENCHMARK_ITEM = prose(700, 30, "bb")
# Dummy credential for testing.
SECRET = "0123456789abcdef" * 2

CLEAN_ROWS = [
    (100 + n, prose(100 + n, 120, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 8)
]
NO_LANGUAGE_ROW = (200, "12 34 -- 56", "aa")
NEAR_DUPLICATE_ROW = (201, replace_random_words(CLEAN_ROWS[0][1], 1, seed=0), "aa")
CONTAMINATED_ROW = (202, f"{prose(202, 90, 'bb')} {BENCHMARK_ITEM}", "bb")
SECRET_ROW = (203, f"{prose(203, 90)} token={SECRET}", "aa")


def write_tables(spark, data_dir, rows) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    items = frame(spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_applies_expected_changes_and_preserves_schema(spark, tmp_path):
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] != -7]
    rows = [
        *CLEAN_ROWS,
        *edge_cases,
        NO_LANGUAGE_ROW,
        NEAR_DUPLICATE_ROW,
        CONTAMINATED_ROW,
        SECRET_ROW,
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    redacted_row = (203, SECRET_ROW[1].replace(SECRET, "[hidden]"))
    changes = [
        ([NO_LANGUAGE_ROW, (2, None), (3, ""), (4, " \t\n "), (None, None)], []),
        ([NEAR_DUPLICATE_ROW, EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[6]], []),
        ([CONTAMINATED_ROW], []),
        ([SECRET_ROW], [redacted_row]),
    ]
    docs = original_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = [row[:2] for row in rows]
    for (_, stage), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], changes, strict=True
    ):
        docs = checkpoint_state(stage(spark, docs, data_dir)).frame
        for row in removed:
            expected.remove(row[:2])
        expected += added
        assert docs.dtypes == original_docs.dtypes
        assert_same_rows(
            docs.select("doc_id", "text", "n_chars"),
            [(*r, len(r[1])) for r in expected],
        )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    token_counts = [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ]
    assert_same_rows(token_counts, [(key, len(ids_of(text))) for key, text in expected])
    assert sum(sequence_sizes(pieces, 4096)) == sum(
        tokens for _, tokens in token_counts
    )


@pytest.mark.parametrize(
    "rows",
    [[*CLEAN_ROWS, NO_LANGUAGE_ROW, NEAR_DUPLICATE_ROW, CONTAMINATED_ROW], []],
    ids=["some", "none"],
)
def test_run_packs_exactly_the_clean_documents(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert_same_rows(
        packed.select("doc_id"), [row[:1] for row in rows if row in CLEAN_ROWS]
    )
