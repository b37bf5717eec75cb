"""Test forward-backward against brute force, and language identification on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.crf import forward_backward
from skytally.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from skytally.llm.queries import read_corpus_table, run_document_languages
from tests.llm.samples import SYLLABLES, documents, prose
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(1000 + n, 120, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return train_language_model(
        documents(spark, [*rows, (90, None, "zz"), (91, "ka", None)])
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8])
    scores = rng.normal(size=(8, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        positions = np.arange(start, end)
        emission_scores = scores[positions, paths].sum(axis=1)
        weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, bounds, transitions)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.expected_moves(np.array([1, 3, 4, 5, 6])) == pytest.approx(
        transition_counts
    )


def test_self_transitions_score_higher_than_language_switches(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        np.diag(model.transitions).min()
        > model.transitions[~np.eye(3, dtype=bool)].max() + 1
    )


def test_labels_code_switched_text_using_context(spark, model):
    # The middle passage has an out-of-vocabulary word that can only be labelled from context.
    parts = [
        prose(1, 30),
        prose(2, 6, "bb"),
        "жж",
        prose(3, 6, "bb"),
        "42 -",
        prose(4, 17, "cc"),
    ]
    [row] = identify_languages(
        documents(spark, [(1, " ".join(parts).upper())]), model
    ).collect()
    assert row.segments == [("aa", 0, 30), ("bb", 30, 13), ("cc", 43, 17)]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5, abs=0.02))


def test_prediction_uses_full_text(spark, model):
    text = f"{prose(1, 3000)} {prose(2, 9000, 'bb')}"
    [row] = identify_languages(documents(spark, [(1, text, "aa")]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_edge_case_rows(odd_documents, model):
    rows = identify_languages(
        odd_documents.filter("doc_id is distinct from -7"), model
    ).collect()
    expected = [(1, "aa"), (5, "aa"), (6, "bb"), (6, "bb"), (None, "cc"), (8, "aa")]
    expected += [(key, "und") for key in (2, 3, 4, None)]
    assert_same_rows([(row.doc_id, row.lang_pred) for row in rows], expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.95 < row.score <= 1
        for row in rows
    )


def test_drops_texts_without_letters_or_dominant_language(spark, model):
    mixed_text = " ".join(prose(1, 20, lang) for lang in SYLLABLES)
    docs = documents(spark, [(1, prose(1, 20)), (2, "12 + 3 = ½ ²"), (3, mixed_text)])
    assert_same_rows(filter_by_language_score(docs, model), docs.filter("doc_id = 1"))


def test_untrained_model_predicts_undetermined(spark, no_documents):
    untrained_model = train_language_model(no_documents)
    assert identify_languages(no_documents, untrained_model).collect() == []
    predictions = identify_languages(documents(spark, [(1, "kalo")]), untrained_model)
    assert_same_rows(
        predictions.select("lang_pred", "score", "segments"), [("und", 0.0, [])]
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    labels = dict(docs.select("doc_id", "lang").collect())
    rows = run_document_languages(spark, sample_dir).collect()
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    relabelled_df = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(run_document_languages(spark, str(tmp_path)), rows)
