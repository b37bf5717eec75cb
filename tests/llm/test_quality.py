"""Test quality metrics and scores against plain Python, and verdicts against held-out labels."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from skytally.llm.quality import QualityModel, evaluate_quality, train_quality_model
from skytally.llm.queries import read_corpus_table, run_quality_verdicts
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows
from tests.support.frames import frame, get_physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = QualityModel([0])
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(words) < max(
        50, 2 * len(repeated)
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_counts_match_reference(spark):
    rng, fragments = Random(0), [*"aab😀#<|\u00a0\r\t", " ", " ", " ", "\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    words = [f"w{i}" for i in range(60)]
    texts += [" ".join(words[:count]) for count in (49, 50)]
    texts += [" ".join(words[:count] + words[:15]) for count in (44, 45)]
    result_df = evaluate_quality(documents(spark, enumerate(texts)), NEUTRAL_MODEL)
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in enumerate(texts)]
    assert [row[-1] for row in expected[-4:]] == [True, False, True, False]
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_score_is_the_mean_log_ratio_of_the_two_multinomials(spark, either_size):
    texts = {1: "a b a", 2: "a c", 3: "c c d", 4: ""}

    def ngrams(text: str) -> list:
        return [*text.split(), *zip(text.split(), [*text.split()[1:], None])]

    raw = Counter(g for t in texts.values() for g in ngrams(t))
    target = Counter(ngrams(texts[1]))
    scale = target.total() / raw.total()
    log_ratios = {
        ngram: math.log((target[ngram] + 1) / (raw[ngram] * scale + 1)) for ngram in raw
    }
    expected = {
        k: sum(map(log_ratios.get, ngrams(t))) / max(len(ngrams(t)), 1)
        for k, t in texts.items()
    }

    docs = documents(spark, texts.items())
    trusted_df = frame(spark, [(1,), (1,), (9,)], "doc_id long")
    model = train_quality_model(docs, trusted_df, smoothing=1, held_out=0)
    scores = dict(evaluate_quality(docs, model).select("doc_id", "score").collect())
    assert scores == pytest.approx(expected, abs=1e-6)


def test_score_threshold_is_inclusive(spark):
    docs = documents(spark, [(1, prose(1, 60))])
    models = [QualityModel([250_000], threshold) for threshold in (0.25, 0.2501)]
    assert [evaluate_quality(docs, model).first().kept for model in models] == [
        True,
        False,
    ]


def test_verdicts_match_held_out_labels(spark, sample_dir):
    docs, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs, labels_df.filter("quality = 1 and doc_id % 4 > 0")
    )
    result_df = evaluate_quality(docs, model).join(labels_df, "doc_id")
    positives_df = result_df.filter(
        "quality = 1 and doc_id % 4 = 0 and not base_failed"
    ).select("kept")
    assert np.mean(positives_df.collect()) > 0.97
    assert np.mean(result_df.filter("quality = 0").select("kept").collect()) < 0.1


def test_edge_case_rows(spark, odd_documents):
    trusted_df = frame(spark, [(1,), (2,), (6,), (None,)], "doc_id long")
    result_df = evaluate_quality(
        odd_documents, train_quality_model(odd_documents, trusted_df)
    )
    expected = [
        (doc_id, *expected_counts(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        result_df.filter("not (kept and base_failed)").select("doc_id", *COUNT_COLUMNS),
        expected,
    )


def test_falls_back_to_base_rules_without_trusted_documents(spark, no_documents):
    docs = documents(spark, [(1, prose(1, 60)), (2, "short")])
    model = train_quality_model(docs, no_documents)
    assert_same_rows(
        evaluate_quality(docs, model).select("doc_id", "kept"), [(1, True), (2, False)]
    )
    assert (
        evaluate_quality(
            no_documents, train_quality_model(no_documents, docs)
        ).collect()
        == []
    )


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(run_quality_verdicts(spark, sample_dir)),
    )
