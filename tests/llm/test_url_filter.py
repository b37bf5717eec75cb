"""Test URL rules, language model scores against a reference, and accuracy on unseen hosts."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from skytally.llm.calibration import Calibration, fit_calibration, sigmoid
from skytally.llm.queries import URL_RULES, run_url_verdicts
from skytally.llm.url_filter import apply_rules, filter_urls, train_url_model
from tests.llm.samples import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

# The hosts and their labels are synthetic.
HOST_WORDS = {
    "allow": ("library", "museum", "science", "history", "college", "journal"),
    "block": ("casino", "jackpot", "pills", "bets", "free-win", "777"),
}

URL_RULE_CASES = [
    ("https://a.NET/x?y#z", "a.net", "/x", "net/", "block"),
    (
        "http://www.example.net/en/1",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://example.com/de/#a/b", "example.com", "/de/", "example.com/de/", "block"),
    ("x://org/fr/://net/", "org", "/fr/://net/", "org/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("http://a.net?q=/x", "a.net", "", None, None),
    ("http://internet/", "internet", "/", None, None),
    ("http://ÉX.net:80/\n", "Éx.net:80", "/\n", None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def labelled_urls(count: int, seed: int) -> list[tuple[str, str]]:
    rng, rows = Random(seed), []
    for verdict in rng.choices(list(HOST_WORDS), [4, 1], k=count):
        host = "".join(rng.sample(HOST_WORDS[verdict], 2)) + str(seed)
        rows.append((f"https://{host}.example.com/{rng.randrange(9999)}", verdict))
    return rows


def mean_log_probability(url: str, train_urls: list[str], order: int) -> float:
    def ngrams(text: str) -> list[str]:
        return [
            ("^" * order + text + "^")[i : i + order + 1] for i in range(len(text) + 1)
        ]

    train_ngrams = [ngram for text in train_urls for ngram in ngrams(text)]
    log_probs = []
    for ngram in ngrams(url):
        prob = 1 / 257
        for start in range(order, -1, -1):
            counts = Counter(
                other[-1]
                for other in train_ngrams
                if other[start:-1] == ngram[start:-1]
            )
            if counts:
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_probs.append(np.log(prob))
    return np.mean(log_probs)


def test_applies_url_rules(spark):
    pages_df = frame(spark, [row[:1] for row in URL_RULE_CASES], "url string")
    assert_same_rows(apply_rules(pages_df, URL_RULES), URL_RULE_CASES)


def test_scores_match_witten_bell_reference(spark, either_size):
    allowed = ["abab.x/", "abc.x/1", "abab.x/"]
    blocked = ["bad.x/", "ba.y/11"]
    rows = [(f"h://{u}", "allow") for u in allowed] + [
        (f"h://{u}", "block") for u in blocked
    ]
    model = train_url_model(
        frame(spark, rows, "url string, verdict string"), order=3, held_out=0
    )
    urls = ["abab.x/", "bad.y/2", "", "zzz", "bad.y/2"]
    scores = [
        mean_log_probability(u, blocked, 3) - mean_log_probability(u, allowed, 3)
        for u in urls
    ]
    expected = [
        (f"h://{u}" if u else None, float(score)) for u, score in zip(urls, scores)
    ]
    pages_df = with_conflicting_columns(
        frame(spark, [row[:1] for row in expected], "url string")
    )
    assert_same_rows(filter_urls(pages_df, {}, model).select("url", "score"), expected)


def test_model_retains_all_ngrams(spark):
    rows = labelled_urls(400, seed=3)
    model = train_url_model(
        frame(spark, rows, "url string, verdict string"), held_out=0
    )
    padded_urls = [f"^^^^^{url.removeprefix('https://')}^" for url, _ in rows]
    end_offsets = [
        (text, end) for text in padded_urls for end in range(6, len(text) + 1)
    ]
    ngrams = {
        text[end - size : end] for text, end in end_offsets for size in range(1, 7)
    }
    assert model.counts.table.rows == len(ngrams)


def test_broadcast_and_non_broadcast_verdicts_match(spark):
    train_df = frame(spark, labelled_urls(300, seed=1), "url string, verdict string")
    model = train_url_model(train_df, order=6)
    table = replace(model.counts.table, small=False)
    large_model = replace(model, counts=replace(model.counts, table=table))
    urls = [row[:1] for row in labelled_urls(50, seed=2) + URL_RULE_CASES * 2]
    pages_df = frame(spark, [("http://a.org/" + "é語" * 60_000,), *urls], "url string")
    expected = list(map(tuple, filter_urls(pages_df, URL_RULES, model).collect()))
    assert_same_rows(filter_urls(pages_df, URL_RULES, large_model), expected)
    assert (
        filter_urls(pages_df.filter("url = 'none'"), URL_RULES, large_model).collect()
        == []
    )


def test_model_generalizes_to_unseen_hosts(spark):
    train_df = frame(spark, labelled_urls(1500, seed=1), "url string, verdict string")
    test_df = frame(spark, labelled_urls(300, seed=2), "url string, truth string")
    results = filter_urls(test_df, {}, train_url_model(train_df)).collect()
    assert np.mean([row.verdict == row.truth for row in results]) > 0.98


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=50_000)
    labels = rng.random(len(scores)) < sigmoid(3 * scores - 1)
    assert fit_calibration(scores, labels) == pytest.approx((3, -1), abs=0.1)
    assert fit_calibration(scores, scores > 99) == Calibration()


def test_edge_case_rows_get_verdicts_and_rules_override_model(spark):
    rows = [(row[0], row[4]) for row in URL_RULE_CASES * 2] + [
        ("http://a.org/" + "x" * 400_000, None)
    ]
    pages_df = with_conflicting_columns(frame(spark, rows, "url string, ruled string"))
    results = filter_urls(
        pages_df.withColumn("host", pages_df.url), URL_RULES
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.verdict == (
            row.ruled or ("block" if row.block_probability > 0.9 else "allow")
        )


def test_falls_back_to_rules_with_single_class_training_data(spark):
    pages_df = frame(spark, [("http://a.net/",), ("http://a.nets/",)], "url string")
    expected = [("a.net", "block", 0.0), ("a.nets", "allow", 0.0)]
    assert_same_rows(
        filter_urls(pages_df, URL_RULES).select("host", "verdict", "score"), expected
    )


def test_empty_table(spark):
    assert filter_urls(frame(spark, [], "url string"), URL_RULES).collect() == []


def test_query_classifies_every_page(spark, sample_dir):
    verdicts = run_url_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert all(row.verdict == URL_RULES[row.rule] for row in verdicts if row.rule)
    assert {row.verdict for row in verdicts} == {"allow", "block"}
