"""Test secret patterns, network gradients and model accuracy on held-out findings.

All credentials in this file are fake.
"""

import hashlib

import numpy as np
import pytest

from skytally.llm.queries import run_secret_findings
from skytally.llm.secret_examples import generate_findings
from skytally.llm.secret_network import Finding, Network, windows
from skytally.llm.secret_scan import (
    fit_secret_model,
    find_pattern_spans,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP234567"
TOKEN = "q7Zr2LxV9mKc4TnB8wYd1HsF6gJp"


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(documents(spark, [(n, prose(n, 40)) for n in range(200)]))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 Token" = "{HEX_SECRET}"', [("assign", 2, 44), ("hex", 12, 44)]),
        ("APIKEY:12345678 api_key=1234567", [("assign", 0, 15)]),
        ("secret=token=abc passwd\t=12345678", [("assign", 0, 16)]),
        ("token=secret:12345678", []),
        ("ſecret=12345678 to\u212aen=12345678", []),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:-1]}", [("access", 1, 17)]),
        (
            f"{HEX_SECRET[1:]} {HEX_SECRET.upper()} g{HEX_SECRET}{HEX_SECRET}",
            [("hex", 66, 130)],
        ),
    ],
)
def test_finds_pattern_spans(text, expected):
    assert [span[:3] for span in find_pattern_spans(text)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = Network.untrained(rng).weights
    network = Network(
        {name: values.astype(float) for name, values in initial_weights.items()}
    )
    findings = [Finding("key=", TOKEN, " "), Finding("id ", HEX_SECRET, "")]
    labels = np.array([1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = Network(
            network.weights | {name: network.weights[name] + delta}
        ).log_odds(findings)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(windows(findings)[0], labels).items():
        step = rng.normal(size=gradient.shape) * 1e-7
        finite_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert finite_diff == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-15
        )


def test_recall_and_calibration_on_held_out_findings(model):
    findings, labels = zip(
        *generate_findings([prose(n, 40) for n in range(500, 600)], 4000, 7)
    )
    probabilities = model.probabilities(findings)
    is_secret = np.array(labels)
    flagged = probabilities >= model.threshold
    assert model.recall >= 0.98
    assert flagged[is_secret].mean() > 0.96 and is_secret[flagged].mean() > 0.96
    assert abs(probabilities.mean() - is_secret.mean()) < 0.02


def test_model_detects_secrets_missed_by_patterns(model):
    secrets = {
        f"send it with ghp_{TOKEN} please": f"ghp_{TOKEN}",
        f"Authorization: Bearer {TOKEN}\n": TOKEN,
        "use postgres://admin:Xk3#vQ9z!mT2@db.example.com now": "Xk3#vQ9z!mT2",
        f"signing_key = '{HEX_SECRET.upper()}' ": HEX_SECRET.upper(),
        f"private_key: {TOKEN * 9} ": TOKEN * 9,
    }
    for (text, secret), spans in zip(secrets.items(), model.scan(list(secrets))):
        assert secret in [
            text[span.start : span.end] for span in spans if span.kind == "model"
        ]
    benign_texts = [
        f"checksum = '{HEX_SECRET.upper()}' ",
        "call getDefaultRequestHandler or see /service/config/index/12.html",
        "order 4068516892505468 went to kalomitu.78@mail3.example.com",
        "api_key = ${API_KEY}",
    ]
    assert model.scan(benign_texts) == [[]] * len(benign_texts)


def test_model_learns_custom_pattern_from_triaged_findings(spark, no_documents):
    values = [f"{n * 7919 % 10**6:06}-{n * 104729 % 10**6:06}" for n in range(400)]
    rows = [
        ("door: " if n % 2 else "room: ", v, None, n % 2 == 1)
        for n, v in enumerate(values)
    ]
    schema = "before string, value string, after string, is_secret boolean"
    triaged_df = frame(spark, [*rows, (None, None, None, None)], schema)
    custom_model = train_secret_model(no_documents, triaged_df, generated=0, steps=100)
    unseen_findings = [
        Finding(before, "555123-777456", "") for before in ("door: ", "room: ")
    ]
    door_prob, room_prob = custom_model.probabilities(unseen_findings)
    assert room_prob < 0.1 and door_prob > 0.9


def test_rejects_single_class_training_data():
    with pytest.raises(ValueError, match="Too few"):
        fit_secret_model([(Finding("", TOKEN, ""), True)] * 50, min_recall=0.9, steps=1)


def test_redaction_merges_overlapping_spans_and_handles_long_text(spark, model):
    rows = [
        (1, f'é token = "{HEX_SECRET}" and {ACCESS_KEY}'),
        (2, f"{LONG_TEXT} {HEX_SECRET}"),
        (3, HEX_SECRET),
        (4, None),
    ]
    expected = [(1, 'é token = "[hidden]" and [hidden]'), (2, f"{LONG_TEXT} [hidden]")]
    expected += [(3, "[hidden]"), (4, None)]
    redacted_df = redact_secrets(documents(spark, rows), model)
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_reports_full_assignment_but_redacts_only_value(spark, model):
    text = f"😀 db_PassWord' : '{ACCESS_KEY}' or apikey=12345678"
    docs = documents(spark, [(1, text)])
    spans = [
        span
        for span in scan_secrets(docs, model).first().secrets
        if span.kind != "model"
    ]
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("assign", f"PassWord' : '{ACCESS_KEY}"),
        ("access", ACCESS_KEY),
        ("assign", "apikey=12345678"),
    ]
    assert [span.value_offset for span in spans] == [13, 0, 7]
    expected = "😀 db_PassWord' : '[hidden]' or apikey=[hidden]"
    assert redact_secrets(docs, model).first().text == expected


def test_edge_case_rows_and_empty_table(odd_documents, no_documents, model):
    scanned_df = scan_secrets(odd_documents, model).select("doc_id", "secrets")
    assert_same_rows(scanned_df, [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS])
    assert_same_rows(redact_secrets(odd_documents, model), odd_documents)
    assert scan_secrets(no_documents, model).collect() == []


def test_query_orders_spans_by_start_and_kind(spark, tmp_path):
    rows = [(1, f"{ACCESS_KEY} token={HEX_SECRET} Bearer {TOKEN} "), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "access:0:16,assign:17:55,hex:23:55"
    expected = [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},model:63:91",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert_same_rows(run_secret_findings(spark, str(tmp_path)), expected)
