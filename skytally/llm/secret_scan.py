"""Detect and redact credentials in documents.

Three regex patterns detect the obvious cases. Any other assigned value, URL password or
random-looking token is a candidate, which a character-level network classifies using its
surrounding context. Scores are calibrated on held-out findings. The decision threshold is 0.5,
lowered if needed to reach a target recall on the held-out secrets.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.calibration import Calibration, fit_calibration
from skytally.llm.corpus import with_batch_columns, draw, text_or_empty
from skytally.llm.secret_examples import generate_findings
from skytally.llm.secret_network import AFTER, BEFORE, Finding, Network, train_network

MODEL = "model"

# Secret kind -> (regex whose first group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
KINDS = [*PATTERNS, MODEL]

_ASSIGNED_VALUE = re.compile(r"""[:=](?!//) *["']?([!#-&(-+\--9<>-~]{8,}=*)""")
_URL_PASSWORD = re.compile(r"://[^\s:/@]*:([^\s/@]+)@")
_LONG_TOKEN = re.compile(r"[\w+/][\w+/.-]{14,}[\w+/]=*", re.ASCII)
_DIGIT_OR_CAMEL_CASE = re.compile(r"[0-9]|[a-z][A-Z]")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "value_offset": pa.int64(),
    }
)
_SECRETS_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: long, end: long, probability: double, value_offset: long>>"
)


class Span(NamedTuple):
    """A detected secret at code points [`start`, `end`). Only model spans have a probability.

    An assignment span starts at the variable name; `value_offset` is the secret's offset within it.
    """

    kind: str
    start: int
    end: int
    probability: float | None = None
    value_offset: int = 0

    @property
    def value(self) -> tuple[int, int]:
        """The start and end offsets of the secret value."""
        return self.start + self.value_offset, self.end


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum length."""
    return [
        Span(kind, *match.span(), value_offset=match.start(1) - match.start())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


def find_candidate_spans(
    text: str, known_spans: Sequence[Span] = ()
) -> Iterator[tuple[int, int]]:
    """Yield the offsets of candidate secrets, skipping those inside the value of a known span."""
    candidates = {
        match.span(1)
        for pattern in (_ASSIGNED_VALUE, _URL_PASSWORD)
        for match in pattern.finditer(text)
    }
    candidates |= {
        match.span()
        for match in _LONG_TOKEN.finditer(text)
        if _DIGIT_OR_CAMEL_CASE.search(match[0])
    }
    known_ranges = sorted(span.value for span in known_spans)
    max_ends = [0, *accumulate((end for _, end in known_ranges), max)]
    for start, end in sorted(candidates):
        if max_ends[bisect_right(known_ranges, (start, len(text)))] < end:
            yield start, end


@dataclass(frozen=True)
class SecretModel:
    """A calibrated classifier with its decision threshold and held-out recall and precision."""

    network: Network
    calibration: Calibration
    threshold: float
    recall: float
    precision: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret."""
        return self.calibration(self.network.log_odds(findings))

    def scan(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's secret spans, sorted by start offset and then by `KINDS` order."""
        spans_by_text = [find_pattern_spans(text) for text in texts]
        candidates, findings = [], []
        for spans, text in zip(spans_by_text, texts):
            for start, end in find_candidate_spans(text, spans):
                candidates.append((spans, start, end))
                before = text[max(0, start - BEFORE) : start]
                findings.append(
                    Finding(before, text[start:end], text[end : end + AFTER])
                )
        for (spans, start, end), probability in zip(
            candidates, self.probabilities(findings).tolist()
        ):
            if probability >= self.threshold:
                spans.append(Span(MODEL, start, end, probability))
        return [
            sorted(text_spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))
            for text_spans in spans_by_text
        ]


def fit_secret_model(
    examples: Sequence[tuple[Finding, bool]],
    min_recall: float,
    steps: int,
    seed: int = 0,
) -> SecretModel:
    """Train on 70% of the examples, calibrate on 15%, and set the threshold on the other 15%."""
    indices = np.random.default_rng(seed).permutation(len(examples))
    splits = np.split(indices, [int(0.7 * len(indices)), int(0.85 * len(indices))])
    train_set, calibration_set, validation_set = (
        (
            [examples[i][0] for i in split],
            np.array([examples[i][1] for i in split], bool),
        )
        for split in splits
    )
    if any(
        labels.all() or not labels.any()
        for _, labels in (train_set, calibration_set, validation_set)
    ):
        raise ValueError("Too few secrets or too few harmless findings to learn from.")
    network = train_network(*train_set, steps, seed)
    calibration = fit_calibration(
        network.log_odds(calibration_set[0]), calibration_set[1]
    )
    probabilities = calibration(network.log_odds(validation_set[0]))
    is_secret = validation_set[1]
    threshold = min(
        0.5,
        float(np.quantile(probabilities[is_secret], 1 - min_recall, method="lower")),
    )
    is_flagged = probabilities >= threshold
    recall = float(is_flagged[is_secret].mean())
    precision = float(is_secret[is_flagged].mean())
    return SecretModel(network, calibration, threshold, recall, precision)


def _sample_prose(documents: DataFrame, sample_size: int, seed: int) -> list[str]:
    """Sample about `sample_size` documents and return the last 200 characters of each."""
    fraction = sample_size / max(documents.count(), 1)
    sampled_df = documents.filter(draw(text_or_empty(), seed=seed) < fraction)
    endings_df = sampled_df.select(
        F.right(text_or_empty(), F.lit(200)).alias("ending")
    ).distinct()
    return [
        row.ending
        for row in endings_df.orderBy(F.xxhash64("ending")).limit(sample_size).collect()
    ]


def train_secret_model(
    documents: DataFrame,
    triaged: DataFrame | None = None,
    generated: int = 24_000,
    max_triaged: int = 50_000,
    min_recall: float = 0.98,
    steps: int = 900,
    seed: int = 0,
) -> SecretModel:
    """Train a model on labelled findings, with a threshold that achieves `min_recall`.

    The dataset combines a sample of at most `max_triaged` rows from `triaged` (`before`, `value`,
    `after`, `is_secret`; rows with a null value or label are skipped) with `generated` synthetic
    findings embedded in prose sampled from the documents. These two limits bound training memory.
    """
    examples = generate_findings(
        _sample_prose(documents, generated // 10, seed), generated, seed
    )
    if triaged is not None:
        findings_df = triaged.select(*Finding._fields, "is_secret").fillna(
            "", ["before", "after"]
        )
        randomized_df = (
            findings_df.dropna()
            .distinct()
            .orderBy(draw(*findings_df.columns, seed=seed))
        )
        examples += [
            (Finding(*row[:3]), row[3])
            for row in randomized_df.limit(max_triaged).collect()
        ]
    return fit_secret_model(examples, min_recall, steps, seed)


def scan_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add a `secrets` column with a `Span` struct for each secret detected in the full text.

    Offsets are in code points, end exclusive. Spans may overlap and are sorted by start, then by
    `KINDS` order. Null text yields no spans. Every row is scanned, including duplicates and
    regardless of id. An existing `secrets` column is overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array) -> dict:
        return {
            "secrets": pa.array(
                broadcast_model.value.scan(texts.to_pylist()), pa.list_(_SPAN_TYPE)
            )
        }

    return with_batch_columns(documents, text_or_empty(), scan_batch, _SECRETS_SCHEMA)


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(span.value for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    documents: DataFrame, model: SecretModel, mask: str = "[hidden]"
) -> DataFrame:
    """Replace the secrets that `scan_secrets` detects with `mask`, keeping all rows and columns.

    Overlapping or adjacent secrets share one mask, and assignments keep their variable name. Text
    without secrets, including null text, is unchanged and is not serialized back from Python.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def redact_batch(batch: pa.Array) -> dict:
        texts = batch.to_pylist()
        scan_results = zip(texts, broadcast_model.value.scan(texts))
        redacted_texts = [
            _mask_spans(text, spans, mask) if spans else None
            for text, spans in scan_results
        ]
        return {"changed": pa.array(redacted_texts, pa.string())}

    nested_df = documents.select(F.struct("*").alias("original"), "text")
    scanned_df = with_batch_columns(
        nested_df, text_or_empty(), redact_batch, "changed string"
    )
    redacted_row = F.col("original").withField("text", F.coalesce("changed", "text"))
    return scanned_df.select(redacted_row.alias("row")).select("row.*")
