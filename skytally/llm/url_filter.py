"""Classify URLs with allow/block rules, falling back to a model when no rule matches.

Two character-level language models, one for allowed and one for blocked URLs, score each address
by its mean per-character log-likelihood ratio. A logistic calibration fitted on held-out URLs
converts the score to a block probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.calibration import Calibration, fit_calibration
from skytally.llm.corpus import draw, with_struct_fields
from skytally.llm.markov import GramCounts, with_scores
from skytally.operators.pinning import checkpoint_state

ALLOW, BLOCK = "allow", "block"

_SCORE_DIGITS = 2


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both language models, and a calibration from score to block probability."""

    counts: GramCounts
    calibration: Calibration


def _parse_host_and_path() -> tuple[Column, Column]:
    url, pattern = F.coalesce(F.col("url"), F.lit("")), "://([^/?#]*)([^?#]*)"
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, pattern, 1), uppercase, uppercase.lower())
    return host, F.regexp_extract(url, pattern, 2)


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of `url`, the longest matching `rule`, and its `verdict`.

    `rules` maps a host and path prefix, like `example.net/en/`, to `allow` or `block`. A rule
    matches its host and all subdomains; ties on length go to the rule with the longer host. A URL
    that is null or lacks `://` has an empty host and path.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    host, path = _parse_host_and_path()
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -len(rule.split("/")[0]))):
        domain, slash, prefix = rule.partition("/")
        is_match = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + prefix
        )
        match_exprs.append(F.when(is_match, F.lit([rule, rules[rule]])))
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    fields = {
        "host": host,
        "path": path,
        "rule": best_match[0],
        "verdict": best_match[1],
    }
    return with_struct_fields(
        pages, F.struct(*(value.alias(name) for name, value in fields.items()))
    )


def train_url_model(
    labelled_df: DataFrame, order: int = 5, held_out: float = 0.2
) -> UrlModel:
    """Train a model on the host and path of every `url` whose `verdict` is `allow` or `block`.

    All n-grams of up to `order` + 1 characters are counted, without sampling or pruning. A
    `held_out` fraction of the addresses is reserved for calibration, which weights both classes
    equally.
    """
    examples = checkpoint_state(
        labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
            F.concat(*_parse_host_and_path()).alias("address"),
            (F.col("verdict") == BLOCK).alias("blocked"),
        )
    )
    is_held_out = draw("address") < held_out
    ngram_counts = GramCounts.of(examples.frame.filter(~is_held_out), order)

    scored_df = with_scores(
        examples.frame.filter(is_held_out), F.col("address"), ngram_counts
    )
    bins_df = scored_df.groupBy(
        "blocked", F.round("score", _SCORE_DIGITS).alias("score")
    ).count()
    histogram = bins_df.toArrow().sort_by(
        [("blocked", "ascending"), ("score", "ascending")]
    )
    examples.release()
    is_blocked, scores, counts = (column.to_numpy() for column in histogram.columns)
    class_size = np.where(
        is_blocked, counts[is_blocked].sum(), counts[~is_blocked].sum()
    )
    weights = counts * counts.sum() / (2 * class_size)
    return UrlModel(ngram_counts, fit_calibration(scores, is_blocked, weights))


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_above: float = 0.9,
) -> DataFrame:
    """Add the `apply_rules` columns plus the model's `score` and `block_probability`.

    If no rule matches, `verdict` is `block` when the probability exceeds `block_above`, and
    `allow` otherwise.

    If `model` is omitted, one is trained on the URLs that match a rule. If either class is missing
    from those, every score is 0 and no additional URLs are blocked. Null or malformed URLs are
    scored as an empty address. Duplicate rows are each classified, and existing columns with the
    same names are overwritten.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or train_url_model(labelled_df)
    scored_df = with_scores(labelled_df, F.concat("host", "path"), model.counts)
    probability = model.calibration.of_column(F.col("score"))
    verdict = F.coalesce(
        "verdict", F.when(probability > block_above, BLOCK).otherwise(ALLOW)
    )
    return scored_df.withColumns({"block_probability": probability, "verdict": verdict})
