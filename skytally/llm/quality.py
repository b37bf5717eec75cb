"""Filter documents by similarity to a trusted sample, using only DataFrame functions.

Text is tokenized into words and runs of punctuation. Unigrams and bigrams are hashed into a fixed
number of buckets, giving one multinomial for the trusted documents and one for the whole raw
corpus. A document's score is the mean log-ratio of the two over its n-grams (Xie et al., "Data
selection for language models via importance resampling", 2023). Log-ratios are fixed-point integers
in millionths, so scores and filter decisions are independent of partitioning. Scoring is a
projection, so tokens are never shuffled.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.corpus import draw, flatten_row_structs, text_or_empty
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_state

# In Java regexes, the whitespace and punctuation classes match only ASCII.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_FIXED_POINT_SCALE = 1_000_000

# Held-out scores use bins of width 0.001, so the histogram stays small for any number of rows.
_BIN = 1000


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket trusted-to-raw log-ratios in millionths, and the minimum passing score."""

    log_ratios: list[int]
    threshold: float = -math.inf


def _hash_elements(array_col: Column | str) -> Column:
    return F.transform(array_col, lambda element: F.xxhash64(element))


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "tokens", _hash_elements(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0))
    )


def _ngram_buckets(token: Column, position: Column, n_buckets: int) -> list[Column]:
    """Return a hashed token's unigram and bigram buckets. The last token pairs with end-of-text."""
    bigram = F.xxhash64(token, F.get("tokens", position + 1))
    return [F.pmod(ngram, F.lit(n_buckets)).cast("int") for ngram in (token, bigram)]


def _quality_score(model: QualityModel) -> Column:
    # A single constant-folded literal is much faster to build than an array of literals.
    lookup = F.split(F.lit(",".join(map(str, model.log_ratios))), ",").cast(
        "array<long>"
    )

    def score_token(token: Column, position: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(
            token, position, len(model.log_ratios)
        )
        return F.get(lookup, unigram_bucket) + F.get(lookup, bigram_bucket)

    total = F.aggregate(
        F.transform("tokens", score_token),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return total / (2.0 * _FIXED_POINT_SCALE * F.greatest(F.size("tokens"), F.lit(1)))


def _compute_log_ratios(
    texts: DataFrame, n_buckets: int, smoothing: float
) -> list[int]:
    exploded = _with_tokens(texts).select(
        "*", F.posexplode("tokens").alias("place", "token")
    )
    bucket_col = F.explode(
        F.array(*_ngram_buckets(F.col("token"), F.col("place"), n_buckets))
    )
    counts = aggregate_by(
        exploded.select("target", bucket_col.alias("bucket")),
        ["bucket"],
        raw=F.count("*"),
        target=F.count_if("target"),
    ).collect()
    target_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * n_buckets
    for bucket, raw_count, target_count in counts:
        ratio = (target_count + smoothing) / (raw_count * target_fraction + smoothing)
        log_ratios[bucket] = round(_FIXED_POINT_SCALE * math.log(ratio))
    return log_ratios


def _histogram_quantile(histogram: list[tuple[int, int]], quantile: float) -> float:
    """Return the lower edge of the bin containing the given `quantile` of the scores."""
    remaining = quantile * sum(count for _, count in histogram)
    for edge, count in histogram:
        remaining -= count
        if remaining <= 0:
            return edge / _BIN
    return -math.inf


def train_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 4.0,
    held_out: float = 0.2,
    miss_rate: float = 0.01,
    margin: float = 0.25,
) -> QualityModel:
    """Fit a model from n-gram counts of all documents and of those with `doc_id` in `trusted_ids`.

    `smoothing` pseudocounts are added to each bucket's observed trusted count and to its expected
    count under the raw distribution, so rare buckets carry little weight. A `held_out` fraction of
    the trusted rows is excluded from the trusted counts and calibrates the threshold: `margin` nats
    below the token-weighted `miss_rate` quantile of their scores. With no held-out rows, every
    score passes the threshold.
    """
    trusted = checkpoint_state(
        trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    df = documents.select("doc_id", text_or_empty().alias("text"))
    is_held_out = draw("doc_id") < held_out
    is_target = F.coalesce("trusted", F.lit(False)) & ~is_held_out
    labelled = df.join(trusted.for_join(), "doc_id", "left").withColumn(
        "target", is_target
    )
    model = QualityModel(_compute_log_ratios(labelled, n_buckets, smoothing))

    validation = _with_tokens(
        df.filter(is_held_out).join(trusted.for_join(), "doc_id", "left_semi")
    )
    edge = F.floor(_quality_score(model) * _BIN).alias("edge")
    bins = aggregate_by(validation, [edge], tokens=F.sum(F.size("tokens"))).collect()
    trusted.release()
    histogram = sorted((row.edge, row.tokens) for row in bins if row.tokens)
    return replace(model, threshold=_histogram_quantile(histogram, miss_rate) - margin)


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add `repeats`: the sorted start positions of word windows that recur within the text."""

    def hash_window(word: Column, position: Column) -> Column:
        next_words = (
            F.get("hashes", position + offset) for offset in range(1, _REPEAT_WINDOW)
        )
        return F.struct(
            F.xxhash64(word, *next_words).alias("key"), position.alias("place")
        )

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_key, next_key = (
            F.get("windows", index + offset)["key"] for offset in (-1, 1)
        )
        return (entry["key"] == prev_key) | (entry["key"] == next_key)

    first_words = F.slice(
        "hashes", 1, F.greatest(F.size("hashes") - _REPEAT_WINDOW + 1, F.lit(0))
    )
    df = df.withColumn("hashes", _hash_elements("words"))
    df = df.withColumn("windows", F.sort_array(F.transform(first_words, hash_window)))
    return df.withColumn(
        "repeats", F.sort_array(F.filter("windows", is_duplicate)["place"])
    )


def _text_count_columns() -> list[Column]:
    def count_newly_covered(position: Column, index: Column) -> Column:
        return F.least(position - F.get("repeats", index - 1), F.lit(_REPEAT_WINDOW))

    covered_counts = F.transform("repeats", count_newly_covered)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(covered_counts, F.lit(0), lambda acc, x: acc + x),
    }
    return [value.cast("long").alias(name) for name, value in counts.items()]


def evaluate_quality(
    documents: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text counts, the model `score`, and the `base_failed` and `kept` flags.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines equal to an
    earlier line) and `n_repeat_words` (words covered by trigrams that occur more than once,
    compared by 64-bit hash). A text fails the base rules if it has too few words or too many in
    repeated trigrams. It is kept if it passes them and scores at least the model's threshold.

    Null text has no words and scores 0. Duplicate rows are evaluated independently, regardless of
    id. The new columns replace existing columns with the same names.
    """
    df = documents.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    words = F.array_remove(F.split("text", r"\s"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    df = _with_tokens(_with_repeats(df.withColumns({"words": words, "lines": lines})))
    # The generator blocks predicate pushdown of a caller's filter, which would repeat these steps.
    metrics = F.inline(
        F.array(F.struct(*_text_count_columns(), _quality_score(model).alias("score")))
    )
    scored = df.select("row", metrics)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("score") >= model.threshold)
    new_fields = F.struct(
        *scored.columns[1:], base_failed.alias("base_failed"), is_kept.alias("kept")
    )
    return flatten_row_structs(scored.select("row", new_fields.alias("added")))
