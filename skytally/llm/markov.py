"""Character-level language models of accepted and rejected addresses, and their likelihood ratio.

The models are variable-order Markov chains that interpolate across all known contexts using
Witten-Bell smoothing. N-grams are never pruned, so the count table grows with the data. If its
measured size is small, it is broadcast and rows are scored without a shuffle. Otherwise it stays
distributed and the same scores are computed with joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import null_to_zero
from skytally.llm.arrays import (
    distinct,
    is_run_start,
    bounds_to_run_ids,
    slice_by_bytes,
    unpack,
)
from skytally.llm.corpus import (
    with_batch_columns,
    configure_session,
    flatten_row_structs,
    with_struct_fields,
)
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import Pinned, checkpoint_state
from skytally.session import estimate_task_count

CLASSES = ("accepted", "rejected")

# An n-gram is packed into an integer, nine bits per symbol: a byte plus one, or a boundary marker.
_BITS, _EDGE, _HIGHEST_ORDER = 9, 257, 6
_SLICE_BYTES = 256 * 1024
# Estimated shuffle row size for one address symbol.
_SYMBOL_ROW_BYTES = 56


def _extract_ngrams(
    addresses: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each symbol per context length (0 to `order`), and row bounds."""
    data, bounds = unpack(addresses)
    symbols = np.insert(data.astype(np.int64) + 1, bounds[1:], _EDGE)
    bounds = bounds + np.arange(len(bounds))
    positions = np.arange(len(symbols)) - bounds[bounds_to_run_ids(bounds)]
    ngrams = [symbols]
    for lag in range(1, order + 1):
        lagged = np.where(positions >= lag, np.roll(symbols, lag), _EDGE)
        ngrams.append(ngrams[-1] | lagged << _BITS * lag)
    return ngrams, bounds


@dataclass(frozen=True)
class GramCounts:
    """A checkpointed `table` of counts per `gram` for each of the `CLASSES`."""

    table: Pinned
    order: int

    @classmethod
    def of(cls, examples: DataFrame, order: int) -> "GramCounts":
        """Count `address` n-grams with up to `order` context symbols, by the `blocked` label."""
        if not 0 <= order <= _HIGHEST_ORDER:
            raise ValueError(f"order must lie between 0 and {_HIGHEST_ORDER}.")
        configure_session(examples.sparkSession)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for blocked in (False, True):
                    addresses = batch["address"].filter(
                        pc.equal(batch["blocked"], blocked)
                    )
                    for chunk in slice_by_bytes(addresses, _SLICE_BYTES):
                        ngrams, inverse = distinct(
                            np.concatenate(_extract_ngrams(chunk, order)[0])
                        )
                        counts = np.outer([not blocked, blocked], np.bincount(inverse))
                        yield pa.record_batch([ngrams, *counts], ["gram", *CLASSES])

        labelled = examples.select("address", "blocked")
        partial_counts = labelled.mapInArrow(
            count_ngrams, "gram long, accepted long, rejected long"
        )
        totals = {name: F.sum(name) for name in CLASSES}
        return cls(
            checkpoint_state(
                aggregate_by(partial_counts, ["gram"], **totals), **totals
            ),
            order,
        )


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[..., indices], 0)


class _MarkovChain:
    """N-gram counts and Witten-Bell smoothed probabilities for one class."""

    def __init__(self, sorted_ngrams: np.ndarray, counts: np.ndarray):
        self.grams = sorted_ngrams[counts > 0]
        self.counts = counts[counts > 0]
        run_starts = np.flatnonzero(is_run_start(self.grams >> _BITS))
        self.contexts = self.grams[run_starts] >> _BITS
        self.followers = np.add.reduceat(
            [self.counts, np.ones_like(self.counts)], run_starts, axis=1
        )

    def probabilities(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probs = np.full(len(ngrams[0]), 1 / _EDGE)
        for keys in ngrams:
            keys, inverse = distinct(keys)
            context_total, n_distinct = _lookup_or_zero(
                self.contexts, self.followers, keys >> _BITS
            )
            escape = np.maximum(n_distinct, 1)
            discounted = _lookup_or_zero(self.grams, self.counts, keys) / (
                context_total + escape
            )
            probs = (
                discounted[inverse]
                + (escape / (context_total + escape))[inverse] * probs
            )
        return probs


def _score_with_broadcast(
    rows: DataFrame, address: Column, counts: GramCounts
) -> DataFrame:
    table = counts.table.frame.toArrow().sort_by("gram")
    order = counts.order
    chains = [
        _MarkovChain(table["gram"].to_numpy(), table[name].to_numpy())
        for name in CLASSES
    ]
    broadcast_chains = rows.sparkSession.sparkContext.broadcast(chains)

    def score_batch(addresses: pa.Array) -> dict:
        (accepted, rejected), chunk_scores = broadcast_chains.value, []
        for chunk in slice_by_bytes(addresses, _SLICE_BYTES):
            ngrams, bounds = _extract_ngrams(chunk, order)
            log_ratios = np.log(
                rejected.probabilities(ngrams) / accepted.probabilities(ngrams)
            )
            chunk_scores.append(
                np.add.reduceat(log_ratios, bounds[:-1]) / np.diff(bounds)
            )
        return {"score": np.concatenate(chunk_scores)}

    return with_batch_columns(rows, address, score_batch, "score double")


def _compute_log_ratios(query_ngrams: DataFrame, counts: GramCounts) -> DataFrame:
    """Compute each full-order `gram`'s log `ratio`, interpolating from its shortest suffix up.

    Each join matches distinct n-grams to themselves or to their prefix or suffix one symbol
    shorter, so the rows per join key are bounded by the alphabet size.
    """

    def extract_suffix(length: int) -> Column:
        return F.col("gram").bitwiseAND((1 << _BITS * length) - 1)

    def interpolate(name: str) -> Column:
        escape = F.greatest(f"{name}_kinds", F.lit(1))
        backoff = F.coalesce(f"{name}_chance", F.lit(1 / _EDGE))
        prob = (null_to_zero(name) + escape * backoff) / (
            null_to_zero(f"{name}_seen") + escape
        )
        return prob.alias(f"{name}_chance")

    context = F.shiftright("gram", _BITS).alias("context")
    context_aggs = {f"{name}_seen": F.sum(name) for name in CLASSES}
    context_aggs |= {f"{name}_kinds": F.count_if(F.col(name) > 0) for name in CLASSES}
    context_stats = aggregate_by(counts.table.frame, [context], **context_aggs).hint(
        "merge"
    )
    null_probs = (
        F.lit(None).cast("double").alias(f"{name}_chance") for name in CLASSES
    )
    probs = query_ngrams.filter(F.lit(False)).select("gram", *null_probs)
    for length in range(1, counts.order + 2):
        probs = (
            query_ngrams.select(extract_suffix(length).alias("gram"))
            .distinct()
            .select("gram", context, extract_suffix(length - 1).alias("shorter"))
            .join(counts.table.for_join(), "gram", "left")
            .join(context_stats, "context", "left")
            .join(probs.withColumnRenamed("gram", "shorter"), "shorter", "left")
            .select("gram", *map(interpolate, CLASSES))
        )
    return probs.selectExpr("gram", "ln(rejected_chance / accepted_chance) as ratio")


def _score_with_joins(
    rows: DataFrame, address: Column, counts: GramCounts
) -> DataFrame:
    """Score each distinct address once, salting by address to avoid skew on frequent n-grams."""
    spark, order = rows.sparkSession, counts.order
    configure_session(spark)

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in slice_by_bytes(batch["address"], _SLICE_BYTES):
                ngrams, bounds = _extract_ngrams(chunk, order)
                digests = batch["digest"].take(row_offset + bounds_to_run_ids(bounds))
                yield pa.record_batch({"digest": digests, "gram": ngrams[-1]})
                row_offset += len(chunk)

    digest = F.unhex(F.md5(address)).alias("digest")
    addresses = checkpoint_state(
        rows.select(digest, address.alias("address")).distinct()
    )
    n_salts = estimate_task_count(spark, addresses.size * _SYMBOL_ROW_BYTES)
    ngram_rows = addresses.frame.mapInArrow(explode_ngrams, "digest binary, gram long")
    ngram_rows = ngram_rows.withColumn(
        "salt", F.pmod(F.xxhash64("digest"), F.lit(n_salts))
    )
    join_keys = checkpoint_state(ngram_rows.select("gram", "salt").distinct())
    ratios = join_keys.replaced_by(
        join_keys.frame.join(_compute_log_ratios(join_keys.frame, counts), "gram")
    )
    scored_ngrams = ngram_rows.join(ratios.for_join(), ["gram", "salt"])
    scores = addresses.replaced_by(
        aggregate_by(scored_ngrams, ["digest"], score=F.avg("ratio"))
    )
    ratios.release()
    scored = rows.select(F.struct("*").alias("row"), digest).join(
        scores.for_join(), "digest"
    )
    return flatten_row_structs(scored.select("row", F.struct("score").alias("added")))


def with_scores(rows: DataFrame, address: Column, counts: GramCounts) -> DataFrame:
    """Add `score`: the rejected/accepted log-likelihood ratio of `address`, in nats per character.

    The score is 0 unless both classes have counts. A null address is scored as an empty string.
    """
    if not all(counts.table.metrics[name] for name in CLASSES):
        return with_struct_fields(rows, F.struct(F.lit(0.0).alias("score")))
    score_fn = _score_with_broadcast if counts.table.small else _score_with_joins
    return score_fn(rows, F.coalesce(address, F.lit("")), counts)
