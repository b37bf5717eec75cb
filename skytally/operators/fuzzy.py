"""Exact nearest-text matching by edit distance, without comparing every pair.

Texts are joined on blocking keys that any two close texts must share, and each candidate pair is
then verified:

* Short texts use the variants produced by deleting up to `max_edits` characters (Bocek, Hunt and
  Stiller, "Fast similarity search in large dictionaries", 2007).
* Long texts, which would have too many variants, are split into `max_edits + 1` segments, at least
  one of which must match exactly (Li, Deng, Wang and Feng, "Pass-Join", 2011).

Two close texts are still close after removing a shared segment, so hot keys are split again using
the keys of the remaining text (`rest`). This bounds the candidates a probe matches on any key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics

MAX_SHORT_TEXT_LENGTH = 32
HOT_KEY_THRESHOLD = 64


def _deletion_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate one `key` per deletion variant; `shape` hashes the length and deleted positions."""
    variants = texts.selectExpr("*", "1 as cut", "length(rest) as shape")
    for _ in range(max_edits):
        # Deletion positions never decrease, and the position past the end deletes nothing.
        variants = variants.withColumn(
            "cut", F.expr("explode(sequence(cut, length(rest) + 1))")
        )
        variants = variants.withColumns(
            {
                "rest": F.expr("overlay(rest, '', cut, 1)"),
                "shape": F.xxhash64("shape", "cut"),
            }
        )
    return variants.selectExpr(
        "entry", "xxhash64(key, rest) as key", "shape", "string(null) as rest"
    )


def _segment_keys(texts: DataFrame, max_edits: int, max_shift: int) -> DataFrame:
    """Generate one `key` per segment, varying the text length and offsets by up to `max_shift`."""
    num_segments = max_edits + 1
    start = f"(size * part div {num_segments})"
    end = f"(size * (part + 1) div {num_segments})"
    segment = f"greatest({start} + shift + 1, 1), {end} - {start}"
    return (
        texts.selectExpr("*", f"explode(sequence(-{max_shift}, {max_shift})) growth")
        .selectExpr("*", "length(rest) + growth as size")
        .selectExpr("*", f"explode(sequence(0, {max_edits})) part")
        .selectExpr("*", f"explode(sequence(-{max_shift}, {max_shift})) shift")
        .filter(f"abs(shift) + abs(growth + shift) <= {max_shift}")
        .selectExpr(
            "entry",
            f"xxhash64(key, size, part, substring(rest, {segment})) as key",
            "xxhash64(rest) as shape",
            f"overlay(rest, '', {segment}) as rest",
        )
    )


def _keys(texts: DataFrame, max_edits: int, max_shift: int) -> DataFrame:
    """Generate the blocking keys for each `entry`, scoped to its parent `key`."""
    short_texts = texts.filter(F.length("rest") <= MAX_SHORT_TEXT_LENGTH + max_shift)
    long_texts = texts.filter(F.length("rest") > MAX_SHORT_TEXT_LENGTH - max_shift)
    return _deletion_keys(short_texts, max_edits).union(
        _segment_keys(long_texts, max_edits, max_shift)
    )


def generate_candidate_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    max_edits: int,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the pairs that `find_nearest_texts` verifies.

    Each row has a probe `text` and a candidate's text (`other`), `id` and `priority`.
    """
    probe_texts = probes.selectExpr("text as entry", "0L as key", "text as rest")
    candidate = F.struct("priority", "id", F.col("text").alias("other"))
    candidate_texts = aggregate_by(
        candidates, [F.col("text").alias("rest")], entry=F.min(candidate)
    )
    candidate_texts = candidate_texts.selectExpr("*", "0L as key")
    pair_dfs = []
    while True:
        probe_keys = checkpoint_with_metrics(
            _keys(probe_texts.distinct(), max_edits, max_edits).drop("shape")
        )
        matched = _keys(candidate_texts, max_edits, 0).join(
            probe_keys.for_join().select("key"), "key", "left_semi"
        )
        # Candidates with the same key and shape differ only in deleted characters, so via that key
        # they are equally far from any probe. Deduplicating them bounds the join fan-out.
        deduplicated = checkpoint_with_metrics(
            aggregate_by(matched, ["key", "shape", "rest"], entry=F.min("entry"))
        ).frame
        hot_keys = checkpoint_with_metrics(
            aggregate_by(deduplicated, ["key"], size=F.count("rest")).filter(
                F.col("size") > crowd
            )
        )
        unskewed = deduplicated.join(hot_keys.for_join(), "key", "left_anti").select(
            "key", "entry.*"
        )
        pair_dfs.append(
            unskewed.join(
                probe_keys.for_join().selectExpr("key", "entry as text"), "key"
            )
        )
        if not hot_keys.rows:
            return reduce(DataFrame.union, pair_dfs)
        probe_texts, candidate_texts = (
            side.join(hot_keys.for_join(), "key", "left_semi").select(
                "entry", "key", "rest"
            )
            for side in (probe_keys.frame, deduplicated)
        )


def find_nearest_texts(
    probes: DataFrame,
    candidates: DataFrame,
    max_edits: int,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the nearest candidate's `id` and edit `distance` in code points for each probe `text`.

    Candidates have `text`, `id` and `priority`; ties go to the lowest `priority`. Probes with no
    candidate within `max_edits` are omitted. A segment shared by more than `crowd` candidates is a
    hot key and is split further, which does not change the result.
    """
    pairs = generate_candidate_pairs(probes, candidates, max_edits, crowd)
    scored = pairs.withColumn("distance", F.levenshtein("text", "other", max_edits))
    best_match = F.min(F.struct("distance", "priority", "id"))
    nearest = aggregate_by(scored.filter("distance >= 0"), ["text"], best=best_match)
    return nearest.selectExpr("text", "best.id", "bigint(best.distance) as distance")
