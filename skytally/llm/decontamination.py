"""Detect benchmark contamination in documents using approximate string matching.

If an item is split into k + 1 pieces, at least one piece is unchanged after k edits. One pass of
an Aho-Corasick automaton finds the pieces of all items, and Myers' bit-parallel edit distance
verifies each hit. Verification is hierarchical (two pieces, then four, and so on), which rejects
most false positives early without missing a match (Navarro and Baeza-Yates, "Very fast and simple
approximate string matching", 1999). The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.corpus import configure_session, flatten_row_structs, text_or_empty
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_state

_LEAK_SCHEMA = pa.schema(
    {"digest": pa.binary(), "item_id": pa.int64(), "distance": pa.int64()}
)


def normalize_for_matching(text: str) -> str:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join(text.lower().split())


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers, 1999).

    Each column of the edit distance matrix is encoded as two bit vectors: its positive and
    negative vertical deltas.
    """
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks[character] | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


class PieceIndex:
    """An Aho-Corasick index over the pieces of normalised benchmark items."""

    def __init__(self, items: list[str], error_rate: float):
        self.items = items
        self.cuts = []
        postings_by_piece = defaultdict(list)
        for item_idx, item in enumerate(items):
            n_pieces = int(len(item) * error_rate) + 1
            bounds = [
                len(item) * piece_idx // n_pieces for piece_idx in range(n_pieces + 1)
            ]
            self.cuts.append(bounds)
            for piece_idx in range(n_pieces):
                postings_by_piece[
                    item[bounds[piece_idx] : bounds[piece_idx + 1]]
                ].append((item_idx, piece_idx))
        self.automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self.automaton.add_word(piece, postings)
        self.automaton.make_automaton()

    def _verify(
        self, item_idx: int, piece_idx: int, text: str, offset: int
    ) -> int | None:
        """Return the edit distance of an item starting near `offset`, or None if over its limit."""
        item = self.items[item_idx]
        bounds = self.cuts[item_idx]
        if offset >= 0 and text.startswith(item, offset):
            return 0
        n_pieces, width = len(bounds) - 1, 2
        while True:
            first = piece_idx // width * width
            last = min(first + width, n_pieces)
            start = bounds[first]
            end = bounds[last]
            max_edits = last - first - 1
            window = text[max(0, offset + start - max_edits) : offset + end + max_edits]
            distance = substring_distance(item[start:end], window)
            if distance > max_edits:
                return None
            if width >= n_pieces:
                return distance
            width *= 2

    def matches(self, text: str) -> dict[int, int]:
        """Return edit distances, keyed by item index, for the items found in a normalised text."""
        distances, verified = {}, set()
        for end, postings in self.automaton.iter(text) if self.items else ():
            for item_idx, piece_idx in postings:
                offset = end + 1 - self.cuts[item_idx][piece_idx + 1]
                if distances.get(item_idx) == 0 or (item_idx, offset) in verified:
                    continue
                distance = self._verify(item_idx, piece_idx, text, offset)
                if distance is not None:
                    verified.add((item_idx, offset))
                    distances[item_idx] = min(
                        distance, distances.get(item_idx, distance)
                    )
        return distances


def _iter_benchmark_blocks(
    benchmark: DataFrame, min_chars: int, block_chars: int
) -> Iterator[dict]:
    """Yield mappings of normalised text to item ids, each of about `block_chars` characters."""
    block, n_chars = defaultdict(list), 0
    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).distinct()
    for item_id, text in items_df.toLocalIterator():
        item = normalize_for_matching(text)
        if len(item) >= max(min_chars, 1):
            if block and n_chars + len(item) > block_chars:
                yield block
                block, n_chars = defaultdict(list), 0
            block[item].append(item_id)
            n_chars += len(item)
    yield block


def _scan_for_leaks(texts_df: DataFrame, block: dict, error_rate: float) -> DataFrame:
    block_bc = texts_df.sparkSession.sparkContext.broadcast(block)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PieceIndex(list(block_bc.value), error_rate)
        ids = list(block_bc.value.values())
        for batch in batches:
            leaks = [
                {"digest": digest.as_py(), "item_id": item_id, "distance": distance}
                for digest, text in zip(batch["digest"], batch["text"])
                for item_idx, distance in index.matches(
                    normalize_for_matching(text.as_py())
                ).items()
                for item_id in ids[item_idx]
            ]
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    return texts_df.mapInArrow(
        scan_partition, "digest binary, item_id long, distance long"
    )


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_item_chars: int = 20,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the `item_id` and edit `distance` of each match.

    An item matches if, after normalising case and whitespace, some substring of the text is within
    `error_rate` edits per item character. The benchmark (`item_id`, `text`) is broadcast in blocks
    of at most `block_chars` characters, and the corpus is scanned once per block.

    Items that are null or shorter than `min_item_chars` are skipped to avoid false positives.
    Items with identical text are each reported. Null text is never flagged. Document ids are not
    used, so duplicate rows and rows with a null id are checked like any other. Existing columns
    with the same names are replaced.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1.")
    configure_session(documents.sparkSession)
    digest = F.unhex(F.md5(text_or_empty())).alias("digest")
    texts_df = documents.select(digest, text_or_empty().alias("text"))
    blocks = _iter_benchmark_blocks(benchmark, min_item_chars, block_chars)
    matches_df = reduce(
        DataFrame.union,
        (_scan_for_leaks(texts_df, block, error_rate) for block in blocks),
    )
    sorted_leaks = F.sort_array(F.collect_set(F.struct("item_id", "distance")))
    leaks = checkpoint_state(aggregate_by(matches_df, ["digest"], leaks=sorted_leaks))
    result_sql = (
        "struct(leaks is not null as contaminated, coalesce(leaks, array()) as leaks)"
    )
    nested_df = documents.select(F.struct("*").alias("row"), digest)
    joined_df = nested_df.join(leaks.for_join(), "digest", "left")
    return flatten_row_structs(
        joined_df.select("row", F.expr(result_sql).alias("added"))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows flagged by `find_benchmark_leaks`, preserving the input columns."""
    nested_df = documents.select(F.struct("*").alias("original"), "text")
    flagged_df = find_benchmark_leaks(nested_df, benchmark, **match_options)
    return flagged_df.filter(~F.col("contaminated")).select("original.*")
