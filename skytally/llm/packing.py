"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into
groups of bounded size, and each group is bin-packed independently with first-fit decreasing, so
groups run in parallel and each sequence mixes documents from across the corpus.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    lengths_to_bounds,
    bounds_to_run_ids,
    pack,
    concat_ranges,
    slice_by_bytes,
)
from skytally.llm.corpus import (
    BATCH_BYTES,
    estimate_corpus_bytes,
    configure_session,
    text_or_empty,
)
from skytally.llm.tokenizing import broadcast_encoder
from skytally.operators.aggregates import aggregate_by

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin it fits in; return the bins and offsets.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so finding and updating a bin takes logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece of {max(lengths)} tokens does not fit {capacity}.")
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = []
    offsets = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it every `capacity` tokens.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and
    `ids` as little-endian uint32 values. Null or empty text yields only `end_id`. Every row counts
    as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    configure_session(documents.sparkSession)
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer, with_ids=True)

    def build_pieces(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, bounds = get_encoder().encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        doc_tokens = np.diff(bounds) + 1
        n_pieces = -(-doc_tokens // capacity)
        row = bounds_to_run_ids(lengths_to_bounds(n_pieces))
        starts = capacity * concat_ranges(0, n_pieces)
        lengths = np.minimum(doc_tokens[row] - starts, capacity)
        columns = [
            doc_ids.take(row),
            starts,
            lengths,
            doc_tokens[row],
            pack(ids, lengths_to_bounds(lengths)),
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in slice_by_bytes(batch["text"], BATCH_BYTES):
                yield build_pieces(batch["doc_id"].slice(row_offset, len(texts)), texts)
                row_offset += len(texts)

    rows = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def estimate_packing_groups(
    documents: DataFrame, group_bytes: int = 8 * 1024 * 1024
) -> int:
    """Estimate the group count at `group_bytes` of text each. Each ends in one partial sequence."""
    return max(1, math.ceil(estimate_corpus_bytes(documents) / group_bytes))


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int, seed: int = 0
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Only `length` is required. Other columns are passed through and hashed with `seed` to assign
    groups and break ties, so the packing is independent of row order. Sequence ids are unique but
    not consecutive. Existing `sequence_id` and `offset` columns are replaced.
    """
    configure_session(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = F.xxhash64(F.lit(seed), F.struct("*"))
    hashed = pieces.select(
        F.struct("*").alias("piece"), "length", row_hash.alias("ticket")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("ticket", "ascending")])
        bins, offsets = first_fit(group["length"].to_pylist(), capacity)
        sequence_ids = group["ticket"][0].as_py() % groups + groups * np.array(bins)
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        hashed.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed = hashed.groupBy(F.pmod("ticket", F.lit(groups))).applyInArrow(
        pack_group, schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Split documents with `tokenize_and_split`, then assign sequences with `pack_pieces`."""
    pieces = tokenize_and_split(documents, tokenizer, end_id, capacity)
    return pack_pieces(pieces, capacity, estimate_packing_groups(documents), seed)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, its ordered `pieces` and its padded `ids`.

    Sequences are padded to `capacity`, unless their length is already a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = aggregate_by(
        packed, ["sequence_id"], n_tokens=F.sum("length"), parts=parts
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    tokens = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        F.concat(tokens, padding).alias("ids"),
    )
