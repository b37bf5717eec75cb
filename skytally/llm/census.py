"""Compute the corpus-wide count and first location for every occurrence of a fingerprint.

This is a grouped count and minimum joined back to its input, for inputs with a fingerprint every
few bytes of text. One row per fingerprint would be several times the size of the corpus, so they
are shuffled as packed messages: each block pre-aggregates its keys and sends one message to each
bucket of the key space, and the buckets reply only for keys that occur at least twice.

A hot key, such as one found in a third of all documents, is sent by every block. To handle this
skew, each bucket uses tree aggregation: intermediate nodes (relays) merge the messages of a bounded
number of senders on the way up and distribute the replies on the way down. The depth of the tree
grows with the number of blocks.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    lengths_to_bounds,
    distinct,
    is_run_start,
    pack,
    run_bounds,
    unpack,
)
from skytally.llm.corpus import Block, Blocks

FAN_IN_SETTING = "spark.skytally.llm.censusFanIn"
DEFAULT_FAN_IN = 20_000

_KEYS_PER_BUCKET = 1_000_000
_MESSAGE_SCHEMA = "block long, bucket long, keys binary, counts binary, marks binary"


class Occurrences(Protocol):
    """A block's 64-bit fingerprints (`keys`) and their location markers (`marks`)."""

    keys: np.ndarray
    marks: np.ndarray


class KeyStats(NamedTuple):
    """The total count and minimum location marker for each occurrence's key."""

    counts: np.ndarray
    marks: np.ndarray


def _aggregate_stats(
    key_indices: np.ndarray, counts: np.ndarray | None, marks: np.ndarray
) -> KeyStats:
    totals = np.bincount(key_indices, counts).astype(np.int64)
    min_marks = np.full(len(totals), np.iinfo(np.int64).max)
    np.minimum.at(min_marks, key_indices, marks)
    return KeyStats(totals, min_marks)


def _pack_payload(
    bounds: np.ndarray, keys: np.ndarray, stats: KeyStats, indices: np.ndarray
) -> dict:
    return {
        "keys": pack(keys[indices], bounds),
        "counts": pack(stats.counts[indices], bounds),
        "marks": pack(stats.marks[indices], bounds),
    }


def _unpack_stats(messages: pa.Table) -> KeyStats:
    return KeyStats(*(unpack(messages[name], np.int64)[0] for name in KeyStats._fields))


def _aggregate_messages(
    messages: pa.Table, key_type: type
) -> tuple[np.ndarray, KeyStats, np.ndarray]:
    """Return the distinct keys in the messages, their aggregated stats, and the inverse indices."""
    # For this many keys, sorting is quicker than a hash table and needs a third of the memory.
    keys, key_indices = np.unique(
        unpack(messages["keys"], key_type)[0], return_inverse=True
    )
    return keys, _aggregate_stats(key_indices, *_unpack_stats(messages)), key_indices


def _build_replies(
    messages: pa.Table,
    is_duplicate: np.ndarray,
    keys: np.ndarray,
    stats: KeyStats,
    key_indices: np.ndarray,
) -> pa.Table:
    """Reply to each message that contains duplicate keys with the stats for those keys.

    `key_indices` maps each key in the messages to its entry in `keys` and `stats`.
    """
    bounds = lengths_to_bounds(is_duplicate)[
        unpack(messages["keys"], keys.dtype.type)[1]
    ]
    header = {"block": messages["block"], "bucket": messages["bucket"]}
    replies = pa.table(
        header | _pack_payload(bounds, keys, stats, key_indices[is_duplicate])
    )
    return replies.filter(np.diff(bounds) > 0)


def _tree_aggregate_and_reply(
    messages_df: DataFrame, num_senders: int, fan_in: int, key_type: type
) -> DataFrame:
    """Aggregate and reply to messages from blocks [0, `num_senders`), at most `fan_in` per group.

    Each level of the tree treats the relays below it as blocks.
    """

    def reply_from_root(messages: pa.Table) -> pa.Table:
        keys, stats, key_indices = _aggregate_messages(messages, key_type)
        return _build_replies(
            messages, (stats.counts > 1)[key_indices], keys, stats, key_indices
        )

    def merge_messages(messages: pa.Table) -> pa.Table:
        keys, stats, _ = _aggregate_messages(messages, key_type)
        header = {"block": messages["relay"][:1], "bucket": messages["bucket"][:1]}
        payload = _pack_payload(
            np.array([0, len(keys)]), keys, stats, np.arange(len(keys))
        )
        return pa.table(header | payload)

    def distribute_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
        sent_keys, reply_keys = (
            unpack(table["keys"], key_type)[0] for table in (messages, replies)
        )
        key_indices = (
            pc.index_in(pa.array(sent_keys), pa.array(reply_keys))
            .fill_null(-1)
            .to_numpy()
        )
        return _build_replies(
            messages, key_indices >= 0, reply_keys, _unpack_stats(replies), key_indices
        )

    def group_by_relay() -> GroupedData:
        routed_df = messages_df.withColumn("relay", F.expr(f"block div {fan_in}"))
        return routed_df.toDF(*routed_df.columns).groupBy("bucket", "relay")

    if num_senders <= fan_in:
        return messages_df.groupBy("bucket").applyInArrow(
            reply_from_root, _MESSAGE_SCHEMA
        )
    merged_df = group_by_relay().applyInArrow(merge_messages, _MESSAGE_SCHEMA)
    replies_df = _tree_aggregate_and_reply(
        merged_df, math.ceil(num_senders / fan_in), fan_in, key_type
    )
    return (
        group_by_relay()
        .cogroup(replies_df.groupBy("bucket", "block"))
        .applyInArrow(distribute_replies, _MESSAGE_SCHEMA)
    )


def map_blocks_with_key_stats[Found: Occurrences](
    blocks: Blocks,
    find_occurrences: Callable[[Block], Found],
    process_block: Callable[[Block, Found, KeyStats], pa.Table],
    schema: str,
    bytes_per_key: float,
    key_type: type = np.uint64,
) -> DataFrame:
    """Apply `process_block` to each block with corpus-wide stats for the keys from `find_occurrences`.

    `bytes_per_key` is the expected distance between fingerprints and is used to size the buckets.
    Setting `key_type` to `np.uint32` halves the key bytes shuffled, but about one key in four
    thousand collides and is counted together with another. Equal keys always get equal stats.
    """
    spark = blocks.rows.sparkSession
    fan_in = int(spark.conf.get(FAN_IN_SETTING, str(DEFAULT_FAN_IN)))
    if fan_in < 2:
        raise ValueError(f"{FAN_IN_SETTING} must be at least 2.")
    parallelism = spark.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism, math.ceil(blocks.size / bytes_per_key / _KEYS_PER_BUCKET)
    )

    def assign_buckets(keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * np.uint64(num_buckets) >> 32

    def build_join_keys(keys: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
        return (
            keys if key_type is np.uint64 else bucket_ids << 32 | keys.astype(key_type)
        )

    def build_messages(rows: pa.Table) -> pa.Table:
        block = Block.of(rows)
        occurrences = find_occurrences(block)
        keys, key_indices = distinct(occurrences.keys)
        sort_keys = np.sort(
            assign_buckets(keys) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        bucket_ids = (sort_keys >> 32).astype(np.int64)
        order = sort_keys.astype(np.uint32)
        bounds = run_bounds(is_run_start(bucket_ids))
        header = {
            "block": np.full(len(bounds) - 1, block.number),
            "bucket": bucket_ids[bounds[:-1]],
        }
        stats = _aggregate_stats(key_indices, None, occurrences.marks)
        return pa.table(
            header | _pack_payload(bounds, keys.astype(key_type), stats, order)
        )

    def apply_replies(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block.of(rows)
        occurrences = find_occurrences(block)
        keys, bounds = unpack(replies["keys"], key_type)
        bucket_ids = np.repeat(
            replies["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
        )
        join_keys = pa.array(
            build_join_keys(occurrences.keys, assign_buckets(occurrences.keys))
        )
        key_indices = (
            pc.index_in(join_keys, pa.array(build_join_keys(keys, bucket_ids)))
            .fill_null(-1)
            .to_numpy()
        )
        stats = KeyStats(
            np.ones(len(key_indices), np.int64), occurrences.marks.astype(np.int64)
        )
        for name, values in stats._asdict().items():
            values[key_indices >= 0] = unpack(replies[name], np.int64)[0][
                key_indices[key_indices >= 0]
            ]
        return process_block(block, occurrences, stats)

    messages_df = blocks.grouped().applyInArrow(build_messages, _MESSAGE_SCHEMA)
    replies_df = _tree_aggregate_and_reply(messages_df, blocks.count, fan_in, key_type)
    return (
        blocks.grouped()
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(apply_replies, schema)
    )
