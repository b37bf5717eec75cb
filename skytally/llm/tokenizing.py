"""Batch encoding with a public tokenizer, using bounded memory and a per-worker cache.

Texts are split at boundaries that no token crosses, so concatenating the segments' tokens gives
exactly the tokens of the full text. This avoids passing long texts to the tokenizer whole, and
lets a worker reuse cached results for repeated segments. For prose, most segments are cache hits.
"""

import os
from collections.abc import Callable, Sized
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skytally.llm.arrays import (
    lengths_to_bounds,
    pack,
    concat_ranges,
    slice_by_bytes,
    unpack,
)

_ENCODE_BYTES = 64 * 1024
_MEMORY_BYTES = 16 * 1024 * 1024

# Splitting is only enabled if this text yields the same tokens whole as it does in segments.
_PROBE_TEXT = " It's the  end of the line,\n\nisn't it?! Voilà: 12 345 x.\nÉté\t <s> a.b \n 語 ß; of the "


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(byte_values, np.uint8))


_IS_LETTER = _build_byte_mask(bytes(code for code in range(128) if chr(code).isalpha()))
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?#$%&*")
# UTF-8 lead bytes of non-ASCII characters, excluding those that can start a whitespace character.
_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_IS_WORD_START = _IS_LETTER | _build_byte_mask(b"0123456789" + _LEAD_BYTES)


@dataclass(frozen=True)
class _TokenizerBackend:
    """A tokenizer library adapter. `spaces_only` means it splits words only at spaces."""

    encode: Callable[[list[str]], list[Sized]]
    ids_of: Callable[[Sized], list[int]]
    spaces_only: bool


def _load_backend(name: str, content: bytes) -> _TokenizerBackend:
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_proto=content)
        return _TokenizerBackend(
            lambda texts: processor.encode(texts, num_threads=1), list, spaces_only=True
        )
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _TokenizerBackend(
        lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False),
        lambda encoding: encoding.ids,
        spaces_only=False,
    )


def split_at_safe_boundaries(
    texts: pa.Array, spaces_only: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments, and return it with each text's bounds.

    A segment starts at the space or newline before a word, or at punctuation after a letter. With
    `spaces_only` it starts after a single space, which is dropped because the tokenizer restores it.
    """
    data, bounds = unpack(texts)
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    is_boundary = np.zeros(len(data) + 2, bool)
    if spaces_only:
        # 0x81 is the last UTF-8 byte of SentencePiece's whitespace marker (U+2581).
        is_safe = (
            (curr_byte == 0x20)
            & _IS_WORD_START[next_byte]
            & (prev_byte > 0x20)
            & (prev_byte != 0x81)
        )
    else:
        is_safe = ((curr_byte == 0x20) | (curr_byte == 0x0A)) & _IS_WORD_START[
            next_byte
        ]
        is_safe |= _IS_PUNCTUATION[curr_byte] & _IS_LETTER[prev_byte]
    is_boundary[1 : 1 + len(is_safe)] = is_safe
    is_boundary[bounds] = is_boundary[bounds - 1] = False
    if spaces_only:
        space_offsets = np.flatnonzero(is_boundary)
        data = np.delete(data, space_offsets)
        bounds = bounds - np.searchsorted(space_offsets, bounds)
        is_boundary = np.delete(is_boundary, space_offsets + 1)
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    return pack(data, segment_bounds), np.searchsorted(segment_bounds, bounds)


class CachingEncoder:
    """A tokenizer that caches the token ids, or only the token counts, of encoded segments."""

    def __init__(self, name: str, content: bytes, with_ids: bool):
        self._library = _load_backend(name, content)
        self._with_ids = with_ids
        self._segments = pa.array([], pa.binary())
        self._lengths = np.zeros(0, np.int32)
        self._ids = np.zeros(0, "<u4")
        segments, _ = split_at_safe_boundaries(
            pa.array([_PROBE_TEXT]), self._library.spaces_only
        )
        encoded = self._library.encode(
            [_PROBE_TEXT, *segments.cast(pa.string()).to_pylist()]
        )
        text_tokens, *segment_tokens = map(self._library.ids_of, encoded)
        self.splits_safely = text_tokens == list(chain.from_iterable(segment_tokens))

    def _learn(self, segments: pa.Array) -> None:
        lengths, ids = [self._lengths], [self._ids]
        for batch in slice_by_bytes(segments.cast(pa.string()), _ENCODE_BYTES):
            encoded = self._library.encode(
                batch.to_numpy(zero_copy_only=False).tolist()
            )
            lengths.append(np.fromiter(map(len, encoded), np.int32, len(encoded)))
            if self._with_ids:
                tokens = chain.from_iterable(map(self._library.ids_of, encoded))
                ids.append(np.fromiter(tokens, "<u4"))
        self._segments = pa.concat_arrays([self._segments, segments])
        self._lengths, self._ids = np.concatenate(lengths), np.concatenate(ids)

    def _make_room(self) -> None:
        """If the cache is over its limit, evict the newest segments, which tend to be rare."""
        if self._segments.nbytes > _MEMORY_BYTES:
            num_retained = (
                np.searchsorted(unpack(self._segments)[1], _MEMORY_BYTES // 2, "right")
                - 1
            )
            self._segments, self._lengths = (
                self._segments[:num_retained],
                self._lengths[:num_retained],
            )
            self._ids = self._ids[: self._lengths.sum()]

    def _entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's cache index and each text's bounds, encoding any cache misses."""
        self._make_room()
        if self.splits_safely:
            segments, bounds = split_at_safe_boundaries(
                texts, self._library.spaces_only
            )
        else:
            segments = pack(*unpack(texts))
            bounds = np.arange(len(texts) + 1)
        dict_array = pc.dictionary_encode(segments)
        dict_indices = (
            pc.index_in(self._segments, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        self._learn(dict_array.dictionary.take(cache_misses))
        # Arrow's memory pool would otherwise retain old cache buffers for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return cache_indices[dict_array.indices.to_numpy()], bounds

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices, bounds = self._entries(texts)
        return np.diff(lengths_to_bounds(self._lengths[cache_indices])[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds."""
        cache_indices, bounds = self._entries(texts)
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_bounds(self._lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_bounds(lengths)[bounds]


@lru_cache(maxsize=1)
def _get_worker_encoder(name: str, content: bytes, with_ids: bool) -> CachingEncoder:
    return CachingEncoder(name, content, with_ids)


def broadcast_encoder(
    spark: SparkSession, tokenizer: str, with_ids: bool
) -> Callable[[], CachingEncoder]:
    """Broadcast the tokenizer file and return a function that gets the current worker's encoder.

    `tokenizer` is the path to a Hugging Face tokenizers `.json` or SentencePiece `.model` file.
    Relative paths are resolved against the TOKENIZER_DIR environment variable, if set.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    name = path.name
    broadcast_content = spark.sparkContext.broadcast(path.read_bytes())
    return lambda: _get_worker_encoder(name, broadcast_content.value, with_ids)
