"""Test first-fit bin packing against a linear scan, and that packed sequences round-trip."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.packing import (
    assemble_sequences,
    first_fit,
    pack_documents,
    pack_pieces,
)
from skytally.llm.queries import (
    PACKING_TOKENIZER,
    read_corpus_table,
    run_packed_sequences,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_tokens import whole_encoder
from tests.support.compare import assert_same_rows
from tests.support.frames import frame


def ids_of(text: str | None) -> list[int]:
    return [*whole_encoder(PACKING_TOKENIZER)(text or ""), 2]


def sequence_sizes(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_sizes = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(next(i for i, used in enumerate(bin_sizes) if used + length <= 20))
        offsets.append(bin_sizes[bins[-1]])
        bin_sizes[bins[-1]] += length
    assert first_fit(lengths, 20) == (bins, offsets)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([3, 11], 10)


def test_packs_groups_independently_regardless_of_row_order(spark):
    rows = [(i, 1 + i * 37 % 60, "old") for i in range(900)]
    pieces = frame(spark, rows, "ticket long, length long, sequence_id string")
    packed = pack_pieces(pieces, 100, groups=5).collect()
    assert {piece.sequence_id % 5 for piece in packed} == set(range(5))
    assert np.mean(sequence_sizes(packed, 100)) > 97
    assert_same_rows(pack_pieces(pieces.repartition(3), 100, groups=5), packed)
    assert set(pack_pieces(pieces, 100, groups=5, seed=1).collect()) != set(packed)


def test_packed_sequences_round_trip(spark):
    rows = [(i, prose(i, i * 3)) for i in range(40)]
    packed = pack_documents(
        documents(spark, rows), PACKING_TOKENIZER, end_id=2, capacity=64
    )
    tokens_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed, pad_id=70_000, capacity=64).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        num_tokens = sequence.n_tokens
        assert ids[num_tokens:] == [70_000] * (
            0 if num_tokens.bit_count() == 1 else 64 - num_tokens
        )
        for offset, doc_id, start, length in sequence.pieces:
            tokens_by_doc[doc_id].update(
                enumerate(ids[offset : offset + length], start)
            )
    assert tokens_by_doc == {key: dict(enumerate(ids_of(text))) for key, text in rows}


def test_edge_case_rows(odd_documents):
    pieces = pack_documents(odd_documents, PACKING_TOKENIZER, end_id=2).collect()
    expected = [
        (key, start, len(ids), np.array(ids[start : start + 4096], "<u4").tobytes())
        for key, ids in ((key, ids_of(text)) for key, text in EDGE_CASE_ROWS)
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        [(p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces], expected
    )
    sequence_sizes(pieces, 4096)


def test_empty_table(no_documents):
    assert pack_documents(no_documents, PACKING_TOKENIZER, end_id=2).collect() == []


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir):
    texts = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = {key: np.array(ids_of(text), "<u4") for key, text in texts}
    pieces = run_packed_sequences(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    sizes = sequence_sizes(pieces, 4096)
    assert sum(sizes) == sum(map(len, ids.values())) and np.mean(sizes) > 0.99 * 4096
