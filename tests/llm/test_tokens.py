"""Test token counts and IDs against full-text encoding by the tokenizer libraries."""

import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from skytally.llm import tokenizing
from skytally.llm.arrays import slice_by_bytes
from skytally.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, run_token_counts
from skytally.llm.token_counts import count_tokens
from skytally.llm.tokenizing import CachingEncoder
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows
from tests.support.frames import get_physical_plan

FRAGMENTS = [
    *" \n\t\r\0.,!?'#<>aAzZ09éßİΣ語😀▁\u00a0\u0085\u0301\u2003\u3000",
    *(" ", "  ", "\n\n", "the", "'s", "'ll", "<|endoftext|>", "<|startoftext|>", "<s>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)


def vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def whole_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=vocabulary(name)).encode
    tokenizer = Tokenizer.from_buffer(vocabulary(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def segment_encoder(name: str) -> CachingEncoder:
    return CachingEncoder(name, vocabulary(name), with_ids=True)


def encode_texts(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "piece_bpe_32k.model"]
)
@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    assert segment_encoder(name).splits_safely
    assert encode_texts(segment_encoder(name), texts) == list(
        map(whole_encoder(name), texts)
    )


def test_falls_back_to_full_text_without_safe_boundaries():
    tokenizer = Tokenizer.from_buffer(vocabulary(COUNTING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = CachingEncoder(
        "prefixed.json", tokenizer.to_str().encode(), with_ids=True
    )
    assert not encoder.splits_safely
    assert encode_texts(encoder, ["one two, three"]) == [
        tokenizer.encode("one two, three").ids
    ]


def test_cache_eviction_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 600)
    encoder = CachingEncoder(
        PACKING_TOKENIZER, vocabulary(PACKING_TOKENIZER), with_ids=True
    )
    for text in (prose(seed, 150) for seed in range(5)):
        assert encode_texts(encoder, [text]) == [whole_encoder(PACKING_TOKENIZER)(text)]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["aaa", "é", None, "b" * 9, "cc", "dd", "ee"])
    assert [len(batch) for batch in slice_by_bytes(texts, 5)] == [3, 1, 2, 1]


def test_counts_tokens_in_edge_case_rows_without_shuffle(odd_documents):
    counts_df = count_tokens(odd_documents, COUNTING_TOKENIZER)
    encode = whole_encoder(COUNTING_TOKENIZER)
    texts = ((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_table(no_documents):
    assert count_tokens(no_documents, COUNTING_TOKENIZER).collect() == []


def test_token_limit_is_inclusive(spark, tmp_path):
    rows = [(1, " the" * 1024), (2, " the" * 1025)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(1, 4096, 1024, False), (2, 4100, 1025, True)]
    assert_same_rows(run_token_counts(spark, str(tmp_path)), expected)
