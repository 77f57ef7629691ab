"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from provendor.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode, read_ranks
from provendor.llm.queries import BYTE_RANKS_FILE
from provendor.llm.tables import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    ranks = read_ranks(resolve_vocabulary_path(request.param))
    return Vocabulary(ranks), make_tiktoken_encoder(ranks)


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F)) | st.text("aab =\n", max_size=700),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    vocabulary, reference_encode = encoders
    ids = vocabulary.encode(pa.array(texts, pa.string()), SPLIT_PATTERN)
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merge_ties_resolve_to_leftmost_pair_at_any_length(encoders):
    vocabulary, reference_encode = encoders
    letters = generate_text(1, 400).replace(" ", "").replace(".", "")
    texts = [
        base_text[:size]
        for base_text in ("a" * 999, "=" * 999, letters)
        for size in (*range(70), 511, 512, 513, 999)
    ]
    assert vocabulary.encode(pa.array(texts), SPLIT_PATTERN).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_encode_decode_round_trips_every_row(spark):
    rank_file = resolve_vocabulary_path(BYTE_RANKS_FILE)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 40_000), "xy" * 20_000]),
        (3, "one"),
        (None, "no id"),
    ]
    actual = decode(
        encode(make_documents_df(spark, rows, clashing="ids decoded"), rank_file),
        rank_file,
    ).collect()
    reference_encode = make_tiktoken_encoder(read_ranks(rank_file))
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert (
        decode(encode(make_documents_df(spark, []), rank_file), rank_file).collect()
        == []
    )


def test_unknown_ids_decode_to_null(encoders):
    ids = pa.array([None, [None], [-1], [10**6], []], pa.list_(pa.int32()))
    assert encoders[0].decode(ids).to_pylist() == [None, None, None, None, b""]
