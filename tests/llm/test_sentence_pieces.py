"""Test chunked encoding and decoding against the sentencepiece library run on whole texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from provendor.llm import queries
from provendor.llm.sentence_pieces import SentencePieceCodec, decode, encode
from provendor.llm.tables import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)
from tests.support.executors import simulate_executor_loss

WHITESPACE_TEXTS = [
    " ",
    "  a  b   ",
    "a" + " " * 70 + "b",
    "▁",
    "a▁ ▁b▁",
    "\n a\n",
    "<s> </s> <unk> <0x41>",
    "▂▀…€ �",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path(queries.SUBWORD_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


# The appended protobuf fields enable remove_extra_whitespaces and disable add_dummy_prefix, respectively.
@pytest.fixture(scope="module", params=["", "1a022001", "1a021800"])
def variant(request, model_file):
    model_proto = model_file.read_bytes() + bytes.fromhex(request.param)
    return SentencePieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" ▁\nthe.é数🙂", max_size=30) | st.text(max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(variant, texts):
    codec, library = variant
    chunks, chunk_counts = codec.chunks(pa.array(texts))
    ids = iter(codec.segment(chunks).to_pylist())
    assert [
        b"".join(next(ids) for _ in range(count)) for count in chunk_counts
    ] == list(map(packed, library.encode(texts)))


def test_decoding_random_ids_matches_sentencepiece(variant):
    (codec, library), rng = variant, random.Random(1)
    special_ids = [
        0,
        1,
        2,
        35,
        259,
        library.piece_to_id("▁"),
        *(3 + byte for byte in "é▁🙂".encode()),
    ]
    id_sequences = [
        [rng.choice([*special_ids, rng.randrange(32_000)]) for _ in range(size % 9)]
        for size in range(5000)
    ]
    assert codec.decode(pa.array(map(packed, id_sequences))).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("framed", "block_bytes"), [(True, 2**23), (False, 40)])
def test_encode_and_decode_match_sentencepiece(
    spark, model_file, library, framed, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_TEXTS,
        generate_text(1, 300_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "other"), (None, "no id")]
    encoded = encode(
        make_documents_df(spark, rows, clashing="ids block chunk slot"),
        model_file,
        framed,
        block_bytes,
    )
    simulate_executor_loss(spark)
    actual = Counter(
        (row.doc_id, row.decoded, *unpack_token_ids(row.ids))
        for row in decode(encoded, model_file).collect()
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=framed, add_eos=framed))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, library.decode(ids), *ids) for doc_id, ids in expected
    )


def test_null_out_of_range_and_truncated_ids_decode_to_null(spark, model_file):
    rows = [
        (1, None),
        (2, packed([264, 32_000])),
        (3, b"\x01\x00"),
        (4, b""),
        (5, packed([264])),
    ]
    decoded = decode(spark.createDataFrame(rows, "doc_id long, ids binary"), model_file)
    assert dict(decoded.select("doc_id", "decoded").collect()) == {
        1: None,
        2: None,
        3: None,
        4: "",
        5: "a",
    }


def test_encode_handles_empty_input_and_null_text(spark, model_file):
    assert encode(make_documents_df(spark, []), model_file).collect() == []
    assert encode(make_documents_df(spark, [(1, None)]), model_file).collect() == [
        (1, packed([1, 2]))
    ]


def test_rejects_model_with_pieces_spanning_words(model_file):
    piece = "of▁the".encode()
    with pytest.raises(ValueError, match="spans two words"):
        SentencePieceCodec(
            model_file.read_bytes()
            + bytes([10, len(piece) + 2, 10, len(piece)])
            + piece
        )


def test_sample_document_digests_match_sentencepiece(spark, small_dir, library):
    expected = set()
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), library.decode(ids).encode())
        )
        expected.add((row["doc_id"], len(ids), *digests))
    assert set(queries.sentence_piece_digests(spark, small_dir).collect()) == expected
