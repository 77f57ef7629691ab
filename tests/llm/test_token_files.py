"""Test encoding against the tokenizers library, and round-trip the token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from provendor.llm.queries import WORD_TOKENIZER_FILE
from provendor.llm.tables import resolve_vocabulary_path
from provendor.llm.token_files import read_token_files, write_token_files
from provendor.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = resolve_vocabulary_path(request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text("aAbsé'.,1 \n\u0301")
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets)[1:-1]
    ] == expected


def test_round_trip_returns_sorted_documents_with_offsets(
    spark, out, tokenizer_file, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(seed, 40) for seed in range(40)),
    ]
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "a tie"),
        (-5, "b tie"),
        *enumerate(texts, 2**53),
    ]
    write_token_files(
        make_documents_df(spark, reversed(rows), clashing="start ids name"),
        out,
        tokenizer_file,
        end_id=1,
    )
    token_stream = []
    for (doc_id, text), actual in zip(
        rows, read_token_files(spark, out).orderBy("start").collect(), strict=True
    ):
        ids = [*library_ids(text), 1]
        assert (*actual[:3], unpack_token_ids(actual.ids)) == (
            doc_id,
            len(token_stream),
            len(ids),
            ids,
        )
        token_stream += ids

    shards = pq.read_table(f"{out}/manifest").to_pylist()
    assert len(shards) > 1
    for shard in shards:
        tokens = np.memmap(f"{out}/{shard['name']}.tokens", "<u2", "r")
        assert tokens.tolist() == token_stream[shard["base"] :][: shard["tokens"]]
        assert set(
            tokens[np.memmap(f"{out}/{shard['name']}.offsets", "<u8", "r")[1:] - 1]
        ) == {1}


def test_large_ids_use_four_bytes_and_reads_are_validated_against_manifest(
    spark, out, tokenizer_file, library_ids
):
    df = make_documents_df(spark, [(1, "some words")])
    out = f"{out} 100%"
    write_token_files(df, out, tokenizer_file, end_id=70_000)
    (token_file,) = Path(out).glob("*.tokens")
    Path(out, "left-by-a-lost-task.tokens").write_bytes(b"junk")
    (stored,) = read_token_files(spark, out).collect()
    assert unpack_token_ids(stored.ids) == [*library_ids("some words"), 70_000]
    with pytest.raises(FileExistsError):
        write_token_files(df, out, tokenizer_file, end_id=1)
    token_file.write_bytes(token_file.read_bytes()[:-4])
    with pytest.raises(Exception, match="size that the manifest states"):
        read_token_files(spark, out).collect()


def test_empty_input_returns_no_documents(spark, out, tokenizer_file):
    write_token_files(make_documents_df(spark, []), out, tokenizer_file, end_id=1)
    assert read_token_files(spark, out).collect() == []
