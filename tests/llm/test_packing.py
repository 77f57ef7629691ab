"""Test sum-of-squares bin packing against brute-force placement, and round-trip the packed sequences."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from provendor.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_lengths,
    pack_pieces,
    pack_sum_of_squares,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)


def sum_squared_gap_counts(gaps):
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


@given(st.lists(st.integers(1, 10), max_size=60))
def test_each_placement_minimises_sum_of_squared_gap_counts(lengths):
    gaps = []
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 10), strict=True
    ):
        feasible_bins = [(i, gap) for i, gap in enumerate([*gaps, 10]) if gap >= length]
        candidates = {
            i: [*gaps[:i], gap - length, *gaps[i + 1 :]] for i, gap in feasible_bins
        }
        min_cost = min(
            (sum_squared_gap_counts(new_gaps), new_gaps[i])
            for i, new_gaps in candidates.items()
        )
        gaps = candidates[sequence]
        assert (
            sum_squared_gap_counts(gaps),
            gaps[sequence],
        ) == min_cost and offset == 10 - length - gaps[sequence]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_sequences_are_contiguous_and_within_capacity(lengths):
    next_offset = defaultdict(int)
    for sequence, offset, length in sorted(
        zip(*pack_lengths(np.array(lengths), 20), lengths, strict=True)
    ):
        assert offset == next_offset[sequence] and offset + length <= 20
        next_offset[sequence] += length


def test_packing_is_near_optimal():
    lengths = np.sort(
        np.random.default_rng(1).lognormal(6.3, 1, 5000).astype(int) % 2048 + 1
    )[::-1]
    assert len(set(pack_lengths(lengths, 2048)[0])) <= 1.002 * lengths.sum() / 2048


def test_merges_partial_sequences_across_groups(spark):
    pieces = spark.range(16).selectExpr("id AS doc_id", "0 AS piece", "5 AS length")
    offsets_by_sequence = defaultdict(list)
    for row in pack_pieces(pieces, 10, documents=16, group_size=4).collect():
        offsets_by_sequence[row.sequence_id].append(row.offset)
    assert [sorted(offsets) for offsets in offsets_by_sequence.values()] == [[0, 5]] * 8


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_file, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(1, 5000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows, clashing="length piece"),
        tokenizer_file,
        64,
        end_id=0,
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS offset", "2 AS is_piece", "3 AS row"),
        64,
        len(rows),
        20,
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed.filter("is_piece = 2 AND row = 3").collect()
    )
    encoded = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    expected = [
        (i, start // 64, start, *ids[start : start + 64])
        for i, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert actual == Counter(expected)
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in encoded)
    assert max(map(len, sequences.values())) == 64


def test_invalid_lengths_are_unassigned_and_empty_input_returns_no_rows(
    spark, tokenizer_file
):
    pieces = spark.createDataFrame(
        [(1, 0, length) for length in (None, 0, 9, 8)],
        "doc_id int, piece int, length int",
    )
    packed = pack_pieces(pieces, 8, documents=1).drop("doc_id", "piece")
    assert set(packed.collect()) == {
        (None, None, None),
        (0, None, None),
        (9, None, None),
        (8, 0, 0),
    }
    assert (
        pack_pieces(
            tokenize_and_split(
                make_documents_df(spark, []), tokenizer_file, 8, end_id=0
            ),
            8,
            0,
        ).collect()
        == []
    )
