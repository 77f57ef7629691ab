"""Test the segment join and banded edit distance against brute-force pairwise Levenshtein distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from provendor.llm import line_links, segment_index
from provendor.llm.edit_distance import LineTable, to_code_points, within_edits
from provendor.llm.line_dedup import (
    LineSimilarity,
    remove_repeated_lines,
    repeated_lines,
)
from provendor.llm.segments import SegmentWindow
from provendor.sources.scratch import stage
from tests.llm.support import (
    reference_connected_components,
    make_documents_df,
    generate_text,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(line, edits, rng):
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        inserted, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        line = line[:pos] + rng.choice("abé🙂") * inserted + line[pos + removed :]
    return line


@settings(max_examples=1500, deadline=None)
@given(st.text("ab🙂", max_size=9), st.text("ab🙂", max_size=9), st.integers(0, 5))
def test_banded_edit_distance_matches_levenshtein(left, right, edits):
    assert within_edits(to_code_points(left), to_code_points(right), edits) == (
        levenshtein(left, right) <= edits
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_duplicate_clusters_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcdé🙂", k=rng.randint(8, 34))) for _ in range(130)
    ]
    lines = originals + [
        apply_random_edits(line, rng.randint(max_edits - 1, max_edits + 1), rng)
        for line in originals
    ]
    # Many lines with a long common prefix produce a bucket that spans several tiles.
    lines += [f"Posted by reader number {rng.randrange(10**5)}" for _ in range(50)]
    rng.shuffle(lines)

    def is_near_duplicate(a, b):
        comparable = min(len(a), len(b)) >= 12 and abs(len(a) - len(b)) <= max_edits
        return a == b or (comparable and levenshtein(a, b) <= max_edits)

    lines_by_key = {divmod(i, 10): line for i, line in enumerate(lines)}
    components = reference_connected_components(
        lines_by_key,
        [
            (a, b)
            for a, b in combinations(lines_by_key, 2)
            if is_near_duplicate(lines_by_key[a], lines_by_key[b])
        ],
    )
    df = make_documents_df(
        spark,
        (
            (start // 10, "\n".join(lines[start : start + 10]))
            for start in range(0, len(lines), 10)
        ),
    )
    duplicates = repeated_lines(
        df, LineSimilarity(max_edits, min_length=12), slice_size=12
    ).collect()
    actual = sorted(
        ((row.doc_id, row.line_no), (row.first.doc_id, row.first.line_no))
        for row in duplicates
    )
    assert actual == [(key, root) for key, root in components.items() if key != root]


def test_paragraph_clusters_match_brute_force_with_split_cells_and_skewed_buckets(
    spark,
):
    rng = random.Random(1)
    originals = [
        generate_text(length, 300)[:length].strip() for length in range(100, 1001, 20)
    ]
    lines = [
        apply_random_edits(line, rng.randint(0, len(line) // 14), rng)
        for line in originals
        for _ in range(4)
    ]
    # Add lines shifted by a run of insertions, then a cluster of near-duplicates and lines with shared boilerplate.
    lines += [
        f"{'#' * (len(line) // 40)}{line[: -(len(line) // 40)]}" for line in originals
    ] + originals
    lines += [
        apply_random_edits(originals[5], rng.randint(1, 16), rng) for _ in range(60)
    ]
    boilerplate_lines = [
        f"{originals[2][:size]} {generate_text(seed, 50)}"[:200]
        for seed, size in enumerate([30, 60, 140] * 20, 2000)
    ]
    lines = [
        line.strip()
        for line in [
            *lines,
            *boilerplate_lines,
            *(
                line[:35] + apply_random_edits(line[35:], 11, rng)
                for line in boilerplate_lines
            ),
        ]
    ]
    df = make_documents_df(spark, enumerate(lines))
    max_edits_expr = "least(length(a.text), length(b.text)) div 20"
    join_condition = f"a.doc_id < b.doc_id AND levenshtein(a.text, b.text, int({max_edits_expr})) >= 0"
    edges = (
        df.alias("a")
        .join(df.alias("b"))
        .filter(join_condition)
        .select("a.doc_id", "b.doc_id")
        .collect()
    )
    components = reference_connected_components(range(len(lines)), edges)
    actual = {
        row.doc_id: row.first.doc_id
        for row in repeated_lines(df, slice_size=16, cell_keys=20).collect()
    }
    assert actual == {
        doc_id: root for doc_id, root in components.items() if doc_id != root
    }
    assert (
        len(lines) // 3
        < len(actual)
        < len(lines) - len(originals) - len(boilerplate_lines)
    )


def test_common_prefix_yields_few_pairs_and_window_replication_is_bounded(spark):
    rng = random.Random(1)
    texts = [
        "The same opening of 29 chars " + "".join(rng.choices("abcdefghij", k=200))
        for _ in range(600)
    ]
    lines = stage(
        make_documents_df(spark, enumerate(texts)).selectExpr(
            "doc_id AS id", "text AS line", "229 AS length"
        )
    )
    candidates = line_links._find_candidate_lines(
        lines, LineSimilarity(), crowd=100, cell_keys=10**6
    ).collect()
    bucket_sizes = Counter(bucket for row in candidates for bucket in row.buckets)
    assert sum(size * (size - 1) // 2 for size in bucket_sizes.values()) < len(texts)
    *_, band = LineSimilarity().bands(229)
    batch = pa.record_batch({"id": range(20), "line": texts[:20]})

    def replication_factor(num_partitions):
        (payloads,) = segment_index._build_cell_payloads(
            [batch], [(band, num_partitions)]
        )
        return sum(
            len(zstandard.decompress(windows))
            for windows in payloads["windows"].to_pylist()
        ) / (20 * 229)

    assert replication_factor(1) < 1.5 and replication_factor(10**9) < 10


def test_lines_sharing_only_a_prefix_are_not_candidates(spark):
    rng = random.Random(2)
    prefixes = ["".join(rng.choices("abcdefghij", k=45)) for _ in range(100)]
    texts = [
        prefix + "".join(rng.choices("abcdefghij", k=184)) for prefix in prefixes * 4
    ]
    texts.append(f"#{texts[0][1:]}")
    lines = stage(
        make_documents_df(spark, enumerate(texts)).selectExpr(
            "doc_id AS id", "text AS line", "229 AS length"
        )
    )
    candidates = line_links._find_candidate_lines(
        lines, LineSimilarity(), crowd=100, cell_keys=10**6
    )
    assert sorted(row.id for row in candidates.collect()) == [0, 400]


@pytest.mark.parametrize("finer", [False, True])
@pytest.mark.parametrize(
    "similarity", [LineSimilarity(), LineSimilarity(3, 8, 20), LineSimilarity(2, 12, 0)]
)
def test_near_duplicates_exceed_segment_match_threshold_for_any_edit_positions(
    similarity, finer
):
    rng = random.Random(3)
    alphabet = [chr(code) for code in range(33, 127)]
    for band in [
        *similarity.bands(160, finer),
        list(similarity.bands(1500, finer))[-1],
    ]:
        originals = [
            "".join(rng.choices(alphabet, k=rng.randint(band.shortest, band.longest)))
            for _ in range(60)
        ]
        pairs = [
            (line, apply_random_edits(line, band.edits, rng)) for line in originals
        ]
        texts = [
            line for pair in pairs if len(pair[1]) >= band.shortest for line in pair
        ]
        payloads = segment_index._build_cell_payloads(
            [pa.record_batch({"id": range(len(texts)), "line": texts})], [(band, 1)]
        )
        match_counts = [Counter() for _ in texts]
        for batch in segment_index._find_segment_matches(
            payloads, [(band, 1)], crowd=10**6
        ):
            for row in batch.to_pylist():
                match_counts[row["id"]][row["bucket"]] += row["matches"]
        assert (
            min(
                (left & right).total()
                for left, right in zip(match_counts[::2], match_counts[1::2])
            )
            > band.spare
        )


def test_multi_pass_buckets_match_single_pass(spark, monkeypatch):
    rng = random.Random(4)
    texts = [
        apply_random_edits(generate_text(length, 99)[:length], edits, rng)
        for length in range(30, 200)
        for edits in (0, 2)
    ]
    df = make_documents_df(spark, enumerate(texts))
    lines = stage(
        df.selectExpr("doc_id AS id", "text AS line", "length(text) AS length")
    )
    single_pass = sorted(
        segment_index.shared_segments(lines, LineSimilarity(), 100).collect()
    )
    monkeypatch.setattr(segment_index, "_MIN_TURN_CHARACTERS", 1)
    assert (
        len(
            list(
                segment_index._plan_band_layouts(lines, LineSimilarity(), False, 10**6)
            )
        )
        > 1
    )
    assert (
        sorted(segment_index.shared_segments(lines, LineSimilarity(), 100).collect())
        == single_pass
    )
    assert {row.id for row in single_pass} == set(range(len(texts)))


def test_long_line_with_one_replaced_word_is_a_duplicate(spark):
    prefix = generate_text(1, 60)
    suffix = generate_text(2, 60)
    rows = [
        (1, f"{prefix} that {suffix}"),
        (2, f"Own line\n{prefix} whichever {suffix}"),
        (3, f"{prefix} {generate_text(3, 60)}"),
    ]
    actual = dict(remove_repeated_lines(make_documents_df(spark, rows)).collect())
    assert actual == dict(rows) | {2: "Own line"}


def test_edit_threshold_is_five_percent_of_shorter_line(spark):
    rows, expected = [], set()
    for length in (*range(40, 900, 7), 5000):
        for case_index, (inserted, removed, excess) in enumerate(
            [(1, 1, 0), (1, 0, 0), (1, 1, 1), (1, 0, 1)]
        ):
            doc_id = 4 * length + case_index
            edits = length // 20 + excess
            line = edited = generate_text(doc_id, length)[: length - 1] + "."
            for edit in reversed(range(edits)):
                pos = edit * length // edits
                edited = edited[:pos] + "#" * inserted + edited[pos + removed :]
            rows.append((doc_id, f"{line}\n{edited}"))
            expected |= set() if excess else {(doc_id, 1)}
    assert {
        (row.doc_id, row.line_no)
        for row in repeated_lines(make_documents_df(spark, rows)).collect()
    } == expected


def test_band_widens_to_cover_long_shifts():
    line = generate_text(1, 600)
    shifts = np.repeat([20, 28, 29, 56, 57, 100, 300, 700], 15)
    table = LineTable(
        [text for shift in shifts for text in ("#" * shift + line, line + "#" * shift)]
    )
    pairs = 2 * np.arange(len(shifts)), 2 * np.arange(len(shifts)) + 1
    assert (
        table.within_edits(*pairs, 2 * shifts).all()
        and not table.within_edits(*pairs, 2 * shifts - 1).any()
    )
    assert table.plausible(*pairs, 2 * shifts).all()


def test_large_alphabet_has_no_character_collisions():
    line = "".join(chr(0x4E00 + offset) for offset in range(400))
    edited_lines = [line[:pos] + line[pos + 128] + line[pos + 1 :] for pos in range(20)]
    table = LineTable([line, *edited_lines])
    left_indices = np.zeros(20, int)
    right_indices = np.arange(1, 21)
    assert table.within_edits(left_indices, right_indices, left_indices + 1).all()
    assert not table.within_edits(left_indices, right_indices, left_indices).any()


@pytest.mark.parametrize("edits", [20, 45, 90, 200])
def test_supports_bands_wider_than_a_machine_word(edits):
    line = generate_text(edits, 100)
    edited = apply_random_edits(line, edits, random.Random(edits))
    pair = (to_code_points(line), to_code_points(edited))
    distance = levenshtein(line, edited)
    assert within_edits(*pair, distance) and not within_edits(*pair, distance - 1)


def test_batched_edit_distance_matches_levenshtein():
    rng = random.Random(1)
    originals = [generate_text(seed, 1 + seed % 20) for seed in range(150)]
    pairs = [
        (line, apply_random_edits(line, rng.randrange(70), rng)) for line in originals
    ]
    pairs += [
        ("#" * shift + generate_text(1, 30), generate_text(1, 30) + "#" * shift)
        for shift in (28, 29, 31, 32, 40)
    ]
    table = LineTable([line for pair in pairs for line in pair])
    left_indices = 2 * np.arange(len(pairs))
    distances = np.array([levenshtein(*pair) for pair in pairs])
    assert table.within_edits(left_indices, left_indices + 1, distances).all()
    assert not table.within_edits(left_indices, left_indices + 1, distances - 1).any()


def test_keeps_first_occurrence_and_preserves_other_content(spark):
    notice = "All rights reserved by the owner, 2024."
    long_text = generate_text(1, 30_000)
    rows = [
        (
            1,
            f"{notice}\n\nYes.\n\nYes.\n{long_text}",
            f"{notice}\n\nYes.\n\n{long_text}",
            [4],
        ),
        (
            2,
            f"Yet.\r\n  {notice.replace('24', '31')}\r\nOwn line\n",
            "Yet.\r\nOwn line\n",
            [1],
        ),
        (3, f"x{long_text}y", "", [0]),
        (4, None, None, []),
        (5, "", "", []),
        *[(6, f"Sent twice\n{notice}", "Sent twice", [1])] * 2,
        (7, "No id", "", [0]),
        (None, "No id\nNo id", "No id", [1]),
    ]
    df = make_documents_df(
        spark, [row[:2] for row in rows], clashing="row row_key numbers line"
    )
    actual = remove_repeated_lines(df, list_in="removed").collect()
    expected = [
        (doc_id, text, *["extra"] * 4, removed) for doc_id, _, text, removed in rows
    ]
    assert Counter(repr(tuple(row)) for row in actual) == Counter(map(repr, expected))


def test_ignores_leading_and_trailing_ascii_whitespace(spark):
    padded = [
        template.format(space)
        for space in " \t\r\f\v"
        for template in ("{0}Yes.", "Yes.{0}", "{0} Yes.\t{0}")
    ]
    duplicates = repeated_lines(
        make_documents_df(
            spark, [(1, "\n".join(["Yes.", *padded, "Yes.\xa0", "\t", "\t"]))]
        )
    )
    assert sorted(row.line_no for row in duplicates.collect()) == list(
        range(1, len(padded) + 1)
    )


@pytest.mark.parametrize("size", [1, 7, 8, 9, 16, 19])
def test_segment_keys_map_one_to_one_to_substrings(size):
    windows = (np.random.default_rng(size).random((200, size + 5)) < 0.1).astype(
        np.uint8
    ) + ord("a")
    keys = SegmentWindow(0, size + 5, size, slice(0, 1)).keys(windows)
    substring_keys = {
        (windows[row, pos : pos + size].tobytes(), key)
        for (pos, row), key in np.ndenumerate(keys)
    }
    assert (
        len(substring_keys)
        == len(dict(substring_keys))
        == len({key for _, key in substring_keys})
        < keys.size
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
