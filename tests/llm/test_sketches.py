"""Test scaled MinHash (FracMinHash) sketches against exact shingle sets."""

import pytest
from xxhash import xxh64_intdigest

from provendor.llm.sketches import (
    DEFAULT_SCALE,
    compare_revisions,
    estimate_containment,
    merge_sketches,
    rescale_sketch,
    sketch,
    sketch_documents,
    sketch_to_hex,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text


def compute_shingle_hashes(text):
    word_hashes = [
        xxh64_intdigest(word, 42) for word in (text or "").lower().encode().split()
    ]
    shingle_hashes = set()
    for start in range(max(len(word_hashes) - 4, bool(word_hashes))):
        digest = 42
        for word_hash in word_hashes[start : start + 5]:
            digest = xxh64_intdigest(word_hash.to_bytes(8, "little"), digest)
        shingle_hashes.add(digest >> 1)
    return shingle_hashes


def sample_hashes(hashes, scale=DEFAULT_SCALE):
    return sorted(value for value in hashes if value < 2**63 // scale)


def test_sketch_contains_every_hash_below_threshold(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
        (3, "one"),
        (None, generate_text(2, 50)),
    ]
    sketched = sketch_documents(make_documents_df(spark, rows, clashing="sketch"))
    actual = sketched.withColumn("printed", sketch_to_hex("sketch")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.sketch == sample_hashes(compute_shingle_hashes(row.text))
        assert row.printed == "".join(f"{value:016x}" for value in row.sketch)
    assert sketch_documents(make_documents_df(spark, [])).collect() == []


def test_estimates_containment_for_very_different_text_lengths(spark):
    passage = generate_text(1, 1500)
    book = generate_text(2, 40_000)
    pairs = [
        (passage, f"{book} {passage}"),
        (f"{passage} {generate_text(3, 1500)}", f"{book} {passage}"),
        (passage, book),
    ]
    pairs += [
        (f"{book} {passage}", passage),
        ("short", "SHORT"),
        ("short", "other"),
        (None, ""),
        ("", passage),
    ]
    df = spark.createDataFrame(pairs, "part string, whole string")
    sketches = df.select(sketch("part").alias("part"), sketch("whole").alias("whole"))
    actual = [
        containment
        for (containment,) in sketches.select(
            estimate_containment("part", "whole")
        ).collect()
    ]
    assert actual == [
        1,
        pytest.approx(0.5, abs=0.08),
        0,
        pytest.approx(1.5 / 41.5, abs=0.01),
        1,
        0,
        1,
        0,
    ]


def test_both_containment_scores_depend_only_on_fingerprints(spark):
    def compute_containment(part, whole):
        return len(set(part) & set(whole)) / len(part) if part else float(not whole)

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 1 + seed % 12) for seed in range(60)),
        generate_text(1, 900),
        generate_text(1, 900),
    ]
    rows = [
        (n % 7 or None, text, text and text[n % 3 * 9 :], texts[n - 1], "extra")
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows,
        "doc_id long, text string, edited string, next string, edited_sketch string",
    )
    actual = compare_revisions(
        sketch_documents(df).withColumn("next_sketch", sketch("next"))
    ).collect()
    assert sum(row.n_chars > 10 and not row.fingerprint for row in actual) > 3
    for row, (doc_id, *compared_texts, _) in zip(actual, rows, strict=True):
        original_sketch, edited_sketch, next_sketch = (
            sample_hashes(compute_shingle_hashes(text)) for text in compared_texts
        )
        hex_sketches = (
            "".join(f"{value:016x}" for value in hashes)
            for hashes in (original_sketch, edited_sketch)
        )
        assert (row.doc_id, *row[3:]) == (
            doc_id,
            *hex_sketches,
            compute_containment(original_sketch, edited_sketch),
            compute_containment(original_sketch, next_sketch),
        )


def test_merges_and_rescales_sketches_without_source_texts(spark):
    pairs = [
        (generate_text(1, 900), generate_text(2, 300)),
        ("tiny", generate_text(2, 300)),
        ("tiny", "small"),
        (None, "small"),
        ("", None),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    for a, b, merged, rescaled in df.select(
        "*", merge_sketches(sketch("a"), sketch("b")), rescale_sketch(sketch("a"), 64)
    ).collect():
        assert merged == sample_hashes(
            compute_shingle_hashes(a) | compute_shingle_hashes(b)
        )
        assert rescaled == sample_hashes(compute_shingle_hashes(a), 64)
