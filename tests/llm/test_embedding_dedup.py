"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from provendor.llm.embedding_dedup import HyperplaneLSH, find_near_duplicate_vectors
from provendor.llm.queries import embedding_groups
from tests.llm.support import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_link_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = list(random_unit_vectors(60, rng))
    for _ in range(140):
        vectors.append(
            make_vector_at_cosine(
                vectors[rng.integers(len(vectors))], rng.choice([0.92, 0.94, 0.99]), rng
            )
        )
    # A third of the rows form a single group of exact and near duplicates that is larger than a tile.
    vectors += [vectors[0]] * 30 + [
        make_vector_at_cosine(vectors[0], 0.99, rng) for _ in range(70)
    ]
    matrix = np.array(vectors)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (
        (matrix @ matrix.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    groups = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    rows = [
        (i, (vector * (1 + i % 2)).tolist(), int(labels[i]))
        for i, vector in enumerate(matrix)
    ]
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), slice_size=16
    ).collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum(), group, group == i) for i, group in groups.items()
    ]


def test_lsh_has_high_recall_at_threshold():
    rng = np.random.default_rng(2)
    lsh = HyperplaneLSH()
    left = random_unit_vectors(4000, rng)
    right = np.array(
        [make_vector_at_cosine(vector, lsh.threshold, rng) for vector in left]
    )
    assert (lsh.signatures(left) == lsh.signatures(right)).any(axis=1).mean() > 0.995


def test_sketch_filter_keeps_pairs_at_threshold_and_rejects_false_positives():
    rng = np.random.default_rng(3)
    lsh = HyperplaneLSH()
    left = random_unit_vectors(4000, rng)

    def compute_pass_rate(cosine):
        right = np.array(
            [make_vector_at_cosine(vector, cosine, rng) for vector in left]
        )
        differing_bits = np.unpackbits(
            (lsh.sketches(left) ^ lsh.sketches(right)).view(np.uint8), axis=1
        )
        return (differing_bits.sum(axis=1) <= lsh.sketch_distance).mean()

    assert compute_pass_rate(lsh.threshold) == 1 and compute_pass_rate(0.3) < 0.01


def test_embedding_groups_links_pair_at_threshold_but_not_below(spark, tmp_path):
    # The second vector has norm 100, so its cosine similarity to the first is exactly 0.93.
    base = [1, 0, 0, 0, 0, 0]
    at_threshold = [93, 36, 7, 2, 1, 1]
    below_threshold = [93, 36, 7, 2, 1, 1.001]
    vectors = [(base, 1), (at_threshold, 1), (base, 2), (below_threshold, 2)]
    rows = [
        (vec_id, list(map(float, vector)), label)
        for vec_id, (vector, label) in enumerate(vectors)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(embedding_groups(spark, str(tmp_path)).collect())
    assert actual == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (31, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS content", "'x' AS scope", "'x' AS n_links"
    )
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, None, False),
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(df).collect()), key=repr
    ) == sorted(singletons + duplicates, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        HyperplaneLSH(threshold=1.5)
