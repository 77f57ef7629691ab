"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from provendor.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from provendor.llm.vantage_tree import VantagePointTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(points, max_distance):
    return [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if (points[a] ^ points[b]).bit_count() <= max_distance
    ]


def make_clustered_points(count):
    """Generate 64-bit fingerprints: half random, half within Hamming distance 5 of an earlier one."""
    rng, points = random.Random(3), [0, 2**64 - 1]
    while len(points) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        points += [rng.getrandbits(64), rng.choice(points) ^ flip_mask]
    return points


def test_routing_pairs_neighbours_exactly_once_and_prunes_most_other_pairs():
    points = list(set(make_clustered_points(1500)))
    fingerprints = np.array(points, np.uint64)
    pair_counts = Counter()
    for _, primaries, replicas in VantagePointTree(
        fingerprints[::3], leaf_size=2
    ).route(fingerprints, 3, at_home=True):
        pair_counts.update(
            map(
                frozenset,
                [
                    *combinations(primaries, 2),
                    *((a, b) for a in primaries for b in replicas),
                ],
            )
        )
    assert all(
        pair_counts[frozenset(pair)] == 1 for pair in brute_force_near_pairs(points, 3)
    )
    assert len(pair_counts) < 0.25 * len(points) ** 2 / 2


@pytest.mark.parametrize("distance", [0, 3])
def test_groups_match_brute_force_across_shards(spark, distance):
    points = make_clustered_points(1200)
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    actual = {
        row.doc_id: row.component_id
        for row in cluster_fingerprints(df, distance, shard_size=100).collect()
    }
    assert actual == reference_connected_components(
        range(len(points)), brute_force_near_pairs(points, distance)
    )


def test_document_fingerprints_and_groups_match_reference(spark):
    long_text = generate_text(0, 6000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        f"{long_text} more",
        *(generate_text(seed % 10, 80) for seed in range(30)),
    ]
    df = make_documents_df(
        spark, enumerate(texts), clashing="fingerprint component_id node shard"
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_connected_components(
        range(len(texts)), brute_force_near_pairs(fingerprints, 3)
    )
    actual = sorted(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in find_near_duplicate_groups(df).collect()
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], group) for doc_id, group in groups.items()
    ]
    assert (
        groups[texts.index(f"{long_text} more")] == texts.index(long_text)
        and groups[2] == 0
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    df = make_documents_df(
        spark,
        [(5, a), (2, a), (2, a), (9, b), (None, c), (7, None), (8, "")],
        clashing="component_id",
    )
    assert Counter(drop_near_duplicates(df).collect()) == Counter(
        [(2, a, "extra"), (9, b, "extra"), (None, c, "extra"), (7, None, "extra")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
