"""Tests for connected components, tiling and other similarity join helpers."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from provendor.llm.batches import rebatch_by_rows, rebatch_by_group
from provendor.llm.buckets import assign_tiles, bloom_prefilter
from provendor.llm.components import connected_components, local_connected_components
from provendor.llm.int_table import MISSING, IntHashTable
from tests.llm.support import reference_connected_components


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_connected_components_match_reference(edges):
    actual = local_connected_components(20, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(actual)) == reference_connected_components(range(20), edges)


def test_long_chain_and_star_graph_are_contracted_across_blocks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (5000, node) for node in range(1000, 1200)
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7, None)], "a long, b long"
    ).repartition(4)
    actual = connected_components(edges_df, block_size=60).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


@pytest.mark.parametrize("settled", [None, "crowd"])
def test_large_bucket_splits_into_small_tiles_covering_each_unresolved_pair_once(
    spark, settled
):
    members = spark.range(121).selectExpr(
        "id", "id > 0 AS bucket", "if(id > 30, 7, NULL) AS crowd"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members, ["bucket"], "id", 20, settled).collect():
        tiles[row.low_slice, row.high_slice].append((row.slice, row.id))
    pair_counts = Counter(
        frozenset((left[1], right[1]))
        for tile_key, rows in tiles.items()
        for left, right in combinations(sorted(rows), 2)
        if (left[0], right[0]) == tile_key
    )
    assert pair_counts == Counter(
        frozenset(pair)
        for pair in combinations(range(1, 121), 2)
        if not settled or pair[0] <= 30
    )
    assert max(map(len, tiles.values())) < 60


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(5000), spark.range(0, 5000, 50), xxhash64("id")
        ).collect()
    }
    assert candidate_ids >= set(range(0, 5000, 50)) and len(candidate_ids) < 300


@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
def test_rebatching_is_independent_of_input_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch[rows]["key"].to_pylist()
        for batch, group_slices in rebatch_by_group(batches, ["key"])
        for rows in group_slices
    ]
    assert groups == [[key] * count for key, count in sorted(Counter(keys).items())]
    rebatched = [block["key"].to_pylist() for block in rebatch_by_rows(batches, 4)]
    assert rebatched == [
        sorted(keys)[start : start + 4] for start in range(0, len(keys), 4)
    ]


@given(
    st.dictionaries(st.integers(0, 2**62), st.integers(0, 10**6)),
    st.lists(st.integers(0, 2**62)),
)
def test_hash_table_lookup_matches_dict(entries, extra_keys):
    keys = [*entries, *extra_keys]
    assert IntHashTable(entries).lookup(np.array(keys, np.int64)).tolist() == [
        entries.get(key, MISSING) for key in keys
    ]
