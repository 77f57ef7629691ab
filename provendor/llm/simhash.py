"""Near-duplicate detection with SimHash (Charikar, 2002) and exact neighbour search in vantage-point trees.

Fingerprints are deduplicated first, so a group of exact duplicates counts as one point. A tree built from a small
sample partitions the distinct fingerprints into shards. Each point has one home shard, and points near a boundary are
also replicated to the neighbouring shards (flagged ``is_guest``). Each shard indexes its home points in a tree and
streams the replicas through it as queries. The sample affects only the partitioning, never the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, struct
from xxhash import xxh64_intdigest

from provendor.llm.batches import (
    Batches,
    rebatch_by_rows,
    stream_groups,
    configure_arrow_batch_size,
)
from provendor.llm.components import connected_components, local_connected_components
from provendor.llm.sampling import bounded_sample
from provendor.llm.vantage_tree import VantagePointTree
from provendor.sources.scratch import releases_scratch, stage

_SEED = 42
_HASHES_PER_BATCH = 2**16
_LEAF_SIZE = 48
_ROWS_PER_TRAVERSAL = 2**17

# Shards may shrink to this size to keep all cores busy. The sample is at most 32 * 2**15 fingerprints.
_MIN_SHARD_SIZE = 2048
_SAMPLES_PER_SHARD = 32
_MAX_SHARDS = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A to Z are lowercased. Shingles are weighted by frequency. A text
    with fewer than ``shingle_words`` words forms one shingle; a null text or one without words has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (value.as_py() or b"" for value in texts.cast(pa.binary()))
        return pa.array(
            [_compute_fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row; other columns are ignored.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and empty texts are duplicates of each
    other. Duplicate rows are preserved, and rows with the same id share a component. A row with a null id gets the
    component of an identical fingerprint, or null if there is none. Empty input gives an empty result.
    """
    configure_arrow_batch_size(documents.sparkSession)
    fingerprints = stage(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return cluster_fingerprints(fingerprints, max_distance, shard_size)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 1_000_000
) -> DataFrame:
    """Add ``component_id`` to a table of ``doc_id`` and ``fingerprint``. A shard has about ``shard_size`` points."""
    points = stage(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
        .dropna()
    )
    assign_shards = partial(
        _assign_shards, tree=_build_shard_tree(points, shard_size), reach=max_distance
    )
    assignments = points.mapInArrow(
        assign_shards, "fingerprint long, node long, shard int, is_guest boolean"
    )
    shards = assignments.repartition("shard").sortWithinPartitions("shard", "is_guest")
    edges = shards.mapInArrow(
        partial(_link_within_shards, reach=max_distance), "left long, right long"
    )
    clustered = points.join(connected_components(edges), "node", "left")
    components = stage(
        clustered.select(
            "fingerprint", coalesce("component", "node").alias("component_id")
        )
    )
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


@releases_scratch
def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Rows with the same id and text are deduplicated; only the texts of duplicate ids are shuffled for this. A row with
    a null id is never dropped in favour of a different text.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("doc_id")
    by_id = find_near_duplicate_groups(documents, shingle_words, max_distance).groupBy(
        join_key.alias("key")
    )
    id_counts = by_id.agg(
        count("*").alias("rows"),
        count_if(col("doc_id") != col("component_id")).alias("later"),
    )
    flagged_ids = stage(id_counts.filter("rows > 1 OR later > 0"))
    unique_documents = documents.join(
        flagged_ids, join_key == flagged_ids["key"], "anti"
    )
    duplicate_ids = flagged_ids.filter("later = 0")
    if duplicate_ids.isEmpty():
        return unique_documents
    duplicate_ids = stage(duplicate_ids)
    return unique_documents.union(
        documents.join(
            duplicate_ids, join_key == duplicate_ids["key"], "semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    hash_batches = (
        hashes[start : start + _HASHES_PER_BATCH]
        for start in range(0, len(hashes), _HASHES_PER_BATCH)
    )
    bit_counts = sum(
        np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        for batch in hash_batches
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _build_shard_tree(points: DataFrame, shard_size: int) -> VantagePointTree:
    num_points = points.count()
    min_shards = min(
        points.sparkSession.sparkContext.defaultParallelism,
        num_points // _MIN_SHARD_SIZE,
    )
    num_shards = min(max(min_shards, -(-num_points // shard_size)), _MAX_SHARDS)
    if num_shards < 2:
        return VantagePointTree(np.zeros(0, np.uint64), leaf_size=1)
    fingerprints = (
        bounded_sample(points.select("fingerprint"), num_shards * _SAMPLES_PER_SHARD)
        .toArrow()[0]
        .to_numpy()
    )
    return VantagePointTree(
        fingerprints.view(np.uint64), leaf_size=3 * _SAMPLES_PER_SHARD // 2
    )


def _assign_shards(
    batches: Batches, tree: VantagePointTree, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_rows(batches, _ROWS_PER_TRAVERSAL):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes = batch["node"].to_numpy()
        for shard_id, home_indices, replica_indices in tree.route(
            fingerprints.view(np.uint64), reach, at_home=True
        ):
            indices = np.concatenate([home_indices, replica_indices])
            shard_columns = {
                "shard": np.full(len(indices), shard_id, np.int32),
                "is_guest": np.arange(len(indices)) >= len(home_indices),
            }
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[indices],
                    "node": nodes[indices],
                    **shard_columns,
                }
            )


def _link_within_shards(batches: Batches, reach: int) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges by indexing each shard's home points, then querying the index with its replicas.

    Home points sort first and include the shard's sampled points, so the index is built before any replica is read.
    """
    for (_, is_replica), group_batches in stream_groups(batches, ["shard", "is_guest"]):
        if is_replica:
            for replicas in rebatch_by_rows(group_batches, _ROWS_PER_TRAVERSAL):
                yield shard_index.links(replicas, at_home=False)
        else:
            home_points = pa.Table.from_batches(group_batches)
            shard_index = _ShardIndex(home_points, reach)
            yield shard_index.links(home_points, at_home=True)


class _ShardIndex:
    """Vantage-point tree over one shard's home points, for neighbour search within Hamming distance ``reach``."""

    def __init__(self, home_points: pa.Table, reach: int):
        self._points = home_points["fingerprint"].to_numpy().view(np.uint64)
        self._nodes = home_points["node"].to_numpy()
        self._tree = VantagePointTree(self._points, _LEAF_SIZE)
        self._reach = reach

    def links(self, queries: pa.Table, at_home: bool) -> pa.RecordBatch:
        """Return a spanning forest connecting ``queries`` to their neighbours, with at most one edge per point."""
        query_points = queries["fingerprint"].to_numpy().view(np.uint64)
        nodes = (
            self._nodes
            if at_home
            else np.concatenate([self._nodes, queries["node"].to_numpy()])
        )
        query_offset = len(nodes) - len(query_points)
        edges = []
        num_buffered = 0
        for leaf, home_indices, replica_indices in self._tree.route(
            query_points, self._reach, at_home
        ):
            member_indices = self._tree.members[leaf]
            query_indices = np.concatenate([home_indices, replica_indices])
            is_match = (
                np.bitwise_count(
                    self._points[member_indices, None] ^ query_points[query_indices]
                )
                <= self._reach
            )
            matched_members, matched_queries = np.divmod(
                np.flatnonzero(is_match), len(query_indices)
            )
            edges.append(
                np.stack(
                    [
                        member_indices[matched_members],
                        query_offset + query_indices[matched_queries],
                    ]
                )
            )
            num_buffered += len(matched_members)
            if num_buffered > 4 * len(nodes):
                edges = [_build_spanning_forest(len(nodes), edges)]
                num_buffered = 0
        left, right = _build_spanning_forest(len(nodes), edges)
        return pa.record_batch({"left": nodes[left], "right": nodes[right]})


def _build_spanning_forest(size: int, edges: list[np.ndarray]) -> np.ndarray:
    roots = local_connected_components(size, *np.concatenate(edges, axis=1))
    leaves = np.flatnonzero(roots != np.arange(size))
    return np.stack([roots[leaves], leaves])
