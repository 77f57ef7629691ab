"""Find near-duplicate vectors using random-hyperplane LSH (Charikar, 2002), cosine similarity and connected components.

Identical vectors are deduplicated first. Each distinct vector gets one signature per hash table: the sign bits of
several random projections. Most collisions are false positives, so each bucket is prefiltered using sketches built from
128 additional hyperplanes. Only vectors whose sketch is close to another are shuffled for exact cosine verification,
and large buckets are compared in tiles. A pair is counted only in the first table where it collides, so each match is
counted once without materialising a list of pairs.

A large cluster of near-duplicates would produce an oversized bucket in every table. Its members are therefore compared
with each other once, in an extra table that precedes the others, and afterwards only with vectors outside the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_prepend,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from provendor.llm.batches import (
    Batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    rebatch_by_group,
)
from provendor.llm.buckets import (
    TILE_COLUMNS,
    repartition_by_tile,
    assign_tiles,
    get_tile_slice_pairs,
)
from provendor.llm.components import connected_components, local_connected_components
from provendor.operators.joins import union_by_name
from provendor.sources.scratch import stage

_BUCKET_COLUMNS = ("scope", "table", "signature")
_MIN_SIGNATURE_BITS = 16
_SKETCH_WORDS = 2

# Fraction of the miss rate budget allocated to the sketch filter; the rest goes to the hash tables.
_SKETCH_MISS_RATE_FRACTION = 0.01


@dataclass(frozen=True)
class HyperplaneLSH:
    """Random-hyperplane LSH for finding pairs with a cosine similarity of at least ``threshold``.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; more similar pairs are missed far less
    often. Increasing ``bits`` per table (at most 62) gives smaller buckets but requires more tables.
    """

    threshold: float = 0.93
    bits: int = _MIN_SIGNATURE_BITS
    miss_rate: float = 0.001
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and 1 <= self.bits <= 62
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and bits between 1 and 62."
            )

    @property
    def tables(self) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.bits
        return math.ceil(
            math.log(self.miss_rate * (1 - _SKETCH_MISS_RATE_FRACTION))
            / math.log1p(-collision_prob)
        )

    @property
    def sketch_distance(self) -> int:
        """Maximum Hamming distance between the sketches of a matching pair, derived from the binomial tail."""
        num_bits = 64 * _SKETCH_WORDS
        flip_prob = math.acos(self.threshold) / math.pi
        pmf = [
            math.comb(num_bits, k) * flip_prob ** (num_bits - k) * (1 - flip_prob) ** k
            for k in range(num_bits)
        ]
        return num_bits - int(
            np.count_nonzero(
                np.cumsum(pmf) <= self.miss_rate * _SKETCH_MISS_RATE_FRACTION
            )
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sketch of each row of ``vectors`` as 64-bit words. Sketches are independent of the signatures."""
        planes = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], 64 * _SKETCH_WORDS)
        )
        return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return the LSH signatures, with one row per vector and one column per hash table."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (self.tables, vectors.shape[1], self.bits)
        )
        return np.stack(
            [
                (vectors @ table_planes > 0) @ (1 << np.arange(self.bits))
                for table_planes in planes
            ],
            axis=1,
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 0.001,
    slice_size: int = 1024,
) -> DataFrame:
    """Find near-duplicates in a table of ``vec_id``, ``embedding`` and ``label``.

    Return ``vec_id``, ``n_links`` (the number of matches), ``component_id`` and ``kept`` for each input row.

    Two vectors match if their cosine similarity is at least ``threshold``; at most ``miss_rate`` of such pairs are
    missed. To limit false collisions, each hash table has at least eight buckets per vector in the largest label group.

    Vectors match only if they have the same dimension and the same non-null label. Null vectors, zero vectors and
    vectors with null or non-finite values never match. ``component_id`` is the minimum ID in the connected component,
    and that row is marked ``kept``. Duplicate rows match each other like any identical vectors. A row with a null ID
    counts as a match, but does not connect components and is not kept. Extra columns are ignored, and empty input
    returns an empty result.
    """
    scope = concat(
        array_size("embedding").cast("string"), lit(":"), col("label").cast("string")
    )
    content_hash = arrow_udf(_compute_vector_digests, "binary")(scope, "embedding")
    records = stage(
        embeddings.select(
            "vec_id", "embedding", scope.alias("scope"), content_hash.alias("content")
        )
    )
    (max_scope_size,) = (
        records.dropna(subset="content")
        .groupBy("scope")
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()
    )
    lsh = HyperplaneLSH(
        threshold,
        max((8 * max_scope_size).bit_length(), _MIN_SIGNATURE_BITS),
        miss_rate,
    )
    vectors = stage(_hash_distinct_vectors(records, lsh))
    tiles = _build_comparison_tiles(vectors, lsh, slice_size)
    verify = partial(_verify_candidates, threshold=lsh.threshold)
    matches = stage(
        tiles.mapInArrow(verify, "content binary, links long, node long, centre long")
    )
    vector_components = (
        vectors.join(
            matches.groupBy("content").agg(F.sum("links").alias("links")),
            "content",
            "left",
        )
        .join(connected_components(matches.select("node", "centre")), "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_id = coalesce("component", "vec_id")
    return records.join(stage(vector_components), "content", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _hash_distinct_vectors(records: DataFrame, lsh: HyperplaneLSH) -> DataFrame:
    num_hashes = _SKETCH_WORDS + lsh.tables

    @arrow_udf("array<long>")
    def compute_hashes(embeddings: pa.Array) -> pa.Array:
        values, offsets = _normalize_vectors(embeddings)
        dims = np.diff(offsets)
        result = np.empty((len(embeddings), num_hashes), np.int64)
        for dim in np.unique(dims):
            matrix = values[np.repeat(dims == dim, dims)].reshape(-1, dim)
            result[dims == dim] = np.hstack(
                [lsh.sketches(matrix), lsh.signatures(matrix)]
            )
        return pa.FixedSizeListArray.from_arrays(result.ravel(), num_hashes).cast(
            pa.list_(pa.int64())
        )

    grouped = records.dropna(subset="content").groupBy("content", "scope")
    node = F.min("vec_id").cast("long").alias("node")
    copies = count("*").alias("copies")
    vectors = grouped.agg(node, copies, any_value("embedding").alias("embedding"))
    sketch = F.slice("hashes", 1, _SKETCH_WORDS)
    signatures = F.slice("hashes", _SKETCH_WORDS + 1, lsh.tables)
    hashed = vectors.withColumn("hashes", compute_hashes("embedding"))
    return hashed.withColumns({"sketch": sketch, "signatures": signatures}).drop(
        "hashes"
    )


def _find_candidate_buckets(
    vectors: DataFrame, lsh: HyperplaneLSH, slice_size: int
) -> DataFrame:
    """Return each vector's candidate buckets, with the bucket ``size`` and its minimum ``name`` as ``crowd``.

    Buckets larger than ``slice_size`` keep all their members, which are salted across tasks and later compared in tiles.
    """
    exploded_signatures = posexplode("signatures").alias("table", "signature")
    entries = vectors.select("content", "name", "scope", "sketch", exploded_signatures)
    buckets = entries.groupBy(*_BUCKET_COLUMNS).agg(
        count("*").alias("size"), F.min("name").alias("crowd")
    )
    salt = when(col("size") > slice_size, xxhash64("content")).otherwise(0)
    collisions = entries.drop("name").join(
        stage(buckets.filter("size > 1"), bulky=True), list(_BUCKET_COLUMNS)
    )
    partitioned = (
        collisions.withColumn("salt", salt)
        .repartition(*_BUCKET_COLUMNS, "salt")
        .sortWithinPartitions(*_BUCKET_COLUMNS, "salt")
    )
    prefilter = partial(
        _filter_by_sketch_distance,
        max_distance=lsh.sketch_distance,
        slice_size=slice_size,
    )
    return partitioned.mapInArrow(prefilter, partitioned.schema).drop("sketch", "salt")


def _build_comparison_tiles(
    vectors: DataFrame, lsh: HyperplaneLSH, slice_size: int
) -> DataFrame:
    """Return candidate vectors grouped by tile. Table 0 has one bucket per large cluster, keyed by a member's hash."""
    keyed_vectors = vectors.withColumn("name", xxhash64("content"))
    candidates = stage(
        _find_candidate_buckets(keyed_vectors, lsh, slice_size), bulky=True
    )
    # Only near-duplicates collide in more than a tenth of the tables.
    collision_counts = (
        candidates.filter(col("size") > slice_size)
        .groupBy("content", "scope", "crowd")
        .count()
    )
    frequent_collisions = collision_counts.filter(col("count") > lsh.tables / 10)
    clusters = stage(
        frequent_collisions.groupBy("content", "scope").agg(
            F.min("crowd").alias("crowd")
        )
    )
    table_entries = candidates.selectExpr(
        "content", "scope", "table + 1 AS table", "signature"
    )
    cluster_entries = clusters.selectExpr(
        "content", "scope", "0 AS table", "crowd AS signature"
    )
    members = union_by_name(
        table_entries.join(clusters.drop("scope"), "content", "left"), cluster_entries
    )
    signatures = array_prepend("signatures", coalesce("crowd", "name"))
    payload = keyed_vectors.join(clusters.drop("scope"), "content", "left").withColumn(
        "signatures", signatures
    )
    tiled = assign_tiles(
        members, _BUCKET_COLUMNS, "content", slice_size, settled="crowd"
    ).drop("crowd")
    return repartition_by_tile(
        tiled.join(payload.drop("scope", "crowd", "name", "sketch"), "content"),
        _BUCKET_COLUMNS,
    )


def _compute_vector_digests(scopes: pa.Array, embeddings: pa.Array) -> pa.Array:
    """Hash each vector with its scope for exact deduplication. Return null for vectors that can never match."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    vectors = np.split(
        values, np.cumsum(embeddings.value_lengths().fill_null(0).to_numpy())
    )
    digests = [
        (
            xxh3_128_digest(scope + vector.tobytes())
            if scope and vector.any() and np.isfinite(vector).all()
            else None
        )
        for scope, vector in zip(
            scopes.cast(pa.binary()).to_pylist(), vectors[:-1], strict=True
        )
    ]
    return pa.array(digests, pa.binary())


def _normalize_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale the vectors to unit L2 norm and return their flattened float64 values and offsets."""
    dims = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(dims)
    parent_indices = sizes_to_parent_indices(dims)
    # Scale by a power of two first, which is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(
        values,
        -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][parent_indices],
    )
    return (
        values
        / np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[parent_indices],
        offsets,
    )


def _filter_by_sketch_distance(
    batches: Batches, max_distance: int, slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose sketch is within Hamming distance ``max_distance`` of another in the same bucket.

    Buckets larger than ``slice_size`` are kept in full. Each iteration compares every row with the one ``offset`` rows
    after it.
    """
    for batch, buckets in rebatch_by_group(batches, (*_BUCKET_COLUMNS, "salt")):
        sketches = (
            batch["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        )
        bucket_ends = np.array([bucket.stop for bucket in buckets])
        end_by_row = np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0))
        keep_mask = batch["size"].to_numpy() > slice_size
        rows, offset = np.arange(len(batch)), 1
        while len(rows := rows[rows + offset < end_by_row[rows]]):
            matched_rows = rows[
                np.bitwise_count(sketches[rows] ^ sketches[rows + offset]).sum(axis=1)
                <= max_distance
            ]
            keep_mask[matched_rows] = keep_mask[matched_rows + offset] = True
            offset += 1
        yield batch.filter(keep_mask)


def _verify_candidates(batches: Batches, threshold: float) -> Iterator[pa.RecordBatch]:
    """Check exact cosine similarity per tile, yielding each matched vector's match count and local component centre."""
    for batch, tiles in rebatch_by_group(batches, (*_BUCKET_COLUMNS, *TILE_COLUMNS)):
        values, offsets = _normalize_vectors(batch["embedding"])
        signatures = batch["signatures"].flatten().to_numpy().reshape(len(batch), -1)
        tables = batch["table"].to_numpy()
        copies = batch["copies"].to_numpy()
        has_id = batch["node"].is_valid().to_numpy(zero_copy_only=False)
        match_counts = np.zeros(len(batch), np.int64)
        centres = np.arange(len(batch))
        for tile, (left_slice, right_slice) in zip(
            tiles, get_tile_slice_pairs(batch, tiles), strict=True
        ):
            tile_size = tile.stop - tile.start
            vectors = values[offsets[tile.start] : offsets[tile.stop]].reshape(
                tile_size, -1
            )
            is_match = (
                vectors[: left_slice.stop - tile.start]
                @ vectors[right_slice.start - tile.start :].T
                >= threshold
            )
            if np.count_nonzero(is_match) == (
                tile_size if left_slice == right_slice else 0
            ):
                continue
            left, right = np.nonzero(
                np.triu(is_match, 1) if left_slice == right_slice else is_match
            )
            previous_signatures = signatures[tile, : tables[tile.start]]
            left, right = _drop_seen_pairs(
                left, right + right_slice.start - tile.start, previous_signatures
            )
            match_counts[tile] = np.bincount(
                left, copies[tile][right], tile_size
            ) + np.bincount(right, copies[tile][left], tile_size)
            both_have_ids = has_id[tile][left] & has_id[tile][right]
            centres[tile] = tile.start + local_connected_components(
                tile_size, left[both_have_ids], right[both_have_ids]
            )
        columns = {
            "content": batch["content"],
            "links": match_counts,
            "node": batch["node"],
        }
        yield pa.record_batch(
            {**columns, "centre": batch["node"].take(centres)}
        ).filter(match_counts > 0)


def _drop_seen_pairs(
    left: np.ndarray, right: np.ndarray, previous_signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for signatures in previous_signatures.T:
        if not len(left):
            break
        is_unseen = signatures[left] != signatures[right]
        left, right = left[is_unseen], right[is_unseen]
    return left, right
