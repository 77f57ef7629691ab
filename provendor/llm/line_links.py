"""Link distinct lines within a small edit distance, preserving all connected components.

``segment_index`` assigns near-duplicate lines to shared buckets. Three steps avoid all-pairs comparison in large ones:

- Lines that share a high-frequency segment, such as a boilerplate prefix, are split into finer segments. Near
  duplicates then share several segments, so high-frequency ones can be ignored for any line that has few of them.
- Each bucket member is compared with the pivot, the line with the most common segments. Members that match the pivot
  are connected through it and need no comparison with each other, so a near-duplicate group costs one per line.
- The remaining members are compared with all others. A bucket that fits in one task is processed in place, so its
  texts are shuffled only once. Larger buckets are split into tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from provendor.llm.batches import (
    Batches,
    coalesce_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    iter_text_batches,
    rebatch_by_group,
)
from provendor.llm.buckets import (
    TILE_COLUMNS,
    repartition_by_tile,
    assign_tiles,
    bloom_prefilter,
    get_tile_slice_pairs,
)
from provendor.llm.components import local_connected_components
from provendor.llm.edit_distance import LineTable
from provendor.llm.segment_index import shared_segments
from provendor.llm.segments import LineSimilarity
from provendor.operators.joins import union_by_name
from provendor.sources.scratch import releases_scratch, stage

_BUCKET_COLUMNS = ("pivot", "subkey")
_LINK_SCHEMA = "left long, right long"
_TEXT_BYTES_PER_BATCH = 2**23
_BUCKET_BYTES_PER_BATCH = 3 * 2**22
_SCREEN_BATCH_SIZE = 2**14
_VERIFY_BATCH_SIZE = 2**13

# With more edits, the character classes are so small that unrelated lines collide on some subkeys.
_MAX_EDITS_TO_SPLIT = 4

# Pairs of row slices. Each row in the first slice is compared with each later row in the second.
SlicePairs = list[tuple[slice, slice]]


@releases_scratch
def near_links(
    lines: DataFrame, similarity: LineSimilarity, slice_size: int, cell_keys: int
) -> DataFrame:
    """Return enough id pairs to connect all near duplicates in a staged table of ``id``, ``line`` and ``length``."""
    candidate_lines = _assign_pivots(
        lines,
        _find_candidate_lines(lines, similarity, slice_size, cell_keys),
        slice_size,
    )
    salted_lines = stage(
        candidate_lines.filter(array_max("meetings.salt").isNotNull()), bulky=True
    )
    salted_links = _link_split_buckets(salted_lines, similarity, slice_size)
    unsalted_links = _partition_by_pivot(candidate_lines, isnull("salt")).mapInArrow(
        partial(_link_within_buckets, similarity=similarity), _LINK_SCHEMA
    )
    return stage(unsalted_links.union(salted_links), bulky=True)


def _partition_by_pivot(candidate_lines: DataFrame, condition: Column) -> DataFrame:
    """Explode and filter the bucket assignments, then partition by pivot and salt with each pivot row first."""
    partitioned = (
        candidate_lines.select("id", "length", "line", inline("meetings"))
        .filter(condition)
        .repartition("pivot", "salt")
    )
    return partitioned.sortWithinPartitions("pivot", col("id") != col("pivot")).drop(
        "salt"
    )


def _link_split_buckets(
    salted_lines: DataFrame, similarity: LineSimilarity, slice_size: int
) -> DataFrame:
    pivots_first = _partition_by_pivot(salted_lines, isnotnull("salt"))
    schema = "id long, length int, pivot long, home long, near_pivot long"
    members = stage(
        pivots_first.mapInArrow(
            partial(_link_to_pivots, similarity=similarity), schema
        ),
        bulky=True,
    )
    salted_lines = salted_lines.select("id", "line")
    tiled_members = assign_tiles(
        _get_unresolved_buckets(members, salted_lines, similarity, slice_size),
        _BUCKET_COLUMNS,
        "id",
        slice_size,
        "near_pivot",
    )
    tiles = repartition_by_tile(tiled_members.join(salted_lines, "id"), _BUCKET_COLUMNS)
    tile_links = tiles.mapInArrow(
        partial(_link_within_tiles, similarity=similarity), _LINK_SCHEMA
    )
    return tile_links.union(members.select("near_pivot", "id").dropna())


@releases_scratch
def _find_candidate_lines(
    lines: DataFrame, similarity: LineSimilarity, crowd: int, cell_keys: int
) -> DataFrame:
    """Return lines that may have a near duplicate, with their ``buckets`` and a segment-frequency ``weight``."""
    find_shared_segments = partial(
        shared_segments, similarity=similarity, crowd=crowd, cell_keys=cell_keys
    )
    entries = find_shared_segments(lines, finer=False)
    frequent_entries = entries.filter("is_crowded")
    if not frequent_entries.isEmpty():
        fine_entries = find_shared_segments(
            _fetch_lines(lines, frequent_entries, "semi"), finer=True
        )
        match_counts = (
            fine_entries.filter("is_crowded")
            .groupBy("id", "band", "spare")
            .agg(F.sum("matches").alias("matches"))
        )
        fallback_entries = frequent_entries.join(
            match_counts.filter("matches > spare"), "id", "semi"
        )
        entries = (
            entries.union(fine_entries)
            .filter("NOT is_crowded")
            .unionByName(fallback_entries)
        )
    return stage(
        entries.groupBy("id").agg(
            F.sum("weight").alias("weight"), collect_set("bucket").alias("buckets")
        )
    )


def _fetch_lines(lines: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return stage(
        bloom_prefilter(lines, keys_df, xxhash64("id")).join(keys_df, "id", how),
        bulky=True,
    )


def _assign_pivots(
    lines: DataFrame, candidates: DataFrame, slice_size: int
) -> DataFrame:
    """Return candidate lines with their bucket assignments in ``meetings``: ``pivot``, ``salt`` and ``home``.

    Buckets with the same pivot are merged. A line's ``home`` is its highest-weight pivot, and two lines with the same
    ``home`` are compared only in that bucket. Large buckets are salted, and the pivot is replicated to every salt.
    Buckets with at most ``slice_size`` members have a null salt.
    """
    entries = candidates.select("id", "weight", explode("buckets").alias("bucket"))
    pivots = stage(
        entries.groupBy("bucket").agg(F.max(struct("weight", "id")).alias("pivot"))
    )
    non_pivot_entries = entries.join(pivots, "bucket").filter(
        col("id") != col("pivot.id")
    )
    pivots_by_line = non_pivot_entries.groupBy("id").agg(
        collect_set("pivot").alias("pivots")
    )
    members = stage(
        pivots_by_line.select(
            "id",
            array_max("pivots").id.alias("home"),
            explode("pivots.id").alias("pivot"),
        )
    )
    salt_counts = members.groupBy("pivot").agg(
        ceil(count("*") / slice_size).alias("ways")
    )
    members_with_counts = members.join(
        stage(salt_counts.filter("ways > 1")), "pivot", "left"
    )
    all_salts = explode_outer(when(col("ways") > 1, sequence(lit(0), col("ways") - 1)))
    assignments = union_by_name(
        members_with_counts.withColumn("salt", expr("id % ways")),
        salt_counts.withColumns({"id": col("pivot"), "home": col("pivot")}).withColumn(
            "salt", all_salts
        ),
    )
    assignments_by_line = assignments.groupBy("id").agg(
        collect_list(struct("pivot", "salt", "home")).alias("meetings")
    )
    return _fetch_lines(lines, stage(assignments_by_line), "inner")


def _get_unresolved_buckets(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, slice_size: int
) -> DataFrame:
    """Return members of buckets with pairs left to compare, adding a ``subkey`` to split large buckets of short lines.

    The alphabet is partitioned into ``2 * edits + 1`` classes, and each subkey hashes the line's characters from one
    class. An edit affects at most two classes, so near-duplicate lines share at least one subkey.
    """

    def compute_subkey(char_class: Column) -> Column:
        return xxhash64(
            char_class,
            F.filter(
                split("line", ""),
                lambda char: F.ascii(char) % col("classes") == char_class,
            ),
        )

    unmatched_count = count_if(isnull("near_pivot"))
    max_edits = greatest(
        lit(similarity.max_edits),
        expr(f"max(length) * {similarity.edit_percent}L div 100"),
    )
    num_classes = when(
        (unmatched_count > slice_size) & (max_edits <= _MAX_EDITS_TO_SPLIT),
        2 * max_edits + 1,
    ).alias("classes")
    buckets = members.groupBy("pivot").agg(
        num_classes, ((unmatched_count > 0) & (count("*") > 1)).alias("is_open")
    )
    buckets = stage(buckets.filter("is_open"))
    unresolved = members.join(buckets.filter("classes IS NULL"), "pivot").withColumn(
        "subkey", lit(0)
    )
    if not (oversized_buckets := buckets.dropna()).isEmpty():
        subkeys = explode(
            transform(sequence(lit(0), col("classes") - 1), compute_subkey)
        )
        split_members = (
            members.join(oversized_buckets, "pivot")
            .join(texts, "id")
            .withColumn("subkey", subkeys)
        )
        unresolved = union_by_name(
            unresolved, stage(split_members.drop("line"), bulky=True)
        )
    return unresolved.select("id", "home", "near_pivot", *_BUCKET_COLUMNS)


def _link_to_pivots(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    """Set ``near_pivot`` on members matching their pivot, which must precede them, possibly in an earlier batch."""
    last_pivot_text = ""
    for batch, texts in iter_text_batches(batches, _TEXT_BYTES_PER_BATCH, "line"):
        lines = [last_pivot_text, *texts.to_pylist()]
        pivot_ids = batch["pivot"].to_numpy()
        table = LineTable(lines)
        is_member = batch["id"].to_numpy() != pivot_ids
        row_indices = np.arange(1, len(lines))
        pivot_indices = np.maximum.accumulate(np.where(is_member, 0, row_indices))
        last_pivot_text = lines[pivot_indices[-1]]
        row_indices = row_indices[is_member]
        pivot_indices = pivot_indices[is_member]
        near_pivot = pa.array(
            pivot_ids[is_member],
            mask=~_verify_pairs(table, pivot_indices, row_indices, similarity),
        )
        yield batch.drop_columns("line").filter(is_member).append_column(
            "near_pivot", near_pivot
        )


def _link_within_buckets(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    """Link lines in unsalted buckets, comparing members with the pivot (the first row) and then with each other."""
    for batch, buckets in rebatch_by_group(
        coalesce_batches(batches, _BUCKET_BYTES_PER_BATCH), ["pivot"]
    ):
        table = LineTable(batch["line"].to_pylist())
        roots = np.arange(len(batch))
        is_member = batch["id"].to_numpy() != batch["pivot"].to_numpy()
        member_indices = roots[is_member]
        pivot_indices = np.maximum.accumulate(np.where(is_member, 0, roots))[is_member]
        is_match = _verify_pairs(table, pivot_indices, member_indices, similarity)
        roots[member_indices[is_match]] = pivot_indices[is_match]
        member_slices = (
            slice(bucket.start + 1, bucket.stop)
            for bucket in buckets
            if bucket.stop - bucket.start > 2
        )
        yield _link_to_component_roots(
            batch, [(rows, rows) for rows in member_slices], table, similarity, roots
        )


def _link_within_tiles(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in rebatch_by_group(batches, (*_BUCKET_COLUMNS, *TILE_COLUMNS)):
        table = LineTable(batch["line"].to_pylist())
        roots = np.arange(len(batch))
        yield _link_to_component_roots(
            batch, get_tile_slice_pairs(batch, tiles), table, similarity, roots
        )


def _verify_pairs(
    table: LineTable, left: np.ndarray, right: np.ndarray, similarity: LineSimilarity
) -> np.ndarray:
    max_edits = similarity.edits(np.minimum(table.lengths[left], table.lengths[right]))
    is_match = table.plausible(left, right, max_edits)
    is_match[np.flatnonzero(is_match)] = table.within_edits(
        left[is_match], right[is_match], max_edits[is_match]
    )
    return is_match


def _link_to_component_roots(
    batch: pa.RecordBatch,
    slice_pairs: SlicePairs,
    table: LineTable,
    similarity: LineSimilarity,
    roots: np.ndarray,
) -> pa.RecordBatch:
    """Link each line to the root of its connected component of near duplicates."""
    for left, right, max_edits in _iter_candidate_pairs(
        batch, slice_pairs, table, similarity, roots
    ):
        is_match = table.within_edits(left, right, max_edits)
        roots[:] = local_connected_components(
            len(batch), roots[left[is_match]], roots[right[is_match]]
        )[roots]
    linked_indices = np.flatnonzero(roots != np.arange(len(batch)))
    return pa.record_batch(
        {
            "left": batch["id"].take(roots[linked_indices]),
            "right": batch["id"].take(linked_indices),
        }
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
    slice_pairs: SlicePairs,
    table: LineTable,
    similarity: LineSimilarity,
    roots: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of candidate pairs with their maximum edit distances.

    Skips pairs that are already connected in ``roots`` (which the caller updates between batches), are compared in
    another bucket, or fail the cheap prefilter.
    """
    home_pivots = batch["home"].to_numpy()
    max_edits = similarity.edits(table.lengths)
    in_home_bucket = home_pivots == batch["pivot"].to_numpy()
    buffer = []
    num_buffered = 0
    for left, right in _iter_cross_pairs(batch, slice_pairs):
        needs_comparison = (roots[left] != roots[right]) & (
            in_home_bucket[left] | (home_pivots[left] != home_pivots[right])
        )
        left = left[needs_comparison]
        right = right[needs_comparison]
        pairs = np.stack([left, right, np.minimum(max_edits[left], max_edits[right])])
        buffer.append(pairs[:, table.plausible(*pairs)])
        num_buffered += buffer[-1].shape[1]
        if num_buffered >= _VERIFY_BATCH_SIZE:
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer, axis=1)


def _iter_cross_pairs(
    batch: pa.RecordBatch, slice_pairs: SlicePairs
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    right_starts = np.arange(1, len(batch) + 1)
    pair_counts = np.zeros(len(batch), np.int64)
    for left, right in slice_pairs:
        right_starts[left] = np.maximum(right_starts[left], right.start)
        pair_counts[left] = right.stop - right_starts[left]
    chunk_ids = sizes_to_offsets(pair_counts)[:-1] // _SCREEN_BATCH_SIZE
    for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1):
        parent_indices = sizes_to_parent_indices(pair_counts[rows])
        yield rows[parent_indices], (
            right_starts[rows] - sizes_to_offsets(pair_counts[rows])[:-1]
        )[parent_indices] + np.arange(len(parent_indices))
