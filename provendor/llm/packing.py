"""Pack documents into fixed-capacity training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm counts open sequences by remaining capacity (gap) and places each piece to minimise the sum of squared
counts. This keeps a few gaps of every size available, so most later pieces find an exact fit.

Pieces are hash-partitioned into groups of bounded size, so each group has the corpus's length distribution. A single
shuffle delivers a group's lengths before its pieces, letting a task pack the lengths and then stream the token ids.
Sequences left under-filled are then repartitioned into new groups and packed once more.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from provendor.llm.batches import (
    Batches,
    WorkerSingleton,
    sizes_to_offsets,
    sizes_to_parent_indices,
    stream_groups,
    iter_text_batches,
)
from provendor.llm.tokenizing import (
    PACKED_ID_DTYPE,
    TEXT_BYTES_PER_BATCH,
    TextEncoder,
    broadcast_encoder,
)
from provendor.sources.scratch import stage

_PLACEMENT_COLUMNS = ["length", "sequence_id", "offset"]

# Maps a group id and the lengths and current placements of its pieces to their sequence ids and offsets.
Packer = Callable[[int, pa.Table], tuple[np.ndarray, np.ndarray]]


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length``, and ``ids`` serialised
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only the end id. Every
    row is tokenized, including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)
    split_batches = partial(_pieces, encoder=encoder, capacity=capacity, end_id=end_id)
    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, documents: int, group_size: int = 5000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from ``tokenize_and_split``, replacing any such columns.

    Each group holds about ``group_size`` documents' worth of pieces. Groups are sized from the ``documents`` count to
    avoid tokenizing just to count the pieces. ``length`` must be between 1 and ``capacity``; other rows get nulls.
    Pieces in a sequence are contiguous from offset 0. They are placed by descending length, then ascending id, and ties
    between gaps go to the tightest fit. Empty input gives an empty result.
    """
    num_groups = max(-(-documents // group_size), 1)

    def pack_group(
        group_id: int, placements: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        sequence_ids, offsets = pack_lengths(placements["length"].to_numpy(), capacity)
        return sequence_ids * num_groups + group_id, offsets

    def repack_group(_: int, placements: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _repack_open_sequences(
            *(column.to_numpy() for column in placements.columns), capacity
        )

    unplaced = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        when(col("length").between(1, capacity), col("length")).alias("length"),
        *(lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")),
    )
    packed = stage(
        _pack_groups(
            unplaced,
            pmod(xxhash64("row.doc_id", "row.piece"), lit(num_groups)),
            pack_group,
            capacity,
        )
    )
    underfilled = packed.filter("is_open")
    num_repack_groups = max(-(-underfilled.count() // group_size), 1)
    repacked = _pack_groups(
        underfilled,
        pmod(xxhash64("sequence_id"), lit(num_repack_groups)),
        repack_group,
        capacity,
    )
    return (
        packed.filter("is_open IS NOT TRUE")
        .union(repacked)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, ``length``, and the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, part: concat(acc, part)
    ).alias("ids")
    lineage_columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "length", token_ids, *lineage_columns)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece in a group.

    Gaps reserved for later pieces become wasted space at the end of the input. Sequences that are still open are
    therefore repacked with ``sparing=True``, if that reduces the sequence count.
    """
    return _repack_open_sequences(
        lengths, *pack_sum_of_squares(lengths.tolist(), capacity), capacity
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int, sparing: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. If ``sparing``, open a new sequence only when no open one has room for the piece."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    num_sequences = 0
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for row, length in enumerate(lengths):
        # A gap equal to the capacity represents a new sequence. Neither it nor a gap of 0 is counted.
        gaps = np.append(length + np.flatnonzero(gap_counts[length:capacity]), capacity)
        if sparing and len(gaps) > 1:
            gaps = gaps[:-1]
        removal_deltas = np.where(gaps < capacity, 1 - 2 * gap_counts[gaps], 0)
        insertion_deltas = np.where(gaps > length, 1 + 2 * gap_counts[gaps - length], 0)
        gap = int(gaps[np.argmin(removal_deltas + insertion_deltas)])
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[row], offsets[row] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _pieces(
    batches: Batches, encoder: WorkerSingleton[TextEncoder], capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches, TEXT_BYTES_PER_BATCH):
        token_ids, doc_offsets = encoder.get().encode(texts, end_id)
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = sizes_to_parent_indices(piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        )
        piece_offsets = doc_offsets[doc_indices] + piece_indices * capacity
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets, append=len(token_ids)),
                "ids": [
                    part.tobytes()
                    for part in np.split(
                        token_ids.astype(PACKED_ID_DTYPE, copy=False), piece_offsets[1:]
                    )
                ],
            }
        )


def _has_free_capacity(
    lengths: np.ndarray, sequence_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a mask of the pieces whose sequence is not full."""
    sequence_indices = np.unique(sequence_ids, return_inverse=True)[1]
    return np.bincount(sequence_indices, lengths)[sequence_indices] < capacity


def _repack_open_sequences(
    lengths: np.ndarray, sequence_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Repack open sequences with ``sparing=True``, reusing their ids, if that reduces the sequence count."""
    is_open = _has_free_capacity(lengths, sequence_ids, capacity)
    sequence_ids = sequence_ids.copy()
    offsets = offsets.copy()
    open_ids = np.unique(sequence_ids[is_open])
    repacked_indices, repacked_offsets = pack_sum_of_squares(
        lengths[is_open].tolist(), capacity, sparing=True
    )
    if len(np.unique(repacked_indices)) < len(open_ids):
        sequence_ids[is_open], offsets[is_open] = (
            open_ids[repacked_indices],
            repacked_offsets,
        )
    return sequence_ids, offsets


def _pack_groups(
    pieces: DataFrame, group_key: Column, pack: Packer, capacity: int
) -> DataFrame:
    copies = posexplode(array(lit(None), "row")).alias("is_piece", "row")
    exploded = pieces.select(group_key.alias("group"), *_PLACEMENT_COLUMNS, copies)
    sort_keys = (
        "group",
        "is_piece",
        desc("length"),
        "sequence_id",
        "offset",
        "row.doc_id",
        "row.piece",
    )
    ordered = exploded.repartition("group").sortWithinPartitions(*sort_keys)
    schema = exploded.select("row", *_PLACEMENT_COLUMNS).schema.add(
        "is_open", "boolean"
    )
    return ordered.mapInArrow(
        partial(_assign_placements, pack=pack, capacity=capacity), schema
    )


def _assign_placements(
    batches: Batches, pack: Packer, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack each group's lengths, then place its pieces. Both must arrive in the same order, with invalid rows last."""
    for (group_id, is_piece), group_batches in stream_groups(
        batches, ["group", "is_piece"]
    ):
        if is_piece:
            for batch in group_batches:
                yield placements.slice(0, len(batch)).add_column(0, "row", batch["row"])
                placements = placements.slice(len(batch))
        else:
            metadata = pa.Table.from_batches(
                [batch.select(_PLACEMENT_COLUMNS) for batch in group_batches]
            )
            valid_metadata = metadata.filter(metadata["length"].is_valid())
            lengths, (sequence_ids, offsets) = valid_metadata[
                "length"
            ].to_numpy(), pack(group_id, valid_metadata)
            is_open = _has_free_capacity(lengths, sequence_ids, capacity)
            valid_placements = pa.record_batch(
                [lengths, sequence_ids, offsets, is_open],
                [*_PLACEMENT_COLUMNS, "is_open"],
            )
            placements = valid_placements.take(
                pa.array(
                    np.arange(len(metadata)),
                    mask=metadata["length"].is_null().to_numpy(),
                )
            )
