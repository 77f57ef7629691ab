"""Find lines that share a segment, using indexes that are built and probed within each task.

A line has about one probe per character, so probes are never materialised. Instead, its windows are compressed and
shuffled to index cells keyed by length band and zone. Each cell indexes the segments it receives and probes with the
same windows. A cell with too many keys is hash-partitioned, and a window is sent only to the partitions in which it has
a key. Shuffle volume is therefore a bounded multiple of the text size at any scale. Bands are processed in sequential
passes, so only part of the shuffle data is on disk at a time.

As a corpus grows, more unrelated lines share a phrase. To filter these false positives, each window carries a small
sketch of its full line, and a cell emits a match only if the sketches show that the lines could be near-duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, ln

from provendor.llm.batches import (
    Batches,
    sizes_to_offsets,
    strings_to_bytes,
    compress_array,
    stream_groups,
    decompress_array,
)
from provendor.llm.segments import LengthBand, LineSimilarity, SegmentWindow
from provendor.sources.scratch import stage

KEYS_PER_CELL = 2**22

_CELL_COLUMNS = ("band", "zone", "part")
_PAYLOAD_SCHEMA = "band long, zone long, part long, residents long, ids binary, windows binary, sketches binary"
_MATCH_SCHEMA = "bucket long, id long, is_crowded boolean, weight long, matches long, band long, spare long"
_CHARS_PER_BATCH = 2**25
_PROBES_PER_BATCH = 2**15
_SKETCH_BYTES_PER_BATCH = 2**18
_MAX_BITMAP_BITS = 26
_MIN_TURN_CHARACTERS = 2**29

# Windows of unrelated lines have few repeats, so minimise the match search. Literals are still entropy-coded.
_WINDOW_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "hash_log": 6,
    "min_match": 7,
}

# Pairs of (band, number of partitions per cell).
BandLayout = list[tuple[LengthBand, int]]


def shared_segments(
    lines: DataFrame,
    similarity: LineSimilarity,
    crowd: int,
    finer: bool = False,
    cell_keys: int = KEYS_PER_CELL,
) -> DataFrame:
    """Bucket distinct lines by shared segment, given a materialised table of ``id``, ``line`` and ``length``.

    Any two near-duplicate lines share a ``bucket``. The bucket id is the minimum line id for a key, so keys with the
    same lines map to the same bucket. Each row aggregates several ``matches`` of one line, and ``weight`` is the sum of
    their key frequencies. ``is_crowded`` marks hot keys, which occur more than ``crowd`` times. The result is
    materialised.
    """

    def find_matches(layout: BandLayout) -> DataFrame:
        (first_band, _), (last_band, _) = layout[0], layout[-1]
        band_lines_df = lines.filter(
            col("length").between(
                first_band.shortest, last_band.longest + last_band.edits
            )
        )
        payloads_df = band_lines_df.select("id", "line").mapInArrow(
            partial(_build_cell_payloads, layout=layout), _PAYLOAD_SCHEMA
        )
        cells_df = payloads_df.repartition(*_CELL_COLUMNS).sortWithinPartitions(
            *_CELL_COLUMNS
        )
        matches_df = cells_df.mapInArrow(
            partial(_find_segment_matches, layout=layout, crowd=crowd), _MATCH_SCHEMA
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("weight", "matches"))
        aggregated_df = matches_df.groupBy(
            "id", "bucket", "is_crowded", "band", "spare"
        ).agg(*sum_exprs)
        return stage(aggregated_df.select(*matches_df.columns), bulky=True)

    match_dfs = [
        find_matches(layout)
        for layout in _plan_band_layouts(lines, similarity, finer, cell_keys)
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else lines.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    )


def _plan_band_layouts(
    lines: DataFrame, similarity: LineSimilarity, finer: bool, cell_keys: int
) -> Iterator[BandLayout]:
    """Group consecutive bands into passes, each with a shuffle budget of twice the total character count.

    Each sketch byte counts as two characters. Line lengths are binned in 1% steps, giving at most about 2,000 bins.
    """
    histogram = (
        lines.groupBy(floor(100 * ln("length")))
        .agg(F.max("length"), count("*"))
        .toArrow()
    )
    lengths = histogram[1].to_numpy()
    counts = histogram[2].to_numpy()
    shuffle_budget = max(2 * int(lengths @ counts), _MIN_TURN_CHARACTERS)
    layout = []
    pass_volume = 0
    for band in similarity.bands(lengths.max(initial=0), finer):
        num_indexed, num_lines = (
            int(
                counts[
                    (lengths >= band.shortest) & (lengths <= 1.01 * max_length)
                ].sum()
            )
            for max_length in (band.longest, band.longest + band.edits)
        )
        num_partitions = (
            num_indexed * (band.edits + 1 + band.spare) // len(band.zones) // cell_keys
            + 1
        )
        zone_volumes = (
            (zone.width + 2 * band.sketch_bytes)
            * min(num_partitions, zone.width - zone.size + 1)
            for zone in band.zones
        )
        band_volume = num_lines * sum(zone_volumes)
        if layout and pass_volume + band_volume > shuffle_budget:
            yield layout
            layout, pass_volume = [], 0
        layout.append((band, num_partitions))
        pass_volume += band_volume
    if layout:
        yield layout


def _buffer_lines(batches: Batches) -> Iterator[Iterator[np.ndarray]]:
    """Yield buffered ids, lengths and concatenated lines, keeping only the last UTF-8 byte of each character."""
    buffer, num_chars = [], 0
    for batch in batches:
        data, _ = strings_to_bytes(batch["line"])
        char_bytes = data[np.roll(data & 0xC0 != 0x80, -1)]
        buffer.append(
            (
                np.array(batch["id"]),
                pc.utf8_length(batch["line"]).to_numpy(),
                char_bytes,
            )
        )
        num_chars += len(char_bytes)
        if num_chars >= _CHARS_PER_BATCH:
            yield map(np.concatenate, zip(*buffer, strict=True))
            buffer, num_chars = [], 0
    if num_chars:
        yield map(np.concatenate, zip(*buffer, strict=True))


def _build_cell_payloads(
    batches: Batches, layout: BandLayout
) -> Iterator[pa.RecordBatch]:
    """Build one row per cell for each buffer of lines. In-band lines precede the slightly longer, probe-only lines."""
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(
            **_WINDOW_COMPRESSION_PARAMS
        )
    )
    for ids, lengths, char_bytes in _buffer_lines(batches):
        starts = sizes_to_offsets(lengths)
        char_bytes = np.pad(
            char_bytes,
            (0, max(band.longest + band.edits - band.shortest for band, _ in layout)),
        )
        for band_index, (band, num_partitions) in enumerate(layout):
            band_rows = np.flatnonzero(
                (lengths >= band.shortest) & (lengths <= band.longest + band.edits)
            )
            if not len(band_rows):
                continue
            band_rows = band_rows[
                np.argsort(lengths[band_rows] > band.longest, kind="stable")
            ]
            line_ids, line_starts, line_lengths = (
                ids[band_rows],
                starts[band_rows],
                lengths[band_rows],
            )
            all_encoded_ids = _encode_line_ids(line_ids, line_lengths, band)
            payloads = []
            chunks = _iter_window_slices(len(band_rows), band.longest // 4 + 1)
            sketches = np.concatenate(
                [
                    band.sketches(char_bytes, line_starts[chunk], line_lengths[chunk])
                    for chunk in chunks
                ]
            )
            for zone_index, zone in enumerate(band.zones):
                windows = zone.windows(char_bytes, line_starts, line_lengths)
                for partition_id, rows in _partition_windows(
                    zone, windows, num_partitions
                ):
                    encoded_ids = (
                        all_encoded_ids
                        if num_partitions == 1
                        else _encode_line_ids(line_ids[rows], line_lengths[rows], band)
                    )
                    contents = (
                        compressor.compress(windows[rows].data),
                        sketches[rows].tobytes(),
                    )
                    payloads.append(
                        (band_index, zone_index, partition_id, *encoded_ids, *contents)
                    )
            yield pa.record_batch(
                list(zip(*payloads, strict=True)),
                [*_CELL_COLUMNS, "residents", "ids", "windows", "sketches"],
            )


def _encode_line_ids(
    ids: np.ndarray, lengths: np.ndarray, band: LengthBand
) -> tuple[int, bytes]:
    """Return a payload's in-band line count and all of its line ids, delta-encoded and compressed."""
    return np.count_nonzero(lengths <= band.longest), compress_array(
        np.diff(ids, prepend=0)
    )


def _partition_windows(
    zone: SegmentWindow, windows: np.ndarray, num_partitions: int
) -> Iterator[tuple[int, np.ndarray | slice]]:
    """Pair each partition of a cell with the row indices of the windows that have a key in it."""
    if num_partitions == 1:
        return iter([(0, slice(None))])
    packed_pairs = _get_key_partitions(zone.keys(windows), num_partitions) * len(
        windows
    ) + np.arange(len(windows))
    partition_ids, rows = np.divmod(np.unique(packed_pairs), len(windows))
    distinct_partition_ids, offsets = np.unique(partition_ids, return_index=True)
    return zip(
        distinct_partition_ids.tolist(), np.split(rows, offsets[1:]), strict=True
    )


def _get_key_partitions(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (
        (keys >> np.uint64(16)).astype(np.uint32) % np.uint32(num_partitions)
    ).astype(np.int64)


def _find_segment_matches(
    batches: Batches, layout: BandLayout, crowd: int
) -> Iterator[pa.RecordBatch]:
    for (band_index, zone_index, partition_id), cell_batches in stream_groups(
        batches, _CELL_COLUMNS
    ):
        band, num_partitions = layout[band_index]
        payloads = [
            payload
            for batch in cell_batches
            for payload in batch.drop_columns(_CELL_COLUMNS).to_pylist()
        ]
        ids = [
            decompress_array(payload["ids"], np.int64).cumsum() for payload in payloads
        ]
        is_in_band = np.concatenate(
            [
                np.arange(len(line_ids)) < payload["residents"]
                for line_ids, payload in zip(ids, payloads)
            ]
        )
        slots, line_indices = _find_occurrences(
            payloads, is_in_band, band.zones[zone_index], partition_id, num_partitions
        )
        sketches = np.frombuffer(
            b"".join(payload.pop("sketches") for payload in payloads), np.uint8
        )
        key_counts = np.bincount(slots)
        is_candidate = _compute_candidate_mask(
            slots, line_indices, sketches.reshape(-1, band.sketch_bytes), band, crowd
        )
        slots, ids = (
            slots[is_candidate],
            np.concatenate(ids)[line_indices[is_candidate]],
        )
        min_ids = np.full(len(key_counts), np.iinfo(np.int64).max)
        is_shared = np.zeros(len(key_counts), bool)
        np.minimum.at(min_ids, slots, ids)
        is_shared[slots[ids != min_ids[slots]]] = True
        slots, ids = slots[is_shared[slots]], ids[is_shared[slots]]
        matches = pa.table(
            {
                "bucket": min_ids[slots],
                "id": ids,
                "is_crowded": key_counts[slots] > crowd,
                "size": key_counts[slots],
            }
        )
        group_keys = matches.column_names[:-1]
        aggregated = matches.group_by(group_keys, use_threads=False).aggregate(
            [("size", "sum"), ("size", "count")]
        )
        for batch in aggregated.rename_columns(
            [*group_keys, "weight", "matches"]
        ).to_batches(2**16):
            band_columns = (
                pa.repeat(value, len(batch)) for value in (band.shortest, band.spare)
            )
            yield pa.record_batch(
                [*batch.columns, *band_columns], [*batch.column_names, "band", "spare"]
            )


def _compute_candidate_mask(
    slots: np.ndarray,
    lines: np.ndarray,
    sketches: np.ndarray,
    band: LengthBand,
    crowd: int,
) -> np.ndarray:
    """Return a mask of the occurrences that have a hot key or share a slot with a possible near-duplicate line."""
    key_counts = np.bincount(slots)
    is_candidate = (key_counts > crowd)[slots]
    to_check = np.flatnonzero(((key_counts > 1) & (key_counts <= crowd))[slots])
    # Deduplicate (slot, line) entries so that a repetitive line is compared only once per slot.
    entries, inverse_indices = np.unique(
        slots[to_check] * len(sketches) + lines[to_check], return_inverse=True
    )
    (slots, lines), has_match = np.divmod(entries, len(sketches)), np.zeros(
        len(entries), bool
    )
    counts = np.bincount(slots, minlength=1)
    offsets = sizes_to_offsets(counts)[slots]
    counts = counts[slots]
    chunk_size = _SKETCH_BYTES_PER_BATCH // band.sketch_bytes
    # Treat each slot as a circular array: comparing entries up to half its length apart covers every pair.
    rows, distance = np.arange(len(entries)), 1
    while len(rows := rows[counts[rows] >= 2 * distance]):
        for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
            pairs = np.stack(
                [
                    chunk,
                    offsets[chunk]
                    + (chunk - offsets[chunk] + distance) % counts[chunk],
                ]
            )
            pairs = pairs[:, ~has_match[pairs].all(axis=0)]
            has_match[
                pairs[:, band.may_be_near(*sketches.take(lines[pairs], axis=0))]
            ] = True
        if distance.bit_count() == 1:
            rows = rows[np.isin(slots[rows], slots[rows[~has_match[rows]]])]
        distance += 1
    is_candidate[to_check] = has_match[inverse_indices]
    return is_candidate


def _find_occurrences(
    payloads: list[dict],
    is_in_band: np.ndarray,
    zone: SegmentWindow,
    partition_id: int,
    num_partitions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build and probe a cell's index, returning the slot and line index of each indexed segment and probe hit."""
    line_indices = np.arange(len(is_in_band))
    decompressor = zstandard.ZstdDecompressor()
    windows = b"".join(
        decompressor.decompress(payload.pop("windows")) for payload in payloads
    )
    windows = np.frombuffer(windows, np.uint8).reshape(len(line_indices), -1)
    segment_keys, occurrence_lines = [], []
    for chunk in _iter_window_slices(len(line_indices), zone.width // zone.size):
        keys = zone.keys(windows[chunk], zone.segments)
        is_indexed = np.broadcast_to(
            is_in_band[chunk]
            & (
                num_partitions == 1
                or _get_key_partitions(keys, num_partitions) == partition_id
            ),
            keys.shape,
        )
        segment_keys.append(keys[is_indexed])
        occurrence_lines.append(
            np.broadcast_to(line_indices[chunk], keys.shape)[is_indexed]
        )
    distinct_keys, segment_slots = np.unique(
        np.concatenate(segment_keys), return_inverse=True
    )
    index = _KeyIndex(distinct_keys)
    slots = [segment_slots]
    for chunk in _iter_window_slices(len(line_indices), zone.width - zone.size + 1):
        keys = zone.keys(windows[chunk])
        probe_mask = index.may_hold(keys)
        probe_mask[zone.segments] &= ~is_in_band[chunk]
        hit_positions, hit_slots = index.find(keys.ravel(), np.flatnonzero(probe_mask))
        slots.append(hit_slots)
        occurrence_lines.append(line_indices[chunk][hit_positions % keys.shape[1]])
    return np.concatenate(slots), np.concatenate(occurrence_lines)


def _iter_window_slices(num_windows: int, keys_per_window: int) -> Iterator[slice]:
    chunk_size = _PROBES_PER_BATCH // keys_per_window + 1
    return (
        slice(start, start + chunk_size) for start in range(0, num_windows, chunk_size)
    )


class _KeyIndex:
    """Sorted key index. Bitmap filters on the leading and following bits let most probes skip the binary search."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = min((8 * len(keys) + 1).bit_length(), _MAX_BITMAP_BITS)
        self._leading, self._following = np.zeros((2, 1 << self._bits), bool)
        self._leading[self._flag_of(keys)] = self._following[
            self._flag_of(keys << self._bits)
        ] = True

    def may_hold(self, probes: np.ndarray) -> np.ndarray:
        return self._leading.take(self._flag_of(probes))

    def find(
        self, probes: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the probes at the positions in ``places``, and return the positions and key slots of the hits."""
        places = places[
            self._following.take(self._flag_of(probes[places] << self._bits))
        ]
        slots = np.minimum(
            np.searchsorted(self._keys, probes[places]), len(self._keys) - 1
        )
        hits = self._keys[slots] == probes[places]
        return places[hits], slots[hits]

    def _flag_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 64 - self._bits).view(np.int64)
