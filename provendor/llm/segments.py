"""Near-duplicate criteria for lines, and the join keys used to find candidate pairs (Li et al., 2011).

If two lines are within edit distance n, one of n + 1 disjoint segments of the shorter line appears unchanged in the
longer one, close to its original position. Each line is therefore indexed by its segments and probes the index with its
substrings around those positions. There is one index per length band and zone (region of a line). All lines in a band
are segmented identically, with half of the segments anchored at the start and half at the end.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SKETCH_BYTES = 512


@dataclass(frozen=True)
class SegmentWindow:
    """A window of a line that covers ``segments`` of ``size`` characters and all their possible shifted positions.

    A negative ``start`` is relative to the end of the line.
    """

    start: int
    width: int
    size: int
    segments: slice

    def windows(
        self, char_bytes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Extract each line's window as a row, given the concatenated lines with one byte per character."""
        sliding_windows = np.ndarray(
            len(char_bytes) - self.width + 1, f"V{self.width}", char_bytes, strides=1
        )
        return (
            sliding_windows[starts + self.start + (self.start < 0) * lengths]
            .view(np.uint8)
            .reshape(-1, self.width)
        )

    def keys(self, windows: np.ndarray, positions: slice = slice(None)) -> np.ndarray:
        """Return substring hashes, with one row per position and one column per window. Use the hashes' high bits.

        Substrings are read as 8-byte words, and the last word may overlap the previous one.
        """
        buffer = (
            windows.ravel()
            if self.size >= 8
            else np.append(windows, np.zeros(8, np.uint8))
        )
        shape = (self.width - self.size + 1, len(windows))
        hashes = None
        for offset in (*range(0, self.size - 8, 8), max(self.size - 8, 0)):
            words = np.ndarray(shape, "<u8", buffer, offset, (1, self.width))[
                positions
            ].copy()
            if self.size < 8:
                words <<= np.uint64(64 - 8 * self.size)
            hashes = (
                words if hashes is None else np.bitwise_xor(hashes, words, out=hashes)
            )
            hashes *= _HASH_MULTIPLIER
        return hashes


@dataclass(frozen=True)
class LengthBand:
    """A range of line lengths from ``shortest`` to ``longest`` characters, with a maximum edit distance of ``edits``.

    Each ``spare`` segment guarantees one more unchanged segment, at the cost of shorter segments.
    """

    shortest: int
    longest: int
    edits: int
    spare: int

    @cached_property
    def zones(self) -> list[SegmentWindow]:
        """Return the segment windows for this band.

        At least one unchanged segment has no more edits on either side than there are segments on that side, which
        bounds the shifts to probe. Segments with large shifts share a zone, so the total width of a line's windows is
        at most twice its length.
        """
        num_segments = self.edits + 1 + self.spare
        size, zones = self.shortest // num_segments, []
        segments_per_zone = -(-num_segments // size)
        for from_end, side_count in (
            (False, (num_segments + 1) // 2),
            (True, num_segments // 2),
        ):
            for first in range(0, side_count, segments_per_zone):
                last = min(first + segments_per_zone, side_count) - 1
                outer_shift = min(first, self.edits)
                inner_shift = min(last, self.edits)
                span = (last + 1 - first) * size
                start, offset = (
                    (-(last + 1) * size - inner_shift, inner_shift)
                    if from_end
                    else (first * size - outer_shift, outer_shift)
                )
                zones.append(
                    SegmentWindow(
                        start,
                        outer_shift + span + inner_shift,
                        size,
                        slice(offset, offset + span, size),
                    )
                )
        return zones

    @property
    def gram_size(self) -> int:
        """Return the n-gram size for sketches. Long lines use trigrams because they share nearly all bigrams."""
        return 2 if self.shortest < 700 else 3

    @cached_property
    def sketch_bytes(self) -> int:
        """Return a sketch size that separates unrelated lines, whose counts differ by about sqrt(length * buckets)."""
        return min(
            int(0.7 * (2 * self.gram_size * self.edits / self.shortest**0.5 + 3) ** 2),
            _MAX_SKETCH_BYTES,
        )

    def sketches(
        self, char_bytes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one row per line of n-gram counts by hash bucket, taken modulo 16 and packed two per byte.

        ``char_bytes`` holds the concatenated lines and must extend ``longest + edits`` bytes from each line's start.
        """
        width = self.longest + self.edits
        num_buckets = 2 * self.sketch_bytes
        lines = np.lib.stride_tricks.sliding_window_view(char_bytes, width)[starts]
        ngrams = np.zeros((len(lines), width - self.gram_size + 1), np.uint16)
        for offset in range(self.gram_size):
            ngrams ^= lines[:, offset : offset + ngrams.shape[1]]
            ngrams *= np.uint16(0x9E37)
        ngrams //= np.uint16(2**16 // num_buckets + 1)
        # Assign n-grams that extend past the end of a line to an overflow bucket.
        tail = np.arange(max(self.shortest - self.gram_size + 1, 0), ngrams.shape[1])
        ngrams[:, ngrams.shape[1] - len(tail) :][
            tail + self.gram_size > lengths[:, None]
        ] = num_buckets
        flat_indices = ngrams + np.arange(len(lines))[:, None] * (num_buckets + 1)
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(lines) * (num_buckets + 1)
        ).reshape(len(lines), num_buckets + 1)
        return (
            counts[:, 0:num_buckets:2].astype(np.uint8) << 4
            | counts[:, 1:num_buckets:2].astype(np.uint8) & 15
        )

    def may_be_near(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sketch pairs whose lines could be near-duplicates.

        There are no false negatives: an edit removes at most ``gram_size`` n-grams and adds at most as many.
        """
        high_diff = (left_sketches & 0xF0) - (right_sketches & 0xF0)
        low_diff = (left_sketches - right_sketches) * np.uint8(16)
        abs_diffs = sum(
            np.abs(diff.view(np.int8)).view(np.uint8) >> 4
            for diff in (high_diff, low_diff)
        )
        return abs_diffs.sum(axis=1, dtype=np.uint16) <= 2 * self.gram_size * self.edits


@dataclass(frozen=True)
class LineSimilarity:
    """Thresholds for matching near-duplicate lines.

    Two lines match if they are equal, or if both have at least ``min_length`` characters and are within the edit
    distance limit. The limit is the greater of ``max_edits`` and ``edit_percent`` of the shorter line's length. Lines
    below ``min_length`` must match exactly, since a few edits can turn one short line into an unrelated one.
    """

    max_edits: int = 2
    min_length: int = 24
    edit_percent: int = 5

    def __post_init__(self):
        if not (0 <= self.max_edits < self.min_length and 0 <= self.edit_percent <= 20):
            raise ValueError(
                "max_edits must be from 0 to below min_length, and edit_percent from 0 to 20."
            )

    def edits(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed between a line of this length and one at least as long."""
        return np.maximum(self.max_edits, length * self.edit_percent // 100)

    def bands(self, max_length: int, finer: bool = False) -> Iterator[LengthBand]:
        """Yield length bands covering ``min_length`` to ``max_length``.

        Bands widen with the allowed edit distance, but stay narrow enough to keep segments near their maximum length.
        ``finer`` bands have about 50% more segments.
        """
        shortest = self.min_length
        while shortest <= max_length:
            longest = shortest + 2 * int(self.edits(shortest))
            edits = int(self.edits(longest))
            yield LengthBand(
                shortest,
                longest,
                edits,
                finer * min(edits // 2 + 1, shortest - edits - 1),
            )
            shortest = longest + 1
