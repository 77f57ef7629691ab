"""Check whether two lines are within an edit distance using the banded bit-parallel algorithm (Hyyrö, 2003).

Each bit represents a diagonal of the distance matrix, and a few word operations advance all diagonals by one column.
The band is centred between the first and last diagonals. An alignment that leaves the band costs one edit per diagonal
crossed in each direction, so a band of width ``max_edits + 1`` is exact. Lines are represented as code point arrays.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from provendor.llm.batches import sizes_to_offsets

BitVector = int | np.ndarray

# Usable bits in a 64-bit word that is read at a byte offset and shifted by up to 7 bits.
_WORD_WIDTH = 57
_WORD_MASK = 2**_WORD_WIDTH - 1
_BAND_WORD_COUNTS = (1, 2, 4, 12)

# Python integer operations are barely slower at this width than at smaller widths.
_INITIAL_BAND_WIDTH = 256

_COLUMNS_PER_BLOCK = 256
_COLUMNS_PER_STEP = 32
_DIGIT_BITS = 7
_SKETCH_BATCH_SIZE = 2**19

# Fewer pairs do not justify the vectorisation overhead, and more words do not fit in the CPU cache.
_MIN_PAIRS, _MAX_WORDS = 12, 2048


def to_code_points(line: str) -> np.ndarray:
    """Convert a line to the code point array that the other functions expect."""
    return np.frombuffer(line.encode("utf-32-le"), "<u4")


def within_edits(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, widening the band only if the check fails."""
    length_diff = abs(len(left) - len(right))
    if length_diff > max_edits:
        return False
    left, right = _strip_common_prefix(left, right)
    left, right = _strip_common_prefix(left[::-1], right[::-1])
    if max(len(left), len(right)) <= max_edits:
        return True
    width = length_diff + _INITIAL_BAND_WIDTH
    while not _is_within_band(left, right, max_edits, min(width, max_edits + 1)):
        if width > max_edits:
            return False
        width *= 8
    return True


class LineTable:
    """An indexed collection of lines for batched pairwise comparison."""

    def __init__(self, lines: list[str]):
        self._lines = lines
        self.lengths = np.fromiter(map(len, lines), np.int64)
        self._scales = np.frexp(self.lengths)[1]
        self._sketches = {}

    def plausible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that pass the length and q-gram filters for ``max_edits``.

        A single edit removes at most q of a line's q-grams and adds at most q.
        """
        is_candidate = (
            np.abs(self.lengths[left_ids] - self.lengths[right_ids]) <= max_edits
        )
        scales = self._scales[left_ids]
        for scale in np.flatnonzero(np.bincount(scales[is_candidate])).tolist():
            # Use longer q-grams for long lines, which share nearly all of their very short ones.
            qgram_size = min(max(scale - 5, 2), 6)
            pairs = np.flatnonzero(is_candidate & (scales == scale))
            for batch in np.array_split(
                pairs, (len(pairs) << scale) // _SKETCH_BATCH_SIZE + 1
            ):
                left_sketches, right_sketches = np.split(
                    self._sketched(
                        np.append(left_ids[batch], right_ids[batch]), scale, qgram_size
                    ),
                    2,
                )
                is_candidate[batch] = (
                    np.bitwise_count(left_sketches ^ right_sketches).sum(axis=1)
                    <= 2 * qgram_size * max_edits[batch]
                )
        return is_candidate

    def within_edits(
        self, left_ids: np.ndarray, right_ids: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Evaluate ``within_edits`` for each pair, using the band with the fewest words that gives an exact result.

        Pairs that need the widest band try a single-word band first. Any unresolved pairs are checked individually.
        """
        length_diffs = np.abs(self.lengths[left_ids] - self.lengths[right_ids])
        is_match = np.zeros(len(max_edits), bool)
        is_resolved = length_diffs > max_edits
        required_words = np.take(
            _BAND_WORD_COUNTS,
            np.searchsorted(_BAND_WORD_COUNTS, max_edits // _WORD_WIDTH + 1),
            mode="clip",
        )
        for num_words in _BAND_WORD_COUNTS:
            uses_band = (required_words == num_words) | (
                (required_words == _BAND_WORD_COUNTS[-1]) & (num_words == 1)
            )
            eligible = np.flatnonzero(
                ~is_resolved & uses_band & (length_diffs < num_words * _WORD_WIDTH)
            )
            eligible = eligible[
                np.argsort(self.lengths[left_ids[eligible]], kind="stable")
            ]
            for batch in filter(
                len,
                np.array_split(eligible, len(eligible) * num_words // _MAX_WORDS + 1),
            ):
                unique_ids, local_ids = np.unique(
                    [left_ids[batch], right_ids[batch]], return_inverse=True
                )
                lines = [self._lines[line_id] for line_id in unique_ids]
                distances, unfinished = _banded_distances(
                    lines, *local_ids, max_edits[batch], num_words
                )
                is_match[batch] = distances <= max_edits[batch]
                is_resolved[batch] = is_match[batch] | (
                    max_edits[batch] < num_words * _WORD_WIDTH
                )
                is_resolved[batch[unfinished]] = False
        for pair in np.flatnonzero(~is_resolved):
            left, right = (
                to_code_points(self._lines[line_ids[pair]])
                for line_ids in (left_ids, right_ids)
            )
            is_match[pair] = within_edits(left, right, int(max_edits[pair]))
        return is_match

    def _sketched(self, line_ids: np.ndarray, scale: int, size: int) -> np.ndarray:
        """Return a bitmap sketch of each line's q-gram hashes. Sketches are computed lazily and cached."""
        hash_bits = max(scale + 1, 8)
        if scale not in self._sketches:
            self._sketches[scale] = np.full(len(self._lines), -1), np.zeros(
                (0, 2**hash_bits // 64), np.uint64
            )
        cache_rows, sketches = self._sketches[scale]
        if len(new_ids := np.unique(line_ids[cache_rows[line_ids] < 0])):
            symbols = np.pad(
                to_code_points(
                    "".join(self._lines[line_id] for line_id in new_ids)
                ).astype(np.uint8),
                (0, 8),
            )
            qgrams = np.ndarray(
                len(symbols) - 8, "<u8", symbols, strides=1
            ) & np.uint64(256**size - 1)
            hashes = (
                qgrams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - hash_bits)
            ).view(np.int64)
            # Q-grams that cross a line boundary are written to an extra row, which is discarded.
            qgram_counts = np.maximum(self.lengths[new_ids] - size + 1, 0)
            row_offsets = (
                np.column_stack(
                    [np.arange(len(new_ids)), np.full(len(new_ids), len(new_ids))]
                ).ravel()
                << hash_bits
            )
            bitmap = np.zeros(len(new_ids) + 1 << hash_bits, bool)
            bitmap[
                hashes
                + np.repeat(
                    row_offsets,
                    np.column_stack(
                        [qgram_counts, self.lengths[new_ids] - qgram_counts]
                    ).ravel(),
                )
            ] = True
            cache_rows[new_ids] = len(sketches) + np.arange(len(new_ids))
            sketches = np.concatenate(
                [
                    sketches,
                    np.packbits(bitmap)
                    .view(np.uint64)
                    .reshape(len(new_ids) + 1, -1)[:-1],
                ]
            )
            self._sketches[scale] = cache_rows, sketches
        return sketches[cache_rows[line_ids]]


def _banded_distances(
    lines: list[str],
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    max_edits: np.ndarray,
    num_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's banded edit distance, stopping early past ``max_edits``, and the unfinished pair indices."""
    lengths = np.fromiter(map(len, lines), np.int64)
    width = num_words * _WORD_WIDTH
    offsets = width + sizes_to_offsets(lengths)
    digits = _encode_digits(
        np.pad(to_code_points("".join(lines)), (width, width + 128))
    )
    num_columns = lengths[right_ids]
    length_diffs = lengths[left_ids] - lengths[right_ids]
    upper_widths = (width - 1 - length_diffs) // 2
    word_offsets = _WORD_WIDTH * np.arange(num_words)[:, None]

    def make_low_mask(num_bits: np.ndarray) -> np.ndarray:
        return (1 << np.clip(num_bits - word_offsets, 0, _WORD_WIDTH)) - 1

    row_starts = offsets[left_ids] - upper_widths + word_offsets
    column_starts = offsets[right_ids]
    vertical_neg = make_low_mask(upper_widths)
    vertical_pos = _WORD_MASK ^ vertical_neg
    final_diagonals = make_low_mask(upper_widths + length_diffs + 1) ^ make_low_mask(
        upper_widths + length_diffs
    )
    distances = np.abs(length_diffs)
    active = np.arange(len(length_diffs))
    column_indices = np.arange(_COLUMNS_PER_STEP)[:, None, None]
    # Leave the last few pairs unfinished only when recomputing them individually is cheaper than continuing.
    while len(active) and num_columns[active].sum() >= _MIN_PAIRS * (
        num_columns[active].max() - column_indices[0, 0, 0]
    ):
        rows, positions = (
            row_starts.take(active, axis=1) + column_indices,
            column_starts[active] + column_indices,
        )
        matches = (
            bitmaps[values.take(positions) * np.int64(row_bytes) + (rows >> 3)]
            for values, bitmaps, row_bytes in digits
        )
        diagonal_zero = reduce(np.bitwise_and, matches)
        diagonal_zero >>= np.bitwise_and(rows, 7, out=rows)
        for column in diagonal_zero:
            column[:], vertical_pos, vertical_neg = _advance_column_multiword(
                column, vertical_pos, vertical_neg
            )
        is_unchanged = (diagonal_zero & final_diagonals[:, active]).any(axis=1)
        distances[active] += (
            ~is_unchanged & (column_indices[:, 0] < num_columns[active])
        ).sum(axis=0)
        column_indices = column_indices + _COLUMNS_PER_STEP
        is_active = (column_indices[0, 0] < num_columns[active]) & (
            distances[active] <= max_edits[active]
        )
        active = active[is_active]
        vertical_pos = vertical_pos.compress(is_active, axis=1)
        vertical_neg = vertical_neg.compress(is_active, axis=1)
    return distances, active


def _encode_digits(code_points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Dictionary-encode the characters and split the codes into digits. Most alphabets need only one digit.

    Return one tuple per digit: its value at each position, a bitmap matrix (one row per value, one bit per position)
    viewed as a word at every byte offset, and the matrix's row size in bytes.
    """
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    codes, digits = np.cumsum(is_present) - 1, []
    for shift in range(0, max(int(codes[-1]).bit_length(), 1), _DIGIT_BITS):
        values = (codes >> shift & 2**_DIGIT_BITS - 1).astype(np.uint8)[code_points]
        bitmaps = np.stack(
            [
                np.packbits(values == value, bitorder="little")
                for value in range(values.max() + 1)
            ]
        )
        digits.append(
            (
                values,
                np.ndarray(bitmaps.size - 7, "<i8", bitmaps, strides=1),
                bitmaps.shape[1],
            )
        )
    return digits


def _is_within_band(
    left: np.ndarray, right: np.ndarray, max_edits: int, width: int
) -> bool:
    length_diff = len(left) - len(right)
    band_mask = (1 << width) - 1
    upper_width = (width - 1 - length_diff) // 2
    # Vertical deltas mark cells that are +1 or -1 relative to the cell above. Rows above the matrix have a delta of -1.
    vertical_neg = (1 << upper_width) - 1
    final_diagonal = 1 << (upper_width + length_diff)
    vertical_pos = band_mask ^ vertical_neg
    distance = abs(length_diff)
    for match_mask in _iter_match_masks(left, right, upper_width, width):
        diagonal_zero, vertical_pos, vertical_neg = _advance_column(
            match_mask, vertical_pos, vertical_neg, band_mask
        )
        distance += not diagonal_zero & final_diagonal
        if distance > max_edits:
            return False
    return True


def _advance_column(
    match_mask: int, vertical_pos: int, vertical_neg: int, band_mask: int
) -> tuple[int, int, int]:
    """Return the next column's bit vectors for zero diagonal deltas and for positive and negative vertical deltas."""
    diagonal_zero = (
        (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
        | match_mask
        | vertical_neg
    ) & band_mask
    return diagonal_zero, *_compute_vertical_deltas(
        diagonal_zero, diagonal_zero >> 1, vertical_pos, vertical_neg, band_mask
    )


def _advance_column_multiword(
    match_mask: np.ndarray, vertical_pos: np.ndarray, vertical_neg: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply the ``_advance_column`` recurrence to arrays with one row per word and one column per pair.

    The addition carries into higher words, and the right shift carries into lower words.
    """
    total = (match_mask & vertical_pos) + vertical_pos
    for word in range(1, len(total)):
        total[word] += total[word - 1] >> _WORD_WIDTH
    diagonal_zero = ((total ^ vertical_pos) | match_mask | vertical_neg) & _WORD_MASK
    shifted_zero = diagonal_zero >> 1
    if len(diagonal_zero) > 1:
        shifted_zero[:-1] |= (diagonal_zero[1:] & 1) << _WORD_WIDTH - 1
    return diagonal_zero, *_compute_vertical_deltas(
        diagonal_zero, shifted_zero, vertical_pos, vertical_neg, _WORD_MASK
    )


def _compute_vertical_deltas(
    diagonal_zero: BitVector,
    shifted_zero: BitVector,
    vertical_pos: BitVector,
    vertical_neg: BitVector,
    band_mask: int,
) -> tuple[BitVector, BitVector]:
    horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
    return (
        diagonal_zero & vertical_pos | ~(shifted_zero | horizontal_pos)
    ) & band_mask, shifted_zero & horizontal_pos


def _iter_match_masks(
    left: np.ndarray, right: np.ndarray, upper_width: int, width: int
) -> Iterator[int]:
    """Yield a bitmask of matches in ``left`` for each character of ``right``, starting ``upper_width`` positions back."""
    padded = np.full(len(right) + width, -1)
    padded[upper_width : upper_width + len(left)] = left
    for start in range(0, len(right), _COLUMNS_PER_BLOCK):
        block = right[start : start + _COLUMNS_PER_BLOCK].tolist()
        alphabet, window = list(set(block)), padded[start : start + len(block) + width]
        bitmaps = np.packbits(
            window == np.array(alphabet)[:, None], axis=1, bitorder="little"
        )
        masks = {
            code_point: int.from_bytes(bitmap, "little")
            for code_point, bitmap in zip(alphabet, bitmaps, strict=True)
        }
        yield from (
            masks[code_point] >> column for column, code_point in enumerate(block)
        )


def _strip_common_prefix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(left), len(right))
    prefix_length = np.append(left[:min_length] != right[:min_length], True).argmax()
    return left[prefix_length:], right[prefix_length:]
