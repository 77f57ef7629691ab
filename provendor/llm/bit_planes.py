"""Exact integer sums of products, computed with bit planes and popcounts.

Bit b of one column across 64 rows is packed into a machine word. Each row where bit a of one column and bit b of
another are both set contributes 2 ** (a + b) to their dot product, so one AND and one popcount process 64 rows.
"""

from itertools import combinations_with_replacement

import numpy as np

_WORDS_PER_CHUNK = 2**17


def cross_products(matrix: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X`` in arbitrary-precision integers, where X is the 64-bit ``matrix`` with a leading ones column.

    The first row of the result therefore holds the row count and the column sums. Columns are shifted by their minimum
    first, so the cost depends on their range rather than their magnitude.
    """
    column_mins = matrix.min(axis=0)
    planes = _to_bit_planes(
        np.column_stack(
            [np.ones(len(matrix), np.uint64), (matrix - column_mins).view(np.uint64)]
        )
    )
    counts_by_exponent = np.zeros(
        (2 * len(planes) - 1, planes.shape[1], planes.shape[1]), np.int64
    )
    for low_bit, high_bit in combinations_with_replacement(range(len(planes)), 2):
        counts = _count_common_bits(planes[low_bit], planes[high_bit])
        counts_by_exponent[low_bit + high_bit] += (
            counts if low_bit == high_bit else counts + counts.T
        )
    shifted_gram = sum(
        counts.astype(object) << exponent
        for exponent, counts in enumerate(counts_by_exponent)
    )
    shift = np.append(0, column_mins).astype(object)
    cross_terms = np.outer(shift, shifted_gram[0])
    return (
        shifted_gram
        + cross_terms
        + cross_terms.T
        + len(matrix) * np.outer(shift, shift)
    )


def _to_bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Pack a matrix into 64-bit words indexed by bit position, column and block of 64 rows."""
    columns = np.zeros(
        (matrix.shape[1], len(matrix) + -len(matrix) % 64),
        np.min_scalar_type(matrix.max()),
    )
    columns[:, : len(matrix)] = matrix.T
    bits = range(int(matrix.max()).bit_length())
    return np.stack(
        [np.packbits(columns >> bit & 1, axis=1).view(np.uint64) for bit in bits]
    )


def _count_common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows with both bits set, for each pair of columns from two bit planes."""
    chunk_size = max(_WORDS_PER_CHUNK // right.size, 1)
    chunks = (
        left[start : start + chunk_size, None] & right
        for start in range(0, len(left), chunk_size)
    )
    return np.concatenate(
        [np.bitwise_count(chunk).sum(axis=2, dtype=np.int64) for chunk in chunks]
    )
