"""Helpers for processing Arrow batches on executors with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a size is already configured. Does not affect results.

    With Spark's 64 MB default, the JVM and Python copies of a text batch use several hundred MB off-heap per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 8 * 2**20)


class WorkerSingleton(Generic[T]):
    """An object lazily built from broadcast arguments once per Python worker and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each string. The strings must be non-null."""
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [len(strings)]), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), pc.binary_length(
        strings
    ).to_numpy().astype(np.int64)


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the byte ranges between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd to reduce shuffle size. Bytes are grouped by significance for a better ratio."""
    byte_planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(byte_planes).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_array(data: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a one-dimensional array of ``dtype``."""
    byte_planes = np.frombuffer(
        pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd"), np.uint8
    )
    itemsize = np.dtype(dtype).itemsize
    return (
        byte_planes.reshape(itemsize, len(byte_planes) // itemsize)
        .T.ravel()
        .view(dtype)
    )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries so that no chunk exceeds ``target_size`` by more than its last row."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(row_sizes)[:-1] // target_size, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def iter_text_batches(
    batches: Batches, target_bytes: int, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield ``(chunk, texts)`` pairs with about ``target_bytes`` of text. Nulls in ``texts`` become empty strings."""
    for batch in _iter_releasing_memory(batches):
        for chunk in split_batch(
            batch, pc.binary_length(batch[column]).fill_null(0).to_numpy(), target_bytes
        ):
            yield chunk, chunk[column].cast(pa.string()).fill_null("")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words in order and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    sizes = word_lists.value_lengths().to_numpy()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    cumulative_empty_counts = np.searchsorted(
        np.flatnonzero(~is_non_empty), sizes_to_offsets(sizes)
    )
    return words.filter(is_non_empty), sizes - np.diff(cumulative_empty_counts)


def rebatch_by_rows(batches: Batches, num_rows: int) -> Iterator[pa.Table]:
    """Rebatch a stream into tables of ``num_rows`` rows; the last may have fewer."""
    buffer = None
    for batch in batches:
        buffer = _append_batch(buffer, batch)
        while len(buffer) >= num_rows:
            yield buffer.slice(0, num_rows)
            buffer = buffer.slice(num_rows)
    if buffer:
        yield buffer


def coalesce_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``size`` bytes; the last may be smaller."""
    buffer = None
    for batch in filter(len, _iter_releasing_memory(batches)):
        buffer = _append_batch(buffer, batch)
        if buffer.nbytes >= size:
            combined, buffer = buffer.combine_chunks(), None
            yield from combined.to_batches()
    if buffer:
        yield from buffer.combine_chunks().to_batches()


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch a stream sorted by non-null ``keys`` into batches of complete groups, with a row slice per group."""
    buffer = None
    for batch in filter(len, batches):
        buffer = _append_batch(buffer, batch).combine_chunks()
        starts = _find_group_starts(buffer, keys)
        if len(starts) > 1:
            yield buffer.slice(0, starts[-1]).to_batches()[0], [
                slice(*bounds) for bounds in pairwise(starts)
            ]
            buffer = buffer.slice(starts[-1])
    if buffer:
        yield buffer.to_batches()[0], [slice(0, len(buffer))]


def stream_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Split a stream sorted by non-null ``keys`` into ``(key, batches)`` pairs without buffering whole groups."""

    def iter_group_chunks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, _iter_releasing_memory(batches)):
            for start, stop in pairwise([*_find_group_starts(batch, keys), len(batch)]):
                yield batch.slice(start, stop - start)

    return groupby(
        iter_group_chunks(),
        key=lambda chunk: tuple(chunk[key][0].as_py() for key in keys),
    )


def _iter_releasing_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Release unused memory to the OS after each batch. Reused workers would otherwise stay at their peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _find_group_starts(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> list[int]:
    key_changes = [
        pc.not_equal(table[key][1:], table[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]


def _append_batch(table: pa.Table | None, batch: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_batches([*(table.to_batches() if table else []), batch])
