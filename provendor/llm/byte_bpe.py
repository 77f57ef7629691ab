"""Byte-level byte-pair encoding (BPE) and lossless decoding, using a token rank file.

A regex pre-tokenizes each text into pieces. The distinct pieces in a batch are bucketed by length, and each bucket
becomes a padded matrix of token ids. Each iteration merges the leftmost lowest-ranked pair in every row, compacts the
matrix and removes finished rows. Pair ranks are looked up in a hash table keyed on the two token ids.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from provendor.llm.batches import (
    Batches,
    WorkerSingleton,
    to_list_array,
    sizes_to_offsets,
    strings_to_bytes,
    split_batch,
    iter_text_batches,
    configure_arrow_batch_size,
)
from provendor.llm.int_table import MISSING, IntHashTable

# The pre-tokenization pattern for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in the width, so longer pieces use an equivalent heap-based merge.
_PADDED_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_IDS_PER_BATCH = 2**20


def encode(
    documents_df: DataFrame, rank_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full ``text``, matching tiktoken without special tokens.

    Null or empty text produces no ids. Rows are encoded independently, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(documents_df.sparkSession)
    vocabulary = WorkerSingleton(
        documents_df.sparkSession, Vocabulary, read_ranks(rank_file)
    )
    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        partial(_encode_batches, vocabulary=vocabulary, pattern=pattern),
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, rank_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes; null if ``ids`` is null or has a null or unknown id."""
    vocabulary = WorkerSingleton(
        encoded_df.sparkSession, Vocabulary, read_ranks(rank_file)
    )
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, vocabulary=vocabulary),
        "doc_id long, ids array<int>, decoded binary",
    )


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read one Base64 token and its rank (also its id) per line. All 256 single-byte tokens must be present."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{rank_file} lacks a token for some byte, so it cannot encode every text."
        )
    return ranks


class Vocabulary:
    """A BPE vocabulary that encodes and decodes Arrow arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._padding = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(self._padding + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, texts: pa.Array, pattern: str) -> pa.ListArray:
        """Encode each text as a list of token ids. The texts must be non-null."""
        splitter = regex.compile(pattern)
        pieces_per_text = [
            pa.array(splitter.findall(text.as_py(), concurrent=False), pa.string())
            for text in texts
        ]
        pieces = (
            pa.chunked_array(pieces_per_text, pa.string())
            .combine_chunks()
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids_per_piece = self._piece_ids(pieces.dictionary).take(pieces.indices)
        text_offsets = ids_per_piece.offsets.to_numpy()[
            sizes_to_offsets([len(text_pieces) for text_pieces in pieces_per_text])
        ]
        return to_list_array(ids_per_piece.flatten(), np.diff(text_offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(self._padding).to_numpy()
        tokens = self._tokens.take(
            np.where(flat_ids < 0, self._padding, np.minimum(flat_ids, self._padding))
        )
        decoded = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. Pieces already in the vocabulary skip merging; others are bucketed by length."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            vocab_ids < 0,
            np.searchsorted(_PADDED_WIDTHS, pc.binary_length(pieces).to_numpy()),
            -1,
        )
        results = [
            to_list_array(
                vocab_ids[vocab_ids >= 0],
                np.ones(np.count_nonzero(vocab_ids >= 0), int),
            )
        ]
        for bucket in np.unique(buckets[buckets >= 0]):
            bucket_pieces = pieces.filter(buckets == bucket)
            if bucket < len(_PADDED_WIDTHS):
                results.append(
                    self._merge_matrix(bucket_pieces, _PADDED_WIDTHS[bucket])
                )
            else:
                results.append(
                    pa.array(
                        map(self._merge_long, bucket_pieces.to_pylist()),
                        pa.list_(pa.int32()),
                    )
                )
        inverse_order = np.empty(len(pieces), np.int64)
        inverse_order[np.argsort(buckets, kind="stable")] = np.arange(len(pieces))
        return pa.concat_arrays(results).take(inverse_order)

    def _merge_matrix(self, pieces: pa.Array, width: int) -> pa.ListArray:
        data, lengths = strings_to_bytes(pieces)
        # Pad one column on each side so that every merged token has two neighbours.
        ids = np.full((len(pieces), width + 2), self._padding, np.int32)
        ids[:, 1:-1][np.arange(width) < lengths[:, None]] = self._byte_ids[data]
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        result = np.full_like(ids, self._padding)
        piece_indices = np.arange(len(pieces))
        while len(piece_indices):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged_ids != MISSING
            result[piece_indices[~active], : ids.shape[1]] = ids[~active]
            new_width = ids.shape[1] - 1
            keep_mask = active[:, None] & (
                np.arange(ids.shape[1]) != merge_pos[:, None]
            )
            ids = ids[keep_mask].reshape(-1, new_width)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, new_width - 1)
            piece_indices = piece_indices[active]
            merge_pos = merge_pos[active]
            merged_ids = merged_ids[active]
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._pair_ranks(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._pair_ranks(
                merged_ids, ids[rows, merge_pos + 1]
            )
        is_token = result != self._padding
        return to_list_array(result[is_token], is_token.sum(axis=1))

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge using a heap and a linked list of token start offsets; ``next_start`` is -1 where no token starts."""
        size = len(piece)
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = []

        def push_candidate(start: int, stop: int) -> None:
            if (
                start >= 0
                and stop >= 0
                and (rank := self._ranks.get(piece[start:stop])) is not None
            ):
                heapq.heappush(heap, (rank, start, stop))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = next_start[start]
            if middle >= 0 and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = (
                    stop,
                    -1,
                    start,
                )
                push_candidate(prev_start[start], stop)
                push_candidate(start, next_start[stop])
        return [
            self._ranks[piece[start:stop]]
            for start, stop in enumerate(next_start)
            if stop >= 0
        ]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.lookup(left.astype(np.int64) << 32 | right)

    @cached_property
    def _pairs(self) -> IntHashTable:
        """Map each mergeable pair of token ids to the rank of the merged token."""
        ranks = self._ranks
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        return IntHashTable(
            {
                ranks[a] << 32 | ranks[b]: rank
                for a, b, rank in splits
                if a in ranks and b in ranks
            }
        )


def _encode_batches(
    batches: Batches, vocabulary: WorkerSingleton[Vocabulary], pattern: str
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": vocabulary.get().encode(texts, pattern)}
        )


def _decode_batches(
    batches: Batches, vocabulary: WorkerSingleton[Vocabulary]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(
            batch, batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        ):
            yield chunk.append_column("decoded", vocabulary.get().decode(chunk["ids"]))
