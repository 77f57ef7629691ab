"""SentencePiece encoding and decoding, using a lookup table of the distinct chunks in the corpus.

Normalisation replaces each space with a word boundary marker, and no piece spans a word and the markers after it. A
chunk (a run of markers plus the following word) therefore has the same token ids in any context. Each distinct chunk
in the corpus is tokenized once, and its ids are joined back by position.

Exploding to one row per word would inflate the data many times over. Instead, texts are grouped into blocks of a few MB
and dictionary-encoded: each block has a list of distinct chunks and a layout that maps every position to one of them.
The lookup table is hash-partitioned into shards. A block sends each shard its chunks as one compressed row and receives
their ids in the same order, so even the most frequent word is shuffled only once per block. Layouts bypass the shuffle:
each is written to the shared scratch folder and read by the task that reassembles the block.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from provendor.llm.batches import (
    Batches,
    WorkerSingleton,
    bytes_to_strings,
    to_list_array,
    sizes_to_offsets,
    strings_to_bytes,
    split_batch,
    compress_array,
    stream_groups,
    iter_text_batches,
    decompress_array,
    configure_arrow_batch_size,
)
from provendor.llm.token_files import resolve_filesystem
from provendor.llm.tokenizing import PACKED_ID_DTYPE
from provendor.sources import files
from provendor.sources.scratch import releases_scratch, new_scratch_folder

WORD_BOUNDARY_MARKER = "▁"

# Appending this protobuf record to a model disables its character map, dummy prefix and extra whitespace removal.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")

_PART_SCHEMA = "block long, shard int, doc_ids array<long>, data binary"
_CHUNK_SORT_KEYS = [("home", "ascending"), ("chunk", "ascending")]

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

# A shard clears its lookup table above this size, so it does not run out of memory with too few shuffle partitions.
_MAX_TABLE_CHUNKS = 2**20

_BYTES_PER_CALL = 2**20


@releases_scratch
def encode(
    documents: DataFrame,
    model_file: str | Path,
    framed: bool = True,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full ``text``, matching sentencepiece with sampling disabled.

    Ids are packed as little-endian uint32. If ``framed``, they are wrapped in the model's BOS and EOS ids, and a null
    or empty text yields only those two. Every row is encoded, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored, and empty input gives an empty result. Raises ``ValueError`` if the model has a piece
    that spans two words. ``block_bytes`` does not affect the result; a longer text just produces a larger block.
    """
    spark = documents.sparkSession
    model = _broadcast_model(spark, model_file)
    folder = files.qualify_path(spark, new_scratch_folder(spark))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(documents["doc_id"].cast("long"), "text")
    build_blocks = partial(
        _blocks, model=model, size=block_bytes, shards=shards, folder=folder
    )
    texts.mapInArrow(build_blocks, _PART_SCHEMA).write.parquet(
        f"{folder}/parts.parquet"
    )
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts.parquet")
    chunk_lists = parts.filter(parts.shard < shards)
    layouts = parts.filter(parts.shard == shards)
    lookup_results = chunk_lists.repartitionById(shards, "shard").mapInArrow(
        partial(_lookup_chunk_ids, model=model), _PART_SCHEMA
    )
    by_block = (
        lookup_results.union(layouts)
        .repartition("block")
        .sortWithinPartitions("block", "shard")
    )
    reassemble = partial(
        _reassemble_by_position, model=model, framed=framed, folder=folder
    )
    return by_block.mapInArrow(reassemble, "doc_id long, ids binary")


def decode(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text, matching sentencepiece.

    The text is null if ``ids`` is null or contains an out-of-range id. BOS and EOS ids produce no output, and each
    invalid UTF-8 byte becomes U+FFFD.
    """
    model = _broadcast_model(encoded.sparkSession, model_file)
    ids = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return ids.mapInArrow(
        partial(_decode_batches, model=model), "doc_id long, ids binary, decoded string"
    )


class SentencePieceCodec:
    """SentencePiece encoding and decoding operations on Arrow arrays."""

    def __init__(self, model_proto: bytes):
        self._whole = SentencePieceProcessor(model_proto=model_proto)
        self._bare = SentencePieceProcessor(
            model_proto=model_proto + _IDENTITY_NORMALIZER_SPEC
        )
        self._pieces = self._whole.id_to_piece(list(range(self._whole.vocab_size())))
        if multiword_piece := next(
            (
                piece
                for piece in self._pieces
                if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            ),
            None,
        ):
            raise ValueError(
                f"The piece {multiword_piece!r} spans two words, so words cannot be segmented on their own."
            )
        special_ids = (self._whole.bos_id(), self._whole.eos_id())
        self.begin, self.end = (
            PACKED_ID_DTYPE.type(token_id).tobytes() if token_id >= 0 else b""
            for token_id in special_ids
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning all chunks in order and the chunk count per text."""
        data, lengths = strings_to_bytes(
            pa.array(self._whole.normalize(texts.to_pylist()), pa.string())
        )
        first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = is_boundary[
            sizes_to_offsets(lengths)
        ] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return bytes_to_strings(data, chunk_offsets), np.diff(
            np.searchsorted(chunk_offsets, sizes_to_offsets(lengths))
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Tokenize each chunk and return its packed ids."""
        ids = self._bare.encode(chunks.cast(pa.string()).to_pylist(), num_threads=1)
        packed_ids = np.fromiter(chain.from_iterable(ids), PACKED_ID_DTYPE)
        return bytes_to_strings(
            packed_ids, PACKED_ID_DTYPE.itemsize * sizes_to_offsets(list(map(len, ids)))
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to text, falling back to sentencepiece for invalid UTF-8."""
        token_bytes, is_empty_token, is_continuation_byte = self._spellings
        has_valid_length = (
            pc.binary_length(packed_ids).fill_null(1).to_numpy()
            % PACKED_ID_DTYPE.itemsize
            == 0
        )
        data, lengths = strings_to_bytes(pc.if_else(has_valid_length, packed_ids, b""))
        ids = np.minimum(data.view(PACKED_ID_DTYPE), len(self._pieces))
        offsets = sizes_to_offsets(lengths // PACKED_ID_DTYPE.itemsize)
        empty_mask = is_empty_token[ids]
        lookup_indices = ids.copy()
        nonempty_positions = np.append(np.flatnonzero(~empty_mask), len(ids))
        prefix_ends = np.minimum(
            nonempty_positions[np.searchsorted(nonempty_positions, offsets[:-1])] + 1,
            offsets[1:],
        )
        for start, stop in zip(
            offsets[:-1].tolist(), prefix_ends.tolist(), strict=True
        ):
            lookup_indices[start:stop] += len(is_empty_token)
        texts = pc.if_else(
            has_valid_length,
            pc.binary_join(
                to_list_array(token_bytes.take(lookup_indices), np.diff(offsets)), b""
            ),
            None,
        )
        if not is_continuation_byte[ids[1:][empty_mask[:-1]]].any():
            with suppress(pa.ArrowInvalid):
                return texts.cast(pa.string())
        id_lists = pc.if_else(
            texts.is_valid(), to_list_array(ids, np.diff(offsets)), None
        ).to_pylist()
        return pa.array(
            [
                None if token_ids is None else self._whole.decode(token_ids)
                for token_ids in id_lists
            ],
            pa.string(),
        )

    @cached_property
    def _spellings(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Lookup tables by token id: decoded bytes, an empty-output mask and a UTF-8 continuation byte mask.

        The bytes table holds the mid-text forms, then the start-of-text forms, which omit the dummy prefix. The latter
        still apply after leading ids that produce no output, such as BOS. One extra id past the end of the vocabulary
        represents all out-of-range ids.
        """
        word_id = next(
            token_id
            for token_id, piece in enumerate(self._pieces)
            if re.fullmatch(rf"{WORD_BOUNDARY_MARKER}\w+", piece)
        )
        decode = partial(self._whole.decode, num_threads=1)
        token_ids = range(len(self._pieces))
        byte_tokens = {
            token_id: bytes.fromhex(self._pieces[token_id][3:5])
            for token_id in filter(self._whole.is_byte, token_ids)
        }

        def to_token_bytes(texts: list[str]) -> list[bytes | None]:
            return [
                *(
                    byte_tokens.get(token_id, text.encode())
                    for token_id, text in enumerate(texts)
                ),
                None,
            ]

        word_text = decode([word_id])
        mid_text_forms = [
            text[len(word_text) :]
            for text in decode([[word_id, token_id] for token_id in token_ids])
        ]
        token_bytes = pa.array(
            to_token_bytes(mid_text_forms)
            + to_token_bytes(decode([[token_id] for token_id in token_ids])),
            pa.binary(),
        )
        is_empty_token = [
            text == word_text
            for text in decode([[token_id, word_id] for token_id in token_ids])
        ]
        is_continuation_byte = [
            b"\x80" <= byte_tokens.get(token_id, b"") < b"\xc0"
            for token_id in token_ids
        ]
        return (
            token_bytes,
            np.array([*is_empty_token, False]),
            np.array([*is_continuation_byte, False]),
        )


def _broadcast_model(
    spark: SparkSession, model_file: str | Path
) -> WorkerSingleton[SentencePieceCodec]:
    """Broadcast a model, loading it on the driver first so that an invalid one fails before any job starts."""
    model_proto = Path(model_file).read_bytes()
    SentencePieceCodec(model_proto)
    configure_arrow_batch_size(spark)
    return WorkerSingleton(spark, SentencePieceCodec, model_proto)


def _blocks(
    batches: Batches,
    model: WorkerSingleton[SentencePieceCodec],
    size: int,
    shards: int,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block, yielding one row of chunks per shard and a final row with the layout file name.

    The layout holds the chunk count per text, the frequency of each distinct chunk, and the frequency rank of the chunk
    at each position, which takes about 14 bits. A retried task writes to a new file name.
    """
    filesystem, root = resolve_filesystem(folder)
    for block_id, (rows, _) in enumerate(
        iter_text_batches(batches, size), TaskContext.get().partitionId() << 32
    ):
        chunked_batches = (
            model.get().chunks(texts)
            for _, texts in iter_text_batches([rows], _BYTES_PER_CALL)
        )
        chunks, chunk_counts = zip(*chunked_batches, strict=True)
        dict_encoded = pa.concat_arrays(chunks).dictionary_encode()
        dict_indices = dict_encoded.indices.to_numpy()
        shard_ids = (
            np.fromiter(map(crc32, dict_encoded.dictionary.to_pylist()), np.int64)
            % shards
        )
        order = pc.sort_indices(
            pa.table([shard_ids, dict_encoded.dictionary], ["home", "chunk"]),
            _CHUNK_SORT_KEYS,
        ).to_numpy()
        used_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
        chunk_lists = pc.binary_join(
            to_list_array(dict_encoded.dictionary.take(order), shard_sizes), _SEPARATOR
        ).to_pylist()
        frequencies = np.bincount(dict_indices)[order]
        ranks = np.argsort(order[_argsort_by_frequency(frequencies)])
        layout = np.concatenate(
            [*chunk_counts, frequencies, ranks[dict_indices]]
        ).astype(PACKED_ID_DTYPE)
        layout_name = f"{uuid.uuid4().hex}.layout"
        with filesystem.open_output_stream(f"{root}/{layout_name}") as file:
            file.write(compress_array(layout))
        yield pa.record_batch(
            {
                "block": np.full(len(used_shards) + 1, block_id),
                "shard": np.append(used_shards, shards).astype(np.int32),
                "doc_ids": to_list_array(
                    rows["doc_id"], [0] * len(used_shards) + [len(rows)]
                ),
                "data": [
                    *(
                        compress_array(np.frombuffer(chunk_list, np.uint8))
                        for chunk_list in chunk_lists
                    ),
                    layout_name.encode(),
                ],
            }
        )


def _lookup_chunk_ids(
    batches: Batches, model: WorkerSingleton[SentencePieceCodec]
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk list with its chunk count, token count per chunk and token ids, using a per-shard cache."""
    cache: dict[bytes, bytes] = {}

    def lookup_ids(chunk_list: bytes) -> bytes:
        if len(cache) > _MAX_TABLE_CHUNKS:
            cache.clear()
        chunks = decompress_array(chunk_list, np.uint8).tobytes().split(_SEPARATOR)
        if cache_misses := [chunk for chunk in chunks if chunk not in cache]:
            cache.update(
                zip(
                    cache_misses,
                    model.get().segment(pa.array(cache_misses)).to_pylist(),
                    strict=True,
                )
            )
        ids, lengths = strings_to_bytes(pa.array([cache[chunk] for chunk in chunks]))
        header = np.append(len(chunks), lengths // PACKED_ID_DTYPE.itemsize).astype(
            PACKED_ID_DTYPE
        )
        return compress_array(np.concatenate([header, ids.view(PACKED_ID_DTYPE)]))

    for rows in filter(len, batches):
        yield rows.drop_columns("data").append_column(
            "data", pa.array(map(lookup_ids, rows["data"].to_pylist()))
        )


def _reassemble_by_position(
    batches: Batches,
    model: WorkerSingleton[SentencePieceCodec],
    framed: bool,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    for _, group_batches in stream_groups(batches, ["block"]):
        parts = pa.Table.from_batches(group_batches)
        *lookup_results, layout_name = parts["data"].to_pylist()
        with filesystem.open_input_file(f"{root}/{layout_name.decode()}") as file:
            layout = decompress_array(file.read(), PACKED_ID_DTYPE)
        token_counts, ids = [layout[:0]], [layout[:0]]
        for result in (
            decompress_array(data, PACKED_ID_DTYPE) for data in lookup_results
        ):
            token_counts.append(result[1 : result[0] + 1])
            ids.append(result[result[0] + 1 :])
        ids_by_chunk = bytes_to_strings(
            np.concatenate(ids),
            PACKED_ID_DTYPE.itemsize * sizes_to_offsets(np.concatenate(token_counts)),
        )
        doc_ids = parts["doc_ids"][-1].values
        chunk_counts, frequencies, ranks = np.split(
            layout, [len(doc_ids), len(doc_ids) + len(ids_by_chunk)]
        )
        ids_by_rank = ids_by_chunk.take(_argsort_by_frequency(frequencies))
        for rows in split_batch(
            pa.record_batch({"doc_id": doc_ids, "size": chunk_counts}),
            chunk_counts,
            _BYTES_PER_CALL // 8,
        ):
            batch_ranks, ranks = np.split(ranks, [rows["size"].to_numpy().sum()])
            packed_ids = pc.binary_join(
                to_list_array(ids_by_rank.take(batch_ranks), rows["size"].to_numpy()),
                b"",
            )
            if framed:
                packed_ids = pc.binary_join_element_wise(
                    model.get().begin, packed_ids, model.get().end, b""
                )
            yield pa.record_batch({"doc_id": rows["doc_id"], "ids": packed_ids})


def _argsort_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    return np.argsort(-frequencies.astype(np.int64), kind="stable")


def _decode_batches(
    batches: Batches, model: WorkerSingleton[SentencePieceCodec]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in split_batch(
            batch,
            pc.binary_length(batch["ids"]).fill_null(0).to_numpy(),
            _BYTES_PER_CALL,
        ):
            yield rows.append_column(
                "decoded", model.get().decode(rows["ids"].cast(pa.binary()))
            )
