"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard consists of three headerless little-endian files:

- ``NAME.tokens``: the token ids as uint16, or uint32 if the vocabulary requires it;
- ``NAME.offsets``: the uint64 start offset of each document in ``NAME.tokens``, followed by the final end offset;
- ``NAME.doc_ids``: one int64 id per document.

The Parquet table ``manifest`` lists the shards with their ``base``, the number of tokens in all earlier shards. It is
written last and lists only files from successful tasks, so orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from provendor.llm.batches import (
    Batches,
    WorkerSingleton,
    split_batch,
    iter_text_batches,
)
from provendor.llm.tokenizing import (
    PACKED_ID_DTYPE,
    TEXT_BYTES_PER_BATCH,
    TextEncoder,
    broadcast_encoder,
)
from provendor.operators.ranking import sort_into_range_partitions, with_running_sum
from provendor.sources import files
from provendor.sources.scratch import stage

_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_TOKENS_PER_BATCH = 2**21


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write the token ids to ``folder``.

    The folder must not already contain a manifest, and must be accessible to Spark and PyArrow on every executor. A
    shard is closed at the end of its partition or soon after ``shard_tokens`` ids; documents are never split. A null or
    empty text yields only ``end_id``. Every row is written: rows with the same ``doc_id`` are ordered by text, and null
    ids sort first. Other columns are ignored. Empty input gives an empty manifest.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    texts = documents.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoder = broadcast_encoder(spark, tokenizer_file)
    write_shards = partial(
        _write_shards,
        folder=folder,
        encoder=encoder,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    shards = sorted_texts.mapInArrow(
        write_shards, "name string, id_bytes long, documents long, tokens long"
    )
    staged_shards = stage(shards.withColumn("position", monotonically_increasing_id()))
    shard_offsets = with_running_sum(
        sort_into_range_partitions(staged_shards, "position"), "tokens", "end"
    )
    manifest = shard_offsets.select(
        *shards.columns, (col("end") - col("tokens")).alias("base")
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is packed as little-endian uint32. Local or mounted files are memory-mapped, and files in an object store
    are fetched with range reads.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(
        max(min(manifest.count(), 4 * spark.sparkContext.defaultParallelism), 1)
    )
    return repartitioned.mapInArrow(
        partial(_read_shards, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a qualified Hadoop path, which is unescaped and uses s3a for S3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))


def _write_shards(
    batches: Batches,
    folder: str,
    encoder: WorkerSingleton[TextEncoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    text_batches = iter_text_batches(batches, TEXT_BYTES_PER_BATCH)
    for first_batch in text_batches:
        filesystem, root = resolve_filesystem(folder)
        filesystem.create_dir(root)
        id_bytes = 2 if max(encoder.get().vocabulary_size, end_id + 1) <= 2**16 else 4
        shard_name, num_documents, num_tokens = uuid.uuid4().hex, 0, 0
        with ExitStack() as stack:
            token_file, offset_file, id_file = (
                stack.enter_context(
                    filesystem.open_output_stream(f"{root}/{shard_name}.{extension}")
                )
                for extension in ("tokens", "offsets", "doc_ids")
            )
            offset_file.write(np.zeros(1, _OFFSET))
            for rows, texts in chain([first_batch], text_batches):
                ids, offsets = encoder.get().encode(texts, end_id)
                token_file.write(ids.astype(f"<u{id_bytes}"))
                offset_file.write((num_tokens + offsets[1:]).astype(_OFFSET))
                id_file.write(
                    rows["doc_id"]
                    .fill_null(_NULL_ID_SENTINEL)
                    .to_numpy()
                    .astype(_DOC_ID)
                )
                num_documents, num_tokens = num_documents + len(rows), num_tokens + len(
                    ids
                )
                if num_tokens >= shard_tokens:
                    break
        yield pa.record_batch(
            {
                "name": [shard_name],
                "id_bytes": [id_bytes],
                "documents": [num_documents],
                "tokens": [num_tokens],
            }
        )


def _read_shards(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{root}/{shard['name']}"
        id_bytes = shard["id_bytes"]
        with open_file(f"{path}.offsets") as offset_file, open_file(
            f"{path}.doc_ids"
        ) as id_file:
            offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET).astype(np.int64)
            doc_ids = np.frombuffer(id_file.read_buffer(), _DOC_ID)
        spans = {"start": shard["base"] + offsets[:-1], "n_tokens": np.diff(offsets)}
        index = pa.record_batch(
            {"doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID_SENTINEL), **spans}
        )
        with open_file(f"{path}.tokens") as token_file:
            if token_file.size() != shard["tokens"] * id_bytes:
                raise OSError(
                    f"{path}.tokens does not have the size that the manifest states."
                )
            for rows in split_batch(index, spans["n_tokens"], _TOKENS_PER_BATCH):
                end_offsets = np.cumsum(rows["n_tokens"].to_numpy())
                ids = np.frombuffer(
                    token_file.read_buffer(end_offsets[-1] * id_bytes), f"<u{id_bytes}"
                ).astype(PACKED_ID_DTYPE)
                yield rows.append_column(
                    "ids",
                    pa.array(
                        [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(ids, end_offsets[:-1])
                        ]
                    ),
                )
