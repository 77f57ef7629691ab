"""Corpus word counts and a Laplace-smoothed unigram model, used as a baseline for other language models.

Text is split on ASCII whitespace, and A to Z are lowercased. Every text, including null and empty ones, gets an
end-of-text token, represented by the empty string.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    xxhash64,
)

from provendor.llm.batches import (
    Batches,
    sizes_to_parent_indices,
    split_words,
    iter_text_batches,
    configure_arrow_batch_size,
)
from provendor.sources.scratch import stage

END = ""

_TEXT_SLICE_BYTES = 8 * 2**20


def count_words(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``word`` in the ``text`` column, staged in the shared scratch directory."""
    configure_arrow_batch_size(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        _count_words_in_batches, "word string, count long"
    )
    return stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def compute_laplace_scores(
    documents: DataFrame, counts: DataFrame, max_broadcast_words: int = 500_000
) -> DataFrame:
    """Score each distinct (``doc_id``, text) pair as the sum of log10((count + 1) / (train_tokens + vocab_size + 1)).

    Returns ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` (tokens found in ``counts``), ``train_tokens`` and
    ``base_score``. Up to ``max_broadcast_words`` of the most frequent short words are broadcast to avoid shuffling
    them. All other words are looked up with a join. The result does not depend on this limit.
    """
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    frequent = documents.sparkSession.sparkContext.broadcast(
        _get_most_frequent_words(counts, max_broadcast_words)
    )
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    schema = "doc_id long, text_hash long, n_tokens long, known long, log_counts double, rare array<string>"
    partial_scores = stage(
        texts.mapInArrow(partial(_score_frequent_words, frequent=frequent), schema)
    )
    key_cols = ["doc_id", "text_hash"]
    rare_words = partial_scores.select(*key_cols, explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_scores = rare_words.select(
        *key_cols, lit(1).alias("known"), log10(col("count") + 1).alias("log_counts")
    )
    all_scores = partial_scores.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    n_copies = count("n_tokens")
    n_tokens = F.max("n_tokens")
    return all_scores.groupBy(*key_cols).agg(
        n_tokens.alias("n_tokens"),
        (F.sum("known") / n_copies).cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.sum("log_counts") / n_copies
            - n_tokens * log10(lit(train_tokens + vocab_size + 1))
        ).alias("base_score"),
    )


def _count_words_in_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_batches(batches, _TEXT_SLICE_BYTES):
        words, _ = split_words(pc.ascii_lower(texts))
        yield pa.RecordBatch.from_struct_array(words.value_counts()).rename_columns(
            ["word", "count"]
        )
        yield pa.record_batch({"word": [END], "count": [len(texts)]})


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words of at most 32 bytes. A coarse count histogram finds the cutoff without a sort."""
    short_words = counts.filter(octet_length("word") <= 32).withColumn(
        "level", floor(4 * log2("count"))
    )
    histogram = (
        short_words.groupBy("level")
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    top_levels = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return (
        short_words.filter(col("level").isin(top_levels.tolist()))
        .drop("level")
        .toArrow()
    )


def _score_frequent_words(
    batches: Batches, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the log counts of each text's frequent words, and list the remaining words for the join."""
    for batch, texts in iter_text_batches(batches, _TEXT_SLICE_BYTES):
        words, sizes = split_words(pc.ascii_lower(texts))
        encoded = pa.concat_arrays([pa.array([END]), words]).dictionary_encode()
        token_ids = np.insert(encoded.indices.to_numpy()[1:], np.cumsum(sizes), 0)
        row_indices = sizes_to_parent_indices(sizes + 1)
        counts = np.zeros(len(encoded.dictionary) + 1)
        frequent_ids = pc.index_in(
            frequent.value["word"], encoded.dictionary
        ).fill_null(len(encoded.dictionary))
        counts[frequent_ids.to_numpy()] = frequent.value["count"].to_numpy()
        rare_indices = np.flatnonzero((counts == 0)[token_ids])
        rare_offsets = np.searchsorted(
            row_indices[rare_indices], np.arange(len(batch) + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_tokens": sizes + 1,
                "known": sizes + 1 - np.diff(rare_offsets),
                "log_counts": np.bincount(row_indices, np.log10(counts + 1)[token_ids]),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32),
                    encoded.dictionary.take(token_ids[rare_indices]),
                ),
            }
        )
