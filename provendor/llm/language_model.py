"""Compute document likelihoods under a unigram subword model, marginalised over all segmentations.

Pieces and initial scores come from an existing SentencePiece vocabulary, which is never modified. Text is split into
lowercase words (see ``word_counts``), each prefixed with a space, followed by an end-of-document token. Pieces never
span words, so the forward algorithm runs once per distinct word in a batch, and word log probabilities are summed per
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from sentencepiece import SentencePieceProcessor

from provendor.llm.batches import (
    Batches,
    WorkerSingleton,
    sizes_to_parent_indices,
    split_words,
    iter_text_batches,
    configure_arrow_batch_size,
)
from provendor.llm.lattice import Lattice, PieceTrie
from provendor.llm.word_counts import END

# The initial end-of-document probability assumes about 1,000 pieces per document.
_END_PROBABILITY = 1e-3
_TEXT_BYTES_PER_BATCH = 8 * 2**20
_BYTES_PER_LATTICE = 2**16


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model. ``log_probabilities`` holds natural logs for ``pieces``, then for the end-of-document token."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> SubwordModel:
        """Build a model from a SentencePiece vocabulary, weighting pieces by their scores.

        Unigram scores are log probabilities. BPE scores are negated ranks, converted to probabilities by Zipf's law.
        Missing single bytes are added with the minimum weight as a byte fallback, so any text can be segmented.
        """
        processor = SentencePieceProcessor(model_file=str(model_file))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        piece_scores = {
            processor.id_to_piece(i).replace("▁", " ").encode(): processor.get_score(i)
            for i in piece_ids
        }
        subword_scores = {
            piece: score
            for piece, score in piece_scores.items()
            if b" " not in piece[1:]
        }
        scores = np.array(list(subword_scores.values()))
        are_ranks = np.all(scores == np.round(scores))
        weights = dict(
            zip(
                subword_scores,
                1 / (1 - scores) if are_ranks else np.exp(scores),
                strict=True,
            )
        )
        return cls.from_weights(weights)

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> SubwordModel:
        """Build a model by normalising positive weights. Bytes missing from the vocabulary get the minimum weight."""
        weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        probabilities = np.array(list(weights.values())) / sum(weights.values())
        return cls(
            tuple(weights),
            np.log(np.append(probabilities * (1 - _END_PROBABILITY), _END_PROBABILITY)),
        )

    def adapted_to(
        self, word_counts: DataFrame, prior_weight: float = 10_000
    ) -> SubwordModel:
        """Return the model after one expectation-maximisation (EM) step over all words from ``count_words``.

        The current probabilities act as a prior worth ``prior_weight`` pseudo-counts in total, so none drops to zero.
        """
        index = WorkerSingleton(word_counts.sparkSession, PieceTrie, self.pieces)
        e_step = partial(
            _compute_expected_counts,
            index=index,
            log_probabilities=self.log_probabilities,
        )
        piece_counts = (
            word_counts.mapInArrow(e_step, "piece long, uses double")
            .groupBy("piece")
            .agg(F.sum("uses").alias("uses"))
        )
        totals = prior_weight * np.exp(self.log_probabilities)
        counts_table = piece_counts.toArrow()
        totals[counts_table["piece"].to_numpy()] += counts_table["uses"].to_numpy()
        return SubwordModel(self.pieces, np.log(totals / totals.sum()))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``score`` (log10 probability of the full ``text``) without a shuffle.

        Null or empty text gets the end-of-document probability. Rows are scored independently, including duplicates
        and rows with a null id. Other columns are ignored, and empty input produces an empty result.
        """
        configure_arrow_batch_size(documents.sparkSession)
        index = WorkerSingleton(documents.sparkSession, PieceTrie, self.pieces)
        texts = documents.select(
            col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
        )
        score_partition = partial(
            _score_batches, index=index, log_probabilities=self.log_probabilities
        )
        return texts.mapInArrow(
            score_partition, "doc_id long, text_hash long, score double"
        )


def _build_lattices(
    batches: Batches, index: WorkerSingleton[PieceTrie]
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch, words in iter_text_batches(batches, _BYTES_PER_LATTICE, "word"):
        yield batch, Lattice(pc.binary_join_element_wise("", words, " "), index.get())


def _compute_expected_counts(
    batches: Batches, index: WorkerSingleton[PieceTrie], log_probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(log_probabilities))
    for batch, lattice in _build_lattices(batches, index):
        word_counts = batch["count"].to_numpy()
        is_end = pc.equal(batch["word"], END).to_numpy(zero_copy_only=False)
        piece_counts += lattice.expected_counts(
            log_probabilities, np.where(is_end, 0, word_counts)
        )
        piece_counts[-1] += word_counts[is_end].sum()
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )


def _score_batches(
    batches: Batches, index: WorkerSingleton[PieceTrie], log_probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        words, words_per_doc = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        lattices = _build_lattices(
            [pa.record_batch({"word": encoded.dictionary})], index
        )
        word_scores = np.concatenate(
            [
                [],
                *(
                    lattice.log_likelihoods(log_probabilities)
                    for _, lattice in lattices
                ),
            ]
        )
        doc_scores = (
            np.bincount(
                sizes_to_parent_indices(words_per_doc),
                word_scores[encoded.indices.to_numpy()],
                len(batch),
            )
            + log_probabilities[-1]
        )
        yield batch.drop_columns("text").append_column(
            "score", pa.array(doc_scores / np.log(10))
        )
