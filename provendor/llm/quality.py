"""Positive-unlabelled (PU) text quality classifier, trained on trusted documents and the unlabelled corpus.

A logistic regression is first fitted to separate trusted from unlabelled documents. Its scores over the whole corpus
are used to estimate the class prior (the fraction of good documents). Given that prior, the final classifier minimises
the non-negative risk from ``pu_learning``. No negative examples are required.

The texts are read once. Their features are cached on the executors, and all later passes aggregate the cached features.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit

from provendor.llm.batches import Batches, strings_to_bytes, configure_arrow_batch_size
from provendor.llm.descent import sigmoid
from provendor.llm.pu_learning import (
    UnlabelledDataset,
    estimate_prior,
    fit_pu_logistic_regression,
    fit_non_negative_risk,
)
from provendor.llm.quality_features import (
    NUM_FEATURES,
    NUM_SHAPE_FEATURES,
    extract_text_features,
    estimate_word_counts,
)
from provendor.llm.sampling import bounded_sample
from provendor.sources.scratch import cached, stage

_SCORE_BINS = 1000
_TEXTS_PER_BATCH = 1000
_PARTIAL_SUMS_PER_TASK = 200
_ROWS_PER_TASK = 50_000
_SUMS_PER_TASK = 1024
_PARTIAL_SUM_SCHEMA = "total array<double>"

BlockAggregator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Linear model over the text features and each shape feature's distance outside its range in trusted texts."""

    usual_range: np.ndarray
    mean_features: np.ndarray
    weights: np.ndarray | None = None
    prior: float = 0.5

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good quality. Null texts and texts without words score 0."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = (
                texts.slice(start, _TEXTS_PER_BATCH)
                for start in range(0, len(texts), _TEXTS_PER_BATCH)
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self.probabilities(extract_text_features(batch))
                            for batch in batches
                        ),
                    ]
                )
            )

        return score_texts(text)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Score feature rows from ``extract_text_features``. Fall back to the prior if the model has no weights."""
        scores = (
            self.prior
            if self.weights is None
            else sigmoid((self.examples(features) * self.weights).sum(axis=1))
        )
        return np.where(features.any(axis=1), scores, 0.0)

    def examples(self, features: np.ndarray) -> np.ndarray:
        """Build the linear model's design matrix from the output of ``extract_text_features``."""
        shape_features, (low, high) = features[:, :NUM_SHAPE_FEATURES], self.usual_range
        # Widen the tolerance for very short texts, whose features have high variance.
        tolerance = high - low + 0.01 + 2 / estimate_word_counts(features)[:, None]
        out_of_range = [
            np.tanh(np.maximum(excess, 0) / tolerance)
            for excess in (low - shape_features, shape_features - high)
        ]
        columns = [
            *out_of_range,
            features - self.mean_features,
            np.ones((len(features), 1)),
        ]
        return np.concatenate(columns, axis=1, dtype=np.float32)


def train_quality_model(
    documents: DataFrame, trusted_df: DataFrame, max_rows: int = 6000
) -> QualityModel:
    """Train a quality model, using the ``documents`` whose ``doc_id`` is in ``trusted_df`` as positive examples.

    At most ``max_rows`` trusted documents are sampled by hash and deduplicated by id. The unlabelled risk and feature
    means use all distinct rows of ``documents``, while the prior also counts duplicates. Scores depend only on
    ``text``; other columns are ignored. Texts without words are excluded. With fewer than two trusted texts (for
    example, an empty table), training is skipped and every text with words scores 0.5.
    """
    with cached(_featurize_documents(documents)) as features_df:
        return _fit_model(features_df, trusted_df, max_rows)


def score_corpus(
    documents: DataFrame, trusted_df: DataFrame, held_out: Column, max_rows: int = 6000
) -> DataFrame:
    """Train on the rows that are not held out and return ``doc_id``, ``held_out`` and ``score`` for every row.

    Training works as in ``train_quality_model`` and shares one pass over the texts with scoring. A null ``held_out``
    is treated as false.
    """
    with cached(
        _featurize_documents(documents, held_out.eqNullSafe(True).alias("held_out"))
    ) as features_df:
        model = _fit_model(features_df.filter("NOT held_out"), trusted_df, max_rows)

        @arrow_udf("double")
        def score_features(packed_features: pa.Array) -> pa.Array:
            return pa.array(
                model.probabilities(_unpack_features(packed_features)), pa.float64()
            )

        return stage(
            features_df.select(
                "doc_id", "held_out", score_features("row").alias("score")
            )
        )


def _fit_model(
    features_df: DataFrame, trusted_df: DataFrame, max_rows: int
) -> QualityModel:
    corpus_df = features_df.filter("has_words")
    num_tasks = max(
        corpus_df.count() // _ROWS_PER_TASK + 1,
        corpus_df.sparkSession.sparkContext.defaultParallelism,
    )
    positives = _sample_features(
        corpus_df,
        corpus_df.join(trusted_df.select("doc_id"), "doc_id", "semi"),
        max_rows,
        seed=1,
    )
    if len(positives) < 2:
        return QualityModel(np.zeros((2, NUM_SHAPE_FEATURES)), np.zeros(NUM_FEATURES))
    unlabelled_sample = _sample_features(corpus_df, corpus_df, max_rows, seed=2)
    with _deduplicate_corpus(corpus_df) as distinct_df:
        means = _mean_over_corpus(
            distinct_df, num_tasks, lambda rows: rows.mean(axis=0, dtype=np.float64)
        ).astype(np.float32)
        model = QualityModel(
            np.quantile(positives[:, :NUM_SHAPE_FEATURES], [0.02, 0.98], axis=0), means
        )

        def compute_mean(block_mean: BlockAggregator) -> np.ndarray:
            return _mean_over_corpus(
                distinct_df,
                num_tasks,
                lambda rows: block_mean(model.examples(rows).astype(np.float64)),
            )

        unlabelled = UnlabelledDataset(compute_mean, model.examples(unlabelled_sample))
        initial_model = replace(
            model,
            weights=fit_pu_logistic_regression(
                model.examples(positives[::2]), unlabelled
            ),
        )
        compute_histogram = partial(_score_histogram, initial_model)
        prior = estimate_prior(
            compute_histogram(positives[1::2]),
            _sum_over_corpus(corpus_df, num_tasks, compute_histogram),
        )
        weights = fit_non_negative_risk(model.examples(positives), unlabelled, prior)
    return replace(model, weights=weights, prior=prior)


def _deduplicate_corpus(corpus_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Drop duplicate rows. If the ids are unique, so are the rows, and shuffling the features can be skipped."""
    has_unique_ids = corpus_df.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        nullcontext(corpus_df)
        if has_unique_ids
        else cached(corpus_df.select("doc_id", "row").distinct())
    )


def _featurize_documents(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return ``doc_id``, any extra columns, the packed feature vector as ``row``, and a ``has_words`` flag."""

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    configure_arrow_batch_size(documents.sparkSession)
    features_df = documents.select(
        "doc_id", *extra_columns, featurize("text").alias("row")
    )
    return features_df.withColumn(
        "has_words", col("row") != lit(np.zeros(NUM_FEATURES, np.float32).tobytes())
    )


def _unpack_features(packed_features: pa.Array) -> np.ndarray:
    return (
        strings_to_bytes(packed_features)[0].view(np.float32).reshape(-1, NUM_FEATURES)
    )


def _sample_features(
    corpus_df: DataFrame, eligible_df: DataFrame, limit: int, seed: int
) -> np.ndarray:
    """Collect a sample of feature rows. Ids are sampled first and broadcast, so only their features are shuffled."""
    sampled_ids_df = broadcast(
        bounded_sample(eligible_df.select("doc_id").dropna(), limit, seed)
    )
    sample_df = (
        corpus_df.join(sampled_ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
    )
    return _unpack_features(
        sample_df.toArrow().sort_by("doc_id")["row"].combine_chunks()
    )


def _sum_over_corpus(
    corpus_df: DataFrame, num_tasks: int, aggregate_block: BlockAggregator
) -> np.ndarray:
    """Sum ``aggregate_block`` over all blocks of cached features, using tree aggregation when there are many tasks."""

    def sum_to_batch(partial_sums: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if np.ndim(total := sum(partial_sums)):
            yield pa.record_batch({"total": [total.astype(np.float64)]})

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, _PARTIAL_SUMS_PER_TASK)
            for batch in batches
            for start in range(0, len(batch), _PARTIAL_SUMS_PER_TASK)
        )
        return sum_to_batch(
            aggregate_block(_unpack_features(block["row"])) for block in blocks
        )

    def merge_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            total.values.to_numpy() for batch in batches for total in batch["total"]
        )

    partial_sums_df = (
        corpus_df.select("row")
        .coalesce(num_tasks)
        .mapInArrow(aggregate_partition, _PARTIAL_SUM_SCHEMA)
    )
    while num_tasks > _SUMS_PER_TASK:
        num_tasks = -(-num_tasks // _SUMS_PER_TASK)
        partial_sums_df = partial_sums_df.repartition(num_tasks).mapInArrow(
            merge_partial_sums, _PARTIAL_SUM_SCHEMA
        )
    return np.sum([row.total for row in partial_sums_df.collect()], axis=0)


def _mean_over_corpus(
    corpus_df: DataFrame, num_tasks: int, block_mean: BlockAggregator
) -> np.ndarray:
    total = _sum_over_corpus(
        corpus_df, num_tasks, lambda rows: len(rows) * np.append(1, block_mean(rows))
    )
    return total[1:] / total[0]


def _score_histogram(model: QualityModel, features: np.ndarray) -> np.ndarray:
    return np.bincount(
        (model.probabilities(features) * _SCORE_BINS).astype(int),
        minlength=_SCORE_BINS + 1,
    )
