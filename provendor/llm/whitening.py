"""PCA whitening of embeddings, using a covariance matrix accumulated without rounding error.

Entries are quantised to integers. Tasks compute exact cross-products with ``bit_planes``, Spark sums them, and they
are centred in integer arithmetic. The result is therefore independent of partitioning, and a large common offset
causes no catastrophic cancellation. Only that square matrix is collected for the eigendecomposition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, size, transform

from provendor.llm.batches import Batches, to_list_array
from provendor.llm.bit_planes import cross_products
from provendor.sources.scratch import scratch_scope, stage

# Up to this magnitude, the difference of two quantised entries fits in a long.
_MAX_ENTRY = 2.0**61

# Cross-products are shuffled as digits of this many bits, so their sums over any number of tasks fit in a decimal.
_DIGIT_BITS = 62


def quantise(
    embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000
) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of longs, ``floor(scale * entry) + offset``, for each valid ``embedding``.

    A row is dropped if its vector is null or empty, or has an entry that is null, not finite, or beyond 2 ** 61 when
    scaled. Duplicate rows and rows with a null id are kept. Other columns are ignored.
    """
    scaled = transform("embedding", lambda entry: entry.cast("double") * scale)
    valid = embeddings.where(
        (size("embedding") > 0)
        & forall(scaled, lambda entry: F.abs(entry) < _MAX_ENTRY)
    )
    return valid.select(
        "vec_id", transform(scaled, lambda entry: floor(entry) + offset).alias("vector")
    )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` distinct vectors with exact per-dimension ``sums``.

    ``projection`` has one column per component, in descending order of variance: the unit eigenvector, with its largest
    entry positive, divided by the standard deviation. A zero-variance component cannot be scaled, so its column is NaN
    and its explained variance ratio is 0. ``identity_error`` is the maximum absolute difference between the identity
    matrix and the measured covariance of the remaining components.
    """

    count: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, the ``whitened`` array and ``deviation`` for each ``vector`` of the fitted dimension.

        Zero-variance components are null. ``deviation`` is the exact squared distance from the mean multiplied by
        ``count`` squared, or null if it exceeds 38 digits.
        """
        valid = vectors.where(size("vector") == len(self.sums)).select(
            "vec_id", "vector"
        )
        id_type = valid.schema["vec_id"].dataType.simpleString()
        return valid.mapInArrow(
            self._applied,
            f"vec_id {id_type}, whitened array<double>, deviation decimal(38, 0)",
        )

    @classmethod
    def from_products(cls, products: np.ndarray, components: int) -> Whitening:
        """Compute the top principal components from the ``cross_products`` of all vectors."""
        n, sums = products[0, 0], products[0, 1:]
        covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / n**2).astype(
            np.float64
        )
        variances, axes = (
            array[..., ::-1][..., :components] for array in np.linalg.eigh(covariance)
        )
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))]
        )
        variances = np.where(
            variances > len(sums) * np.finfo(float).eps * variances[0],
            variances,
            np.nan,
        )
        return cls(
            n,
            sums,
            axes / np.sqrt(variances),
            np.nan_to_num(variances / np.trace(covariance)),
        )

    def _from_mean(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors minus the floor of the mean, and the mean's fractional part multiplied by ``count``."""
        return _to_matrix(batch) - (self.sums // self.count).astype(np.int64), (
            self.sums % self.count
        ).astype(np.int64)

    def _whitened(self, batch: pa.RecordBatch) -> np.ndarray:
        deltas, remainder = self._from_mean(batch)
        return (deltas - remainder / self.count) @ self.projection

    def _deviations(self, batch: pa.RecordBatch) -> pa.Array:
        deltas, remainder = self._from_mean(batch)
        max_delta = int(np.abs(deltas).max())
        if len(remainder) * max_delta * max(max_delta, self.count) >= 2**63:
            deltas = deltas.astype(object)
        squares = (deltas * deltas).sum(axis=1).astype(object)
        cross_terms = (deltas @ remainder.astype(deltas.dtype)).astype(object)
        deviations = (
            self.count**2 * squares
            - 2 * self.count * cross_terms
            + (remainder.astype(object) ** 2).sum()
        )
        return pa.array(
            [value if value < 10**38 else None for value in deviations],
            pa.decimal128(38),
        )

    def _applied(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = self._whitened(batch)
            whitened = to_list_array(
                pa.array(values.ravel(), from_pandas=True),
                np.full(len(batch), values.shape[1]),
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "whitened": whitened,
                    "deviation": self._deviations(batch),
                }
            )

    def measure_error(self, vectors: DataFrame) -> float:
        """Compute ``identity_error`` on the distinct vectors used to fit the model."""
        rank = np.count_nonzero(self.explained)

        def compute_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
            total = np.zeros((rank + 1, rank + 1))
            for batch in filter(len, batches):
                values = np.column_stack(
                    [np.ones(len(batch)), self._whitened(batch)[:, :rank]]
                )
                total += values.T @ values
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        cells = (
            vectors.mapInArrow(compute_moments, "cell long, value double")
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
        means = (
            cells.sort_by("cell")[1].to_numpy().reshape(rank + 1, rank + 1) / self.count
        )
        return float(
            np.abs(
                means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(rank)
            ).max(initial=0)
        )


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit a whitening model on the distinct ``vector`` values, using the population covariance.

    If dimensions differ, only the most common is used, with ties going to the largest. An empty table yields no
    components. For equal variances, the choice of orthogonal axes is arbitrary but deterministic.
    """
    with scratch_scope():
        distinct_vectors = stage(vectors.select("vector").distinct())
        length_counts = distinct_vectors.groupBy(size("vector").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), desc("length")).first()
        if most_common is None:
            return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0))
        distinct_vectors = distinct_vectors.where(size("vector") == most_common.length)
        model = Whitening.from_products(
            _compute_gram_matrix(distinct_vectors, most_common.length), components
        )
        return replace(model, identity_error=model.measure_error(distinct_vectors))


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_gram_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    partial_digits = vectors.mapInArrow(
        _compute_partial_gram_digits, "cell long, place int, digit long"
    )
    cells = (
        partial_digits.groupBy("cell", "place")
        .agg(F.sum(col("digit").cast("decimal(28, 0)")))
        .toArrow()
    )
    total = np.zeros((dim + 1) ** 2, object)
    for cell, place, digit in zip(
        *(column.to_pylist() for column in cells.columns), strict=True
    ):
        total[cell] += int(digit) << _DIGIT_BITS * place
    upper = total.reshape(dim + 1, -1)
    return upper + np.triu(upper, 1).T


def _compute_partial_gram_digits(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's cross-products, split into digits that keep the value's sign."""
    total = np.triu(
        np.atleast_2d(
            sum(cross_products(_to_matrix(batch)) for batch in batches if len(batch))
        )
    ).ravel()
    for place in count():
        high_bits = np.abs(total) >> _DIGIT_BITS * place
        if not len(cells := np.flatnonzero(high_bits)):
            return
        digits = (np.sign(total[cells]) * (high_bits[cells] % 2**_DIGIT_BITS)).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "cell": cells,
                "place": np.full(len(cells), place, np.int32),
                "digit": digits,
            }
        )
