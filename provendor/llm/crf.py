"""A linear-chain conditional random field (Lafferty et al., 2001) that labels a page's blocks as main text or not."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

from provendor.llm.batches import sizes_to_offsets, sizes_to_parent_indices
from provendor.llm.descent import minimise
from provendor.llm.html_blocks import NUM_TRANSITION_TYPES, Block


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of the feature ``weights`` of its main-text blocks and the transition scores
    ``transitions[step][previous_label][label]``.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls, pages: pa.Table, l2_penalty: float = 0.3, num_steps: int = 120
    ) -> LinearChainCRF:
        """Fit by maximising the log likelihood minus ``l2_penalty`` times half the parameters' squared L2 norm."""
        sequences = SequenceBatch(pages)

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            return sequences.gradient(parameters) + l2_penalty * parameters

        fitted = minimise(
            compute_gradient,
            np.zeros(len(sequences.names) + 4 * NUM_TRANSITION_TYPES),
            num_steps,
            rate=0.3,
        )
        weights, transitions = np.split(fitted, [len(sequences.names)])
        return cls(
            dict(zip(sequences.names, weights.tolist(), strict=True)),
            transitions.reshape(-1, 2, 2).tolist(),
        )

    def decode(self, blocks: list[Block]) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to non-main text."""
        other_score = 0.0
        main_score = 0.0
        backpointers = []
        for block in blocks:
            (other_to_other, other_to_main), (main_to_other, main_to_main) = (
                self.transitions[block.step] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (
                    main_score + main_to_other > other_score + other_to_other,
                    main_score + main_to_main > other_score + other_to_main,
                )
            )
            emission = sum(map(self.weights.get, block.features, repeat(0.0)))
            other_score, main_score = (
                max(other_score + other_to_other, main_score + main_to_other),
                max(other_score + other_to_main, main_score + main_to_main) + emission,
            )
        labels, label = [], main_score > other_score
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


class SequenceBatch:
    """Labelled pages with ``features``, ``steps`` and ``labels`` list columns, flattened for vectorised training."""

    def __init__(self, pages: pa.Table):
        features, steps, labels = (
            pages[name].combine_chunks() for name in ("features", "steps", "labels")
        )
        encoded_features = features.flatten().flatten().dictionary_encode()
        self.names: list[str] = encoded_features.dictionary.to_pylist()
        self._features = encoded_features.indices.to_numpy().astype(np.intp)
        self._blocks = sizes_to_parent_indices(
            features.flatten().value_lengths().to_numpy()
        )
        self._steps = steps.flatten().to_numpy()
        self._labels = labels.flatten().cast(pa.int64()).to_numpy()
        lengths = labels.value_lengths().to_numpy()
        positions = (
            np.arange(lengths.sum())
            - sizes_to_offsets(lengths)[sizes_to_parent_indices(lengths)]
        )
        self._later = np.flatnonzero(positions)
        self._layers = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the negative log likelihood gradient (expected minus observed counts) using forward-backward.

        With two labels, each message is a scalar: the log odds of main text.
        """
        weights, transitions = np.split(parameters, [len(self.names)])
        transition_scores = transitions.reshape(-1, 2, 2)[self._steps]
        emissions = np.bincount(
            self._blocks, weights[self._features], len(self._labels)
        ).astype(float)
        forward = emissions.copy()
        backward = emissions.copy()
        for rows in self._layers:
            log_scores = np.logaddexp(
                transition_scores[rows, 0],
                transition_scores[rows, 1] + forward[rows - 1, None],
            )
            forward[rows] += log_scores[:, 1] - log_scores[:, 0]
        for rows in reversed(self._layers):
            log_scores = np.logaddexp(
                transition_scores[rows, :, 0],
                transition_scores[rows, :, 1] + backward[rows, None],
            )
            backward[rows - 1] += log_scores[:, 1] - log_scores[:, 0]
        residuals = (
            np.exp(-np.logaddexp(0, emissions - forward - backward)) - self._labels
        )
        target_rows = self._later
        pairwise = transition_scores[target_rows]
        pairwise[:, 1, :] += forward[target_rows - 1, None]
        pairwise[:, :, 1] += backward[target_rows, None]
        pairwise = np.exp(
            pairwise.reshape(-1, 4)
            - np.logaddexp.reduce(pairwise.reshape(-1, 4), axis=1, keepdims=True)
        )
        pairwise[
            np.arange(len(target_rows)),
            2 * self._labels[target_rows - 1] + self._labels[target_rows],
        ] -= 1
        transition_gradient = (
            np.eye(NUM_TRANSITION_TYPES)[self._steps[target_rows]].T @ pairwise
        )
        return np.concatenate(
            [
                np.bincount(self._features, residuals[self._blocks], len(weights)),
                transition_gradient.ravel(),
            ]
        )
