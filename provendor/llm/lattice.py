"""A lattice of all subword segmentations under a vocabulary (Kudo, 2018), vectorised over a batch of words."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from provendor.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    strings_to_bytes,
)
from provendor.llm.int_table import MISSING, IntHashTable

# Sentinel inserted before each word. It is outside the byte range, so no piece can match across a word boundary.
_BOUNDARY_SYMBOL = 256
_ALPHABET_SIZE = 257


class PieceTrie:
    """A trie of reversed pieces, used to find all pieces that end at a given position."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(
                    node * _ALPHABET_SIZE + byte, len(transitions) + 1
                )
            terminal_nodes.append(node)
        self._steps = IntHashTable(transitions)
        self._pieces = np.full(len(transitions) + 1, -1, np.int32)
        self._pieces[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(self, symbols: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        """Find all pieces that end at any of ``positions``.

        Return three parallel arrays: the index into ``positions``, the position before the piece, and the piece id.
        """
        indices = np.arange(len(positions), dtype=np.int32)
        nodes = np.zeros(len(positions), np.int32)
        results = []
        while len(indices):
            nodes = self._steps.lookup(
                nodes.astype(np.int64) * _ALPHABET_SIZE + symbols[positions]
            )
            active = np.flatnonzero(nodes != MISSING)
            indices = indices[active]
            positions = positions[active] - 1
            nodes = nodes[active]
            piece_ids = self._pieces[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            results.append((indices[matched], positions[matched], piece_ids[matched]))
        return [np.concatenate(column) for column in zip(*results, strict=True)]


class Lattice:
    """A segmentation lattice whose states are word prefixes and whose edges are the pieces that extend them.

    The vocabulary must contain every single byte. States are ordered by prefix length, so each step of the forward or
    backward pass processes all words at once.
    """

    def __init__(self, words: pa.Array, index: PieceTrie):
        data, lengths = strings_to_bytes(words)
        symbols = np.insert(
            data.astype(np.int16), sizes_to_offsets(lengths)[:-1], _BOUNDARY_SYMBOL
        )
        word_offsets = sizes_to_offsets(lengths + 1)
        depths = (
            np.arange(len(symbols)) - word_offsets[sizes_to_parent_indices(lengths + 1)]
        )
        positions = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        ).astype(np.int32)
        states = np.empty_like(positions)
        states[positions] = np.arange(len(positions))
        targets, sources, piece_ids = index.matches(symbols, positions)
        order = np.argsort(targets, kind="stable")
        self._targets = targets[order]
        self._sources = states[sources[order]]
        self._pieces = piece_ids[order]
        self._first_edges = sizes_to_offsets(
            np.bincount(targets, minlength=len(states))
        )
        self._layers = sizes_to_offsets(np.bincount(depths))[1:]
        self._finals = states[word_offsets[1:] - 1]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._finals]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior probability given the word."""
        weights = log_probabilities[self._pieces]
        log_alpha = self._forward(weights)
        edge_counts = np.exp(
            log_alpha[self._sources] + weights - log_alpha[self._targets]
        )
        state_counts = np.zeros(len(log_alpha))
        state_counts[self._finals] = word_counts
        for stop, start in pairwise(self._first_edges[self._layers[::-1]].tolist()):
            edge_counts[start:stop] *= state_counts[self._targets[start:stop]]
            state_counts[self._sources[start:stop]] += edge_counts[start:stop]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros(len(self._first_edges) - 1)
        for layer_start, layer_stop in pairwise(self._layers.tolist()):
            start = self._first_edges[layer_start]
            stop = self._first_edges[layer_stop]
            path_scores = log_alpha[self._sources[start:stop]] + weights[start:stop]
            log_alpha[layer_start:layer_stop] = np.logaddexp.reduceat(
                path_scores, self._first_edges[layer_start:layer_stop] - start
            )
        return log_alpha
