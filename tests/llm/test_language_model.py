"""Tests for the subword lattice against brute-force segmentation, and the word baseline against reference counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from provendor.llm.language_model import SubwordModel
from provendor.llm.lattice import Lattice, PieceTrie
from provendor.llm.queries import SUBWORD_MODEL_FILE
from provendor.llm.tables import resolve_vocabulary_path
from provendor.llm.word_counts import compute_laplace_scores, count_words
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text

TOY_MODEL = SubwordModel.from_weights(
    {
        b" ": 5,
        b"a": 4,
        b"b": 3,
        b" a": 2,
        b"ab": 2,
        b"aba": 1,
        b"bb": 1,
        "é".encode(): 0.5,
    }
)
TOY_INDEX = PieceTrie(TOY_MODEL.pieces)


@pytest.fixture(scope="module")
def model():
    return SubwordModel.from_sentencepiece(resolve_vocabulary_path(SUBWORD_MODEL_FILE))


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_lengths = [
        size for size in range(1, len(word) + 1) if word[:size] in TOY_MODEL.pieces
    ]
    return [
        [TOY_MODEL.pieces.index(word[:size]), *rest]
        for size in prefix_lengths
        for rest in enumerate_segmentations(word[size:])
    ]


def reference_split_words(text):
    return (text or "").encode().lower().split()


def reference_score(model, text):
    """Compute the log10 likelihood with a single pass of the forward algorithm over the full text."""
    log_probs = dict(zip(model.pieces, model.log_probabilities))
    normalized = b"".join(b" " + w for w in reference_split_words(text))
    forward = [0.0]
    max_piece_length = max(map(len, log_probs))
    for end in range(1, len(normalized) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_length, 0), end)
            if normalized[start:end] in log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[normalized[start:end]] for start in starts]
            )
        )
    return (forward[-1] + model.log_probabilities[-1]) / math.log(10)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abé ?", max_size=7), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    log_likelihoods = []
    expected_counts = np.zeros(len(TOY_MODEL.log_probabilities))
    for count, word in enumerate(words, 1):
        paths = enumerate_segmentations(word.encode())
        path_probs = [
            math.exp(TOY_MODEL.log_probabilities[path].sum()) for path in paths
        ]
        log_likelihoods.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs, strict=True):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    lattice = Lattice(pa.array(words), TOY_INDEX)
    assert lattice.log_likelihoods(TOY_MODEL.log_probabilities) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(
        TOY_MODEL.log_probabilities, np.arange(1, len(words) + 1)
    ) == pytest.approx(expected_counts)


def test_document_scores_match_full_text_log_likelihood(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 3000)]),
        (3, "one"),
        (None, "no id"),
    ]
    actual = model.score(
        make_documents_df(spark, rows, clashing="score text_hash")
    ).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        {i: reference_score(model, text) for i, text in rows}
    )


def test_adaptation_improves_likelihood_of_held_out_in_domain_text(spark, model):
    adapted = model.adapted_to(
        count_words(
            make_documents_df(
                spark, ((seed, generate_text(seed, 200)) for seed in range(40))
            )
        )
    )
    assert (
        np.exp(adapted.log_probabilities).sum()
        == pytest.approx(np.exp(model.log_probabilities).sum())
        == 1
    )
    assert reference_score(adapted, generate_text(99, 200)) > 0.8 * reference_score(
        model, generate_text(99, 200)
    )


@pytest.mark.parametrize("frequent_words", [0, 40, 100_000])
def test_laplace_scores_are_independent_of_broadcast_vocabulary_size(
    spark, frequent_words
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 150) for seed in range(20))]
        ),
        (20, generate_text(8, 150)),
        (None, "an x"),
    ]
    counts = Counter(
        word for _, text in rows[::2] for word in [*reference_split_words(text), None]
    )
    actual = compute_laplace_scores(
        make_documents_df(spark, rows, clashing="word count n_tokens"),
        count_words(make_documents_df(spark, rows[::2])),
        frequent_words,
    ).collect()
    assert len(actual) == len(set(rows))
    for row in actual:
        token_counts = [
            counts[word]
            for word in [*reference_split_words(dict(rows)[row.doc_id]), None]
        ]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[2:] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(score),
        )


def test_empty_input_leaves_model_unchanged_and_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    counts = count_words(empty_df)
    assert TOY_MODEL.adapted_to(counts).log_probabilities == pytest.approx(
        TOY_MODEL.log_probabilities
    )
    assert TOY_MODEL.score(empty_df).collect() == []
    assert compute_laplace_scores(
        make_documents_df(spark, [(1, "a b")]), counts
    ).first()[2:] == (3, 0, 0, 0)
