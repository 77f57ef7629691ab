"""Test the positive-unlabelled (PU) quality classifier on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from provendor.llm import pu_learning, quality
from provendor.llm.pu_learning import (
    UnlabelledDataset,
    estimate_prior,
    fit_non_negative_risk,
)
from provendor.llm.quality import score_corpus, train_quality_model
from provendor.llm.quality_features import extract_text_features
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 60 + seed % 200).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:4] * 40),
        "### ".join(words),
    ][seed % 4]


def scores(spark, model, texts):
    df = make_documents_df(spark, enumerate(texts))
    return np.array(
        [row[1] for row in sorted(df.select("doc_id", model.score("text")).collect())]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus with 70% clean documents, a third of which are labelled as trusted."""
    rows = [
        (
            seed,
            (
                generate_text(seed, 60 + seed % 200)
                if seed < 700
                else generate_corrupted_text(seed)
            ),
        )
        for seed in range(1000)
    ]
    rows += [rows[0], (None, generate_text(1, 90)), (3, None), (6, "")]
    trusted = (
        spark.range(0, 700, 3).union(spark.range(1)).select(col("id").alias("doc_id"))
    )
    return train_quality_model(
        make_documents_df(spark, rows, clashing="score row draw bin"),
        trusted,
        max_rows=800,
    )


def test_estimates_prior_without_negative_labels(model):
    assert model.prior == pytest.approx(0.7, abs=0.1)


def test_feature_means_are_not_limited_by_max_rows(model):
    texts = [
        (
            generate_text(seed, 60 + seed % 200)
            if seed < 700
            else generate_corrupted_text(seed)
        )
        for seed in range(1000)
    ]
    features = extract_text_features(pa.array([*texts, generate_text(1, 90)]))
    assert model.mean_features == pytest.approx(
        features.mean(axis=0, dtype=float), abs=1e-6
    )


def test_score_corpus_scans_input_once_and_matches_model_scores(spark):
    rows = [
        (seed, generate_text(seed, 80) if seed < 90 else generate_corrupted_text(seed))
        for seed in range(120)
    ]
    rows += [rows[1], (None, generate_text(1, 90)), (201, None), (205, "")]
    df = make_documents_df(spark, rows, clashing="held_out score row has_words")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    trusted = spark.range(0, 90, 2).toDF("doc_id")
    held_out = col("doc_id") % 5 == 0
    actual = (
        score_corpus(df.mapInArrow(count_rows, df.schema), trusted, held_out)
        .orderBy("doc_id")
        .collect()
    )
    assert rows_read.value == len(actual) == len(rows)
    model = train_quality_model(df.filter("doc_id IS NULL OR doc_id % 5 != 0"), trusted)
    expected = (
        df.select("doc_id", held_out, model.score("text")).orderBy("doc_id").collect()
    )
    assert actual == [
        (doc_id, bool(is_held_out), pytest.approx(score, abs=1e-6))
        for doc_id, is_held_out, score in expected
    ]


def test_tree_aggregation_includes_every_row(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SUMS_PER_TASK", 2)
    texts = [generate_text(seed, 30) for seed in range(40)]
    corpus = quality._featurize_documents(
        make_documents_df(spark, enumerate(texts)).repartition(7)
    )
    total = quality._sum_over_corpus(
        corpus, 7, lambda rows: rows.sum(axis=0, dtype=float)
    )
    assert total == pytest.approx(
        extract_text_features(pa.array(texts)).sum(axis=0, dtype=float)
    )


def test_learns_negative_cluster_missing_from_sample():
    cluster_ids = np.repeat([0, 1, 2], [2100, 870, 30])
    examples = (
        np.random.default_rng(1).normal(0, 0.05, (len(cluster_ids), 3))
        + np.eye(3)[cluster_ids - 1]
    )
    examples[:, -1] = 1
    unlabelled = UnlabelledDataset(
        lambda agg_fn: agg_fn(examples), sample=examples[cluster_ids < 2][::5]
    )
    predictions = (
        examples @ fit_non_negative_risk(examples[:600], unlabelled, prior=0.69) > 0
    )
    assert predictions.tolist() == (cluster_ids == 0).tolist()


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.2, False), (0.95, True)])
def test_risk_and_gradient_match_reference_with_and_without_clamping(
    monkeypatch, prior, is_clamped
):
    rng = np.random.default_rng(1)
    weights = np.array([1.0, 0.5, -0.3])
    gradients = []
    positives, corpus = (
        np.append(rng.normal(mean, 1, (40, 2)), np.ones((40, 1)), axis=1)
        for mean in (2, 0)
    )
    unlabelled = UnlabelledDataset(lambda agg_fn: agg_fn(corpus), sample=corpus[:5])
    monkeypatch.setattr(
        pu_learning,
        "minimise",
        lambda gradient_fn, *_: gradients.append(gradient_fn(weights)),
    )
    fit_non_negative_risk(positives, unlabelled, prior)

    def logistic_loss(margin):
        return math.log(1 + math.exp(margin))

    def objective(loss, w):
        negative_risk = (
            sum(loss(row @ w) for row in corpus)
            - prior * sum(loss(row @ w) for row in positives)
        ) / 40
        assert (negative_risk < 0) == is_clamped
        risk = (
            -negative_risk
            if is_clamped
            else negative_risk + prior * sum(loss(-row @ w) for row in positives) / 40
        )
        return risk + pu_learning._RISK_PENALTY * (w[:-1] @ w[:-1]) / (2 * 40)

    risk, _ = unlabelled.risk(pu_learning._logistic_loss)(weights)
    assert risk == pytest.approx(
        sum(logistic_loss(row @ weights) for row in corpus) / 40
    )
    for loss, gradient in zip(
        [logistic_loss, lambda margin: 1 / (1 + math.exp(-margin))],
        gradients,
        strict=True,
    ):
        central_diffs = [
            objective(loss, weights + delta) - objective(loss, weights - delta)
            for delta in 1e-6 * np.eye(3)
        ]
        assert gradient == pytest.approx(np.array(central_diffs) / 2e-6, abs=1e-7)


def test_classifies_held_out_texts(spark, model):
    assert (
        np.mean(
            scores(
                spark,
                model,
                [generate_text(seed, 60 + seed % 200) for seed in range(2000, 2200)],
            )
            >= 0.3
        )
        >= 0.99
    )
    assert (
        np.mean(
            scores(
                spark,
                model,
                [generate_corrupted_text(seed) for seed in range(2000, 2200)],
            )
            < 0.3
        )
        >= 0.99
    )


def test_scores_are_bounded_and_equal_for_identical_texts(spark, model):
    actual = scores(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 100_000),
            generate_text(2, 80),
            generate_text(2, 80),
        ],
    )
    assert (
        actual[:3].tolist() == [0, 0, 0]
        and np.all((actual >= 0) & (actual <= 1))
        and actual[-1] == actual[-2]
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_prior_from_overlapping_score_distributions(prior):
    positives = np.array([1, 9, 30, 60])
    negatives = np.array([70, 28, 2, 0])
    unlabelled = prior * positives + (1 - prior) * negatives
    assert estimate_prior(100 * positives, 1000 * unlabelled) == pytest.approx(
        prior, abs=0.02
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, "more text")]])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    model = train_quality_model(
        make_documents_df(spark, rows), make_documents_df(spark, [])
    )
    assert scores(spark, model, ["any text", None]).tolist() == [0.5, 0]
    scored = score_corpus(
        make_documents_df(spark, rows), make_documents_df(spark, []), lit(False)
    )
    assert sorted(scored.collect()) == [(doc_id, False, 0.5) for doc_id, _ in rows]
