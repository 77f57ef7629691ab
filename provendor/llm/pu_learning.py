"""Positive-unlabelled (PU) learning of a linear classifier. Examples are rows whose last feature is always 1."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from provendor.llm.descent import minimise, sigmoid

_NUM_STEPS = 100
_LEARNING_RATE = 0.1
_RISK_PENALTY = 0.07
_STEPS_PER_PASS = 10

LossFn = Callable[[np.ndarray], tuple[float, np.ndarray]]
RiskFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class UnlabelledDataset:
    """A dataset too large for one machine. ``average`` aggregates a per-block mean over all examples."""

    average: Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]
    sample: np.ndarray

    def risk(self, loss: LossFn) -> RiskFn:
        """Return a stateful risk and gradient estimator for one optimisation run, treating all examples as negative.

        Both are computed over the full dataset every few steps. The sample only estimates the change since the last
        full pass (SVRG; Johnson and Zhang, 2013), so its contribution vanishes as the weights converge.
        """
        step, correction = 0, 0.0

        def estimate_risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
            nonlocal step, correction
            evaluate = partial(_compute_risk_and_gradient, loss, weights)
            sample_estimate = evaluate(self.sample)
            if step % _STEPS_PER_PASS == 0:
                correction = self.average(evaluate) - sample_estimate
            step, corrected_estimate = step + 1, sample_estimate + correction
            return corrected_estimate[0], corrected_estimate[1:]

        return estimate_risk


def fit_pu_logistic_regression(
    positives: np.ndarray, unlabelled: UnlabelledDataset
) -> np.ndarray:
    """Fit a logistic regression of positive against unlabelled examples, which ranks unlabelled negatives lowest."""
    risk_fn = unlabelled.risk(_logistic_loss)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        residuals = sigmoid(-_compute_margins(positives, weights))
        return (
            risk_fn(weights)[1]
            - _weighted_mean(positives, residuals)
            + _regularization_gradient(weights, len(positives))
        )

    return minimise(
        compute_gradient, np.zeros(positives.shape[1]), _NUM_STEPS, _LEARNING_RATE
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    The arguments are histograms of held-out scores, in ascending score order. Above a high threshold nearly all
    examples are positive, so the prior is the ratio of the two tail fractions. The threshold with the lowest upper
    confidence bound is used. One standard error is subtracted, because overestimating the prior causes false positives,
    while slightly underestimating it is harmless.
    """
    totals = np.array([[positive_counts.sum()], [unlabelled_counts.sum()]])
    tail_counts = np.cumsum(
        np.stack([positive_counts, unlabelled_counts])[:, ::-1], axis=1
    )
    tail_fractions = (tail_counts + 1) / (totals + 2)
    ratios = tail_fractions[1] / tail_fractions[0]
    std_errors = ratios * np.sqrt((1 - tail_fractions[0]) / (tail_counts[0] + 1))
    best_bin = np.argmin(
        ratios + 2 * std_errors + np.sqrt(1 / (totals + 1)).sum() / tail_fractions[0]
    )
    return float(np.clip(ratios[best_bin] - std_errors[best_bin], 0.01, 0.99))


def fit_non_negative_risk(
    positives: np.ndarray, unlabelled: UnlabelledDataset, prior: float
) -> np.ndarray:
    """Minimise the non-negative risk estimate (Kiryo et al., 2017).

    The negative-class risk is the risk of the unlabelled examples minus ``prior`` times that of the positives, both
    treated as negative. This is unbiased, but falls below zero once the model overfits the positives. Whenever it does,
    a gradient ascent step raises it again. The bounded sigmoid loss keeps the difference stable but is not convex, so
    training is warm-started with the logistic loss.
    """

    def compute_gradient(
        loss: LossFn, risk_fn: RiskFn, weights: np.ndarray
    ) -> np.ndarray:
        positive_margins = _compute_margins(positives, weights)
        unlabelled_risk, unlabelled_gradient = risk_fn(weights)
        positive_risk_as_negative, derivatives_as_negative = loss(positive_margins)
        if unlabelled_risk < prior * positive_risk_as_negative:
            gradient = (
                prior * _weighted_mean(positives, derivatives_as_negative)
                - unlabelled_gradient
            )
        else:
            _, derivatives_as_positive = loss(-positive_margins)
            gradient = unlabelled_gradient - prior * _weighted_mean(
                positives, derivatives_as_negative + derivatives_as_positive
            )
        return gradient + _RISK_PENALTY * _regularization_gradient(
            weights, len(positives)
        )

    weights = np.zeros(positives.shape[1])
    for loss, num_steps in (
        (_logistic_loss, _NUM_STEPS),
        (_sigmoid_loss, 2 * _NUM_STEPS),
    ):
        weights = minimise(
            partial(compute_gradient, loss, unlabelled.risk(loss)),
            weights,
            num_steps,
            _LEARNING_RATE,
        )
    return weights


def _compute_risk_and_gradient(
    loss: LossFn, weights: np.ndarray, examples: np.ndarray
) -> np.ndarray:
    risk, derivatives = loss(_compute_margins(examples, weights))
    return np.append(risk, _weighted_mean(examples, derivatives))


def _logistic_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean loss and per-example derivatives, treating all examples as negative."""
    return np.logaddexp(0, margins).mean(), sigmoid(margins)


def _sigmoid_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    losses = sigmoid(margins)
    return losses.mean(), losses * (1 - losses)


def _compute_margins(examples: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return examples @ weights.astype(examples.dtype)


def _weighted_mean(examples: np.ndarray, example_weights: np.ndarray) -> np.ndarray:
    return example_weights @ examples / len(examples)


def _regularization_gradient(weights: np.ndarray, examples: int) -> np.ndarray:
    """Return the gradient of an L2 penalty on all weights except the intercept, divided by the number of examples."""
    return np.append(weights[:-1], 0) / examples
