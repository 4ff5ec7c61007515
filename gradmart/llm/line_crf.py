"""A linear-chain conditional random field with two labels, boilerplate (0) and content (1).

With two labels, each message passed along the chain is a scalar: the content score minus the boilerplate score.
"""

from typing import NamedTuple

import numpy as np


class LineCrf(NamedTuple):
    """``weights`` are the emission weights for content; ``transitions[a, b]`` scores label ``b`` after label ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for the sequences delimited by ``offsets``. Ties resolve to content."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        margins = (features @ self.weights).tolist()
        labels = [True] * len(features)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            for line in range(start + 1, end):
                margins[line] += max(t01, margins[line - 1] + t11) - max(
                    t00, margins[line - 1] + t10
                )
            threshold = 0.0
            for line in reversed(range(start, end)):
                labels[line] = margins[line] >= threshold
                threshold = t01 - t11 if labels[line] else t00 - t10
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-line P(content) and expected transition counts via forward-backward on equal-length sequences."""
        emissions = features @ self.weights
        forward = _forward_log_odds(emissions, self.transitions)
        backward = _forward_log_odds(emissions[:, ::-1], self.transitions.T)[:, ::-1]
        prev_label, next_label = np.indices((2, 2))
        pair_scores = (
            self.transitions
            + forward[:, :-1, None, None] * prev_label
            + backward[:, 1:, None, None] * next_label
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(2, 3), keepdims=True))
        expected_counts = (
            pair_scores / pair_scores.sum(axis=(2, 3), keepdims=True)
        ).sum(axis=(0, 1))
        return (1 + np.tanh((forward + backward - emissions) / 2)) / 2, expected_counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
    iterations: int = 60,
) -> LineCrf:
    """Maximize the likelihood of ``labels`` (sequence, line) given ``features`` (sequence, line, feature).

    ``l2_penalty`` is the L2 regularization strength. Updates are preconditioned by the feature covariance and use
    Nesterov momentum, so there is no learning rate to tune.
    """
    n_features = features.shape[2]
    flat_features = features.reshape(-1, n_features)
    labels = labels.astype(np.int64)
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    ).reshape(2, 2)
    preconditioner = np.linalg.inv(
        flat_features.T @ flat_features + l2_penalty * np.eye(n_features)
    )
    params = prev_params = np.zeros(n_features + 4)
    for iteration in range(iterations):
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
        model = LineCrf(lookahead[:n_features], lookahead[n_features:].reshape(2, 2))
        content_probs, expected_counts = model.marginals(features)
        weight_step = preconditioner @ (
            flat_features.T @ (labels - content_probs).ravel()
            - l2_penalty * model.weights
        )
        transition_step = (
            observed_counts - expected_counts - l2_penalty * model.transitions
        ) / (len(flat_features) + l2_penalty)
        prev_params = params
        params = lookahead + np.append(weight_step, transition_step)
    return LineCrf(params[:n_features], params[n_features:].reshape(2, 2))


def _forward_log_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the log-odds of content at each line, given that line and all preceding lines."""
    (t00, t01), (t10, t11) = transitions
    log_odds = emissions.copy()
    for line in range(1, log_odds.shape[1]):
        prev_log_odds = log_odds[:, line - 1]
        log_odds[:, line] += np.logaddexp(t01, prev_log_odds + t11) - np.logaddexp(
            t00, prev_log_odds + t10
        )
    return log_odds
