"""A two-layer MLP classifier calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1200
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_NUM_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 16, 241)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output.

    Inputs are clipped to the range seen in training (``extent``), so an outlier in one feature
    cannot dominate the prediction.
    """

    extent: tuple[np.ndarray, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return _forward(
            self.weights, (features.clip(*self.extent) - self.centre) / self.scale
        )[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32, seed: int = 0
) -> MLPClassifier:
    """Fit a calibrated classifier on all rows, which must include both classes.

    The temperature is fitted on out-of-fold logits from cross-validation.
    """
    features = features.astype(np.float64)
    fold_ids = np.arange(len(labels)) % _NUM_FOLDS
    oof_logits = np.empty(len(labels))
    for holdout in (fold_ids == fold for fold in np.unique(fold_ids)):
        oof_logits[holdout] = _train(
            features[~holdout], labels[~holdout], hidden_size, seed
        ).logits(features[holdout])
    model = _train(features, labels, hidden_size, seed)
    return replace(model, temperature=fit_temperature(oof_logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature (the divisor of the logits) that minimises log loss."""
    margins = np.where(labels == 1, logits, -logits)
    return float(min(_TEMPERATURES, key=lambda t: np.logaddexp(0, -margins / t).sum()))


def _train(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, seed: int
) -> MLPClassifier:
    """Minimise log loss with Adam. The L2 penalty shrinks as the training set grows."""
    rng, (num_rows, num_features) = np.random.default_rng(seed), features.shape
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    inputs = (features - mean) / std
    l2_penalty = min(0.03, 20 / num_rows)
    weights = (
        rng.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        rng.normal(0, hidden_size**-0.5, hidden_size),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(num_rows, size=_BATCH_SIZE)
        activations, logits = _forward(weights, inputs[batch])
        logit_grads = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, weights[2]) * (activations > 0)
        gradients = (
            inputs[batch].T @ hidden_grads + l2_penalty * weights[0],
            hidden_grads.sum(axis=0),
            activations.T @ logit_grads + l2_penalty * weights[2],
            logit_grads.sum(keepdims=True),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= lr * m / (np.sqrt(v) + 1e-8)
    return MLPClassifier(
        (features.min(axis=0), features.max(axis=0)), mean, std, weights
    )


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    activations = np.maximum(inputs @ weights[0] + weights[1], 0)
    return activations, activations @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
