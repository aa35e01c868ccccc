"""Newton's method for the small linear models that are fitted on bounded samples."""

from collections.abc import Callable

import numpy as np

# Maps margins to the element-wise loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(0, 1 - margins)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    loss: Loss,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimise the total loss plus `penalty / 2 * |weights - prior| ** 2`."""
    signs = np.where(labels, 1.0, -1.0)
    weights = prior = (
        np.zeros(features.shape[1]) if prior is None else np.asarray(prior, float)
    )

    # Process rows in batches so that single-precision features are never copied in full.
    batches = [
        *zip(
            *(
                np.array_split(array, 1 + len(signs) // 1000)
                for array in (features, signs)
            )
        )
    ]

    def objective(candidate: np.ndarray) -> float:
        losses = (loss(y * (x @ candidate))[0].sum() for x, y in batches)
        return sum(losses) + penalty / 2 * np.sum((candidate - prior) ** 2)

    for _ in range(50):
        gradient = penalty * (weights - prior)
        hessian = penalty * np.eye(len(weights))
        for x, y in batches:
            _, slopes, curvatures = loss(y * (x @ weights))
            gradient += (y * slopes) @ x
            active = x[curvatures > 0] * np.sqrt(curvatures[curvatures > 0, None])
            hessian += active.T @ active
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step = step / 2
        weights = weights - step
    return weights
