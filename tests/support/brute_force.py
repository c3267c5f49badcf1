"""Unoptimised NumPy reference implementations of the statistics and models, independent of Spark and MLlib."""

import math
from collections.abc import Mapping, Sequence

import numpy as np


def _integrate(density, low: float, high: float) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(400)
    return float(
        (weights * density((nodes + 1) * (high - low) / 2 + low)).sum()
        * (high - low)
        / 2
    )


def f_tail(statistic: float, df1: float, df2: float) -> float:
    """Return the F distribution's upper-tail probability by integrating the beta density with x = sin(angle)^2."""
    log_normaliser = (
        math.lgamma((df1 + df2) / 2) - math.lgamma(df1 / 2) - math.lgamma(df2 / 2)
    )

    def density(angle):
        return 2 * np.exp(
            log_normaliser
            + (df1 - 1) * np.log(np.sin(angle))
            + (df2 - 1) * np.log(np.cos(angle))
        )

    return _integrate(density, math.atan(math.sqrt(df1 * statistic / df2)), math.pi / 2)


def chi_square_tail(statistic: float, df: int) -> float:
    def density(sqrt_x):
        return np.exp(
            (df - 1) * np.log(sqrt_x)
            - sqrt_x**2 / 2
            - (df / 2 - 1) * math.log(2)
            - math.lgamma(df / 2)
        )

    return _integrate(density, math.sqrt(statistic), math.sqrt(statistic) + 40)


def welch_t_test(sample_a: Sequence, sample_b: Sequence) -> dict:
    """Return t_statistic, df and p_value for Welch's t-test. All three are None if the test is undefined."""
    if (
        min(len(sample_a), len(sample_b)) < 2
        or max(len(set(sample_a)), len(set(sample_b))) == 1
    ):
        return dict.fromkeys(("t_statistic", "df", "p_value"))
    a = np.array(sample_a, float)
    b = np.array(sample_b, float)
    se_squared_a = a.var(ddof=1) / len(a)
    se_squared_b = b.var(ddof=1) / len(b)
    t = float((a.mean() - b.mean()) / math.sqrt(se_squared_a + se_squared_b))
    df = float(
        (se_squared_a + se_squared_b) ** 2
        / (se_squared_a**2 / (len(a) - 1) + se_squared_b**2 / (len(b) - 1))
    )
    return {"t_statistic": t, "df": df, "p_value": f_tail(t * t, 1, df)}


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by pairwise comparison of fraud and non-fraud scores."""
    is_fraud = np.array(labels) == 1
    values = np.array(scores, float)
    return float(
        (np.sign(values[is_fraud][:, None] - values[~is_fraud]).mean() + 1) / 2
    )


class ExactLogistic:
    """Class-balanced, L2-regularised logistic regression, fitted with Newton's method."""

    def __init__(
        self, rows: Sequence[Mapping], features: Sequence[str], c: float = 1.0
    ):
        self.features = features
        self._inputs = self._matrix(rows)
        self._labels = np.array([row["label"] for row in rows])
        self._weights = c * len(rows) / (2 * np.bincount(self._labels)[self._labels])
        self._penalised = np.array([0.0] + [1.0] * len(features))
        self.terms = np.zeros(len(features) + 1)
        for _ in range(40):
            self._newton_step()

    def objective(self, params: np.ndarray) -> float:
        """Return the weighted log loss plus L2 penalty at `params` (the intercept, then the coefficients)."""
        margins = self._inputs @ params
        losses = np.logaddexp(0, margins) - self._labels * margins
        return float(self._weights @ losses + self._penalised @ params**2 / 2)

    def probabilities(self, rows: Sequence[Mapping]) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._matrix(rows) @ self.terms))

    def auc(self, rows: Sequence[Mapping]) -> float:
        return auc([row["label"] for row in rows], self._matrix(rows) @ self.terms)

    def _matrix(self, rows: Sequence[Mapping]) -> np.ndarray:
        return np.array([[1.0, *(row[name] for name in self.features)] for row in rows])

    def _newton_step(self) -> None:
        fitted = np.exp(-np.logaddexp(0, -self._inputs @ self.terms))
        gradient = (
            self._inputs.T @ (self._weights * (fitted - self._labels))
            + self._penalised * self.terms
        )
        hessian = (
            self._inputs.T * self._weights * fitted * (1 - fitted)
        ) @ self._inputs + np.diag(self._penalised)
        step = np.linalg.solve(hessian, gradient)
        current_loss = self.objective(self.terms)
        for step_size in 0.5 ** np.arange(20):
            if self.objective(self.terms - step_size * step) < current_loss:
                self.terms = self.terms - step_size * step
                return
