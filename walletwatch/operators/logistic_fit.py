"""Fit multiple weighted logistic regressions using shared scans.

MLlib fits one model at a time, each with its own cached copy of the data and about twenty scans of it.
Newton's method needs only sums over the rows: the loss, its gradient and its Hessian. One scan can
aggregate those for all models at once, and about eight scans reach the same optimum.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from walletwatch.session import coalesce_for_aggregation

logger = logging.getLogger(__name__)

MAX_SCANS = 1_000
# Relative to the objective. Kept tight because an extreme outlier can mask a large improvement for several iterations.
TOLERANCE = 1e-13
ROUNDING_TOLERANCE = 1e-10


@dataclass
class _OptimizerState:
    """One model's best coefficients so far, and the step to evaluate in the next scan."""

    terms: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    converged: bool = False

    @property
    def candidate(self) -> np.ndarray:
        return self.terms + self.step

    def advance(self, sums: np.ndarray) -> None:
        """Accept the candidate and compute the next Newton step, or halve the step if the objective increased."""
        candidate = self.candidate
        num_coefs = len(self.terms)
        is_penalised = np.arange(num_coefs) > 0
        objective = sums[0] + is_penalised @ candidate**2 / 2
        if objective > self.objective * (1 + ROUNDING_TOLERANCE):
            self.step = self.step / 2
            return
        gradient = sums[1 : num_coefs + 1] + is_penalised * candidate
        hessian = sums[num_coefs + 1 :].reshape(num_coefs, num_coefs) + np.diag(
            is_penalised
        )
        # Features are unscaled, so apply diagonal preconditioning before solving.
        scale = np.sqrt(np.diag(hessian))
        step = (
            -np.linalg.lstsq(
                hessian / np.outer(scale, scale), gradient / scale, rcond=None
            )[0]
            / scale
        )
        self.terms, self.step, self.objective = candidate, step, objective
        self.converged = -gradient @ step <= TOLERANCE * objective


def fit_weighted_models(
    df: DataFrame, features: Sequence[str], weights: Sequence[Column]
) -> list[list[float]]:
    """Fit one model per column in `weights`. See `fit_keyed` for details."""
    return fit_keyed(
        df,
        features,
        [(lit(model_id), weight) for model_id, weight in enumerate(weights)],
        len(weights),
    )


def fit_keyed(
    df: DataFrame,
    features: Sequence[str],
    assignments: Sequence[tuple[Column, Column]],
    num_models: int,
) -> list[list[float]]:
    """Fit `num_models` L2-regularised logistic regressions to rows with non-null `features` and a 0/1 `label`.

    Each assignment is a pair of columns: a zero-based model ID and the row's weight in that model. A null or
    zero weight excludes the row. Cost scales with the number of assignments rather than models. Each model
    minimises its weighted sum of log losses plus half the sum of its squared coefficients. Returns each
    model's coefficients, with the unpenalised intercept first.
    """
    # Column order: intercept, features, label, then the (model ID, weight) pairs.
    inputs = [
        lit(1),
        *map(col, features),
        col("label"),
        *map(zeroifnull, chain(*assignments)),
    ]
    train_df = coalesce_for_aggregation(
        df.select(
            *(column.cast("double").alias(f"_{n}") for n, column in enumerate(inputs))
        )
    )
    initial_coefs = np.zeros(len(features) + 1)
    states = [_OptimizerState(initial_coefs, initial_coefs) for _ in range(num_models)]
    for _ in range(MAX_SCANS):
        candidates = {
            model_id: state.candidate
            for model_id, state in enumerate(states)
            if not state.converged
        }
        if not candidates:
            break
        for model_id, sums in _evaluate_objective(
            train_df, candidates, len(initial_coefs)
        ).items():
            states[model_id].advance(sums)
    else:
        logger.warning("a logistic fit has not converged after %d scans", MAX_SCANS)
    return [state.terms.tolist() for state in states]


def _evaluate_objective(
    train_df: DataFrame, candidates: dict[int, np.ndarray], num_coefs: int
) -> dict[int, np.ndarray]:
    """Return each model's loss, gradient and Hessian at its candidate coefficients, as one flat array."""
    num_sums = 1 + num_coefs + num_coefs**2

    def group_by_model(
        values: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for model_ids, weights in zip(
            values[:, num_coefs + 1 :: 2].T, values[:, num_coefs + 2 :: 2].T
        ):
            active_indices = np.flatnonzero(weights)
            active_indices = active_indices[
                np.argsort(model_ids[active_indices], kind="stable")
            ]
            for indices in np.split(
                active_indices, np.flatnonzero(np.diff(model_ids[active_indices])) + 1
            ):
                if (
                    len(indices)
                    and (model_id := int(model_ids[indices[0]])) in candidates
                ):
                    yield model_id, values[indices, : num_coefs + 1], weights[indices]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(candidates), num_sums))
        totals_by_model = dict(zip(candidates, totals))
        for batch in batches:
            for model_id, samples, weight in group_by_model(
                np.asarray(batch.to_tensor())
            ):
                inputs = samples[:, :num_coefs]
                sign = 1 - 2 * samples[:, num_coefs]
                neg_margin = sign * (inputs @ candidates[model_id])
                loss = np.logaddexp(0, neg_margin)
                p_incorrect = np.exp(neg_margin - loss)
                p_correct = np.exp(-loss)
                gradient = inputs.T @ (weight * sign * p_incorrect)
                hessian = (inputs.T * (weight * p_incorrect * p_correct)) @ inputs
                totals_by_model[model_id] += np.concatenate(
                    [[weight @ loss], gradient, hessian.ravel()]
                )
        yield pa.record_batch({"cell": np.arange(totals.size), "value": totals.ravel()})

    cells = (
        train_df.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    return dict(
        zip(
            candidates,
            np.reshape(
                [value for _, value in sorted(cells)], (len(candidates), num_sums)
            ),
        )
    )
