"""Soft clustering with a diagonal-covariance Gaussian mixture model.

MLlib fits full covariances only, which at 128 dimensions are costly and need far more rows per
topic. Each expectation-maximisation (EM) step here is one pass that returns per-component
sufficient statistics.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from topicloom.errors import ConvergenceError, TooLittleData
from topicloom.functions.batches import arrow_batch_udf
from topicloom.operators.kmeans import PATIENCE
from topicloom.operators.matrices import (
    DenseRows,
    euclidean_distances,
    argmin_per_row,
    row_products,
    to_list_array,
    to_matrix,
    to_struct,
)
from topicloom.operators.passes import add_each, tree_aggregate
from topicloom.operators.seeding import draw_candidates
from topicloom.settings import SEED
from topicloom.sources.scratch import cached

VARIANCE_FLOOR = 1e-6
NUM_STARTS = 10
MAX_ITERATIONS = 1000

# A fit has converged when one more step would change memberships by less than this per row,
# on average.
CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters: each component's weight and per-dimension mean and variance."""

    shares: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_sums(
        cls, weights: np.ndarray, sums: np.ndarray, sq_sums: np.ndarray
    ) -> "Mixture":
        weights = np.maximum(weights, np.finfo(float).eps)
        means = sums / weights[:, None]
        variances = (
            np.maximum(sq_sums / weights[:, None] - means**2, 0.0) + VARIANCE_FLOOR
        )
        return cls(weights / weights.sum(), means, variances)

    def posteriors(
        self, matrix: np.ndarray, inner_product=np.inner
    ) -> tuple[np.ndarray, float]:
        """Return each row's posterior probability per component and the total log-likelihood."""
        constants = np.sum(
            self.means**2 / self.variances + np.log(2 * np.pi * self.variances), 1
        )
        log_joint = (
            inner_product(matrix, self.means / self.variances)
            - inner_product(matrix**2, 0.5 / self.variances)
            + (np.log(self.shares) - constants / 2)
        )
        log_likelihoods = np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        return np.exp(log_joint - log_likelihoods), log_likelihoods.sum()

    def memberships(self, vector: Column | str) -> Column:
        """Return a struct of the vector's most likely ``cluster_id`` and its ``memberships``."""

        @arrow_batch_udf("cluster_id int, memberships array<double>")
        def memberships(vectors: pa.Array) -> pa.Array:
            posteriors, _ = self.posteriors(to_matrix(vectors), row_products)
            labels = posteriors.argmax(axis=1).astype(np.int32)
            return to_struct(cluster_id=labels, memberships=to_list_array(posteriors))

        return memberships(vector)


def fit_mixture(vectors: DataFrame, k: int, dim: int, seed: int = SEED) -> Mixture:
    """Fit ``k`` components from several initialisations that share each pass over the data.

    Returns the mixture with the highest log-likelihood over all rows.
    """
    with cached(vectors.select("id", lit(0).alias("group"), "vector")) as df:
        candidates = draw_candidates(df, k, dim, seed).get(0)
        if candidates is None or len(candidates.centres) < k:
            raise TooLittleData(f"fewer than {k} distinct vectors to cluster")
        rng = np.random.default_rng(seed)
        runs = [_EMRun(candidates.reduced(k, rng)) for _ in range(NUM_STARTS)]
        for _ in range(MAX_ITERATIONS):
            active_runs = [run for run in runs if not run.settled]
            if not active_runs:
                return max(runs, key=lambda run: run.likelihood).previous
            for run, stats in zip(active_runs, _run_em_step(df, active_runs)):
                run.advance(*stats)
            best_likelihood = max(run.likelihood for run in runs)
            runs = [run for run in runs if not run.is_out_of_reach(best_likelihood)]
    raise ConvergenceError(f"the mixture has not settled in {MAX_ITERATIONS} steps")


@dataclass
class _EMRun:
    """State of one EM run. The first step assigns each row to the nearest of ``centres``."""

    centres: np.ndarray
    mixture: Mixture | None = None
    previous: Mixture | None = None
    likelihood: float = -np.inf
    gain: float = np.inf
    settled: bool = False

    def step(self, matrix: np.ndarray) -> tuple:
        """Return a batch's sufficient statistics, log-likelihood and total membership change."""
        if self.mixture is None:
            labels = argmin_per_row(
                euclidean_distances(DenseRows(matrix), self.centres)
            )
            return (
                *_compute_sufficient_stats(matrix, np.eye(len(self.centres))[labels]),
                -np.inf,
                np.inf,
            )
        posteriors, likelihood = self.mixture.posteriors(matrix)
        previous = self.previous.posteriors(matrix)[0] if self.previous else np.inf
        return (
            *_compute_sufficient_stats(matrix, posteriors),
            likelihood,
            np.abs(posteriors - previous).sum(),
        )

    def advance(
        self, weights, sums, sq_sums, likelihood: float, membership_change: float
    ) -> None:
        if self.mixture is not None:
            # Round to single precision to drop the low-order bits, which depend on summation order.
            likelihood = float(np.float32(likelihood))
            self.likelihood, self.gain = likelihood, max(
                likelihood - self.likelihood, 0.0
            )
        if membership_change <= CONVERGENCE_TOLERANCE * weights.sum():
            self.settled, self.gain = True, 0.0
        else:
            self.previous, self.mixture = self.mixture, Mixture.from_sums(
                weights, sums, sq_sums
            )

    def is_out_of_reach(self, best_likelihood: float) -> bool:
        return (
            self.gain < np.inf
            and self.likelihood + PATIENCE * self.gain < best_likelihood
        )


def _run_em_step(df: DataFrame, runs: list[_EMRun]) -> list[tuple]:
    def summarise_batch(batch: pa.RecordBatch) -> list[tuple]:
        matrix = to_matrix(batch["vector"])
        return [run.step(matrix) for run in runs]

    return tree_aggregate(
        df, summarise_batch, lambda left, right: list(map(add_each, left, right))
    )


def _compute_sufficient_stats(matrix: np.ndarray, posteriors: np.ndarray) -> tuple:
    return posteriors.sum(axis=0), posteriors.T @ matrix, posteriors.T @ matrix**2
