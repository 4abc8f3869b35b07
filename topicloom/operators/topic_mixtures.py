"""Fit topic-term distributions and per-post topic mixtures with latent Dirichlet allocation.

MLlib's online optimiser trains on a random sample and holds the whole model on one node. Here
the model is a table with a row per term, and each expectation-maximisation step is one pass over
all texts. See Asuncion et al., "On smoothing and inference for topic models" (2009).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    lit,
    posexplode,
    transform,
)

from topicloom.errors import ConvergenceError, TooLittleData
from topicloom.functions.vectors import vector_sum
from topicloom.operators.fitting import TableCorpus
from topicloom.operators.matrices import SparseRows
from topicloom.operators.passes import hash_uniform_array
from topicloom.operators.term_blocks import TermBlocks
from topicloom.settings import SEED
from topicloom.sources.scratch import Staging

# Dirichlet priors, as pseudocounts added to each topic of a post and to each term of a topic.
POST_SMOOTHING = 0.1
TOPIC_SMOOTHING = 0.01

# Number of updates to a post's mixture while the topics are held fixed.
MIXTURE_ITERATIONS = 8

# Topics start out nearly identical and need a few passes to separate. After that, the fit has
# converged when a pass improves the mean per-token log-likelihood by less than the tolerance.
MIN_PASSES = 6
MAX_PASSES = 500
CONVERGENCE_TOLERANCE = 0.01


def fit_topic_mixtures(
    corpus: TableCorpus, k: int, staging: Staging, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Fit ``k`` topics to all texts and terms.

    Returns the ``probability`` of each ``term`` in each ``topic``, and each text's ``id``, dominant
    ``topic`` and ``mixture``. A text with no known terms gets a uniform mixture and a null topic.
    """
    if corpus.width < 2:
        raise TooLittleData("topics need at least two terms")
    term_counts = corpus.counts().select(
        "id", "term", col("n").cast("double").alias("weight")
    )
    matrix = TermBlocks.of(staging.table(term_counts), staging)

    # A term's factors are its per-topic counts followed by its log-likelihood contribution.
    jitter = hash_uniform_array("term", k + 1, "topics", seed)
    initial_factors = transform(jitter, lambda x: col("total") * (0.5 + x))
    model = corpus.terms.select("term", initial_factors.alias("factors"))
    prev_loglik = -np.inf
    for iteration in range(MAX_PASSES):
        *counts, loglik = model.agg(vector_sum("factors", k + 1)).first()[0]
        normalizer = _TopicNormalizer(np.array(counts) + corpus.width * TOPIC_SMOOTHING)
        if (
            iteration >= MIN_PASSES
            and loglik - prev_loglik < CONVERGENCE_TOLERANCE * sum(counts)
        ):
            break
        prev_model, prev_loglik = model, loglik
        model = staging.table(
            matrix.sum_by_term(model, normalizer.expected_counts, k + 1)
        )
        staging.free(prev_model)
    else:
        raise ConvergenceError(f"the topics have not settled in {MAX_PASSES} passes")

    probabilities = transform(
        lit(normalizer.masses),
        lambda mass, topic: (col("factors")[topic] + TOPIC_SMOOTHING) / mass,
    )
    dominant_topic = array_position("factors", array_max("factors")).cast("int") - 1
    mixture = coalesce("factors", array_repeat(lit(1 / k), k))
    return (
        model.select("term", posexplode(probabilities).alias("topic", "probability")),
        corpus.texts.join(
            matrix.by_row(model, normalizer.mixtures), "id", "left"
        ).select("id", dominant_topic.alias("topic"), mixture.alias("mixture")),
    )


@dataclass(frozen=True)
class _TopicNormalizer:
    """Smoothed per-topic totals, used to normalise term counts into probabilities."""

    masses: np.ndarray

    def mixtures(self, counts: SparseRows, factors: np.ndarray) -> np.ndarray:
        return self._infer(counts, factors)[0].T

    def expected_counts(self, counts: SparseRows, factors: np.ndarray) -> np.ndarray:
        _, topic_counts, logliks = self._infer(counts, factors)
        return _sum_by_group(
            counts.columns, np.vstack([topic_counts, logliks]), counts.width
        ).T

    def _infer(self, counts: SparseRows, factors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each text's mixture, and each entry's expected topic counts and log-likelihood."""
        k = len(self.masses)
        row_indices = counts.cell_rows()
        term_probs = ((factors[:, :k] + TOPIC_SMOOTHING) / self.masses).T.take(
            counts.columns, axis=1
        )
        mixtures = np.full((k, len(counts)), 1 / k)
        for _ in range(MIXTURE_ITERATIONS):
            joint_probs = term_probs * mixtures.take(row_indices, axis=1)
            marginal_probs = joint_probs.sum(axis=0)
            topic_counts = joint_probs * (counts.values / marginal_probs)
            mixtures = (
                _sum_by_group(row_indices, topic_counts, len(counts)) + POST_SMOOTHING
            )
            mixtures /= mixtures.sum(axis=0)
        return mixtures, topic_counts, counts.values * np.log(marginal_probs)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum each row of ``values`` by group ID, producing ``num_groups`` totals per row."""
    return np.array([np.bincount(group_ids, row, num_groups) for row in values], float)
