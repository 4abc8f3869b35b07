"""Multinomial naive Bayes text classifier trained on stored topic labels.

The number of rare terms grows with the data, so the model is kept in DataFrames and the vocabulary
is never pruned.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    exp,
    explode,
    get,
    lit,
    log,
    rint,
    struct,
    try_divide,
    when,
)

from topicloom.functions.text import tokens
from topicloom.operators.posts import has_valid_cluster_id
from topicloom.operators.scaling import join_lookup, spread
from topicloom.operators.terms import remove_stop_words
from topicloom.sources.scratch import checkpoint

# Multiples of this step sum exactly, so identical texts score the same in any summation order.
_LOG_STEP = 2.0**-26


@dataclass(frozen=True)
class Classifier:
    """A trained naive Bayes model stored as two DataFrames.

    ``labels`` maps each ``cluster_id`` to its ``log_prior``. ``terms`` maps each ``term`` to its
    ``log_likelihoods``, in ascending label order.
    """

    labels: DataFrame
    terms: DataFrame

    def predict(self, texts: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Replace each row's ``clean_text`` with the ``predicted`` label and its ``confidence``.

        Both are null if the training set was empty.
        """
        passthrough_cols = texts.drop("clean_text").columns
        log_priors = dict(
            sorted(self.labels.select("cluster_id", "log_prior").collect())
        )
        priors = lit(list(log_priors.values())).cast("array<double>")
        label_scores = [F.sum(col("logs")[i]) for i in range(len(log_priors))]
        scored = (
            self._known_terms(texts, stop_words)
            .select(*passthrough_cols, col("log_likelihoods").alias("logs"))
            .union(texts.select(*passthrough_cols, priors))
            .groupBy(*passthrough_cols)
            .agg(array(label_scores).cast("array<double>").alias("scores"))
            .withColumn("best", array_max("scores"))
        )
        labels = lit(list(log_priors)).cast("array<int>")
        best_idx = array_position("scores", col("best")).cast("int") - 1
        sum_exp = aggregate(
            "scores", lit(0.0), lambda acc, x: acc + exp(x - col("best"))
        )
        return scored.select(
            *passthrough_cols,
            get(labels, best_idx).alias("predicted"),
            try_divide(lit(1), sum_exp).alias("confidence"),
        )

    def _known_terms(self, texts: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Return one row per in-vocabulary token. Even unknown terms can skew the join."""
        occurrences = (
            spread(texts)
            .withColumn("term", explode(tokens("clean_text")))
            .drop("clean_text")
        )
        occurrences = remove_stop_words(occurrences, stop_words)
        return join_lookup(
            occurrences, self.terms, ["term"], struct(*occurrences.columns)
        )


def role(k: int, test_start_date: date) -> Column:
    """Assign each post a split: 'unlabelled', 'test' (from ``test_start_date`` on) or 'train'."""
    is_test = col("created_at").cast("date") >= lit(test_start_date.isoformat()).cast(
        "date"
    )
    split = when(is_test, "test").otherwise("train")
    return when(has_valid_cluster_id(k), split).otherwise("unlabelled")


def fit_classifier(examples: DataFrame, stop_words: DataFrame) -> Classifier:
    """Fit a model that predicts ``cluster_id`` from ``clean_text``, with add-one smoothing."""
    label_counts = checkpoint(examples.groupBy("cluster_id").count())
    labels = sorted(row.cluster_id for row in label_counts.collect())
    prior = col("count") / F.sum("count").over(Window.partitionBy())

    counts_by_label = array(
        [count_if(col("cluster_id") == label) + 1 for label in labels]
    )
    term_counts = (
        spread(examples.select("cluster_id", "clean_text"))
        .select("cluster_id", explode(tokens("clean_text")).alias("term"))
        .groupBy("term")
        .agg(counts_by_label.cast("array<bigint>").alias("smoothed"))
    )
    terms = checkpoint(remove_stop_words(term_counts, stop_words))
    smoothed = [col("smoothed")[i] for i in range(len(labels))]
    _, *totals = terms.agg(F.count("*"), *map(F.sum, smoothed)).first()
    log_likelihoods = [
        _quantised_log(count / total) for count, total in zip(smoothed, totals)
    ]
    return Classifier(
        label_counts.select("cluster_id", _quantised_log(prior).alias("log_prior")),
        terms.select(
            "term",
            array(log_likelihoods).cast("array<double>").alias("log_likelihoods"),
        ),
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of ``predicted`` labels equal to ``cluster_id``; None if none exist."""
    is_correct = col("predicted") == col("cluster_id")
    return predictions.agg(avg(is_correct.cast("int"))).first()[0]


def _quantised_log(probability: Column) -> Column:
    return rint(log(probability) / _LOG_STEP) * _LOG_STEP
