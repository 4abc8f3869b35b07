"""Document quality filtering based on heuristic rules and n-gram similarity to trusted text.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from topicloom.llm.columns import (
    NON_WHITESPACE_PATTERN,
    AliasedRows,
    with_columns_evaluated_once,
    let,
    find_matches,
    total,
)
from topicloom.llm.ngrams import NgramRatio

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """The thresholds that a document must meet."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    # In nats per n-gram. At 0 a text is equally likely under both models; the margin avoids
    # rejecting clean text just because it has words missing from the trusted sample.
    min_log_ratio: float = -0.25


def evaluate_quality(
    docs: DataFrame, model: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, without a shuffle.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count whitespace-delimited words, their code
      points, and the characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words inside windows that occur more than once in the text.
    - ``base_failed`` flags texts with too few words or too many repeated words.
    - ``log_ratio`` is the mean log-likelihood ratio of the text's n-grams, or 0 if it has none.
    - ``kept`` is true if the base rules pass and ``log_ratio`` is at or above the threshold.

    A null or empty text has zero counts and is rejected. Texts are never truncated, and each row's
    result depends only on its text, so duplicate rows get the same result.
    """
    aliased = AliasedRows(docs)
    text, words = aliased.text(), col("words")
    metrics_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            aliased.rows, words=find_matches(text, NON_WHITESPACE_PATTERN)
        ),
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_repeat_words=_count_repeated_words(words, rules.repeat_window),
        score=model.score(text),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    log_ratio = col("score.log_ratio") / greatest("score.n_ngrams", lit(1))
    return aliased.restore(
        metrics_df,
        "n_words",
        "word_chars",
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_count_repeated_lines(text).cast("long"),
        n_repeat_words=col("n_repeat_words"),
        base_failed=base_failed,
        kept=~base_failed & (log_ratio >= rules.min_log_ratio),
        log_ratio=log_ratio,
    )


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by windows of ``window_size`` words that occur more than once."""
    # A single regex with a lookahead at each space is faster than joining a slice per word.
    window_pattern = " (?=({}))".format(" ".join(["[^ ]++"] * window_size))
    windows = regexp_extract_all(concat_ws(" ", lit(""), words), lit(window_pattern), 1)

    def count_covered_words(windows: Column) -> Column:
        has_duplicates = size(array_distinct(windows)) < size(windows)
        n_covered = let(
            _repeated_window_starts(windows),
            lambda starts: _covered_length(starts, window_size),
        )
        return when(has_duplicates, n_covered).otherwise(0)

    return let(windows, count_covered_words)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending indices of duplicate windows, found by comparing sorted neighbours."""
    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("words"), i.alias("at"))
    )

    def keep_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (get(sorted_windows, i - 1)["words"] == window["words"])
            | (get(sorted_windows, i + 1)["words"] == window["words"]),
        )

    return sort_array(let(sort_array(indexed_windows), keep_duplicates)["at"])


def _covered_length(starts: Column, window_size: int) -> Column:
    """Return the size of the union of the windows at ``starts``, which must be ascending."""
    return total(
        transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(window_size))
        )
    )
