"""Fit hashed n-gram multinomials to trusted and raw text, and score text by their log ratio."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    log,
    pmod,
    posexplode,
    size,
    split,
    struct,
    transform,
)

from topicloom.llm.columns import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    let,
    find_matches,
    total,
)
from topicloom.operators.scaling import broadcast_if_fits
from topicloom.sources.scratch import Staging

# Punctuation runs count as tokens and case is preserved, since both are signals of text quality.
TOKEN_PATTERN = rf"{WORD_PATTERN}|\p{{Punct}}+"
BUCKETS = 1 << 16
# Log ratios are integer multiples of this many nats, so sums do not depend on summation order.
LOG_RATIO_UNIT = 1e-4


@dataclass(frozen=True)
class NgramRatio:
    """``log(p_trusted / p_raw)`` per unigram/bigram hash bucket, in units of ``LOG_RATIO_UNIT``."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return ``n_ngrams`` and the summed ``log_ratio`` in nats; both are 0 without tokens."""
        # Spark constant-folds this string into one array; a literal per bucket is slow to plan.
        table = split(lit(",".join(map(str, self.log_ratios))), ",").cast("array<int>")

        def score_tokens(tokens: Column, table: Column) -> Column:
            def lookup_log_ratio(token: Column, i: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    get(tokens, i - 1), token, len(self.log_ratios)
                )
                return table[unigram] + table[bigram]

            return struct(
                (2 * size(tokens).cast("long")).alias("n_ngrams"),
                (total(transform(tokens, lookup_log_ratio)) * LOG_RATIO_UNIT).alias(
                    "log_ratio"
                ),
            )

        return let(
            find_matches(text, TOKEN_PATTERN),
            lambda tokens: let(table, lambda t: score_tokens(tokens, t)),
        )


def fit_ngram_ratio(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = 5.0,
) -> NgramRatio:
    """Fit log ratios from the n-gram counts of all ``docs`` (raw) and trusted ones, in one scan.

    Both multinomials are interpolated with the uniform distribution at the same weight, equivalent
    to ``smoothing`` trusted occurrences per bucket, so sparse buckets have a ratio near 1. Without
    trusted text every ratio is 1. Null texts are treated as empty, duplicate documents count each
    time, and null, duplicate or unknown trusted ids have no effect. At most ``buckets`` ratios are
    collected to the driver.
    """
    with Staging() as staging:
        ids = staging.table(
            trusted_ids.select("doc_id", lit(1).alias("trusted")).distinct()
        )
        flagged = docs.select("doc_id", "text").join(
            broadcast_if_fits(ids), "doc_id", "left"
        )
        tokens = with_columns_evaluated_once(
            flagged, tokens=find_matches(col("text"), TOKEN_PATTERN)
        ).select("trusted", "tokens", posexplode("tokens").alias("at", "token"))
        bucket_cols = _ngram_buckets(
            get("tokens", col("at") - 1), col("token"), buckets
        )
        counts = staging.table(
            tokens.select("trusted", explode(array(*bucket_cols)).alias("bucket"))
            .groupBy("bucket")
            .agg(count("*").alias("raw"), count("trusted").alias("trusted"))
        )
        trusted_share = counts.agg(F.sum("trusted") / F.sum("raw")).first()[0] or 0.0
        ratio = (col("trusted") + smoothing) / (col("raw") * trusted_share + smoothing)
        log_ratios = dict(
            counts.select(
                "bucket", F.round(log(ratio) / LOG_RATIO_UNIT).cast("int")
            ).collect()
        )
    return NgramRatio(tuple(log_ratios.get(bucket, 0) for bucket in range(buckets)))


def _ngram_buckets(
    previous: Column, token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the hash buckets of a token and of the bigram that ends with it.

    The first token of a text is paired with a start-of-text marker.
    """
    unigram = F.hash(token)
    bigram = F.hash(coalesce(previous, lit(" ")), token)
    return pmod(unigram, lit(buckets)), pmod(bigram, lit(buckets))
