"""Resample a raw corpus to match the distribution of trusted text.

See Xie et al., "Data selection for language models via importance resampling" (2023).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, log

from topicloom.llm.columns import with_columns_evaluated_once
from topicloom.llm.ngrams import NgramRatio
from topicloom.operators.passes import hash_uniform
from topicloom.operators.sequences import with_row_number
from topicloom.settings import SEED
from topicloom.sources.scratch import Staging


def resample(
    docs: DataFrame, model: NgramRatio, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample a ``fraction`` of the documents without replacement, weighted by importance.

    Returns one row per input row, with only these columns: ``doc_id``, ``n_ngrams``,
    ``log_weight`` (the text's log-likelihood ratio of the trusted model to the raw model),
    ``sampling_key`` (the log weight plus Gumbel noise), its 1-based ``rank``, and ``kept``. Taking
    the top keys is equivalent to sequential sampling. Exactly ``round(fraction * rows)`` rows are
    marked as kept. Only the keys are sorted, and the sort is distributed.

    The noise depends only on ``doc_id`` and ``seed``, so results are deterministic. Null and empty
    texts have a log weight of 0, and long texts are not truncated. Ties are broken by ascending
    id, nulls first. Duplicate rows get consecutive ranks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be from 0 to 1")
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    scores = with_columns_evaluated_once(texts, score=model.score(col("text"))).select(
        "doc_id", "score.n_ngrams", col("score.log_ratio").alias("log_weight")
    )
    uniform = greatest(
        hash_uniform("doc_id", "importance resampling", seed), lit(2.0**-54)
    )
    sampling_key = col("log_weight") - log(-log(uniform))
    with Staging() as staging:
        keyed = staging.table(scores.withColumn("sampling_key", sampling_key))
        sample_size = round(fraction * keyed.count())
        ranked = with_row_number(keyed, "rank", [desc("sampling_key"), "doc_id"])
    return ranked.withColumn("kept", col("rank") <= sample_size)
