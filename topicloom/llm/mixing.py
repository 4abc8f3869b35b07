"""Mix sources to target weights, meeting each source's word budget exactly where possible.

Each source is first repeated in full as many times as fit within its target. The remaining budget
is a subset-sum problem over its documents, solved on the histogram of document lengths. Seeded
sampling then selects the required number of documents of each length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    when,
    xxhash64,
)

from topicloom.llm.columns import (
    NON_WHITESPACE_PATTERN,
    AliasedRows,
    with_columns_evaluated_once,
)
from topicloom.operators.scaling import join_lookup
from topicloom.operators.sequences import with_row_number
from topicloom.settings import SEED
from topicloom.sources.scratch import Staging, stage_to_parquet

# Documents with the same source and length are sampled across this many shards to avoid hot keys.
SHARDS = 4096
# Minimum words of a budget left to the knapsack solver; at least 4x the longest document is left.
KNAPSACK_WORDS = 1 << 16


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add the number of times each document is sampled into the mix.

    ``weights`` are assigned to sources in code-point order (nulls last), cycling if there are more
    sources than weights. The total budget, ``share`` times the corpus word count, is split by
    weight. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed to the other sources by weight.

    Adds ``size`` (the text's word count), ``source_size``, the source's ``target``, ``copies``
    (from 0 to ``max_repeats``) and ``taken`` (``copies * size``). Null and empty texts have size 0
    and are never sampled; long texts are counted in full and never truncated. Documents of equal
    length are sampled by a hash of ``doc_id`` and ``seed``, so results are deterministic. Duplicate
    rows and rows with a null id are treated as ordinary documents.
    """
    if not weights or min(weights) <= 0 or share < 0 or max_repeats < 1:
        raise ValueError(
            "weights and max_repeats must be positive, and share not negative"
        )
    aliased = AliasedRows(docs)
    sample_hash = xxhash64(lit(seed), aliased["doc_id"])
    sized_docs = with_columns_evaluated_once(
        aliased.rows,
        # Non-null key that preserves the source sort order, with nulls last.
        source_key=coalesce(concat(lit("+"), aliased["source"]), lit("null")),
        size=regexp_count(aliased.text(), lit(NON_WHITESPACE_PATTERN)).cast("long"),
        ticket=sample_hash,
        shard=pmod(sample_hash, lit(SHARDS)),
    )
    length_keys = ["source_key", "size"]
    shard_keys = ["source_key", "size", "shard"]
    with Staging() as staging:
        shard_counts = staging.table(
            sized_docs.groupBy(*shard_keys).agg(F.count("*").alias("docs"))
        )
        lengths = staging.table(
            shard_counts.groupBy(*length_keys).agg(F.sum("docs").alias("docs"))
        )
        targets = staging.table(
            _compute_source_targets(lengths, weights, share, max_repeats)
        )
        plan = staging.table(
            join_lookup(lengths, targets, ["source_key"], "size")
            .groupBy("source_key")
            .applyInArrow(
                _plan_source,
                "source_key string, size long, source_size long, target double,"
                " repeats long, extra long",
            )
        )
        # Allocate each length's quota shard by shard, in a pseudorandom order per source and length.
        shard_window = Window.partitionBy(*length_keys).orderBy(
            xxhash64(lit(seed), *shard_keys), "shard"
        )
        offset = F.sum("docs").over(shard_window) - col("docs")
        quotas = stage_to_parquet(
            join_lookup(shard_counts, plan, length_keys, "shard").withColumn(
                "extra", col("extra") - offset
            )
        )
    rank = row_number().over(
        Window.partitionBy(*shard_keys).orderBy("ticket", aliased["doc_id"])
    )
    copies = col("repeats") + (rank <= col("extra")).cast("long")
    return aliased.restore(
        sized_docs.join(quotas, shard_keys).withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
        taken=col("copies") * col("size"),
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in the ``copy`` column."""
    sampled = mixed.filter(col("copies") > 0)
    return sampled.withColumn(
        "copy", explode(sequence(lit(1), col("copies").cast("int")))
    )


def fit_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """Return how many documents of each positive size to select to get closest to ``budget`` words.

    Most of a large budget is allocated proportionally across sizes, which preserves the length
    distribution and keeps the knapsack table small. The knapsack solver fills the remainder.
    """
    proportional_budget = max(
        0, budget - max(KNAPSACK_WORDS, 4 * max(sizes, default=0))
    )
    total_words = sum(size * count for size, count in zip(sizes, counts))
    selected = [0] * len(sizes)
    cumulative_words = 0
    allocated = 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        cumulative_words += sizes[i] * counts[i]
        selected[i] = min(
            counts[i],
            (cumulative_words * proportional_budget // total_words - allocated)
            // sizes[i],
        )
        allocated += selected[i] * sizes[i]
    remaining_counts = [count - n_docs for count, n_docs in zip(counts, selected)]
    for i, n_docs in _bounded_knapsack(sizes, remaining_counts, budget - allocated):
        selected[i] += n_docs
    return selected


def _bounded_knapsack(
    sizes: Sequence[int], counts: Sequence[int], budget: int
) -> Iterator[tuple[int, int]]:
    """Yield (size index, document count) pairs whose total size is closest to ``budget``.

    Ties go to the lower total.
    """
    # Binary splitting: bundles of 1, 2, 4, ... documents plus a remainder can form any count.
    bundles = [
        (i, min(1 << bit, count + 1 - (1 << bit)))
        for i, count in enumerate(counts)
        for bit in range(count.bit_length())
    ]
    # A sum above twice the budget is farther from it than selecting nothing.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    # Shuffle the bundles so that the first solution is not biased towards short or long documents.
    for bundle in np.random.default_rng(budget).permutation(len(bundles)):
        if reachable[budget]:
            break
        i, n_docs = bundles[bundle]
        n_words = sizes[i] * n_docs
        new_sums = n_words + np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:])
        reachable[new_sums], last_bundle[new_sums] = True, bundle
    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    while remaining:
        i, n_docs = bundles[last_bundle[remaining]]
        yield i, n_docs
        remaining -= sizes[i] * n_docs


def _compute_source_targets(
    lengths: DataFrame, weights: Sequence[float], share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size and target word count by water-filling.

    The number of words per unit of weight is raised until no further source reaches its cap.
    """
    sources = with_row_number(
        lengths.groupBy("source_key").agg(
            F.sum(col("size") * col("docs")).alias("source_size")
        ),
        "number",
        ["source_key"],
    )
    weight = lit([float(w) for w in weights])[(col("number") - 1) % len(weights)]
    cap = max_repeats * col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(level * weight, cap.cast("double"))
            return sources.select("source_key", "source_size", target.alias("target"))
        level = next_level


def _plan_source(lengths: pa.Table) -> pa.Table:
    """Compute the full ``repeats`` and the number of ``extra`` documents per length for one source.

    A source of ``n`` words has fewer than ``sqrt(2 n) + 1`` distinct lengths, regardless of skew.
    """
    lengths = lengths.sort_by([("size", "descending")])
    sizes = [size for size in lengths["size"].to_pylist() if size]
    target = round(lengths["target"][0].as_py())
    source_size = lengths["source_size"][0].as_py()
    repeats, budget = divmod(target, max(source_size, 1))
    extra = fit_budget(sizes, lengths["docs"].to_pylist()[: len(sizes)], budget)
    zero_padding = [0] * (len(lengths) - len(sizes))
    return (
        lengths.drop_columns("docs")
        .append_column(
            "repeats", pa.array([repeats] * len(sizes) + zero_padding, pa.int64())
        )
        .append_column("extra", pa.array(extra + zero_padding, pa.int64()))
    )
