"""Word vectors learned from term co-occurrence counts.

Factorising the positive pointwise mutual information (PPMI) matrix approximates skip-gram
(Levy and Goldberg, "Neural word embedding as implicit matrix factorization", 2014). Unlike
gradient-based training, it needs a single aggregation pass over the texts and does not degrade as
the number of partitions grows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    xxhash64,
    zip_with,
)

from topicloom.errors import TooLittleData
from topicloom.functions.text import tokens
from topicloom.functions.vectors import l2_normalize, vector_sum, zeros
from topicloom.operators.fitting import TableCorpus
from topicloom.operators.scaling import fits_broadcast, join_lookup, spread
from topicloom.operators.svd import table_svd
from topicloom.operators.term_blocks import TermBlocks
from topicloom.sources.scratch import Staging

WORD_MEAN_METHOD = "ppmi+svd+mean"

# Maximum distance, in tokens, at which two terms count as co-occurring.
CONTEXT_WINDOW = 8


def fit_word_vectors(corpus: TableCorpus, dim: int, staging: Staging) -> DataFrame:
    """Fit a model with one row per term: its unit vector as ``loadings`` and an ``idf`` of 1.

    Embedding a text with this model gives the L2-normalised mean of its word vectors. Terms with
    no co-occurrences get a zero vector.
    """
    ppmi = staging.table(_compute_ppmi(count_cooccurrences(corpus, staging), staging))
    if ppmi.isEmpty():
        raise TooLittleData("no two known terms stand near each other")
    singular_values, basis = table_svd(
        TermBlocks.of(ppmi, staging), corpus.terms, dim, staging
    )
    scaled = zip_with(
        "loadings", lit(np.sqrt(singular_values)), lambda x, scale: x * scale
    )
    vectors = staging.table(basis.select("term", l2_normalize(scaled).alias("vector")))
    # Subtract the mean vector; otherwise this common component makes all posts look similar.
    total, count = vectors.agg(vector_sum("vector", dim), F.count("*")).first()
    centred = zip_with("vector", lit(np.array(total) / count), lambda x, mean: x - mean)
    return corpus.terms.join(vectors, "term", "left").select(
        "term",
        lit(1.0).alias("idf"),
        coalesce(l2_normalize(centred), zeros(dim)).alias("loadings"),
    )


def count_cooccurrences(corpus: TableCorpus, staging: Staging) -> DataFrame:
    """Return the co-occurrence count ``n`` of each in-vocabulary (``word``, ``term``) pair.

    The context window is symmetric, so each pair is shuffled and staged in one order only.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = batch["tokens"].flatten().dictionary_encode()
        row_ids = pc.list_parent_indices(batch["tokens"]).to_numpy()
        term_ids = encoded.indices.to_numpy()
        vocab_size = np.int64(max(len(encoded.dictionary), 1))
        pair_keys = []
        for offset in range(1, CONTEXT_WINDOW + 1):
            same_text = row_ids[offset:] == row_ids[:-offset]
            left = term_ids[:-offset][same_text]
            right = term_ids[offset:][same_text]
            pair_keys.append(
                np.minimum(left, right) * vocab_size + np.maximum(left, right)
            )
        pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        word, term = map(encoded.dictionary.take, np.divmod(pair_keys, vocab_size))
        return pa.record_batch({"word": word, "term": term, "n": counts})

    def sum_pair_counts(pairs: DataFrame) -> DataFrame:
        sorted_pair = least("word", "term").alias("word"), greatest(
            "word", "term"
        ).alias("term")
        total = F.sum("n").cast("double").alias("n")
        return pairs.select(*sorted_pair, "n").groupBy("word", "term").agg(total)

    def filter_to_vocabulary(pairs: DataFrame) -> DataFrame:
        pairs = join_lookup(pairs, vocabulary, ["term"], "word", "left_semi")
        return join_lookup(
            pairs, vocabulary.toDF("word"), ["word"], "term", "left_semi"
        )

    vocabulary = corpus.terms.select("term")
    partial_counts = (
        spread(corpus.texts.select("clean_text"))
        .select(tokens("clean_text").alias("tokens"))
        .mapInArrow(
            lambda batches: map(count_batch, batches),
            "word string, term string, n long",
        )
    )
    if fits_broadcast(vocabulary):
        pairs = staging.table(sum_pair_counts(filter_to_vocabulary(partial_counts)))
    else:
        pairs = staging.table(
            filter_to_vocabulary(staging.table(sum_pair_counts(partial_counts)))
        )
    # Double the diagonal: a term that co-occurs with itself counts in both directions.
    forward = pairs.selectExpr("word", "term", "if(word = term, 2 * n, n) AS n")
    backward = pairs.filter("word <> term").selectExpr(
        "term AS word", "word AS term", "n"
    )
    return forward.union(backward)


def _compute_ppmi(counts: DataFrame, staging: Staging) -> DataFrame:
    """Compute the PPMI of word-term pairs as sparse matrix entries."""
    totals = staging.table(counts.groupBy("word").agg(F.sum("n").alias("word_total")))
    grand_total = lit(totals.agg(F.sum("word_total")).first()[0])
    counts = join_lookup(counts, totals, ["word"], "term")
    counts = join_lookup(counts, totals.toDF("term", "term_total"), ["term"], "word")
    pmi = log(col("n") * grand_total / col("word_total") / col("term_total"))
    entries = counts.select(xxhash64("word").alias("id"), "term", pmi.alias("weight"))
    return entries.filter(col("weight") > 0)
