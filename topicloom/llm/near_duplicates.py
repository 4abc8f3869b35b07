"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch each text once, and collapse documents with identical shingle sets into one.
2. Pair each member of an LSH bucket only with the bucket's smallest id, its centre. The edge count
   of these star graphs is linear in the bucket size, however large a duplicate group is.
3. Verify the edges against the full shingle sets, and compute connected components.
4. A star graph misses a link between two members if either is dissimilar to the centre. Members of
   buckets that still span multiple components therefore go through an exact prefix filter, which
   only pairs documents from different components. No bucket is capped or dropped.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from topicloom.functions.batches import arrow_batch_udf
from topicloom.llm.columns import AliasedRows
from topicloom.llm.components import connected_components
from topicloom.llm.minhash import MinHasher
from topicloom.operators.scaling import broadcast_if_fits, join_lookup, join_salted
from topicloom.sources.scratch import Staging, prompt_shuffle_cleanup, stage_to_parquet

MIN_PERCENT = 75


def group_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent (inclusive). ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks that document. Texts are never truncated. A text that is null or
    has no words has no shingles and no links. Rows that share an id are treated as one document,
    with the links of all their texts. Rows with a null id are never linked and always kept. Other
    columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    with prompt_shuffle_cleanup(docs.sparkSession), Staging() as staging:
        sketches = staging.table(_compute_sketches(texts, hasher))
        linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        duplicates = staging.table(
            _assign_bucket_centres(
                linkable.select("doc_id", col("digest").alias("bucket")), staging
            )
            .filter(col("doc_id") != col("centre"))
            .withColumnRenamed("bucket", "digest")
        )
        distinct = linkable.join(
            broadcast_if_fits(duplicates), ["doc_id", "digest"], "left_anti"
        )
        members = staging.table(
            _assign_bucket_centres(
                distinct.select("doc_id", explode("buckets").alias("bucket")), staging
            )
        )
        candidates = staging.table(_filter_by_doc_ids(texts, members, staging))

        edges = staging.table(_build_star_edges(members))
        verified_edges = staging.table(
            _confirmed(edges, candidates, min_percent, hasher)
        )
        components = connected_components(verified_edges, staging)

        unresolved = _filter_by_doc_ids(
            candidates, _unresolved_members(members, components, staging), staging
        )
        pairs = staging.table(
            _prefix_filter_pairs(
                _with_component(unresolved, components), min_percent, hasher, staging
            )
        )
        missed_edges = staging.table(_confirmed(pairs, candidates, min_percent, hasher))
        components = connected_components(
            components.union(missed_edges).union(_build_star_edges(duplicates)), staging
        )
        groups = stage_to_parquet(
            _with_component(sketches.select("doc_id", "n_shingles"), components)
        )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged, one per non-null id."""
    groups = group_near_duplicates(docs, min_percent, hasher)
    duplicates = stage_to_parquet(
        groups.filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    aliased = AliasedRows(docs)
    join_condition = aliased["doc_id"] == col("doc_id")
    deduplicated = aliased.rows.join(
        broadcast_if_fits(duplicates), join_condition, "left_anti"
    )
    repeated_ids = duplicates.filter("kept")
    if not repeated_ids.isEmpty():
        row = struct(*aliased.rows.columns)
        deduplicated = deduplicated.union(
            aliased.rows.join(
                broadcast_if_fits(repeated_ids), join_condition, "left_semi"
            )
            .groupBy(aliased["doc_id"])
            .agg(min_by(row, to_json(row)).alias("row"))
            .select("row.*")
        )
    return aliased.restore(deduplicated)


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    @arrow_batch_udf("n_shingles long, digest binary, buckets array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, buckets = [], [], []
        for text in texts:
            hashes = hasher.hashes(text.as_py())
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes))
            buckets.append(hasher.buckets(hashes))
        return pa.StructArray.from_arrays(
            [sizes, digests, pa.array(buckets, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "buckets"],
        )

    return texts.select("doc_id", sketch("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _assign_bucket_centres(entries: DataFrame, staging: Staging) -> DataFrame:
    """Drop singleton buckets and add each remaining bucket's smallest ``doc_id`` as ``centre``."""
    centres = staging.table(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    return join_salted(
        entries, centres.drop("count"), ["bucket"], "doc_id", counts=centres
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    leaves = members.filter(col("doc_id") != col("centre"))
    return leaves.select(
        col("doc_id").alias("high"), col("centre").alias("low")
    ).distinct()


def _filter_by_doc_ids(
    texts: DataFrame, selected_docs: DataFrame, staging: Staging
) -> DataFrame:
    ids = staging.table(selected_docs.select("doc_id").distinct())
    return texts.join(broadcast_if_fits(ids), "doc_id", "left_semi")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    lookup = broadcast_if_fits(components).toDF("doc_id", "component_id")
    component_id = coalesce("component_id", "doc_id")
    return rows.join(lookup, "doc_id", "left").withColumn("component_id", component_id)


def _confirmed(
    pairs: DataFrame, texts: DataFrame, min_percent: int, hasher: MinHasher
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity on unhashed shingles meets the threshold."""

    @arrow_batch_udf("boolean")
    def is_similar(high_texts: pa.Array, low_texts: pa.Array) -> pa.Array:
        # A small cache is enough because the join emits pairs with the same centre consecutively.
        get_shingles = lru_cache(4)(hasher.shingles)
        results = []
        for high, low in zip(high_texts, low_texts):
            high_shingles = get_shingles(high.as_py())
            low_shingles = get_shingles(low.as_py())
            overlap = len(high_shingles & low_shingles)
            union = len(high_shingles) + len(low_shingles) - overlap
            results.append(overlap > 0 and 100 * overlap >= min_percent * union)
        return pa.array(results, pa.bool_())

    with_texts = pairs
    for side, other_side in (("high", "low"), ("low", "high")):
        side_texts = texts.toDF(side, f"{side}_text")
        counts = pairs.groupBy(side).count()
        with_texts = join_salted(
            with_texts, side_texts, [side], other_side, counts=counts
        )
    return with_texts.filter(is_similar("high_text", "low_text")).select("high", "low")


def _unresolved_members(
    members: DataFrame, components: DataFrame, staging: Staging
) -> DataFrame:
    """Return the non-centre members of buckets where those members span multiple components.

    Centres are excluded because they have already been compared with every member.
    """
    leaves = _with_component(members.filter(col("doc_id") != col("centre")), components)
    mixed_buckets = staging.table(
        leaves.groupBy("bucket")
        .agg((F.min("component_id") < F.max("component_id")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return join_lookup(leaves, mixed_buckets, ["bucket"], "doc_id", "left_semi")


def _prefix_filter_pairs(
    texts: DataFrame, min_percent: int, hasher: MinHasher, staging: Staging
) -> DataFrame:
    """Return a superset of the similar cross-component pairs, joining on the rarest shingles.

    This is the prefix and position filter of Xiao et al., "Efficient similarity joins for near
    duplicate detection" (2008). The largest component for each shingle is never self-joined.
    """
    entries = staging.table(_prefix_tokens(texts, min_percent, hasher, staging))
    largest_components = staging.table(
        entries.groupBy("token", "component_id")
        .count()
        .groupBy("token")
        .agg(F.max(struct("count", "component_id"))["component_id"].alias("largest"))
    )
    other_entries = (
        join_lookup(entries, largest_components, ["token"], "doc_id")
        .filter(col("component_id") != col("largest"))
        .select(
            "token", struct("doc_id", "component_id", "size", "reach").alias("other")
        )
    )
    return (
        join_salted(entries, other_entries, ["token"], "doc_id")
        .filter(col("component_id") != col("other.component_id"))
        .filter(
            (col("other.size") <= col("reach")) & (col("size") <= col("other.reach"))
        )
        .select(
            greatest("doc_id", "other.doc_id").alias("high"),
            least("doc_id", "other.doc_id").alias("low"),
        )
        .distinct()
    )


def _prefix_tokens(
    texts: DataFrame, min_percent: int, hasher: MinHasher, staging: Staging
) -> DataFrame:
    """Return each document's prefix: the tokens that could be the rarest one shared with a match.

    A token represents all shingles that occur in the same set of documents. ``reach`` is the size
    of the largest set that can still meet the threshold without sharing any rarer token.
    """

    @arrow_batch_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes = [hasher.hashes(text.as_py()).view(np.int64) for text in texts]
        return pa.array(hashes, pa.list_(pa.int64()))

    doc_keys = ["doc_id", "component_id", "text_key", "size"]
    shingle_sets = staging.table(
        texts.distinct()
        .withColumns(
            {"text_key": xxhash64("doc_id", "text"), "shingles": hash_shingles("text")}
        )
        .withColumn("size", F.size("shingles").cast("long"))
        .drop("text")
    )
    postings = shingle_sets.select(*doc_keys, explode("shingles").alias("shingle"))
    shared_shingles = staging.table(
        postings.groupBy("shingle")
        .agg(count("*").alias("count"), bit_xor("text_key").alias("token"))
        .filter(col("count") > 1)
    )
    tokens = (
        join_salted(
            postings, shared_shingles, ["shingle"], "doc_id", counts=shared_shingles
        )
        .groupBy(*doc_keys, "count", "token")
        .agg(count("*").alias("weight"))
    )
    frequency_window = Window.partitionBy(*doc_keys).orderBy(
        desc("count"), desc("token")
    )
    max_size = _max_partner_size(
        F.sum("weight").over(frequency_window), col("size"), min_percent
    )
    return (
        tokens.withColumn("reach", max_size)
        .filter(100 * col("reach") >= min_percent * col("size"))
        .select("token", "doc_id", "component_id", "size", "reach")
    )


def _max_partner_size(overlap: Column, size: Column, min_percent: int) -> Column:
    """Solve ``100 * overlap >= min_percent * (size + partner - overlap)`` for the partner size."""
    return floor((100 + min_percent) * overlap / min_percent) - size
