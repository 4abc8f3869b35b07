"""Nearest-neighbour search over post vectors by cosine similarity. Vectors must be non-zero.

Small query sets are shipped to every task and answered in one scan of the candidates. Large ones
use cluster pruning (Chierichetti et al., "Finding near neighbors through cluster pruning", 2007):
some candidates are sampled as leaders, each candidate is assigned to the cell of its nearest
leader, and a query probes only the cells of its few nearest leaders. The number of probes is
calibrated on the data to meet a target recall.

Nearby cells are grouped into shards (the ``district`` column), and a query is shuffled once to
each shard it probes. If it has a compact encoding, such as a question's sparse term weights, only
that is shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from topicloom.functions.batches import arrow_batch_udf
from topicloom.functions.vectors import TIE_DECIMALS, score_sort_key
from topicloom.operators.matrices import to_list_array, to_matrix, normalize_rows
from topicloom.operators.passes import hash_uniform
from topicloom.operators.scaling import (
    broadcast_if_small,
    join_with_hot_key_broadcast,
    create_local_dataframe,
    top_n,
)
from topicloom.settings import SEED
from topicloom.sources.scratch import checkpoint

_MATCHES = "key bigint, id bigint, similarity double"

# Number of similarity scores computed per chunk.
_SCORES = 1 << 18

# Per-task limits: tiles of candidates held in memory, and queries streamed per candidate.
_DISTRICT_TILES = 8
_VISITORS_PER_MEMBER = 8
_SPLITTING_ROUNDS = 5


@dataclass(frozen=True)
class SearchSettings:
    """Settings that trade off cost against recall in :func:`find_approximate_neighbours`."""

    # Target fraction of true neighbours to find. It is measured by exact search on a sample of the
    # queries: the fraction ``trial_share``, capped at ``trial_queries``.
    recall: float = 0.95
    trial_share: float = 0.15
    trial_queries: int = 256
    # The cell count is about the square root of the candidate count. Leaders are shipped with every
    # task, so beyond this limit the cells grow instead.
    max_leaders: int = 65_536
    # Candidates per tile. A task holds at most a few tiles, however skewed the cell sizes are.
    tile: int = 8192


@dataclass(frozen=True)
class QueryEncoding:
    """The ``column`` that is stored and shuffled for a query, by default the vector itself.

    Inside a task, ``expand`` losslessly decodes a batch of that column into query vectors.
    """

    column: str = "vector"
    expand: Callable[[pa.Array], pa.ListArray] = lambda vectors: vectors


def find_exact_neighbours(
    queries: pa.Table, candidates: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` candidates per row of a small ``key`` and ``vector`` query table."""
    matches = candidates.select("id", "vector").mapInArrow(
        lambda batches: (
            _matches(queries, pa.table(batch), n) for batch in batches if queries
        ),
        _MATCHES,
    )
    return _rank_matches(matches, "key", n)


def find_approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    settings: SearchSettings = SearchSettings(),
    seed: int = SEED,
    form: QueryEncoding = QueryEncoding(),
) -> DataFrame:
    """Return ``n`` similar candidates per ``query_id``, with ``rank`` and exact ``similarity``.

    Checkpoint ``queries`` first, unless ``form`` is a compact encoding. Queries are deduplicated,
    and among identical candidates only the ``n`` lowest ids can rank, so duplicates add no search
    cost.
    """
    encoded_query = col(form.column).alias("query")
    fingerprinted = _with_fingerprint(queries).select(
        "query_id", "fingerprint", encoded_query
    )
    if form.column != "vector":
        fingerprinted = checkpoint(fingerprinted)
    distinct_queries = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("query_id").alias("key"),
            first("query").alias("query"),
            count("*").alias("copies"),
        )
    )
    pool = top_n(_with_fingerprint(candidates), n, ["fingerprint"], ["id"]).select(
        "id", "vector"
    )
    # A query's sampling probability is proportional to its frequency, so only a few can reach 1.
    num_queries = distinct_queries.agg(F.sum("copies")).first()[0] or 1
    sample_size = min(settings.trial_queries, settings.trial_share * num_queries)
    weighted = distinct_queries.withColumn(
        "chance", col("copies") * (sample_size / num_queries)
    )
    search_queries = weighted.select("key", "query", "chance")
    matches = _search(search_queries, checkpoint(pool), n, settings, seed, form)
    results = checkpoint(
        matches.join(weighted.select("key", "fingerprint", "chance"), "key")
    )
    is_hot = col("chance") > 1
    max_hot_rows = n * settings.trial_queries
    joined = join_with_hot_key_broadcast(
        fingerprinted, results, "fingerprint", is_hot, max_hot_rows
    )
    return joined.select("query_id", "rank", "id", "similarity")


def find_related_posts(
    vectors: DataFrame, n: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``n`` similar rows per ``id`` as ``related_id``, excluding self-matches.

    Checkpoint ``vectors`` first.
    """
    queries = vectors.select(col("id").alias("query_id"), "vector")
    matches = find_approximate_neighbours(queries, vectors, n + 1, settings)
    return _rank_matches(
        matches.filter(col("id") != col("query_id")), "query_id", n
    ).select(
        col("query_id").alias("id"), "rank", col("id").alias("related_id"), "similarity"
    )


def _search(
    queries: DataFrame,
    pool: DataFrame,
    n: int,
    settings: SearchSettings,
    seed: int,
    form: QueryEncoding,
) -> DataFrame:
    """Rank matches for distinct queries, each searched exactly with probability ``chance``."""
    pool_size, min_id = pool.agg(count("*"), F.min("id")).first()
    (min_key,) = queries.agg(F.min("key")).first()
    is_sampled = (hash_uniform("key", "trial", seed) < col("chance")) | (
        col("key") == min_key
    )
    sample = queries.filter(is_sampled).toArrow()
    remaining = queries.filter(~is_sampled)
    sample = sample.append_column(
        "vector", form.expand(sample["query"].combine_chunks())
    )
    exact_matches = checkpoint(find_exact_neighbours(sample, pool, n))
    if pool_size == 0 or remaining.isEmpty():
        return exact_matches

    num_leaders = max(1, min(isqrt(pool_size), pool_size // n, settings.max_leaders))
    # Pre-filter with 2x oversampling, so that only about ``2 * num_leaders`` rows are sorted.
    sample_key = when(col("id") == min_id, 0.0).otherwise(
        hash_uniform("id", "leader", seed)
    )
    leaders = (
        pool.filter(sample_key < 2 * num_leaders / pool_size)
        .orderBy(sample_key, "id")
        .limit(num_leaders)
    )
    cells = _Cells(leaders.toArrow().sort_by("id"))
    # Drop undersized cells and reassign their members, so each query gets a full set of matches.
    cell_sizes = cells.members(pool).groupBy("cell").count()
    cells = cells.among(
        cell_sizes.filter(col("count") >= min(n, pool_size)).toArrow()["cell"]
    )
    members = checkpoint(cells.members(pool))
    num_probes = cells.probes_needed(sample, exact_matches, members, n, settings.recall)
    routed_queries = remaining.withColumn(
        "cells", cells.nearest("query", num_probes, form)
    )
    approximate_matches = _compare_in_tiles(
        routed_queries, members, cells, n, settings.tile, form
    )
    return _rank_matches(approximate_matches, "key", n).unionByName(exact_matches)


@dataclass(frozen=True)
class _Cells:
    """Cluster-pruning index in which each leader's ``id`` and ``vector`` define one cell."""

    leaders: pa.Table

    def among(self, cells: pa.ChunkedArray) -> "_Cells":
        return _Cells(self.leaders.filter(pc.is_in(self.leaders["id"], cells)))

    def members(self, pool: DataFrame) -> DataFrame:
        """Assign each candidate to the ``cell`` of its nearest leader."""
        assigned = pool.withColumn("cells", self.nearest("vector", 1))
        return assigned.withColumn("cell", col("cells")[0])

    def nearest(
        self, column: str, num_probes: int, form: QueryEncoding = QueryEncoding()
    ) -> Column:
        """Return the ``num_probes`` cells nearest to the ``form``-encoded vector in ``column``."""
        cell_ids = self.leaders["id"].to_numpy()
        leader_vectors = _to_unit_matrix(self.leaders)

        @arrow_batch_udf("array<bigint>")
        def nearest_cells(values: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(to_matrix(form.expand(values)))
            return to_list_array(
                cell_ids[_top_n_by_cosine(unit_vectors, leader_vectors, num_probes)[0]]
            )

        return nearest_cells(column)

    def probes_needed(
        self,
        sample: pa.Table,
        exact_matches: DataFrame,
        members: DataFrame,
        n: int,
        recall: float,
    ) -> int:
        """Return how many cells the sampled queries must probe to reach the target ``recall``."""
        neighbours = members.join(
            broadcast_if_small(exact_matches, len(sample) * n), "id"
        )
        neighbour_cells = neighbours.select("key", "cell").toArrow()
        query_indices = pc.index_in(neighbour_cells["key"], sample["key"]).to_numpy()
        cell_indices = pc.index_in(
            neighbour_cells["cell"], self.leaders["id"]
        ).to_numpy()
        cosines = (_to_unit_matrix(sample) @ _to_unit_matrix(self.leaders).T).round(
            TIE_DECIMALS
        )
        ranks = [
            (cosines[i] > cosines[i, j]).sum()
            for i, j in zip(query_indices, cell_indices)
        ]
        return 1 + int(np.quantile(ranks, recall, method="higher"))

    def districts(self, cell_sizes: np.ndarray, capacity: int) -> np.ndarray:
        """Return the shard id of each cell.

        A shard holds nearby cells with at most ``capacity`` members in total, or one larger cell.
        """
        leader_vectors = _to_unit_matrix(self.leaders)
        cell_shards = np.zeros(len(cell_sizes), np.int32)
        pending = [np.arange(len(cell_sizes))]
        shard_id = 0
        shard_size = 0
        while pending:
            group = pending.pop()
            group_size = cell_sizes[group].sum()
            if group_size > capacity and len(group) > 1:
                mask = _bisect_points(leader_vectors[group])
                pending += [group[mask], group[~mask]]
                continue
            if shard_size and shard_size + group_size > capacity:
                shard_id, shard_size = shard_id + 1, 0
            cell_shards[group], shard_size = shard_id, shard_size + group_size
        return cell_shards


def _bisect_points(points: np.ndarray) -> np.ndarray:
    """Return a mask that splits ``points`` into two non-empty groups.

    Uses 2-means, initialised with a median split along the first principal component.
    """
    centred = points - points.mean(axis=0)
    projections = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    mask = projections.argsort().argsort() < len(points) // 2
    for _ in range(_SPLITTING_ROUNDS):
        left_mean = points[mask].mean(axis=0)
        right_mean = points[~mask].mean(axis=0)
        new_mask = (points - (left_mean + right_mean) / 2) @ (
            left_mean - right_mean
        ) > 0
        if new_mask.any() and not new_mask.all():
            mask = new_mask
    return mask


def _compare_in_tiles(
    visitors: DataFrame,
    members: DataFrame,
    cells: _Cells,
    n: int,
    tile: int,
    form: QueryEncoding,
) -> DataFrame:
    """Return the best matches for each query in ``visitors`` within each shard it probes.

    Oversized shards are split across tasks on both the query side and the candidate side.
    """
    spark = members.sparkSession
    cell_ids = cells.leaders["id"].to_numpy()
    cell_sizes = _count_by_value(members, "cell", cell_ids)
    # Use smaller shards for a small candidate pool, to keep every core busy.
    members_per_core = ceil(cell_sizes.sum() / spark.sparkContext.defaultParallelism)
    capacity = min(max(members_per_core, tile), _DISTRICT_TILES * tile)
    cell_shards = cells.districts(cell_sizes, capacity)

    @arrow_batch_udf("array<int>")
    def lookup_shards(cell_lists: pa.Array) -> pa.Array:
        return to_list_array(
            cell_shards[np.searchsorted(cell_ids, to_matrix(cell_lists))]
        )

    cells_in_shard = F.filter(
        "cells", lambda _, i: col("districts")[i] == col("district")
    )
    sharded_queries = (
        checkpoint(visitors.withColumn("districts", lookup_shards("cells")))
        .withColumn("district", explode(array_distinct("districts")))
        .withColumns({"cells": cells_in_shard, "id": col("key")})
    )
    sharded_members = members.withColumn("district", lookup_shards("cells")[0])

    shard_ids = np.arange(cell_shards.max() + 1)
    member_parts = np.ceil(np.bincount(cell_shards, cell_sizes) / capacity).astype(int)
    query_counts = _count_by_value(sharded_queries, "district", shard_ids)
    query_parts = np.ceil(query_counts / (_VISITORS_PER_MEMBER * capacity)).astype(int)
    task_counts = member_parts * query_parts
    task_layout = create_local_dataframe(
        spark,
        district=shard_ids,
        member_parts=member_parts,
        visitor_parts=query_parts,
        first_task=task_counts.cumsum() - task_counts,
    ).filter("member_parts * visitor_parts > 0")

    def assign_tasks(
        rows: DataFrame, side: str, other_side: str, payload_col: str
    ) -> DataFrame:
        task = expr(
            "int(first_task + visitor_part * member_parts + member_part)"
        ).alias("task")
        return (
            rows.join(broadcast_if_small(task_layout, len(shard_ids)), "district")
            .withColumn(f"{side}_part", pmod(xxhash64("id"), f"{side}_parts"))
            .withColumn(
                f"{other_side}_part",
                explode(expr(f"sequence(0, {other_side}_parts - 1)")),
            )
            .select(
                task,
                lit(side == "visitor").alias("is_visitor"),
                "id",
                "cells",
                payload_col,
            )
        )

    return (
        assign_tasks(sharded_members, "member", "visitor", "vector")
        .unionByName(
            assign_tasks(sharded_queries, "visitor", "member", "query"),
            allowMissingColumns=True,
        )
        .repartitionById(int(task_counts.sum()), "task")
        .sortWithinPartitions("is_visitor")
        .mapInArrow(lambda batches: _search_partition(batches, n, form), _MATCHES)
    )


def _count_by_value(rows: DataFrame, column: str, values: np.ndarray) -> np.ndarray:
    """Count the rows for each of ``values``, which must cover every value in ``column``."""
    counts = dict(rows.groupBy(column).count().collect())
    return np.array([counts.get(value, 0) for value in values.tolist()])


def _search_partition(
    batches: Iterable[pa.RecordBatch], n: int, form: QueryEncoding
) -> Iterator[pa.RecordBatch]:
    """Buffer the candidates, then yield each query's top ``n`` matches within its ``cells``.

    Candidate rows must precede query rows in ``batches``.
    """
    buffers, cell_index = defaultdict(list), {}
    for batch in batches:
        members = batch.filter(pc.invert(batch["is_visitor"]))
        for cell, row_indices in _group_by_cell(members["cells"]):
            buffers[cell].append(members.take(row_indices))
        queries = batch.filter(batch["is_visitor"])
        if not len(queries):
            continue
        while buffers:
            cell, cell_batches = buffers.popitem()
            cell_members = pa.Table.from_batches(cell_batches).sort_by("id")
            cell_index[cell] = cell_members["id"].to_numpy(), _to_unit_matrix(
                cell_members
            )
        query_vectors = normalize_rows(to_matrix(form.expand(queries["query"])))
        matches = []
        for cell, row_indices in _group_by_cell(queries["cells"]):
            if cell in cell_index:
                ids, member_vectors = cell_index[cell]
                top, cosines = _top_n_by_cosine(
                    query_vectors[row_indices], member_vectors, n
                )
                matches.append(
                    (
                        row_indices.repeat(top.shape[1]),
                        ids[top].ravel(),
                        cosines.ravel(),
                    )
                )
        if matches:
            row_indices, ids, cosines = map(np.concatenate, zip(*matches))
            order = np.lexsort(
                (ids, -np.rint(cosines * 10.0**TIE_DECIMALS), row_indices)
            )
            sorted_indices = row_indices[order]
            top = order[
                np.arange(len(order)) - np.searchsorted(sorted_indices, sorted_indices)
                < n
            ]
            keys = queries["id"].take(row_indices[top])
            yield pa.record_batch(
                {"key": keys, "id": ids[top], "similarity": cosines[top]}
            )


def _group_by_cell(cell_lists: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each cell id with the indices of the lists that contain it."""
    cells = cell_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(cell_lists).to_numpy()
    order = cells.argsort(kind="stable")
    distinct_cells, offsets = np.unique(cells[order], return_index=True)
    return zip(distinct_cells.tolist(), np.split(row_indices[order], offsets[1:]))


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a 128-bit hash of the vector for use as a grouping and join key."""
    hashes = xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    return rows.withColumn("fingerprint", struct(*hashes))


def _rank_matches(matches: DataFrame, key: str, n: int) -> DataFrame:
    return top_n(matches, n, [key], [score_sort_key("similarity").desc(), "id"])


def _to_unit_matrix(rows: pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(rows["vector"].combine_chunks()))


def _matches(queries: pa.Table, candidates: pa.Table, n: int) -> pa.RecordBatch:
    candidates = candidates.sort_by("id")
    indices, similarities = _top_n_by_cosine(
        _to_unit_matrix(queries), _to_unit_matrix(candidates), n
    )
    keys = (
        queries["key"]
        .combine_chunks()
        .take(np.arange(len(queries)).repeat(indices.shape[1]))
    )
    ids = candidates["id"].to_numpy()[indices]
    return pa.record_batch(
        {"key": keys, "id": ids.ravel(), "similarity": similarities.ravel()}
    )


def _top_n_by_cosine(
    queries: np.ndarray, candidates: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each query's top ``n`` candidates.

    Inputs must be unit vectors. Ties are broken by lowest index.
    """
    n = min(n, len(candidates))
    indices = np.zeros((len(queries), n), int)
    cosines = np.zeros((len(queries), n))
    chunk_size = max(32, _SCORES // len(candidates))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = queries[chunk] @ candidates.T
        remaining = np.rint(scores * 10.0**TIE_DECIMALS)
        rows = np.arange(len(scores))
        for rank in range(n):
            indices[chunk, rank] = remaining.argmax(axis=1)
            remaining[rows, indices[chunk, rank]] = -np.inf
        cosines[chunk] = np.take_along_axis(scores, indices[chunk], axis=1)
    return indices, cosines
