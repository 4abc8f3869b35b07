"""Distributed suffix ranking by prefix doubling with discarding.

A suffix's initial rank is its first 16 bytes. Each round pairs the rank at a position with the rank
at an increasing offset, sorts the pairs across the cluster, and reranks: equal pairs get equal
ranks, which now represent a prefix twice as long. A suffix is discarded once no other document
shares its rank. Suffixes still tied at the length threshold have a common prefix. See Manber and
Myers (1993), and Dementiev et al., "Better external memory suffix array construction" (2008).

Only ties matter here, so pairs are sorted by hash rather than lexicographically, which balances the
buckets without sampling. Ranks are still assigned by comparing the pairs themselves.

The initial pairs are raw text, up to 32 bytes per position. If the caller knows that ties only
occur within small groups, each group's text is instead shuffled once and ranked locally, so that
only the final round's rank pairs need another shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from topicloom.functions.batches import arrow_batch_udf
from topicloom.llm.arrays import GOLDEN_GAMMA, change_mask, mix, ranges, run_starts
from topicloom.llm.packets import PACKET_SCHEMA, pack, apply_per_bucket

WORD = 8
# The initial pair is raw text, two words per rank. Later ranks fit in one word.
FIRST_PAIR_BYTES = 4 * WORD
RECORDS_PER_BUCKET = 400_000
# Skew handling: if a pair occurs at least this often in a task, only its first position (the
# leader) is ranked. Followers store the leader's position instead of the pair, and copy its rank
# after they are shuffled back to their documents.
HOT_PAIR = 8
ALONE, LEADER, FOLLOWER = 0, 1, 2

# Parallel arrays of document ids, offsets and 64-bit keys.
Positions = tuple[np.ndarray, np.ndarray, np.ndarray]
# Parallel arrays of document ids, offsets and the words of each position's pair.
Pairs = tuple[np.ndarray, np.ndarray, Sequence[np.ndarray]]

_POSITION = [("doc", np.int64), ("at", np.int32)]
_RANKED = np.dtype([*_POSITION, ("rank", np.int64), ("leader_at", np.int32)])


def words_at(data: bytes) -> np.ndarray:
    """Return a zero-copy int64 view of the 8 bytes starting at each offset."""
    return np.ndarray(len(data) - WORD + 1, np.int64, data, strides=(1,))


def doubling_offsets(length: int) -> list[int]:
    """Return the offset for each round after the first.

    The final pair may overlap so that it covers exactly ``length`` bytes.
    """
    offsets, prefix_length = [], FIRST_PAIR_BYTES
    while prefix_length < length:
        offsets.append(min(prefix_length, length - prefix_length))
        prefix_length += offsets[-1]
    return offsets


def repeated_spans(
    pieces: DataFrame, length: int, n_positions: int, group_col: str | None = None
) -> DataFrame:
    """Find the spans covered by ``length``-byte substrings that also occur under a smaller id.

    ``pieces`` holds document fragments as ``doc_id, start, bytes``, about ``n_positions`` bytes in
    total. The result has the columns ``doc_id, start, end``.

    ``group_col`` optionally names a column that is equal for pieces sharing such a substring. Each
    group must then have far fewer bytes than a bucket has records.
    """
    buckets = bucket_count(pieces, n_positions)
    if group_col is None:
        pairs = _final_round_pairs(pieces, length, buckets)
    else:
        pairs = _final_round_pairs_by_group(pieces, group_col, length, buckets)
    dtype = (
        _pair_dtype()
        if doubling_offsets(length)
        else _pair_dtype(len(_initial_word_offsets(length)))
    )
    final_ranks = apply_per_bucket(
        pairs, dtype, partial(_rerank, buckets=buckets, is_last=True)
    )
    return apply_per_bucket(
        final_ranks,
        _RANKED,
        partial(_merge_windows, length=length),
        "doc_id long, start int, end int",
    )


def find_candidate_positions(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[Positions]],
    n_positions: int,
) -> DataFrame:
    """Return each ``doc_id`` with the ``starts`` whose key may occur in another document.

    Runs a single ranking round. ``extract_keys`` yields a batch's positions and keys in chunks that
    fit in memory, about ``n_positions`` across all batches. There are no false negatives: an offset
    is omitted only if its key occurs in no other document.
    """
    buckets = bucket_count(rows, n_positions)

    def partition_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, keys in chain.from_iterable(map(extract_keys, batches)):
            yield from _partition_pairs(
                doc_ids, offsets, [keys, np.zeros_like(keys)], buckets
            ).to_batches()

    def collect_starts(_: int, ranked: np.ndarray) -> pa.Table:
        ranked = ranked.take(np.argsort(ranked["doc"]))
        first_idx = run_starts(ranked["doc"])
        starts = pa.ListArray.from_arrays(
            np.append(first_idx, len(ranked)), ranked["at"].copy()
        )
        return pa.table({"doc_id": ranked["doc"][first_idx], "starts": starts})

    pairs = rows.mapInArrow(partition_keys, PACKET_SCHEMA)
    ranks = apply_per_bucket(pairs, _pair_dtype(), partial(_rerank, buckets=buckets))
    return apply_per_bucket(
        ranks, _RANKED, collect_starts, "doc_id long, starts array<int>"
    )


def bucket_count(rows: DataFrame, n_positions: int) -> int:
    """Return the fewest buckets that memory allows, but at least the default parallelism.

    The count is kept low because every bucket sends a packet to every other bucket.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(n_positions / RECORDS_PER_BUCKET),
    )


def _final_round_pairs(pieces: DataFrame, length: int, buckets: int) -> DataFrame:
    """Build the final round's packets. Earlier rounds shuffle ranks by document to pair them."""

    @arrow_batch_udf("int")
    def assign_bucket(doc_ids: pa.Array) -> pa.Array:
        return pa.array((mix(doc_ids.to_numpy()) % np.uint64(buckets)).astype(np.int32))

    def partition_next_pairs(_: int, ranked: np.ndarray, offset: int) -> pa.Table:
        return _partition_pairs(*_next_pairs(ranked, offset), buckets)

    pairs = (
        pieces.select(
            "doc_id", "start", "bytes", assign_bucket("doc_id").alias("bucket")
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _partition_pairs(*_initial_pairs(table, length), buckets),
            PACKET_SCHEMA,
        )
    )
    dtype = _pair_dtype(len(_initial_word_offsets(length)))
    for offset in doubling_offsets(length):
        ranks = apply_per_bucket(pairs, dtype, partial(_rerank, buckets=buckets))
        pairs = apply_per_bucket(
            ranks, _RANKED, partial(partition_next_pairs, offset=offset)
        )
        dtype = _pair_dtype()
    return pairs


def _final_round_pairs_by_group(
    pieces: DataFrame, group_col: str, length: int, buckets: int
) -> DataFrame:
    """Like :func:`_final_round_pairs`, but co-locate each group's pieces and rank them locally."""

    def rank_locally(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        doc_ids, offsets, words = _initial_pairs(table, length)
        for offset in doubling_offsets(length):
            doc_ids, offsets, words = _next_pairs(
                _rank_tied_pairs(bucket, _make_pair_records(doc_ids, offsets, words)),
                offset,
            )
        # Groups are small, so there are no hot pairs and no leaders are needed.
        return pack(
            _make_pair_records(doc_ids, offsets, words), _pair_hashes(*words), buckets
        )

    bucket_col = pmod(xxhash64(group_col), lit(buckets)).alias("bucket")
    return (
        pieces.select("doc_id", "start", "bytes", bucket_col)
        .groupBy("bucket")
        .applyInArrow(rank_locally, PACKET_SCHEMA)
    )


def _pair_dtype(words: int = 2) -> np.dtype:
    return np.dtype([*_POSITION, ("words", np.int64, (words,)), ("role", np.int8)])


def _make_pair_records(
    doc_ids: np.ndarray, offsets: np.ndarray, words: Sequence[np.ndarray]
) -> np.ndarray:
    pairs = np.zeros(len(doc_ids), _pair_dtype(len(words)))
    pairs["doc"], pairs["at"] = doc_ids, offsets
    for i, word in enumerate(words):
        pairs["words"][:, i] = word
    return pairs


def _initial_word_offsets(length: int) -> list[int]:
    """Return the offsets of the words that make up a suffix's initial pair."""
    last_offset = min(length, FIRST_PAIR_BYTES) - WORD
    return [*range(0, last_offset, WORD), last_offset]


def _initial_pairs(pieces: pa.Table, length: int) -> Pairs:
    """Build the initial pair for every position needed to rank the pieces' windows."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    sizes = pc.binary_length(pieces["bytes"]).to_numpy().astype(np.int64)
    buffer_starts = np.cumsum(sizes) - sizes
    is_needed = np.zeros(sizes.sum(), bool)
    is_needed[ranges(buffer_starts, sizes - length + 1)] = True
    for shift in doubling_offsets(length):
        is_needed[shift:] |= is_needed[:-shift]
    buffer_idx = np.flatnonzero(is_needed)
    piece_idx = np.repeat(np.arange(len(sizes)), sizes)[buffer_idx]
    doc_ids = pieces["doc_id"].to_numpy()[piece_idx]
    offsets = (pieces["start"].to_numpy() - buffer_starts)[piece_idx] + buffer_idx
    # Adjacent pieces overlap, so deduplicate their positions.
    _, unique_idx = np.unique(
        _global_offsets(np.unique(pieces["doc_id"]), doc_ids, offsets),
        return_index=True,
    )
    words, buffer_idx = (
        words_at(b"".join(pieces["bytes"].to_pylist())),
        buffer_idx[unique_idx],
    )
    return (
        doc_ids[unique_idx],
        offsets[unique_idx],
        [words[buffer_idx + offset] for offset in _initial_word_offsets(length)],
    )


def _next_pairs(ranked: np.ndarray, offset: int) -> Pairs:
    """Pair each rank with the rank ``offset`` bytes ahead.

    A suffix with no such rank is unique and is dropped.
    """
    ranked, global_offsets = _sort_by_position(ranked)
    next_idx = np.minimum(
        np.searchsorted(global_offsets, global_offsets + offset), len(ranked) - 1
    )
    matched_idx = np.flatnonzero(global_offsets[next_idx] == global_offsets + offset)
    matched = ranked.take(matched_idx)
    ranks = ranked["rank"]
    return (
        matched["doc"],
        matched["at"],
        [ranks[matched_idx], ranks[next_idx[matched_idx]]],
    )


def _partition_pairs(
    doc_ids: np.ndarray, offsets: np.ndarray, words: Sequence[np.ndarray], buckets: int
) -> pa.Table:
    """Hash-partition pairs into buckets, salting the followers of hot pairs to avoid skew."""
    pairs = _make_pair_records(doc_ids, offsets, words)
    keys = _pair_hashes(*words)
    slots = (keys >> 44).astype(np.intp)
    hot_candidates = np.flatnonzero(np.bincount(slots)[slots] >= HOT_PAIR)
    order, starts, sizes = _sort_pairs(*(word[hot_candidates] for word in words))
    members = hot_candidates[order]
    leaders = np.repeat(np.minimum.reduceat(members, starts), sizes)
    followers = members[members != leaders]
    leaders = leaders[members != leaders]
    pairs["role"][leaders], pairs["role"][followers] = LEADER, FOLLOWER
    pairs["words"][followers, 0], pairs["words"][followers, 1] = (
        doc_ids[leaders],
        offsets[leaders],
    )
    keys[followers] += followers.astype(np.uint64)
    return pack(pairs, keys, buckets)


def _rerank(
    bucket: int, pairs: np.ndarray, buckets: int, is_last: bool = False
) -> pa.Table:
    """Rank a bucket's tied pairs and partition the results by document."""
    ranked = _rank_tied_pairs(bucket, pairs, is_last)
    return pack(ranked, ranked["doc"].copy(), buckets)


def _rank_tied_pairs(
    bucket: int, pairs: np.ndarray, is_last: bool = False
) -> np.ndarray:
    """Sort a bucket's pairs and assign new ranks to the tied ones.

    In the final round, the rank is the smallest id among the documents that share the pair.
    """
    is_follower = pairs["role"] == FOLLOWER
    followers = pairs.compress(is_follower)
    pairs = pairs.compress(~is_follower) if len(followers) else pairs
    order, starts, sizes = _sort_pairs(*(word.copy() for word in pairs["words"].T))
    doc_ids = pairs["doc"].copy().take(order)
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    run_ids = np.repeat(np.arange(len(starts)), sizes)
    is_tied = np.zeros(len(starts), bool)
    is_tied[
        run_ids[(doc_ids != min_doc_ids[run_ids]) | (pairs["role"] == LEADER)[order]]
    ] = True
    ranks = min_doc_ids if is_last else (bucket << 32) + starts
    tied_idx = np.flatnonzero(is_tied[run_ids])

    ranked = np.empty(len(tied_idx) + len(followers), _RANKED)
    ranked["doc"] = np.concatenate([doc_ids[tied_idx], followers["doc"]])
    ranked["at"] = np.concatenate(
        [pairs["at"].copy().take(order[tied_idx]), followers["at"]]
    )
    ranked["rank"] = np.concatenate(
        [ranks[run_ids[tied_idx]], followers["words"][:, 0]]
    )
    ranked["leader_at"] = np.concatenate(
        [np.full(len(tied_idx), -1), followers["words"][:, 1]]
    )
    return ranked


def _merge_windows(_: int, owned: np.ndarray, length: int) -> pa.Table:
    """Merge consecutive windows that also occur in a document with a smaller id into spans."""
    owned, global_offsets = _sort_by_position(owned)
    duplicate_idx = np.flatnonzero(owned["doc"] > owned["rank"])
    first_idx = run_starts(
        global_offsets[duplicate_idx] - np.arange(len(duplicate_idx))
    )
    starts = owned["at"][duplicate_idx[first_idx]]
    ends = (
        starts
        + np.diff(first_idx, append=len(duplicate_idx)).astype(np.int32)
        + (length - 1)
    )
    return pa.table(
        {"doc_id": owned["doc"][duplicate_idx[first_idx]], "start": starts, "end": ends}
    )


def _pair_hashes(*words: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, word: (mix(acc) + word.view(np.uint64)) * GOLDEN_GAMMA, words
    )


def _sort_pairs(*words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sort order that groups equal pairs, and the start and size of each run."""
    hashes = _pair_hashes(*words)
    order = np.argsort(hashes)
    is_run_start = change_mask(*(word[order] for word in words))
    if not np.array_equal(is_run_start, change_mask(hashes[order])):
        order = np.lexsort(words)
        is_run_start = change_mask(*(word[order] for word in words))
    starts = np.flatnonzero(is_run_start)
    return order, starts, np.diff(starts, append=len(order))


def _global_offsets(
    unique_doc_ids: np.ndarray, doc_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each position as one integer, in text order. ``unique_doc_ids`` must be sorted."""
    return (np.searchsorted(unique_doc_ids, doc_ids) << 32) + offsets


def _sort_by_position(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted records and their global offsets, copying leaders' ranks to followers."""
    unique_doc_ids = np.unique(ranked["doc"])
    global_offsets = _global_offsets(unique_doc_ids, ranked["doc"], ranked["at"])
    order = np.argsort(global_offsets)
    ranked = ranked.take(order)
    global_offsets = global_offsets[order]
    follower_idx = np.flatnonzero(ranked["leader_at"] >= 0)
    leader_offsets = _global_offsets(
        unique_doc_ids, ranked["rank"][follower_idx], ranked["leader_at"][follower_idx]
    )
    ranked["rank"][follower_idx] = ranked["rank"][
        np.searchsorted(global_offsets, leader_offsets)
    ]
    return ranked, global_offsets
