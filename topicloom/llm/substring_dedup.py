"""Exact substring deduplication: remove long substrings that also occur under a smaller ``doc_id``.

Suffixes are ranked by prefix doubling until they are unique or tied over ``min_length`` bytes. Two
lossless pruning steps keep the suffix array far smaller than the corpus:

- A suffix whose anchor occurs in no other document is unique and is discarded before ranking.
- The remaining text is split into pieces at anchors. Identical pieces would tie in every round, so
  only the earliest is ranked and the rest are marked as duplicates. This runs on long pieces first,
  which is cheap, and then on single-anchor pieces, which may leave an anchor unshared.

Only suffixes with the same anchor can tie, so pieces are partitioned by anchor and the early rounds
run locally. Hot anchors would cause skew, so their suffixes are partitioned by initial pair instead.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from topicloom.functions.batches import arrow_batch_udf
from topicloom.llm.anchors import Runs, find_anchored_runs
from topicloom.llm.arrays import change_mask, mix, slice_by_bytes
from topicloom.llm.columns import AliasedRows
from topicloom.llm.prefix_doubling import (
    ALONE,
    FOLLOWER,
    HOT_PAIR,
    LEADER,
    WORD,
    Positions,
    bucket_count,
    repeated_spans,
    find_candidate_positions,
)
from topicloom.sources.scratch import Staging, prompt_shuffle_cleanup, stage_to_parquet

MIN_LENGTH = 50
# On average, one anchor in this many is a boundary between long pieces.
ANCHORS_PER_LONG_PIECE = 16
# Suffixes with different anchors never tie, so they are ranked in separate passes (waves). The
# target number of positions per wave is this fraction of the corpus's bytes, subject to the minimum,
# which limits a wave's shuffles to roughly the size of the text.
WAVE_SHARE, MIN_WAVE_POSITIONS = 1 / 16, 1 << 24
# An anchor with more pieces than this counts as hot, even if no single batch has many of them.
MAX_PIECES_TOGETHER = 256

_PIECES = "doc_id long, start int, end int, anchor long, bytes binary"
_BYTES_AT_ONCE = 2 << 20


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Deduplicate substrings across documents and add the remaining text as UTF-8 bytes.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs in a document
    with a smaller ``doc_id``. Matches never cross document boundaries, are computed on the original
    input, and may split a character; repeats within a single document are kept. Adds ``n_bytes``,
    ``removed`` (the merged spans as ``start`` and exclusive ``end``) and ``kept_bytes``.

    Null text is treated as empty, and long text is never truncated. Rows with a null id are excluded
    from matching and keep all their text. Duplicate rows count as one document and get the same
    result. If rows share an id but differ in text, the text with the smallest hash represents the
    document and the others are excluded from matching.
    """
    if min_length < 2 * WORD:
        raise ValueError(f"min_length must be at least {2 * WORD}")

    @arrow_batch_udf("removed array<struct<start: int, end: int>>, kept_bytes binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept_bytes = zip(*map(_remove_spans, texts, spans))
        removed_spans = pa.array(
            removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        )
        return pa.StructArray.from_arrays(
            [removed_spans, pa.array(kept_bytes)], ["removed", "kept_bytes"]
        )

    aliased = AliasedRows(docs)
    keyed_df = aliased.rows.withColumns(
        {
            "doc_id": aliased["doc_id"].cast("long"),
            "text_key": xxhash64(aliased.text()),
            "bytes": aliased.text().cast("binary"),
        }
    )
    spans = _find_repeats(
        keyed_df.select("doc_id", "text_key", "bytes").dropna(), min_length
    )
    result = keyed_df.join(spans, ["doc_id", "text_key"], "left").withColumn(
        "cut", remove_spans_udf("bytes", "spans")
    )
    return aliased.restore(
        result,
        n_bytes=octet_length("bytes").cast("long"),
        removed=col("cut.removed"),
        kept_bytes=col("cut.kept_bytes"),
    )


def _find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Find the ``spans`` to remove per affected ``doc_id`` and ``text_key``. Spans may overlap."""

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[Positions]:
        for row_slice in slice_by_bytes(batch["bytes"], 4 * _BYTES_AT_ONCE):
            runs = find_anchored_runs(batch["bytes"][row_slice], length)
            yield batch["doc_id"][row_slice].to_numpy()[
                runs.row
            ], runs.start, runs.anchor

    with prompt_shuffle_cleanup(texts.sparkSession), Staging() as staging:
        doc_metadata = staging.table(
            texts.groupBy("doc_id").agg(
                F.min("text_key").alias("text_key"),
                F.sum(octet_length("bytes")).alias("size"),
            )
        )
        corpus_bytes = doc_metadata.agg(F.sum("size")).first()[0] or 0
        # A run contains about length / 4 windows.
        n_runs = 4 * corpus_bytes // length
        candidate_starts = staging.table(
            find_candidate_positions(texts.drop("text_key"), extract_anchors, n_runs)
        )
        candidates = texts.join(
            candidate_starts.join(doc_metadata, "doc_id"), ["doc_id", "text_key"]
        )
        candidates = candidates.select(
            "doc_id", lit(0).alias("start"), "bytes", "starts"
        )
        long_pieces = staging.table(_build_long_pieces(candidates, length))
        short_pieces = staging.table(
            _build_short_pieces(
                long_pieces.dropna(), length, bucket_count(texts, n_runs)
            )
        )
        spans = [
            staging.table(_duplicate_spans(long_pieces)),
            _duplicate_spans(short_pieces),
        ]
        staging.free(candidate_starts, long_pieces)

        pieces = short_pieces.filter(col("bytes").isNotNull())
        sizes = pieces.groupBy("is_hot").agg(F.sum(col("end") - col("start")))
        for is_hot, n_positions in sizes.collect():
            subset, group_col = pieces.filter(col("is_hot") == is_hot), (
                None if is_hot else "anchor"
            )
            n_waves = ceil(
                n_positions / max(corpus_bytes * WAVE_SHARE, MIN_WAVE_POSITIONS)
            )
            for wave in range(n_waves):
                wave_pieces = subset.filter(
                    pmod(F.hash("anchor"), lit(n_waves)) == wave
                )
                spans.append(
                    staging.table(
                        repeated_spans(
                            wave_pieces, length, n_positions // n_waves, group_col
                        )
                    )
                )
        return stage_to_parquet(
            reduce(DataFrame.union, spans)
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "end")).alias("spans"))
            .join(doc_metadata.drop("size"), "doc_id")
        )


def _build_long_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Merge the runs at each text's ``starts`` into long pieces and deduplicate them."""

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, runs in _iter_batches_with_runs(batches, length):
            candidate_runs = _filter_runs_by_start(runs, batch["starts"])
            yield _deduplicate_pieces(
                _merge_runs(batch, candidate_runs, length, ANCHORS_PER_LONG_PIECE)
            )

    # Each batch is already deduplicated, and its duplicates are partitioned by document, so no piece
    # becomes a hot key.
    dedup_window = Window.partitionBy("bytes", "folded")
    is_earliest = col("doc_id") == F.min("doc_id").over(dedup_window)
    return (
        texts.mapInArrow(split_into_pieces, _PIECES)
        .withColumn("folded", when(col("bytes").isNull(), col("doc_id")))
        .withColumn("bytes", when(is_earliest, col("bytes")))
        .drop("folded")
    )


def _build_short_pieces(long_pieces: DataFrame, length: int, buckets: int) -> DataFrame:
    """Split into single-anchor pieces, deduplicate them, and drop those that cannot have a match.

    Pieces are partitioned by anchor. If an anchor is hot within a batch, only a leader goes to the
    anchor's bucket to mark it as shared, and the followers are partitioned by content. As a result,
    all of an anchor's pieces with non-null ``bytes`` have the same ``is_hot`` value.
    """

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, runs in _iter_batches_with_runs(batches, length):
            pieces = _deduplicate_pieces(_merge_runs(batch, runs, length, 1))
            yield pieces.append_column(
                "role", pa.array(_assign_hot_anchor_roles(pieces))
            )

    partition_key = (
        when(col("bytes").isNull(), col("doc_id"))
        .when(col("role") == FOLLOWER, xxhash64("bytes"))
        .otherwise(col("anchor"))
    )
    return (
        long_pieces.mapInArrow(split_into_pieces, f"{_PIECES}, role byte")
        .withColumn("bucket", pmod(xxhash64(partition_key), lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(_filter_candidate_pieces, f"{_PIECES}, is_hot boolean")
    )


def _assign_hot_anchor_roles(pieces: pa.RecordBatch) -> np.ndarray:
    """Assign leader and follower roles to the non-duplicate pieces of each hot anchor."""
    retained_idx = np.flatnonzero(_has_bytes(pieces))
    anchor_ids = _factorize(pieces["anchor"])[retained_idx]
    is_hot = np.bincount(anchor_ids)[anchor_ids] >= HOT_PAIR
    _, first_idx = np.unique(anchor_ids[is_hot], return_index=True)
    roles = np.full(len(pieces), ALONE, np.int8)
    roles[retained_idx[is_hot]] = FOLLOWER
    roles[retained_idx[is_hot][first_idx]] = LEADER
    return roles


def _filter_candidate_pieces(bucket: pa.Table) -> pa.Table:
    """Keep a bucket's duplicate pieces and those whose anchor is hot or still in several documents."""
    pieces = _deduplicate_pieces(pa.concat_batches(bucket.to_batches()))
    doc_ids = pieces["doc_id"].to_numpy()
    anchor_ids = _factorize(pieces["anchor"])
    has_bytes = _has_bytes(pieces)
    has_role = pieces["role"].to_numpy() != ALONE
    is_shared = np.zeros(len(pieces), bool)
    is_shared[
        anchor_ids[
            has_role | (has_bytes & _has_smaller_id_in_group(doc_ids, anchor_ids))
        ]
    ] = True
    is_hot = (
        np.bincount(anchor_ids[has_bytes], minlength=len(pieces)) > MAX_PIECES_TOGETHER
    )
    is_hot[anchor_ids[has_role]] = True
    flagged = pieces.append_column("is_hot", pa.array(is_hot[anchor_ids]))
    candidates = flagged.filter(is_shared[anchor_ids] | ~has_bytes)
    return pa.Table.from_batches([candidates.drop_columns(["role", "bucket"])])


def _deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Set ``bytes`` to null for pieces that also occur under a smaller id, keeping their rows."""
    is_duplicate = _has_smaller_id_in_group(
        pieces["doc_id"].to_numpy(), _factorize(pieces["bytes"])
    )
    masked_bytes = pieces["bytes"].take(
        pa.array(np.arange(len(pieces)), mask=is_duplicate)
    )
    return pieces.set_column(
        pieces.schema.get_field_index("bytes"), "bytes", masked_bytes
    )


def _duplicate_spans(pieces: DataFrame) -> DataFrame:
    return pieces.filter(col("bytes").isNull()).select("doc_id", "start", "end")


def _has_bytes(pieces: pa.RecordBatch) -> np.ndarray:
    return pieces["bytes"].is_valid().to_numpy(zero_copy_only=False)


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return their integer codes."""
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _has_smaller_id_in_group(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group contains a smaller document id."""
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _iter_batches_with_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["bytes"], _BYTES_AT_ONCE):
            yield batch[row_slice], find_anchored_runs(
                batch["bytes"][row_slice], length
            )


def _filter_runs_by_start(runs: Runs, starts: pa.ListArray) -> Runs:
    row_idx = np.repeat(np.arange(len(starts)), starts.value_lengths().to_numpy())
    start_keys = (row_idx << 32) + starts.flatten().to_numpy()
    return runs.take(
        np.isin((runs.row.astype(np.int64) << 32) + runs.start, start_keys)
    )


def _merge_runs(
    texts: pa.RecordBatch, runs: Runs, length: int, anchors_per_piece: int
) -> pa.RecordBatch:
    """Merge adjacent runs into pieces that cover all of their windows."""
    is_first = change_mask(runs.row) | (
        mix(runs.anchor) % np.uint64(anchors_per_piece) == 0
    )
    is_first[1:] |= runs.start[1:] != (runs.start + runs.windows)[:-1]
    first_runs = runs.take(is_first)
    window_counts = np.add.reduceat(
        runs.windows, np.flatnonzero(is_first), dtype=np.int32
    )
    ends = first_runs.start + window_counts + (length - 1)
    text_bytes = texts["bytes"].to_pylist()
    bounds = zip(first_runs.row.tolist(), first_runs.start.tolist(), ends.tolist())
    pieces = [text_bytes[row][start:end] for row, start, end in bounds]
    doc_ids, base_offsets = (
        texts[name].to_numpy()[first_runs.row] for name in ("doc_id", "start")
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": first_runs.start + base_offsets,
            "end": ends + base_offsets,
            "anchor": first_runs.anchor,
            "bytes": pa.array(pieces, pa.binary()),
        }
    )


def _remove_spans(
    text: pa.BinaryScalar, spans: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent spans and return them with the bytes they do not cover."""
    text_bytes = text.as_py()
    if not spans.is_valid:
        return [], text_bytes
    # Starts and ends can be sorted independently: a start past the previous end still marks a gap.
    starts, ends = (np.sort(column.to_numpy()) for column in spans.values.flatten())
    is_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, is_gap)].tolist(),
        ends[np.append(is_gap, True)].tolist(),
    )
    kept_bytes = b"".join(
        text_bytes[start:end] for start, end in zip([0, *ends], [*starts, None])
    )
    return list(zip(starts, ends)), kept_bytes
