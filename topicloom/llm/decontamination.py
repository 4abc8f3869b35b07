"""Detect test set contamination in a corpus.

All word windows (n-grams) of the test items go into an Aho-Corasick automaton, which scans each
document once. Texts are compared word by word, ignoring ASCII case and punctuation, and matches are
mapped back to offsets in the original text.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from topicloom.functions.batches import arrow_batch_udf
from topicloom.llm.columns import WORD_PATTERN, SEPARATORS, AliasedRows, total
from topicloom.sources.scratch import Staging, stage_to_parquet

WINDOW = 10
# An automaton has at most one node of about 40 bytes for each byte of its windows.
MAX_WINDOW_BYTES = 16 << 20

_WORD = re.compile(WORD_PATTERN)
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "runs": _SPANS_TYPE,
        "leaks": _SPANS_TYPE,
    }
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the test ``items``, without shuffling ``docs``.

    ``fields`` lists the items' text columns, such as a question and an answer. Each is split into
    sliding windows of ``window`` words; a shorter text with at least one word forms one window.
    The result adds ``n_words``, ``n_hit`` (number of words covered by a matching window),
    ``item_ids`` (the matching items, as sorted strings), ``leaks`` (maximal spans of matched words,
    as code-point ``start`` and exclusive ``end``) and ``contaminated``.

    Null and empty texts have no words in either input, and long texts are not truncated. A null
    ``item_id`` is reported as ``''``. Duplicate items count once, items that share a window are all
    reported, and duplicate documents get identical results. If ``items`` is empty, no document is
    contaminated.

    The automaton is broadcast, so the total size of the windows is computed first. If it exceeds
    ``max_window_bytes``, the windows are hash-partitioned into shards of about that size, each with
    its own automaton, and the corpus is scanned once per shard.
    """
    aliased = AliasedRows(docs)
    df = aliased.rows.withColumn(
        "found", lit(None).cast(from_arrow_type(_FINDINGS_TYPE))
    )
    with Staging() as staging:
        windows = staging.table(_build_windows(items, fields, window))
        n_bytes = (
            windows.agg(F.sum(octet_length(concat("line", "item_id")))).first()[0] or 1
        )
        n_shards = ceil(n_bytes / max_window_bytes)
        for shard in range(n_shards):
            if shard:
                prev_df, df = df, (
                    staging.table(df) if shard < n_shards - 1 else stage_to_parquet(df)
                )
                staging.free(prev_df)
            shard_df = windows.where(
                pmod(xxhash64("line", "item_id"), lit(n_shards)) == shard
            )
            scan_udf = _build_scan_udf(docs.sparkSession, shard_df.collect())
            df = df.withColumn(
                "found", scan_udf(aliased.text(), "found.item_ids", "found.runs")
            )
    n_hit = total(transform("found.runs", lambda run: run["end"] - run["start"]))
    return aliased.restore(
        df.select("*", "found.*", n_hit.alias("n_hit")),
        "n_words",
        "n_hit",
        "item_ids",
        "leaks",
        contaminated=size("leaks") > 0,
    )


def _normalise_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _join_padded(words: Iterable[bytes]) -> str:
    """Join words with single spaces and pad both ends, so that only whole words can match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_windows(items: DataFrame, fields: Sequence[str], window: int) -> DataFrame:
    """Return distinct pairs of a normalised window (``line``) and an ``item_id`` containing it."""

    def extract_windows(text: str) -> list[str]:
        words = _normalise_words(text)
        return [
            _join_padded(words[i : i + window])
            for i in range(max(1, len(words) - window + 1))
        ]

    @arrow_batch_udf("array<string>")
    def windows_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_windows, texts.to_pylist()), pa.list_(pa.string()))

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    return (
        items.select(item_id, explode(array(*fields)).alias("text"))
        .where(col("text").rlike(WORD_PATTERN))
        .select(windows_udf("text").alias("lines"), "item_id")
        .select(explode("lines").alias("line"), "item_id")
        .distinct()
    )


def _build_scan_udf(
    spark: SparkSession, windows: Iterable[tuple[str, str]]
) -> Callable[..., Column]:
    """Build a UDF that merges one automaton's matches into the accumulated item IDs and runs."""
    item_ids_by_window = defaultdict(list)
    for window_text, item_id in windows:
        item_ids_by_window[window_text].append(item_id)
    automaton = ahocorasick.Automaton()
    for window_text, item_ids in item_ids_by_window.items():
        automaton.add_word(
            window_text, (window_text.count(" ") - 1, frozenset(item_ids))
        )
    automaton.make_automaton()
    automaton_bc = spark.sparkContext.broadcast(
        automaton if item_ids_by_window else None
    )

    @arrow_batch_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array, item_ids: pa.Array, runs: pa.Array) -> pa.Array:
        prev_findings = zip(item_ids.to_pylist(), runs.to_pylist())
        findings = (
            _scan(text.as_py(), automaton_bc.value, *prev)
            for text, prev in zip(texts, prev_findings)
        )
        return pa.array(findings, _FINDINGS_TYPE)

    return scan


def _scan(
    text: str,
    automaton: ahocorasick.Automaton | None,
    item_ids: list | None,
    runs: list | None,
) -> tuple:
    words = _normalise_words(text)
    matches = [] if automaton is None else list(automaton.iter(_join_padded(words)))
    if not matches and not runs:
        return len(words), [], [], []
    # A match is reported at the offset of the space after its last word.
    space_offsets = accumulate(len(word) + 1 for word in words)
    words_before = {offset: count for count, offset in enumerate(space_offsets, 1)}
    spans = [
        (words_before[pos] - length, words_before[pos]) for pos, (length, _) in matches
    ]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(
        spans + [(run["start"], run["end"]) for run in runs or ()]
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    return (
        len(words),
        sorted(
            set(item_ids or ()).union(*{matched_ids for _, (_, matched_ids) in matches})
        ),
        merged,
        [(word_offsets[start][0], word_offsets[end - 1][1]) for start, end in merged],
    )
