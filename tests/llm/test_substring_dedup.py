"""Check that prefix doubling removes the same bytes as a brute-force lookup of earlier windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.made_up import prose
from tests.test_footprint import total_shuffle_write_bytes
from topicloom.llm import prefix_doubling, substring_dedup
from topicloom.llm.anchors import find_anchored_runs
from topicloom.llm.substring_dedup import remove_repeats


def assert_matches_brute_force(docs_df, length=50):
    rows = remove_repeats(docs_df, length).collect()
    assert {
        row.doc_id: (
            row.n_bytes,
            sum(end - start for start, end in row.removed),
            len(row.removed),
            brute_force.digest(bytes(row.kept_bytes)),
        )
        for row in rows
    } == brute_force.repeated_substrings({row.doc_id: row.text for row in rows}, length)


def make_overlapping_texts(seed: int, count: int) -> list[str]:
    """Build texts from random slices of one string to get overlapping matches of varied length."""
    rng = random.Random(seed)
    base_text = "".join(rng.choices("abé ", k=500)) + "ab" * 100
    offsets_per_text = (
        [rng.randrange(len(base_text)) for _ in range(6)] for _ in range(count)
    )
    return [
        "".join(base_text[i : i + rng.randrange(90)] for i in offsets)
        for offsets in offsets_per_text
    ]


def test_threshold_is_exact_and_only_later_documents_are_deduplicated(as_docs):
    passage = prose(1)[:50]
    texts = {
        5: f"<{passage}>{passage}",
        7: f"[{passage[:49]}]",
        9: f"({passage})",
        3: passage[:25],
    }
    rows = {
        row.doc_id: row
        for row in remove_repeats(as_docs(texts | {4: passage[25:]})).collect()
    }
    assert {doc_id for doc_id, row in rows.items() if row.removed} == {9}
    assert (rows[9].removed, rows[9].kept_bytes) == ([(1, 51)], b"()")


@pytest.mark.parametrize("length", [16, 27, 50, 77])
def test_overlapping_matches(as_docs, length):
    assert_matches_brute_force(as_docs(make_overlapping_texts(length, 60)), length)


@pytest.mark.usefixtures("many_partitions")
def test_common_passage_across_multiple_waves(as_docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MIN_WAVE_POSITIONS", 30_000)
    passage = prose(0, 20)
    assert_matches_brute_force(
        as_docs([f"{prose(i, 9)} {passage} {prose(-i - 500, 9)}" for i in range(300)])
    )


@pytest.mark.usefixtures("many_partitions")
def test_hot_anchor_in_varying_contexts(as_docs):
    rng, phrase = random.Random(3), prose(0)[:44]

    def make_noise() -> str:
        return "".join(rng.choices("xyz", k=30))

    texts = [make_noise() + phrase + make_noise() for _ in range(400)]
    assert_matches_brute_force(as_docs(texts))


def test_hot_anchor_has_one_leader_that_retains_singleton_candidate():
    def make_pieces(doc_ids, anchors, **extra_columns):
        texts = [str(doc_id).encode() for doc_id in doc_ids]
        return pa.record_batch(
            {"doc_id": doc_ids, "anchor": anchors, "bytes": texts} | extra_columns
        )

    alone = prefix_doubling.ALONE
    leader = prefix_doubling.LEADER
    roles = substring_dedup._assign_hot_anchor_roles(
        make_pieces(list(range(21)), [7] * 20 + [8])
    )
    assert roles.tolist() == [leader, *[prefix_doubling.FOLLOWER] * 19, alone]
    batch = make_pieces(
        [1, 1, 2], [7, 7, 8], role=[alone, leader, alone], bucket=[0, 0, 0]
    )
    assert substring_dedup._filter_candidate_pieces(pa.table(batch))[
        "anchor"
    ].to_pylist() == [7, 7]


def test_anchor_over_piece_limit_is_hot_without_leader():
    count = substring_dedup.MAX_PIECES_TOGETHER + 1
    anchors = [7] * count + [8, 8, 9, 9]
    doc_ids = list(range(len(anchors)))
    roles = [prefix_doubling.ALONE] * (len(doc_ids) - 1) + [prefix_doubling.LEADER]
    columns = {
        "doc_id": doc_ids,
        "anchor": anchors,
        "bytes": [str(doc_id).encode() for doc_id in doc_ids],
    }
    candidates = substring_dedup._filter_candidate_pieces(
        pa.table(columns | {"role": roles, "bucket": [0] * len(doc_ids)})
    )
    assert candidates["is_hot"].to_pylist() == [True] * count + [
        False,
        False,
        True,
        True,
    ]


def test_near_duplicates_are_not_shuffled_per_position(spark, as_docs):
    originals = [prose(i, 200) for i in range(100)]
    edited = [
        "#".join(text[i : i + 59] for i in range(0, len(text), 60))
        for text in originals
    ]
    bytes_before = total_shuffle_write_bytes(spark)
    assert_matches_brute_force(as_docs(originals + edited))
    assert total_shuffle_write_bytes(spark) - bytes_before < 25 * sum(
        map(len, originals + edited)
    )


def test_near_duplicates_with_null_empty_and_duplicate_rows(spark):
    text = prose(1, 40)[:120]
    edited = f"{text[:55]}#{text[56:]}"
    rows = [
        (1, text),
        (1, text),
        (2, edited),
        (2, edited),
        (3, None),
        (4, ""),
        (None, edited),
    ]
    result = remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert len(result) == len(rows)
    assert [(row.doc_id, row.kept_bytes) for row in result if row.removed] == [
        (2, b"#")
    ] * 2


def test_prefix_doubling_finds_all_repeats_without_prefiltering(as_docs):
    texts = dict(enumerate(make_overlapping_texts(1, 20) * 12))
    pieces_df = as_docs(texts).selectExpr(
        "doc_id", "0 AS start", "binary(text) AS bytes"
    )
    covered = {doc_id: set() for doc_id in texts}
    for doc_id, start, end in prefix_doubling.repeated_spans(
        pieces_df, 50, 1
    ).collect():
        covered[doc_id].update(range(start, end))
    expected = brute_force.repeated_substrings(texts)
    assert [len(covered[doc_id]) for doc_id in texts] == [
        expected[doc_id][1] for doc_id in texts
    ]


def test_hot_pair_is_distributed_evenly_across_buckets():
    doc_ids = np.arange(8000)
    ones = np.ones(8000, np.int64)
    packets = prefix_doubling._partition_pairs(doc_ids, ones, [ones, ones], 8)[
        "packet"
    ].to_pylist()
    assert len(packets) == 8 and max(map(len, packets)) < 1.3 * min(map(len, packets))


def test_hash_collisions_do_not_merge_distinct_pairs(monkeypatch):
    monkeypatch.setattr(prefix_doubling, "_pair_hashes", lambda left, right: left * 0)
    *_, group_sizes = prefix_doubling._sort_pairs(
        np.array([1, 2, 1, 2, 1]), np.zeros(5, int)
    )
    assert group_sizes.tolist() == [3, 2]


def test_runs_cover_every_window_once_and_equal_windows_share_an_anchor():
    texts = [
        text.encode()
        for text in [*make_overlapping_texts(2, 30), "", "short", "z" * 200_000]
    ]
    anchor_by_window, covered = {}, []
    for row, start, num_windows, anchor in zip(
        *find_anchored_runs(pa.array(texts), 50)
    ):
        for offset in range(start, start + num_windows):
            covered.append((row, offset))
            assert (
                anchor_by_window.setdefault(texts[row][offset : offset + 50], anchor)
                == anchor
            )
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]
