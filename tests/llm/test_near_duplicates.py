"""Tests that MinHash estimates Jaccard similarity and clustering misses no near-duplicates."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up import edited, prose
from topicloom.llm import near_duplicates
from topicloom.llm.components import connected_components
from topicloom.llm.minhash import MinHasher
from topicloom.llm.near_duplicates import group_near_duplicates
from topicloom.operators import scaling
from topicloom.sources.scratch import Staging


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def groups(docs, **kwargs) -> dict:
    return {row[0]: row[1:] for row in group_near_duplicates(docs, **kwargs).collect()}


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hasher, estimates = MinHasher(shingle_words=1), []
    for start in range(0, 20 * size, 2 * size):
        texts = make_numbered_words(start, start + size), make_numbered_words(
            start + size // 4, start + size
        )
        left, right = (hasher.signature(hasher.hashes(text.encode())) for text in texts)
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.03)


def test_threshold_is_inclusive_and_grouping_is_transitive(as_docs):
    chain = [make_numbered_words(100 + 5 * step, 154 + 5 * step) for step in range(30)]
    texts = [
        make_numbered_words(0, 44),
        make_numbered_words(0, 34),
        make_numbered_words(50, 94),
        make_numbered_words(50, 83),
        *chain,
    ]
    assert [row[1] for _, row in sorted(groups(as_docs(texts)).items())] == [
        0,
        0,
        2,
        3,
    ] + [4] * 30


def test_groups_similar_pair_that_does_not_match_bucket_representative(as_docs):
    hasher = MinHasher(shingle_words=1, bands=1, rows=1)
    words = make_numbered_words(0, 60).split()
    min_hash_word, *rest = sorted(
        words, key=lambda word: hasher.hashes(word.encode())[0]
    )
    texts = [
        " ".join([min_hash_word, *subset])
        for subset in (rest[:20], rest[20:50], rest[21:51])
    ]
    assert [
        row[1] for _, row in sorted(groups(as_docs(texts), hasher=hasher).items())
    ] == [0, 1, 1]


@pytest.mark.usefixtures("many_partitions")
def test_large_groups_and_boilerplate_need_no_broadcast_or_all_pairs_join(
    as_docs, monkeypatch
):
    rng = random.Random(0)
    original = prose(1, 140)
    boilerplate = prose(2, 60)
    texts = [original] * 600
    texts += [
        edited(original, *rng.sample(range(140), rng.randint(1, 5))) for _ in range(600)
    ]
    texts += [f"{boilerplate} {prose(seed, 15)}" for seed in range(10, 410)]
    rng.shuffle(texts)
    pair_counts = []
    confirm_pairs = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return confirm_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", 0)
    assert groups(as_docs(texts)) == brute_force.near_duplicate_groups(
        dict(enumerate(texts))
    )
    assert sum(pair_counts) < 15 * len(texts)


def test_finds_connected_components_of_long_chains_and_random_graphs(spark):
    rng = random.Random(3)
    edges = {(i + 1, i) for i in range(200)}
    edges |= {
        tuple(sorted(rng.sample(range(300, 700), 2), reverse=True)) for _ in range(260)
    }
    expected = {node: node for edge in edges for node in edge}
    for _ in edges:
        for high, low in edges:
            expected[high] = expected[low] = min(expected[high], expected[low])
    with Staging() as staging:
        actual = connected_components(
            spark.createDataFrame(edges, ["high", "low"]), staging
        )
        assert sorted(actual.collect()) == sorted(
            row for row in expected.items() if row[0] > row[1]
        )
