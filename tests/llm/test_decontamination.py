"""Tests for whole-word benchmark leak detection and leak offsets in the original text."""

import pytest

from topicloom.llm.decontamination import find_leaks


@pytest.fixture
def items(spark):
    # The questions and answers are synthetic.
    rows = [
        (9, "What is the É of red fish?", "blue whale"),
        (10, "the É of red ink", None),
    ]
    return spark.createDataFrame(rows, "item_id long, question string, answer string")


def test_locates_leaked_questions_and_answers_in_original_text(as_docs, items):
    texts = [
        "😀 So: WHAT -- is\nthe É of red... cats, or a Blue  Whale!",
        "blue whales, skyblue whale, the é of red, is the É",
    ]
    flagged, clean = sorted(
        find_leaks(as_docs(texts), items, ["question", "answer"], 4).collect()
    )
    passages = [flagged.text[start:end] for start, end in flagged.leaks]
    assert passages == ["WHAT -- is\nthe É of red", "Blue  Whale"]
    assert (flagged.n_hit, flagged.item_ids, flagged.contaminated) == (
        8,
        ["10", "9"],
        True,
    )
    assert (clean.n_words, clean.leaks, clean.contaminated) == (11, [], False)


def test_empty_benchmark_flags_no_contamination(as_docs, items):
    (row,) = find_leaks(as_docs(["blue whale"]), items.limit(0), ["answer"]).collect()
    assert (row.n_words, row.contaminated) == (2, False)


def test_batched_scan_matches_single_pass(as_docs, items):
    docs = as_docs(
        ["so what is the É of red fish, or the É of red ink?", "blue whale", None]
    )
    single_pass, batched = (
        sorted(
            find_leaks(docs, items, ["question", "answer"], 3, batch_limit).collect()
        )
        for batch_limit in (1000, 50)
    )
    assert batched == single_pass and [row.n_hit for row in single_pass] == [12, 2, 0]
