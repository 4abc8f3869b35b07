"""Tests for longest-match parsing with suffix automata and lowest-cost language identification."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import prose
from topicloom.errors import TopicloomError
from topicloom.llm.language_id import SamplingConfig, fit_languages, identify_languages
from topicloom.llm.suffix_automata import SuffixAutomaton


@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=40))
def test_phrase_count_equals_greedy_longest_match_count(sample, text):
    n_phrases, start = 0, 0
    while start < len(text):
        ends = [
            end for end in range(start + 1, len(text) + 1) if text[start:end] in sample
        ]
        n_phrases, start = n_phrases + 1, max(ends, default=start + 1)
    batch = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert SuffixAutomaton.of(sample.encode()).count_phrases(batch).tolist() == [
        n_phrases
    ]


@pytest.fixture
def labelled(spark):
    rows = [(i, prose(i, 200, "aa"), "aa") for i in range(200)]
    rows += [
        (900, prose(1, 300, "bb"), "bb"),
        (901, "日本語の文章です", "ja"),
        (902, "12", "zz"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def predict_languages(docs, models) -> list[tuple]:
    return [row[2:] for row in sorted(identify_languages(docs, models).collect())]


def test_identifies_rare_languages_and_scores_full_text(as_docs, labelled):
    models = fit_languages(labelled)
    mixed_text = f"{prose(7, 3000, 'aa')} {prose(8, 9000, 'bb')}"
    texts = [
        prose(500, 8, "aa").upper(),
        prose(501, 8, "bb"),
        "文章",
        mixed_text,
        "😀 1",
        None,
    ]
    languages, scores = zip(*predict_languages(as_docs(texts), models))
    assert languages == ("aa", "bb", "ja", "bb", "und", "und")
    assert min(scores[:4]) > 0.9 and scores[4:] == (0, 0)


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    sampling = SamplingConfig(documents=5, passages=10, passage_chars=50)
    models, other_models = (
        fit_languages(labelled.repartition(n), sampling) for n in (1, 5)
    )
    assert models.keys() == {"aa", "bb", "ja"} and 300 < models["aa"].length <= 510
    assert np.array_equal(models["aa"].targets, other_models["aa"].targets)
    with pytest.raises(TopicloomError, match="more than 2 languages"):
        fit_languages(labelled, SamplingConfig(max_languages=2))


def test_breaks_ties_alphabetically_and_returns_und_without_models(as_docs):
    model = SuffixAutomaton.of(b"some words ")
    assert predict_languages(as_docs(["word"]), {"y": model, "x": model}) == [
        ("x", 0.5)
    ]
    assert predict_languages(as_docs(["word"]), {}) == [("und", 0)]
