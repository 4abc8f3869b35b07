"""Test column expressions with synthetic edge cases and malformed inputs."""

import re
import sys
import time
from datetime import date, datetime

import pytest
from hypothesis import settings
from pyspark.sql.functions import col, to_json
from topicloom.functions import entries, markup, text, times, vectors
from topicloom.functions.markup import ENTRY_FIELDS, parse_listing, parse_page
from topicloom.operators.listings import get_page_stats


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_cases(function, cases: dict | list, dtype: str = "string"):
        pairs = list(cases.items()) if isinstance(cases, dict) else cases
        df = spark.createDataFrame([(value,) for value, _ in pairs], f"value {dtype}")
        results = [row[0] for row in df.select(function(col("value"))).collect()]
        assert [(value, result) for (value, _), result in zip(pairs, results)] == pairs

    return assert_cases


def test_normalize_whitespace_matches_python_split(check):
    characters = [
        chr(code) for code in range(1, sys.maxunicode) if not 0xD800 <= code <= 0xDFFF
    ]
    input_text = " \t" + "x".join(characters) + "\n"
    check(
        text.normalize_whitespace, {input_text: " ".join(input_text.split()), None: ""}
    )


def test_strip_markup(check):
    cases = {
        None: "",
        "<b>Zero</b>day": "Zero day",
        "see https://x.example/a?b=1,\xa0now": "see now",
        "httpd bug over http": "bug over http",
        "HTTP://X.EXAMPLE www.x.example": "HTTP://X.EXAMPLE www.x.example",
        "1 < 2 and\n3 > 2": "1 2",
        "a <> b &amp; c": "a <> b &amp; c",
        "http://x.example<br>tail": "tail",
    }
    check(text.strip_markup, cases)


def test_tokens_match_lowercase_word_regex(check):
    texts = [
        "It's a zero-day_2",
        "café café x²",
        "ΟΔΟΣ İSTANBUL Straße",
        "\U0001d4b3 🔥🔥",
        "",
    ]
    check(text.tokens, {t: re.findall(r"\w\w+", t.lower()) for t in texts} | {None: []})


def test_iso_timestamps_are_converted_to_utc(check):
    valid = {
        "2024-03-01T12:00:00+02:00": datetime(2024, 3, 1, 10),
        "2024-03-01T23:30:00.25-0130": datetime(2024, 3, 2, 1, 0, 0, 250000),
        "2024-03-01T00:00:00,1234569Z": datetime(2024, 3, 1, 0, 0, 0, 123456),
        "2024-03-01T00:10-00:30": datetime(2024, 3, 1, 0, 40),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T24:00:00+01": datetime(2024, 2, 29, 23),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [None, "", "yesterday", "now", "12:00"]
    invalid += ["2024", "2024-3-1", "2023-02-29", "2024-03-01T"]
    invalid += [
        "2024-03-01T24:01",
        "2024-03-01T10:00:60",
        "2024-03-01T10:00 CET",
        "2024-03-01\n",
    ]
    invalid += ["0000-01-01", "9999-12-31T23:00-02:00"]
    check(times.parse_iso_timestamp, valid | dict.fromkeys(invalid))


def test_week_and_hour_truncation_ignore_session_time_zone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    monday = datetime(2024, 3, 11)
    weeks = {dst_gap_time: date(2024, 3, 4), monday: monday.date()}
    check(times.week_start, weeks, "timestamp_ntz")
    check(times.hour_start, {dst_gap_time: datetime(2024, 3, 10, 2)}, "timestamp_ntz")


def test_parse_vector_accepts_only_arrays_of_finite_numbers(check):
    invalid = [
        None,
        "",
        "[]",
        "[1",
        "[1,]",
        "[1] 2",
        "[1][2]",
        "[NaN]",
        "[1e999]",
        "[1,null]",
    ]
    invalid += ['["1"]', '["NaN"]', "[[1]]", "[true]", "1", "{}"]
    check(
        vectors.parse_vector, {" [1, -2.5E-1]\n": [1.0, -0.25]} | dict.fromkeys(invalid)
    )


def test_vector_json_round_trip_is_lossless(check):
    vector = [0.1 + 0.2, 1e-300, -1 / 3, 2e22, 0.0]
    check(
        lambda v: vectors.parse_vector(to_json(v)), [(vector, vector)], "array<double>"
    )


def test_l2_normalize_preserves_zero_vectors(check):
    cases = [
        ([3.0, -4.0], pytest.approx([0.6, -0.8])),
        ([0.0, 0.0], [0.0, 0.0]),
        (None, None),
    ]
    check(vectors.l2_normalize, cases, "array<double>")


FRAGMENTS = [
    *'<div class="thing" data-fullname="t3_a">|<DIV data-fullname CLASS=\'x\tthing\'>'.split(
        "|"
    ),
    *'<div class="something">|<div class="thing"/>|<div class="th&#105;ng">|</div>'.split(
        "|"
    ),
    *'<a class="title" href="a&amp;b>c">|<A HREF=/r/a/ CLASS=title>|<a href=/x/>|</a>'.split(
        "|"
    ),
    *'<a class="author title">|<a class=comments href="">|<a class=title />|</A >'.split(
        "|"
    ),
    *'<span class="next-button">|<span>|</span>|<time>|<time datetime = "1">|</time>'.split(
        "|"
    ),
    *"<p>|</p>|<br>|</br>|<img src=x/>|<!DOCTYPE html>|<!-- <div class=thing> -->".split(
        "|"
    ),
    *"<script>a<b<div class=thing></script>|<STYLE a='>'>x</style >".split("|"),
    *"word| |\n|&nbsp;|&lt;b&gt;|it's|é".split("|"),
]


@pytest.mark.parametrize(
    "ending", ['<a href="x', "<!-- promoted", "<script>promoted", "</di"]
)
def test_parse_page_handles_truncated_markup(ending):
    (entry,), _ = parse_page(f'<div class="thing"><a class="title">1 < 2{ending}')
    assert (
        entry[ENTRY_FIELDS.index("title")]
        == entry[ENTRY_FIELDS.index("entry_text")]
        == "1 < 2"
    )


def test_parse_listing_handles_invalid_utf8_and_entities(check):
    entry, oversized_entity = b'<div class="thing">', "&#" + "9" * 5000
    pages = {
        entry + "café".encode()[:-1]: ["caf\ufffd"],
        entry + oversized_entity.encode(): [oversized_entity],
    }
    check(
        lambda page: parse_listing(page.cast("string")).entries.entry_text,
        pages,
        "binary",
    )


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<!--", "<script>", "<script ", "<b>", "<b></i>"]
)
def test_repeated_malformed_markup_is_parsed_in_linear_time(junk):
    start_time = time.process_time()
    assert len(parse_page('<div class="thing">' + junk * 200_000)[0]) == 1
    assert time.process_time() - start_time < 10


def test_page_stats_finds_cursor_without_extracting_unclosed_entry_text(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("an entry's text was built")

    monkeypatch.setattr(markup, "_text", fail_if_called)
    entry = '<div class="thing" data-fullname="t3_a"><a class="title">some words</a>'
    html = entry * 2000 + '<span class="next-button"><a href="?after=t3_z">'
    (page,) = get_page_stats(
        spark.createDataFrame([(200, html)], "status int, html string")
    ).collect()
    assert (page.saved, page.next_cursor) == (2000, "t3_z")
