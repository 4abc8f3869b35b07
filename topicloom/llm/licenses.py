"""Detect the licences and usage terms stated in documents.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from topicloom.llm.columns import (
    WORD_PATTERN,
    AliasedRows,
    with_columns_evaluated_once,
    let,
    match_spans,
    find_matches,
    prefix_scan,
)
from topicloom.llm.license_rules import RULES, Rule

_RULES_SCHEMA = (
    "array<struct<label: string, pattern: string, keywords: array<string>,"
    " priority: int, base: boolean, turn: int>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Apply ``rules`` to each document and add the detections, without a shuffle.

    A rule only runs if the text contains one of its keywords. A detection is suppressed if it is
    contained in another of equal or higher priority, so "Lesser General Public License, version 3"
    is not also reported as "General Public License, version 3". If two detections have the same
    span and priority, the earlier rule takes precedence. Adds these columns:

    - ``n_words``: the word count;
    - ``detections``: the unsuppressed matches, with ``label``, ``priority``, and 0-based word
      offsets ``start`` and ``end`` (exclusive);
    - ``base_detections``: all matches of the base rules, suppressed or not;
    - ``labels``: the sorted distinct labels from both arrays;
    - ``score``: the highest priority in ``detections``, divided by the highest in ``rules``.

    Null and empty texts have no words, no detections and a score of 0. Long texts are not
    truncated. Results depend only on the text, so duplicate rows get identical results.
    """
    if not rules or not all(rule.keywords for rule in rules):
        raise ValueError("there must be rules, and each needs a keyword in capitals")
    priorities = sorted({rule.priority for rule in rules})
    aliased, words = AliasedRows(docs), col("words")
    scanned = with_columns_evaluated_once(
        with_columns_evaluated_once(
            aliased.rows, words=find_matches(lower(aliased.text()), WORD_PATTERN)
        ),
        n_words=size(words).cast("long"),
        found=_match_rules(words, rules),
    )
    resolved = with_columns_evaluated_once(
        scanned,
        detections=_suppress_contained(col("found"), priorities),
        base_detections=sort_array(F.filter("found", lambda match: match["base"])),
    )
    max_priority = coalesce(array_max("detections.priority"), lit(0))
    return aliased.restore(
        resolved,
        "n_words",
        "detections",
        "base_detections",
        labels=sort_array(array_union("detections.label", "base_detections.label")),
        score=max_priority / priorities[-1],
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that pass the keyword filter."""
    entries = [
        {
            "label": rule.label,
            "pattern": f" (?:{rule.pattern.lower()})(?= )",
            "keywords": rule.keywords,
            "priority": rule.priority,
            "base": rule.base,
            "turn": rule_index,
        }
        for rule_index, rule in enumerate(rules)
    ]
    rule_array = from_json(lit(json.dumps(entries)), _RULES_SCHEMA)
    keywords = split(
        lit(" ".join(sorted({k for rule in rules for k in rule.keywords}))), " "
    )

    def count_words(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(" ")))

    def match_rule(text: Column, rule: Column) -> Column:
        fields = [
            rule[name].alias(name) for name in ("label", "priority", "base", "turn")
        ]
        return transform(
            match_spans(text, rule["pattern"], count_words),
            lambda span: struct(
                span["start"].alias("start"), span["end"].alias("end"), *fields
            ),
        )

    def match_candidate_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rule_array, lambda rule: arrays_overlap(rule["keywords"], matched_keywords)
        )
        text = concat_ws(" ", lit(""), words, lit(""))
        matches = let(
            text,
            lambda text: flatten(
                transform(candidate_rules, lambda rule: match_rule(text, rule))
            ),
        )
        return when(size(matched_keywords) > 0, matches).otherwise(array())

    return let(array_intersect(words, keywords), match_candidate_rules)


def _suppress_contained(matches: Column, priorities: Sequence[int]) -> Column:
    """Drop matches contained in another of equal or higher priority, in a single sweep.

    Sorting by start, then by descending length and priority, puts each match after any that could
    suppress it. It is then enough to track the running maximum end offset at or above each priority.
    """
    keyed = transform(
        matches,
        lambda match: struct(
            match["start"],
            -match["end"],
            -match["priority"],
            match["turn"],
            match.alias("detection"),
        ),
    )

    def get_ends_by_priority(match: Column) -> Column:
        return array(
            *(when(match["priority"] >= level, match["end"]) for level in priorities)
        )

    def drop_contained(sorted_matches: Column, max_ends: Column) -> Column:
        def is_uncontained(match: Column, index: Column) -> Column:
            priority_index = (
                array_position(lit(list(priorities)), match["priority"]) - 1
            )
            return (
                coalesce(get(max_ends, index - 1)[priority_index], lit(0))
                < match["end"]
            )

        return F.filter(sorted_matches, is_uncontained)

    def sweep_matches(sorted_matches: Column) -> Column:
        max_ends = prefix_scan(
            transform(sorted_matches, get_ends_by_priority),
            lambda acc, ends: zip_with(acc, ends, lambda a, b: greatest(a, b)),
        )
        return let(max_ends, lambda max_ends: drop_contained(sorted_matches, max_ends))

    return let(sort_array(keyed)["detection"], sweep_matches)
