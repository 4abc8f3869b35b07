"""Detect and redact PII, along with the terms that could re-identify it after masking.

Regular expressions detect the protected entities. Corpus statistics then estimate how much each
term reveals about each entity, as in Sánchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization" (2016). An entity ``e`` carries ``IC(e) = -log2 p(e)`` bits,
and a co-occurring term ``t`` discloses ``PMI(e; t)`` of them, which leaves
``IC - PMI = -log2 p(e | t)`` bits of residual uncertainty.

Most entities occur in only one or two texts, where raw counts would flag every rare word. Such
pairs use a smoothed ``p(e | t)`` that requires more evidence the farther the term is from any PII.
A rare entity also backs off to its kind, whose counts come from all documents.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from topicloom.llm.columns import (
    AliasedRows,
    with_columns_evaluated_once,
    let,
    match_spans,
    find_matches,
    prefix_scan,
    total,
)
from topicloom.operators.scaling import join_lookup, join_salted
from topicloom.sources.scratch import Staging, stage_to_parquet

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM = f"{_TERM_CHARACTER}+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    checksum = total(transform(reverse(find_matches(value, "[0-9]")), luhn_term))
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


# Regex and validator for each entity kind. The possessive quantifiers and lookbehinds do not affect
# the matches, but keep matching linear-time and avoid stack overflows on very long inputs.
ENTITIES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


@dataclass(frozen=True)
class DisclosureRule:
    """Settings for detecting and generalising terms that disclose an entity."""

    # A term discloses an entity if it leaves at most this many bits of uncertainty. One bit means
    # that at least half of the documents containing the term also contain the entity.
    residual_bits: float = 1.0
    # Minimum number of distinct texts containing both term and entity for raw counts to be used.
    # Rarer pairs are smoothed, and rarer entities also back off to their kind.
    min_texts: int = 3
    # A term is generalised to this many leading characters, unless those still disclose too much.
    stem_length: int = 3
    # Smoothing adds one pseudo-document containing only the term per this many terms of distance,
    # with a minimum of one. Five is the usual window for word association.
    near_terms: int = 5
    # A smoothed or backed-off estimate must also have a PMI above this many bits. Otherwise common
    # words would be flagged for any common entity, such as addresses in a corpus of letters.
    min_pmi: float = 1.0


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Add each document's PII spans, disclosing term spans and redacted text.

    ``entity_spans`` lists the matches of ``ENTITIES`` by kind, then position; kinds may overlap.
    ``term_spans`` lists the terms outside them that disclose one of that document's entities. Both
    hold ``kind``, code-point ``start``, exclusive ``end`` and the ``replacement`` used in
    ``sanitised_text``: a tag such as ``[EMAIL]`` or ``[TERM]``, or a stem such as ``Mar…``.
    Overlapping spans are merged into one replacement. A document without entities is never changed.

    Null and empty texts have no spans and are left unchanged; long texts are never truncated.
    Counts cover all rows, including duplicates, and identical texts get identical results. The
    ``residual_bits`` threshold is inclusive. Other columns do not affect the result, even if null.
    """
    aliased = AliasedRows(docs)
    text = aliased.text()
    entities = col("entity_spans")
    scanned = with_columns_evaluated_once(
        aliased.rows, entity_spans=_entity_spans(text)
    )
    pii_docs = scanned.filter(size(entities) > 0).withColumn(
        "text_key", unhex(sha2(text, 256))
    )
    risky_terms = _disclosing_terms(
        pii_docs.select("text_key", text.alias("text"), entities),
        aliased.rows.select(text.alias("text")).filter(col("text") != ""),
        rule,
    )
    annotated = with_columns_evaluated_once(
        join_lookup(pii_docs, risky_terms, ["text_key"], aliased["doc_id"], "left"),
        term_spans=_term_spans(text, entities, rule),
    )
    output_spans = transform(entities, lambda span: span.dropFields("value"))
    redacted = aliased.restore(
        annotated,
        entity_spans=output_spans,
        term_spans=col("term_spans"),
        sanitised_text=_replace_spans(text, concat(output_spans, "term_spans")),
    )
    # Most documents have no entities, so they bypass the join.
    unchanged = aliased.restore(
        scanned.filter(size(entities) == 0),
        entity_spans=output_spans,
        term_spans=output_spans,
        sanitised_text=aliased["text"],
    )
    return redacted.union(unchanged)


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _entity_spans(text: Column) -> Column:
    def find_spans(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid = F.filter(
            match_spans(text, pattern), lambda match: is_valid(match["value"])
        )
        tag = lit(f"[{kind.upper()}]")
        return transform(
            valid,
            lambda match: _make_span(kind, match, tag).withField(
                "value", match["value"]
            ),
        )

    spans = concat(
        *(find_spans(kind, *detector) for kind, detector in ENTITIES.items())
    )
    return when(text.rlike("[0-9@]"), spans).otherwise(array())


def _stem(term: Column, rule: DisclosureRule) -> Column:
    return concat(substring(term, 1, rule.stem_length), lit("…"))


def _terms_and_stems(text: Column, rule: DisclosureRule) -> Column:
    """Return a text's distinct terms followed by their distinct stems."""
    return let(
        array_distinct(find_matches(text, TERM)),
        lambda terms: concat(
            terms, array_distinct(transform(terms, lambda term: _stem(term, rule)))
        ),
    )


def _make_term_distance(term: Column, distance: Column | int) -> Column:
    return struct(term.alias("clue"), lit(distance).alias("distance"))


def _terms_with_distance(text: Column, entity_spans: Column) -> Column:
    """Return each term with its ``distance`` in terms from the nearest entity (0 inside one)."""

    def compute_gap_distances(terms: Column, gap_index: Column) -> Column:
        def with_distance(term: Column, i: Column) -> Column:
            distance_to_next = when(gap_index < size(entity_spans), size(terms) - i)
            return _make_term_distance(
                term, least(when(gap_index > 0, i + 1), distance_to_next)
            )

        return transform(terms, with_distance)

    gaps = let(sort_array(entity_spans), lambda spans: _text_between_spans(text, spans))
    gap_terms = transform(
        transform(gaps, lambda gap: find_matches(gap, TERM)), compute_gap_distances
    )
    entity_terms = find_matches(array_join(entity_spans["value"], " "), TERM)
    return concat(
        flatten(gap_terms),
        transform(entity_terms, lambda term: _make_term_distance(term, 0)),
    )


def _min_term_distances(
    text: Column, entity_spans: Column, rule: DisclosureRule
) -> Column:
    """Return each distinct term or stem (``clue``) with its minimum ``distance`` from an entity."""

    def with_stems(terms: Column) -> Column:
        stems = transform(
            terms,
            lambda term: _make_term_distance(
                _stem(term["clue"], rule), term["distance"]
            ),
        )
        return concat(terms, stems)

    def select_nearest(entries: Column) -> Column:
        def resolve_sentinel(entry: Column, i: Column) -> Column:
            next_entry = get(entries, i + 1)
            # Only a term that crosses an entity boundary has no listed occurrence.
            distance = when(
                next_entry["clue"] == entry["clue"], next_entry["distance"]
            ).otherwise(0)
            return when(
                entry["distance"] < 0, _make_term_distance(entry["clue"], distance)
            )

        return F.filter(
            transform(entries, resolve_sentinel), lambda entry: entry.isNotNull()
        )

    # Each term's sentinel (distance -1) sorts immediately before its nearest occurrence.
    sentinels = transform(
        _terms_and_stems(text, rule), lambda term: _make_term_distance(term, -1)
    )
    occurrences = let(_terms_with_distance(text, entity_spans), with_stems)
    return let(sort_array(concat(sentinels, occurrences)), select_nearest)


def _disclosing_terms(
    pii_docs: DataFrame, corpus: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return, per ``text_key``, the ``risky`` terms and stems that disclose one of its entities."""
    text, spans = col("text"), col("entity_spans")
    entity_keys = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["value"])
    )
    has_support = col("texts") >= rule.min_texts
    is_kind = col("is_kind")
    singleton_has_support = lit(rule.min_texts <= 1)

    def is_disclosing(
        term_count_col: str, pair_count_col: str, use_raw_counts: Column
    ) -> Column:
        pseudocount = when(use_raw_counts, 0).otherwise(
            greatest(col("distance") / rule.near_terms, lit(1))
        )
        return (
            log2((col(term_count_col) + pseudocount) / col(pair_count_col))
            <= rule.residual_bits
        )

    with Staging() as staging:
        texts = staging.table(
            pii_docs.groupBy("text_key")
            .agg(
                count("*").alias("copies"),
                first(text).alias("text"),
                first(spans).alias("entity_spans"),
            )
            .select(
                "text_key",
                "copies",
                array_distinct(entity_keys).alias("entities"),
                _min_term_distances(text, spans, rule).alias("clues"),
            )
        )
        entity_groups = staging.table(
            _group_cooccurring_entities(texts, corpus.count(), rule, staging)
        )
        cooccurrences = (
            texts.join(entity_groups, "text_key").select(
                *entity_groups.columns, "copies", inline("clues")
            )
            # Counts for single-text groups are already final, so drop safe pairs before shuffling.
            .filter(
                ~col("is_lone")
                | is_disclosing("copies", "copies", singleton_has_support)
            )
        )
        pair_counts = staging.table(
            cooccurrences.groupBy("circle", "is_kind", "clue")
            .agg(
                F.sum("copies").alias("together"),
                count("*").alias("texts"),
                F.min("distance").alias("distance"),
                first("prior").alias("prior"),
            )
            .filter(has_support | ~is_kind)
            # Skip the join for pairs that would be safe even if the term occurred nowhere else.
            .filter(is_disclosing("together", "together", has_support))
        )
        doc_frequencies = (
            corpus.select(explode(_terms_and_stems(text, rule)).alias("clue"))
            .groupBy("clue")
            .agg(count("*").alias("anywhere"))
        )
        # Both sides are partitioned by clue, so unpaired terms are dropped without another shuffle.
        term_stats = staging.table(
            pair_counts.groupBy("clue").count().join(doc_frequencies, "clue")
        )
        pmi = log2(
            _deduplicated_share(col("texts"), col("together"), col("anywhere"))
            / col("prior")
        )
        disclosing = staging.table(
            join_salted(
                pair_counts,
                term_stats.drop("count"),
                ["clue"],
                "circle",
                counts=term_stats,
            )
            .filter(is_disclosing("anywhere", "together", has_support))
            .filter((has_support & ~is_kind) | (pmi > rule.min_pmi))
            .select("circle", "clue")
        )
        return stage_to_parquet(
            join_lookup(
                cooccurrences.filter("applies"),
                disclosing,
                ["circle", "clue"],
                "text_key",
            )
            .groupBy("text_key")
            .agg(collect_set("clue").alias("risky"))
        )


def _deduplicated_share(
    n_texts: Column, n_copies: Column, n_docs: Column | int
) -> Column:
    """Return a subset's share of ``n_docs`` after deduplicating its ``n_copies`` to ``n_texts``."""
    return n_texts / (n_docs - n_copies + n_texts)


def _group_cooccurring_entities(
    texts: DataFrame, n_docs: int, rule: DisclosureRule, staging: Staging
) -> DataFrame:
    """Return ``(text_key, circle)`` rows for each text's entity groups and kinds, with a ``prior``.

    ``circle`` identifies a group of entities that occur in exactly the same texts and so have the
    same statistics. An address list is then paired with its terms once instead of once per address.
    An ``is_kind`` group counts every text with that kind of entity, but only ``applies`` to texts
    with a rare one. An ``is_lone`` group holds entities that occur in a single text.
    """
    prior = _deduplicated_share(count("*"), F.sum("copies"), n_docs).alias("prior")
    mentions = texts.select("text_key", "copies", explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("text_key")).alias("circle"),
        (count("*") < rule.min_texts).alias("is_rare"),
        (count("*") == 1).alias("is_lone"),
        prior,
    )
    group_mentions = staging.table(
        join_salted(mentions, entities, ["entity"], "text_key")
        .withColumn("kind", substring_index("entity", ":", 1))
        .drop("entity")
        .distinct()
    )
    entity_groups = group_mentions.select(
        "text_key", "circle", "prior", "is_lone"
    ).withColumns({"is_kind": lit(False), "applies": lit(True)})
    kinds = group_mentions.groupBy("text_key", "copies", "kind").agg(
        F.max("is_rare").alias("applies")
    )
    kind_groups = kinds.join(
        broadcast(kinds.groupBy("kind").agg(prior)), "kind"
    ).withColumns(
        {"circle": xxhash64("kind"), "is_lone": lit(False), "is_kind": lit(True)}
    )
    return entity_groups.distinct().union(kind_groups.select(entity_groups.columns))


def _term_spans(text: Column, entity_spans: Column, rule: DisclosureRule) -> Column:
    """Return the spans of ``risky`` terms that lie outside the entities."""
    risky = col("risky")
    terms = F.filter(risky, lambda term: ~term.endswith("…"))
    pattern = concat(
        lit(f"(?<!{_TERM_CHARACTER})(?:"),
        array_join(terms, "|"),
        lit(f")(?!{_TERM_CHARACTER})"),
    )

    def generalise_or_redact(match: Column) -> Column:
        stem = _stem(match["value"], rule)
        is_safe = (length(match["value"]) > rule.stem_length) & ~array_contains(
            risky, stem
        )
        return _make_span("term", match, when(is_safe, stem).otherwise("[TERM]"))

    spans = transform(
        _terms_outside_entities(match_spans(text, pattern), entity_spans),
        generalise_or_redact,
    )
    return when(size(terms) > 0, spans).otherwise(array())


def _terms_outside_entities(terms: Column, entities: Column) -> Column:
    """Return the term matches not contained in any entity, using a single sweep in text order.

    A term that extends into an entity is clipped there, so its stem cannot leak part of the entity.
    """

    def tag_spans(spans: Column, is_term: bool) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"),
                lit(is_term).alias("is_term"),
                span["end"].alias("end"),
                span["value"].alias("value"),
            ),
        )

    def select_uncovered(spans: Column, max_ends: Column) -> Column:
        def clip_span(span: Column, i: Column) -> Column:
            end = least(span["end"], get(spans, i + 1)["start"])
            value = substring(span["value"], 1, end - span["start"])
            clipped = span.withField("end", end).withField("value", value)
            return when(max_ends[i] < span["end"], clipped)

        return F.filter(transform(spans, clip_span), lambda span: span.isNotNull())

    def sweep(spans: Column) -> Column:
        ends = transform(
            spans, lambda span: when(span["is_term"], 0).otherwise(span["end"])
        )
        return let(
            prefix_scan(ends, greatest),
            lambda max_ends: select_uncovered(spans, max_ends),
        )

    return let(
        sort_array(concat(tag_spans(entities, False), tag_spans(terms, True))), sweep
    )


def _text_between_spans(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each of the sorted spans, followed by the trailing text."""

    def extract_gaps(max_ends: Column) -> Column:
        def get_gap_before(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            return substring(text, previous_end + 1, span["start"] - previous_end)

        return concat(
            transform(spans, get_gap_before),
            array(substr(text, array_max(max_ends) + 1)),
        )

    return let(prefix_scan(spans["end"], greatest), extract_gaps)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. A span that starts inside an earlier one is merged into it."""

    def rebuild_text(spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substring(text, previous_end + 1, span["start"] - previous_end)
            return when(span["start"] >= previous_end, concat(gap, span["replacement"]))

        trailing_text = substr(text, array_max(max_ends) + 1)
        return concat_ws("", transform(spans, build_segment), trailing_text)

    def replace_sorted(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: rebuild_text(spans, max_ends),
        )

    return let(sort_array(spans), replace_sorted)
