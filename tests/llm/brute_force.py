"""Brute-force reference implementations that compute each expected report in plain Python."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def repeated_substrings(texts, length=50):
    seen, report = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                mask[start : start + length] = b"\1" * length
        seen.update(substrings)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        report[doc_id] = (
            len(data),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            digest(deduplicated),
        )
    return report


def benchmark_leaks(texts, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalized_words(text)
        for ngram in windows(words, min(10, len(words))) if words else ():
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    report = {}
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = normalized_words(text)
        positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        ids_digest = digest(",".join(sorted(item_ids)))
        report[doc_id] = (
            len(words),
            len(positions),
            len(item_ids),
            ids_digest,
            bool(positions),
        )
    return report


def license_baseline(text):
    words = normalized_words(text)
    matches = {
        start: label
        for phrase, label in BASE_PHRASES.items()
        for start, ngram in enumerate(windows(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    }
    bounds = min(matches, default=None), max(matches, default=None)
    return len(words), len(matches), *bounds, ",".join(sorted(set(matches.values())))


def shingles(text):
    words = split_on_whitespace((text or "").translate(ASCII_LOWER))
    return set(windows(words, min(5, len(words)))) if words else set()


def near_duplicate_groups(texts, threshold_pct=75):
    sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    postings = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in sets}
    for doc_id, doc_set in sets.items():
        for other, overlap in Counter(
            i for shingle in doc_set for i in postings[shingle]
        ).items():
            is_match = 100 * overlap >= threshold_pct * (
                len(doc_set) + len(sets[other]) - overlap
            )
            if is_match and groups[other] is not groups[doc_id]:
                groups[other] |= groups[doc_id]
                groups.update(dict.fromkeys(groups[doc_id], groups[other]))
        for shingle in doc_set:
            postings[shingle].append(doc_id)
    return {
        i: (len(doc_set), min(groups[i]), i == min(groups[i]))
        for i, doc_set in sets.items()
    }


def _digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(digits):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def personal_data(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(regex, text or "")
            if is_valid(m[0])
        ]
        for kind, (regex, is_valid) in PII_PATTERNS.items()
    ]
    return *map(len, spans), digest(",".join(sum(spans, [])))


def source_targets(sizes, weights=(5, 2, 1), max_repeats=3):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped = {source: weights[i % len(weights)] for i, source in enumerate(sources)}
    targets = {}
    while uncapped:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped.values())
        )
        capped = [
            name
            for name in uncapped
            if scale * uncapped[name] > max_repeats * sizes[name]
        ]
        if not capped:
            return targets | {
                source: float(scale * weight) for source, weight in uncapped.items()
            }
        for source in capped:
            targets[source] = max_repeats * sizes[source]
            del uncapped[source]
    return targets


def min_budget_error(sizes, budget):
    """Return the smallest absolute difference between the budget and a subset sum of ``sizes``."""
    reachable = 1
    for size in sizes:
        reachable |= reachable << size
    return min(
        abs(total - budget)
        for total, bit in enumerate(f"{reachable:b}"[::-1])
        if bit == "1"
    )


def quality_baseline(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = windows(words, 5)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )
