"""Text cleaning and tokenisation."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Unicode whitespace, for use inside a regex character class. Java's \s alone covers only ASCII.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# HTML tags and URLs to strip from posts.
TAG_PATTERN = "<[^>]+>"
LINK_PATTERN = f"http[^{WHITE_SPACE}]+"

# A token is a maximal run of two or more letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into one space and trim the result. Null becomes ''."""
    return trim(regexp_replace(null_to_empty(text), f"[{WHITE_SPACE}]+", " "))


def strip_markup(text: Column | str) -> Column:
    """Remove tags, then URLs, and normalise whitespace. Preserve case, punctuation and entities."""
    without_tags = regexp_replace(text, TAG_PATTERN, " ")
    return normalize_whitespace(regexp_replace(without_tags, LINK_PATTERN, " "))


def compose_text(title: Column | str, body: Column | str) -> Column:
    """Concatenate the title and body with a space, treating nulls as ''."""
    return concat_ws(" ", null_to_empty(title), null_to_empty(body))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is missing or empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def tokens(text: Column | str) -> Column:
    """Return lowercase tokens in order, keeping duplicates. Null yields an empty array."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(TOKEN_PATTERN), 0)
