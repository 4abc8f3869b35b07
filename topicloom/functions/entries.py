"""Column expressions that derive post fields from raw listing entry fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    format_string,
    lit,
    lower,
    nullif,
    sha2,
    substr,
    substring,
    when,
)

from topicloom.functions.text import any_of, extract_first_group, null_to_empty
from topicloom.settings import SiteSettings

# Forum markup conventions for post IDs, internal links and pagination cursors.
POST_PREFIX = "t3_"
COMMENTS_PATTERN = "/comments/([a-z0-9]+)/"
BOARD_PATH = "/r/"
CURSOR_PATTERN = "after=([^&]+)"

# Authors are masked with a six-digit hash bucket, or a placeholder if the author is missing.
MASK_FORMAT = "user_%06d"
MASK_BUCKETS = 1_000_000
UNKNOWN_AUTHOR = "user_unknown"


def extract_post_id(fullname: Column, comments_href: Column) -> Column:
    """Extract the ID from ``fullname`` if it has the post prefix, else from the comments link."""
    id_from_fullname = nullif(substr(fullname, lit(len(POST_PREFIX) + 1)), lit(""))
    id_from_link = extract_first_group(comments_href, COMMENTS_PATTERN)
    return when(fullname.startswith(POST_PREFIX), id_from_fullname).otherwise(
        id_from_link
    )


def mask_author(author: Column, site: SiteSettings) -> Column:
    """Return a deterministic pseudonym. Pseudonyms can collide, so never use them as keys."""
    digest = sha2(concat(lit(site.mask_salt), author), 256)
    bucket = conv(substring(digest, 1, 15), 16, 10).cast("long") % MASK_BUCKETS
    return when(author != "", format_string(MASK_FORMAT, bucket)).otherwise(
        UNKNOWN_AUTHOR
    )


def resolve_post_url(href: Column, site: SiteSettings) -> Column:
    """Return the title link, making internal forum links absolute, or '' if it is missing."""
    absolute_url = concat(lit(site.base_url), href)
    return when(href.startswith(BOARD_PATH), absolute_url).otherwise(
        null_to_empty(href)
    )


def detect_image_url(url: Column, site: SiteSettings) -> Column:
    """Return the URL if it matches a configured image suffix or host, otherwise null."""
    lowercase_url = lower(url)
    has_image_suffix = any_of(
        lowercase_url.endswith(suffix) for suffix in site.image_suffixes
    )
    has_image_host = any_of(lowercase_url.contains(host) for host in site.image_hosts)
    return when(has_image_suffix | has_image_host, url)


def flag_ad(entry_text: Column, site: SiteSettings) -> Column:
    """Return whether the entry text contains an ad keyword (case-insensitive substring match)."""
    lowercase_text = lower(null_to_empty(entry_text))
    return any_of(lowercase_text.contains(word) for word in site.ad_words)


def next_cursor(next_href: Column) -> Column:
    """Extract the pagination cursor from a listing's next-page link, or null if there is none."""
    return extract_first_group(next_href, CURSOR_PATTERN)
