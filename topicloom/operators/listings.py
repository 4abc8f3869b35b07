"""Parsing of archived listing pages into entries and post rows.

The archive may contain duplicate pages. Deduplication runs on the smaller parsed output, so that
the HTML of a large archive is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    explode,
    expr,
    first,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from topicloom.functions.entries import (
    detect_image_url,
    extract_post_id,
    flag_ad,
    mask_author,
    next_cursor,
    resolve_post_url,
)
from topicloom.functions.markup import ENTRY_FIELDS, parse_listing
from topicloom.functions.text import null_to_empty
from topicloom.functions.times import parse_iso_timestamp
from topicloom.operators.scaling import spread
from topicloom.settings import SiteSettings

HTTP_OK = 200
PAGE_KEY = ["fetch_seq", "run_id", "board", "page_no"]

# Sorts entries in observation order and also serves as their unique key.
SIGHTING_ORDER = ["fetch_seq", "position"]

# Raw fields used to derive the post ID.
ID_FIELDS = ("fullname", "comments_href")


def filter_fetched_pages(pages: DataFrame) -> DataFrame:
    """Keep only the requests that returned HTTP 200."""
    return pages.filter(col("status") == HTTP_OK)


def get_page_stats(pages: DataFrame) -> DataFrame:
    """Return each request with its ``post_ids``, ``saved`` count and cursor, keeping duplicates.

    Error responses produce no posts, regardless of their content. Supports streaming input.
    """
    listing = parse_listing(when(col("status") == HTTP_OK, col("html")), ID_FIELDS)
    return _with_page_stats(spread(pages), listing).drop("entries")


def get_distinct_page_stats(pages: DataFrame) -> DataFrame:
    """Return :func:`get_page_stats` for the fetched pages, deduplicated by ``fetch_seq``."""
    return get_page_stats(filter_fetched_pages(pages)).dropDuplicates(["fetch_seq"])


def explode_entries(
    pages: DataFrame, fields: Sequence[str] = ENTRY_FIELDS
) -> DataFrame:
    """Return the raw ``fields`` of every entry on the fetched pages, including duplicate pages."""
    return _explode_pages_and_entries(pages, fields).filter(~is_page_row())


def get_distinct_entries(pages: DataFrame) -> DataFrame:
    """Return the deduplicated raw entries of the fetched pages. Author names are not masked."""
    return explode_entries(pages).distinct()


def parse_page_posts(
    pages: DataFrame, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Parse each fetched page, duplicates included, into a page row and one post row per entry.

    ``post_id`` is null for page rows and for entries without an ID. Supports streaming input.
    """
    post_url = resolve_post_url(col("href"), site)
    return _explode_pages_and_entries(pages).select(
        *PAGE_KEY,
        "saved",
        "next_cursor",
        "position",
        extract_post_id(col("fullname"), col("comments_href")).alias("post_id"),
        null_to_empty("title").alias("title"),
        lit("").alias("body"),
        null_to_empty("title").alias("clean_text"),
        mask_author(col("author"), site).alias("author_masked"),
        parse_iso_timestamp("time_attr").alias("created_at"),
        post_url.alias("post_url"),
        detect_image_url(post_url, site).alias("image_url"),
        flag_ad(col("entry_text"), site).alias("is_ad"),
    )


def is_page_row() -> Column:
    """Return whether a :func:`parse_page_posts` row represents a page rather than an entry."""
    return col("position") == 0


def sightings(pages_and_posts: DataFrame) -> DataFrame:
    """Keep only the :func:`parse_page_posts` rows that have a ``post_id``."""
    return pages_and_posts.filter(col("post_id").isNotNull())


def audit_ad_words(pages: DataFrame, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Count flagged entries per board and ad word, and how many have the word in their title."""
    ad_words = lit(list(site.ad_words)).cast("array<string>")

    def find_ad_words(text_col: str) -> Column:
        return F.filter(ad_words, lambda word: lower(text_col).contains(word))

    # Pre-aggregate by matched words, since each board has only a few distinct combinations.
    combinations = (
        explode_entries(pages, ["title", "entry_text"])
        .withColumns(
            {
                "words": find_ad_words("entry_text"),
                "title_words": find_ad_words("title"),
            }
        )
        .dropDuplicates(SIGHTING_ORDER)
        .groupBy("board", "words", "title_words")
        .count()
        .withColumn("board_entries", expr("sum(count) OVER (PARTITION BY board)"))
    )
    title_count = when(
        array_contains("title_words", col("word")), col("count")
    ).otherwise(0)
    return (
        combinations.withColumn("word", explode("words"))
        .groupBy("board", "word")
        .agg(
            F.sum("count").alias("entries"),
            F.sum(title_count).alias("in_title"),
            (F.sum("count") / first("board_entries")).alias("share"),
        )
    )


def _with_page_stats(pages: DataFrame, listing: Column) -> DataFrame:
    post_ids = transform(
        "entries", lambda e: extract_post_id(e.fullname, e.comments_href)
    )
    return (
        pages.withColumn("listing", listing)
        .withColumn("entries", col("listing.entries"))
        .withColumn("post_ids", array_compact(post_ids))
        .withColumn("saved", size("post_ids").cast("long"))
        .withColumn("next_cursor", next_cursor(col("listing.next_href")))
        .drop("html", "listing")
    )


def _explode_pages_and_entries(
    pages: DataFrame, fields: Sequence[str] = ENTRY_FIELDS
) -> DataFrame:
    """Explode each fetched page into a page row at ``position`` 0, followed by its entries."""
    page_cols = [*PAGE_KEY, "saved", "next_cursor"]
    fields = [name for name in ENTRY_FIELDS if name in (*ID_FIELDS, *fields)]
    exploded = posexplode(concat(array(lit(None)), "entries")).alias(
        "position", "entry"
    )
    return (
        _with_page_stats(
            spread(filter_fetched_pages(pages)), parse_listing(col("html"), fields)
        )
        .select(*page_cols, exploded)
        .select(*page_cols, "position", "entry.*")
    )
