"""Queries on the crawler's archive of listing pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.functions import entries
from topicloom.functions.markup import ENTRY_FIELDS
from topicloom.functions.times import parse_iso_timestamp
from topicloom.operators import crawls, listings
from topicloom.operators.merging import CONTENT
from topicloom.plans import ingest
from topicloom.queries.inputs import Archive, Source
from topicloom.settings import SiteSettings
from topicloom.sources.tables import CRAWL_RUNS, LISTING_PAGES, POST_UPDATES, POSTS


def listing_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw fields of every entry on the fetched pages."""
    distinct_entries = listings.get_distinct_entries(_read_pages(spark, source))
    return distinct_entries.select(*listings.SIGHTING_ORDER, "board", *ENTRY_FIELDS)


def listing_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse entries with an id into posts: title, masked author, UTC time, links and ad flag."""
    parsed_posts = listings.sightings(
        listings.parse_page_posts(_read_pages(spark, source))
    )
    return parsed_posts.select(
        *listings.SIGHTING_ORDER, "post_id", "board", *CONTENT
    ).distinct()


def listing_next_cursor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next pagination cursor for each fetched page."""
    return _load_page_stats(spark, source).select(*listings.PAGE_KEY, "next_cursor")


def ingest_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows saved from each page, with running and final totals per crawl."""
    return crawls.ingest_counts(_load_page_stats(spark, source))


def ingest_quota(spark: SparkSession, source: Source) -> DataFrame:
    """Select each crawl's pages according to its board order, quota, page limit and cursor rule."""
    return crawls.select_crawled_pages(
        _load_page_stats(spark, source), Archive.at(spark, source).read(CRAWL_RUNS)
    )


def ingest_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert posts from all archived pages and return the resulting posts table."""
    return ingest.ingest_listings(Archive.at(spark, source).new_store()).rows


def ingest_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Replay each crawl and report what it selects, saves, inserts and updates."""
    return ingest.ingest_runs(Archive.at(spark, source).new_store()).rows


def crawl_saturation(spark: SparkSession, source: Source) -> DataFrame:
    """Count previously unseen posts per crawl and board."""
    return crawls.saturation(
        _load_page_stats(spark, source), Archive.at(spark, source).read(POSTS)
    )


def fetch_failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each crawl's streaks of failed or rate-limited fetches and their recovery times."""
    return crawls.failure_streaks(_read_pages(spark, source))


def ad_word_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report matches per ad keyword and board, and how often the keyword is only in the title."""
    return listings.audit_ad_words(_read_pages(spark, source))


def discovery_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Measure new-post discovery latency per board to find boards that need crawling more often."""
    archive = Archive.at(spark, source)
    return crawls.discovery_delay(archive.read(POST_UPDATES), archive.read(POSTS))


def board_reach_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct posts crawled per board and week, with totals."""
    return crawls.board_reach(Archive.at(spark, source).read(POST_UPDATES))


def extract_post_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's extracted post id, or null, along with its two source fields."""
    post_id = entries.extract_post_id(col("fullname"), col("comments_href"))
    return _select_entry_columns(
        spark, source, listings.ID_FIELDS, *listings.ID_FIELDS, post_id.alias("post_id")
    )


def mask_author(spark: SparkSession, source: Source) -> DataFrame:
    """Mask each entry's author with a deterministic pseudonym."""
    masked_author = entries.mask_author(col("author"), SiteSettings())
    return _select_entry_columns(
        spark, source, ["author"], masked_author.alias("author_masked")
    )


def parse_created_at(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's raw timestamp and its parsed UTC value (null if invalid)."""
    created_at = parse_iso_timestamp("time_attr")
    return _select_entry_columns(
        spark, source, ["time_attr"], "time_attr", created_at.alias("created_at")
    )


def resolve_post_url(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's raw ``href`` and the resolved URL that is stored."""
    post_url = entries.resolve_post_url(col("href"), SiteSettings())
    return _select_entry_columns(
        spark, source, ["href"], "href", post_url.alias("post_url")
    )


def flag_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's title and a flag indicating whether it is an ad."""
    is_ad = entries.flag_ad(col("entry_text"), SiteSettings())
    return _select_entry_columns(
        spark, source, ["title", "entry_text"], "title", is_ad.alias("is_ad")
    )


def _read_pages(spark: SparkSession, source: Source) -> DataFrame:
    return Archive.at(spark, source).read(LISTING_PAGES)


def _load_page_stats(spark: SparkSession, source: Source) -> DataFrame:
    return listings.get_distinct_page_stats(_read_pages(spark, source))


def _select_entry_columns(
    spark: SparkSession, source: Source, fields: Sequence[str], *columns: Column | str
) -> DataFrame:
    page_entries = listings.explode_entries(_read_pages(spark, source), fields)
    return page_entries.select(*listings.SIGHTING_ORDER, *columns).distinct()
