"""Ingestion and backfill jobs for the posts table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from topicloom.operators.crawls import select_crawled_pages
from topicloom.operators.listings import (
    PAGE_KEY,
    SIGHTING_ORDER,
    is_page_row,
    parse_page_posts,
    sightings,
)
from topicloom.operators.merging import Merge, digest, highest_id, merge
from topicloom.operators.posts import backfill
from topicloom.operators.scaling import join_lookup
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.outcome import Outcome, job
from topicloom.settings import SiteSettings
from topicloom.sources.scratch import Staging, checkpoint
from topicloom.sources.store import Draft, Store
from topicloom.sources.tables import (
    CRAWL_RUNS,
    LISTING_PAGES,
    POST_UPDATES,
    POSTS,
    TableSource,
)


def aggregate_pages(pages: DataFrame, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Return one row per listed post, plus one row per ``page`` with its saved row count.

    A single aggregation produces both, which avoids an extra shuffle just for the counts.
    """
    page = when(is_page_row(), struct("fetch_seq", "saved")).alias("page")
    return digest(parse_page_posts(pages, site), SIGHTING_ORDER, page)


def merge_pages(
    posts: DataFrame, pages: DataFrame, site: SiteSettings
) -> tuple[Merge, int]:
    """Merge the listed posts into ``posts`` and total the saved rows, counting each page once."""
    aggregates = checkpoint(aggregate_pages(pages, site))
    merged, (saved_count,) = run_concurrently(
        posts.sparkSession,
        lambda: merge(posts, sightings(aggregates).drop("page"), highest_id(posts)),
        aggregates.agg(F.sum("page.saved")).first,
    )
    return merged, saved_count or 0


@dataclass(frozen=True)
class ReplayedCrawls:
    """A crawl replay's merge result, per-post aggregates (``digests``) and ``per_run`` counts."""

    merged: Merge
    digests: DataFrame
    per_run: DataFrame


def merge_crawls(tables: TableSource, site: SiteSettings) -> ReplayedCrawls:
    """Merge posts from only the pages selected by each crawl run's parameters."""
    runs = tables.read(CRAWL_RUNS)
    posts = tables.read(POSTS)
    with Staging(compact=True) as staging:
        parsed = staging.table(parse_page_posts(tables.read(LISTING_PAGES), site))
        page_stats = (
            parsed.filter(is_page_row())
            .select(*PAGE_KEY, "saved", "next_cursor")
            .distinct()
        )
        crawled_pages = checkpoint(select_crawled_pages(page_stats, runs))
        page_keys = crawled_pages.select("fetch_seq")
        crawled_posts = join_lookup(
            sightings(parsed), page_keys, ["fetch_seq"], "position", "left_semi"
        )
        aggregates = checkpoint(digest(crawled_posts, [*SIGHTING_ORDER, "run_id"]))
    merged = merge(posts, aggregates, highest_id(posts))
    totals = crawled_pages.groupBy("run_id").agg(
        count("*").alias("pages"), F.sum("saved").alias("saved")
    )
    insert_counts = merged.inserted.groupBy("first.run_id").agg(
        count("*").alias("inserted")
    )
    per_run = (
        runs.select("run_id")
        .join(totals, "run_id", "left")
        .join(insert_counts, "run_id", "left")
        .fillna(0)
        .withColumn("updated", col("saved") - col("inserted"))
    )
    return ReplayedCrawls(merged, aggregates, per_run)


def merge_updates(tables: TableSource) -> Merge:
    """Merge the parsed records in ``post_updates`` into the posts."""
    posts = tables.read(POSTS)
    aggregates = checkpoint(digest(tables.read(POST_UPDATES), ["update_seq"]))
    return merge(posts, aggregates, highest_id(posts))


@job()
def ingest_listings(store: Store, site: SiteSettings = SiteSettings()) -> Outcome:
    """Parse all archived listing pages and upsert their posts into the posts table."""
    with store.update() as draft:
        merged, saved_count = merge_pages(
            draft.read(POSTS), draft.read(LISTING_PAGES), site
        )
        _upsert_posts(draft, merged)
    return Outcome(
        draft.read(POSTS), {"saved": saved_count, "sighted_posts": merged.sighted}
    )


@job()
def ingest_runs(store: Store, site: SiteSettings = SiteSettings()) -> Outcome:
    """Replay each crawl run with its own boards, quota and page limit, and upsert its posts.

    The result has one row per run, with its page count and saved, inserted and updated row counts.
    """
    with store.update() as draft:
        crawls = merge_crawls(draft, site)
        _upsert_posts(draft, crawls.merged)
    page_count = crawls.per_run.agg(F.sum("pages")).first()[0] or 0
    return Outcome(
        crawls.per_run, {"pages": page_count, "sighted_posts": crawls.merged.sighted}
    )


@job()
def upsert_posts(store: Store) -> Outcome:
    """Upsert the parsed records in ``post_updates`` into the posts table."""
    with store.update() as draft:
        merged = merge_updates(draft)
        _upsert_posts(draft, merged)
    return Outcome(draft.read(POSTS), {"sighted_posts": merged.sighted})


@job()
def backfill_clean_text(store: Store, latest: int | None = None) -> Outcome:
    """Backfill missing ``clean_text`` values, optionally for only the ``latest`` N such posts."""
    with store.update() as draft:
        posts = backfill(draft.read(POSTS), latest)
        backfilled = posts.filter("backfilled")
        backfilled_count = backfilled.count()
        draft.upsert(POSTS, backfilled, whole=posts)
    return Outcome(posts, {"backfilled": backfilled_count})


def _upsert_posts(draft: Draft, merged: Merge) -> None:
    draft.upsert(POSTS, merged.changed, whole=merged.posts)
