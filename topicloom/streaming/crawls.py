"""Streaming crawl health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from topicloom.operators.crawls import hourly_health
from topicloom.operators.listings import get_page_stats
from topicloom.sources.results import CRAWL_HEALTH
from topicloom.sources.store import Draft, Store
from topicloom.sources.tables import LISTING_PAGES
from topicloom.streaming.runner import (
    FileStreamSource,
    deduplicate_stream,
    publish_batches,
)


def crawl_health(
    store: Store, pages: FileStreamSource, max_delay: str | None = None
) -> StreamingQuery:
    """Count requests, failures, rate limits and saved rows per board and hour."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(CRAWL_HEALTH, batch_df)

    page_stats_df = get_page_stats(pages.read(store.spark, LISTING_PAGES))
    requests_df = page_stats_df.select(
        "fetch_seq", "board", "fetched_at", "status", "saved"
    )
    health_df = hourly_health(
        deduplicate_stream(requests_df, "fetch_seq", "fetched_at", max_delay)
    )
    return publish_batches(health_df, pages, store, "crawl_health", write_batch)
