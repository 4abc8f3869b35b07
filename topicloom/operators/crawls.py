"""Crawl run metrics: ingest counts, stop conditions and request failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode_outer,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    timestamp_diff,
    try_divide,
    xxhash64,
)

from topicloom.functions.text import WHITE_SPACE
from topicloom.functions.times import hour_start, week_start
from topicloom.operators.listings import HTTP_OK, PAGE_KEY
from topicloom.operators.sequences import (
    assign_range_slices,
    with_lag_and_lead,
    with_running_sum,
    with_streaks,
    with_total,
)
from topicloom.sources.scratch import checkpoint

HTTP_RATE_LIMITED = 429
LISTING_KEY = ["run_id", "board"]

# Thresholds on the creation-to-discovery delay, in seconds. The first is a typical crawl interval.
DISCOVERY_LIMITS = {
    "within_5_minutes": 300,
    "within_1_hour": 3600,
    "within_1_day": 86400,
}

# 2^14 HyperLogLog registers estimate a distinct count with about 0.8% relative error.
REACH_SKETCH_BITS = 14


def request_failed() -> Column:
    """Return whether a request got an error status or no response."""
    return ~col("status").eqNullSafe(HTTP_OK)


def ingest_counts(page_stats: DataFrame) -> DataFrame:
    """Return each page's saved row count, with the running and final totals for its crawl."""
    pages = assign_range_slices(
        page_stats.select(*PAGE_KEY, "saved"), "run_id", "fetch_seq"
    )
    run_totals = with_total(pages, "run_saved", col("saved"), ["run_id"])
    cumulative = with_running_sum(
        run_totals, "running_saved", col("saved"), ["run_id"], ["fetch_seq"]
    )
    return cumulative.select(*PAGE_KEY, "saved", "running_saved", "run_saved")


def listed_boards(runs: DataFrame) -> DataFrame:
    """Return one row per crawl and listed board; ``turn`` is its first index in the list."""
    trimmed_board = regexp_replace(
        "board", rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", ""
    )
    return (
        runs.select("*", posexplode(split("subs", ",")).alias("turn", "board"))
        .withColumn("board", trimmed_board)
        .filter(col("board") != "")
        .groupBy(*LISTING_KEY, "num_posts", "max_pages_per_sub")
        .agg(F.min("turn").alias("turn"))
    )


def select_crawled_pages(page_stats: DataFrame, runs: DataFrame) -> DataFrame:
    """Select the pages within each crawl's stop conditions, with the running ``total_saved``.

    A crawl visits boards in list order and paginates each up to the page limit. Pagination stops
    after a page whose cursor is null or equals the previous one. The crawl stops once its quota is
    met; pages are ingested whole, so it may exceed the quota. Both conditions only drop trailing
    pages, so they can be applied as consecutive filters instead of page by page.
    """
    page_order = ["page_no", "fetch_seq"]
    within_limit = (
        page_stats.select(*PAGE_KEY, "saved", "next_cursor")
        .join(listed_boards(runs), LISTING_KEY)
        .filter(col("page_no") <= col("max_pages_per_sub"))
    )
    pages = assign_range_slices(within_limit, "run_id", "turn", *page_order)
    board_key = ["run_id", "turn"]
    cursor = col("next_cursor")
    is_last_page = (
        cursor.isNull() | cursor.eqNullSafe(col("previous.next_cursor"))
    ).cast("int")
    flagged = checkpoint(
        with_lag_and_lead(pages, ["next_cursor"], board_key, page_order)
        .withColumn("ends", is_last_page)
        .drop("next_cursor", "previous", "next")
    )
    end_counts = with_running_sum(
        flagged, "ends_so_far", col("ends"), board_key, page_order
    )
    reachable = end_counts.filter(col("ends_so_far") == col("ends"))
    return (
        with_running_sum(
            reachable, "total_saved", col("saved"), ["run_id"], ["turn", *page_order]
        )
        .filter(col("total_saved") - col("saved") < col("num_posts"))
        .select(*PAGE_KEY, "saved", "total_saved")
    )


def saturation(page_stats: DataFrame, posts: DataFrame) -> DataFrame:
    """Count observed and newly discovered posts per crawl and board."""
    # explode_outer keeps empty listings as a row with a null post_id.
    observed_posts = checkpoint(
        page_stats.select(
            *LISTING_KEY, "fetch_seq", explode_outer("post_ids").alias("post_id")
        )
        .groupBy(*LISTING_KEY, "post_id")
        .agg(count("post_id").alias("sightings"), F.min("fetch_seq").alias("fetch_seq"))
    )
    new_post_counts = (
        observed_posts.filter(col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(min_by(struct(*LISTING_KEY), "fetch_seq").alias("finder"))
        .join(posts.select("post_id"), "post_id", "left_anti")
        .groupBy("finder.run_id", "finder.board")
        .agg(count("*").alias("new_posts"))
    )
    return (
        observed_posts.groupBy(*LISTING_KEY)
        .agg(
            F.sum("sightings").alias("sightings"),
            count("post_id").alias("distinct_posts"),
        )
        .join(new_post_counts, LISTING_KEY, "left")
        .fillna(0, "new_posts")
        .withColumn("new_share", try_divide("new_posts", "distinct_posts"))
    )


def failure_streaks(pages: DataFrame) -> DataFrame:
    """Return streaks of consecutive failed requests per crawl and board, with recovery times."""
    requests = (
        pages.select("fetch_seq", *LISTING_KEY, "fetched_at", "status")
        .distinct()
        .withColumn("failed", request_failed())
    )
    return (
        with_streaks(requests, ["failed"], "fetched_at", LISTING_KEY, ["fetch_seq"])
        .filter("failed")
        .groupBy(*LISTING_KEY, "streak")
        .agg(
            F.min("fetch_seq").alias("first_fetch_seq"),
            min_by("fetched_at", "fetch_seq").alias("started_at"),
            count("*").alias("failures"),
            count_if(col("status") == HTTP_RATE_LIMITED).alias("rate_limited"),
            max_by("next_time", "fetch_seq").alias("recovered_at"),
        )
        .select(
            "first_fetch_seq",
            *LISTING_KEY,
            "started_at",
            "failures",
            "rate_limited",
            "recovered_at",
        )
    )


def hourly_health(page_stats: DataFrame) -> DataFrame:
    """Count requests, failures and saved rows per board and hour. Supports streaming input."""
    return page_stats.groupBy(
        "board", hour_start(col("fetched_at")).alias("hour_start")
    ).agg(
        count("*").alias("requests"),
        count_if(request_failed()).alias("failed"),
        count_if(col("status") == HTTP_RATE_LIMITED).alias("rate_limited"),
        F.sum("saved").alias("saved"),
        count_if(~request_failed() & (col("saved") == 0)).alias("empty_pages"),
    )


def discovery_delay(updates: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the ``new_posts`` first seen on each board, in total and within each delay threshold.

    A post's delay is ``seen_at`` minus ``created_at``, both taken from its first observation.
    Posts without a creation time are counted as ``undated``.
    """
    delay = timestamp_diff("SECOND", "created_at", "seen_at")
    limit_counts = (
        count_if(col("delay") <= limit).alias(name)
        for name, limit in DISCOVERY_LIMITS.items()
    )
    return (
        updates.groupBy("post_id")
        .agg(min_by(struct("board", delay.alias("delay")), "update_seq").alias("first"))
        .join(posts.select("post_id"), "post_id", "left_anti")
        .select("first.*")
        .groupBy("board")
        .agg(
            count("*").alias("new_posts"),
            count_if(col("delay").isNull()).alias("undated"),
            *limit_counts,
            avg("delay").alias("mean_delay_seconds"),
        )
    )


def board_reach(updates: DataFrame) -> DataFrame:
    """Estimate distinct posts per board and week, with subtotals and a grand total.

    The input is scanned once to build a HyperLogLog sketch per board and week. Totals are computed
    by merging those sketches.
    """
    sketches = updates.groupBy(
        "board", week_start(col("seen_at")).alias("week_start")
    ).agg(
        hll_sketch_agg(xxhash64("post_id"), REACH_SKETCH_BITS).alias("sketch"),
        F.max("seen_at").alias("last_seen_at"),
    )
    levels = lit(["board_week", "board", "week", "all"])
    return (
        sketches.cube("board", "week_start")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_posts"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .filter(col("last_seen_at").isNotNull())
        .select("level", "board", "week_start", "distinct_posts", "last_seen_at")
    )
