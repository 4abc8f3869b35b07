"""DuckDB SQL for the crawl queries that do not require HTML parsing."""

FETCH_FAILURE_STREAKS = """
    SELECT min(fetch_seq) AS first_fetch_seq, run_id, board,
           arg_min(fetched_at, fetch_seq) AS started_at, count(*) AS failures,
           count(*) FILTER (status = 429) AS rate_limited,
           arg_max_null(next_at, fetch_seq) AS recovered_at
    FROM (SELECT *, lead(fetched_at) OVER w AS next_at,
                 count(*) FILTER (status = 200) OVER w AS successes
          FROM (SELECT DISTINCT fetch_seq, run_id, board, fetched_at, status FROM listing_pages)
          WINDOW w AS (PARTITION BY run_id, board ORDER BY fetch_seq))
    WHERE status IS DISTINCT FROM 200
    GROUP BY run_id, board, successes"""

DISCOVERY_DELAY = """
    SELECT board, count(*) AS new_posts, count(*) - count(delay) AS undated,
           count(*) FILTER (delay <= 300) AS within_5_minutes,
           count(*) FILTER (delay <= 3600) AS within_1_hour,
           count(*) FILTER (delay <= 86400) AS within_1_day, avg(delay) AS mean_delay_seconds
    FROM (SELECT board, date_sub('second', created_at, seen_at) AS delay FROM post_updates
          WHERE post_id NOT IN (SELECT post_id FROM posts)
          QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY update_seq) = 1)
    GROUP BY board"""
