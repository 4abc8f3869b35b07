"""Check the crawl queries against exact reference results."""

import pytest
from tests.checks import assert_same_rows, collect_rows, run_sql
from topicloom.operators.listings import PAGE_KEY
from topicloom.queries import crawls

PLACE = ("fetch_seq", "position")


def test_board_reach_approximates_exact_distinct_counts(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT ['board_week', 'board', 'week', 'all'][1 + grouping(board, week_start)] AS level,
                  board, week_start, max(seen_at) AS last_seen_at,
                  count(DISTINCT post_id) AS distinct_posts
           FROM (SELECT *, date_trunc('week', seen_at)::DATE AS week_start FROM post_updates)
           GROUP BY CUBE (board, week_start)""",
    )
    approx_rows = collect_rows(crawls.board_reach_approx(spark, data_dir))
    exact_counts = {
        (row["board"], row["week_start"]): row.pop("distinct_posts")
        for row in exact_rows
    }
    for row in approx_rows:
        expected_count = exact_counts[row["board"], row["week_start"]]
        assert row.pop("distinct_posts") == pytest.approx(
            expected_count, rel=0.05, abs=2
        )
    assert_same_rows(approx_rows, exact_rows)
