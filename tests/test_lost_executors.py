"""Test that job results are unchanged when executors repeatedly lose their data."""

import pytest

from tests.checks import assert_same_rows, collect_rows
from topicloom.queries import clusters, posts, vectors


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        posts.upsert_posts,
        posts.post_edit_history,
        clusters.cluster_embeddings,
        vectors.related_posts_approx,
    ],
)
def test_result_is_unchanged_after_executor_data_loss(
    spark, made_up_dir, start_losing, query
):
    expected = collect_rows(query(spark, made_up_dir))
    start_losing()
    assert_same_rows(query(spark, made_up_dir), expected)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
