"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from topicloom.operators import scaling
from topicloom.operators.scaling import BROADCAST_ROWS, broadcast_if_small, spread
from topicloom.plans.ingest import aggregate_pages
from topicloom.queries import crawls, posts, terms, topics, vectors
from topicloom.queries.inputs import Archive
from topicloom.sources.tables import LISTING_PAGES, QUESTIONS


@pytest.fixture
def plan(spark, capsys, monkeypatch):
    """Yield a function that returns a physical plan as if the tables were too large to broadcast."""
    monkeypatch.setattr(scaling, "SMALL_SCAN_BYTES_PER_CORE", 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1024",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    yield explain
    for name in settings:
        spark.conf.unset(name)


def shuffle_partitionings(plan_text: str) -> list[str]:
    """Return the partitioning of each shuffle in a physical plan."""
    return re.findall(r"\bExchange (.*)", plan_text)


@pytest.fixture(scope="module")
def router(spark, made_up_dir):
    return Archive.at(spark, made_up_dir).router()


def test_routing_needs_no_shuffle_and_embeds_once(spark, made_up_dir, router, plan):
    routed_df = router.route(Archive.at(spark, made_up_dir).read(QUESTIONS), "text")
    plan_text = plan(routed_df.filter("known_terms > 0 AND distance < 1"))
    assert shuffle_partitionings(plan_text) == []
    assert plan_text.count("ArrowEvalPython") == plan_text.count("route_tokens(") == 1


def test_terms_are_counted_without_a_shuffle(spark, made_up_dir, plan):
    plan_text = plan(terms.term_counts(spark, made_up_dir))
    assert (
        shuffle_partitionings(plan_text) == []
        and plan_text.count("regexp_extract_all(") == 1
    )
    assert "ReadSchema: struct<id:bigint,clean_text:string,is_ad:boolean>" in plan_text


@pytest.mark.parametrize("query", [crawls.listing_posts, crawls.listing_next_cursor])
def test_pages_are_parsed_once_and_before_any_shuffle(spark, made_up_dir, plan, query):
    plan_text = plan(query(spark, made_up_dir))
    _, before_parsing = plan_text.split("scan_pages(")
    (only_shuffle,) = shuffle_partitionings(plan_text)
    assert "fetch_seq" in only_shuffle and "html" not in only_shuffle
    assert shuffle_partitionings(before_parsing) == []
    assert "EqualTo(status,200)" in before_parsing


def test_posts_are_partially_aggregated_before_single_shuffle(store, plan):
    _, before_shuffle = plan(aggregate_pages(store.read(LISTING_PAGES))).split(
        "Exchange"
    )
    assert (
        "partial_max_by(" in before_shuffle and before_shuffle.count("scan_pages(") == 1
    )


def test_vector_filter_is_pushed_down_and_json_is_parsed_once(spark, made_up_dir, plan):
    plan_text = plan(vectors.version_embeddings(spark, made_up_dir))
    assert "EqualTo(model_version,tfidf_svd_v2)" in plan_text
    assert plan_text.count("from_json(") == 1 and "Broadcast" not in plan_text


def test_texts_are_cleaned_once(spark, made_up_dir, plan):
    assert plan(posts.reclean_posts(spark, made_up_dir)).count("concat_ws(") == 1


def test_top_posts_are_limited_before_the_shuffle(spark, made_up_dir, plan):
    _, before_shuffle = plan(topics.recent_cluster_posts(spark, made_up_dir)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_only_small_scans_are_repartitioned(spark, plan):
    cores = spark.sparkContext.defaultParallelism
    assert shuffle_partitionings(plan(spread(spark.range(cores))))
    assert not shuffle_partitionings(plan(spread(spark.range(2 * cores))))


def test_broadcast_if_small_respects_row_threshold(spark, plan):
    df = spark.range(10_000)
    assert "Broadcast" in plan(df.join(broadcast_if_small(df, BROADCAST_ROWS), "id"))
    assert "Broadcast" not in plan(
        df.join(broadcast_if_small(df, BROADCAST_ROWS + 1), "id")
    )
