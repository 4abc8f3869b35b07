"""Test that jobs limit the data they stage, shuffle and send to Python workers."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests import made_up
from tests.checks import assert_same_rows, collect_rows
from topicloom.operators import neighbours, scaling, search
from topicloom.operators.matrices import to_list_array
from topicloom.operators.text_models import InlineModel, JoinedModel, Vocabulary
from topicloom.plans import embedding, ingest
from topicloom.queries import clusters, crawls, questions, vectors
from topicloom.queries.inputs import Archive
from topicloom.sources.scratch import Staging
from topicloom.sources.tables import LISTING_PAGES, POST_EMBEDDINGS
from topicloom.streaming.runner import FileStreamSource


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df) -> set[str]:
    """Return the names of all shuffled columns in a plan that has not been executed yet."""
    stack = [df._jdf.queryExecution().executedPlan()]
    names = set()
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            names.update(node.schema().fieldNames())
        stack += map(node.children().apply, range(node.children().size()))
    return names


def total_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return (
        context.statusStore()
        .executorSummary(context.env().executorId())
        .totalShuffleWrite()
    )


@pytest.fixture
def written(monkeypatch):
    """Record the columns and compression codecs of each subsequent Parquet write."""
    tables = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        original_write(writer, path, **options)
        files = Path(path.removeprefix("file:")).rglob("*.parquet")
        # Sparse vectors hold only a few term weights, so record them as "weights"
        # regardless of column name.
        columns = [
            "weights" if "term_id" in dtype else name
            for name, dtype in writer._df.dtypes
        ]
        tables.append((columns, {file.suffixes[-2] for file in files}))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return tables


def get_compression_codecs(written: list, column: str) -> set[str]:
    """Return the codecs of written tables containing the column, or an empty set if none do."""
    return {
        codec for columns, codecs in written if column in columns for codec in codecs
    }


def make_page_feed(directory: Path, n_pages: int) -> FileStreamSource:
    # These listing pages are synthetic test data.
    for i in range(n_pages):
        html = made_up.make_entry_html(f"new{i}", "ab1")
        page = {"fetch_seq": i, "run_id": 1, "board": "a", "status": 200, "html": html}
        made_up.write_rows(directory / f"{i}.parquet", LISTING_PAGES, [page])
    return FileStreamSource(str(directory), files_per_batch=1)


@pytest.mark.parametrize(
    "query",
    [
        clusters.refresh_topics,
        crawls.ingest_runs,
        crawls.resolve_post_url,
        crawls.ingest_listings,
        crawls.listing_entries,
        crawls.listing_posts,
    ],
)
def test_page_parsing_uses_non_arrow_udf(spark, made_up_dir, monkeypatch, query):
    def stop_at_scan(df):
        if scans := re.findall(r"(\w+) \[scan_pages\(", get_physical_plan(df)):
            raise InterruptedError(*scans)
        return df

    monkeypatch.setattr(ingest, "checkpoint", stop_at_scan)
    monkeypatch.setattr(Staging, "table", lambda _, df: stop_at_scan(df))
    with pytest.raises(InterruptedError, match="^BatchEvalPython$"):
        stop_at_scan(query(spark, made_up_dir))


@pytest.mark.usefixtures("many_partitions")
def test_update_result_does_not_shuffle_vectors(spark, made_up_dir, written):
    assert "vector" not in shuffled_columns(
        clusters.update_changed_posts(spark, made_up_dir)
    )
    assert sum("vector" in columns for columns, _ in written) == 1


def test_update_result_scans_staged_posts_once(spark, made_up_dir):
    plan = get_physical_plan(clusters.update_changed_posts(spark, made_up_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*action#", plan)) == 1


def test_refresh_from_crawls_stages_zstd_posts_without_vectors(
    spark, made_up_dir, written
):
    clusters.refresh_from_crawls(spark, made_up_dir)
    assert get_compression_codecs(
        written, "vector"
    ) == set() and get_compression_codecs(written, "clean_text") == {".zstd"}


@pytest.fixture
def most_matches(monkeypatch):
    """Record the maximum number of candidate matches per query for each subsequent search."""
    max_counts = []
    original_compare = neighbours._compare_in_tiles

    def record_max_matches(*args):
        matches_df = original_compare(*args)
        max_counts.append(
            max(row["count"] for row in matches_df.groupBy("key").count().collect())
        )
        return matches_df

    monkeypatch.setattr(neighbours, "_compare_in_tiles", record_max_matches)
    return max_counts


def test_posts_are_shuffled_once_per_cell_group_and_tile_size_does_not_affect_results(
    spark, most_matches
):
    matrix = np.random.default_rng(0).normal(size=(90, 12))
    df = scaling.create_local_dataframe(
        spark, id=np.arange(len(matrix)), vector=to_list_array(matrix)
    )
    single_tile_df, multi_tile_df = (
        neighbours.find_related_posts(df, 5, neighbours.SearchSettings(tile=tile_size))
        for tile_size in (90, 4)
    )
    assert_same_rows(single_tile_df, multi_tile_df)
    assert most_matches[0] == 6 < most_matches[1]


@pytest.mark.usefixtures("many_partitions")
def test_upserted_vectors_are_neither_staged_nor_shuffled(spark, made_up_dir, written):
    result = vectors.upsert_embeddings(spark, made_up_dir)
    assert not shuffled_columns(result) & {"vector", "vector_json"}
    assert get_compression_codecs(written, "vector") == set()


def test_questions_are_shuffled_once_per_cell_group(spark, made_up_dir, most_matches):
    questions.search_posts_approx(spark, made_up_dir)
    assert most_matches == [5]


def test_search_shuffles_fewer_bytes_than_one_vector_per_question(spark):
    rng = np.random.default_rng(0)
    n_questions = 1000
    dim = 256
    terms = [f"w{i}" for i in range(200)]
    model = InlineModel(
        Vocabulary(pa.array(terms), np.ones(200)), rng.normal(size=(200, dim))
    )
    texts = [" ".join(words) for words in rng.choice(terms, (n_questions, 3))]
    questions_df = scaling.create_local_dataframe(
        spark, query_id=np.arange(n_questions), text=texts
    )
    candidates_df = scaling.create_local_dataframe(
        spark, id=np.arange(50), vector=to_list_array(model.loadings[:50])
    )

    bytes_before = total_shuffle_write_bytes(spark)
    assert (
        len(
            collect_rows(
                search.search_posts_approximate(questions_df, model, candidates_df, 5)
            )
        )
        == 5 * n_questions
    )
    assert 0 < total_shuffle_write_bytes(spark) - bytes_before < n_questions * dim * 8


def test_search_results_match_for_sparse_weights_and_dense_vectors(spark, made_up_dir):
    archive = Archive.at(spark, made_up_dir)
    questions_df = archive.questions()
    model = archive.model()
    candidates_df = archive.vectors()
    sparse_result, dense_result = (
        search.search_posts_approximate(questions_df, search_model, candidates_df, 5)
        for search_model in (model, JoinedModel(model.to_frame(spark), model.dim))
    )
    assert_same_rows(sparse_result, dense_result)
    assert search.search_posts_approximate(
        questions_df.limit(0), model, candidates_df, 5
    ).isEmpty()


def test_fit_writes_weights_and_json_without_duplicating_vectors(store, written):
    embedded_count = embedding.embed_posts(store, dim=8).rows.count()
    assert store.read(POST_EMBEDDINGS).filter("dim = 8").count() == embedded_count
    assert get_compression_codecs(written, "vector") == set()
    assert (
        get_compression_codecs(written, "weights")
        == get_compression_codecs(written, "vector_json")
        == {".zstd"}
    )
