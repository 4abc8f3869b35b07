"""Test that the store publishes atomically and never loses published data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.checks import assert_same_rows
from topicloom.errors import InvalidTableError, ConcurrentUpdateError, TopicloomError
from topicloom.operators.text_models import filter_by_version
from topicloom.sources import store as store_module
from topicloom.sources.files import HadoopFileSystem
from topicloom.sources.scratch import Staging, get_shared_dir, stage_to_parquet
from topicloom.sources.tables import POSTS, TableSpec

SCORES = TableSpec(
    "scores",
    "model_version string, id int, score int",
    ("id",),
    derived=True,
    ranged_by="id",
)
OTHER = TableSpec("other", SCORES.schema, SCORES.key, derived=True)


@pytest.fixture
def scores(spark):
    return lambda *rows: spark.createDataFrame(rows, SCORES.schema).coalesce(1)


def test_unwritten_tables_fall_back_to_inputs_or_empty(store):
    assert_same_rows(store.read(POSTS), store.inputs.read(POSTS))
    assert store.read(SCORES).collect() == []
    assert not Path(store.root).exists()


def test_tables_publish_atomically_and_old_releases_stay_readable(store, scores):
    with store.update() as draft:
        draft.replace(SCORES, scores(("a", 1, 1)))
    previous_release = store.latest()
    with store.update() as draft:
        draft.replace(SCORES, scores(("a", 1, 2)))
        draft.replace(OTHER, draft.read(SCORES))
        assert store.latest() == previous_release
    assert_same_rows(store.read(OTHER), scores(("a", 1, 2)))
    assert_same_rows(previous_release.read(SCORES), scores(("a", 1, 1)))


def test_failed_update_publishes_nothing(store, scores):
    with pytest.raises(
        InvalidTableError, match="lacks the column.*score"
    ), store.update() as draft:
        draft.replace(SCORES, scores(("a", 1, 1)))
        draft.replace(OTHER, scores(("a", 1, 1)).drop("score"))
    assert store.latest().tables == {}


def test_concurrent_updates_conflict_only_on_the_same_table(store, scores):
    with store.update() as outer_draft:
        outer_draft.replace(SCORES, scores(("a", 1, 1)))
        with store.update() as inner_draft:
            inner_draft.replace(OTHER, scores(("a", 1, 2)))
    assert store.latest().tables.keys() == {"scores", "other"}

    with pytest.raises(
        ConcurrentUpdateError, match="scores"
    ), store.update() as outer_draft:
        outer_draft.replace(SCORES, scores(("a", 1, 3)))
        with store.update() as inner_draft:
            inner_draft.replace(SCORES, scores(("a", 1, 4)))
    assert_same_rows(store.read(SCORES), scores(("a", 1, 4)))


def test_concurrent_writers_each_publish_a_release(store):
    def publish_note(number: int) -> None:
        with store.update() as draft:
            draft.notes[str(number)] = number

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(publish_note, range(19)))
    assert store.latest().number == len(store.latest().notes) == 19


def test_upsert_rewrites_only_affected_ranges_up_to_limit(store, scores, monkeypatch):
    monkeypatch.setattr(store_module, "RANGE_BITS", 2)
    monkeypatch.setattr(store_module, "MAX_RANGES", 3)
    expected, rewritten, previous_ranges = {}, [], {}
    for step, ids in enumerate([range(-4, 16), [3, 4], [-1, 4, 20], [], [1, 5, 9, 13]]):
        rows = [("a", row_id, step if step % 2 else None) for row_id in ids]
        with store.update() as draft:
            draft.upsert(SCORES, scores(*rows))
        expected |= {row[1]: row for row in rows}
        ranges = draft.tables["scores"].ranges
        rewritten.append(
            {range_id for range_id, _ in ranges.items() - previous_ranges.items()}
        )
        previous_ranges = ranges
        assert_same_rows(store.read(SCORES), scores(*expected.values()))
    assert (
        rewritten == [set(), {"0", "1"}, {"-1", "1", "5"}, set(), set()]
        and not previous_ranges
    )


def test_staging_cleans_up_only_its_own_tables_on_failure(spark, scores):
    external_df = stage_to_parquet(scores(("a", 1, 1)))
    with pytest.raises(OSError, match="made-up"), Staging() as staging:
        (staged_path,) = staging.table(external_df).inputFiles()
        staging.free(external_df)
        raise OSError("made-up failure")
    assert (
        not HadoopFileSystem(spark, staged_path).exists(staged_path)
        and external_df.count() == 1
    )


def test_replace_version_preserves_other_versions_and_reads_prune_files(store, scores):
    with store.update() as draft:
        draft.replace(SCORES, scores(("a", 1, 1), ("b", 2, 1), ("", 3, 1)))
        draft.upsert(SCORES, scores(("a", 4, 1)))
        draft.replace_version(SCORES, "a", scores(("a", 5, 2)))
        draft.replace_version(SCORES, "c/1", scores(("c/1", 6, 2)))
    expected_df = scores(("b", 2, 1), ("", 3, 1), ("a", 5, 2), ("c/1", 6, 2))
    assert_same_rows(store.read(SCORES), expected_df)
    assert len(filter_by_version(store.read(SCORES), "a").inputFiles()) == 1


def test_superseded_lists_only_directories_unreferenced_by_retained_releases(
    store, scores
):
    with store.update() as first_draft:
        first_draft.replace(SCORES, scores(("a", 1, 1)))
        first_draft.replace(OTHER, scores(("a", 1, 1)))
    with store.update() as second_draft:
        second_draft.replace(SCORES, scores(("a", 1, 2)))
        second_draft.upsert(OTHER, scores(("a", 2, 2)))
    assert store.superseded(keep=1) == [
        f"{store.root}/{first_draft.tables['scores'].whole}"
    ]
    assert store.superseded(keep=2) == store.superseded(keep=9) == []
    assert_same_rows(store.release(1).read(SCORES), scores(("a", 1, 1)))
    with pytest.raises(TopicloomError, match="must be kept"):
        store.superseded(keep=0)


def test_shared_dir_requires_checkpoint_dir_on_a_cluster():
    def make_fake_session(conf: dict, checkpoint_dirs: list) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    with pytest.raises(TopicloomError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}, []))
    checkpoint_dirs = []
    assert (
        get_shared_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:/x"}, checkpoint_dirs)
        )
        == "hdfs:/x"
    )
    assert checkpoint_dirs == ["hdfs:/x"]
