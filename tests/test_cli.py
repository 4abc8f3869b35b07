"""Test CLI argument parsing and job dispatch."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests import made_up
from topicloom import cli
from topicloom.settings import SiteSettings, TopicSettings, VocabularyRule
from topicloom.sources.database import DatabaseTables
from topicloom.sources.tables import POSTS
from topicloom.streaming.runner import FileStreamSource


def arguments(command_line: str) -> dict:
    options = cli.build_parser().parse_args(command_line.split())
    return options.arguments(options)


@pytest.fixture
def run(spark, store, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *argv: cli.main(
        [*argv, "--input", store.inputs.folder, "--store", store.root]
    )


@pytest.mark.parametrize("command", [*cli.COMMANDS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--input" in capsys.readouterr().out


def test_options_populate_nested_settings():
    parsed = arguments(
        "serve --store s --pages-folder p --pages-files-per-batch 3 --questions-folder q"
        " --k 12 --max-terms 100 --mask-salt pepper"
    )
    assert parsed == {
        "pages": FileStreamSource("p", files_per_batch=3),
        "questions": FileStreamSource("q"),
        "settings": TopicSettings(k=12, vocabulary=VocabularyRule(max_terms=100)),
        "site": replace(SiteSettings(), mask_salt="pepper"),
        "retry_seconds": 60,
        "max_delay": None,
    }


def test_job_specific_defaults_are_preserved():
    assert arguments("documents --store s")["settings"].k == 12


def test_job_prints_report_and_writes_result(run, spark, tmp_path, capsys):
    posts = [{"id": 1, "post_id": "a", "board": "b", "title": "<i>x</i> y"}]
    input_path = made_up.write_rows(tmp_path / "elsewhere.parquet", POSTS, posts)
    result_path = str(tmp_path / "result")
    assert run("backfill", "--table", "posts", input_path, "--result", result_path) == 0
    assert json.loads(capsys.readouterr().out)["backfilled"] == 1
    assert [row.clean_text for row in spark.read.parquet(result_path).collect()] == [
        "x y"
    ]


def test_superseded_directories_are_listed_but_not_deleted(run, store, capsys):
    assert run("keywords") == run("keywords") == 0
    capsys.readouterr()
    assert run("superseded", "--keep-releases", "1") == 0
    (superseded_dir,) = capsys.readouterr().out.split()
    assert superseded_dir.endswith(store.release(1).tables["cluster_topics"].whole)
    assert Path(superseded_dir).is_dir()


def test_ask_prints_topic_keywords(run, capsys):
    assert run("ask", "--text", "ab3 ab4") == 0
    assert "ab0, ab1" in capsys.readouterr().out


def test_unknown_model_fails_with_clear_error(run, capsys):
    assert run("ask", "--text", "ab3", "--model-version", "missing") == 1
    assert "no model is saved under the version 'missing'" in capsys.readouterr().err


def test_missing_table_or_column_fails_with_clear_error(run, store, tmp_path, capsys):
    posts_path = str(tmp_path / "narrow")
    assert run("backfill", "--table", "posts", posts_path) == 1
    assert "table posts cannot be read" in capsys.readouterr().err
    store.read(POSTS).drop("body").write.parquet(posts_path)
    assert run("backfill", "--table", "posts", posts_path) == 1
    assert "table posts lacks the column(s) body" in capsys.readouterr().err
    assert store.latest().number == 0


def test_database_credentials_are_read_from_environment(monkeypatch):
    # The URL and password are dummy test values.
    url = "jdbc:mysql://db.example/forum"
    monkeypatch.delenv("TOPICLOOM_DB_USER", raising=False)
    monkeypatch.setenv("TOPICLOOM_DB_PASSWORD", "made-up")
    command_line = f"import-tables --store s --database {url} --table posts threads --column forum board"
    assert cli.open_inputs(
        None, cli.build_parser().parse_args(command_line.split())
    ) == DatabaseTables(
        None, url, {"password": "made-up"}, {"posts": "threads"}, {"forum": "board"}
    )
