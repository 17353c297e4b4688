from __future__ import annotations

from types import SimpleNamespace

import pytest

from wattshed.session import configure, run_concurrently
from wattshed.sources.storage import (
    Location,
    materialize,
    read_json,
    scratch_folder,
    shared_folder,
    write_json,
    write_once,
)


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_configured_checkpoint_dir_on_cluster():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert str(shared_folder(session)) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_materialize_writes_files_to_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        shared_folder(spark).contains(Location(spark, file)) for file in files
    )


def test_scratch_folder_is_deleted_only_on_success_and_preserves_siblings(home):
    (home / "neighbour").write_text("keep me")
    with scratch_folder(home) as succeeded_dir:
        (succeeded_dir / "file").write_text("x")
    with pytest.raises(KeyError), scratch_folder(home) as failed_dir:
        raise KeyError
    assert not succeeded_dir.exists()
    assert failed_dir.exists() and (home / "neighbour").read_text() == "keep me"


def test_write_once_is_atomic_and_never_overwrites(home):
    def fail_mid_write(folder):
        (folder / "half").write_text("x")
        raise KeyError

    with pytest.raises(KeyError):
        write_once(home / "new/target", fail_mid_write)
    for name in ("first", "second"):
        write_once(
            home / "new/target",
            lambda folder, name=name: (folder / name).write_text("x"),
        )
    assert (home / "new/target").children() == ["first"]


def test_read_json_falls_back_to_previous_content_after_partial_write(home):
    file = home / "state.json"
    assert read_json(file) is None
    write_json(file, {"steps": {"ü": 1}})
    file.write_text('{\n  "steps": {\n    "x": 2\n  }')
    assert read_json(file) == {"steps": {"ü": 1}}


def test_children_lists_hidden_and_special_character_names(home, tmp_path):
    assert home.children() == (home / "missing").children() == []
    names = ["_hidden", "a, b", "line\nbreak", "ü 100%"]
    for name in names:
        (tmp_path / name).mkdir()
    assert home.children() == names


def test_contains_matches_whole_path_segments(home):
    assert (home / "a").contains(home / "a/b")
    assert not (home / "a").contains(home / "ab")


def test_configure_preserves_user_settings(spark):
    session = spark.newSession()
    key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(key, "INT96")
    assert configure(session).conf.get(key) == "INT96"
    assert configure(spark.newSession()).conf.get(key) == "TIMESTAMP_MICROS"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
