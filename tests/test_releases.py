"""Tests that a stage's tables are published atomically."""

import shutil
from pathlib import Path

import pytest

from hashmark import cli
from hashmark.plans.workspace import Workspace
from hashmark.sources.formats import write_parquet
from hashmark.sources.tables import read_table
from tests.support import to_sorted_rows


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_release_is_visible_only_after_commit_and_readable_once_superseded(
    spark, workspace, capsys
):
    with workspace.publishing("stage", run="first") as first:
        first_df = write_parquet(spark.range(1), first.features("table"))
        with pytest.raises(FileNotFoundError, match="'stage'"):
            workspace.published("stage")
    # Simulate the orphaned folder left by a killed run, which cannot clean up.
    orphaned_dir = Path(workspace.root, "stage", "000002-killed")
    orphaned_dir.mkdir()
    assert workspace.superseded() == []
    with workspace.publishing("stage", run="second") as second:
        write_parquet(spark.range(2), second.features("table"))
        assert workspace.published("stage") == first
    assert workspace.release("stage") == (
        2,
        second.root,
        {"run": "second"},
    ) and to_sorted_rows(first_df) == [(0,)]
    cli.main(["superseded", "--out", workspace.root])
    assert capsys.readouterr().out.split() == [first.root, str(orphaned_dir)]


def test_only_one_of_two_concurrent_runs_becomes_current(workspace):
    with workspace.publishing("stage") as first, workspace.publishing(
        "stage"
    ) as second:
        pass
    assert sorted(
        [workspace.published("stage").root, *workspace.superseded()]
    ) == sorted([first.root, second.root])


def test_only_the_publisher_can_discard_a_release(workspace):
    publisher = workspace.releases("stage")
    with publisher.drafting() as folder:
        pass
    workspace.releases("stage").discard_last()
    assert publisher.current().folder == folder
    publisher.discard_last()
    assert publisher.current() is None and not Path(folder).exists()


def publish_rows(workspace, n_rows):
    with workspace.publishing("predict", n_rows=n_rows) as release:
        write_parquet(workspace.spark.range(n_rows), release.predictions("table"))
    return release.root


def count_published_rows(workspace):
    return workspace.spark.read.parquet(
        workspace.published("predict").predictions("table")
    ).count()


def test_restore_makes_release_current_without_modifying_existing_files(
    workspace, capsys
):
    good_dir = publish_rows(workspace, 1)
    bad_dir = publish_rows(workspace, 2)
    snapshot = read_folder_contents(workspace.root)
    cli.main(["restore", "predict", "1", "--out", workspace.root])
    assert (
        good_dir in capsys.readouterr().out
        and snapshot.items() <= read_folder_contents(workspace.root).items()
    )
    assert (
        workspace.release("predict") == (3, good_dir, {"n_rows": 1})
        and count_published_rows(workspace) == 1
    )
    assert workspace.superseded() == [bad_dir]
    cli.main(["releases", "predict", "--out", workspace.root])
    assert capsys.readouterr().out.splitlines() == [
        f"1 {good_dir}",
        f"2 {bad_dir}",
        f"3 {good_dir}",
    ]


def test_restore_can_be_undone_repeated_and_followed_by_new_run(workspace):
    first = publish_rows(workspace, 1)
    second = publish_rows(workspace, 2)
    assert [
        workspace.releases("predict").restore(version).folder for version in (1, 2, 3)
    ] == [first, second, first]
    publish_rows(workspace, 3)
    assert count_published_rows(workspace) == 3 and len(workspace.superseded()) == 5


def test_workspace_copy_without_superseded_folders_is_readable_but_cannot_restore_them(
    spark, workspace, tmp_path
):
    for n_rows in (1, 2):
        publish_rows(workspace, n_rows)
    for version in (2, 1):
        workspace.releases("predict").restore(version)
    ignore_superseded = shutil.ignore_patterns(
        *(Path(folder).name for folder in workspace.superseded())
    )
    workspace_copy = Workspace(
        spark,
        str(
            shutil.copytree(workspace.root, tmp_path / "copy", ignore=ignore_superseded)
        ),
    )
    for version in (2, 3, 9):
        with pytest.raises(FileNotFoundError, match=f"finished release {version}"):
            workspace_copy.releases("predict").restore(version)
    assert (
        workspace_copy.published("predict").root.startswith(workspace_copy.root)
        and count_published_rows(workspace_copy) == 1
    )
