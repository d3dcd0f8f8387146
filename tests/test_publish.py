"""Test overwriting published results across processes and recovering from a crash at any point."""

import itertools
import json
import os
import shutil
import signal
import subprocess
import sys
from pathlib import Path

import pytest

import basketmine
from basketmine import Threshold
from basketmine.cli import main
from basketmine.jobs.mining import publish_analysis
from basketmine.sources import files
from basketmine.sources.publish import finish_publishing, publish, superseded
from tests.helpers import EIGHT_BASKETS, brute_force_itemsets, collect_as_dict
from tests.test_jobs import write_lines_table

# Runs the CLI, killing the process and its JVM just before the new rules are moved into place.
CRASH_SCRIPT = """
import os, signal, sys
from basketmine.cli import main
from basketmine.sources import files
move = files.move
files.move = lambda *args: os.killpg(0, signal.SIGKILL) if args[2] == "results/rules" else move(*args)
sys.exit(main())
"""


def read_lines_recursive(root):
    """Return sorted ``(relative directory, line)`` pairs for all data files under ``root``."""
    contents = {
        path: path.read_text().splitlines()
        for path in Path(root).rglob("[!._]*")
        if path.is_file()
    }
    return sorted(
        (str(path.parent.relative_to(root)), line)
        for path, lines in contents.items()
        for line in lines
    )


def publish_word(spark, output_dir, word, names=("left", "right")):
    publish(
        spark,
        str(output_dir),
        dict.fromkeys(names, spark.sql(f"SELECT '{word}'")),
        "text",
    )


def test_publish_after_killed_process_leaves_only_latest_results(tmp_path):
    (tmp_path / "in.txt").write_text("a b\na b\na\nc\n")
    env = os.environ | {
        "PYTHONPATH": str(Path(basketmine.__file__).parent.parent),
        "TMPDIR": str(tmp_path),
    }

    def run_publish(python_args, min_count):
        command = [
            sys.executable,
            *python_args,
            "publish",
            "in.txt",
            "--min-count",
            min_count,
            "--min-confidence",
            "1",
        ]
        run_kwargs = {
            "cwd": tmp_path,
            "env": env,
            "capture_output": True,
            "start_new_session": True,
        }
        return subprocess.run(command, **run_kwargs, timeout=300).returncode

    assert (
        run_publish(["-m", "basketmine"], "1") == 0
        and len(read_lines_recursive(tmp_path / "results")) == 5
    )
    assert (
        run_publish(["-c", CRASH_SCRIPT], "3") == -signal.SIGKILL
        and not (tmp_path / "results" / "_SUCCESS").exists()
    )
    assert (
        run_publish(["-m", "basketmine"], "2") == 0
        and (tmp_path / "results" / "_SUCCESS").exists()
    )
    itemsets = [
        ("itemsets", line)
        for line in ("a\t3\t4\t0.75", "a b\t2\t4\t0.5", "b\t2\t4\t0.5")
    ]
    assert read_lines_recursive(tmp_path / "results") == [
        *itemsets,
        ("rules", f"b\ta\t2\t0.5\t1.0\t{4 / 3}"),
    ]
    assert len(read_lines_recursive(tmp_path / "results.history")) == 5 + 1


@pytest.mark.parametrize("n_moves", range(8))
def test_interrupted_swap_never_mixes_versions_and_is_recoverable(
    spark, tmp_path, monkeypatch, n_moves
):
    output_dir = tmp_path / "results"
    original_move = files.move
    move_counter = itertools.count()
    publish_word(spark, output_dir, "old")
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(
            files,
            "move",
            lambda *args: (
                original_move(*args) if next(move_counter) < n_moves else sys.exit()
            ),
        )
        publish_word(spark, output_dir, "new")
    assert len({word for _, word in read_lines_recursive(output_dir)}) <= 1 and (
        output_dir / "_SUCCESS"
    ).exists() == (n_moves == 0)
    assert main(["recover", str(output_dir)]) == 0
    assert (
        read_lines_recursive(output_dir) == [("left", "new"), ("right", "new")]
        and (output_dir / "_SUCCESS").exists()
    )
    (archived_run,) = superseded(spark, str(output_dir))
    assert read_lines_recursive(archived_run.removeprefix("file:")) == [
        ("left", "old"),
        ("right", "old"),
    ]


def test_partial_write_is_never_published_and_history_can_be_deleted(spark, tmp_path):
    output_dir = tmp_path / "results"
    publish_word(spark, output_dir, "old")
    # Simulate the partial output of a process killed mid-write.
    (tmp_path / "results.history" / "run-killed" / "left").mkdir(parents=True)
    (tmp_path / "results.history" / "run-killed" / "left" / "part-0.txt").write_text(
        "half\n"
    )
    finish_publishing(spark, str(output_dir))
    assert read_lines_recursive(output_dir) == [("left", "old"), ("right", "old")]
    assert [Path(run).name for run in superseded(spark, str(output_dir))] == [
        "run-killed"
    ]
    dir_without_history = shutil.copytree(output_dir, tmp_path / "copy")
    publish_word(spark, dir_without_history, "new", names=[""])
    assert read_lines_recursive(dir_without_history) == [(".", "new")]


def test_publish_rejects_modified_files_and_manifest_path_traversal(spark, tmp_path):
    output_dir = tmp_path / "results"
    publish_word(spark, output_dir, "old")
    next(output_dir.glob("left/part-*")).write_text("edited by hand\n")
    with pytest.raises(FileExistsError, match="left/part-"):
        publish_word(spark, output_dir, "new")
    # Simulate a manifest that points outside the output directory.
    (output_dir / "_published.json").write_text(
        json.dumps({"run": "run-1", "entries": [".."], "sizes": {}})
    )
    with pytest.raises(ValueError, match="outside"):
        publish_word(spark, output_dir, "new")
    assert read_lines_recursive(output_dir) == [
        ("left", "edited by hand"),
        ("right", "old"),
    ]


def test_cli_fails_on_missing_input_without_modifying_results(spark, tmp_path):
    source = tmp_path / "in.txt"
    missing_path = str(tmp_path / "missing.txt")
    output_dir = str(tmp_path / "results")
    for text in ("old old", "new"):
        source.write_text(text)
        assert main(["recount", str(source), "--results", output_dir]) == 0
    assert main(["recount", missing_path, "--results", output_dir]) == 1
    assert (
        main(
            [
                "publish",
                missing_path,
                output_dir,
                "--min-count",
                "1",
                "--min-confidence",
                "1",
            ]
        )
        == 1
    )
    assert (
        main(["recount", str(source), "--results", str(source)]) == 1
        and source.read_text() == "new"
    )
    assert read_lines_recursive(output_dir) == [(".", "new\t1")]


def test_table_results_are_published_as_plain_parquet(spark, tmp_path):
    source = write_lines_table(tmp_path / "lines.parquet", EIGHT_BASKETS)
    for min_count in (2, 3):
        itemsets_path, rules_path = publish_analysis(
            spark, source, str(tmp_path / "out"), Threshold(min_count=min_count), 0.75
        )
    assert collect_as_dict(
        spark.read.parquet(itemsets_path), "itemset", "freq"
    ) == brute_force_itemsets(EIGHT_BASKETS, 3)
    assert spark.read.parquet(rules_path).count() == 9
