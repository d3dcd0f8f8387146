"""Tests for the jobs, run through the CLI where a command exists."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import basketmine
from basketmine import BasketInput, Threshold, read_counts, read_results
from basketmine.cli import main
from basketmine.jobs import mining
from basketmine.jobs.validation import validate_lines
from basketmine.jobs.word_count import recount_words
from basketmine.operators import validation
from basketmine.sources.tables import read_table
from tests.helpers import (
    EIGHT_BASKETS,
    make_arrow_table,
    brute_force_itemsets,
    collect_as_dict,
    measured_stages,
    rows,
)

TABLE_COLUMNS = ["--basket-col", "id", "--item-col", "sku"]


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns the exit code and the text in each output directory the command prints."""

    def run_command(*args):
        exit_code = main([str(arg) for arg in args])
        output_dirs = capsys.readouterr().out.splitlines()
        return exit_code, {
            Path(d).name: "".join(p.read_text() for p in sorted(Path(d).glob("*.txt")))
            for d in output_dirs
        }

    return run_command


def write_lines_table(path, baskets):
    lines = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, None]
    ]
    pq.write_table(make_arrow_table(lines, "id bigint, sku string"), path)
    return BasketInput(str(path), "id", "sku")


def test_word_count_writes_sorted_counts_to_new_directory(run, tmp_path):
    (tmp_path / "in.txt").write_text("this is this\n\nZ\n")
    assert run("word-count", tmp_path / "in.txt", tmp_path / "out") == (
        0,
        {"out": "Z\t1\nis\t1\nthis\t2\n"},
    )
    assert run("word-count", tmp_path / "in.txt", tmp_path / "out") == (1, {})
    assert run("word-count", tmp_path / "missing.txt", tmp_path / "other") == (1, {})


@pytest.mark.parametrize(
    "command",
    [
        "word-count in",
        "word-count in out extra",
        "analyze in out --min-confidence 0.5",
        "analyze in out --min-support 0.1 --min-count 2 --min-confidence 0.5",
        "analyze in out --min-support 0 --min-confidence 0.5",
        "analyze in out --min-count 2 --min-confidence 1.5",
        "mine in out --min-count 2 --basket-col id",
        "report no_such_report in out",
    ],
)
def test_usage_errors_exit_with_code_2(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_recount_replaces_previous_and_partial_results_only_on_success(
    spark, run, tmp_path
):
    source = tmp_path / "in.txt"
    results_dir = tmp_path / "results"
    source.write_text("old old")
    assert run("recount", source, "--results", results_dir, "--versions") == (
        0,
        {"counts": "old\t2\n"},
    )
    # Simulate partial output from an interrupted run.
    (results_dir / "v00000002" / "counts").mkdir(parents=True)
    (results_dir / "v00000002" / "counts" / "part-0.txt").write_text("stopped\t1\n")
    assert run(
        "recount", tmp_path / "missing.txt", "--results", results_dir, "--versions"
    ) == (1, {})
    assert collect_as_dict(read_counts(spark, str(results_dir))) == {"old": 2}
    source.write_text("new")
    for _ in range(2):
        assert run("recount", source, "--results", results_dir, "--versions") == (
            0,
            {"counts": "new\t1\n"},
        )
        assert collect_as_dict(read_counts(spark, str(results_dir))) == {"new": 1}


def test_in_place_recount_keeps_only_latest_counts(spark, tmp_path):
    source = tmp_path / "in.txt"
    results_dir = tmp_path / "results"

    def read_all_output():
        paths = (
            path for path in results_dir.rglob("*") if path.name != "_published.json"
        )
        return "".join(path.read_text() for path in paths if path.is_file())

    source.write_text("old old")
    recount_words(spark, str(source), str(results_dir), in_place=True)
    # Use a corrupt gzip file to simulate a mid-run failure.
    (tmp_path / "broken.gz").write_text("stopped")
    for bad_input in ("missing.txt", "broken.gz"):
        with pytest.raises(Exception, match=bad_input):
            recount_words(
                spark, str(tmp_path / bad_input), str(results_dir), in_place=True
            )
        assert read_all_output() == "old\t2\n"
    source.write_text("new")
    for _ in range(2):
        recount_words(spark, str(source), str(results_dir), in_place=True)
        assert read_all_output() == "new\t1\n"
        assert rows(spark.read.text(str(results_dir))) == [("new\t1",)]


def test_both_passes_finish_when_long_basket_is_only_locally_frequent(
    spark, run, tmp_path
):
    (tmp_path / "in.txt").write_text(
        "a b\n" * 20_000 + (" ".join(f"item{n}" for n in range(40)) + "\n") * 95
    )
    assert (
        run(
            "find-candidates",
            tmp_path / "in.txt",
            tmp_path / "first",
            "--min-support",
            0.005,
        )[0]
        == 0
    )
    assert rows(read_results(spark, str(tmp_path / "first"), "candidates")) == [
        (("a",),),
        (("a", "b"),),
        (("b",),),
    ]
    assert (
        run("mine", tmp_path / "in.txt", tmp_path / "both", "--min-support", 0.005)[0]
        == 0
    )
    result = collect_as_dict(
        read_results(spark, str(tmp_path / "both"), "itemsets"), "itemset", "freq"
    )
    assert result == {("a",): 20_000, ("a", "b"): 20_000, ("b",): 20_000}


def test_text_input_produces_text_output_with_items_unchanged(run, tmp_path):
    (tmp_path / "in.txt").write_text('a,b 12"\na,b 12"\n12"\n\n')
    command = [
        "analyze",
        tmp_path / "in.txt",
        tmp_path / "out",
        "--min-support",
        0.5,
        "--min-confidence",
    ]
    exit_code, outputs = run(*command, 1)
    assert exit_code == 0
    assert sorted(outputs["itemsets"].splitlines()) == [
        '12"\t3\t4\t0.75',
        '12" a,b\t2\t4\t0.5',
        "a,b\t2\t4\t0.5",
    ]
    assert outputs["rules"] == f'a,b\t12"\t2\t0.5\t1.0\t{4 / 3}\n'
    assert run(*command, 0.5) == (1, {})
    assert len(run(*command, 0.5, "--overwrite")[1]["rules"].splitlines()) == 2


@pytest.mark.parametrize("chunking", [[], ["--chunks", 2, "--chunk-by-id"]])
def test_mining_passes_and_rule_derivation_chain_via_persisted_output(
    spark, run, tmp_path, chunking
):
    table_path = write_lines_table(tmp_path / "lines.parquet", EIGHT_BASKETS).path
    candidates_dir, itemsets_dir, rules_dir = (
        tmp_path / name for name in ("first", "second", "third")
    )
    assert (
        run(
            "find-candidates",
            table_path,
            candidates_dir,
            "--min-count",
            3,
            *TABLE_COLUMNS,
            *chunking,
        )[0]
        == 0
    )
    assert (
        run(
            "evaluate-candidates",
            table_path,
            candidates_dir,
            itemsets_dir,
            "--min-count",
            3,
            *TABLE_COLUMNS,
        )[0]
        == 0
    )
    assert collect_as_dict(
        read_results(spark, str(itemsets_dir), "itemsets"), "itemset", "freq"
    ) == brute_force_itemsets(EIGHT_BASKETS, 3)
    assert (
        run("derive-rules", itemsets_dir, rules_dir, "--min-confidence", 0.75)[0] == 0
    )
    assert len(rows(read_results(spark, str(rules_dir), "rules"))) == 9


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    table_path = write_lines_table(tmp_path / "lines.parquet", EIGHT_BASKETS).path
    with pytest.raises(ValueError, match="product"):
        mining.run_analysis(
            spark,
            BasketInput(table_path, "id", "product"),
            str(tmp_path / "out"),
            Threshold(0.5),
            0.5,
        )
    assert not (tmp_path / "out").exists()


def test_restart_reuses_only_completed_passes_for_same_input_and_threshold(
    spark, tmp_path, monkeypatch
):
    source = write_lines_table(tmp_path / "lines.parquet", EIGHT_BASKETS)
    output = str(tmp_path / "out")

    def mine(min_count, **kwargs):
        return mining.run_both_passes(
            spark, source, output, Threshold(min_count=min_count), **kwargs
        )

    def write_then_interrupt(store, name, result):
        store.replace(name, result)
        raise InterruptedError

    for expected_steps in (["candidates"], ["itemsets"]):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(mining, "write_results", write_then_interrupt)
            mine(3)
        assert (
            mine(3, stop_after_first=expected_steps == ["candidates"]) == expected_steps
        )
    assert mine(3) == []
    assert collect_as_dict(
        read_results(spark, output, "itemsets"), "itemset", "freq"
    ) == brute_force_itemsets(EIGHT_BASKETS, 3)

    assert mine(2, stop_after_first=True) == ["candidates"]
    with pytest.raises(FileNotFoundError):
        read_results(spark, output, "itemsets")
    updated_baskets = [basket.upper() for basket in EIGHT_BASKETS]
    write_lines_table(tmp_path / "lines.parquet", updated_baskets)
    assert mine(2) == ["candidates", "itemsets"]
    assert collect_as_dict(
        read_results(spark, output, "itemsets"), "itemset", "freq"
    ) == brute_force_itemsets(updated_baskets, 2)


def test_validation_accounts_for_every_row(spark, odd_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(validation, "_COPIES_PER_TASK", 7)
    lines, receipts, products = (
        read_table(spark, odd_tables, t)
        for t in ("receipt_lines", "receipts", "products")
    )
    validate_lines(lines, receipts, products, str(tmp_path / "out"))
    valid_df, quarantine_df = (
        read_results(spark, str(tmp_path / "out"), name)
        for name in ("ok", "quarantine")
    )
    assert rows(valid_df.unionByName(quarantine_df.drop("verdict"))) == rows(lines)
    with pytest.raises(ValueError, match="quantity is bigint"):
        validate_lines(
            lines.withColumn("quantity", lines.receipt_id),
            receipts,
            products,
            str(tmp_path / "other"),
        )


def test_report_is_written_as_parquet(spark, run, odd_tables, tmp_path):
    assert run("report", "basket_size_profile", odd_tables, tmp_path / "out")[0] == 0
    assert max(rows(spark.read.parquet(str(tmp_path / "out"))))[-1] == 1


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("merge-text text_lines OUT --delivery first", "first_month"),
        (
            "merge-baskets carts OUT --delivery first --min-support 0.1 --basket-col cart_id --item-col skus",
            "itemset",
        ),
        ("merge-changes cart_changes OUT --carts carts", "change_id"),
        ("stream-baskets receipts receipt_lines OUT", "n_lines"),
        ("stream-watched carts watch_sets OUT", "order_day"),
        ("stream-rules carts OUT --min-support 0.05 --min-confidence 0.5", "lift"),
        ("stream-sliding-pairs carts OUT --min-count 3", "window_start"),
        (
            "stream-decayed-pairs carts OUT --min-support 0.05 --half-life-days 30",
            "decayed_support",
        ),
        ("stream-heavy-pairs carts OUT --min-support 0.05 --error 0.01", "est_freq"),
        ("stream-amended-pairs carts cart_changes OUT --min-count 3", "support"),
        ("stream-offers carts OUT --rules RULES", "confidence"),
    ],
)
def test_incremental_jobs_run_and_export_results(
    spark, run, odd_tables, tmp_path, command, column
):
    paths = {"OUT": tmp_path / "out", "RULES": tmp_path / "rules"}
    for table_path in Path(odd_tables).iterdir():
        paths[table_path.stem] = tmp_path / table_path.stem
        paths[table_path.stem].mkdir()
        shutil.copy(table_path, paths[table_path.stem])
    if "RULES" in command:
        carts = BasketInput(str(paths["carts"]), "cart_id", "skus")
        mining.run_analysis(spark, carts, str(paths["RULES"]), Threshold(0.05), 0.5)
    assert (
        run(
            *(paths.get(arg, arg) for arg in command.split()),
            "--export",
            tmp_path / "export",
        )[0]
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "export")).dropna(subset=column).count() > 0
    )


def test_mining_works_when_workers_cannot_import_package(tmp_path):
    (tmp_path / "in.txt").write_text("a b\na b\nc\n")
    launcher = "import sys; sys.path.append(sys.argv.pop(1)); from basketmine.cli import main; sys.exit(main())"
    command = [
        sys.executable,
        "-c",
        launcher,
        str(Path(basketmine.__file__).parent.parent),
    ]
    command += ["analyze", "in.txt", "out", "--min-count", "2", "--min-confidence", "1"]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr
    assert result.stdout.split() == ["out/v00000001/itemsets", "out/v00000001/rules"]


def test_validation_keeps_task_size_bounded_on_large_input(
    spark, tmp_path, small_tasks
):
    columns = [
        "'a' sku",
        "1 quantity",
        "1 amount_cents",
        "timestamp_seconds(id) sent_at",
    ]
    lines = spark.range(24_000).selectExpr(
        "nullif(id div 4, 0) receipt_id", "int(id % 4) line_no", *columns
    )
    receipts = spark.range(5_990).toDF("receipt_id")
    products = lines.select("sku").limit(1)
    with measured_stages(spark) as stages:
        summary = rows(validate_lines(lines, receipts, products, str(tmp_path / "out")))
    assert summary == [("no_header", 44, 10), ("ok", 23_956, 5_989)]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 4_000
    )
