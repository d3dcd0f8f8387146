"""Tests for text input, result I/O, scratch storage and the table store."""

import gzip
import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketmine import (
    open_results,
    read_baskets,
    read_counts,
    read_lines,
    read_results,
    write_counts,
    write_results,
)
from basketmine.cli import main
from basketmine.sources import scratch, store
from basketmine.sources.publish import publish
from basketmine.sources.store import TableStore
from basketmine.sources.tables import require_schema
from basketmine.streaming.windows import WindowedTable
from tests.helpers import make_df, collect_as_dict, rows


def read_part_files(directory):
    return b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    ).decode()


def test_read_lines_handles_mixed_line_endings_and_replaces_invalid_bytes(
    spark, tmp_path
):
    # The invalid UTF-8 bytes are synthetic test data.
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbfa b\r\nc\rd\n\n\xff e")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"packed\n"))
    lines = [line for (line,) in rows(read_lines(spark, str(tmp_path)))]
    assert lines == ["", "a b", "c", "d", "packed", "\ufffd e"]


@pytest.mark.parametrize(
    ("content", "sep"), [("b a\ta\n\na  b\n", None), ("b; a;a;\n ; \na;b\n", ";")]
)
def test_read_baskets_keeps_blank_and_duplicate_lines(spark, tmp_path, content, sep):
    (tmp_path / "baskets.txt").write_text(content)
    baskets = collect_as_dict(read_baskets(spark, str(tmp_path / "baskets.txt"), sep))
    assert sorted(baskets.values()) == [(), ("a", "b"), ("a", "b")]


@pytest.mark.parametrize("single_file", [False, True])
def test_counts_are_unquoted_and_in_byte_order_across_files(
    spark, tmp_path, single_file
):
    tokens = ["10", "9", "NULL", "Z", 'a"b', "a,\\", "\xe9", "～", "\U0001f600"]
    counts_df = make_df(
        spark,
        [(token, 2**40) for token in reversed(tokens)],
        "token string, freq bigint",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        output_dir = write_counts(counts_df, str(tmp_path / "out"), single_file)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (len(list(Path(output_dir).glob("part-*"))) == 1) == single_file
    assert read_part_files(output_dir) == "".join(
        f"{token}\t{2**40}\n" for token in tokens
    )
    assert rows(read_counts(spark, output_dir)) == rows(counts_df)


def test_counts_round_trip_preserves_leading_bom_in_tokens(spark, tmp_path):
    counts_df = make_df(
        spark, [("\ufeffa", 1), ("\ufeffb", 2)], "token string, freq bigint"
    )
    assert rows(
        read_counts(spark, write_counts(counts_df, str(tmp_path / "out")))
    ) == rows(counts_df)


@pytest.mark.parametrize(
    ("format", "itemset"), [("parquet", ('a"', "b,c")), ("text", 'a" b,c')]
)
def test_results_round_trip(spark, tmp_path, format, itemset):
    result_df = make_df(
        spark,
        [(['a"', "b,c"], None, 1 / 3)],
        "itemset array<string>, freq bigint, support double",
    )
    path = str(tmp_path / "out")
    with open_results(spark, path).change() as result_store:
        write_results(result_store, "itemsets", result_df, format, sep=" ")
    assert rows(read_results(spark, path, "itemsets")) == [(itemset, None, 1 / 3)]
    with pytest.raises(FileExistsError):
        open_results(spark, path)


def test_text_output_rejects_values_containing_tabs(spark, tmp_path):
    result_df = make_df(spark, [(["a\tb"],)], "itemset array<string>")
    with pytest.raises(PySparkException, match="holds a tab"), TableStore(
        spark, str(tmp_path)
    ).change() as result_store:
        write_results(result_store, "itemsets", result_df, "text")


def test_interrupted_transaction_rolls_back_and_does_not_block_next_write(
    spark, tmp_path
):
    with TableStore(spark, str(tmp_path)).change() as table_store:
        table_store.replace("numbers", spark.range(1))
    with pytest.raises(InterruptedError), table_store.change():
        table_store.append("numbers", spark.range(5, 6))
        table_store.properties["note"] = "lost"
        raise InterruptedError
    for reader in (table_store, TableStore(spark, str(tmp_path))):
        assert (rows(reader.read("numbers")), reader.properties) == ([(0,)], {})
    with TableStore(spark, str(tmp_path)).change() as table_store:
        table_store.append("numbers", spark.range(7, 8))
    assert rows(TableStore(spark, str(tmp_path)).read("numbers")) == [(0,), (7,)]


def test_periodic_compaction_deletes_only_current_application_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_INCREMENTS", 5)
    with TableStore(spark, str(tmp_path / "elsewhere")).change() as previous_store:
        previous_store.replace("total", spark.range(100, 101))
    # Copy the store to simulate data written by another application.
    store_dir = shutil.copytree(tmp_path / "elsewhere", tmp_path / "tables")
    for _ in range(6):
        with TableStore(spark, str(store_dir)).change() as table_store:
            table_store.append(
                "total", spark.range(1, 2), lambda df: df.agg(F.sum("id").alias("id"))
            )
    assert rows(table_store.read("total")) == [(1,), (1,), (104,)]
    assert table_store.superseded() == [f"{store_dir}/v00000001"]


@pytest.mark.parametrize("max_increments", [2, 16])
def test_windowed_table_returns_latest_write_per_window(
    spark, tmp_path, monkeypatch, max_increments
):
    monkeypatch.setattr(store, "MAX_INCREMENTS", max_increments)
    for name, populated_range, windows in [
        ("old", (0, 3), range(3)),
        ("new", (2, 4), range(1, 4)),
    ]:
        names_df = spark.range(*populated_range).selectExpr(
            "id AS window", f"'{name}' AS name"
        )
        with TableStore(spark, str(tmp_path)).change() as table_store:
            WindowedTable(table_store, "names").write(names_df, windows)
    table = WindowedTable(TableStore(spark, str(tmp_path)), "names")
    assert rows(table.read()) == [(0, "old"), (2, "new"), (3, "new")] and rows(
        table.read([0, 1, 9])
    ) == [(0, "old")]


def test_publish_rejects_unmanaged_files(spark, tmp_path):
    publish(spark, str(tmp_path), {"numbers": spark.range(2)})
    (tmp_path / "numbers" / "part-9.txt").write_text("keep me")
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="part-9.txt"):
        publish(spark, str(tmp_path), {"numbers": spark.range(3)})
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_open_results_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        open_results(spark, str(tmp_path), overwrite=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialize_writes_once_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert scratch.materialize(materialized_df) is materialized_df
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(outer_df.limit(1))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert len(rows(outer_df)) == 3


def test_shuffle_cleanup_applies_only_within_context_manager(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }

    existing_files = list_shuffle_files()
    counts_df = spark.range(100).groupBy(expr("id % 2 AS parity")).count()
    with scratch.short_lived_shuffles(spark):
        materialized_df = scratch.materialize(counts_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert (
        collect_as_dict(materialized_df) == dict(counts_df.collect()) == {0: 50, 1: 50}
    )
    assert list_shuffle_files() - existing_files


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


@pytest.mark.parametrize(
    ("schema", "problem"),
    [("id bigint, sku string", "missing"), ("id int", "id is bigint")],
)
def test_require_schema_reports_missing_columns_and_type_mismatches(
    spark, schema, problem
):
    with pytest.raises(ValueError, match=problem):
        require_schema(spark.range(1), schema)


def test_appended_directories_are_retained_until_explicit_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_INCREMENTS", 2)
    table_store = TableStore(spark, f"{tmp_path}/tables")
    for i in range(3):
        with table_store.change():
            table_store.append("numbers", spark.range(i, i + 1))
    assert (
        len(table_store.folders("numbers")) == 3
        and main(["compact", str(tmp_path)]) == 0
    )
    compacted_store = TableStore(spark, table_store.path)
    assert len(compacted_store.folders("numbers")) == 1 and rows(
        compacted_store.read("numbers")
    ) == [(0,), (1,), (2,)]
