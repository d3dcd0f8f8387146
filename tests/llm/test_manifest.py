"""Test manifests, Merkle proofs and ranks against a sort-based pure Python reference."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from basketmine.llm import bitmap_rank
from basketmine.llm.commands import main
from basketmine.llm.manifest import (
    LEAF_COLUMNS,
    build_manifest,
    diff_against_manifest,
    build_proofs,
    read_manifest,
    write_manifest,
)
from basketmine.llm.queries import manifest_report
from basketmine.sources.scratch import materialize
from basketmine.sources.tables import read_table
from tests.helpers import make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
EXTREME_IDS = [-(1 << 63), -65, -64, -1, 0, 63, 64, 4095, 4096, (1 << 63) - 1]


def digest(text):
    return sha256(text.encode()).hexdigest()


def brute_force_leaf_hash(row):
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def brute_force_merkle_tree(nodes):
    """Return the Merkle root and each leaf's proof path of (left, right) sibling hashes per level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // span
            start = node_index - node_index % 16
            path.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + 16]),
                )
            )
        nodes, span = [
            digest("".join(nodes[start : start + 16]))
            for start in range(0, len(nodes), 16)
        ], span * 16
    return nodes[0], paths


def brute_report(original_rows, copied_rows):
    by_source = defaultdict(list)
    for row, copied_row in zip(original_rows, copied_rows):
        by_source[row[1]].append(
            (
                row[0] is not None,
                row[0],
                brute_force_leaf_hash(row),
                brute_force_leaf_hash(copied_row),
            )
        )
    sources = [
        sorted(by_source[name])
        for name in sorted(by_source, key=lambda name: (name is not None, name))
    ]
    trees = [
        brute_force_merkle_tree([leaf_hash for _, _, leaf_hash, _ in leaves])
        for leaves in sources
    ]
    root, upper_paths = brute_force_merkle_tree([subroot for subroot, _ in trees])
    report = Counter()
    for leaves, (subroot, paths), upper_path in zip(sources, trees, upper_paths):
        for (_, doc_id, leaf_hash, computed_hash), path in zip(leaves, paths):
            for left, right in path + upper_path:
                computed_hash = digest(left + computed_hash + right)
            siblings = "".join(left + right for left, right in path + upper_path)
            report[
                doc_id,
                leaf_hash,
                subroot,
                root,
                digest(siblings),
                computed_hash,
                computed_hash == root,
            ] += 1
    return report


def corrupt_texts(docs):
    """Return a copy of the rows with the text of every fifth row lowercased to simulate corruption."""
    return [
        (*row[:4], row[4].lower() if i % 5 == 0 and row[4] else row[4])
        for i, row in enumerate(docs)
    ]


def assert_matches_brute_force(original_docs, copied_docs, original_rows, copied_rows):
    assert Counter(
        map(tuple, manifest_report(original_docs, copied_docs).collect())
    ) == brute_report(original_rows, copied_rows)


@pytest.mark.parametrize(
    "ids", [range(5, 5_000, 3), EXTREME_IDS], ids=["dense", "extreme"]
)
def test_distinct_ids_are_ranked_without_sorting_rows(spark, monkeypatch, ids):
    monkeypatch.delattr(bitmap_rank, "number_rows")
    groups = {"all": list(ids), "some": list(ids)[::7]}
    data = [
        (group, doc_id, "") for group, doc_ids in groups.items() for doc_id in doc_ids
    ]
    df = materialize(
        make_df(
            spark,
            random.Random(0).sample(data, len(data)),
            "kind string, id bigint, tie string",
        )
    )
    expected = [
        (group, doc_id, "", rank, len(doc_ids))
        for group, doc_ids in groups.items()
        for rank, doc_id in enumerate(doc_ids)
    ]
    assert rows(bitmap_rank.with_ranks(df, "kind", "id", "tie")) == expected


def test_manifest_matches_brute_force_across_tree_shapes(spark):
    # The last two source names would sort in the opposite order in UTF-16.
    sizes = {
        None: 2,
        "": 1,
        "full": 16,
        "over": 17,
        "square": 256,
        "deep": 257,
        "～": 3,
        "\U0001f600": 1,
    }
    names = [
        name
        for name, size in (sizes | {f"more {i}": 1 for i in range(9)}).items()
        for _ in range(size)
    ]
    ids = random.Random(1).sample(range(-3_000, 3_000), len(names))
    data = [
        (doc_id, name, "en", 5, f"Text {doc_id}") for doc_id, name in zip(ids, names)
    ]
    assert_matches_brute_force(
        make_df(spark, data, SCHEMA),
        make_df(spark, corrupt_texts(data), SCHEMA),
        data,
        corrupt_texts(data),
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    data = [
        (i, "a", [None, "", "é"][i % 3], None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data += [
        (70, "a", "en", -1, prose(0, 50_000)),
        (200, "a", "en", 0, "after"),
        (None, None, None, None, None),
    ]
    data += [
        *[(65, "a", "en", 4, "same")] * 40,
        (65, "a", "en", 4, "else"),
        (None, "a", "en", 1, "x"),
        data[3],
    ]
    docs = with_conflicting_columns(make_df(spark, data, SCHEMA)).withColumns(
        {"tree": lit(1), "position": lit(2)}
    )
    assert_matches_brute_force(docs.repartition(3), docs, data, data)


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(spark):
    data = [(7, "a", "en", 1, "X")]
    assert_matches_brute_force(
        make_df(spark, data, SCHEMA),
        make_df(spark, corrupt_texts(data), SCHEMA),
        data,
        corrupt_texts(data),
    )
    empty_docs = make_df(spark, [], SCHEMA)
    assert (
        build_manifest(empty_docs).root is None
        and rows(manifest_report(empty_docs, empty_docs)) == []
    )


def test_manifest_matches_brute_force_on_documents_table(spark, medium_tables):
    data = list(
        zip(
            *pq.read_table(f"{medium_tables}/documents.parquet")
            .select(LEAF_COLUMNS)
            .to_pydict()
            .values()
        )
    )
    docs = read_table(spark, medium_tables, "documents")
    assert_matches_brute_force(
        docs, make_df(spark, corrupt_texts(data), SCHEMA), data, corrupt_texts(data)
    )


def test_saved_manifest_detects_altered_missing_and_added_documents(spark, tmp_path):
    data = [(i, "ab"[i % 2], "en", 1, "X") for i in range(40)]
    original = build_manifest(make_df(spark, data, SCHEMA))
    write_manifest(original, f"{tmp_path}/manifest")
    loaded = read_manifest(spark, f"{tmp_path}/manifest")
    assert loaded.root == original.root and sorted(
        build_proofs(loaded).collect()
    ) == sorted(build_proofs(original).collect())
    modified_docs = make_df(
        spark, [(1, "a", "en", 1, "X"), *data[2:], (99, "c", "en", 1, "X")], SCHEMA
    )
    assert rows(diff_against_manifest(loaded, modified_docs)) == [
        (0, "missing"),
        (1, "altered"),
        (99, "added"),
    ]


def test_verify_command_requires_matching_documents_and_root(spark, tmp_path):
    make_df(
        spark, [(1, "a", "en", 1, "X"), (2, "a", "en", 1, "Y")], SCHEMA
    ).write.parquet(f"{tmp_path}/docs")
    make_df(
        spark, [(1, "a", "en", 1, "X"), (2, "a", "en", 1, "y")], SCHEMA
    ).write.parquet(f"{tmp_path}/copy")
    manifest_arg = f"--manifest={tmp_path}/manifest"
    assert main(["build-manifest", f"{tmp_path}/docs", f"{tmp_path}/manifest"]) == 0
    assert main(["verify", f"{tmp_path}/docs", f"{tmp_path}/same", manifest_arg]) == 0
    assert (
        main(
            [
                "verify",
                f"{tmp_path}/docs",
                f"{tmp_path}/other",
                manifest_arg,
                "--root=00",
            ]
        )
        == 1
    )
    assert (
        main(["verify", f"{tmp_path}/copy", f"{tmp_path}/problems", manifest_arg]) == 1
    )
    assert rows(spark.read.parquet(f"{tmp_path}/problems")) == [(2, "altered")]
