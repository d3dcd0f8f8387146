"""A Merkle manifest of a corpus: one root digest, and a short inclusion proof for each document.

Each source has a tree over its documents ordered by ``doc_id``, and the source roots are the leaves of a top-level
tree. A node is the SHA-256 of up to 16 consecutive child digests, all in lowercase hexadecimal. Leaves get their
positions from bitmap rank queries (``bitmap_rank``) and are assigned directly to their parents' slots, so documents
are never sorted and tasks only process a source in groups of up to 16 digests.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from basketmine.llm.bitmap_rank import materialize_compact, with_ranks
from basketmine.operators.ranking import number_rows
from basketmine.operators.skew import join_lookup
from basketmine.sources import files
from basketmine.sources.scratch import (
    register_derived_view,
    broadcast_if_small,
    materialize,
    release,
)

FAN_OUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_FILE = "_manifest.json"
_TREES = ("documents", "sources")


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` and tree nodes over selected ``columns`` of a corpus. An empty corpus has root ``None``.

    ``documents`` and ``sources`` list the levels of the per-source trees and the top-level tree, leaves first.
    Each node has a ``tree``, a ``position`` among the ``width`` nodes on its level of that tree, and a ``digest``.
    Internal nodes also store their children's digests in ``slots``.
    """

    root: str | None
    columns: Sequence[str]
    documents: list[DataFrame]
    sources: list[DataFrame]


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return a row's digest. Each value is encoded as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = (col(name).cast("string") for name in columns)
    fields = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _hash(*(coalesce(field, lit("-")) for field in fields))


def build_manifest(docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS) -> Manifest:
    """Build a manifest over ``columns``, reading the texts once. ``docs`` must have ``doc_id`` and ``source``.

    Every row becomes a leaf, including duplicates. A null source gets its own tree, and null sources and ids sort
    first. Ties on id are broken by digest, so the result is independent of input order. Null and empty texts hash
    differently, long texts are hashed in full, and other columns are ignored.
    """
    hashed = materialize(
        docs.select(
            struct("source").alias("tree"),
            "doc_id",
            leaf_digest(columns).alias("digest"),
        )
    )
    leaves = with_ranks(hashed, "tree", "doc_id", "digest").withColumnsRenamed(
        {"rank": "position", "n_rows": "width"}
    )
    document_levels = _levels(leaves, hashed.count())
    release(hashed)
    subroots = materialize(
        _get_tree_roots(document_levels).select("tree.source", "digest")
    )
    n_sources = subroots.count()
    subroots = number_rows(subroots, ["source"], "position").withColumns(
        {
            "tree": lit(0),
            "position": col("position") - 1,
            "width": lit(n_sources).cast("bigint"),
        }
    )
    source_levels = _levels(subroots, n_sources)
    root_row = source_levels[-1].first()
    return Manifest(
        root_row and root_row.digest, tuple(columns), document_levels, source_levels
    )


def build_proofs(manifest: Manifest) -> DataFrame:
    """Return ``(doc_id, source, position, leaf, subroot, root, proof)`` for every document.

    ``proof`` has one step per level from leaf to root, holding the ``left`` and ``right`` sibling digests.
    """
    return _with_proofs(manifest, manifest.documents[0])


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda digest, step: _hash(step.left, digest, step.right)
    )


def verify_copy(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Verify a corpus copy, returning ``build_proofs`` output plus ``found_leaf``, ``folded_root`` and ``verified``.

    Documents are matched null-safely on ``doc_id``; those missing from the copy get nulls and are not verified. If
    several rows share an id, an exact match is preferred, then the row with the smallest digest. The number of
    duplicate rows is not checked here; compare the root of the copy's own manifest to detect such differences.
    """
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("key")
    n_rows = max(copy_df.count(), manifest.documents[0].count())
    copy_digests = materialize_compact(
        copy_df.select(
            join_key, leaf_digest(manifest.columns).alias("digest")
        ).distinct(),
        n_rows,
    )
    digest_lookup = register_derived_view(
        copy_digests, copy_digests.select("digest", col("digest").alias("found_leaf"))
    )
    leaves = materialize_compact(
        join_lookup(manifest.documents[0], digest_lookup, "digest", "left"), n_rows
    )
    is_matched = col("found_leaf").isNotNull()
    unmatched = (
        leaves.filter(~is_matched).drop("found_leaf").withColumn("key", join_key)
    )
    min_digests = materialize_compact(
        copy_digests.groupBy("key").agg(F.min("digest").alias("found_leaf")), n_rows
    )
    unmatched = join_lookup(unmatched, min_digests, "key", "left")
    return (
        _with_proofs(
            manifest,
            leaves.filter(is_matched).unionByName(unmatched.drop("key")),
            "found_leaf",
        )
        .withColumn("folded_root", compute_root_from_proof("found_leaf", "proof"))
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
    )


def diff_against_manifest(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, problem)`` for each ``altered``, ``missing`` or ``added`` document in a corpus copy."""
    problem = when(col("found_leaf").isNull(), "missing").otherwise("altered")
    failed = (
        verify_copy(manifest, copy_df)
        .filter("NOT verified")
        .select("doc_id", problem.alias("problem"))
    )
    added = copy_df.select("doc_id").exceptAll(manifest.documents[0].select("doc_id"))
    return failed.union(added.withColumn("problem", lit("added")))


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory. The summary file with the root is written last as a completion marker."""
    spark = manifest.documents[0].sparkSession
    files.require_path_absent(spark, path)
    summary = {"root": manifest.root, "columns": manifest.columns}
    for tree in _TREES:
        summary[tree] = [
            f"{tree}-{level_idx}" for level_idx in range(len(getattr(manifest, tree)))
        ]
        for name, level in zip(summary[tree], getattr(manifest, tree)):
            level.write.parquet(f"{path}/{name}")
    files.write_text_atomic(spark, f"{path}/{_SUMMARY_FILE}", json.dumps(summary))


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by ``write_manifest``."""
    summary = json.loads(files.read_text(spark, f"{path}/{_SUMMARY_FILE}"))
    trees = (
        [spark.read.parquet(f"{path}/{name}") for name in summary[tree]]
        for tree in _TREES
    )
    return Manifest(summary["root"], tuple(summary["columns"]), *trees)


def _hash(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _parent_position(position: Column) -> Column:
    return call_function("div", position, lit(FAN_OUT))


def _levels(leaves: DataFrame, n_leaves: int) -> list[DataFrame]:
    """Build and materialize the tree levels bottom-up. Each tree ends at the level where its ``width`` is 1."""
    levels = [materialize_compact(leaves, n_leaves)]
    position = col("position")
    width = col("width")
    max_width = levels[0].agg(F.max(width)).first()[0] or 0
    while max_width > 1:
        nodes = levels[-1].filter(width > 1)
        nodes = nodes.groupBy(
            "tree",
            _parent_position(position).alias("position"),
            (_parent_position(width - 1) + 1).alias("width"),
        )
        nodes = nodes.agg(
            map_from_entries(collect_list(struct(position % FAN_OUT, "digest"))).alias(
                "slots"
            )
        )
        nodes = nodes.withColumn(
            "slots", transform(map_keys("slots"), lambda _, slot: col("slots")[slot])
        )
        # Only trees with more leaves than one node of the current level covers continue, which bounds the node count.
        max_nodes = n_leaves // FAN_OUT ** (len(levels) - 1)
        levels.append(
            materialize_compact(
                nodes.withColumn("digest", _hash(array_join("slots", ""))), max_nodes
            )
        )
        max_width = -(-max_width // FAN_OUT)
    return levels


def _get_tree_roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (level.filter("width = 1").select("tree", "digest") for level in levels),
    )


def _with_proofs(manifest: Manifest, leaves: DataFrame, *extra_cols: str) -> DataFrame:
    empty_proof = array().cast("array<struct<left: string, right: string>>")
    root = lit(manifest.root).cast("string")
    root_df = manifest.sources[-1].select(
        "tree", root.alias("root"), empty_proof.alias("proof")
    )
    sources = _propagate_proofs(manifest.sources, root_df)
    sources = sources.select(
        struct("source").alias("tree"), col("digest").alias("subroot"), "root", "proof"
    )
    doc_proofs = _propagate_proofs(
        [leaves, *manifest.documents[1:]], sources
    ).withColumnRenamed("digest", "leaf")
    return doc_proofs.select(
        "doc_id",
        "tree.source",
        "position",
        "leaf",
        "subroot",
        "root",
        "proof",
        *extra_cols,
    )


def _propagate_proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Return the leaves with their tree's columns from ``roots`` and their own steps prepended to ``proof``.

    Each node joins only to its parent, so no join key has more than 16 rows.
    """
    slot = (col("position") % FAN_OUT).cast("int")
    left = F.slice("run", 1, slot)
    right = F.slice("run", slot + 2, FAN_OUT)
    step = struct(
        array_join(left, "").alias("left"), array_join(right, "").alias("right")
    )
    roots = broadcast_if_small(roots)
    nodes = levels[-1].join(roots, "tree")
    for level in reversed(levels[:-1]):
        parents = nodes.select(
            *roots.columns, col("position").alias("parent"), col("slots").alias("run")
        )
        children = level.withColumn("parent", _parent_position(col("position"))).join(
            broadcast_if_small(parents), ["tree", "parent"]
        )
        children = children.withColumn("proof", array_prepend("proof", step)).drop(
            "parent", "run"
        )
        nodes = children.unionByName(level.filter("width = 1").join(roots, "tree"))
    return nodes
