"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the full output of the previous stage, and all but the last preserve their input
columns. No stage truncates long texts, and empty input produces empty output.
The data directory contains ``documents``, ``labels`` and ``benchmark``, each as ``NAME.parquet``.
With ``--stages FOLDER`` each stage's output is checkpointed so that an interrupted run can resume.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from basketmine.llm.decontamination import drop_contaminated
from basketmine.llm.queries import training_sequences
from basketmine.llm.simhash import drop_near_duplicates
from basketmine.llm.suffix_dedup import remove_repeats
from basketmine.llm.toxicity import drop_toxic, train_toxicity
from basketmine.session import get_session
from basketmine.sources.files import qualify_path, require_path_absent
from basketmine.sources.scratch import (
    materialize,
    release,
    release_shuffles,
    scratch_scope,
    spread,
)
from basketmine.sources.store import TableStore
from basketmine.sources.tables import read_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop toxic documents. Null texts are scored as empty strings."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Identical rows and texts without words are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, drop documents with no other content, and update ``n_chars``.

    Null and empty texts pass through unchanged, and identical rows count as duplicates of each other.
    """
    deduped = remove_repeats(docs, min_bytes=200)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per padded sequence, with token ids, pieces and ``doc_ids``. Null text becomes one end token."""
    return training_sequences(docs).withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", merge_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, spread(docs), sf_dir))
        release(previous_docs)
        release_shuffles(spark)
    return docs


def resume(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Like ``run``, but checkpoint each stage as a table in ``store`` and skip completed stages.

    The store's ``n_rows`` property records each stage's output row count. A store created for a different
    data directory is rejected; the input tables must not change until the last stage completes.
    """
    source_path = qualify_path(spark, data_dir)
    if store.properties.get("data_dir", source_path) != source_path:
        raise ValueError(
            f"{store.path} holds the stages of {store.properties['data_dir']}"
        )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            with scratch_scope(spark), store.change():
                stage_output = store.replace(name, stage(spark, spread(docs), data_dir))
                store.properties["data_dir"] = source_path
                store.properties.setdefault("n_rows", {})[name] = stage_output.count()
            release_shuffles(spark)
        docs = store.read(name)
    return docs


def main() -> None:
    """Run the pipeline and write the packed sequences to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument(
        "--stages", help="a folder in which to keep the result of every stage"
    )
    args = parser.parse_args()
    spark = get_session("corpus-pipeline")
    require_path_absent(spark, args.output)
    if args.stages is None:
        run(spark, args.data_dir).write.parquet(args.output)
        return
    store = TableStore(spark, args.stages)
    resume(spark, args.data_dir, store).write.parquet(args.output)
    for name, n_rows in store.properties["n_rows"].items():
        print(name, n_rows, *store.folders(name), sep="\t")


if __name__ == "__main__":
    main()
