"""End-to-end tests of the reports and pipeline against brute-force results or held-out labels."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, repeat
from tokenizers import Tokenizer

import corpus_pipeline
from basketmine.llm import queries
from basketmine.llm.packing import unpack_sequences
from basketmine.sources.scratch import materialize
from basketmine.sources.tables import read_table
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    collect_as_dict,
    physical_plan,
    rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_quality import BASE_STATISTICS, brute_force_statistics
from tests.llm.test_sharding import brute_force_shards
from tests.llm.test_simhash import brute_force_components, brute_fingerprint
from tests.llm.test_suffix_dedup import brute_force_repeats

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def read_column(data_dir, table_name, column):
    """Read a column into a dict keyed and sorted by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def write_tables(data_dir, docs, labels, benchmark_items):
    docs = [
        (doc_id, text, "xx", "made up", text and len(text) or 0)
        for doc_id, text in docs
    ]
    tables = {
        "documents": make_arrow_table(
            docs,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": make_arrow_table(
            list(enumerate(benchmark_items)), "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(small_tables):
    return read_column(small_tables, "documents", "text")


def test_license_report(spark, medium_tables):
    expected = []
    for doc_id, text in read_column(medium_tables, "documents", "text").items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 4)
        )
        matches = {
            start: LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        span = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *span,
                ",".join(sorted(set(matches.values()))),
            )
        )
    actual = rows(queries.license_report(spark, medium_tables))
    assert [row[:6] for row in actual] == expected and any(row[2] for row in actual)
    assert all(
        set(base.split(",")) <= {"", *labels.split(",")} and 0 <= score < 1
        for *_, base, labels, score in actual
    )


def test_contamination_report(spark, medium_tables):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = list(
        map(normalize, read_column(medium_tables, "benchmark", "text").values())
    )
    docs = read_column(medium_tables, "documents", "text")
    expected = {
        doc_id: sum(map(normalize(text).__contains__, items))
        for doc_id, text in docs.items()
    }
    assert (
        collect_as_dict(
            queries.contamination_report(spark, medium_tables), "doc_id", "n_items"
        )
        == expected
    )
    assert any(expected.values())


def test_repeat_report(spark, small_tables, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), brute_force_repeats(texts.values(), 200)
        )
    ]
    assert rows(queries.repeat_report(spark, small_tables)) == expected and any(
        row[2] for row in expected
    )


def test_language_report(spark, medium_tables):
    languages = read_column(medium_tables, "documents", "lang")
    predictions = collect_as_dict(
        queries.language_report(spark, medium_tables).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert predictions.keys() == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([languages[doc_id] == lang for doc_id, lang in predictions.items()])
        >= 0.98
    )


def test_near_duplicate_report(spark, small_tables, texts):
    ids = list(texts)
    fingerprints = list(map(brute_fingerprint, texts.values()))
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, components)
    ]
    assert rows(queries.near_duplicate_report(spark, small_tables)) == expected


def test_packing_report(spark, small_tables, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = rows(queries.packing_report(spark, small_tables))
    for doc_id, start, length, checksum, doc_tokens, _, offset in chunks:
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        assert offset + length <= 2048
    n_tokens = sum(chunk[2] for chunk in chunks)
    assert (
        sum(map(len, token_ids.values()))
        == n_tokens
        >= 0.98 * 2048 * len({chunk[5] for chunk in chunks})
    )


def test_packing_report_checksums_output_token_ids(spark, tmp_path, monkeypatch):
    original = queries.training_sequences
    stub_ids = lit(b"kalo")
    monkeypatch.setattr(
        queries,
        "training_sequences",
        lambda docs: original(docs).withColumn("token_ids", stub_ids),
    )
    report = queries.packing_report(spark, write_tables(tmp_path, [(0, "")], [], []))
    assert rows(report, "ids_crc32") == [(zlib.crc32(b"kalo"),)]


def test_quality_report(spark, small_tables, texts):
    report = queries.quality_report(spark, small_tables)
    assert "Python" not in physical_plan(report)
    assert rows(report, "doc_id", *BASE_STATISTICS) == [
        (doc_id, *brute_force_statistics(text)) for doc_id, text in texts.items()
    ]
    doc_stats = {
        doc_id: dict(zip(BASE_STATISTICS, brute_force_statistics(text)))
        for doc_id, text in texts.items()
    }
    base_failed = {
        doc_id: stats["n_words"] < 10 or 5 * stats["n_repeat_words"] > stats["n_words"]
        for doc_id, stats in doc_stats.items()
    }
    assert collect_as_dict(report, "doc_id", "base_failed") == base_failed and any(
        base_failed.values()
    )
    assert report.filter("base_failed AND kept").isEmpty()


def test_quality_rules_generalize_to_held_out_labels(spark, medium_tables, tmp_path):
    quality = read_column(medium_tables, "labels", "quality")
    train_labels = [
        (doc_id, label, 0) for doc_id, label in quality.items() if doc_id % 3
    ]
    data_dir = write_tables(
        tmp_path,
        read_column(medium_tables, "documents", "text").items(),
        train_labels,
        [],
    )
    predictions = collect_as_dict(
        queries.quality_report(spark, data_dir).filter(
            "NOT base_failed AND doc_id % 3 = 0"
        ),
        "doc_id",
        "kept",
    )
    assert (
        np.mean(
            [
                predictions[doc_id] == quality[doc_id]
                for doc_id in predictions.keys() & quality.keys()
            ]
        )
        >= 0.95
    )


def test_toxicity_report(spark, medium_tables):
    toxic = read_column(medium_tables, "labels", "toxic")
    predictions = collect_as_dict(
        queries.toxicity_report(spark, medium_tables).filter("held_out"),
        "doc_id",
        "predicted",
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions)
    positive_rates = [
        np.mean(
            [
                predictions[doc_id]
                for doc_id in predictions
                if toxic.get(doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.7


def test_chat_report(spark, small_tables):
    report = queries.chat_report(read_table(spark, small_tables, "conversations"))
    assert_matches_sql(
        report.select(report.columns[:5]), small_tables, queries.CHAT_DIGESTS_SQL
    )


def test_shard_report(spark, small_tables, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    assignments = brute_force_shards([len(text) + 1 for text in encoded_texts], 8)
    entries = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in zip(texts, encoded_texts)
    ]
    expected = [
        (*entry, *assignment, None) for entry, assignment in zip(entries, assignments)
    ]
    assert rows(queries.shard_report(spark, small_tables)) == expected


def test_shard_report_computes_size_and_checksum_from_output_text(
    spark, tmp_path, monkeypatch
):
    original = queries.assign_shards
    monkeypatch.setattr(
        queries,
        "assign_shards",
        lambda *args: original(*args).withColumn("text", repeat("text", 2)),
    )
    report = queries.shard_report(spark, write_tables(tmp_path, [(0, "ka")], [], []))
    assert rows(report, "size", "text_crc32") == [(5, zlib.crc32(b"kaka"))]


@pytest.mark.parametrize(
    "name", ["license", "language", "near_duplicate", "quality", "shard"]
)
def test_reports_handle_empty_tables(spark, tmp_path, name):
    assert (
        rows(
            getattr(queries, f"{name}_report")(
                spark, write_tables(tmp_path, [], [], [])
            )
        )
        == []
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_tables(tmp_path, [], [], [prose("item", 20)])
            )
        )
        == []
    )


def test_pipeline_stages_remove_toxic_duplicate_and_contaminated_text(spark, tmp_path):
    passage = prose("passage", 60)
    benchmark_item = prose("item", 25)
    clean = dict(
        enumerate(
            [
                *(prose(i, 80) for i in range(60)),
                None,
                *EDGE_CASE_TEXTS[3:],
                prose("long", 30_000),
            ]
        )
    )
    # "blorphead" is a synthetic toxic term.
    toxic = {100 + i: f"{prose(100 + i, 80)} blorphead blorphead" for i in range(25)}
    duplicates = {200: clean[0], 201: clean[1].upper(), 202: ""}
    overlapping = {
        300: f"{prose(300, 80)}({passage})",
        301: f"{prose(301, 80)}[{passage}]",
    }
    contaminated = {400: f"{prose(400, 40)} {benchmark_item} {prose(401, 40)}"}
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*range(50), *range(100, 120)]
    ]
    all_texts = (
        clean | toxic | duplicates | overlapping | contaminated | {None: "no id"}
    )
    data_dir = write_tables(
        tmp_path, [*all_texts.items(), (2, clean[2])], labels, [benchmark_item]
    )

    clean |= {None: "no id"}
    deduped = {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    expected_by_stage = [
        clean | duplicates | overlapping | contaminated,
        clean | overlapping | contaminated,
        clean | deduped | contaminated,
        clean | deduped,
    ]
    docs = input_docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            dict(rows(docs, "doc_id", "text")) == expected
            and docs.columns == input_docs.columns
        )
    assert_preserves_columns(docs, input_docs)
    assert docs.filter("n_chars != length(text)").isEmpty()
    chunks = unpack_sequences(corpus_pipeline.pack(spark, docs, data_dir))
    assert (
        collect_as_dict(chunks.filter("start = 0"), "doc_id", "length").keys()
        == expected_by_stage[-1].keys()
    )
