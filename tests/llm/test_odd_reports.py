"""Test all reports on synthetic tables with nulls in each column, duplicate rows and IDs, and column name conflicts."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketmine.llm import queries
from tests.helpers import assert_matches_sql, make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_chat import TURN_SCHEMA
from tests.llm.test_quality import BASE_STATISTICS, brute_force_statistics
from tests.llm.test_reports import write_tables
from tests.llm.test_simhash import brute_fingerprint
from tests.llm.test_suffix_dedup import brute_force_repeats

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(i, 60) for i in range(20)),
    "é" * 150_000,
    "again " * 5_000,
]
DOCS = [
    *enumerate(TEXTS),
    (10, TEXTS[10]),
    (11, "same id, other text"),
    (None, TEXTS[12]),
    (None, None),
    (-5, "ok"),
]
ROLES = ["user", "assistant", None, "assistant"]
REPORT_COLUMNS = [
    "score",
    "held_out",
    "scan",
    "found",
    "leaks",
    "repeats",
    "statistics",
    "shard",
    "slot",
    "length",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs = [(*doc, ["aa", "bb", None][i % 3], None, None) for i, doc in enumerate(DOCS)]
    labels = [
        (doc_id, [0, 1, None][i % 3], [1, None, 0, 0][i % 4])
        for i, (doc_id, _) in enumerate(DOCS)
    ]
    items = [(1, TEXTS[15]), (1, TEXTS[15]), (None, TEXTS[16]), (2, None), (3, "")]
    tables = {
        "documents": make_df(
            spark,
            docs,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": make_df(spark, labels * 2, "doc_id bigint, quality int, toxic int"),
        "benchmark": make_df(spark, items, "item_id bigint, text string"),
    }
    path = tmp_path_factory.mktemp("odd-corpus")
    for name, table in tables.items():
        extra_columns = (
            f"'own' AS `{column}`"
            for column in CONFLICTING_COLUMNS + REPORT_COLUMNS
            if column not in table.columns
        )
        table.selectExpr("*", *extra_columns).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def count_report_rows(report, *columns):
    return Counter(map(tuple, report.select("doc_id", *columns).collect()))


@pytest.mark.parametrize("name", ["license", "language", "toxicity"])
def test_reports_score_every_row(spark, folder, name):
    report = getattr(queries, f"{name}_report")(spark, folder)
    assert count_report_rows(report, report.score.between(0, 1)) == Counter(
        (doc_id, True) for doc_id, _ in DOCS
    )


def test_contamination_report_counts_leaked_items(spark, folder):
    expected = Counter((doc_id, int(doc_id in (15, 16))) for doc_id, _ in DOCS)
    assert (
        count_report_rows(queries.contamination_report(spark, folder), "n_items")
        == expected
    )


def test_repeat_report_matches_brute_force(spark, folder):
    reference = zip(DOCS, brute_force_repeats([text or "" for _, text in DOCS], 200))
    expected = Counter(
        (doc_id, len(spans), sha256(deduplicated).hexdigest())
        for (doc_id, _), (spans, deduplicated) in reference
    )
    assert (
        count_report_rows(
            queries.repeat_report(spark, folder), "n_spans", "kept_sha256"
        )
        == expected
    )


def test_near_duplicate_report_matches_brute_force(spark, folder):
    fingerprints = [
        (doc_id, f"{brute_fingerprint(text or ''):016x}") for doc_id, text in DOCS
    ]
    min_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(
            (row for row in fingerprints if row[0] is not None), reverse=True
        )
    }
    expected = Counter(
        (doc_id, fingerprint, min_doc_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    )
    assert (
        count_report_rows(
            queries.near_duplicate_report(spark, folder), "fingerprint", "component_id"
        )
        == expected
    )


def test_packing_report_covers_all_documents_without_overlap(spark, folder):
    pieces = queries.packing_report(spark, folder).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in DOCS
    )
    occupied_positions = {
        (piece.sequence_id, piece.offset + i)
        for piece in pieces
        for i in range(piece.length)
    }
    assert len(occupied_positions) == sum(piece.doc_tokens for piece in first_pieces)


def test_quality_report_matches_brute_force(spark, folder):
    expected = Counter(
        (doc_id, *brute_force_statistics(text or "")) for doc_id, text in DOCS
    )
    assert (
        count_report_rows(
            queries.quality_report(spark, folder).dropna(subset="kept"),
            *BASE_STATISTICS,
        )
        == expected
    )


def test_shard_report_assigns_each_row_a_unique_slot(spark, folder):
    report = queries.shard_report(spark, folder)
    assert count_report_rows(report, "size") == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in DOCS
    )
    assert report.select("shard", "slot").distinct().count() == len(DOCS)


def test_chat_report_matches_sql(spark, tmp_path):
    # Synthetic turns with nulls in each column, ordering ties and a duplicate row.
    turns = [
        (i % 3 or None, i // 4 or None, ROLES[i % 4], text)
        for i, text in enumerate(TEXTS)
    ]
    turns = with_conflicting_columns(make_df(spark, [*turns, turns[9]], TURN_SCHEMA))
    pq.write_table(turns.toArrow(), tmp_path / "conversations.parquet")
    report = queries.chat_report(turns)
    assert_matches_sql(
        report.select(report.columns[:5]), tmp_path, queries.CHAT_DIGESTS_SQL
    )


def test_mixture_report_samples_single_source_in_full(spark, folder):
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text in DOCS]
    total = sum(size for _, size in sizes)
    expected = Counter((doc_id, size, total, total, size) for doc_id, size in sizes)
    assert (
        count_report_rows(
            queries.mixture_report(spark, folder),
            "size",
            "source_size",
            "target",
            "taken",
        )
        == expected
    )


def test_pipeline_drops_contaminated_and_repetitive_documents(spark, folder):
    output_ids = {
        doc_id
        for sequence in corpus_pipeline.run(spark, folder).collect()
        for doc_id in sequence.doc_ids
    }
    contaminated_ids = {15, 16}
    repetitive_ids = {26, 27}
    assert output_ids and output_ids.isdisjoint(contaminated_ids | repetitive_ids)


@pytest.mark.parametrize(
    "name", ["contamination", "repeat", "packing", "toxicity", "mixture", "alignment"]
)
def test_empty_tables_produce_empty_reports(spark, tmp_path, name):
    assert (
        getattr(queries, f"{name}_report")(
            spark, write_tables(tmp_path, [], [], [])
        ).collect()
        == []
    )
