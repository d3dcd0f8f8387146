"""Test decontamination with injected benchmark items and check recall against all-pairs alignment."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from basketmine.llm import decontamination, passage_space
from basketmine.llm.decontamination import drop_contaminated, find_leaks
from basketmine.llm.leak_search import LeakRules, longest_common_subsequence
from basketmine.llm.randomized_svd import randomized_svd
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_preserves_columns,
    documents,
    prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def paraphrase(text, fraction, rng):
    """Replace a random fraction of the words in the text with filler words."""
    words = text.split()
    for i in rng.sample(range(len(words)), int(fraction * len(words))):
        words[i] = rng.choice(["other", "quite another"])
    return " ".join(words)


def collect_leak_pairs(df):
    return {
        (row.doc_id, leak.item_id)
        for row in df.select("doc_id", "leaks").collect()
        for leak in row.leaks
    }


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=12)
)
def test_longest_common_subsequence_matches_reference(left, right):
    assert longest_common_subsequence(np.array(left), np.array(right)) == lcs_length(
        left, right
    )
    max_window_lcs = max(
        lcs_length(left, right[start : start + 5]) for start in range(len(right) + 1)
    )
    assert (
        longest_common_subsequence(np.array(left), np.array(right), span=5)
        == max_window_lcs
    )


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(300, 40))
        * 0.7 ** np.arange(40)
        @ np.linalg.qr(rng.normal(size=(40, 40))).Q
    )
    df = spark.createDataFrame(pa.table({"values": matrix.tolist()})).repartition(3)
    values, vectors = randomized_svd(
        df, lambda batch: [(np.arange(40), np.array(batch[0].to_pylist()))], 40, rank=5
    )
    exact = np.linalg.svd(matrix)
    assert np.allclose(values, exact.S[:5], rtol=1e-3)
    assert np.allclose(np.abs(exact.Vh[:5] @ vectors), np.eye(5), atol=0.02)


def test_paraphrase_recall_with_more_items_than_dimensions(spark):
    rng = random.Random(0)
    items = [prose(f"item {i}", rng.choice([15, 25, 40, 60, 150])) for i in range(300)]
    paraphrases = [
        paraphrase(item, i % 3 / 10, rng) for i, item in enumerate(items[:90])
    ]
    padding = [prose(i, rng.randint(0, 40)) for i in range(2 * len(paraphrases))]
    texts = list(map(" ".join, zip(padding[::2], paraphrases, padding[1::2])))
    texts += [prose(f"clean {i}", 200) for i in range(60)]
    doc_words = [text.split() for text in texts]
    item_words = [item.split() for item in items]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(doc_words)
        for item_id, item in enumerate(item_words)
        if sum(map(set(text).__contains__, item))
        >= 0.75 * len(item)
        <= lcs_length(item, text)
    }
    actual = collect_leak_pairs(
        find_leaks(
            documents(spark, texts),
            make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
        )
    )
    assert len(expected) == len(paraphrases) and actual <= expected
    assert len(actual) >= 0.95 * len(expected)
    assert {(i, i) for i in range(0, 90, 3)} <= actual


def test_loose_paraphrase_requires_answer_only_under_stricter_rules(spark):
    question = prose("question", 50)
    answer = "forty two exactly"
    paraphrased = " ".join(
        "other" if i % 5 < 2 else word for i, word in enumerate(question.split())
    )
    docs = documents(
        spark,
        [f"{paraphrased} {answer}", f"{paraphrased} forty three", prose("clean", 300)],
    )
    benchmark = make_df(
        spark, [(7, question, answer)], f"{BENCHMARK_SCHEMA}, solution string"
    )
    assert collect_leak_pairs(find_leaks(docs, benchmark, answer_col="solution")) == {
        (0, 7),
        (1, 7),
    }
    assert collect_leak_pairs(
        find_leaks(
            docs, benchmark, answer_col="solution", rules=LeakRules(min_overlap=0.7)
        )
    ) == {(0, 7)}


@pytest.mark.parametrize("share", [0.25, 0.4])
def test_detects_every_occurrence_of_frequent_paraphrase(spark, share):
    items = [prose(f"item {i}", 40) for i in range(20)]
    paraphrased = paraphrase(items[3], share, random.Random(0))
    texts = [f"{prose(i, i % 40)} {paraphrased} {prose(-i, 20)}" for i in range(200)]
    texts += [prose(f"clean {i}", 60) for i in range(400)]
    result = find_leaks(
        documents(spark, texts),
        make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
    )
    leaks = result.selectExpr("doc_id", "inline(leaks)")
    assert rows(leaks, "doc_id", "item_id", "overlap") == [
        (i, 3, 1 - share) for i in range(200)
    ]


def test_stop_words_alone_do_not_match_as_paraphrase(spark):
    stop_words = "the to of is was that in and a for"
    items = [f"{stop_words} {prose(f'item {i}', 8)}" for i in range(30)]
    docs = documents(spark, [stop_words, " ".join(items[3].split()[2:13])])
    assert collect_leak_pairs(
        find_leaks(docs, make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA))
    ) & {(0, 3), (1, 3)} == {(1, 3)}


def test_long_item_matches_long_excerpts_but_not_short_phrases(spark):
    words = prose("long item", 600).split()
    excerpts = [
        words[start : start + size]
        for start, size in [(0, 100), (217, 100), (500, 100), (300, 12)]
    ]
    texts = [
        f"{prose(i, 70)} {' '.join(excerpt)} {prose(-i, 30)}"
        for i, excerpt in enumerate(excerpts)
    ]
    benchmark = make_df(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA)
    result = find_leaks(documents(spark, [*texts, prose("clean", 3_000)]), benchmark)
    assert rows(result.selectExpr("doc_id", "size(leaks)")) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_detects_verbatim_excerpts_at_every_offset(spark):
    items = [prose("short item", 59).split(), prose("long item", 200).split()]
    excerpts = [
        (item_id, " ".join(words[start : start + size]))
        for item_id, words in enumerate(items)
        for size in (13, 25, 40, 45, 85)
        for start in range(len(words) - size + 1)
    ]
    texts = [
        f"{prose(i, i % 37)} {excerpt} {prose(-i, i % 5)}"
        for i, (_, excerpt) in enumerate(excerpts)
    ]
    result = find_leaks(
        documents(spark, texts),
        make_df(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
    )
    assert collect_leak_pairs(result) == {
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(excerpts)
    }


def test_detects_short_and_cjk_items_by_exact_match(spark):
    # The questions and surrounding text are synthetic test data.
    items = [
        "Who painted Guernica?",
        "哪一条河流经过这座城市？",
        "この町の名前は何ですか",
        "ka lo mi ne ru",
        "Why?",
        None,
    ]
    texts = [
        f"{prose(i, 45)} {item} {prose(-i, 45)}" for i, item in enumerate(items[:5])
    ]
    texts += [
        "请问哪一条河流经过这座城市呢",
        "Who painted this? Not Guernica.",
        "哪一条河流最长？",
    ]
    result = find_leaks(
        documents(spark, texts),
        make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
    )
    assert collect_leak_pairs(result) == {(0, 0), (1, 1), (2, 2), (3, 3), (5, 1)}
    assert rows(
        result.filter("size(short_matches) > 0"), "doc_id", "short_matches"
    ) == [(4, (4,))]


def test_short_matches_are_reported_separately_and_optionally_dropped(spark):
    # Synthetic question.
    docs = documents(
        spark, [f"{prose(0, 50)} What is 17*23? {prose(1, 50)}", "What is 17*24?"]
    )
    benchmark = make_df(spark, [(7, "What is 17*23?")], BENCHMARK_SCHEMA)
    assert rows(find_leaks(docs, benchmark), "doc_id", "short_matches") == [
        (0, (7,)),
        (1, ()),
    ]
    assert rows(drop_contaminated(docs, benchmark, drop_short=True), "doc_id") == [(1,)]


def test_detects_paraphrases_in_scripts_without_spaces(spark):
    # Synthetic strings of Han characters.
    rng = random.Random(0)
    characters = [chr(code) for code in range(0x4E00, 0x5400)]

    def generate_han_text(length):
        return "".join(
            rng.choices(
                characters,
                [1 / rank for rank in range(1, len(characters) + 1)],
                k=length,
            )
        )

    items = [generate_han_text(40) for _ in range(60)]
    paraphrases = [
        "".join(
            generate_han_text(1) if i % 7 == 3 else char for i, char in enumerate(item)
        )
        for item in items[:30]
    ]
    texts = [
        *(
            generate_han_text(i) + item + generate_han_text(50)
            for i, item in enumerate(paraphrases)
        ),
        *(generate_han_text(500) for _ in range(30)),
    ]
    result = find_leaks(
        documents(spark, texts),
        make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
    )
    assert collect_leak_pairs(result) == {(i, i) for i in range(30)}


@pytest.mark.parametrize("max_columns", [1 << 16, 2_000])
def test_cosine_filter_stays_selective_for_thousands_of_items(
    spark, monkeypatch, max_columns
):
    monkeypatch.setattr(passage_space, "MAX_COLUMNS", max_columns)
    texts = [prose(f"item {i}", 40) for i in range(3_000)]
    rng = random.Random(0)
    clean_texts = [prose(i, 320) for i in range(100)]
    items = decontamination._items(
        make_df(spark, list(enumerate(texts)), BENCHMARK_SCHEMA), None
    )
    space = passage_space.fit_passage_space(
        documents(spark, clean_texts), items, rank=128, max_sample_docs=100
    )
    (search,), pair_counts = (
        decontamination._iter_leak_searches(items, 1, space, LeakRules()),
        [],
    )
    contaminated_texts = [
        f"{prose(-i, i)} {paraphrase(texts[i], 0.25, rng)}".encode() for i in range(100)
    ]
    results = enumerate(search.leaks(pa.array(contaminated_texts)))
    assert sum([leak.item_id for leak in leaks] == [i] for i, leaks in results) >= 95
    may_overlap = search._may_overlap
    monkeypatch.setattr(
        search,
        "_may_overlap",
        lambda *args: pair_counts.append(len(args[2])) or may_overlap(*args),
    )
    assert (
        not any(search.leaks(pa.array([text.encode() for text in clean_texts])))
        and sum(pair_counts) < 2_000 * 3_000 / 1_000
    )


def test_handles_edge_case_rows_and_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 100)
    items = [prose(f"item {i}", 30) for i in range(6)]
    edge_case_items = [(0, items[0]), (None, items[5]), (8, None), (9, "ka lo")]
    benchmark = make_df(
        spark, [*enumerate(items[:5]), *edge_case_items], BENCHMARK_SCHEMA
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose("clean", 300)),
        (20, "ka lo"),
        (20, "ka lo"),
    ]
    contaminated_rows = [(30, item.upper().replace(" ", ", ")) for item in items] + [
        (None, f"{prose('long', 40_000)} {items[1]}")
    ]
    docs = with_conflicting_columns(
        make_df(spark, clean_rows + contaminated_rows, SCHEMA)
    )
    decontaminated = drop_contaminated(docs, benchmark)
    assert rows(decontaminated, "doc_id", "text") == rows(
        make_df(spark, clean_rows, SCHEMA)
    )
    assert_preserves_columns(decontaminated, docs)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )


@pytest.mark.parametrize("operator", [find_leaks, drop_contaminated])
def test_passage_space_is_fitted_on_all_documents(spark, monkeypatch, operator):
    passage_counts = []

    def svd_spy(texts, passages, *sizes):
        passage_counts.append(
            sum(
                len(values)
                for batch in texts.toArrow().to_batches()
                for _, values in passages(batch)
            )
        )
        return randomized_svd(texts, passages, *sizes)

    monkeypatch.setattr(passage_space, "randomized_svd", svd_spy)
    docs = documents(spark, [prose(i, 20) for i in range(2_500)])
    operator(docs, make_df(spark, [(7, prose("item", 20))], BENCHMARK_SCHEMA))
    assert passage_counts == [2_501]


def test_pipeline_fits_passage_space_without_sampling(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        passage_space,
        "sample_values",
        lambda *args: pytest.fail("the documents were sampled"),
    )
    item = prose("item", 30)
    make_df(spark, [(7, item)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    stage = dict(corpus_pipeline.STAGES)["benchmark_decontamination"]
    assert rows(
        stage(spark, documents(spark, [item, prose("clean", 50)]), str(tmp_path)),
        "doc_id",
    ) == [(1,)]
