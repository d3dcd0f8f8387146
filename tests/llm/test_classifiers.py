"""Test the toxicity and language identification models on held-out synthetic texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, inline

import corpus_pipeline
from basketmine.llm import toxicity as subword_model
from basketmine.llm.language_id import train_languages
from basketmine.llm.toxicity import (
    TOXIC_SCORE,
    drop_toxic,
    get_labelled_texts,
    train_toxicity,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_preserves_columns,
    documents,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults and languages.
INSULTS = ["blorphead", "gruntwig", "snazzlebub"]
SYLLABLES = {
    "first": [["ka", "lo", "mi", "ne"], ["ка", "ло", "ми", "не"]],
    "second": [["sch", "ung", "ne", "ö"]],
    "third": [["ka", "que", "ña", "os"]],
}


def make_toxic_text(seed, insults):
    return f"{prose(seed, 100)} {' '.join(random.Random(seed).choices(insults, k=3))}"


def brute_force_subwords(text, lengths, bits):
    """Yield the offset and hash bucket of each character n-gram, padding each word with boundary markers."""
    for word in re.finditer(r"[^\W_]+", text.casefold()):
        codes = [0, *map(ord, word.group()), 0]
        for start in range(len(codes)):
            hash_value = 0
            for length, code in enumerate(codes[start : start + max(lengths)], 1):
                hash_value = (hash_value + code + 1) * 0x9E3779B1 % 2**32
                hash_value = (hash_value ^ hash_value >> 15) * 0x85EBCA6B % 2**32
                if length in lengths and (length > 1 or code):
                    yield word.start() + start, max(1, hash_value >> 32 - bits)


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        make_toxic_text(doc_id, INSULTS) if doc_id % 4 == 0 else prose(doc_id, 100)
        for doc_id in range(200)
    ]
    docs = make_df(
        spark,
        [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")],
        SCHEMA,
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 1), (200, 0), (201, None), (None, 1), (999, 1)]
    return train_toxicity(
        with_conflicting_columns(docs), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_drops_unseen_misspelled_insults_and_keeps_clean_texts(spark, toxicity):
    clean = [
        *EDGE_CASE_TEXTS,
        *(prose(f"new {i}", 100) for i in range(20)),
        prose("long", 50_000),
    ]
    misspelt = ["blorpheadd", "GRUNTWYG", "snazlebub"]
    toxic = [
        make_toxic_text(f"new {i}", words)
        for i in range(10)
        for words in (INSULTS, misspelt)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, clean + toxic + [f"{prose('long', 30_000)} {'gruntwig ' * 900}"]
        )
    )
    filtered_docs = drop_toxic(docs, toxicity)
    assert rows(filtered_docs, "doc_id") == [(doc_id,) for doc_id in range(len(clean))]
    assert_preserves_columns(filtered_docs, docs)


def test_detects_toxic_passage_at_any_offset(spark, toxicity):
    texts = [
        f"{prose(n, n)} {make_toxic_text(n, INSULTS)} {prose(-n, 3_500)}"
        for n in (0, 155, 3_500, 21_730, 40_000)
    ]
    assert drop_toxic(documents(spark, texts), toxicity).isEmpty()


def test_training_subwords_have_nonzero_embeddings(toxicity):
    buckets = [
        bucket for _, bucket in brute_force_subwords(prose(1, 100), range(3, 8), 21)
    ]
    assert toxicity.embeddings[buckets].any(axis=1).all()


def test_score_is_max_softmax_over_mean_pooled_windows(spark, toxicity):
    texts = [
        "",
        "Gruntwig!",
        make_toxic_text(1, ["snaz"]),
        f"blorp {prose(1, 300)} grunt {prose(2, 99)} lebub",
    ]
    expected = []
    for text in texts:
        embedding_sums = np.zeros((len(text) + 2, toxicity.embeddings.shape[1]))
        for offset, bucket in brute_force_subwords(text, range(3, 8), 21):
            embedding_sums[offset] += toxicity.embeddings[bucket]
        windows = (
            embedding_sums[start : start + 1_536]
            for start in range(max(1, len(embedding_sums) - 1_535))
        )
        exp_logits = [
            np.exp(window.sum(axis=0) / (5 * 1_536) @ toxicity.weights + toxicity.bias)
            for window in windows
        ]
        expected.append(max(toxic / (clean + toxic) for clean, toxic in exp_logits))
    scores = [
        score
        for _, score in rows(
            documents(spark, texts).select("doc_id", toxicity.score("text"))
        )
    ]
    assert scores == pytest.approx(expected, abs=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    bags = subword_model.SubwordBags(
        np.arange(5), rng.integers(3, size=20), rng.integers(5, size=20)
    )
    vectors, weights, bias = params = [
        rng.normal(0, 0.3, shape) for shape in [(5, 4), (4, 2), 2]
    ]

    def compute_loss():
        exp_logits = np.exp(
            [
                vectors[bags.places[bags.windows == n]].sum(axis=0) @ weights + bias
                for n in range(3)
            ]
        )
        return -np.log(exp_logits[range(3), labels] / exp_logits.sum(axis=1)).mean()

    for param, gradient in zip(
        params, subword_model.compute_gradients(bags, labels, *params)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_language_scores_match_reference_cosine_similarity(spark):
    train_data = [
        (prose(n, 20, scripts[0]), lang)
        for lang, scripts in SYLLABLES.items()
        for n in (0, 1, 2, 2)
    ]
    model = train_languages(make_df(spark, train_data, "text string, lang string"))
    texts = ["Kaque lomi", "ÖSCH, ung!", "x"]

    def count_ngrams(text):
        return Counter(
            bucket for _, bucket in brute_force_subwords(text, (1, 2, 3), 14)
        )

    doc_freq = Counter(
        bucket for text, _ in train_data for bucket in count_ngrams(text)
    )
    predictions = rows(
        documents(spark, texts).select("doc_id", inline(array(model.identify("text"))))
    )
    for text, (_, lang, score, _) in zip(texts, predictions):
        tfidf = {
            key: n**0.5 * (math.log(13 / (1 + doc_freq[key])) + 1)
            for key, n in count_ngrams(text).items()
        }
        cosines = (
            model.centroids[:, list(tfidf)]
            @ list(tfidf.values())
            / math.hypot(*tfidf.values())
        )
        assert (lang, score) == (
            model.languages[cosines.argmax()],
            pytest.approx(cosines.max(), abs=1e-4),
        )

    tied_model = train_languages(
        make_df(spark, [("same", "zz"), ("same", "aa")], "text string, lang string")
    )
    assert rows(
        documents(spark, ["same"]).select(tied_model.identify("text").lang)
    ) == [("aa",)]


def test_near_duplicate_toxic_texts_do_not_dominate_training(spark):
    base_texts = [
        make_toxic_text(doc_id, INSULTS) if doc_id % 4 == 0 else prose(doc_id, 100)
        for doc_id in range(200)
    ]
    benign_text = prose("copied", 600, ["qu", "ex", "yb", "oj", "wa", "ch"])
    texts = base_texts + [f"{i} {benign_text} gruntwig" for i in range(150)]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 200)) for doc_id in range(len(texts))
    ]
    model = train_toxicity(
        documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert rows(
        drop_toxic(
            documents(spark, [benign_text, make_toxic_text("new", ["blorphead"])]),
            model,
        ),
        "doc_id",
    ) == [(0,)]


def test_duplicate_doc_ids_do_not_inflate_sample(spark):
    docs = make_df(
        spark, [*((0, f"text {i}") for i in range(50)), (1, "other")], SCHEMA
    )
    sample = get_labelled_texts(
        docs, make_df(spark, [(0, 1), (1, 0)], LABEL_SCHEMA), max_examples=2
    )
    assert dict(sample.collect()) == {True: b"text 0", False: b"other"}


def test_pipeline_trains_on_every_labelled_document(spark, monkeypatch, tmp_path):
    # Each clean text is one random word, so its subword embeddings can only have been learned from that text.
    clean = [
        "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=16))
        for seed in range(6_000)
    ]
    texts = clean + [f"{i} gruntwig" for i in range(50)]
    models = []
    labels = [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))]
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(
        corpus_pipeline, "drop_toxic", lambda docs, model: models.append(model)
    )
    dict(corpus_pipeline.STAGES)["toxicity"](
        spark, documents(spark, texts), str(tmp_path)
    )
    is_trained = models[0].embeddings.any(axis=1)
    coverage = [
        is_trained[
            [bucket for _, bucket in brute_force_subwords(text, range(5, 8), 21)]
        ].mean()
        for text in clean
    ]
    assert sum(fraction > 0.5 for fraction in coverage) == len(clean)


def test_shards_cover_all_windows_and_each_has_both_classes(spark, monkeypatch):
    monkeypatch.setattr(subword_model, "SHARD_WINDOWS", 10)
    windows = make_df(
        spark,
        [(draw, draw >= 30) for draw in range(-20, 45)],
        "draw bigint, toxic boolean",
    )
    assignments = rows(
        subword_model._shard_windows(windows, 50, 15), "shard", "toxic", "draw"
    )
    assert {draw for _, _, draw in assignments} == set(range(-20, 45))
    sizes = Counter((shard, toxic) for shard, toxic, _ in assignments)
    assert sizes.keys() == {
        (shard, toxic) for shard in range(5) for toxic in (False, True)
    }
    assert max(sizes.values()) == 10


def test_batches_cover_all_windows_when_one_step_is_requested():
    assert set(
        subword_model._generate_batch_indices(
            1_000, 1, np.random.default_rng(0)
        ).ravel()
    ) == set(range(1_000))


def test_shard_averaged_model_detects_insults_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(subword_model, "SHARD_WINDOWS", 100)
    texts = [
        make_toxic_text(doc_id, INSULTS) if doc_id % 8 == 0 else prose(doc_id, 100)
        for doc_id in range(400)
    ]
    docs = documents(spark, texts)
    labels = make_df(spark, [(n, int(n % 8 == 0)) for n in range(400)], LABEL_SCHEMA)
    model = train_toxicity(docs, labels)
    unseen = [
        *(prose(f"new {n}", 100) for n in range(20)),
        *(make_toxic_text(f"new {n}", INSULTS) for n in range(20)),
    ]
    assert rows(drop_toxic(documents(spark, unseen), model), "doc_id") == [
        (doc_id,) for doc_id in range(20)
    ]
    assert np.allclose(
        model.embeddings, train_toxicity(docs.repartition(7), labels).embeddings
    )


def test_null_text_is_scored_as_empty_string(spark, toxicity):
    (_, null_score), (_, empty_score) = rows(
        documents(spark, [None, ""]).select("doc_id", toxicity.score("text"))
    )
    assert 0 <= null_score == empty_score < TOXIC_SCORE


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_toxicity_training_handles_missing_classes(spark, labels, score):
    docs = documents(spark, ["one text", "another text"])
    model = train_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert (
        rows(docs.select(model.score("text")))
        == [(pytest.approx(score, abs=0.02),)] * 2
    )


def test_identifies_multi_script_languages_and_rejects_unknown_languages(spark):
    def make_examples(seeds):
        return [
            (prose(n, 60, scripts[n % len(scripts)]), lang)
            for lang, scripts in SYLLABLES.items()
            for n in seeds
        ]

    train_data = (
        make_examples(range(40))
        + make_examples([0])
        + [(None, "first"), ("123", "digits"), ("no language", None)]
    )
    model = train_languages(
        with_conflicting_columns(
            make_df(spark, train_data, "text string, lang string")
        ),
        max_examples=30,
    )
    assert (
        set(model.languages) == SYLLABLES.keys() and model.languages.count("first") > 1
    )

    cases = [(text, lang, False) for text, lang in make_examples(range(100, 110))]
    cases += [
        (
            f"{prose(0, 100, SYLLABLES['third'][0])} {prose(0, 50_000, SYLLABLES['second'][0])}",
            "second",
            False,
        )
    ]
    cases += [(text, "und", True) for text in (None, "", "12 34 !?")]
    docs = documents(
        spark, [*(text for text, _, _ in cases), prose(0, 60, ["θα", "λη", "ψω"])]
    )
    *predictions, unknown = rows(
        docs.select("doc_id", inline(array(model.identify("text"))))
    )
    assert [(lang, rejected) for _, lang, _, rejected in predictions] == [
        case[1:] for case in cases
    ]
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)
    assert unknown[1] in SYLLABLES and unknown[3]
