"""Test ML models, including evaluation on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from basketmine.models import labels, shoppers, themes
from basketmine.operators import neighbours
from basketmine.operators.neighbours import find_top_k_matches
from basketmine.plans import learning
from basketmine.plans.common import load_item_departments
from tests.helpers import (
    make_basket_df,
    make_df,
    collect_as_dict,
    measured_stages,
    rows,
    run_sql,
)

PURCHASES = """
    SELECT DISTINCT timezone('UTC', bought_at), receipt_id, shopper_id, sku
    FROM receipts LEFT JOIN receipt_lines USING (receipt_id) WHERE shopper_id IS NOT NULL"""


def collect_ranked_lists(ranked_df):
    """Return each key's items in rank order, asserting that ranks are consecutive and scores non-increasing."""
    ranked_lists = defaultdict(list)
    for key, rank, item, score in rows(ranked_df):
        assert rank == len(ranked_lists[key]) + 1
        assert not ranked_lists[key] or score <= ranked_lists[key][-1][1]
        ranked_lists[key].append((item, score))
    return {key: [item for item, _ in entries] for key, entries in ranked_lists.items()}


def test_top_k_matches_agree_with_brute_force(spark, any_limits):
    rng = np.random.default_rng(71)
    query_vectors = rng.integers(-2, 3, (30, 3)).astype(float)
    item_vectors = rng.integers(-2, 3, (20, 3)).astype(float)
    queries = [
        (query_id, list(vector), list(range(query_id)))
        for query_id, vector in enumerate(query_vectors)
    ]
    expected = [
        (query_id, rank, item, -neg_score)
        for query_id, scores in enumerate(query_vectors @ item_vectors.T)
        for rank, (neg_score, item) in zip(
            (1, 2, 3), sorted((-scores[item], item) for item in range(query_id, 20))
        )
    ]
    matches_df = find_top_k_matches(
        make_df(
            spark, queries, "seeker int, vector array<double>, excluded array<int>"
        ),
        make_df(
            spark, enumerate(map(list, item_vectors)), "item int, vector array<double>"
        ),
        3,
    )
    assert rows(matches_df) == expected


def test_classifier_beats_majority_class_baseline(spark, medium_tables):
    labelled = [
        row
        for row in rows(learning.trip_kind_classifier(spark, medium_tables))
        if row[1] is not None
    ]
    majority_count = max(Counter(label for _, label, _ in labelled).values())
    assert sum(
        label == predicted for _, label, predicted in labelled
    ) >= majority_count + 0.4 * len(labelled)


def test_cluster_purity_beats_majority_class_baseline(spark, medium_tables):
    trip_kinds = dict(run_sql(medium_tables, "SELECT cart_id, trip_kind FROM carts")[1])
    assignments = rows(learning.basket_clusters(spark, medium_tables))
    counts_by_cluster = defaultdict(Counter)
    for cart_id, _, cluster in assignments:
        counts_by_cluster[cluster].update(filter(None, [trip_kinds[cart_id]]))
    overall_counts = sum(counts_by_cluster.values(), Counter())
    assert counts_by_cluster.keys() <= set(range(8))
    n_in_majority = sum(
        max(counts.values(), default=0) for counts in counts_by_cluster.values()
    )
    assert n_in_majority >= max(overall_counts.values()) + 0.15 * overall_counts.total()


def test_saved_cluster_model_handles_identical_baskets_and_unseen_items(
    spark, tmp_path
):
    labels.train_clusters(
        make_basket_df(spark, ["a", "a", "a"]), 8, str(tmp_path / "model")
    )
    predictions_df = labels.predict(
        make_basket_df(spark, ["a", "z"]), str(tmp_path / "model")
    )
    assert rows(predictions_df, "prediction") == [(0,), (0,)]


def test_topic_model_recovers_synthetic_topics_and_mixtures(spark):
    rng = random.Random(72)
    train_baskets = [
        rng.sample(topic, 5) for topic in ("abcdefgh", "stuvwxyz") for _ in range(300)
    ]
    model = themes.train_topic_model(
        make_basket_df(spark, train_baskets), n_themes=2, n_steps=10
    )
    test_df = make_basket_df(spark, ["abcd", "wxyz", "abyz", ""])
    mixtures = collect_as_dict(
        themes.infer_topic_mixtures(test_df, model), "items", "mixture"
    )
    first = mixtures[tuple("abcd")]
    second = mixtures[tuple("wxyz")]
    assert min(max(first), max(second)) > 0.8
    assert np.argmax(first) != np.argmax(second)
    assert mixtures[tuple("abyz")] == pytest.approx((0.5, 0.5), abs=0.1)
    assert mixtures[()] == (0.5, 0.5)
    weights_df = themes.topic_model_to_df(spark, model)
    assert collect_as_dict(
        weights_df.groupBy("theme_id").sum("weight")
    ) == pytest.approx({0: 1, 1: 1})
    assert set(
        collect_as_dict(themes.get_distinctive_items(weights_df, 8))[np.argmax(first)]
    ) == set("abcdefgh")


def test_topic_model_trains_on_every_basket_and_item(spark, monkeypatch):
    monkeypatch.setattr(themes, "_DECAY", 1)
    baskets_df = make_basket_df(spark, [[f"item{i}"] for i in range(200)])
    model = themes.train_topic_model(baskets_df, n_themes=1, n_steps=4)
    assert model.weights == pytest.approx(np.full((200, 1), 1 / 200))


def test_item_features_do_not_collide(spark, tmp_path):
    baskets_df = spark.range(20_000).selectExpr(
        "array(concat('item', id)) AS items", "string(id % 2) AS parity"
    )
    labels.train_classifier(baskets_df, "parity", str(tmp_path / "model"))
    assert (
        labels.predict(baskets_df, str(tmp_path / "model"))
        .filter("prediction != parity")
        .isEmpty()
    )


def test_every_receipt_has_valid_topic_mixture(spark, odd_tables):
    actual = rows(learning.basket_themes(spark, odd_tables))
    assert [row[:1] for row in actual] == run_sql(
        odd_tables, "SELECT DISTINCT receipt_id FROM receipt_lines"
    )[1]
    assert all(
        sum(row[4:]) == pytest.approx(1) and row[4 + row[2]] == max(row[4:])
        for row in actual
    )


def test_nearest_neighbours_are_exact_and_share_departments_above_chance(
    spark, medium_tables, tmp_path
):
    neighbours_df = learning.product_vectors(
        spark, medium_tables, output=str(tmp_path / "vectors")
    )
    vectors = collect_as_dict(spark.read.parquet(str(tmp_path / "vectors")))
    matrix = np.array(list(vectors.values()))
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -2)
    actual = rows(neighbours_df)
    assert matrix.shape[1] == 32
    assert [row[3] for row in actual] == pytest.approx(
        list(-np.sort(-similarities)[:, :5].ravel())
    )
    dept_sizes = Counter(
        dept
        for sku, dept in rows(load_item_departments(spark, medium_tables))
        if sku in vectors
    )
    random_baseline = sum(size * (size - 1) for size in dept_sizes.values()) / (
        len(vectors) * (len(vectors) - 1)
    )
    assert np.mean([row[4] for row in actual]) >= 5 * random_baseline


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium_tables
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for bought_at, _, shopper, sku in run_sql(
        medium_tables, f"{PURCHASES} AND sku IS NOT NULL"
    )[1]:
        (train if bought_at < datetime(2024, 5, 1) else holdout)[shopper].add(sku)
    popularity = Counter(sku for skus in train.values() for sku in skus)
    best_sellers = sorted(popularity, key=lambda sku: (-popularity[sku], sku))
    predictions = collect_ranked_lists(
        learning.shopper_recommendations(spark, medium_tables)
    )
    assert predictions.keys() == train.keys()
    assert all(
        len((set(skus) & popularity.keys()) - train[shopper]) == 10
        for shopper, skus in predictions.items()
    )
    baseline = {
        shopper: [sku for sku in best_sellers if sku not in skus][:10]
        for shopper, skus in train.items()
    }
    hits = [
        sum(len(holdout[shopper].intersection(recs[shopper])) for shopper in train)
        for recs in (predictions, baseline)
    ]
    assert hits[0] > hits[1]


def test_next_basket_predictions_beat_popularity_baseline(spark, medium_tables):
    popularity = Counter()
    train_shoppers = set()
    next_receipt = {}
    next_basket = defaultdict(set)
    for bought_at, receipt, shopper, sku in run_sql(medium_tables, PURCHASES)[1]:
        if bought_at < datetime(2024, 6, 1):
            train_shoppers.add(shopper)
            popularity.update(filter(None, [sku]))
        elif next_receipt.setdefault(shopper, receipt) == receipt:
            next_basket[shopper].add(sku)
    predictions = collect_ranked_lists(
        learning.next_basket_prediction(spark, medium_tables)
    )
    assert predictions.keys() == train_shoppers
    assert all(
        len(set(skus) & popularity.keys()) == 10 for skus in predictions.values()
    )
    best_sellers = [sku for sku, _ in popularity.most_common(10)]
    hits = sum(
        len(next_basket[shopper].intersection(skus))
        for shopper, skus in predictions.items()
    )
    assert hits >= 1.05 * sum(
        len(next_basket[shopper].intersection(best_sellers))
        for shopper in train_shoppers
    )


def test_top_k_search_prunes_low_norm_items(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(neighbours, "_FIRST_ITEMS", 4, raising=False)
    rng = np.random.default_rng(72)
    query_vectors = rng.normal(size=(400, 3))
    item_vectors = rng.normal(size=(3_000, 3)) / np.arange(1, 3_001)[:, None]
    excluded = [list(range(500)), *([query_id % 7] for query_id in range(1, 400))]
    queries = zip(range(400), map(list, query_vectors), excluded)
    queries = make_df(
        spark, queries, "seeker int, vector array<double>, excluded array<int>"
    )
    items_df = make_df(
        spark, enumerate(map(list, item_vectors)), "item int, vector array<double>"
    )
    with measured_stages(spark) as stages:
        actual = collect_ranked_lists(find_top_k_matches(queries, items_df, 3))
    for query_id, scores in enumerate(query_vectors @ item_vectors.T):
        scores[excluded[query_id]] = -np.inf
        assert actual[query_id] == list(np.argsort(-scores)[:3])
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 30_000


def test_als_factors_do_not_depend_on_in_task_aggregation_limit(spark, monkeypatch):
    rng = random.Random(73)
    baskets_df = make_basket_df(
        spark, [rng.sample(range(600), rng.randint(1, 40)) for _ in range(100)], "int"
    )
    baskets_df, factors = baskets_df.withColumn("shopper_id", baskets_df.basket_id), []
    for n_summed in (1_000, 20):
        monkeypatch.setattr(shoppers, "_SUMMED_ITEMS", n_summed)
        factors.append(
            [
                vector
                for _, vector in rows(
                    shoppers.train_als(baskets_df, rank=4, n_iterations=2)[1]
                )
            ]
        )
    assert np.allclose(*factors)
