"""Plans that train order, product and shopper models. Each model is saved, and inference uses the saved copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    get,
    lit,
    size,
)

from basketmine.functions import utc
from basketmine.models import labels, shoppers, themes, vectors
from basketmine.operators.baskets import get_basket_stats, materialize_baskets
from basketmine.plans.common import (
    TRAINING_END,
    load_cart_baskets,
    load_item_departments,
    load_header_baskets,
    load_receipt_baskets,
)
from basketmine.sources.results import write_table
from basketmine.sources.scratch import broadcast_if_small, scratch_path

_N_TOPICS = 8


def trip_kind_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on labelled web orders before ``TRAINING_END`` and predict the trip kind of later ones."""
    baskets = materialize_baskets(
        load_cart_baskets(spark, data_dir, "trip_kind", "ordered_at")
    )
    is_training = col("ordered_at") < utc.start_of_day(TRAINING_END)
    train_baskets = baskets.filter(is_training & col("trip_kind").isNotNull())
    test_baskets = baskets.filter(~is_training)
    if train_baskets.isEmpty():
        predictions = test_baskets.withColumn("prediction", lit(None).cast("string"))
    else:
        output = output or scratch_path(spark, "classifier")
        labels.train_classifier(train_baskets, "trip_kind", output)
        predictions = labels.predict(test_baskets, output)
    return predictions.select("basket_id", "trip_kind", "prediction").toDF(
        "cart_id", "trip_kind", "predicted_kind"
    )


def basket_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each non-empty web order to one of eight clusters (shopping missions), without using the labels."""
    baskets = materialize_baskets(
        load_cart_baskets(spark, data_dir).filter(size("items") > 0)
    )
    if baskets.isEmpty():
        assignments = baskets.withColumn("prediction", lit(0))
    else:
        output = output or scratch_path(spark, "clusters")
        labels.train_clusters(baskets, 8, output)
        assignments = labels.predict(baskets, output)
    return assignments.select("basket_id", size("items"), "prediction").toDF(
        "cart_id", "n_items", "cluster_id"
    )


def basket_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each receipt's mixture of eight topics, its dominant topic and that topic's distinctive products.

    The topic model is saved as the ``themes`` table, which has every product's weight in every topic.
    """
    baskets = materialize_baskets(load_receipt_baskets(spark, data_dir))
    dominant_topic = (array_position("mixture", array_max("mixture")) - 1).cast("int")
    if get_basket_stats(baskets).n_items:
        output = output or scratch_path(spark, "themes")
        weights = write_table(
            themes.topic_model_to_df(
                spark, themes.train_topic_model(baskets, _N_TOPICS)
            ),
            f"{output}/themes",
        )
        model = themes.topic_model_from_df(weights)
        topic_skus = themes.get_distinctive_items(weights, 3).select(
            "theme_id", array_join("typical", ",").alias("theme_skus")
        )
        basket_topics = themes.infer_topic_mixtures(baskets, model).withColumn(
            "theme_id", dominant_topic
        )
        basket_topics = basket_topics.join(
            broadcast_if_small(topic_skus), "theme_id", "left"
        )
    else:
        uniform_mixture = array_repeat(lit(1 / _N_TOPICS), _N_TOPICS)
        basket_topics = baskets.withColumns(
            {"mixture": uniform_mixture, "theme_id": lit(0), "theme_skus": lit("")}
        )
    return basket_topics.select(
        col("basket_id").alias("receipt_id"),
        size("items").alias("n_items"),
        col("theme_id").alias("main_theme"),
        col("theme_skus").alias("main_theme_skus"),
        *(
            get("mixture", topic_id).alias(f"theme_{topic_id}")
            for topic_id in range(_N_TOPICS)
        ),
    )


def product_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save 32-dimensional embeddings of products on 20+ receipts and return each one's five nearest neighbours."""
    embeddings = vectors.train_item_embeddings(
        load_receipt_baskets(spark, data_dir), min_count=20, size=32
    )
    saved_embeddings = write_table(embeddings, output or scratch_path(spark, "vectors"))
    item_departments = broadcast_if_small(load_item_departments(spark, data_dir))
    is_same_department = coalesce(
        col("department_id") == col("neighbour_department_id"), lit(False)
    )
    return (
        vectors.find_nearest_items(saved_embeddings, 5)
        .join(item_departments, "item", "left")
        .join(
            item_departments.toDF("neighbour", "neighbour_department_id"),
            "neighbour",
            "left",
        )
        .select(
            col("item").alias("sku"),
            "neighbour_rank",
            "neighbour",
            "cosine",
            is_same_department.alias("same_department"),
        )
    )


def shopper_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten products that each shopper has not bought yet, using ALS collaborative filtering."""
    output = output or scratch_path(spark, "tastes")
    shopper_factors, item_factors = shoppers.train_als(
        _load_loyalty_card_baskets(spark, data_dir, before=TRAINING_END)
    )
    shopper_factors = write_table(shopper_factors, f"{output}/shoppers")
    item_factors = write_table(item_factors, f"{output}/items")
    recommendations = shoppers.recommend_new_items(shopper_factors, item_factors, 10)
    return write_table(
        recommendations.withColumnRenamed("item", "sku"), f"{output}/suggestions"
    )


def next_basket_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the ten most likely products in each shopper's first basket on or after 2024-06-01."""
    predictions = shoppers.predict_next_basket(
        _load_loyalty_card_baskets(spark, data_dir, before="2024-06-01"), 10
    )
    return write_table(
        predictions.withColumnRenamed("item", "sku"),
        output or scratch_path(spark, "predictions"),
    )


def _load_loyalty_card_baskets(
    spark: SparkSession, data_dir: str, before: str
) -> DataFrame:
    baskets = load_header_baskets(spark, data_dir, "shopper_id", "bought_at")
    return (
        baskets.dropna(subset="shopper_id")
        .filter(col("bought_at") < utc.start_of_day(before))
        .drop("bought_at")
    )
