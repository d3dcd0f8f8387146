"""Basket classification and clustering, using only the items as features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    ElementwiseProduct,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame

from basketmine.models.catalogue import collect_distinct_items
from basketmine.operators.baskets import materialize_baskets
from basketmine.sources.scratch import materialize


def train_classifier(baskets: DataFrame, label_col: str, model_path: str) -> None:
    """Fit a naive Bayes classifier and save the model. Requires at least one labelled basket."""
    baskets = materialize(baskets.select("items", label_col).dropna())
    indexer = StringIndexer(inputCol=label_col, outputCol="_label").fit(baskets)
    stages = [
        _fit_feature_pipeline(baskets, "_features", len(indexer.labels)),
        NaiveBayes(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_class",
            probabilityCol="",
            smoothing=0.3,
        ),
        IndexToString(inputCol="_class", outputCol="prediction", labels=indexer.labels),
    ]
    Pipeline(stages=stages).fit(indexer.transform(baskets)).save(model_path)


def train_clusters(
    baskets: DataFrame, n_clusters: int, model_path: str, seed: int = 0
) -> None:
    """Fit k-means to the non-empty baskets and save the model. Requires at least one non-empty basket.

    Uses IDF weighting and cosine distance, so that clusters reflect basket contents rather than
    basket size or very common items such as carrier bags.
    """
    baskets = materialize_baskets(baskets)
    feature_pipeline = _fit_feature_pipeline(baskets, "_held", n_clusters)
    idf_weights = IDF(inputCol="_held").fit(feature_pipeline.transform(baskets)).idf
    stages = [
        feature_pipeline,
        # Keep a small weight for items present in every basket, as cosine distance is undefined for a zero vector.
        ElementwiseProduct(
            inputCol="_held", outputCol="_features", scalingVec=idf_weights + 0.01
        ),
        KMeans(
            featuresCol="_features",
            k=n_clusters,
            distanceMeasure="cosine",
            maxIter=15,
            seed=seed,
        ),
    ]
    Pipeline(stages=stages).fit(baskets).save(model_path)


def predict(baskets: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model and add its ``prediction`` column: a class label or a zero-based cluster index."""
    return (
        PipelineModel.load(model_path)
        .transform(baskets)
        .select(*baskets.columns, "prediction")
    )


def _fit_feature_pipeline(
    baskets: DataFrame, output_col: str, n_groups: int
) -> PipelineModel:
    """Fit one binary feature per training item, plus a constant one so that baskets of unseen items are non-zero."""
    items_with_sentinel = "array_append(CAST(items AS ARRAY<STRING>), '')"
    sentinel_transformer = SQLTransformer(
        statement=f"SELECT *, {items_with_sentinel} AS _marked FROM __THIS__"
    )
    n_features = len(collect_distinct_items(baskets, n_groups)) + 1
    vectorizer = CountVectorizer(
        inputCol="_marked", outputCol=output_col, vocabSize=n_features, binary=True
    )
    return Pipeline(stages=[sentinel_transformer, vectorizer]).fit(baskets)
