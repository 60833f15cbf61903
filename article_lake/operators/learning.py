"""Spark ML models over article words: category and language classifiers and theme clusters.

Classifiers use hashed word presence (binary term features) with complement naive Bayes; clusters use
normalised TF-IDF vectors with k-means. All are Spark ML stages, so training and scoring are
distributed like any other job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_lake.functions.text import article_tokens

FEATURES = 1 << 18


def with_words(articles: DataFrame, min_letters: int = 1) -> DataFrame:
    """Add ``words``: the article's tokens of at least ``min_letters`` letters."""
    words = F.filter(article_tokens("title", "description"), lambda t: F.length(t) >= min_letters)
    return articles.withColumn("words", words)


def train_classifier(rows: DataFrame, label: str, smoothing: float = 0.1) -> PipelineModel:
    """A complement naive Bayes model from the presence of words in ``words`` to ``label``.

    Every word counts, also a rare one; hashing them into ``FEATURES`` places bounds the model whatever the
    vocabulary. Each label is judged by the words of all others, which keeps a frequent label from winning by
    its size. ``prediction_label`` of the fitted model is the label text.
    """
    stages = [
        StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip"),
        HashingTF(inputCol="words", outputCol="_features", numFeatures=FEATURES, binary=True),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction", smoothing=smoothing, modelType="complement"),
    ]
    fitted = Pipeline(stages=stages).fit(rows)
    labels = fitted.stages[0].labelsArray[0]
    to_text = IndexToString(inputCol="_prediction", outputCol="prediction_label", labels=list(labels))
    return PipelineModel(stages=[*fitted.stages[1:], to_text])


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str], name: str) -> DataFrame:
    """``keep`` columns with the model's label as ``name``."""
    return model.transform(rows).select(*keep, F.col("prediction_label").alias(name))


def accuracy(model: PipelineModel, rows: DataFrame, label: str) -> float:
    """Share of ``rows`` whose predicted label equals ``label``."""
    scored = model.transform(rows)
    return scored.agg(F.avg((F.col("prediction_label") == F.col(label)).cast("double"))).first()[0] or 0.0


def theme_clusters(articles: DataFrame, k: int = 8, seed: int = 7, min_letters: int = 4) -> DataFrame:
    """``(id, cluster)``: k-means over normalised TF-IDF vectors of each article's words."""
    rows = with_words(articles, min_letters)
    stages = [
        HashingTF(inputCol="words", outputCol="_tf", numFeatures=FEATURES),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_features"),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(rows)
    return model.transform(rows).select("id", F.col("cluster").cast("int"))
