"""A category model learned from the merchant map with Spark ML.

Descriptions are split into letter words, hashed into term frequencies and
weighted by IDF; a multinomial naive Bayes model is fitted on merchants whose
map label is known. Training and scoring are distributed Spark ML stages; the
fitted model is a small matrix (categories x hash buckets).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F


def category_pipeline(num_features: int = 1 << 16, smoothing: float = 0.5) -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", minTokenLength=2)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features)
    tf = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                    modelType="multinomial")
    return Pipeline(stages=[words, pairs, tf_words, tf_pairs, tf, idf, nb])


def train_and_predict(examples: DataFrame, to_score: DataFrame) -> DataFrame:
    """Fit on ``examples`` (text, category) and predict for ``to_score`` (key, text).

    Returns key, category (always one of the training labels) and score, the
    model's probability of that category. Without examples both are null.
    """
    if examples.isEmpty():
        return to_score.select("key", F.lit(None).cast("string").alias("category"),
                               F.lit(None).cast("double").alias("score"))
    index = StringIndexer(inputCol="category", outputCol="label").fit(examples)
    model = category_pipeline().fit(index.transform(examples))
    labels = index.labels
    scored = model.transform(to_score)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    out = back.transform(scored)
    return out.select(
        "key", F.col("predicted").alias("category"),
        F.array_max(vector_to_array("probability")).alias("score"))
