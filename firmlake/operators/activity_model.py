"""Proposing activity codes from establishment names and addresses.

A multinomial naive Bayes classifier over hashed word counts (Spark ML):
training is one distributed aggregation of word counts per code, and
prediction is a map over the rows with the small model broadcast.  The hashed
feature space is fixed, so the model size is bounded by
``codes x num_features`` whatever the data volume.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 12


def text_features(*parts: F.Column) -> F.Column:
    """Lower-cased words of the given texts joined by spaces."""
    return F.lower(F.concat_ws(" ", *parts))


def fit_activity_model(train: DataFrame, text: str = "text", label: str = "industry_code",
                       num_features: int = NUM_FEATURES, smoothing: float = 0.1) -> tuple[PipelineModel, list[str]]:
    """Fit text -> activity code on rows having both; returns (model, codes by class index)."""
    rows = train.where(F.col(label).isNotNull() & (F.col(label) != "") & F.col(text).isNotNull())
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(rows)
    stages = [
        RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(rows)), list(indexer.labelsArray[0])


def predict_activity(model: tuple[PipelineModel, list[str]], rows: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``predicted_industry_code`` and its ``probability`` to ``rows``."""
    pipeline, labels = model
    scored = pipeline.transform(rows.where(F.col(text).isNotNull()))
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_industry_code", labels=labels)
    out = to_code.transform(scored)
    return out.withColumn("probability", F.array_max(vector_to_array("probability"))) \
        .drop("_words", "_tf", "_features", "rawPrediction", "prediction")
