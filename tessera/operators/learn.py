"""A post sentiment classifier learned from labelled posts with Spark ML.

Features are the post's lower-cased word runs and word bigrams (bigrams carry negation
and intensity: ``not good``, ``what a``), hashed into a fixed-width vector, so the
feature space does not grow with the vocabulary. A multinomial logistic regression is
trained with Spark's distributed L-BFGS; training data stays partitioned across
executors and only the model's coefficients travel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WORD_RUN_PATTERN

NUM_FEATURES = 1 << 16


@dataclass
class HeldOutScore:
    n: int
    exact: float
    within_one: float


def sentiment_pipeline(reg_param: float = 0.03, tolerance: float = 1e-4) -> Pipeline:
    """text -> words -> bigrams -> hashed term counts -> IDF -> logistic regression, fitted until
    the loss changes by less than ``tolerance``."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_RUN_PATTERN,
                           gaps=False, toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    terms = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg_param, elasticNetParam=0.0, maxIter=1000, tol=tolerance)
    return Pipeline(stages=[words, bigrams, terms, tf, idf, lr])


def train(labelled: DataFrame, **params) -> PipelineModel:
    """Fit on (text, label) rows."""
    return sentiment_pipeline(**params).fit(labelled.select("text", F.col("label").cast("double")))


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(post_id, predicted INT 0..4) for every post."""
    return model.transform(posts.select("post_id", "text")).select(
        "post_id", F.col("prediction").cast("int").alias("predicted"))


def score(predicted: DataFrame, labels: DataFrame) -> HeldOutScore:
    """Exact and within-one accuracy of predictions against (post_id, label)."""
    row = (predicted.join(labels.select("post_id", "label"), "post_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("exact"),
                F.avg((F.abs(F.col("predicted") - F.col("label")) <= 1).cast("double"))
                .alias("near"))
           .first())
    return HeldOutScore(int(row["n"]), float(row["exact"] or 0.0), float(row["near"] or 0.0))
