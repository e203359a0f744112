"""Learned post sentiment: train on labelled posts, hold some out, predict every post."""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import learn as L
from tessera.plans.reports import posts
from tessera.session import fresh_path
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

# Labelled posts whose id leaves this remainder modulo HOLD_OUT_MOD are never trained on;
# they measure the model.
HOLD_OUT_MOD = 5
HOLD_OUT_REMAINDER = 0


def learned_post_sentiment(spark: SparkSession, tables: str, model_path: str | None = None,
                           reg_param: float = 0.03) -> DataFrame:
    """Train on the labelled posts outside the hold-out, save the model, log the
    hold-out exact and within-one accuracy, and return (post_id, predicted) for every
    post."""
    all_posts = posts(spark, tables, ["post_id", "text"])
    labels = read_table(spark, tables, "post_labels").withColumnRenamed("sentiment", "label")
    held = (F.col("post_id") % HOLD_OUT_MOD) == HOLD_OUT_REMAINDER
    # the labelled posts are a small share of all posts; keep them for the several passes
    # of fitting (feature weights, then the regression's iterations) and for scoring
    labelled = all_posts.join(labels, "post_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = L.train(labelled.where(~held), reg_param=reg_param)
        result = L.score(L.predict(model, labelled.where(held)), labelled.where(held))
    finally:
        labelled.unpersist()
    path = model_path or fresh_path(spark, "post-sentiment-model")
    model.write().save(path)
    log.warning("post sentiment hold-out: n=%d exact=%.3f within_one=%.3f (model at %s)",
                result.n, result.exact, result.within_one, path)
    spark.createDataFrame([(json.dumps(result.__dict__),)], "value string") \
        .write.mode("overwrite").text(path + "-holdout-score")
    return L.predict(model, all_posts)
