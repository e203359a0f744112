"""Held-out accuracy of the learned post sentiment on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import learn as L
from tessera.plans.reports import posts
from tessera.sources.tables import read_table

from helpers import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    all_posts = posts(spark, folder, ["post_id", "text"])
    labels = read_table(spark, folder, "post_labels").withColumnRenamed("sentiment", "label")
    held = (F.col("post_id") % 5) == 0
    model = L.train(all_posts.join(labels, "post_id").where(~held))
    predicted = L.predict(model, all_posts)
    assert predicted.count() == all_posts.count()
    assert predicted.where((F.col("predicted") < 0) | (F.col("predicted") > 4)).count() == 0
    score = L.score(predicted.where(held), labels.where(held))
    assert score.n > 0 and score.exact >= 0.70 and score.within_one >= 0.85
