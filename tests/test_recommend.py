"""Taste learning, recommendations and similar items against plain versions."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from helpers import data_dir
from tessera.operators import recommend, similar

RATING = "user_id string, item_id string, rating double"


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up users of two tastes: each likes one half of the items."""
    pick = np.random.default_rng(4)
    rows = [(f"u{u}", f"i{i}", 4.5 if (u + i) % 2 else 1.5) for u, i in product(range(30), range(20)) if pick.random() < 0.5]
    return spark.createDataFrame(rows, RATING).persist()


@pytest.fixture(scope="module")
def tastes(rated):
    return recommend.learn_tastes(rated)


def test_tastes_predict_pairs_not_seen(spark, rated, tastes):
    seen = {(r.user_id, r.item_id) for r in rated.collect()}
    pairs = [(f"u{u}", f"i{i}") for u, i in product(range(30), range(20)) if (f"u{u}", f"i{i}") not in seen]
    got = recommend.predict_ratings(spark.createDataFrame(pairs, "user_id string, item_id string"), tastes).collect()
    right = [(r.predicted > 3) == (int(r.user_id[1:]) + int(r.item_id[1:])) % 2 for r in got]
    assert len(got) == len(pairs) and np.mean(right) > 0.95


def test_unknown_users_and_items_get_a_rating(spark, tastes):
    pairs = spark.createDataFrame([("u1", "new"), ("new", "i1"), ("new", "new"), (None, None)], "user_id string, item_id string")
    got = recommend.predict_ratings(pairs, recommend.load_tastes(spark, tastes.path)).collect()
    assert len(got) == 4 and all(1.5 <= r.predicted <= 4.5 for r in got)
    assert [r.predicted for r in got if r.user_id != "u1" and r.item_id != "i1"] == pytest.approx([tastes.mean] * 2)


@pytest.mark.parametrize("block", [7, 4096])
def test_recommendations_are_the_best_unrated_items(spark, rated, tastes, monkeypatch, block):
    monkeypatch.setattr(recommend, "BLOCK", block)
    side = {name: {r.id: (r.bias, np.array(r.taste)) for r in tastes.table(spark, name).collect()} for name in ("users", "items")}
    seen = {(r.user_id, r.item_id) for r in rated.collect()}
    got = defaultdict(dict)
    for r in recommend.recommend_items(tastes, rated, 5).collect():
        got[r.user_id][r["rank"]] = r.item_id
    assert set(got) == set(side["users"])
    for user, (_, taste) in side["users"].items():
        scores = sorted((-(taste @ t + b) for i, (b, t) in side["items"].items() if (user, i) not in seen))
        found = [-(taste @ side["items"][i][1] + side["items"][i][0]) for _, i in sorted(got[user].items())]
        assert not any((user, i) in seen for i in got[user].values())
        np.testing.assert_allclose(found, scores[:5], atol=1e-5)


def test_no_ratings(spark):
    with pytest.raises(ValueError, match="no ratings"):
        recommend.learn_tastes(spark.createDataFrame([], RATING))


def error_free_mean(spark) -> float:
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/clean_rating_lines.parquet").where("line_id % 5 <> 0").collect()
    return float(np.mean([float(r.line.rstrip("\r").split(",")[2]) for r in lines]))


@pytest.mark.parametrize("part", [3, 500])
def test_similar_items(spark, monkeypatch, part):
    monkeypatch.setattr(similar, "PART", part)
    pick = np.random.default_rng(6)
    likes = [(f"u{u}", f"i{i}") for u, i in product(range(25), range(15)) if u == 0 or pick.random() < 0.3]
    fans = defaultdict(set)
    for user, item in likes:
        fans[item].add(user)
    want = set()
    for item in fans:
        near = sorted((-len(fans[item] & fans[x]) / len(fans[item] | fans[x]), x) for x in fans
                      if x != item and len(fans[item] & fans[x]) >= 3)
        want |= {(item, rank, x, len(fans[item] & fans[x]), -s) for rank, (s, x) in enumerate(near[:4], 1)}
    got = similar.similar_items(spark.createDataFrame(likes + likes[:9], "user_id string, item_id string"), 4)
    assert {tuple(r) for r in got.collect()} == want
