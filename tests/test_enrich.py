from __future__ import annotations

from datetime import datetime

import pytest

from tessera.operators import enrich as E

from helpers import sorted_rows, table

# Names, verbs and sentences below are made up for the tests.
LEXICON = [("excellent", 2), ("good", 1), ("bad", -1), ("awful", -2)]
GAZETTEER = [("Marelo Tuvesk", "PERSON"), ("Tuvesk", "PERSON"), ("Piravel", "PERSON"),
             ("Maren Tuvesk Abelard", "PERSON"), ("Port Aldine", "LOCATION"),
             ("Velmora Group", "ORGANIZATION")]
LEMMAS = [("paid", "pay"), ("was", "be"), ("left", "leave"), ("says", "say")]
RELATIONS = [("pay",), ("be",), ("leave",)]


@pytest.fixture
def d(spark):
    return E.Dictionaries(
        lexicon=E.load_lexicon(table(spark, "sentiment_lexicon", LEXICON)),
        lemmas=E.load_lemmas(table(spark, "lemma_map", LEMMAS)),
        relations=E.load_relations(table(spark, "relation_verbs", RELATIONS)),
        gazetteer=E.load_gazetteer(table(spark, "entity_gazetteer", GAZETTEER)))


def posts(spark, texts):
    t = datetime(2020, 1, 1)
    return table(spark, "social_posts", [(i + 1, t, t, 1, "u", s) for i, s in enumerate(texts)])


def test_post_sentiment_is_mean_of_sentence_classes(spark, d):
    df = posts(spark, ["Tuvesk paid Tuvesk. It was excellent.", "   ", "awful awful BAD! not good"])
    got = {r.post_id: (r.n_sentences, r.sentiment) for r in E.post_sentiment(df, d.lexicon).collect()}
    assert got == {1: (2, 3.0), 3: (2, 1.5)}
    classes = sorted_rows(E.sentence_sentiment(E.sentence_table(df), d.lexicon))
    assert classes == [(1, 0, 2), (1, 1, 4), (3, 0, 0), (3, 1, 3)]


def test_person_sentiment_repeats_mentions_with_post_mean(spark, d):
    got = sorted_rows(E.person_sentiment(posts(spark, ["Tuvesk paid Tuvesk. It was excellent.", ""]),
                                         d.lexicon, d.gazetteer))
    assert got == [(1, "Tuvesk", 3.0), (1, "Tuvesk", 3.0)]


def test_mentions_drop_names_inside_longer_names(spark, d):
    df = posts(spark, ["Marelo Tuvesk left Port Aldine. TUVESK met Maren Tuvesk Abelard and Tuvesk."])
    got = sorted_rows(E.entity_mentions(E.sentence_table(df), d.gazetteer),
                      "sent_idx", "pos", "n_tokens", "entity")
    assert got == [(0, 0, 2, "Marelo Tuvesk"), (0, 3, 2, "Port Aldine"),
                   (1, 2, 3, "Maren Tuvesk Abelard"), (1, 6, 1, "Tuvesk")]


def test_relation_triples_use_mentions_else_lemmas(spark, d):
    df = posts(spark, ["Tuvesk paid Piravel. It was excellent. paid", "Marelo Tuvesk left Port Aldine"])
    got = sorted_rows(E.relation_triples(E.sentence_table(df), d), "post_id", "subject",
                      "relation", "object")
    assert got == [(1, "Tuvesk", "pay", "Piravel"), (1, "it", "be", "excellent"),
                   (2, "Marelo Tuvesk", "leave", "Port Aldine")]


def test_lemmas_fall_back_to_lower_case(spark, d):
    got = sorted_rows(E.lemma_table(E.sentence_table(posts(spark, ["Was Tuvesk"])), d.lemmas),
                      "pos", "token", "lemma")
    assert got == [(0, "Was", "be"), (1, "Tuvesk", "tuvesk")]


def test_person_mean_weighs_repeated_mentions(spark, d):
    df = posts(spark, ["Piravel and Piravel. excellent", "Piravel. awful"])
    row = E.person_mean_sentiment(df, d.lexicon, d.gazetteer).first()
    assert (row.person, row.n_mentions, row.n_posts) == ("Piravel", 3, 2)
    assert abs(row.avg_sentiment - (3.0 + 3.0 + 1.0) / 3) < 1e-12
