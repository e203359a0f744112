"""Reports without a reference SQL statement, checked against plain-Python versions of
the same rules over the whole sf0.01 tables."""

from __future__ import annotations

import collections
import math

import duckdb
import pytest
import regex

from tessera.plans import reports
from tessera.sources.tables import table_path

from helpers import data_dir

WORD = regex.compile(r"[\p{L}\p{N}_]+")
BREAK = regex.compile(r"(?<=[.!?])[ \t\n\x0b\f\r]+")
EDGE = regex.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+\Z")


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{table_path(folder, name)}')").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def posts(folder):
    first = {}
    for post_id, _, received_at, _, _, text in table(folder, "social_posts"):
        if post_id not in first or received_at < first[post_id][0]:
            first[post_id] = (received_at, text)
    return {k: v[1] for k, v in first.items()}


@pytest.fixture(scope="module")
def dicts(folder):
    lexicon = dict(table(folder, "sentiment_lexicon"))
    lemmas = dict(table(folder, "lemma_map"))
    relations = {r[0] for r in table(folder, "relation_verbs")}
    gazetteer = [(WORD.findall(e), e, t) for e, t in table(folder, "entity_gazetteer")]
    return lexicon, lemmas, relations, gazetteer


def sentences(text):
    pieces = BREAK.sub("\n", text).split("\n")
    return [p for p in (EDGE.sub("", q) for q in pieces) if p]


def sentence_class(tokens, lexicon):
    return max(0, min(4, 2 + sum(lexicon.get(t.lower(), 0) for t in tokens)))


def mentions(tokens, gazetteer):
    found = [(i, len(ws), e, t) for ws, e, t in gazetteer
             for i in range(len(tokens) - len(ws) + 1) if tokens[i:i + len(ws)] == ws]
    return [m for m in found if not any(o[1] > m[1] and o[0] <= m[0] and o[0] + o[1] >= m[0] + m[1]
                                        for o in found)]


def lemma(token, lemmas):
    return lemmas.get(token.lower(), token.lower())


def triples(tokens, lemmas, relations, gazetteer):
    lem = [lemma(t, lemmas) for t in tokens]
    ms = mentions(tokens, gazetteer)
    out = []
    for i in range(1, len(tokens) - 1):
        if lem[i] in relations:
            subj = next((e for p, n, e, _ in ms if p + n == i), lem[i - 1])
            obj = next((e for p, n, e, _ in ms if p == i + 1), lem[i + 1])
            out.append((subj, lem[i], obj))
    return out


def spark_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def approx(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


def test_sentence_table(spark, folder, posts):
    want = sorted((pid, i, s, WORD.findall(s)) for pid, text in posts.items()
                  for i, s in enumerate(sentences(text)))
    got = [(a, b, c, list(d)) for a, b, c, d in spark_rows(reports.sentence_table(spark, folder))]
    assert got == want


def test_post_sentiment(spark, folder, posts, dicts):
    lexicon = dicts[0]
    want = []
    for pid, text in posts.items():
        classes = [sentence_class(WORD.findall(s), lexicon) for s in sentences(text)]
        if classes:
            want.append((pid, len(classes), sum(classes) / len(classes)))
    assert approx(spark_rows(reports.post_sentiment(spark, folder))) == approx(sorted(want))


def test_entity_mentions_and_counts(spark, folder, posts, dicts):
    gazetteer = dicts[3]
    want, per_entity = [], collections.defaultdict(lambda: [0, set()])
    for pid, text in posts.items():
        for i, s in enumerate(sentences(text)):
            for p, n, e, t in mentions(WORD.findall(s), gazetteer):
                want.append((pid, i, p, n, e, t))
                per_entity[(e, t)][0] += 1
                per_entity[(e, t)][1].add(pid)
    assert spark_rows(reports.entity_mentions(spark, folder)) == sorted(want)
    counts = sorted((e, t, k, len(ps)) for (e, t), (k, ps) in per_entity.items())
    assert spark_rows(reports.entity_mention_counts(spark, folder)) == counts


def test_relation_triples_and_top(spark, folder, posts, dicts):
    _, lemmas, relations, gazetteer = dicts
    want = sorted((pid, i) + t for pid, text in posts.items()
                  for i, s in enumerate(sentences(text))
                  for t in triples(WORD.findall(s), lemmas, relations, gazetteer))
    assert spark_rows(reports.relation_triples(spark, folder)) == want
    counts = collections.Counter(r[2:] for r in want)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert spark_rows(reports.top_relation_triples(spark, folder)) == \
        [(i + 1,) + k + (n,) for i, (k, n) in enumerate(top)]


def test_person_sentiment_and_means(spark, folder, posts, dicts):
    lexicon, _, _, gazetteer = dicts
    want, per = [], collections.defaultdict(list)
    for pid, text in posts.items():
        sents = sentences(text)
        if not sents:
            continue
        mean = sum(sentence_class(WORD.findall(s), lexicon) for s in sents) / len(sents)
        for s in sents:
            for _, _, e, t in mentions(WORD.findall(s), gazetteer):
                if t == "PERSON":
                    want.append((pid, e, mean))
                    per[e].append((pid, mean))
    assert approx(spark_rows(reports.person_sentiment(spark, folder))) == approx(sorted(want))
    means = sorted((p, len(v), len({x for x, _ in v}), sum(m for _, m in v) / len(v))
                   for p, v in per.items())
    assert approx(spark_rows(reports.person_mean_sentiment(spark, folder))) == approx(means)


def test_lemma_table(spark, folder, posts, dicts):
    lemmas = dicts[1]
    want = sorted((pid, i, p, t, lemma(t, lemmas)) for pid, text in posts.items()
                  for i, s in enumerate(sentences(text)) for p, t in enumerate(WORD.findall(s)))
    assert spark_rows(reports.lemma_table(spark, folder)) == want


def java_split_space(line):
    """Split at single spaces, dropping trailing empty tokens (an empty line is one token)."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_hashtag_sentiment_and_hours(spark, folder, posts, dicts):
    lexicon = dicts[0]
    tags, hours = collections.defaultdict(list), collections.defaultdict(list)
    created = {}
    for post_id, created_at, received_at, *_ in table(folder, "social_posts"):
        if post_id not in created or received_at < created[post_id][0]:
            created[post_id] = (received_at, created_at)
    for pid, text in posts.items():
        sents = sentences(text)
        if not sents:
            continue
        mean = sum(sentence_class(WORD.findall(s), lexicon) for s in sents) / len(sents)
        for tag in {t for t in text.replace("\n", " ").split(" ") if t.startswith("#")}:
            tags[tag].append(mean)
        hours[created[pid][1].replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(mean)
    want = sorted((t, len(v), sum(v) / len(v)) for t, v in tags.items())
    assert approx(spark_rows(reports.hashtag_sentiment(spark, folder))) == approx(want)
    want = sorted((h, len(v), sum(v) / len(v)) for h, v in hours.items())
    got = [(h.replace(tzinfo=None), n, m) for h, n, m in spark_rows(reports.sentiment_by_hour(spark, folder))]
    assert approx(got) == approx(want)
    assert not any(math.isnan(m) for _, _, m in got)
