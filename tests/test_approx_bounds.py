"""The approximate reports stay within their stated error bounds on the sf0.01 tables,
checked against exact values computed here."""

from __future__ import annotations

import collections

import duckdb
import regex

from tessera.plans import reports
from tessera.sources.tables import table_path

from helpers import data_dir

FOLDER = data_dir("sf0.01")


def exact(sql, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(FOLDER, t)}')")
    return con.execute(sql).fetchall()


def test_rating_quantiles_are_ranks_near_the_target(spark):
    ratings = collections.defaultdict(list)
    for movie, rating in exact("""
        SELECT string_split(regexp_replace(line, '\\r$', ''), ',')[2],
               TRY_CAST(string_split(regexp_replace(line, '\\r$', ''), ',')[3] AS DOUBLE)
        FROM rating_lines
        WHERE regexp_full_match(regexp_replace(line, '\\r$', ''), '[0-9]+,[0-9]+,[0-9]+(\\.[0-9]+)?,[0-9]+')""",
                               "rating_lines"):
        if rating is not None and 0.5 <= rating <= 5.0 and rating * 2 == int(rating * 2):
            ratings[movie].append(rating)
    got = reports.approx_movie_rating_quantiles(spark, FOLDER).collect()
    assert {r.movie_id for r in got} == set(ratings)
    for r in got:
        values = sorted(ratings[r.movie_id])
        n = len(values)
        assert r.n == n
        for est, p in ((r.median_est, 0.5), (r.p90_est, 0.9)):
            assert any(v == est and abs((i + 1) / n - p) <= 0.01 + 1 / n
                       for i, v in enumerate(values)), (r.movie_id, est, p)


def test_author_reach_estimates(spark):
    truth = {tag: (posts, users) for tag, posts, users in exact("""
        WITH p AS (SELECT post_id, arg_min(user_id, received_at) AS u, arg_min(text, received_at) AS t
                   FROM social_posts GROUP BY post_id),
             x AS (SELECT DISTINCT post_id, u, unnest(string_split(replace(t, chr(10), ' '), ' ')) AS tag FROM p)
        SELECT tag, count(DISTINCT post_id), count(DISTINCT u) FROM x WHERE starts_with(tag, '#') GROUP BY tag""",
        "social_posts")}
    got = {r.tag: (r.n_posts, r.n_users_est) for r in reports.approx_hashtag_reach(spark, FOLDER).collect()}
    assert set(got) == set(truth)
    for tag, (n_posts, est) in got.items():
        assert n_posts == truth[tag][0]
        assert abs(est - truth[tag][1]) <= max(2, 0.10 * truth[tag][1])


def test_vocabulary_estimates_and_heavy_hitters(spark):
    words = collections.Counter()
    per_file = collections.defaultdict(collections.Counter)
    split = regex.compile(r"[^ \t\n\r\f]+")
    for file_path, line in exact("SELECT file_path, line FROM corpus_lines", "corpus_lines"):
        for w in split.findall(line):
            words[w] += 1
            per_file[file_path][w] += 1
    for r in reports.approx_distinct_words_per_file(spark, FOLDER).collect():
        c = len(per_file[r.file_path])
        assert r.n_words == sum(per_file[r.file_path].values())
        assert abs(r.n_distinct_est - c) <= max(2, 0.10 * c)
    total = sum(words.values())
    got = {r.word: (r.n_est, r.total_words) for r in reports.approx_heavy_hitter_words(spark, FOLDER).collect()}
    assert {w for w, c in words.items() if c >= 0.001 * total} <= set(got)
    for w, (n, t) in got.items():
        assert t == total and words[w] >= 0.0009 * total and abs(n - words[w]) <= 0.0001 * total
