from __future__ import annotations

from datetime import datetime

from tessera.operators import posts as P

from helpers import as_dict, sorted_rows, table

# All posts, names and tags below are made up for the tests.


def posts_df(spark, texts, start=datetime(2020, 1, 24, 9, 5, 0)):
    rows = [(i + 1, start, start, 100 + i, f"user{i}", t) for i, t in enumerate(texts)]
    return table(spark, "social_posts", rows)


def phrases(spark):
    return table(spark, "track_phrases", [(1, "impeachment process"), (2, "breaking")])


def test_track_filter_matches_whole_words_in_any_order(spark):
    texts = ["BREAKING! news", "#breaking today", "the process of impeachment", "Groundbreaking",
             "Impeachment: alone", "breakingnews", "Process, then IMPEACHMENT.", ""]
    tracked = P.track_filter(posts_df(spark, texts), phrases(spark))
    assert sorted(r.post_id for r in tracked.collect()) == [1, 2, 3, 7]
    flags = P.with_tracked_flag(posts_df(spark, texts), phrases(spark), "t")
    assert sorted(r.post_id for r in flags.collect() if r.t) == [1, 2, 3, 7]


def test_phrase_matches_count_a_post_for_each_phrase(spark):
    texts = ["breaking: impeachment process", "breaking", "nothing"]
    got = sorted_rows(P.phrase_matches(posts_df(spark, texts), phrases(spark), "post_id"))
    assert got == [(1, 1), (1, 2), (2, 2)]


def test_feed_line_format(spark):
    df = table(spark, "social_posts", [(1, datetime(2020, 1, 24, 9, 5), datetime(2020, 1, 24, 9, 5),
                                        7, "Sam", "a\nb\r"), (2, datetime(2020, 1, 24, 9, 5),
                                        datetime(2020, 1, 24, 9, 5), 7, None, "x")])
    got = {r.post_id: r.line for r in P.format_post_lines(df).collect()}
    assert got == {1: "Sam says at Fri Jan 24 09:05:00 UTC 2020 the following: a b\r",
                   2: " says at Fri Jan 24 09:05:00 UTC 2020 the following: x"}


def test_first_delivery_wins_and_copies_merge(spark):
    t0, t1, t2 = datetime(2020, 1, 1, 0, 0, 0), datetime(2020, 1, 1, 0, 0, 5), datetime(2020, 1, 1, 0, 9)
    rows = [(1, t0, t2, 5, "late copy", "x"), (1, t0, t1, 5, "first", "x"), (1, t0, t1, 5, "first", "x"),
            (2, t0, t0, 6, None, "y")]
    df = table(spark, "social_posts", rows)
    first = {r.post_id: (r.received_at, r.user_name) for r in P.first_deliveries(df).collect()}
    assert first == {1: (t1, "first"), 2: (t0, None)}
    merged = {r.post_id: (r.n_deliveries, r.last_received_at) for r in P.merge_deliveries(df).collect()}
    assert merged == {1: (3, t2), 2: (1, t0)}


def test_hashtag_counts_and_pairs(spark):
    df = posts_df(spark, ["#a #b #a", "#b #A\n#a", "# #a,", ""])
    totals = {r.tag: (r.n, r.n_posts) for r in P.hashtag_counts_total(df).collect()}
    assert totals == {"#a": (3, 2), "#b": (2, 2), "#A": (1, 1), "#": (1, 1), "#a,": (1, 1)}
    pairs = sorted_rows(P.hashtag_pairs(df))
    assert pairs == [("#", "#a,", 1), ("#A", "#a", 1), ("#A", "#b", 1), ("#a", "#b", 2)]


def test_user_reach_counts_authors_once(spark):
    t = datetime(2020, 1, 1)
    df = table(spark, "social_posts", [(1, t, t, 9, "u", "#x #x"), (2, t, t, 9, "u", "#x"),
                                       (3, t, t, 8, "v", "#x #y")])
    assert as_dict(P.hashtag_user_reach(df), "tag", "n_users") == {"#x": 2, "#y": 1}
    approx = {r.tag: (r.n_posts, r.n_users_est) for r in P.approx_hashtag_reach(df).collect()}
    assert approx == {"#x": (3, 2), "#y": (1, 1)}


def test_interval_counts_split_at_minute_boundary(spark):
    rows = [(1, datetime(2020, 1, 1, 0, 0, 59), datetime(2020, 1, 1, 0, 0, 59), 1, "u", "#a"),
            (2, datetime(2020, 1, 1, 0, 1, 0), datetime(2020, 1, 1, 0, 1, 0), 1, "u", "#a")]
    got = sorted_rows(P.stream_hashtag_counts(table(spark, "social_posts", rows)))
    assert got == [(datetime(2020, 1, 1, 0, 0), "#a", 1), (datetime(2020, 1, 1, 0, 1), "#a", 1)]
