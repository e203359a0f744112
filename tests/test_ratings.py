from __future__ import annotations

from datetime import date

import pytest

from tessera.operators import ratings as R
from tessera.sources import ratings as S

from helpers import as_dict, lines_df, sorted_rows, table


def rating_lines(spark, lines, file_path="/r/a.csv"):
    return table(spark, "rating_lines",
                 [(i + 1, file_path, i + 1, s) for i, s in enumerate(lines)])


def test_lenient_parse_flags_everything_but_integers(spark):
    lines = rating_lines(spark, ["1,10,4", "1,10,4.0", "1,10, 4", "1,10,x", "1,10,+2", "1,10",
                                 "1,10,0", "1,10,99999999999"])
    got = [(r.rating, r.is_bad) for r in R.parse_ratings_lenient(lines).orderBy("line_id").collect()]
    assert got == [(4, False), (0, True), (0, True), (0, True), (2, False), (0, True),
                   (0, False), (0, True)]


def test_lenient_mean_keeps_bad_lines_in_denominator(spark):
    lines = rating_lines(spark, ["1,10,4", "1,10,4.0", "1,10,+2", "", "\r"])
    assert as_dict(R.movie_mean_rating_lenient(lines), "movie_id", "avg_rating") == {"10": 2.0}


def test_counts_per_user_and_movie_use_exact_text(spark):
    lines = rating_lines(spark, ["1,10,4", "1,10,5", "2,7,3", "01,7,3\r", ",7", "userId,movieId"])
    assert as_dict(R.ratings_per_user(lines), "user_id", "n") == \
        {"1": 2, "2": 1, "01": 1, None: 1, "userId": 1}
    assert as_dict(R.ratings_per_movie(lines), "movie_id", "n") == \
        {"10": 2, "7": 3, "movieId": 1}


def test_valid_rule_accepts_only_half_stars(spark):
    lines = rating_lines(spark, ["1,2,4,100", "1,2,4.0,100", "1,2,3.5,100\r", "1,2,3.25,100",
                                 "1,2,0,100", "1,2,5.5,100", "1,2,4,100,extra", "1,2,４,100",
                                 "1,,4,100", "1,2,4,", "1,2,4,100\r\r"])
    got = sorted_rows(S.valid_ratings(lines, "line_id"), "line_id", "rating")
    assert got == [(1, 4.0), (2, 4.0), (3, 3.5)]


def test_quarantine_reasons_in_order(spark):
    lines = rating_lines(spark, ["", "user,movie,rating,t", "1,2,3", "1,2,3,4,5", "x,2,3,4",
                                 "1,,3,4", "1,2,7,4", "1,2,3,t", "1,2,3.5,9\r"])
    got = [(r.reason, r.rating) for r in R.classify_rating_lines(lines).orderBy("line_id").collect()]
    assert got == [("blank", None), ("header", None), ("short", None), ("long", None),
                   ("no_user", None), ("no_movie", None), ("bad_rating", None),
                   ("bad_time", None), ("ok", 3.5)]


def test_mean_does_not_depend_on_partitioning(spark):
    lines = rating_lines(spark, ["1,10,5,1", "1,10,5,1", "1,10,5,1", "1,10,1,1"])
    for n in (1, 2, 4):
        got = as_dict(R.user_mean_rating(lines.repartition(n)), "user_id", "avg_rating")
        assert got == {"1": 4.0}


def test_manifest_scan_reads_listed_files_as_often_as_listed(spark):
    lines = rating_lines(spark, ["1,10,4", "2,11,3"], "/r/a.csv")
    manifests = table(spark, "rating_manifests", [
        (1, "/m.txt", 1, "/r/a.csv"), (2, "/m.txt", 2, "/r/a.csv"), (3, "/m.txt", 3, "/r/gone.csv"),
        (4, "/m.txt", 4, ""), (5, "/m.txt", 5, "/r//a.csv")])
    scanned = S.manifest_scan(manifests, lines)
    assert sorted_rows(scanned, "entry_id", "movie_id") == [(1, "10"), (1, "11"), (2, "10"), (2, "11")]
    assert S.warn_missing_paths(manifests, lines) == 2
    report = {r.entry_id: (r.reason, r.near) for r in S.manifest_missing_report(manifests, lines).collect()}
    assert report == {3: ("missing", None), 4: ("empty", None), 5: ("missing", "/r/a.csv")}


def test_last_rating_is_exact_for_very_large_times(spark):
    lines = lines_df(spark, ["1,2,3.5,9007199254740993", "1,2,4.5,9007199254740992"])
    row = R.repeated_user_movie_ratings(lines).first()
    assert (row.last_time, row.last_rating, row.n_distinct_ratings) == (9007199254740993, 3.5, 2)


def test_months_of_times_beyond_the_calendar_are_null(spark):
    lines = table(spark, "rating_lines", [(1, "f", 1, "1,2,4.0,1578900000"), (2, "f", 2, "1,2,3.0,1578900000000000")])
    got = {r.month: (r.n, r.avg_rating) for r in R.monthly_rating_activity(lines).collect()}
    assert got == {date(2020, 1, 1): (1, 4.0), None: (1, 3.0)}


def test_strict_mean_of_clean_lines(spark):
    lines = table(spark, "rating_lines", [(1, "f", 1, "1,2,4.0,5"), (2, "f", 2, "3,2,3.0,5"), (3, "f", 3, "3,9,0.5,5")])
    assert {r.movie_id: r.avg_rating for r in R.movie_mean_rating_strict(lines).collect()} == {"2": 3.5, "9": 0.5}
