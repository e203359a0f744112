"""Rating statistics: counts and means per user and per movie, histograms, quality reports.

Two families of input:

- *line-level* counts (``ratings_per_user``, ``ratings_per_movie``...) take every non-empty
  line as data, headers and bad ratings included, keyed by exact field text;
- *clean* statistics (``user_mean_rating``, ``most_rated_movies``...) take only lines that
  pass the half-star rule (:func:`tessera.sources.ratings.valid_ratings`).

Every aggregate is a single-key ``groupBy`` with a partial phase before the shuffle, so a
movie holding a tenth of all lines (a hot key) costs one partial row per task. Means are
computed from (sum, count) partials in double precision and do not depend on how the
input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import ratings as R
from tessera.functions.text import strip_one_cr
from tessera.operators.common import top_k
from tessera.sources.ratings import nonblank_fields, valid_ratings

LAST_SECOND = 253_402_300_799   # of the year 9999, as epoch time


def _field_key(n: int, name: str):
    return R.nonempty(R.field("_f", n)).alias(name)


def user_movie_pairs(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, user_id, movie_id) of every non-empty line; empty or missing
    fields are null; headers are data."""
    return nonblank_fields(lines, "file_path", "line_no").select(
        "file_path", "line_no", _field_key(1, "user_id"), _field_key(2, "movie_id"))


def ratings_per_user(lines: DataFrame) -> DataFrame:
    """(user_id, n): non-empty lines per exact field 1; an empty field is the null user."""
    keyed = nonblank_fields(lines).select(_field_key(1, "user_id"))
    return keyed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def ratings_per_movie(lines: DataFrame) -> DataFrame:
    """(movie_id, n): non-empty lines per exact field 2; empty or missing is the null movie."""
    keyed = nonblank_fields(lines).select(_field_key(2, "movie_id"))
    return keyed.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def scanned_ratings_per_movie(scanned: DataFrame) -> DataFrame:
    """(movie_id, n) over rows of a manifest scan (positional fields already split)."""
    return (scanned.select(R.nonempty("movie_id").alias("movie_id"))
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))


def parse_ratings_lenient(lines: DataFrame) -> DataFrame:
    """Parse field 3 as a 32-bit integer: (line_id, user_id, movie_id, rating_raw, rating,
    is_bad). Anything but an optionally signed ASCII integer gives rating 0, is_bad true."""
    parsed = nonblank_fields(lines, "line_id").select(
        "line_id", _field_key(1, "user_id"), _field_key(2, "movie_id"),
        R.field("_f", 3).alias("rating_raw"))
    value = R.lenient_int_rating("rating_raw")
    return parsed.select("line_id", "user_id", "movie_id", "rating_raw",
                         F.coalesce(value, F.lit(0)).alias("rating"),
                         value.isNull().alias("is_bad"))


def movie_mean_rating_lenient(lines: DataFrame) -> DataFrame:
    """(movie_id, avg_rating): bad ratings count as 0 and stay in the denominator."""
    parsed = nonblank_fields(lines).select(
        _field_key(2, "movie_id"),
        F.coalesce(R.lenient_int_rating(R.field("_f", 3)), F.lit(0)).alias("rating"))
    return parsed.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def bad_lenient_lines(lines: DataFrame) -> DataFrame:
    """Lines whose rating the lenient rule turns into 0: (file_path, line_no, rating_raw)."""
    parsed = nonblank_fields(lines, "file_path", "line_no").select(
        "file_path", "line_no", R.field("_f", 3).alias("rating_raw"))
    return parsed.where(R.lenient_int_rating("rating_raw").isNull())


def movie_mean_rating_strict(lines: DataFrame) -> DataFrame:
    """(movie_id, avg_rating) where any unreadable or missing rating fails the job.

    The check is a ``raise_error`` inside the projection, so it runs in the same pass as
    the aggregation; the first bad line aborts every task and nothing is committed.
    """
    parsed = nonblank_fields(lines, "file_path", "line_no")
    rating = R.strict_decimal_rating(R.field("_f", 3))
    checked = F.when(rating.isNotNull(), rating).otherwise(F.raise_error(F.concat(
        F.lit("unreadable rating at "), F.col("file_path"), F.lit(":"),
        F.col("line_no").cast("string"), F.lit(": "),
        F.coalesce(R.field("_f", 3), F.lit("<missing field>")))))
    return (parsed.select(R.field("_f", 2).alias("movie_id"), checked.alias("rating"))
            .groupBy("movie_id").agg(F.avg("rating").alias("avg_rating")))


def user_activity_histogram(lines: DataFrame) -> DataFrame:
    """Chained count: (n_ratings, n_users), how many users have each number of lines."""
    return (ratings_per_user(lines).groupBy(F.col("n").alias("n_ratings"))
            .agg(F.count(F.lit(1)).alias("n_users")))


def most_rated_movies(lines: DataFrame, k: int = 10) -> DataFrame:
    """(rank, movie_id, n): the k movies with the most valid ratings, ties by movie_id."""
    counts = valid_ratings(lines).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, k, [F.desc("n"), F.asc("movie_id")])
    return ranked.select(F.col("rank").cast("int"), "movie_id", "n")


def top_rated_movies(lines: DataFrame, k: int = 10, min_count: int = 100) -> DataFrame:
    """(rank, movie_id, n, avg_rating): the k best means among movies with at least
    ``min_count`` valid ratings; ties by larger n, then movie_id."""
    stats = (valid_ratings(lines).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
             .where(F.col("n") >= min_count))
    ranked = top_k(stats, k, [F.desc("avg_rating"), F.desc("n"), F.asc("movie_id")])
    return ranked.select(F.col("rank").cast("int"), "movie_id", "n", "avg_rating")


def user_mean_rating(lines: DataFrame) -> DataFrame:
    """(user_id, n, avg_rating, min_rating, max_rating) over valid ratings."""
    return valid_ratings(lines).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def movie_rating_histogram(lines: DataFrame) -> DataFrame:
    """(movie_id, rating, n): valid ratings per movie and half-star value."""
    return (valid_ratings(lines).groupBy("movie_id", "rating")
            .agg(F.count(F.lit(1)).alias("n")))


def repeated_user_movie_ratings(lines: DataFrame) -> DataFrame:
    """User and movie pairs with at least two valid lines, and how their ratings differ.

    Every aggregate is fixed-width, so Spark runs one hash aggregate with one shuffle:
    half-star ratings are the integers 1..10 when doubled, so the distinct ratings of a
    pair are the bits set in an OR of ``1 << 2*rating``, and "the rating of the latest
    line, ties by the larger rating" is the largest ``16 * time + 2 * rating``, a decimal,
    which is exact for any time.
    """
    halves = (F.col("rating") * 2).cast("int")
    latest = F.col("rated_at").cast("decimal(20,0)") * 16 + halves
    return (valid_ratings(lines).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_or(F.expr("shiftleft(1, CAST(rating * 2 AS INT))")).alias("_bits"),
        F.min("rated_at").alias("first_time"),
        F.max("rated_at").alias("last_time"),
        F.max(latest).alias("_latest"))
        .where(F.col("n_lines") >= 2)
        .select("user_id", "movie_id", "n_lines",
                F.bit_count("_bits").cast("bigint").alias("n_distinct_ratings"),
                "first_time", "last_time",
                ((F.col("_latest") % 16).cast("double") / 2).alias("last_rating")))


def rating_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank, header, valid and invalid lines, and CRLF use."""
    flagged = lines.select(
        "file_path",
        (strip_one_cr("line") == F.lit("")).alias("_blank"),
        F.lower(F.substring_index(strip_one_cr("line"), ",", 1))
        .isin(*R.HEADER_FIRST_FIELDS).alias("_header"),
        R.is_clean_line("line").alias("_valid"),
        F.col("line").endswith("\r").alias("_cr"))
    def as_int(c):
        return F.sum(F.col(c).cast("int")).cast("bigint")

    report = flagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), as_int("_blank").alias("n_blank"),
        as_int("_header").alias("n_header"), as_int("_valid").alias("n_valid"),
        F.max("_cr").alias("crlf"))
    return report.select(
        "file_path", "n_lines", "n_blank", "n_header", "n_valid",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_header") - F.col("n_valid"))
        .alias("n_invalid"), "crlf")


def _month(seconds: str) -> Column:
    """First day of the UTC calendar month of an epoch time; null beyond the year 9999."""
    day = F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))
    return F.when(F.col(seconds) <= LAST_SECOND, F.trunc(day, "month"))


def monthly_rating_activity(lines: DataFrame) -> DataFrame:
    """(month, n, n_users, n_movies, avg_rating) per UTC calendar month of rating time. Times
    beyond the year 9999 count under a null month."""
    month = _month("rated_at")
    return (valid_ratings(lines).select(month.alias("month"), "user_id", "movie_id", "rating")
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("n"),
                F.count_distinct("user_id").alias("n_users"),
                F.count_distinct("movie_id").alias("n_movies"),
                F.avg("rating").alias("avg_rating")))


def movie_rating_trend(lines: DataFrame) -> DataFrame:
    """(movie_id, month, n, avg_rating): valid ratings and their mean per movie and UTC
    calendar month of rating time, to follow how a movie's reception moves."""
    month = _month("rated_at")
    return (valid_ratings(lines).select("movie_id", month.alias("month"), "rating")
            .groupBy("movie_id", "month").agg(F.count(F.lit(1)).alias("n"),
                                              F.avg("rating").alias("avg_rating")))


def approx_movie_rating_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(movie_id, n, median_est, p90_est): approximate quantiles of valid ratings per movie,
    from mergeable Greenwald-Khanna summaries of bounded size."""
    return valid_ratings(lines).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_est"),
        F.percentile_approx("rating", 0.9, accuracy).alias("p90_est"))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with the first reason it fails validation, or ``ok``.

    Columns: line_id, file_path, line_no, reason, rating (DOUBLE when ok), and the typed
    fields user_id, movie_id, rated_at for ok lines and the raw line for the rest.
    """
    f = F.col("_f")
    f1, f2, f3, f4 = (R.field(f, i) for i in (1, 2, 3, 4))

    def digits(c):
        return c.rlike(R.ASCII_DIGITS)

    rating = R.half_star_value(f3)
    reason = (F.when(F.col("_stripped") == F.lit(""), "blank")
              .when(F.lower(f1).isin(*R.HEADER_FIRST_FIELDS), "header")
              .when(F.size(f) < 4, "short")
              .when(F.size(f) > 4, "long")
              .when(~digits(f1), "no_user")
              .when(~digits(f2), "no_movie")
              .when(rating.isNull(), "bad_rating")
              .when(~digits(f4), "bad_time")
              .otherwise("ok"))
    staged = lines.select("line_id", "file_path", "line_no", "line",
                          strip_one_cr("line").alias("_stripped"))
    staged = staged.withColumn("_f", F.split("_stripped", ",", -1))
    ok = F.col("reason") == F.lit("ok")
    return (staged.withColumn("reason", reason)
            .select("line_id", "file_path", "line_no", "reason",
                    F.when(ok, rating).alias("rating"),
                    F.when(ok, f1).alias("user_id"),
                    F.when(ok, f2).alias("movie_id"),
                    F.when(ok, f4.try_cast("bigint")).alias("rated_at"),
                    F.when(~ok, F.col("line")).alias("line")))
