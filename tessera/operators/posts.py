"""Social-post operators: redelivery merging, phrase tracking, feed lines and hashtags.

The same functions serve batch tables and streaming micro-batches: each takes and
returns a DataFrame of posts (``post_id, created_at, received_at, user_id, user_name,
text``) or of rows derived from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import hashtag_set, hashtag_tokens, lower_word_runs, pairs_within
from tessera.operators.common import explode_all

POST_COLUMNS = ("post_id", "created_at", "received_at", "user_id", "user_name", "text")


def first_deliveries(posts: DataFrame, columns=POST_COLUMNS) -> DataFrame:
    """Each post once, as its earliest delivery (rows equal in post_id and received_at are
    copies, so ties do not matter). One shuffle on post_id: the minimum of
    (received_at, columns...) structs is taken per task first, so copies in the same task
    merge before the shuffle."""
    rest = [c for c in columns if c not in ("post_id", "received_at")]
    packed = F.struct(F.col("received_at"), *[F.col(c) for c in rest])
    merged = posts.groupBy("post_id").agg(F.min(packed).alias("_p"))
    return merged.select("post_id", *[F.col(f"_p.{c}").alias(c) for c in columns
                                      if c != "post_id"])


def merge_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post: the earliest delivery's columns, n_deliveries and
    last_received_at."""
    rest = [c for c in POST_COLUMNS if c not in ("post_id", "received_at")]
    packed = F.struct(F.col("received_at"), *[F.col(c) for c in rest])
    merged = posts.groupBy("post_id").agg(
        F.min(packed).alias("_p"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max("received_at").alias("last_received_at"))
    return merged.select("post_id", *[F.col(f"_p.{c}").alias(c) for c in POST_COLUMNS
                                      if c != "post_id"],
                         "n_deliveries", "last_received_at")


def phrase_terms(phrases: DataFrame) -> DataFrame:
    """(phrase_id, phrase, term, n_terms): the different terms of each phrase. Phrases without terms
    track nothing."""
    terms = F.array_distinct(F.filter(F.split("phrase", " ", -1), lambda t: t != F.lit("")))
    return (phrases.select("phrase_id", "phrase", terms.alias("_terms")).distinct()
            .select("phrase_id", "phrase", F.explode("_terms").alias("term"), F.size("_terms").alias("n_terms")))


def _matches(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(post_id, phrase_id) for every phrase all of whose terms are among a post's
    distinct lower-cased words: words join terms, and a phrase matches when the number of
    its terms found equals its number of terms. The cost does not depend on the number of
    phrases, only on the words that they share with posts."""
    words = explode_all(posts.select("post_id", F.array_distinct(lower_word_runs(F.col("text")))
                                     .alias("_w")), F.col("_w"), "word", "post_id")
    terms = phrase_terms(phrases)
    found = (words.join(terms, words["word"] == terms["term"])
             .groupBy("post_id", "phrase_id", "phrase", "n_terms").agg(F.count(F.lit(1)).alias("_k")))
    return found.where(F.col("_k") == F.col("n_terms")).select("post_id", "phrase_id")


def track_filter(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Posts matching any tracked phrase: all its terms among the post's lower-cased word
    runs, in any order."""
    return posts.join(_matches(posts, phrases).select("post_id"), "post_id", "left_semi")


def with_tracked_flag(posts: DataFrame, phrases: DataFrame, name: str = "tracked") -> DataFrame:
    """Posts with a boolean column telling whether they match a tracked phrase."""
    hits = _matches(posts, phrases).select("post_id").distinct().withColumn(name, F.lit(True))
    return (posts.join(hits, "post_id", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def phrase_matches(posts: DataFrame, phrases: DataFrame, *keep: str) -> DataFrame:
    """(keep..., phrase_id): one row per post and phrase it matches."""
    return posts.join(_matches(posts, phrases), "post_id").select(*keep, F.col("phrase_id").cast("int"))


def _phrase_keys(phrases: DataFrame) -> DataFrame:
    """(phrase_id, terms, key): each phrase's different terms and the longest one, by which it is found."""
    return (phrase_terms(phrases).groupBy("phrase_id", "phrase").agg(
        F.collect_set("term").alias("terms"), F.max(F.struct(F.length("term"), "term"))["term"].alias("key"))
        .select(F.col("phrase_id").cast("int").alias("phrase_id"), "terms", "key"))


def _words_with_phrases(posts: DataFrame, phrases: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns for each different word of each post, its place ``_at`` and, if the word is the
    key of a phrase whose terms are all in the post, that phrase's id. Works row by row, also on streams."""
    words = posts.select(*keep, F.array_distinct(lower_word_runs(F.col("text"))).alias("_words"))
    each = words.select(*keep, "_words", F.posexplode_outer("_words").alias("_at", "_word"))
    found = each.join(_phrase_keys(phrases), F.col("_word") == F.col("key"), "left")
    complete = F.size(F.array_except("terms", "_words")) == 0
    return found.select(*keep, "_at", F.when(complete, F.col("phrase_id")).alias("phrase_id"))


def flag_tracked(posts: DataFrame, phrases: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and ``tracked`` of every post, once for each phrase it matches and once more if
    its first word finds none. For streams whose posts are reduced to one row each afterwards."""
    rows = _words_with_phrases(posts, phrases, *keep)
    tracked = F.col("phrase_id").isNotNull()
    return rows.where(tracked | (F.coalesce("_at", F.lit(0)) == 0)).select(*keep, tracked.alias("tracked"))


def stream_phrase_matches(posts: DataFrame, phrases: DataFrame, *keep: str) -> DataFrame:
    """(keep..., phrase_id) as :func:`phrase_matches` gives it, row by row and so on streams too."""
    return _words_with_phrases(posts, phrases, *keep).where(F.col("phrase_id").isNotNull()).select(*keep, "phrase_id")


def format_post_lines(posts: DataFrame) -> DataFrame:
    """(post_id, line): ``<name> says at <UTC time> the following: <text>`` with every LF
    of the text replaced by a space."""
    when = F.date_format(F.col("created_at"), "EEE MMM dd HH:mm:ss 'UTC' yyyy")
    line = F.concat(F.coalesce(F.col("user_name"), F.lit("")), F.lit(" says at "), when,
                    F.lit(" the following: "), F.translate(F.col("text"), "\n", " "))
    return posts.select("post_id", line.alias("line"))


def extract_hashtags(posts: DataFrame, *keep: str) -> DataFrame:
    """(post_id, keep..., pos, tag): every hashtag occurrence, exactly as written."""
    return (explode_all(posts, hashtag_tokens("text"), "_t", "post_id", *keep)
            .select("post_id", *keep, F.col("_t.pos").alias("pos"), F.col("_t.tag").alias("tag")))


def post_tag_counts(text: Column) -> Column:
    """ARRAY<STRUCT<tag, n>>: each distinct tag of one text with its occurrences there."""
    tags = F.transform(hashtag_tokens(text), lambda s: s["tag"])
    return F.transform(F.array_distinct(tags), lambda t: F.struct(
        t.alias("tag"), F.size(F.filter(tags, lambda x: x == t)).alias("n")))


def hashtag_counts_total(posts: DataFrame) -> DataFrame:
    """(tag, n, n_posts): occurrences and distinct posts per tag. Posts are unique, so
    each post contributes its own (tag, count) pairs and one shuffle on tag suffices."""
    per_post = explode_all(posts, post_tag_counts(F.col("text")), "_t")
    return per_post.groupBy(F.col("_t.tag").alias("tag")).agg(
        F.sum("_t.n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_posts"))


def post_tag_sets(posts: DataFrame, *keep: str) -> DataFrame:
    """(post_id, keep..., tag): each distinct tag of each post once."""
    return explode_all(posts, hashtag_set("text"), "tag", "post_id", *keep)


def hashtag_counts_per_day(posts: DataFrame) -> DataFrame:
    """(day, tag, n): occurrences per UTC posting date."""
    tags = extract_hashtags(posts.withColumn("day", F.to_date("created_at")), "day")
    return tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_user_reach(posts: DataFrame) -> DataFrame:
    """(tag, n_users): distinct authors per tag, as a (tag, user) pre-aggregation."""
    return (post_tag_sets(posts, "user_id").select("tag", "user_id").distinct()
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n_users")))


def approx_hashtag_reach(posts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(tag, n_posts, n_users_est): exact post counts and HyperLogLog++ author estimates,
    a fixed-size sketch per tag, merged across tasks."""
    return post_tag_sets(posts, "user_id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """(tag_a, tag_b, n_posts): posts carrying each pair of different tags, a < b.

    Pairs are formed inside one post's own tag set (its size is bounded by the post's
    length), then counted with a partial aggregate; posts are never paired with posts.
    """
    sets = posts.select(hashtag_set("text").alias("_s")).where(F.size("_s") >= 2)
    pairs = explode_all(sets, pairs_within("_s"), "_p")
    return (pairs.groupBy(F.col("_p.a").alias("tag_a"), F.col("_p.b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def user_post_counts(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per author: posts, tracked posts, first and last posting time."""
    flagged = with_tracked_flag(posts, phrases, "_tracked")
    return (flagged.select("user_id", "created_at", F.col("_tracked").cast("int").alias("_t"))
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("n_posts"),
                F.sum("_t").cast("bigint").alias("n_tracked"),
                F.min("created_at").alias("first_post_at"),
                F.max("created_at").alias("last_post_at")))


def delivery_lateness_report(posts: DataFrame, late_after_s: int = 60,
                             very_late_after_s: int = 7200) -> DataFrame:
    """Per posting hour: posts, redelivered posts, late and very late posts and the worst
    delay (earliest delivery minus posting time, in fractional seconds)."""
    per_post = posts.groupBy("post_id").agg(
        F.min("created_at").alias("created_at"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("_deliveries"))
    delay = (F.unix_micros("first_received_at") - F.unix_micros("created_at")) / F.lit(1e6)
    staged = per_post.select(F.date_trunc("hour", "created_at").alias("hour"),
                             delay.alias("_delay"), "_deliveries")
    return staged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("_deliveries") > 1, 1)).alias("n_redelivered"),
        F.count(F.when(F.col("_delay") > late_after_s, 1)).alias("n_late"),
        F.count(F.when(F.col("_delay") > very_late_after_s, 1)).alias("n_very_late"),
        F.max("_delay").alias("max_delay_s"))


def late_post_effect(posts: DataFrame, bound_s: int = 7200, interval_s: int = 60) -> DataFrame:
    """(window_start, n_tags, n_changed) per interval of posting time with any tag: its different tags, and
    how many of them have another count once posts delivered more than ``bound_s`` late are left out."""
    late = F.unix_micros("received_at") - F.unix_micros("created_at") > bound_s * 1_000_000
    tags = extract_hashtags(with_interval(posts.withColumn("_late", late), "created_at", interval_s), "window_start", "_late")
    counts = tags.groupBy("window_start", "tag").agg(F.max("_late").alias("_changed"))
    return counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_tags"), F.count_if("_changed").alias("n_changed"))


def with_interval(df: DataFrame, ts: str = "received_at", seconds: int = 60,
                  name: str = "window_start") -> DataFrame:
    """Add the start of the tumbling, epoch-aligned interval that ``ts`` falls in."""
    return df.withColumn(name, F.window(ts, f"{seconds} seconds").start)


def stream_hashtag_counts(posts: DataFrame, seconds: int = 60) -> DataFrame:
    """(window_start, tag, n): tag occurrences per tumbling interval of received_at."""
    tags = extract_hashtags(with_interval(posts, "received_at", seconds), "window_start")
    return tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_bursts(posts: DataFrame, interval_s: int = 60, history_s: int = 3600,
                   factor: float = 3.0, min_count: int = 3) -> DataFrame:
    """(window_start, tag, n, trailing_mean): intervals of posting time in which a tag
    occurs at least ``min_count`` times and at least ``factor`` times its mean count per
    interval over the preceding ``history_s`` (intervals without the tag count as 0).

    Counts are aggregated per (interval, tag) first, so the window over a tag's history
    holds one row per interval in which it occurs, however many posts carry it.
    """
    tags = extract_hashtags(with_interval(posts, "created_at", interval_s), "window_start")
    counts = tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n"))
    secs = F.unix_seconds("window_start")
    history = (Window.partitionBy("tag").orderBy(secs)
               .rangeBetween(-history_s, -interval_s))
    slots = history_s // interval_s
    trailing = F.coalesce(F.sum("n").over(history), F.lit(0)) / F.lit(float(slots))
    return (counts.withColumn("trailing_mean", trailing)
            .where((F.col("n") >= min_count) & (F.col("n") >= F.lit(factor) * F.col("trailing_mean")))
            .select("window_start", "tag", "n", "trailing_mean"))


def keyword_hits_per_interval(posts: DataFrame, phrases: DataFrame, seconds: int = 60) -> DataFrame:
    """(window_start, phrase_id, n_posts): posts matching each phrase per interval."""
    hits = phrase_matches(with_interval(posts, "received_at", seconds), phrases,
                          "window_start", "post_id")
    return hits.groupBy("window_start", "phrase_id").agg(F.count(F.lit(1)).alias("n_posts"))

