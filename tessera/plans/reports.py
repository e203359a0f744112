"""Batch reports over the input tables, one function per report.

Each function takes the folder holding the tables and returns a lazy DataFrame; nothing
runs until the caller acts on it. Tables are read with declared schemas and only the
columns a report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import enrich as E
from tessera.operators import graph as G
from tessera.operators import posts as P
from tessera.operators import ratings as rops
from tessera.operators import similar
from tessera.operators import sketches as S
from tessera.operators import words as wops
from tessera.sources import ratings as rsrc
from tessera.sources.tables import read_table

# --- inputs -------------------------------------------------------------------------


def rating_lines(spark: SparkSession, tables: str, columns=("file_path", "line_no", "line")):
    return read_table(spark, tables, "rating_lines", list(columns))


def corpus_lines(spark: SparkSession, tables: str, columns=("line_id", "file_path", "line")):
    return read_table(spark, tables, "corpus_lines", list(columns))


def posts(spark: SparkSession, tables: str, columns=P.POST_COLUMNS) -> DataFrame:
    """Each post once, as its earliest delivery, with ``columns``."""
    raw = read_table(spark, tables, "social_posts",
                     sorted(set(columns) | {"post_id", "received_at"}))
    return P.first_deliveries(raw, columns)


def dictionaries(spark: SparkSession, tables: str, lexicon=False, lemmas=False,
                 relations=False, gazetteer=False) -> E.Dictionaries:
    """The dictionaries a report needs."""
    def load(flag, name, loader):
        return loader(read_table(spark, tables, name)) if flag else None
    return E.Dictionaries(
        lexicon=load(lexicon, "sentiment_lexicon", E.load_lexicon),
        lemmas=load(lemmas, "lemma_map", E.load_lemmas),
        relations=load(relations, "relation_verbs", E.load_relations),
        gazetteer=load(gazetteer, "entity_gazetteer", E.load_gazetteer))


def track_phrases(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "track_phrases")


# --- rating files -------------------------------------------------------------------


def delimited_scan(spark, tables):
    """Positional text fields of every non-empty rating line."""
    return rsrc.delimited_scan(rating_lines(spark, tables))


def manifest_scan(spark, tables):
    """Rows of every rating file the manifests list, once per listing; warns about missing paths."""
    manifests = read_table(spark, tables, "rating_manifests", ["entry_id", "path"])
    lines = rating_lines(spark, tables)
    rsrc.warn_missing_paths(manifests, lines)
    return rsrc.manifest_scan(manifests, lines)


def manifest_missing_paths(spark, tables):
    """Manifest entries naming no existing rating file, with the file they likely meant."""
    manifests = read_table(spark, tables, "rating_manifests")
    return rsrc.manifest_missing_report(manifests, rating_lines(spark, tables, ["file_path"]))


def parse_ratings_lenient(spark, tables):
    """Each line's rating as a 32-bit integer, 0 and flagged when it is anything else."""
    return rops.parse_ratings_lenient(rating_lines(spark, tables, ["line_id", "line"]))


def most_rated_movies(spark, tables, k: int = 10):
    """The k movies with the most valid ratings."""
    return rops.most_rated_movies(rating_lines(spark, tables, ["line"]), k)


def top_rated_movies(spark, tables, k: int = 10, min_count: int = 100):
    """The k best mean valid ratings among movies with at least min_count of them."""
    return rops.top_rated_movies(rating_lines(spark, tables, ["line"]), k, min_count)


def user_mean_rating(spark, tables):
    """Number, mean, minimum and maximum of valid ratings per user."""
    return rops.user_mean_rating(rating_lines(spark, tables, ["line"]))


def movie_rating_histogram(spark, tables):
    """Valid ratings per movie and half-star value."""
    return rops.movie_rating_histogram(rating_lines(spark, tables, ["line"]))


def user_activity_histogram(spark, tables):
    """How many users have each number of rating lines."""
    return rops.user_activity_histogram(rating_lines(spark, tables, ["line"]))


def repeated_user_movie_ratings(spark, tables):
    """User and movie pairs rated more than once, and how the ratings differ."""
    return rops.repeated_user_movie_ratings(rating_lines(spark, tables, ["line"]))


def rating_file_report(spark, tables):
    """Per rating file: lines, blank, header, valid and invalid lines, CRLF use."""
    return rops.rating_file_report(rating_lines(spark, tables, ["file_path", "line"]))


def monthly_rating_activity(spark, tables):
    """Valid ratings, active users and movies and mean rating per calendar month."""
    return rops.monthly_rating_activity(rating_lines(spark, tables, ["line"]))


def movie_rating_trend(spark, tables):
    """Valid ratings and their mean per movie and calendar month."""
    return rops.movie_rating_trend(rating_lines(spark, tables, ["line"]))


def approx_movie_rating_quantiles(spark, tables):
    """Approximate median and 90th-percentile valid rating per movie."""
    return rops.approx_movie_rating_quantiles(rating_lines(spark, tables, ["line"]))


def similar_movies(spark, tables, k: int = 10, liked: float = 4.0):
    """For each movie, the k movies most liked by the same users."""
    ratings = rsrc.decimal_ratings(read_table(spark, tables, "clean_rating_lines", ["line"]))
    likes = ratings.where(F.col("rating") >= liked).select("user_id", F.col("movie_id").alias("item_id"))
    return similar.similar_items(likes, k).withColumnsRenamed({"item_id": "movie_id"})


# --- text corpus --------------------------------------------------------------------


def tokenize_whitespace(spark, tables):
    """Whitespace-separated words of every corpus line, with positions."""
    return wops.tokenize_whitespace(corpus_lines(spark, tables, ["line_id", "line"]))


def tokenize_space(spark, tables):
    """Single-space tokens of every corpus line, with positions."""
    return wops.tokenize_space(corpus_lines(spark, tables, ["line_id", "line"]))


def top_words(spark, tables, k: int = 10):
    """The k most frequent whitespace-separated words."""
    return wops.top_words(corpus_lines(spark, tables, ["line"]), k)


def word_count_per_file(spark, tables):
    """Word occurrences per text file."""
    return wops.word_count_per_file(corpus_lines(spark, tables, ["file_path", "line"]))


def file_text_stats(spark, tables):
    """Per text file: lines, blank lines, words, distinct words, longest line."""
    return wops.file_text_stats(corpus_lines(spark, tables, ["file_path", "line"]))


def approx_distinct_words_per_file(spark, tables):
    """Word occurrences and an estimated vocabulary size per text file."""
    return S.approx_distinct_words_per_file(corpus_lines(spark, tables, ["file_path", "line"]))


def approx_heavy_hitter_words(spark, tables, support: float = 0.001):
    """Words making up at least ``support`` of all corpus words."""
    return S.heavy_hitter_words(corpus_lines(spark, tables, ["line"]), support)


# --- posts --------------------------------------------------------------------------


def extract_hashtags(spark, tables):
    """Every hashtag occurrence of every post, with its token position."""
    return P.extract_hashtags(posts(spark, tables, ["post_id", "text"]))


def hashtag_counts_total(spark, tables):
    """Occurrences and posts per hashtag."""
    return P.hashtag_counts_total(posts(spark, tables, ["post_id", "text"]))


def hashtag_counts_per_day(spark, tables):
    """Hashtag occurrences per posting date."""
    return P.hashtag_counts_per_day(posts(spark, tables, ["post_id", "created_at", "text"]))


def hashtag_user_reach(spark, tables):
    """Distinct authors per hashtag."""
    return P.hashtag_user_reach(posts(spark, tables, ["post_id", "user_id", "text"]))


def approx_hashtag_reach(spark, tables):
    """Posts and estimated distinct authors per hashtag."""
    return P.approx_hashtag_reach(posts(spark, tables, ["post_id", "user_id", "text"]))


def hashtag_pairs(spark, tables):
    """Posts carrying each pair of different hashtags."""
    return P.hashtag_pairs(posts(spark, tables, ["post_id", "text"]))


def hashtag_bursts(spark, tables):
    """Posting minutes in which a hashtag jumps well above its trailing hourly mean."""
    return P.hashtag_bursts(posts(spark, tables, ["post_id", "created_at", "text"]))


def user_post_counts(spark, tables):
    """Per author: posts, tracked posts, first and last posting time."""
    return P.user_post_counts(posts(spark, tables, ["post_id", "user_id", "created_at", "text"]),
                              track_phrases(spark, tables))


def delivery_lateness_report(spark, tables):
    """Per posting hour: posts, redeliveries, late posts and the worst delay."""
    raw = read_table(spark, tables, "social_posts", ["post_id", "created_at", "received_at"])
    return P.delivery_lateness_report(raw)


def hashtag_sentiment(spark, tables):
    """Mean dictionary sentiment of the posts carrying each hashtag."""
    d = dictionaries(spark, tables, lexicon=True)
    ps = posts(spark, tables, ["post_id", "text"])
    scored = P.post_tag_sets(ps).join(E.post_sentiment(ps, d.lexicon), "post_id")
    return (scored.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("sentiment").alias("avg_sentiment")))


def late_post_effect(spark, tables, bound_s: int = 7200):
    """Per posting minute, how many tag counts of tracked posts change with posts delivered very late."""
    tracked = P.track_filter(posts(spark, tables, ["post_id", "created_at", "received_at", "text"]),
                             read_table(spark, tables, "track_phrases"))
    return P.late_post_effect(tracked, bound_s)


def sentiment_by_hour(spark, tables):
    """Mean post sentiment per posting hour."""
    d = dictionaries(spark, tables, lexicon=True)
    ps = posts(spark, tables, ["post_id", "created_at", "text"])
    scored = E.post_sentiment(ps.withColumn("hour", F.date_trunc("hour", "created_at")),
                              d.lexicon, "hour")
    return scored.groupBy("hour").agg(F.count(F.lit(1)).alias("n_posts"),
                                      F.avg("sentiment").alias("avg_sentiment"))


def hashtag_clusters(spark, tables, min_posts: int = 3):
    """Hashtags grouped into clusters linked by repeated co-occurrence."""
    return G.hashtag_clusters(posts(spark, tables, ["post_id", "text"]), min_posts)


# --- enrichment ---------------------------------------------------------------------


def sentence_table(spark, tables):
    """Every post's numbered sentences with their word tokens."""
    return E.sentence_table(posts(spark, tables, ["post_id", "text"]))


def lemma_table(spark, tables):
    """The base form of every word of every sentence."""
    d = dictionaries(spark, tables, lemmas=True)
    return E.lemma_table(E.sentence_table(posts(spark, tables, ["post_id", "text"])), d.lemmas)


def sentence_sentiment(spark, tables):
    """Dictionary sentiment class 0-4 of every sentence."""
    d = dictionaries(spark, tables, lexicon=True)
    return E.sentence_sentiment(E.sentence_table(posts(spark, tables, ["post_id", "text"])),
                                d.lexicon)


def post_sentiment(spark, tables):
    """Mean sentence sentiment class of each post."""
    d = dictionaries(spark, tables, lexicon=True)
    return E.post_sentiment(posts(spark, tables, ["post_id", "text"]), d.lexicon)


def entity_mentions(spark, tables):
    """Typed name-list mentions in every sentence."""
    d = dictionaries(spark, tables, gazetteer=True)
    return E.entity_mentions(E.sentence_table(posts(spark, tables, ["post_id", "text"])),
                             d.gazetteer)


def person_sentiment(spark, tables):
    """Every person mention with its post's mean sentiment."""
    d = dictionaries(spark, tables, lexicon=True, gazetteer=True)
    return E.person_sentiment(posts(spark, tables, ["post_id", "text"]), d.lexicon, d.gazetteer)


def relation_triples(spark, tables):
    """Subject-relation-object triples of every sentence."""
    d = dictionaries(spark, tables, lemmas=True, relations=True, gazetteer=True)
    return E.relation_triples(E.sentence_table(posts(spark, tables, ["post_id", "text"])), d)


def person_mean_sentiment(spark, tables):
    """Mentions, posts and mean post sentiment per person."""
    d = dictionaries(spark, tables, lexicon=True, gazetteer=True)
    return E.person_mean_sentiment(posts(spark, tables, ["post_id", "text"]), d.lexicon,
                                   d.gazetteer)


def entity_mention_counts(spark, tables):
    """Mentions and posts per name-list entry."""
    d = dictionaries(spark, tables, gazetteer=True)
    return E.entity_mention_counts(E.sentence_table(posts(spark, tables, ["post_id", "text"])),
                                   d.gazetteer)


def top_relation_triples(spark, tables, k: int = 20):
    """The k most frequent relation triples."""
    d = dictionaries(spark, tables, lemmas=True, relations=True, gazetteer=True)
    return E.top_relation_triples(E.sentence_table(posts(spark, tables, ["post_id", "text"])),
                                  d, k)
