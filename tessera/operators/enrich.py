"""Dictionary-based text enrichment: sentences, lemmas, sentiment, entity mentions and
subject-relation-object triples.

Labels come from user-supplied dictionaries (a sentiment lexicon, a name list, a lemma
table and a list of relation verbs), not from trained language models, so they are only
as good as those lists: negation, inflections missing from the lemma table and names
missing from the name list are not recognised.

Dictionaries are tables that words are joined to, so the cost per word does not depend on the size of
a dictionary. Word rows hold a few words at most, never their sentence. Posts that come one row per
post_id, partitioned by it, are annotated where they lie: all grouping is by post_id first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import sentences as sentence_array
from tessera.functions.text import WORD_RUN_PATTERN, word_runs
from tessera.operators.common import explode_all, top_k


@dataclass(frozen=True)
class Dictionaries:
    """The dictionary tables that an operator needs."""
    lexicon: DataFrame | None = None     # (word, score)
    lemmas: DataFrame | None = None      # (word, lemma)
    relations: DataFrame | None = None   # (lemma)
    gazetteer: DataFrame | None = None   # (first, n_tokens, name, entity, entity_type)


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """Sentiment lexicon: lower-case word -> score."""
    return lexicon.select("word", F.col("score").cast("int").alias("score"))


def load_lemmas(lemma_map: DataFrame) -> DataFrame:
    """Lemma table: lower-case inflected word -> base form."""
    return lemma_map.select("word", "lemma")


def load_relations(relation_verbs: DataFrame) -> DataFrame:
    """Relation verbs: base forms that make a relation."""
    return relation_verbs.select("lemma").distinct()


def load_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Name list: each entry with its word runs joined by spaces, their number and the first one."""
    words = F.regexp_extract_all("entity", F.lit(WORD_RUN_PATTERN), 0)
    return (gazetteer.select(words.alias("_w"), "entity", "entity_type").where(F.size("_w") > 0)
            .select(F.get("_w", 0).alias("first"), F.size("_w").alias("n_tokens"), F.array_join("_w", " ").alias("name"),
                    "entity", "entity_type"))


def sentence_rows(posts: DataFrame, *keep) -> DataFrame:
    """(post_id, keep..., sent_idx, sentence, tokens): one row per sentence, numbered from
    0, with its word runs (case kept). ``keep`` may hold per-post columns or expressions,
    which every sentence row of the post carries along, so per-post figures never need a
    join back."""
    return (explode_all(posts, sentence_array("text"), "sentence", "post_id", *keep,
                        pos="sent_idx")
            .withColumn("sent_idx", F.col("sent_idx").cast("int"))
            .withColumn("tokens", word_runs("sentence")))


def sentence_table(posts: DataFrame) -> DataFrame:
    """(post_id, sent_idx, sentence, tokens): numbered sentences with their word runs."""
    return sentence_rows(posts).select("post_id", "sent_idx", "sentence", "tokens")


def sentence_sentiment(sentences: DataFrame, lexicon: DataFrame, *keep: str) -> DataFrame:
    """(post_id, keep..., sent_idx, sentiment): dictionary class 0..4 of every sentence, 2 plus its
    words' scores within these bounds."""
    words = sentences.select("post_id", *keep, "sent_idx", F.explode_outer("tokens").alias("_w"))
    scored = words.join(lexicon, F.lower("_w") == lexicon["word"], "left")
    total = F.coalesce(F.sum("score"), F.lit(0)) + 2
    return scored.groupBy("post_id", *keep, "sent_idx").agg(
        F.greatest(F.lit(0), F.least(F.lit(4), total)).cast("int").alias("sentiment"))


def post_sentiment(posts: DataFrame, lexicon: DataFrame, *keep: str) -> DataFrame:
    """(post_id, keep..., n_sentences, sentiment) for posts with at least one sentence:
    the unweighted mean of the sentence classes."""
    return (sentence_sentiment(sentence_rows(posts, *keep), lexicon, *keep).groupBy("post_id", *keep)
            .agg(F.count(F.lit(1)).cast("int").alias("n_sentences"), F.avg("sentiment").alias("sentiment")))


def lemma_table(sentences: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(post_id, sent_idx, pos, token, lemma): base form of every word."""
    words = (explode_all(sentences, F.col("tokens"), "token", "post_id", "sent_idx", pos="pos")
             .select("post_id", "sent_idx", F.col("pos").cast("int"), "token"))
    side = lemmas.select(F.col("word").alias("_w"), F.col("lemma").alias("_lemma"))
    return (words.join(side, F.lower(words["token"]) == side["_w"], "left")
            .select("post_id", "sent_idx", "pos", "token",
                    F.coalesce("_lemma", F.lower("token")).alias("lemma")))


def _sentence_mentions(sentences: DataFrame, gazetteer: DataFrame, *keep: str) -> DataFrame:
    """(post_id, keep..., sent_idx, mentions) of sentences with mentions: runs of tokens equal
    (case-sensitive) to a name-list entry, minus those lying strictly inside another's span.

    A token that starts some entry takes the tokens after it along, as many as the longest entry has;
    the runs of the lengths that its entries have are then looked up as a whole."""
    longest = gazetteer.agg(F.max("n_tokens")).scalar()
    tokens = (sentences.select("post_id", *keep, "sent_idx", "tokens", F.posexplode("tokens").alias("pos", "_t"))
              .select("post_id", *keep, "sent_idx", "pos", "_t", F.slice("tokens", F.col("pos") + 1, longest).alias("_run")))
    starts = gazetteer.select(F.col("first").alias("_t"), F.col("n_tokens").alias("_n")).distinct()
    runs = tokens.join(starts, "_t").withColumn("_name", F.array_join(F.slice("_run", F.lit(1), F.col("_n")), " ")).drop("_run", "_t")
    hits = runs.join(gazetteer, (runs["_name"] == gazetteer["name"]) & (runs["_n"] == gazetteer["n_tokens"]))
    found = hits.groupBy("post_id", *keep, "sent_idx").agg(
        F.sort_array(F.collect_list(F.struct("pos", "n_tokens", "entity", "entity_type"))).alias("_found"))

    def inside_other(m):
        return F.exists("_found", lambda o: (o["n_tokens"] > m["n_tokens"])
                        & (o["pos"] <= m["pos"])
                        & (o["pos"] + o["n_tokens"] >= m["pos"] + m["n_tokens"]))
    return found.select("post_id", *keep, "sent_idx", F.filter("_found", lambda m: ~inside_other(m)).alias("mentions"))


def entity_mentions(sentences: DataFrame, gazetteer: DataFrame, *keep: str) -> DataFrame:
    """(post_id, keep..., sent_idx, pos, n_tokens, entity, entity_type): one row per mention."""
    return (_sentence_mentions(sentences, gazetteer, *keep)
            .select("post_id", *keep, "sent_idx", F.explode("mentions").alias("_m")).select("post_id", *keep, "sent_idx", "_m.*"))


def named_persons(posts: DataFrame, gazetteer: DataFrame, *keep: str) -> DataFrame:
    """(post_id, keep..., person): every PERSON mention."""
    return (entity_mentions(sentence_rows(posts, *keep), gazetteer, *keep).where(F.col("entity_type") == "PERSON")
            .select("post_id", *keep, F.col("entity").alias("person")))


def person_mentions(posts: DataFrame, lexicon: DataFrame, gazetteer: DataFrame,
                    *keep: str) -> DataFrame:
    """(post_id, keep..., person, sentiment): every PERSON mention with its whole post's
    mean sentence class."""
    scores = post_sentiment(posts, lexicon).select("post_id", "sentiment")
    return named_persons(posts, gazetteer, *keep).join(scores, "post_id").select("post_id", *keep, "person", "sentiment")


def person_sentiment(posts: DataFrame, lexicon: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(post_id, person, sentiment): every PERSON mention, repeats kept, with its whole
    post's mean sentence sentiment."""
    return person_mentions(posts, lexicon, gazetteer)


def person_mean_sentiment(posts: DataFrame, lexicon: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(person, n_mentions, n_posts, avg_sentiment) over all posts; a post naming someone
    twice weighs twice."""
    return person_mentions(posts, lexicon, gazetteer).groupBy("person").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("post_id").alias("n_posts"),
        F.avg("sentiment").alias("avg_sentiment"))


def entity_mention_counts(sentences: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(entity, entity_type, n_mentions, n_posts) for every entry mentioned at least once."""
    return entity_mentions(sentences, gazetteer).groupBy("entity", "entity_type").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.count_distinct("post_id").alias("n_posts"))


def _relation_words(lemmas: DataFrame, relations: DataFrame) -> DataFrame:
    """(word, relation): every word whose base form makes a relation; a word without an entry in the
    lemma table is its own base form."""
    known = lemmas.join(relations, "lemma", "left_semi").select("word", F.col("lemma").alias("relation"))
    own = relations.select(F.col("lemma").alias("word"), F.col("lemma").alias("relation"))
    return known.unionByName(own.join(lemmas, "word", "left_anti"))


def relation_triples(sentences: DataFrame, d: Dictionaries, *keep: str) -> DataFrame:
    """(post_id, keep..., sent_idx, subject, relation, object), neither counted nor deduplicated.

    For each word with a word on both sides whose lemma is a relation verb: subject is the
    mention ending just before it, else the previous lemma; object is the mention
    starting just after it, else the next lemma.
    """
    at = ["post_id", *keep, "sent_idx"]
    words = (sentences.select(*at, "tokens", F.posexplode("tokens").alias("_at", "_w"))
             .select(*at, "_at", F.lower("_w").alias("word"), F.lower(F.get("tokens", F.col("_at") - 1)).alias("_before"),
                     F.lower(F.get("tokens", F.col("_at") + 1)).alias("_after"))
             .where(F.col("_before").isNotNull() & F.col("_after").isNotNull()))
    verbs = words.join(_relation_words(d.lemmas, d.relations), "word")
    for side in ("_before", "_after"):
        own = d.lemmas.select(F.col("word").alias(side), F.col("lemma").alias(f"{side}_lemma"))
        verbs = verbs.join(own, side, "left")
    named = verbs.join(_sentence_mentions(sentences, d.gazetteer).withColumnsRenamed({"post_id": "_post", "sent_idx": "_sent"}),
                       (F.col("post_id") == F.col("_post")) & (F.col("sent_idx") == F.col("_sent")), "left")
    mention = lambda beside: F.get(F.filter("mentions", beside), 0)["entity"]
    return named.select(
        *at, F.coalesce(mention(lambda m: m["pos"] + m["n_tokens"] == F.col("_at")), "_before_lemma", "_before").alias("subject"),
        "relation", F.coalesce(mention(lambda m: m["pos"] == F.col("_at") + 1), "_after_lemma", "_after").alias("object"))


def count_triples(triples: DataFrame, *group: str) -> DataFrame:
    """(group..., subject, relation, object, n)."""
    return (triples.groupBy(*group, "subject", "relation", "object")
            .agg(F.count(F.lit(1)).alias("n")))


def triple_order() -> list[Column]:
    """Most frequent first, ties ascending by subject, relation and object."""
    return [F.desc("n"), F.asc("subject"), F.asc("relation"), F.asc("object")]


def top_relation_triples(sentences: DataFrame, d: Dictionaries, k: int = 20) -> DataFrame:
    """(rank, subject, relation, object, n): the k most frequent triples, ties ascending by
    subject, relation and object."""
    ranked = top_k(count_triples(relation_triples(sentences, d)), k, triple_order())
    return ranked.select(F.col("rank").cast("int"), "subject", "relation", "object", "n")
