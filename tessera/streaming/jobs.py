"""Streaming jobs over the post stream and over folders where files land.

Every job reads its input with a declared schema, keeps its progress in a checkpoint
folder (offsets, committed batches, state store), and writes idempotent per-batch
outputs (see :mod:`tessera.streaming.sinks`), so it can be stopped and restarted at any
point without losing or repeating a post. ``trigger`` is passed to
``DataStreamWriter.trigger``: ``{"processingTime": "60 seconds"}`` for a live feed,
``{"availableNow": True}`` to process what has landed and stop (replays, backfills,
scheduled runs). A job that processes what has landed returns its table; a live job
returns the running query, and its tables under ``root`` can be read with
:func:`tessera.streaming.sinks.read_batches` while it runs.

Post streams are first reduced to each post's earliest delivery
(:func:`tessera.streaming.sources.first_delivery_stream`). Counts per interval are windowed
aggregates with a watermark: an interval is emitted once, when the stream has passed its end, and
rows that come after that are dropped. Other work on a batch reuses the batch operators of
:mod:`tessera.operators`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ratings import field as rating_field
from tessera.functions.ratings import nonempty
from tessera.functions.text import hashtag_tokens, whitespace_words
from tessera.operators import enrich as E
from tessera.operators import posts as P
from tessera.operators.common import explode_all, top_k_per_group
from tessera.session import DEFAULT_CONF, make_folder
from tessera.sources.tables import read_table
from tessera.sources.text_files import text_stream
from tessera.streaming.bursts import BURST_COLUMNS, HistoryPerTag
from tessera.streaming.sinks import BatchTableSink, ConsoleSink, RunningTotalsSink, read_batches
from tessera.streaming.sources import first_delivery_stream, read_post_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
LIVE_FEED = {"processingTime": "60 seconds"}
LIVE_NLP = {"processingTime": "2 seconds"}
CATCH_UP = {"availableNow": True}


@dataclass
class StreamConfig:
    """Where a post-stream job reads, keeps state and writes."""
    source: str                     # landing folder of post files
    tables: str                     # folder holding phrase and dictionary tables
    root: str                       # output and checkpoint root of this job
    trigger: dict = field(default_factory=lambda: dict(CATCH_UP))
    max_files_per_trigger: int | None = None
    source_glob: str | None = None
    disorder: str = "0 seconds"     # how far arrival times may fall back from one batch to the next


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, as timers and keyed state in Python need."""
    wanted = {STATE_STORE: DEFAULT_CONF[STATE_STORE],
              # stores are many and small: do not set disk space aside for each
              "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _start(writer, checkpoint: str, trigger: dict):
    """Start a query and wait for its end if the trigger has one."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if _finished(trigger):
        query.awaitTermination()
    return query


def _run(df: DataFrame, sink, checkpoint: str, trigger: dict):
    return _start(df.writeStream.foreachBatch(sink).outputMode("append"), checkpoint, trigger)


def _finished(trigger: dict) -> bool:
    """Whether a query with this trigger has ended once it was run."""
    return bool(trigger.get("availableNow") or trigger.get("once"))


def _posts(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return read_post_stream(spark, cfg.source, cfg.max_files_per_trigger, glob=cfg.source_glob)


def _first(spark: SparkSession, cfg: StreamConfig, *keep: str) -> DataFrame:
    """Every post once, as first delivered."""
    return first_delivery_stream(_posts(spark, cfg), *keep)


def _tracked(spark: SparkSession, cfg: StreamConfig, *keep: str) -> DataFrame:
    """Every post once, as first delivered; only tracked ones with their text."""
    flagged = P.flag_tracked(_posts(spark, cfg), read_table(spark, cfg.tables, "track_phrases"), *P.POST_COLUMNS)
    return first_delivery_stream(flagged, *keep, tracked="tracked")


def _tracker(spark: SparkSession, cfg: StreamConfig):
    """A filter keeping tracked posts."""
    phrases = read_table(spark, cfg.tables, "track_phrases")
    return lambda df: P.track_filter(df, phrases)


def _dicts(spark: SparkSession, cfg: StreamConfig, **which) -> E.Dictionaries:
    from tessera.plans.reports import dictionaries
    return dictionaries(spark, cfg.tables, **which)


# --- ingest --------------------------------------------------------------------------


def _keep_state(df: DataFrame, checkpoint: str, trigger: dict):
    """Run a grouped aggregate whose result is only kept as stream state."""
    return _start(df.writeStream.format("noop").outputMode("update"), checkpoint, trigger)


def post_stream_ingest(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """Upsert the delivered stream into a table keyed by post_id: each post's earliest delivery, the
    number of its deliveries and the last one's time.

    The table is the stream's state: every batch changes the rows of its own posts, and
    :func:`ingested_posts` reads the rows as of the last finished batch, at any time."""
    query = _keep_state(P.merge_deliveries(_posts(spark, cfg)), f"{cfg.root}/_checkpoint", cfg.trigger)
    return ingested_posts(spark, cfg.root) if _finished(cfg.trigger) else query


def ingested_posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts table that :func:`post_stream_ingest` keeps under ``root``."""
    state = spark.read.format("statestore").load(f"{root}/_checkpoint")
    first, n, last = [F.col("value")[f.name] for f in state.schema["value"].dataType]
    return state.select(F.col("key.post_id").alias("post_id"), *[first[c].alias(c) for c in P.POST_COLUMNS if c != "post_id"],
                        n.alias("n_deliveries"), last.alias("last_received_at"))


# --- per-post outputs ----------------------------------------------------------------


def tracked_post_feed(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """Readable lines of tracked posts, ``<name> says at <time> the following: <text>``."""
    tracked = _tracker(spark, cfg)
    sink = BatchTableSink(cfg.root, {"lines": lambda b: P.format_post_lines(tracked(b))})
    query = _run(_first(spark, cfg), sink, f"{cfg.root}/_checkpoint", cfg.trigger)
    if not _finished(cfg.trigger):
        return query
    return sink.table(spark, "lines")


def watch_tracked_feed(spark: SparkSession, cfg: StreamConfig, rows: int = 20):
    """Print the tracked feed lines of each micro-batch (up to ``rows`` per batch) to the
    console; returns the running query."""
    tracked = _tracker(spark, cfg)
    sink = ConsoleSink({"lines": lambda b: P.format_post_lines(tracked(b)).select("line")},
                       rows)
    return _run(_first(spark, cfg), sink, f"{cfg.root}/_checkpoint", cfg.trigger)


def stream_post_sentiment(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """(post_id, received_at, n_sentences, sentiment) of every tracked post."""
    tracked = _tracker(spark, cfg)
    d = _dicts(spark, cfg, lexicon=True)
    sink = BatchTableSink(cfg.root, {
        "sentiment": lambda b: E.post_sentiment(tracked(b), d.lexicon, "received_at")})
    query = _run(_first(spark, cfg), sink, f"{cfg.root}/_checkpoint", cfg.trigger)
    if not _finished(cfg.trigger):
        return query
    return sink.table(spark, "sentiment")


def post_nlp(spark: SparkSession, cfg: StreamConfig, outputs=("persons", "triples")):
    """One read of the tracked stream feeding person-sentiment and relation-triple
    outputs. Returns {output name: DataFrame}."""
    tracked = _tracker(spark, cfg)
    d = _dicts(spark, cfg, gazetteer=True, lexicon="persons" in outputs, lemmas="triples" in outputs, relations="triples" in outputs)
    made = {"persons": lambda b: E.person_sentiment(tracked(b), d.lexicon, d.gazetteer),
            "triples": lambda b: E.relation_triples(E.sentence_table(tracked(b)), d)}
    sink = BatchTableSink(cfg.root, {name: made[name] for name in outputs})
    query = _run(_first(spark, cfg), sink, f"{cfg.root}/_checkpoint", cfg.trigger)
    if not _finished(cfg.trigger):
        return query
    return {name: read_batches(spark, f"{cfg.root}/{name}") for name in outputs}


def person_sentiment_stream(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """(post_id, person, sentiment) for every PERSON mention in a tracked post."""
    out = post_nlp(spark, cfg, ("persons",))
    return out["persons"] if _finished(cfg.trigger) else out


def relation_triples_stream(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """(post_id, sent_idx, subject, relation, object) of tracked posts."""
    out = post_nlp(spark, cfg, ("triples",))
    return out["triples"] if _finished(cfg.trigger) else out


def stream_person_mean_sentiment(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """Running (person, n_mentions, avg_sentiment) over all tracked posts so far.

    Per-batch mention totals are folded into running totals carried from batch to batch
    (one row per person), so the running table is always current and a replayed batch
    rebuilds its totals from the previous batch's."""
    d = _dicts(spark, cfg, lexicon=True, gazetteer=True)
    tracked = _tracker(spark, cfg)

    def partial(b: DataFrame) -> DataFrame:
        return (E.person_mentions(tracked(b), d.lexicon, d.gazetteer)
                .groupBy("person").agg(F.count(F.lit(1)).alias("n_mentions"),
                                       F.sum("sentiment").alias("sentiment_sum")))
    sink = RunningTotalsSink(cfg.root, ["person"], partial)
    query = _run(_first(spark, cfg), sink, f"{cfg.root}/_checkpoint", cfg.trigger)
    if not _finished(cfg.trigger):
        return query
    totals = sink.table(spark)
    return totals.select("person", "n_mentions",
                         (F.col("sentiment_sum") / F.col("n_mentions")).alias("avg_sentiment"))


# --- per-interval outputs ------------------------------------------------------------


def _interval_counts(rows: DataFrame, time: str, keys: list[str], interval_s: int, n: str | None = None) -> DataFrame:
    """(window_start, keys..., n) of complete intervals: the number of rows, or the sum of column ``n``.
    ``time`` has a watermark."""
    total = F.sum(n) if n else F.count(F.lit(1))
    return (rows.groupBy(F.window(time, f"{interval_s} seconds").alias("_w"), *keys).agg(total.alias("n"))
            .select(F.col("_w.start").alias("window_start"), *keys, "n"))


def _interval_job(spark, cfg, counts: DataFrame, columns, finish=lambda counts: counts, name=""):
    """Write what ``finish`` makes of the complete intervals of each batch."""
    sink = BatchTableSink(cfg.root, {"final": finish})
    query = _run(counts, sink, f"{cfg.root}/_checkpoint{name}", cfg.trigger)
    return sink.table(spark, "final").select("window_start", *columns) if _finished(cfg.trigger) else query


def _top(keys_order, k=10):
    """The ``k`` first keys of every interval; a batch holds all keys of an interval that it completes."""
    def finish(counts: DataFrame) -> DataFrame:
        ranked = top_k_per_group(counts, ["window_start"], k, keys_order)
        return ranked.select("window_start", F.col("rank").cast("int"),
                             *[c for c in counts.columns if c not in ("window_start",)])
    return finish


def _tags(posts: DataFrame, time: str) -> DataFrame:
    return explode_all(posts, hashtag_tokens("text"), "_t", time).select(time, F.col("_t.tag").alias("tag"))


def _arriving_tags(posts: DataFrame, cfg: StreamConfig, interval_s: int) -> DataFrame:
    return _interval_counts(_tags(posts.withWatermark("received_at", cfg.disorder), "received_at"), "received_at", ["tag"], interval_s)


def trending_hashtags(spark: SparkSession, cfg: StreamConfig, k: int = 10,
                      interval_s: int = 60) -> DataFrame:
    """(window_start, rank, tag, n): top k tags of tracked posts per arrival interval,
    emitted once the interval is complete."""
    counts = _arriving_tags(_tracked(spark, cfg, "received_at", "text"), cfg, interval_s)
    return _interval_job(spark, cfg, counts, ["rank", "tag", "n"], _top([F.desc("n"), F.asc("tag")], k))


def stream_hashtag_counts(spark: SparkSession, cfg: StreamConfig,
                          interval_s: int = 60) -> DataFrame:
    """(window_start, tag, n): tag occurrences of tracked posts per arrival interval."""
    return _interval_job(spark, cfg, _arriving_tags(_tracked(spark, cfg, "received_at", "text"), cfg, interval_s), ["tag", "n"])


def hashtag_bursts(spark: SparkSession, cfg: StreamConfig, least: int = 3, factor: float = 3.0,
                   interval_s: int = 60, history: int = 60) -> DataFrame:
    """(window_start, tag, n, mean_before): arrival intervals in which a tag occurs at least ``least`` times
    and at least ``factor`` times its mean over the ``history`` intervals before, all posts counted.
    An interval's bursts are emitted once, when it is complete."""
    counts = _arriving_tags(_first(spark, cfg, "received_at", "text"), cfg, interval_s)
    shares = counts.select(F.pmod(F.xxhash64("tag"), F.lit(16)).alias("share"), F.unix_seconds("window_start").alias("start"), "tag", "n")
    bursts = shares.groupBy("share").transformWithStateInPandas(
        HistoryPerTag(least, factor, interval_s, history), BURST_COLUMNS, "Append", "None")
    with _rocksdb_state(spark):
        return _interval_job(spark, cfg, bursts.withColumn("window_start", F.timestamp_seconds("start")).drop("start"),
                             ["tag", "n", "mean_before"])


def event_time_top_hashtags(spark: SparkSession, cfg: StreamConfig, k: int = 10,
                            max_delay_s: int = 7200, interval_s: int = 60) -> DataFrame:
    """(window_start, rank, tag, n) per window of posting time. Posts delivered more than
    ``max_delay_s`` after posting are dropped, so a window is final once the stream has moved that far
    past its end. All on-time copies of a post come within that delay, so ids are forgotten after it."""
    on_time = F.unix_micros("received_at") - F.unix_micros("created_at") <= F.lit(max_delay_s * 1_000_000)
    posts = _posts(spark, cfg).where(on_time).withWatermark("created_at", f"{max_delay_s} seconds")
    flagged = P.flag_tracked(posts, read_table(spark, cfg.tables, "track_phrases"), "post_id", "created_at", "text")
    once = flagged.where("tracked").dropDuplicates(["post_id", "created_at"])
    return _interval_job(spark, cfg, _interval_counts(_tags(once, "created_at"), "created_at", ["tag"], interval_s),
                         ["rank", "tag", "n"], _top([F.desc("n"), F.asc("tag")], k))


def keyword_hits_per_interval(spark: SparkSession, cfg: StreamConfig,
                              interval_s: int = 60) -> DataFrame:
    """(window_start, phrase_id, n_posts): posts matching each phrase per interval."""
    posts = _first(spark, cfg, "received_at", "text").withWatermark("received_at", cfg.disorder)
    hits = P.stream_phrase_matches(posts, read_table(spark, cfg.tables, "track_phrases"), "received_at")
    return _interval_job(spark, cfg, _interval_counts(hits, "received_at", ["phrase_id"], interval_s),
                         ["phrase_id", F.col("n").alias("n_posts")])


def _relayed_top(spark, cfg, keys: list[str], partial, order, k: int, interval_s: int):
    """The top k of counts that only batch operators can make. A first query writes each batch's counts
    per interval; a second one adds them up and closes the intervals.

    Each batch also writes its latest arrival without keys, which moves the second query on where
    nothing was found. A batch that is written again after a failure has the same rows and batch number,
    so the second query takes them once."""
    # Rows count as late once their time is not after the watermark. Times lie just behind the start of
    # their interval and the watermark just before them, so an interval stays open until a later one begins.
    time = (F.col("window_start") + F.expr("INTERVAL '0.001' SECOND")).alias("time")

    def counts(batch: DataFrame) -> DataFrame:
        timed = P.with_interval(batch, "received_at", interval_s)
        latest = timed.agg(F.max("window_start").alias("window_start")).where(F.col("window_start").isNotNull())
        return partial(timed).select(time, *keys, "n").unionByName(
            latest.select(time, F.lit(0).cast("long").alias("n")), allowMissingColumns=True)

    first = _run(_first(spark, cfg), BatchTableSink(cfg.root, {"partial": counts}), f"{cfg.root}/_checkpoint", cfg.trigger)
    if not _finished(cfg.trigger):
        make_folder(spark, f"{cfg.root}/partial")
    schema = ", ".join(["time timestamp", *[f"{c} string" for c in keys], "n long", "batch_id long"])
    parts = (spark.readStream.schema(schema).parquet(f"{cfg.root}/partial").withWatermark("time", f"{cfg.disorder} 1 millisecond")
             .dropDuplicates(["batch_id", "time", *keys]))
    closed = _interval_counts(parts, "time", keys, interval_s, "n").where(F.col("n") > 0)
    found = _interval_job(spark, cfg, closed, ["rank", *keys, "n"], _top(order, k), "_totals")
    return found if _finished(cfg.trigger) else (first, found)


def top_persons_per_interval(spark: SparkSession, cfg: StreamConfig, k: int = 10,
                             interval_s: int = 60) -> DataFrame:
    """(window_start, rank, person, n): most mentioned persons of tracked posts per
    arrival interval. A live run returns its two queries."""
    d = _dicts(spark, cfg, gazetteer=True)
    tracked = _tracker(spark, cfg)

    def partial(b):
        return (E.named_persons(tracked(b), d.gazetteer, "window_start")
                .groupBy("window_start", "person").agg(F.count(F.lit(1)).alias("n")))
    return _relayed_top(spark, cfg, ["person"], partial, [F.desc("n"), F.asc("person")], k, interval_s)


def stream_top_relation_triples(spark: SparkSession, cfg: StreamConfig, k: int = 10,
                                interval_s: int = 60) -> DataFrame:
    """(window_start, rank, subject, relation, object, n) per arrival interval. A live run returns its
    two queries."""
    d = _dicts(spark, cfg, lemmas=True, relations=True, gazetteer=True)
    tracked = _tracker(spark, cfg)

    def partial(b):
        rows = E.sentence_rows(tracked(b), "window_start")
        return E.count_triples(E.relation_triples(rows, d, "window_start"), "window_start")
    return _relayed_top(spark, cfg, ["subject", "relation", "object"], partial, E.triple_order(), k, interval_s)


# --- files landing in a folder ---------------------------------------------------------


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts that an incremental counter keeps under ``root``, as of its last finished batch."""
    state = spark.read.format("statestore").load(f"{root}/_checkpoint")
    count = state.schema["value"].dataType.names[0]
    return state.select("key.*", F.col("value")[count].alias("n"))


def _keep_counts(spark, counted: DataFrame, key: str, root: str, trigger: dict | None):
    """Running counts per key, kept as stream state."""
    trigger = trigger or dict(CATCH_UP)
    query = _keep_state(counted.groupBy(key).agg(F.count(F.lit(1)).alias("n")), f"{root}/_checkpoint", trigger)
    return running_counts(spark, root) if _finished(trigger) else query


def incremental_word_count(spark: SparkSession, landing: str, root: str,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts kept current as text files land under ``landing``; each file is
    counted exactly once across restarts (the checkpoint records the files taken)."""
    lines = text_stream(spark, landing, max_files_per_trigger)
    words = explode_all(lines, whitespace_words("line"), "word")
    return _keep_counts(spark, words, "word", root, trigger)


def incremental_movie_counts(spark: SparkSession, landing: str, root: str,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating lines per movie (exact field 2, null when empty or missing) kept current as
    rating files land under ``landing``."""
    lines = text_stream(spark, landing, max_files_per_trigger)
    # text_stream already dropped one trailing CR from each line
    movies = (lines.where(F.col("line") != F.lit(""))
              .select(nonempty(rating_field(F.split("line", ",", -1), 2)).alias("movie_id")))
    return _keep_counts(spark, movies, "movie_id", root, trigger)
