"""Streams over small landing folders built by the tests (all posts are made up):
several micro-batches, copies of a post inside one batch and across batches, a restart
from the checkpoint, and intervals spanning batches. Stream results must equal the batch
operators over all delivered rows."""

from __future__ import annotations

import os
import tracemalloc
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators import enrich as E
from tessera.operators import posts as P
from tessera.operators.common import top_k_per_group
from tessera.streaming import jobs as S
from tessera.streaming.bursts import HistoryPerTag
from tessera.streaming.sinks import read_batches

from helpers import sorted_rows, table

T0 = datetime(2020, 1, 13, 0, 0, 0)
CLOSING = T0 + timedelta(days=3)
TAGS = ["#breaking", "#a", "#b", "#B", "#c,", "#"]


def make_posts(n=120):
    rows = []
    for i in range(n):
        created = T0 + timedelta(seconds=17 * i)
        received = created + timedelta(seconds=(i % 7) * 3 + (9000 if i % 29 == 0 else 0))
        tags = " ".join(TAGS[(i + k) % len(TAGS)] for k in range(i % 4))
        words = "breaking news" if i % 3 else "impeachment process"
        tags = tags or "#end"       # the last interval has tags too
        text = f"Piravel paid Tuvesk. It was {'excellent' if i % 2 else 'bad'}! {words}\n{tags}"
        rows.append((i, created, received, i % 5, f"user{i % 5}", text))
        if i % 10 == 0:
            rows.append((i, created, received + timedelta(seconds=30), i % 5, f"user{i % 5}", text))
    return rows


def land(spark, folder, rows, wave):
    """Write rows as one file per delivery batch, in delivery order, with the later copy
    of a post placed first in the file."""
    df = table(spark, "social_posts", rows).orderBy(F.desc("received_at"))
    df.coalesce(1).write.parquet(os.path.join(folder, f"wave-{wave}"))
    for name in os.listdir(os.path.join(folder, f"wave-{wave}")):
        os.utime(os.path.join(folder, f"wave-{wave}", name), (1000 + wave, 1000 + wave))


def dictionaries(spark, tables):
    table(spark, "track_phrases", [(1, "impeachment process"), (2, "breaking")]) \
        .write.parquet(os.path.join(tables, "track_phrases.parquet"))
    table(spark, "sentiment_lexicon", [("excellent", 2), ("bad", -1)]) \
        .write.parquet(os.path.join(tables, "sentiment_lexicon.parquet"))
    table(spark, "entity_gazetteer", [("Piravel", "PERSON"), ("Tuvesk", "PERSON")]) \
        .write.parquet(os.path.join(tables, "entity_gazetteer.parquet"))
    table(spark, "lemma_map", [("paid", "pay"), ("was", "be")]) \
        .write.parquet(os.path.join(tables, "lemma_map.parquet"))
    table(spark, "relation_verbs", [("pay",), ("be",)]) \
        .write.parquet(os.path.join(tables, "relation_verbs.parquet"))


def run_in_waves(spark, tmp_path, job, closing=False, **config):
    """``closing`` ends the stream with an empty post days later, which completes every interval."""
    rows = sorted(make_posts(), key=lambda r: r[2])
    if closing:
        rows.append((-1, CLOSING, CLOSING, 0, "user0", ""))
    tables, landing, root = str(tmp_path / "tables"), str(tmp_path / "landing"), str(tmp_path / "out")
    dictionaries(spark, tables)
    cuts = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
    result = None
    for w in range(3):
        land(spark, landing, rows[cuts[w]:cuts[w + 1]], w)
        cfg = S.StreamConfig(source=landing, tables=tables, root=root, max_files_per_trigger=1,
                             **config)
        result = job(spark, cfg)      # each wave restarts the query from its checkpoint
    return result, table(spark, "social_posts", rows), tables


def tracked_first(spark, raw, tables):
    phrases = spark.read.parquet(os.path.join(tables, "track_phrases.parquet"))
    return P.track_filter(P.first_deliveries(raw), phrases)


def test_ingest_merges_copies_across_restarts(spark, tmp_path):
    got, raw, _ = run_in_waves(spark, tmp_path, S.post_stream_ingest)
    assert sorted_rows(got) == sorted_rows(P.merge_deliveries(raw))


def test_trending_tags_equal_batch_top_k(spark, tmp_path):
    got, raw, tables = run_in_waves(spark, tmp_path, S.trending_hashtags, closing=True)
    counts = P.stream_hashtag_counts(tracked_first(spark, raw, tables))
    want = top_k_per_group(counts, ["window_start"], 10, [F.desc("n"), F.asc("tag")])
    assert sorted_rows(got) == sorted_rows(want, "window_start", "rank", "tag", "n")


def test_open_intervals_are_not_emitted(spark, tmp_path):
    got, raw, _ = run_in_waves(spark, tmp_path, S.stream_hashtag_counts)
    last = raw.agg(F.max("received_at")).first()[0]
    assert 0 < got.count() == got.where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(last)).count()
    assert got.count() == got.select("window_start", "tag").distinct().count()


def test_live_feed_runs_until_it_is_stopped(spark, tmp_path):
    tables, landing, root = str(tmp_path / "tables"), str(tmp_path / "landing"), str(tmp_path / "out")
    dictionaries(spark, tables)
    os.makedirs(landing)
    query = S.tracked_post_feed(spark, S.StreamConfig(source=landing, tables=tables, root=root,
                                                      trigger={"processingTime": "1 second"}))
    try:
        rows = make_posts(12)
        land(spark, landing, rows, 0)
        query.processAllAvailable()
        want = P.format_post_lines(tracked_first(spark, table(spark, "social_posts", rows), tables))
        assert sorted_rows(read_batches(spark, f"{root}/lines")) == sorted_rows(want)
    finally:
        query.stop()


def test_feed_lists_each_post_once(spark, tmp_path):
    got, raw, tables = run_in_waves(spark, tmp_path, S.tracked_post_feed)
    want = P.format_post_lines(tracked_first(spark, raw, tables))
    assert sorted_rows(got) == sorted_rows(want, *got.columns)


def test_bursts_stand_out_from_the_hour_before(spark, tmp_path):
    got, raw, _ = run_in_waves(spark, tmp_path, lambda sp, cfg: S.hashtag_bursts(sp, cfg, least=1, factor=2, history=5), closing=True)
    counts = {(r.window_start, r.tag): r.n for r in P.stream_hashtag_counts(P.first_deliveries(raw)).collect()}
    want = []
    for (start, tag), n in counts.items():
        mean = sum(counts.get((start - timedelta(minutes=m), tag), 0) for m in range(1, 6)) / 5
        if n >= 2 * mean:
            want.append((start, tag, n, mean))
    assert len(want) > 5 and sorted_rows(got) == sorted(want)


def test_bursts_of_a_steady_tag_need_little_memory():
    """A tag in 4,000 minutes of one batch; pairing its minutes with each other would take 16 million rows."""
    class Past:
        kept = None
        exists = lambda self: self.kept is not None
        get = lambda self: self.kept
        update = lambda self, value: setattr(self, "kept", value)

    job = HistoryPerTag(least=3, factor=1.5, interval_s=60, history=60)
    job._past = Past()
    counts = {(60 * i, tag): 3 + i * i % 11 for i in range(4000) for tag in ("#a", "#b") if tag == "#a" or i % 50 == 0}
    rows = pd.DataFrame([(start, tag, n) for (start, tag), n in counts.items()], columns=["start", "tag", "n"])
    tracemalloc.start()
    got = [r for part in (rows[rows["start"] < 90_000], rows[rows["start"] >= 90_000])
           for found in job.handleInputRows((0,), iter([part]), None) for r in found.itertuples(index=False, name=None)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    means = {(start, tag): sum(counts.get((start - 60 * m, tag), 0) for m in range(1, 61)) / 60 for start, tag in counts}
    assert sorted(got) == sorted((*key, n, means[key]) for key, n in counts.items() if n >= 1.5 * means[key])
    assert len(got) > 100 and peak < 20e6


def test_top_persons_equal_batch_top_k(spark, tmp_path):
    got, raw, tables = run_in_waves(spark, tmp_path, S.top_persons_per_interval, closing=True)
    lex = E.load_lexicon(spark.read.parquet(os.path.join(tables, "sentiment_lexicon.parquet")))
    gaz = E.load_gazetteer(spark.read.parquet(os.path.join(tables, "entity_gazetteer.parquet")))
    counts = (E.person_mentions(P.with_interval(tracked_first(spark, raw, tables)), lex, gaz, "window_start")
              .groupBy("window_start", "person").agg(F.count(F.lit(1)).alias("n")))
    want = top_k_per_group(counts, ["window_start"], 10, [F.desc("n"), F.asc("person")])
    assert sorted_rows(got) == sorted_rows(want, *got.columns)


def test_phrases_are_matched_row_by_row_as_in_tables(spark):
    posts = table(spark, "social_posts", [(i, T0, T0, 1, "u", text) for i, text in enumerate(
        ["Process of impeachment, breaking", "breaking", "impeachment", "", "#BREAKING a", "process breaking process"])])
    phrases = table(spark, "track_phrases", [(1, "impeachment process"), (2, "breaking"), (3, " "), (4, "breaking")])
    assert sorted_rows(P.stream_phrase_matches(posts, phrases, "post_id")) == sorted_rows(P.phrase_matches(posts, phrases, "post_id"))
    flagged = P.flag_tracked(posts, phrases, "post_id").groupBy("post_id").agg(F.max("tracked"))
    assert sorted_rows(flagged) == sorted_rows(P.with_tracked_flag(posts, phrases), "post_id", "tracked")


def test_live_counter_runs_until_it_is_stopped(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "counts")
    landing.mkdir()
    query = S.incremental_word_count(spark, str(landing), root, trigger={"processingTime": "1 second"})
    try:
        (landing / "a.txt").write_text("x y x\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.word: r.n for r in S.running_counts(spark, root).collect()} == {"x": 2, "y": 1}


def test_event_time_windows_drop_very_late_posts(spark, tmp_path):
    got, raw, tables = run_in_waves(spark, tmp_path, S.event_time_top_hashtags, closing=True)
    first = tracked_first(spark, raw, tables)
    on_time = first.where(F.col("received_at") <= F.col("created_at") + F.expr("INTERVAL 2 HOURS"))
    tags = P.extract_hashtags(P.with_interval(on_time, "created_at"), "window_start")
    counts = tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n"))
    want = top_k_per_group(counts, ["window_start"], 10, [F.desc("n"), F.asc("tag")])
    assert sorted_rows(got) == sorted_rows(want, "window_start", "rank", "tag", "n")


def test_person_sentiment_stream_emits_each_post_once(spark, tmp_path):
    got, raw, tables = run_in_waves(spark, tmp_path, S.person_sentiment_stream)
    lex = E.load_lexicon(spark.read.parquet(os.path.join(tables, "sentiment_lexicon.parquet")))
    gaz = E.load_gazetteer(spark.read.parquet(os.path.join(tables, "entity_gazetteer.parquet")))
    want = E.person_sentiment(tracked_first(spark, raw, tables), lex, gaz)
    assert sorted_rows(got) == sorted_rows(want, *got.columns)


def test_running_person_means(spark, tmp_path):
    got, raw, tables = run_in_waves(spark, tmp_path, S.stream_person_mean_sentiment)
    lex = E.load_lexicon(spark.read.parquet(os.path.join(tables, "sentiment_lexicon.parquet")))
    gaz = E.load_gazetteer(spark.read.parquet(os.path.join(tables, "entity_gazetteer.parquet")))
    want = E.person_mean_sentiment(tracked_first(spark, raw, tables), lex, gaz)
    a = {r.person: (r.n_mentions, round(r.avg_sentiment, 9)) for r in got.collect()}
    b = {r.person: (r.n_mentions, round(r.avg_sentiment, 9)) for r in want.collect()}
    assert a == b


def test_incremental_word_count_counts_each_file_once(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "counts")
    texts = {"a.txt": "x y\ny  z\r\n", "b.txt": "z\fx\n\n", "c.txt": "q\n"}
    for i, (name, body) in enumerate(texts.items()):
        (landing / f"wave-{i}").mkdir(parents=True)
        (landing / f"wave-{i}" / name).write_bytes(body.encode())
        got = S.incremental_word_count(spark, str(landing), root)
    assert {r.word: r.n for r in got.collect()} == {"x": 2, "y": 2, "z": 2, "q": 1}


def test_console_viewer_prints_tracked_lines(spark, tmp_path, capsys):
    run_in_waves(spark, tmp_path, lambda sp, cfg: S.watch_tracked_feed(sp, cfg, rows=3))
    out = capsys.readouterr().out
    assert "-- batch 0: lines" in out and "says at" in out
