from __future__ import annotations

import random

from tessera.operators import graph as G
from tessera.operators import sketches as S

from helpers import lines_df


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find_on_long_chains(spark):
    rng = random.Random(7)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    rng.shuffle(chain)
    extra = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(30)]
    edges = chain + extra + [("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in G.connected_components(df).collect()}
    assert got == brute_components(edges)


def test_hashtag_clusters_need_three_shared_posts(spark):
    from datetime import datetime
    from helpers import table
    t = datetime(2020, 1, 1)
    texts = ["#a #b"] * 3 + ["#b #c"] * 3 + ["#c #d"] * 2 + ["#x #y #x"] * 3 + ["# #a"] * 5
    posts = table(spark, "social_posts", [(i, t, t, 1, "u", s) for i, s in enumerate(texts)])
    got = {r.tag: (r.cluster, r.size) for r in G.hashtag_clusters(posts).collect()}
    assert got == {"#a": ("#a", 3), "#b": ("#a", 3), "#c": ("#a", 3), "#x": ("#x", 2), "#y": ("#x", 2)}


def test_heavy_hitters_keep_every_frequent_word(spark):
    rng = random.Random(3)
    words = [f"w{min(int(rng.paretovariate(1.2)), 5000)}" for _ in range(40000)]
    lines = [" ".join(words[i:i + 20]) for i in range(0, len(words), 20)]
    got = {r.word: (r.n_est, r.total_words) for r in S.heavy_hitter_words(lines_df(spark, lines)).collect()}
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    total = len(words)
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0009 * total and abs(n - exact[w]) <= 0.0001 * total and t == total
               for w, (n, t) in got.items())


def test_distinct_word_estimates_stay_within_ten_percent(spark):
    rng = random.Random(5)
    lines = []
    for f, vocab in (("/a", 5), ("/b", 3000), ("/c", 40000)):
        for _ in range(200):
            lines.append((f, " ".join(f"t{rng.randrange(vocab)}" for _ in range(100))))
    df = spark.createDataFrame(lines, "file_path string, line string")
    got = {r.file_path: r.n_distinct_est for r in S.approx_distinct_words_per_file(df).collect()}
    for f, line_list in (("/a", None), ("/b", None), ("/c", None)):
        c = len({w for p, s in lines if p == f for w in s.split()})
        assert abs(got[f] - c) <= max(2, 0.1 * c)
