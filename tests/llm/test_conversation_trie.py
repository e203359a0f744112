"""The prefix tree of conversations against one that puts every rebuilt conversation together."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from helpers import data_dir
from tessera.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node long"


def plain_trie(rows: list[tuple], rebuilds: list[tuple]) -> set[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(x)] for conv, x in own.items()}
    whole = {conv: turns.get(base, [])[:n] + turns.get(conv, [])[n:] for conv, base, n in rebuilds}
    members, below = defaultdict(list), defaultdict(list)
    for conv, found in whole.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def compare(turns, rebuilds) -> None:
    want = plain_trie([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()],
                      [tuple(r) for r in rebuilds.select("conv_id", "base_id", "n_head").collect()])
    found = [tuple(r) for r in trie.prefix_trie(turns, rebuilds).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_few_texts_shared_in_many_ways(spark):
    pick = random.Random(5)
    rows = [(conv, pick.choice([None, 0, 1, 2, 3]), pick.choice([None, "", "user"]), pick.choice([None, "", "a b", "c"]), 1)
            for conv in [-3, *range(30), 5000, 5001] for _ in range(pick.randint(1, 5))]
    rows += [(31, i, "user", "a b", 1) for i in range(700)] + [(c, 0, "user", "a b", 1) for c in range(2000, 3100)]
    turns = spark.createDataFrame(rows, SCHEMA)
    # long heads, a base without turns, a conversation on itself
    rebuilds = spark.createDataFrame(
        [(c, pick.choice([31, 0, 1, 999, c]), pick.choice([0, 1, 2, 3, 400])) for c in {r[0] for r in rows}],
        "conv_id long, base_id long, n_head long")
    compare(turns, rebuilds)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, scale):
    turns = spark.read.parquet(f"{data_dir(scale)}/conversations.parquet")
    compare(turns, trie.grouped_rebuilds(turns))


def test_no_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a", 1)], SCHEMA)
    assert trie.prefix_trie(turns, trie.grouped_rebuilds(turns)).collect() == []


def test_powers_of_a_base(spark):
    from pyspark.sql import functions as F
    for exponent in (0, 1, 255, 256, 70_001, (1 << 32) - 1):
        got = spark.range(1).select(trie._times_power(F.lit(12345).cast("long"), 16807, F.lit(exponent).cast("long"))).first()[0]
        assert got == 12345 * pow(16807, exponent, trie.PRIME) % trie.PRIME
