from __future__ import annotations

import pytest

from tessera.sources.sinks import read_kv_text, read_tuple_text, write_kv_text, write_tuple_text


def test_kv_text_keeps_tabs_and_carriage_returns_in_keys(spark, tmp_path):
    df = spark.createDataFrame([("a\tb", 3), ("x\ry", 1), ("", 2)], "k string, n bigint")
    out = str(tmp_path / "kv")
    write_kv_text(df, "k", "n", out)
    assert sorted(tuple(r) for r in read_kv_text(spark, out, "k", "n").collect()) == \
        [("", 2), ("a\tb", 3), ("x\ry", 1)]
    with pytest.raises(Exception):
        write_kv_text(df, "k", "n", out)


def test_tuple_text_round_trips_counts(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 3), ("(x)", 1), ("", 2)], "k string, n bigint")
    out = tmp_path / "tuples"
    write_tuple_text(df, "k", "n", str(out))
    text = sorted("".join(p.read_text() for p in out.glob("part-*")).splitlines())
    assert text == ["((x),1)", "(,2)", "(a,b,3)"]
    assert sorted(tuple(r) for r in read_tuple_text(spark, str(out), "k", "n").collect()) == \
        [("", 2), ("(x)", 1), ("a,b", 3)]
