from __future__ import annotations

from tessera import cli

from helpers import data_dir


def test_run_writes_parquet(spark, tmp_path):
    out = tmp_path / "top"
    cli.main(["run", "most_rated_movies", "--tables", data_dir("sf0.001"), "--out", str(out)])
    rows = spark.read.parquet(str(out)).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 10
