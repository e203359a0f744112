from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS


def lines_df(spark, lines, file_path="/f/a.txt"):
    """(line_id, file_path, line_no, line) rows from a list of strings."""
    rows = [(i + 1, file_path, i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["corpus_lines"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def sorted_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def col_list(df, c):
    return [r[0] for r in df.select(F.col(c)).collect()]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
