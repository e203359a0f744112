"""Physical plans of the batch reports stay on the JVM and pair no rows blindly: no Python
evaluation node, no Cartesian product, no nested-loop join, and scans read only the
columns a report uses."""

from __future__ import annotations

import re

import pytest

from tessera import cli
from tessera.plans import reports

from helpers import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")
REPORTS = sorted(n for n, f in cli.runnable().items() if f.__module__ == reports.__name__)


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_nodes(spark, capsys, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")), capsys)
    assert not [node for node in FORBIDDEN if node in text]


def test_rating_reports_read_only_the_line_column(spark, capsys):
    text = plan_text(reports.user_mean_rating(spark, data_dir("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<line:string>"]
