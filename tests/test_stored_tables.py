"""Stored tables that switch parts: interrupted merges, corrections in any order, and published runs."""

from __future__ import annotations

import itertools
import tempfile

import pytest
from quench.plans import publish
from quench.schemas import BILLING_DETAIL, TABLES
from quench.sources.tables import Sources


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up lines: invoice 1 is corrected twice, 2 loses all its lines, 3 is never corrected and has equal lines,
# 4 loses a line that is entered again, and 5 is corrected without having had lines.
LINES = [(1, 10, 1), (1, 11, 2), (2, 10, 5), (3, 12, 7), (3, 12, 7), (4, 13, 1)]
CHANGES = [
    (1, 1, 1, False, 10, 1), (2, 1, 2, False, 11, 2), (3, 1, 2, False, 11, 9), (4, 1, 1, True, None, None),
    (5, 2, 1, True, None, None), (6, 4, 1, True, None, None), (7, 4, 1, False, None, 3), (8, 5, 1, False, 20, None),
]
CORRECTED = [(1, 2, 11, 9), (3, None, 12, 7), (3, None, 12, 7), (4, 1, None, 3), (5, 1, 20, None)]


def test_manifest_of_empty_sources(spark):
    folder = scratch()
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    sources = Sources(spark, folder)
    found = {r.report: tuple(r)[1:] for r in publish.publish_reports(sources, sources.employees, scratch()).collect()}
    assert found["units_by_drink"] == (0, 0, None, None) and len(found) == 6
