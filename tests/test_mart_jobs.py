"""Jobs that write tables: the mart build, the partitioned fact, merges, batch loads, quarantine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from quench.operators.batches import BatchTable


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_batch_table_applies_each_batch_once_and_resumes(spark):
    path = scratch()
    cols = "billing_id bigint, quantity bigint"
    table = BatchTable(spark, path)
    assert table.apply("2004-01", spark.createDataFrame([(1, 2), (1, 2)], cols))
    assert not table.apply("2004-01", spark.createDataFrame([(1, 2)], cols))
    resumed = BatchTable(spark, path)
    assert resumed.apply("2004-02", spark.createDataFrame([(2, 1)], cols))
    assert sorted(tuple(r) for r in resumed.read().select("billing_id", "quantity").collect()) == [(1, 2), (1, 2), (2, 1)]
    assert resumed.committed() == {"2004-01", "2004-02"}
