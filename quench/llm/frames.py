"""Shared helpers: reading tables and computing columns from text with Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quench.session import new_work_folder

#: Bytes of text that one call of a batch function gets, unless one text is longer.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run on storage that all executors share."""
    return new_work_folder(spark, name)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as parquet in the shared folder and read back, which cuts its lineage."""
    path = shared_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts in them, ends included; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.empty(0, np.uint8)
    return data, starts - starts[0]


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that hold about ``SLICE_BYTES`` of text, one row at least."""
    _, starts = flat(batch.column(column))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def add_columns(
    frame: DataFrame, column: str, fields: str, make: Callable[[pa.Array], list], keep: list[str] | None = None
) -> DataFrame:
    """``frame`` with new columns that ``make`` computes from the text in ``column``.

    ``fields`` declares them as in a table definition; ``make`` gets an Arrow
    array of texts and returns one array for each.  A column of ``frame`` with
    the name of a new one is replaced.  ``keep`` names the columns of ``frame``
    to return, all by default.
    """
    new = T.StructType.fromDDL(fields)
    old = [f for f in frame.schema if f.name not in new.names and (keep is None or f.name in keep)]
    names = [f.name for f in old]
    source = free_name(frame, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                made = make(part.column(source))
                arrays = [part.column(k) for k in range(len(names))] + made
                yield pa.RecordBatch.from_arrays(arrays, names + new.names)

    rows = frame.select(*(frame[f"`{n}`"] for n in names), frame[f"`{column}`"].alias(source))
    return rows.mapInArrow(run, T.StructType(old + list(new)))
