"""An idempotent changelog sink for streaming aggregates in update mode.

Each micro-batch's updated rows are written as partition ``_batch=<id>`` with
dynamic partition overwrite, so a batch retried after a failure replaces its own
partition instead of adding rows.  The current table is the row of each key
from the latest batch that touched it.  Only keys updated in a batch are
written, so a batch costs its own changes, not the whole state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quench.session import path_exists

BATCH_COLUMN = "_batch"


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending each batch's rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def latest_rows(
    spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], schema: T.StructType
) -> DataFrame:
    """The newest row of every key in a changelog table of rows shaped like ``schema``.

    A stream that has produced no batch yet has an empty table.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    log = spark.read.schema(with_batch).parquet(path)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return log.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).select(*columns)
