"""Loading a table in batches with a commit log, so a stopped run resumes cleanly.

Each batch is written as its own partition with dynamic partition overwrite,
then recorded in a small commit log.  A batch already in the log is skipped, so
submitting it twice applies it once; a batch whose write finished but whose
log entry did not is simply written again over the same partition.  Readers
see only committed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quench.session import path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


class BatchTable:
    """A parquet table partitioned by ``batch_id`` with a commit log beside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.log_path = f"{self.path}/commits"
        self._committed: set[str] | None = None

    def _log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def committed(self) -> set[str]:
        """Ids of committed batches (one small row per batch), read from the log once."""
        if self._committed is None:
            self._committed = {r.batch_id for r in self._log().select("batch_id").distinct().collect()}
        return set(self._committed)

    def apply(self, batch_id: str, rows: DataFrame) -> bool:
        """Write one batch unless it is already committed; True when it was written.

        One loader is meant to run at a time; a restarted loader reads the log
        afresh.
        """
        if batch_id in self.committed():
            return False
        tagged = rows.withColumn("batch_id", F.lit(batch_id))
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.data_path)
        )
        entry = self.spark.createDataFrame(
            [(batch_id, dt.datetime.now().replace(microsecond=0))], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        self._committed.add(batch_id)
        return True

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """Rows of committed batches only, without the batch column."""
        data = self.spark.read.parquet(self.data_path) if schema is None else self.spark.read.schema(
            T.StructType(list(schema.fields) + [T.StructField("batch_id", T.StringType())])
        ).parquet(self.data_path)
        done = self._log().select("batch_id").distinct()
        return data.join(F.broadcast(done), "batch_id", "left_semi").drop("batch_id")
