"""Headerless delimited text files read with supplied column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str = "|") -> DataFrame:
    """Read a headerless ``sep``-delimited text file, every column as text.

    Fields keep their leading and trailing spaces and tabs, ids keep their
    leading zeros, words such as 'NA' stay text and an empty field reads as
    null.  No quote character is honoured, so quotes stay part of the text.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
