"""XML files where each child element of the root is one record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quench.functions.text import empty_to_null

#: Rows in a written file; one task reads a whole file.
FILE_ROWS = 200_000


def read_xml(spark: SparkSession, path: str, schema: T.StructType, row_tag: str) -> DataFrame:
    """Read records tagged ``row_tag`` with a declared schema (no inference pass).

    Child elements and attributes become columns by name, values keep their
    surrounding spaces and tabs; an empty element
    reads as null, as does an absent one.  A row tag that matches no element
    yields zero rows.
    """
    reader = (
        spark.read.format("xml")
        .schema(schema)
        .option("rowTag", row_tag)
        .option("attributePrefix", "")
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "PERMISSIVE")
    )
    df = reader.load(path)
    return df.select(
        *[
            empty_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_xml(df: DataFrame, path: str, root_tag: str, row_tag: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as XML files of at most ``file_rows`` rows, one ``row_tag`` element per row under ``root_tag``."""
    writer = df.write.mode("overwrite").format("xml").option("maxRecordsPerFile", file_rows)
    writer.option("rootTag", root_tag).option("rowTag", row_tag).save(path)
