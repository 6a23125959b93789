"""Staff workbooks: first sheet, header row replaced by the seven supplied column names.

Spark has no spreadsheet source, so workbooks are read as binary files and
decoded in Python with ``mapInPandas``, one task per workbook file; parallelism
is across files.  The default decoder reads Office Open XML workbooks (.xlsx)
with the standard library; any other decoder with the same signature (for
example one built on ``pandas.read_excel`` where an engine is installed) can be
passed in.  A file that cannot be decoded gives one row with an ``error`` and
no cells, so failures are reported rather than skipped.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quench.schemas import EMPLOYEE_COLUMNS
from pyspark import cloudpickle

# Functions of this module run inside Python workers; shipping them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

Decoder = Callable[[bytes], list[list[str | None]]]


def _column_index(reference: str) -> int:
    letters = re.match(r"[A-Z]+", reference)
    index = 0
    for ch in letters.group(0) if letters else "A":
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node: ElementTree.Element | None) -> str:
    if node is None:
        return ""
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN_NS}}}t"))


def decode_with_pandas(content: bytes) -> list[list[str | None]]:
    """First sheet through ``pandas.read_excel`` (needs an installed engine such as xlrd)."""
    sheet = pd.read_excel(io.BytesIO(content), sheet_name=0, header=None, dtype=str)
    return [[None if pd.isna(v) or v == "" else str(v) for v in row] for row in sheet.itertuples(index=False)]


def decode_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the workbook's first sheet as text cells; an empty cell is None.

    Office Open XML workbooks (zip files) are read with the standard library;
    anything else is handed to :func:`decode_with_pandas`.
    """
    if not content.startswith(b"PK"):
        return decode_with_pandas(content)
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find(f"{{{MAIN_NS}}}sheets/{{{MAIN_NS}}}sheet")
        if first is None:
            raise ValueError("workbook has no sheet")
        rel_id = first.get(f"{{{REL_NS}}}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = None
        for rel in rels.iter(f"{{{PACKAGE_REL_NS}}}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
        if target is None:
            raise ValueError("first sheet has no part")
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.iter(f"{{{MAIN_NS}}}si")]
        sheet = ElementTree.fromstring(book.read(sheet_path))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{MAIN_NS}}}row"):
        cells: dict[int, str | None] = {}
        for position, cell in enumerate(row.iter(f"{{{MAIN_NS}}}c")):
            index = _column_index(cell.get("r")) if cell.get("r") else position
            kind = cell.get("t")
            value_node = cell.find(f"{{{MAIN_NS}}}v")
            if kind == "inlineStr":
                value = _text(cell.find(f"{{{MAIN_NS}}}is"))
            elif kind == "s" and value_node is not None:
                value = shared[int(value_node.text)]
            else:
                value = value_node.text if value_node is not None else None
            cells[index] = value if value != "" else None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decoded_schema(names: list[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("sheet_row", T.IntegerType()),
            T.StructField("error", T.StringType()),
        ]
        + [T.StructField(n, T.StringType()) for n in names]
    )


def _decode_batches(names: list[str], decoder: Decoder) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = ["source_file", "sheet_row", "error"] + names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = decoder(bytes(content))
                except Exception as exc:  # every failure becomes a reported row
                    yield pd.DataFrame([[path, None, f"{type(exc).__name__}: {exc}"] + [None] * len(names)], columns=columns)
                    continue
                records = []
                for number, cells in enumerate(rows[1:], start=2):
                    if not any(c is not None for c in cells):
                        continue
                    padded = (list(cells) + [None] * len(names))[: len(names)]
                    records.append([path, number, None] + padded)
                if records:
                    yield pd.DataFrame(records, columns=columns)

    return run


def decode_workbooks(
    spark: SparkSession, path: str, names: list[str] = EMPLOYEE_COLUMNS, decoder: Decoder = decode_first_sheet
) -> DataFrame:
    """Decode every workbook under ``path``: one row per data row, or one per failed file.

    Columns: ``source_file``, ``sheet_row``, ``error`` and the supplied
    ``names`` as text, taken by position from the first sheet; the header row
    is skipped whatever it says and later sheets are ignored.  The files are
    range-partitioned on their path into as many partitions as files, so each
    workbook is decoded by its own task.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    file_count = max(1, spark.read.format("binaryFile").load(path).select("path").count())
    one_per_task = files.repartitionByRange(file_count, "path")
    return one_per_task.mapInPandas(_decode_batches(names, decoder), _decoded_schema(names))


def decode_failures(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the error."""
    return decoded.where(F.col("error").isNotNull()).select("source_file", "error")


def staff_failures(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded, and rows whose employee id is no whole number."""
    bad_id = F.col("EMPLOYEE_ID").isNotNull() & F.col("EMPLOYEE_ID").try_cast("bigint").isNull()
    error = F.coalesce("error", F.when(bad_id, F.concat(F.lit("employee id is no number: "), "EMPLOYEE_ID")))
    return decoded.select("source_file", "sheet_row", error.alias("error")).where("error is not null")


def read_staff(spark: SparkSession, path: str, failures_path: str) -> DataFrame:
    """The staff of all workbooks under ``path``; what could not be read is written to ``failures_path``.

    That parquet table is written on every call, without rows if all went well.
    A row whose id is no number is kept with a null id.
    """
    decoded = decode_workbooks(spark, path)
    staff_failures(decoded).write.parquet(failures_path)
    return staff_from_workbooks(decoded)


def name_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename the first ``len(names)`` columns by position, whatever they were called."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, names)])


def staff_from_table(df: DataFrame) -> DataFrame:
    """The staff table with the supplied column names and an integer employee id."""
    named = name_by_position(df, EMPLOYEE_COLUMNS)
    return named.withColumn("EMPLOYEE_ID", F.col("EMPLOYEE_ID").cast("bigint"))


def staff_from_workbooks(decoded: DataFrame) -> DataFrame:
    """Decoded staff rows with the declared types: integer id, text elsewhere."""
    rows = decoded.where(F.col("error").isNull()).select(*EMPLOYEE_COLUMNS)
    return rows.withColumn("EMPLOYEE_ID", F.col("EMPLOYEE_ID").try_cast("bigint"))
