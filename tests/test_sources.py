"""Round trips through the source formats: XML, delimited text, a database and workbooks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from quench import schemas
from quench.sources import delimited, workbook, xml
from quench.sources.tables import Sources
from tests.workbooks import write_workbook

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_xml_declared_schema_and_empty_elements(spark):
    path = os.path.join(scratch(), "customers.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(
            "<customers>"
            "<customer><CUSTOMER_ID>1</CUSTOMER_ID><FULL_NAME>José Núñez</FULL_NAME><BIRTH_DATE></BIRTH_DATE></customer>"
            "<customer><CUSTOMER_ID>2</CUSTOMER_ID><FULL_NAME> Ana\t</FULL_NAME><EMAIL>a@x.invalid</EMAIL></customer>"
            "</customers>"
        )
    rows = xml.read_xml(spark, path, schemas.CUSTOMERS_RETAIL, "customer").orderBy("CUSTOMER_ID").collect()
    assert [tuple(r) for r in rows] == [(1, "José Núñez", None, None, None), (2, " Ana\t", None, "a@x.invalid", None)]
    assert xml.read_xml(spark, path, schemas.CUSTOMERS_RETAIL, "client").count() == 0


def test_xml_is_written_in_files_of_bounded_size(spark):
    path = os.path.join(scratch(), "customers")
    xml.write_xml(spark.range(10).coalesce(1), path, "customers", "customer", file_rows=3)
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) == 4
    read = xml.read_xml(spark, path, spark.range(1).schema, "customer")
    assert sorted(r.id for r in read.collect()) == list(range(10))


def test_delimited_keeps_padding_and_words(spark):
    path = os.path.join(scratch(), "products.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("10001 |Cola   |2 Liter\n10002\t|NA|\n0417|\"quoted\"| 1 Liter\n")
    rows = delimited.read_delimited(spark, path, schemas.PRODUCT_COLUMNS).collect()
    assert [tuple(r) for r in rows] == [
        ("10001 ", "Cola   ", "2 Liter"), ("10002\t", "NA", None), ("0417", '"quoted"', " 1 Liter")]


def test_workbooks_decode_first_sheet_and_report_bad_files(spark):
    folder = scratch()
    header = ["id", "name", "cat", "hired", "born", "school", "sex"]
    write_workbook(f"{folder}/a.xlsx", [("S", [header, ["1", "Ana", "Seller", "2001-01-01", None, "Primary", "F"]]),
                                        ("Other", [["x"], ["y"]])])
    write_workbook(f"{folder}/b.xlsx", [("S", [["anything"], ["2", "Bo", "Cashier", "2002-02-02", "1970-1-1", "Technical", "M "]])])
    # Made-up corrupt file: text that is not a workbook.
    with open(f"{folder}/c.xlsx", "w") as f:
        f.write("not a workbook")
    decoded = workbook.decode_workbooks(spark, folder)
    staff = workbook.staff_from_workbooks(decoded).orderBy("EMPLOYEE_ID").collect()
    assert [tuple(r) for r in staff] == [
        (1, "Ana", "Seller", "2001-01-01", None, "Primary", "F"),
        (2, "Bo", "Cashier", "2002-02-02", "1970-1-1", "Technical", "M "),
    ]
    failures = workbook.decode_failures(decoded).collect()
    assert len(failures) == 1 and failures[0].source_file.endswith("c.xlsx")
    assert decoded.rdd.getNumPartitions() == 3


def test_sources_read_with_declared_schemas(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    for name, schema in schemas.RAW.items():
        assert src.table(name).schema == schema
    assert src.billing.where(F.col("BILLING_ID").isNull()).count() == 0


def test_staff_failures_are_written_and_rows_kept(spark):
    folder, failures = scratch(), f"{scratch()}/failures"
    # Made-up staff: one row has a word for its id, and one file is no workbook.
    rows = [[c] + [None] * 6 for c in ("7", "seven")]
    write_workbook(f"{folder}/a.xlsx", [("S", [["header"], *rows])])
    with open(f"{folder}/broken.xlsx", "w", encoding="utf-8") as f:
        f.write("not a workbook")
    staff = workbook.read_staff(spark, folder, failures)
    assert {r.EMPLOYEE_ID for r in staff.collect()} == {7, None}
    found = {(os.path.basename(r.source_file), r.sheet_row) for r in spark.read.parquet(failures).collect()}
    assert found == {("a.xlsx", 3), ("broken.xlsx", None)}
