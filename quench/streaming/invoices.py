"""Streaming jobs over invoice headers and lines arriving as parquet files.

Every job declares its source schema, keeps its state and progress in a
checkpoint folder and runs with ``availableNow``: it processes what has
arrived, in as many micro-batches as the file limit asks for, then stops.
Started again with the same checkpoint it resumes where it stopped, so a
restart never re-emits or loses rows.  No watermark is set because invoices
entered months late must still count; the state therefore keeps every key, and
large deployments should use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from quench import schemas
from quench.functions.aggregates import LITERS_DECIMAL
from quench.streaming.sinks import changelog_writer, latest_rows


def _reader(spark: SparkSession, schema, max_files: int | None, glob: str | None) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def run_to_completion(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_invoice_headers(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    glob: str | None = None,
) -> None:
    """Append each invoice number's header to ``table`` once, dropping repeated header rows.

    The deduplication state holds every invoice number seen, so a copy arriving
    long after the first, or dated months earlier, is still recognised.  The
    parquet file sink commits each batch's files atomically with the
    checkpoint, so a restarted run emits no invoice twice.
    """
    stream = _reader(spark, schemas.BILLING, max_files, glob).parquet(source)
    headers = stream.dropDuplicates(["BILLING_ID"]).select(
        F.col("BILLING_ID").alias("billing_id"),
        F.col("REGION").alias("region"),
        F.col("BRANCH_ID").alias("branch_id"),
        F.col("DATE").alias("date"),
        F.col("CUSTOMER_ID").alias("customer_id"),
        F.col("EMPLOYEE_ID").alias("employee_id"),
    )
    query = (
        headers.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


HOURLY_KEYS = ["branch_id", "window_start"]
HOURLY_COLUMNS = ["branch_id", "window_start", "invoices", "customers"]
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("customers", T.LongType()),
    ]
)


def hourly_branch_invoices(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    glob: str | None = None,
) -> None:
    """Distinct invoices and customers per branch and clock hour of the sale time.

    Each header becomes up to two (kind, value) facts, its invoice number and
    its customer; streaming deduplication keeps each fact once per branch and
    hour, and a streaming count per branch and hour then gives exact distinct
    counts.  Updated counts go to a changelog table.
    """
    stream = _reader(spark, schemas.BILLING, max_files, glob).parquet(source)
    dated = stream.where(F.col("DATE").isNotNull()).select(
        F.col("BRANCH_ID").alias("branch_id"),
        F.window(F.col("DATE"), "1 hour").start.alias("window_start"),
        F.explode(
            F.array(
                F.struct(F.lit("invoice").alias("kind"), F.col("BILLING_ID").alias("value")),
                F.struct(F.lit("customer").alias("kind"), F.col("CUSTOMER_ID").alias("value")),
            )
        ).alias("fact"),
    )
    facts = dated.select("branch_id", "window_start", "fact.kind", "fact.value").where(F.col("value").isNotNull())
    distinct = facts.dropDuplicates(["branch_id", "window_start", "kind", "value"])
    counts = distinct.groupBy("branch_id", "window_start").agg(
        F.count_if(F.col("kind") == "invoice").alias("invoices"),
        F.count_if(F.col("kind") == "customer").alias("customers"),
    )
    query = (
        counts.writeStream.foreachBatch(changelog_writer(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def read_hourly_table(spark: SparkSession, table: str) -> DataFrame:
    rows = latest_rows(spark, table, HOURLY_KEYS, HOURLY_COLUMNS, HOURLY_SCHEMA)
    return rows.select(
        F.col("branch_id").cast("int"),
        F.col("window_start").cast("timestamp_ntz"),
        F.col("invoices").cast("bigint"),
        F.col("customers").cast("bigint"),
    )


DAILY_REGION_KEYS = ["date", "region"]
DAILY_REGION_COLUMNS = ["date", "region", "quantity", "liters_sold"]
DAILY_REGION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("liters_sold", T.DecimalType(38, 6)),
    ]
)


def ingest_invoice_lines(
    spark: SparkSession,
    lines_source: str,
    billing: DataFrame,
    products: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    glob: str | None = None,
) -> None:
    """Daily units and liters per region from a stream of invoice lines.

    Lines are joined to the static headers (every header copy counts) and to
    the static product dimension (every catalog copy counts); lines without a
    header, product, sale time or region give nothing.  Totals are kept per
    (day, region) in the streaming state, liters as exact decimals, and updated
    rows go to a changelog table.
    """
    stream = _reader(spark, schemas.BILLING_DETAIL, max_files, glob).parquet(lines_source)
    lines = stream.select(
        F.col("BILLING_ID").alias("billing_id"),
        F.col("PRODUCT_ID").alias("product_id"),
        F.col("QUANTITY").alias("quantity"),
    )
    headers = billing.where(F.col("DATE").isNotNull() & F.col("REGION").isNotNull()).select(
        F.col("BILLING_ID").alias("billing_id"),
        F.col("DATE").cast("date").alias("date"),
        F.col("REGION").alias("region"),
    )
    joined = lines.join(headers, "billing_id").join(products.select("product_id", "litter"), "product_id")
    liters = (F.col("litter") * F.col("quantity")).cast(LITERS_DECIMAL)
    totals = joined.groupBy("date", "region").agg(
        F.sum("quantity").alias("quantity"), F.sum(liters).alias("liters_sold")
    )
    query = (
        totals.writeStream.foreachBatch(changelog_writer(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def read_daily_region_table(spark: SparkSession, table: str) -> DataFrame:
    rows = latest_rows(spark, table, DAILY_REGION_KEYS, DAILY_REGION_COLUMNS, DAILY_REGION_SCHEMA)
    return rows.select(
        "date",
        "region",
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.col("liters_sold"), F.lit(0)).cast("double").alias("liters_sold"),
    )


# Reference SQL of the final tables, over the whole input read as one batch.

DEDUP_INVOICE_HEADERS_SQL = """
SELECT DISTINCT BILLING_ID AS billing_id, REGION AS region, BRANCH_ID AS branch_id, DATE AS date,
       CUSTOMER_ID AS customer_id, EMPLOYEE_ID AS employee_id
FROM billing
"""

HOURLY_BRANCH_INVOICES_SQL = """
SELECT BRANCH_ID AS branch_id, date_trunc('hour', DATE) AS window_start,
       CAST(count(DISTINCT BILLING_ID) AS BIGINT) AS invoices, CAST(count(DISTINCT CUSTOMER_ID) AS BIGINT) AS customers
FROM billing WHERE DATE IS NOT NULL GROUP BY 1, 2
"""

DAILY_REGION_LINES_SQL = """
SELECT CAST(date AS DATE) AS date, region, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_enriched WHERE date IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
"""
