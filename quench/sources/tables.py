"""Raw tables stored as parquet, one file or folder per table, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quench import schemas


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The raw tables of one extract, read lazily from a folder of parquet tables."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def billing(self) -> DataFrame:
        return self.table("billing")

    @property
    def billing_detail(self) -> DataFrame:
        return self.table("billing_detail")

    @property
    def prices(self) -> DataFrame:
        return self.table("prices")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers_retail(self) -> DataFrame:
        return self.table("customers_retail")

    @property
    def customers_wholesale(self) -> DataFrame:
        return self.table("customers_wholesale")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def regions(self) -> DataFrame:
        return self.table("regions")

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def line_changes(self) -> DataFrame:
        return self.table("line_changes")
