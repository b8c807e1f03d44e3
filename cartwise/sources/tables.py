"""Stored tables: one Parquet dataset per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise import schemas

STORED_TABLES = (
    "purchase_lines", "households", "products",
    "household_updates", "product_updates", "landing_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table. The file listing is taken once, here, so every
    result derived from the returned DataFrame sees the same snapshot."""
    return spark.read.parquet(table_path(root, name))


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """The fact table, columns in stored order."""
    return read_table(spark, root, "purchase_lines").select(*schemas.TRANSACTION_COLUMNS)


def households(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "households").select(*schemas.HOUSEHOLD_COLUMNS)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products").select(*schemas.PRODUCT_COLUMNS)


def household_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "household_updates")


def product_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_updates")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files").select(*schemas.LANDING_FILES.fieldNames())


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact table as it is: repeats, nulls, orphans and refunds kept."""
    return purchase_lines(spark, root)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table kept in a relational database, split into parallel range reads.

    Each of ``num_partitions`` tasks reads one stride of ``partition_column``
    between the bounds (rows outside them land in the first and last strides),
    so no single connection carries the whole table. Credentials and the JDBC
    driver class come from ``properties``; nothing is assumed about them here.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound,
        upperBound=upper_bound, numPartitions=num_partitions, properties=properties or {},
    )
