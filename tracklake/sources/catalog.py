"""Catalog helpers for exposing Parquet folders to Spark SQL."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def namespace_of(folder: str) -> str:
    """Derive a namespace from the folder name so test runs do not replace production tables."""
    return "tracklake_" + re.sub(r"\W", "_", folder.rsplit("/", 1)[-1], flags=re.ASCII)


def parquet_source_sql(location: str) -> str:
    """Return a SQL reference to the Parquet files at ``location``, relisted on every query."""
    return f"parquet.`{location.replace('`', '``')}`"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": location},
    )


def create_or_replace_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Register an external table at ``location``. Only metadata is replaced, never data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would lose its data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(
        name, location, "parquet", schema, recursiveFileLookup="true"
    )
