"""Queries run by a SQL warehouse, loaded as DataFrames.

Two interchangeable backends: a JDBC connection (the warehouse runs the query
and Spark reads its result; filters Spark adds later are pushed down), or a
set of Parquet tables registered as views and queried with Spark SQL.  Values
are always bound as parameters, never spliced into the SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hourlake.sources.tables import table_path


def scan_query(spark: SparkSession, url: str, query: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Result of ``query`` run by the database at JDBC ``url``.

    One task reads it all, unless ``options`` split it: ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` make the database answer once for each range of that column.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) scanned")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` with named parameters."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))


class ParquetWarehouse:
    """Parquet tables of one folder, queried with Spark SQL under their names."""

    def __init__(self, spark: SparkSession, folder: str, tables: list[str]):
        self.spark = spark
        for name in tables:
            spark.read.parquet(table_path(folder, name)).createOrReplaceTempView(name)

    def query(self, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
        return self.spark.sql(sql, args=dict(args or {}))
