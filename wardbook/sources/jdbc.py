"""JDBC sources and sinks (MySQL, SQL Server, PostgreSQL or any JDBC database).

Reads are split into parallel range scans on a numeric or date column, and
the date window of an incremental extract is written into the source query so
the database filters before sending rows.  Join keys are not pushed into a
JDBC scan, so an extract that feeds a semi join should carry its own window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetchsize: int = 10000,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a table or a query; with ``partition_column`` the scan is split into range reads."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetchsize)
    if table is not None:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query) if partition_column is None else \
            reader.option("dbtable", f"({query}) src")
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions or 8))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 1000,
               num_partitions: int | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Batched write; ``num_partitions`` bounds the number of concurrent connections."""
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_view(spark: SparkSession, url: str, view_sql: str, params: Mapping[str, object],
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a date-parameterised view or table function: ``view_sql`` holds ``{name}`` placeholders
    that are filled with quoted literals before the query is sent."""
    def lit(v):
        return "'" + str(v).replace("'", "''") + "'"
    return read_jdbc(spark, url, query=view_sql.format(**{k: lit(v) for k, v in params.items()}),
                     properties=properties)
