"""Reading tables of a transactional database over JDBC.

A single JDBC connection reads on one task.  With a numeric partition column
and its bounds, Spark opens ``num_partitions`` connections, each reading one
stride of the range, so the extract is spread over the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.sources.tables import Dataset


@dataclass(frozen=True)
class JdbcPartitioning:
    """Range split of a JDBC read on a numeric column."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def read_jdbc(spark: SparkSession, url: str, source: str, partitioning: JdbcPartitioning | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Load a table or a parenthesised query (``"(SELECT ...) q"``) over JDBC.

    ``properties`` carries the driver class and credentials; keep those out of
    code and pass them from the job's configuration.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partitioning is not None:
        reader = (reader.option("partitionColumn", partitioning.column)
                  .option("lowerBound", partitioning.lower_bound)
                  .option("upperBound", partitioning.upper_bound)
                  .option("numPartitions", partitioning.num_partitions))
    return reader.load()


def read_tables(spark: SparkSession, url: str, names: list[str], properties: dict[str, str] | None = None,
                partitioning: dict[str, JdbcPartitioning] | None = None) -> Dataset:
    """Tables of the model from a database, each read in parallel by its own ``partitioning``.

    The operators take the result like any other ``Dataset``; for example,
    ``churn_features`` needs customers, subscriptions, payments and activity.
    """
    partitioning = partitioning or {}
    return Dataset.of(spark, **{n: read_jdbc(spark, url, n, partitioning.get(n), properties) for n in names})
