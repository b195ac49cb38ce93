"""Relational targets over JDBC, under the fact names ID ... CALCULATED_RATE.

Spark's JDBC writer batches inserts per task (batchsize) and opens at most
numPartitions connections. Errors are not caught: a failed insert fails the job,
so no row is reported as written unless the database accepted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.rating import FACT_COLUMNS, RELATIONAL_NAMES, as_stored, rename_columns

DEFAULT_BATCH_SIZE = 1000
DEFAULT_CONNECTIONS = 8


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = DEFAULT_BATCH_SIZE,
               connections: int = DEFAULT_CONNECTIONS, **options: str) -> None:
    """Write df to `table`; mode "overwrite" truncates instead of dropping it."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .option("truncate", "true")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_jdbc(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    """The result of a query run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def append_new_facts(facts: DataFrame, url: str, table: str, **options: str) -> DataFrame:
    """Insert the fact rows whose ID the table does not hold yet; returns them.

    The table's IDs are read once and anti-joined, so the primary key is checked
    before the insert instead of failing half way through it.
    """
    spark = facts.sparkSession
    present = read_jdbc(spark, url, f'SELECT "{RELATIONAL_NAMES["id"]}" AS id FROM {table}', **options)
    new = as_stored(facts.select(*FACT_COLUMNS)).join(present, "id", "left_anti")
    relational = rename_columns(new)
    write_jdbc(relational, url, table, mode="append", **options)
    return relational.select(*[F.col(RELATIONAL_NAMES[c]) for c in FACT_COLUMNS])
