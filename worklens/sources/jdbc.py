"""Reading the operational tables from a relational database over JDBC.

Each table is read in parallel ranges of its numeric key: the key's bounds
are fetched first, then ``numPartitions`` range queries run on the
executors. The result is conformed to the table's fixed schema and can be
landed as a Parquet snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.sources.loader import conform
from worklens.sources.schemas import OPERATIONAL_TABLES, PRIMARY_KEYS, schema_of


def key_column(table: str) -> str:
    return PRIMARY_KEYS.get(table, [schema_of(table).fields[0].name])[0]


def load_jdbc(spark: SparkSession, table: str, url: str, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """One table read in ``partitions`` parallel key ranges."""
    props = dict(properties or {})
    key = key_column(table)
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds is not None and bounds[0] is not None:
        reader = (reader.option("partitionColumn", key).option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(int(bounds[1]) + 1)).option("numPartitions", str(partitions)))
    return conform(reader.load(), table)


def snapshot_from_jdbc(spark: SparkSession, url: str, out: str, tables: list[str] | None = None,
                       partitions: int = 8, properties: dict | None = None) -> dict[str, str]:
    """Land each table as a Parquet snapshot under ``out/<table>.parquet``."""
    written = {}
    for table in tables or OPERATIONAL_TABLES:
        path = f"{out}/{table}.parquet"
        load_jdbc(spark, table, url, partitions, properties).write.mode("errorifexists").parquet(path)
        written[table] = path
    return written
