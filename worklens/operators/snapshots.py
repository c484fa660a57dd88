"""Committing a job's results as a new snapshot folder.

A job writes its primary result first and reads it back, so anything derived
from it (new table snapshots, appended rows, change rows) is computed from
the same materialised rows: fresh ids are assigned once, and the lineage is
cut. Every run gets its own folder; nothing is written over a path a job
reads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from worklens.session import work_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared working folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def commit(folder: str, primary_name: str, primary: DataFrame,
           derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Write ``primary`` to ``folder/<primary_name>.parquet``, then each derived
    table built from the written rows; return the written primary rows."""
    spark = primary.sparkSession
    path = f"{folder}/{primary_name}.parquet"
    primary.write.mode("errorifexists").parquet(path)
    kept = spark.read.parquet(path)
    for name, build in (derived or {}).items():
        build(kept).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return kept


def commit_partition(df: DataFrame, folder: str, table: str, column: str, value: str) -> str:
    """Write the replacement rows of one partition of a table partitioned by
    ``column`` (``folder/<table>/<column>=<value>``)."""
    path = f"{folder}/{table}/{column}={value}"
    df.drop(column).write.mode("errorifexists").parquet(path)
    return path
