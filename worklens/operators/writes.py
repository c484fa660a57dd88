"""Table maintenance on immutable Parquet snapshots.

Parquet tables cannot be updated in place, so every change produces a new
snapshot folder; a job never writes over the path it reads. The merge helpers
are plain DataFrame plans (anti-joins, unions, keyed aggregates) that a
snapshot write then materialises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table as a new Parquet snapshot folder and return its path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)
    return path


def insert_ignore(target: DataFrame, rows: DataFrame, key: list[str], order: list | None = None) -> DataFrame:
    """Add rows whose key is not stored yet; the stored or earliest row wins."""
    if order:
        w = Window.partitionBy(*key).orderBy(*order)
        rows = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    else:
        rows = rows.dropDuplicates(key)
    fresh = rows.join(target.select(*key), on=key, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_add(target: DataFrame, deltas: DataFrame, key: list[str], counters: list[str]) -> DataFrame:
    """Add counter deltas to stored rows, creating rows for new keys."""
    both = target.select(*key, *counters).unionByName(deltas.select(*key, *counters))
    return both.groupBy(*key).agg(*[F.sum(c).cast("long").alias(c) for c in counters])


def update_rows(target: DataFrame, patches: DataFrame, key: list[str], cols: list[str],
                seq: str = "seq", touched: str | None = None, touched_value=None) -> DataFrame:
    """Overwrite columns of stored rows from patches; the last patch per key wins.

    Unlike ``coalesce`` this lets a patch set a column to NULL. ``touched``
    names a column (such as ``updated_at``) refreshed with ``touched_value`` on
    rows whose values changed.
    """
    last = (patches.groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_p")))
    joined = target.join(last, on=key, how="left")
    matched = F.col("_p").isNotNull()
    out = []
    changed = F.lit(False)
    for name in target.columns:
        if name in cols:
            out.append(F.when(matched, F.col(f"_p.{name}")).otherwise(F.col(name)).alias(name))
            changed = changed | (matched & ~F.col(f"_p.{name}").eqNullSafe(F.col(name)))
        else:
            out.append(F.col(name))
    result = joined.select(*out, changed.alias("_changed"))
    if touched:
        result = result.withColumn(
            touched, F.when(F.col("_changed"), F.lit(touched_value).cast(target.schema[touched].dataType))
                      .otherwise(F.col(touched)))
    return result.drop("_changed")


def clear_references(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """The rows with NULL in ``column`` where it names one of the ids in ``gone``'s first column.

    Rows that are NULL there already take no part in the join, in which they
    would all meet in one partition.
    """
    ids = gone.select(F.col(gone.columns[0]).alias(column), F.lit(True).alias("_gone"))
    marked = df.filter(F.col(column).isNotNull()).join(ids, column, "left")
    kept = marked.withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).select(*df.columns)
    return kept.unionByName(df.filter(F.col(column).isNull()))
