"""Versioned snapshots of all tables, each made visible by one manifest.

Runs write new tables and rows to append to folders of their own. Publishing a
run adds a version that names, for every table, the files that make it up:
those of the version before, with the run's own in their place or after them.
The versions are a small Parquet table, and each is one file of it, which
appears at once. Until then, and after a crash at any point, readers see the
version before. Nothing is ever written over a path that someone may read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.sources.loader import Tables, conform
from worklens.sources.schemas import KEYS, TABLE_DDL, first_column, schema_of

MANIFEST = "version long, table string, position int, path string, next_id long"
#: A table of more files than this is written anew, in one folder.
MOST_PARTS = 16


def _written(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """A table's rows under this path, or None if nothing was written there."""
    try:
        return conform(spark.read.parquet(path), table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return None


class Published:
    """The published versions of a folder. One run publishes at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _manifest(self, version: int | None = None) -> list:
        """The rows of a version, by default the last one; none if nothing is published."""
        try:
            rows = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/versions")
            last = rows.agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return rows.filter(F.col("version") == (last if version is None else version)).orderBy("table", "position").collect()

    def latest(self) -> int | None:
        """The number of the last version."""
        rows = self._manifest()
        return rows[0]["version"] if rows else None

    def tables(self, version: int | None = None) -> Tables:
        """All tables of a version, by default the last one."""
        rows = self._manifest(version)
        if not rows:
            raise LookupError(f"{self.folder} has no version {'' if version is None else version}".rstrip())
        parts: dict[str, list[str]] = {}
        for row in rows:
            parts.setdefault(row["table"], []).append(row["path"])
        return Tables(self.spark, parts=parts, next_ids={row["table"]: row["next_id"] for row in rows if row["next_id"] is not None})

    def publish(self, run: str, after: int | None) -> int:
        """Make a run's tables visible and return the new version's number.

        ``run`` holds ``<table>.parquet`` for tables to replace and
        ``<table>_added.parquet`` for rows to append; other files play no part.
        ``after`` is the version that the run has read, None for the first one.
        If another was published since, this one is refused, as it would undo
        that one's changes. Ids count as used for good, also those of rows that
        are gone.
        """
        stored = self._manifest()
        latest = stored[0]["version"] if stored else None
        if latest != after:
            raise ValueError(f"the run has read version {after}, but {latest} is the last one")
        version = 0 if latest is None else latest + 1
        rows = []
        for table in TABLE_DDL:
            before = [row for row in stored if row["table"] == table]
            paths, used = [row["path"] for row in before], before[0]["next_id"] if before else None
            for name in (table, f"{table}_added"):
                found = _written(self.spark, f"{run}/{name}.parquet", table)
                if found is None:
                    continue
                paths = [*(paths if name != table else []), f"{run}/{name}.parquet"]
                if len(KEYS.get(table, [0])) == 1 and schema_of(table).fields[0].dataType.typeName() == "long":
                    top = found.agg(F.max(first_column(table))).first()[0]
                    used = used if top is None else max(used or 0, top + 1)
            if len(paths) > MOST_PARTS:
                whole = Tables(self.spark, parts={table: paths}).get(table)
                paths = [f"{self.folder}/{table}/{version}.parquet"]
                whole.write.mode("errorifexists").parquet(paths[0])
            rows += [(version, table, position, path, used) for position, path in enumerate(paths)]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
        return version


def compare_versions(before: Tables, after: Tables, tables: list[str]) -> DataFrame:
    """What changed between two versions: (table, rows_before, added, changed, removed).

    Rows are matched by their table's key. A matched row has changed if any of
    its columns but updated_at differs; two nulls are equal.
    """
    def compared(table: str) -> DataFrame:
        key = KEYS.get(table, [first_column(table)])
        content = [name for name in schema_of(table).names if name not in (*key, "updated_at")]
        # A hash skips nulls, so their places go into it as well.
        state = F.xxhash64(*content, *(F.col(name).isNull() for name in content))
        side = lambda t, new: t.get(table).select(*key, state.alias("state"), F.lit(new).alias("new"))
        matched = side(before, False).unionByName(side(after, True)).groupBy(*key).agg(
            F.count_if(~F.col("new")).alias("old_rows"), F.count_if("new").alias("new_rows"),
            F.collect_set(F.when(~F.col("new"), F.col("state"))).alias("old"), F.collect_set(F.when(F.col("new"), F.col("state"))).alias("current"))
        total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")
        both = (F.col("old_rows") > 0) & (F.col("new_rows") > 0)
        return matched.agg(
            total(F.lit(True), F.col("old_rows")).alias("rows_before"), total(F.col("old_rows") == 0, F.col("new_rows")).alias("added"),
            total(both, F.size(F.array_except("current", "old"))).alias("changed"),
            total(F.col("new_rows") == 0, F.col("old_rows")).alias("removed")).select(F.lit(table).alias("table"), "*")

    return reduce(DataFrame.unionByName, map(compared, tables))
