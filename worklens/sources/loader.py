"""Bulk loading of the operational tables into their fixed schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.sources.schemas import DEFAULTS, LEGACY_NAMES, OPERATIONAL_TABLES, TABLE_DDL, schema_of


def conform(df: DataFrame, table: str, fill_nulls: bool = False) -> DataFrame:
    """Shape a raw frame into the table's fixed schema.

    Older column names are renamed (or fill the current column where both
    exist), columns are cast to their fixed types, absent columns get their
    default (or NULL) and unknown columns are dropped. With ``fill_nulls``
    NULLs of defaulted columns also get the default, for formats that cannot
    tell an absent field from a null one. A select of casts keeps column
    pruning and filter pushdown intact.
    """
    schema = schema_of(table)
    legacy = {old: new for old, new in LEGACY_NAMES.get(table, {}).items() if old in df.columns}
    defaults = DEFAULTS.get(table, {})
    present = set(df.columns) | set(legacy.values())
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            olds = [F.col(old) for old, new in legacy.items() if new == field.name]
            col = F.coalesce(F.col(field.name), *olds) if olds and field.name in df.columns else \
                (olds[0] if olds else F.col(field.name))
            col = col.cast(field.dataType)
            if fill_nulls and field.name in defaults:
                col = F.coalesce(col, F.lit(defaults[field.name]).cast(field.dataType))
        elif field.name in defaults:
            col = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def _read_with_legacy(spark: SparkSession, table: str, path: str, fmt: str, options: dict) -> DataFrame:
    reader = spark.read.options(**options)
    if fmt in ("parquet", "orc"):
        if table in LEGACY_NAMES:
            # Files with older and current column names may lie side by side.
            reader = reader.option("mergeSchema", "true")
        return reader.format(fmt).load(path)
    if fmt == "csv":
        # Strings from the header only; casting happens in conform().
        return reader.option("header", "true").option("inferSchema", "false").csv(path)
    if fmt == "json":
        # A fixed schema avoids an inference scan; legacy names ride along.
        schema = StructType(list(schema_of(table).fields))
        for old, new in LEGACY_NAMES.get(table, {}).items():
            schema = schema.add(old, schema_of(table)[new].dataType)
        return reader.schema(schema).json(path)
    return reader.format(fmt).load(path)


def load_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table from Parquet, ORC, CSV or JSON into its fixed schema."""
    if table not in TABLE_DDL:
        raise KeyError(f"unknown table {table!r}")
    return conform(_read_with_legacy(spark, table, path, fmt, options), table, fill_nulls=fmt in ("json", "csv"))


#: Tables that the service itself may not have yet; any other one has to exist.
OPTIONAL_TABLES = {"queries", "tenant_metrics", "monthly_reports", "analytics_summary"}


class Tables:
    """The operational tables of one snapshot, loaded lazily by attribute.

    ``Tables(spark, folder)`` reads ``folder/<table>.parquet``;
    ``Tables.of(spark, tasks=df, ...)`` wraps frames already in hand, which is
    how tests and chained jobs pass snapshots around; tables not among them are
    empty. In a folder, only OPTIONAL_TABLES may be missing and then read as
    empty; reading any other missing table raises.

    ``parts`` names the files of tables that consist of several; their rows are
    put together. ``next_ids`` gives, by table, the lowest id that was never handed out, which
    may lie above the ids of the stored rows if later ones were deleted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fmt: str = "parquet", frames: dict | None = None,
                 parts: dict[str, list[str]] | None = None, next_ids: dict[str, int] | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.parts = dict(parts or {})
        self.next_ids = dict(next_ids or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames={k: conform(v, k) for k, v in frames.items()})

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which the named tables are replaced."""
        merged = dict(self._frames)
        merged.update({k: conform(v, k) for k, v in frames.items()})
        return Tables(self.spark, self.folder, self.fmt, merged, self.parts, self.next_ids)

    def get(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self._load(table)
        return self._frames[table]

    def _load(self, table: str) -> DataFrame:
        if table in self.parts:
            return reduce(DataFrame.unionByName, (load_table(self.spark, table, path, self.fmt) for path in self.parts[table]))
        if self.folder is not None:
            try:
                return load_table(self.spark, table, f"{self.folder.rstrip('/')}/{table}.{self.fmt}", self.fmt)
            except AnalysisException as error:
                if table not in OPTIONAL_TABLES or error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return self.spark.createDataFrame([], schema_of(table))

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in TABLE_DDL:
            raise AttributeError(table)
        return self.get(table)


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """All operational tables of a snapshot folder, loaded on first use."""
    return Tables(spark, folder, fmt)


__all__ = ["conform", "load_table", "load_tables", "Tables", "OPERATIONAL_TABLES"]
