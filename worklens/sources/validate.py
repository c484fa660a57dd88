"""Constraint checks over loaded tables: not-null, duplicate keys, domains, references.

Each table is read twice, however many rules it has: once for the keys that it
holds and names, which are counted, and once for its rows, each of which lists what it
breaks by itself and the keys that have to be unique or to exist. One join with the
few keys that repeat or are missing settles all of the latter. The violations of all tables come back as one frame of
(table, rule, column, row_key), where row_key is the row's first column as
text (``team_id:employee_id`` for memberships).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import address_key
from worklens.operators.snapshots import run_folder
from worklens.sources.schemas import DOMAINS, NOT_NULL, REFERENCES, first_column, schema_of

VALIDATED = ["tenants", "users", "subscriptions", "billing_summary", "teams", "team_members", "projects", "tasks",
             "attendance", "team_messages", "notifications"]

# Keys whose values must not repeat, per table, beyond the first column.
EXTRA_UNIQUE = {
    "attendance": [("tenant_id:user_id:date", lambda: [F.col("tenant_id"), F.col("user_id"), F.col("date")])],
    "users": [("email", lambda: [address_key("email")])],
}


def row_key(table: str) -> Column:
    if table == "team_members":
        return F.concat_ws(":", F.col("team_id").cast("string"), F.col("employee_id").cast("string"))
    return F.col(schema_of(table).fields[0].name).cast("string")


def _unique_keys(table: str) -> list[tuple[str, Column]]:
    """The keys of a table that must not repeat, as text; NULL if a part is missing."""
    first = [("team_id:employee_id", [F.col("team_id"), F.col("employee_id")])] if table == "team_members" else \
        [(first_column(table), [F.col(first_column(table))])]
    extra = [(column, key()) for column, key in EXTRA_UNIQUE.get(table, [])]
    texts = lambda parts: [text for part in parts for text in (F.lit(":"), part.cast("string"))][1:]
    return [(column, F.concat(*texts(parts))) for column, parts in first + extra]


def _item(rule: str, column: str, space: str, key: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"), F.lit(space).alias("space"), key.alias("key"))


def _keys(df: DataFrame, table: str, named: bool) -> DataFrame:
    """Every unique key that a row of the table holds, and those of other rows that it names.

    Returns (space, key, held): the space names table and column, and held is 1 or 0.
    """
    keys = [(f"{table}.{column}", key, 1) for column, key in _unique_keys(table)]
    if named:
        keys += [(f"{parent}.{key}", F.col(column).cast("string"), 0) for (of, column), (parent, key) in REFERENCES.items() if of == table]
    items = F.array(*(F.struct(F.lit(space).alias("space"), key.alias("key"), F.lit(held).alias("held")) for space, key, held in keys))
    return df.select(F.inline(F.filter(items, lambda item: item["key"].isNotNull())))


def _items(df: DataFrame, table: str) -> DataFrame:
    """What each row breaks by itself (no space), and the keys that have to be unique or to exist."""
    broken = [F.when(F.col(column).isNull(), _item("not_null", column, "", row_key(table))) for column in NOT_NULL.get(table, [])]
    broken += [F.when(~F.col(column).isin(values), _item("enum", column, "", row_key(table)))
               for (of, column), values in DOMAINS.items() if of == table]
    asked = [F.when(key.isNotNull(), _item("duplicate", column, f"{table}.{column}", key)) for column, key in _unique_keys(table)]
    asked += [F.when(F.col(column).isNotNull(), _item("reference", column, f"{parent}.{key}", F.col(column).cast("string")))
              for (of, column), (parent, key) in REFERENCES.items() if of == table]
    found = F.filter(F.array(*broken, *asked), lambda item: item.isNotNull())
    return df.select(F.lit(table).alias("table"), row_key(table).alias("row_key"), F.explode(found).alias("item")).select(
        "table", "row_key", "item.*")


def check_constraints(t, tables: list[str] | None = None) -> DataFrame:
    """Every violated rule in the given tables (all operational ones by default)."""
    checked = tables or VALIDATED
    parents = [parent for (table, _), (parent, _) in REFERENCES.items() if table in checked]
    keys = reduce(DataFrame.unionByName, (_keys(t.get(table), table, table in checked) for table in dict.fromkeys([*checked, *parents])))
    wrong = (
        keys.groupBy("space", "key").agg(F.sum("held").alias("holders")).filter("holders != 1")
        .select(F.when(F.col("holders") > 1, "duplicate").otherwise("reference").alias("rule"), "space", "key", F.lit(True).alias("wrong")))
    # The wrong keys are written before they are joined. If they are few, the rows need no shuffle; if not,
    # Spark can split the partition of a key that very many rows name.
    path = f"{run_folder(t.spark, 'check_constraints')}/wrong_keys"
    wrong.write.mode("errorifexists").parquet(path)
    found = t.spark.read.schema(wrong.schema).parquet(path)
    items = reduce(DataFrame.unionByName, (_items(t.get(table), table) for table in checked))
    return (items.join(found, ["rule", "space", "key"], "left").filter((F.col("space") == "") | F.col("wrong"))
            .select("table", "rule", "column", "row_key").distinct())


def split_clean(t, violations: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """A table's rows without violations, and its violating rows (quarantine)."""
    df = t.get(table).withColumn("_row_key", row_key(table))
    bad = violations.filter(F.col("table") == table).select(F.col("row_key").alias("_row_key")).distinct()
    same = df["_row_key"].eqNullSafe(bad["_row_key"])
    clean = df.join(bad, same, "left_anti").drop("_row_key")
    quarantine = df.join(bad, same, "left_semi").drop("_row_key")
    return clean, quarantine


def write_validated(t, violations: DataFrame, out: str, tables: list[str] | None = None) -> DataFrame:
    """Write the violation list to ``out/violations``, then each table split
    in one pass into ``out/tables/<table>/quarantined=false`` (clean rows)
    and ``quarantined=true`` (rows breaking a rule). The split reads the
    written violations, so the checks run once. Returns the written
    violations."""
    violations.write.mode("errorifexists").parquet(f"{out}/violations")
    written = violations.sparkSession.read.parquet(f"{out}/violations")
    for table in tables or VALIDATED:
        bad = (written.filter(F.col("table") == table).select(F.col("row_key").alias("_bad_key")).distinct()
               .withColumn("quarantined", F.lit(True)))
        (t.get(table).withColumn("_row_key", row_key(table))
         .join(bad, F.col("_row_key").eqNullSafe(F.col("_bad_key")), "left")
         .withColumn("quarantined", F.coalesce(F.col("quarantined"), F.lit(False))).drop("_row_key", "_bad_key")
         .write.mode("errorifexists").partitionBy("quarantined").parquet(f"{out}/tables/{table}"))
    return written


def _sql_key(table: str) -> str:
    if table == "team_members":
        return "concat_ws(':', CAST(team_id AS VARCHAR), CAST(employee_id AS VARCHAR))"
    return f"CAST({first_column(table)} AS VARCHAR)"


def _sql_literal(value) -> str:
    return str(value) if isinstance(value, int) else "'" + str(value).replace("'", "''") + "'"


def violations_sql(tables: list[str] | None = None) -> str:
    """The same rules as one SQL statement (a UNION of one SELECT per rule),
    over views named after the tables."""
    parts = []
    for table in tables or VALIDATED:
        key = _sql_key(table)
        head = f"SELECT '{table}' AS \"table\", '{{rule}}' AS rule, '{{column}}' AS \"column\", {key} AS row_key FROM {table}"
        for col in NOT_NULL.get(table, []):
            parts.append(head.format(rule="not_null", column=col) + f" WHERE {col} IS NULL")
        uniques = [("team_id:employee_id", ["team_id", "employee_id"])] if table == "team_members" else \
            [(first_column(table), [first_column(table)])]
        if table == "attendance":
            uniques.append(("tenant_id:user_id:date", ["tenant_id", "user_id", "date"]))
        if table == "users":
            uniques.append(("email", ["lower(rtrim(email))"]))
        for column, exprs in uniques:
            cols = ", ".join(exprs)
            present = " AND ".join(f"{e} IS NOT NULL" for e in exprs)
            parts.append(head.format(rule="duplicate", column=column)
                         + f" WHERE ({cols}) IN (SELECT ({cols}) FROM {table} WHERE {present}"
                         + f" GROUP BY {cols} HAVING COUNT(*) > 1)")
        for (tab, col), values in DOMAINS.items():
            if tab == table:
                allowed = ", ".join(_sql_literal(v) for v in values)
                parts.append(head.format(rule="enum", column=col) + f" WHERE {col} IS NOT NULL AND {col} NOT IN ({allowed})")
        for (tab, col), (parent, pkey) in REFERENCES.items():
            if tab == table:
                parts.append(head.format(rule="reference", column=col)
                             + f" WHERE {col} IS NOT NULL AND {col} NOT IN"
                             + f" (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)")
    return "\nUNION\n".join(parts)
