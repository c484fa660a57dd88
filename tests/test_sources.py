"""Loading into fixed schemas and constraint checks."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import json
import os

from pyspark.sql import functions as F

from worklens.sources.loader import load_table, load_tables
from worklens.sources.schemas import schema_of
from worklens.sources.validate import check_constraints, split_clean, write_validated


def test_legacy_names_and_defaults_from_json(spark, scratch):
    path = os.path.join(scratch, "attendance.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"id": 1, "tenant_id": 2, "user_id": 3, "date": "2024-12-01",
                             "check_in": "2024-12-01T09:00:00"}) + "\n")
    df = load_table(spark, "attendance", path, "json")
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema_of("attendance")]
    row = df.first()
    assert (row["attendance_id"], row["status"]) == (1, "present")
    assert str(row["clock_in"]) == "2024-12-01 09:00:00"


def test_csv_is_cast_to_fixed_types(spark, scratch):
    path = os.path.join(scratch, "teams.csv")
    with open(path, "w") as fh:
        fh.write("team_id,tenant_id,team_name,manager_id,created_at,extra\n7,1,Core,3,2024-01-01 00:00:00,zz\n")
    df = load_table(spark, "teams", path, "csv")
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema_of("teams")]
    assert df.first()["team_id"] == 7


def test_snapshot_loads_with_fixed_schema(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    assert t.tasks.schema == schema_of("tasks")
    assert t.attendance.schema["clock_in"].dataType.typeName() == "timestamp_ntz"


def test_check_constraints_finds_every_kind(spark):
    from helpers import tables
    t = tables(
        spark,
        tenants=("tenant_id long, name string, plan string, is_active boolean, created_at timestamp, "
                 "updated_at timestamp, subscription_status string",
                 [(1, "A", "gold", True, None, None, "active"), (1, "B", "free", True, None, None, "trial")]),
        users=("user_id long, tenant_id long, role_id long, first_name string, last_name string, email string",
               [(5, 9, 3, "A", "B", "x@y.test"), (6, 1, 3, "C", "D", "X@Y.test ")]),
    )
    out = {(r["table"], r["rule"], r["column"], r["row_key"]) for r in check_constraints(t, ["tenants", "users"]).collect()}
    assert ("tenants", "duplicate", "tenant_id", "1") in out
    assert ("tenants", "enum", "plan", "1") in out
    assert ("tenants", "not_null", "created_at", "1") in out
    assert ("users", "reference", "tenant_id", "5") in out
    assert ("users", "duplicate", "email", "5") in out and ("users", "duplicate", "email", "6") in out
    clean, bad = split_clean(t, check_constraints(t, ["tenants", "users"]), "users")
    assert clean.count() == 0 and bad.count() == 2


def test_validation_of_odd_snapshot_is_written(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    violations = check_constraints(t)
    out = os.path.join(scratch, "validated")
    write_validated(t, violations, out)
    written = spark.read.parquet(os.path.join(out, "violations"))
    assert written.count() == violations.count()
    total = t.tasks.count()
    split = spark.read.parquet(os.path.join(out, "tables", "tasks"))
    clean = split.filter(F.col("quarantined").cast("string") == "false").count()
    bad = split.filter(F.col("quarantined").cast("string") == "true").count()
    assert clean + bad == total
    flagged = violations.filter(F.col("table") == "tasks").select("row_key").distinct().count()
    assert bad >= flagged
    assert violations.filter(F.col("rule").isNull()).count() == 0


def test_rows_are_joined_with_wrong_keys_only(spark, data_root):
    found = check_constraints(load_tables(spark, os.path.join(data_root, "odd")))
    # The keys are counted before, so no row waits in a shuffle for the count of a key that very many rows name.
    assert "holders" not in found._jdf.queryExecution().optimizedPlan().toString()
