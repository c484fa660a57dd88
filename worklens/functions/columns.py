"""Column expressions shared by the jobs; all built-in, all JVM-side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role ids of the service and their names.
ROLE_NAMES = {1: "admin", 2: "manager", 3: "employee"}
ADMIN, MANAGER, EMPLOYEE = 1, 2, 3

# Leading or trailing whitespace: spaces, tabs, line breaks, no-break spaces.
_EDGE_SPACE = r"^[\s\u00A0\uFEFF]+|[\s\u00A0\uFEFF]+$"

# Contact formats accepted for phones and e-mail addresses. \z anchors the true
# end of the text (Java's $ would accept a trailing line break).
PHONE_PATTERN = r"^\+?[0-9\s\-()]{7,15}\z"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(c(first), F.lit(" "), c(last))


def role_name(role_id: str | Column = "role_id") -> Column:
    """'admin', 'manager' or 'employee' for role ids 1-3, else NULL."""
    return lookup(role_id, ROLE_NAMES)


def lookup(key: str | Column, mapping: dict, default=None) -> Column:
    """A literal mapping as a CASE expression (no join, stays in codegen)."""
    key = c(key)
    items = list(mapping.items())
    first_key, first_val = items[0]
    expr = F.when(key == F.lit(first_key), F.lit(first_val))
    for k, v in items[1:]:
        expr = expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def trim_all(col: str | Column) -> Column:
    """Strip leading and trailing whitespace, tabs and line breaks included."""
    return F.regexp_replace(c(col), _EDGE_SPACE, "")


def is_blank(col: str | Column) -> Column:
    """True for NULL or text that is empty once trimmed."""
    return c(col).isNull() | (trim_all(col) == F.lit(""))


def empty_as_null(col: str | Column) -> Column:
    return F.when(c(col) == F.lit(""), F.lit(None)).otherwise(c(col))


def address_key(col: str | Column) -> Column:
    """An e-mail address as compared by the service: case and trailing spaces ignored."""
    return F.lower(F.regexp_replace(c(col), r"[ ]+$", ""))


def count_status(status: str, col: str = "status") -> Column:
    """Per-group count of rows with one status.

    Aggregated before a left join, a group with no rows comes out NULL, which
    keeps the service's distinction between a project with no tasks and one
    with none completed.
    """
    return F.sum(F.when(F.col(col) == F.lit(status), F.lit(1)).otherwise(F.lit(0)).cast("long"))


def pct(part: str | Column, whole: str | Column, scale: int, precision: int) -> Column:
    """``100 * part / whole`` rounded half up, computed in decimals; NULL on 0."""
    whole_c = c(whole)
    ratio = F.round(c(part).cast("decimal(20,0)") * F.lit(100) / F.nullif(whole_c, F.lit(0)).cast("decimal(20,0)"), scale)
    return ratio.cast(f"decimal({precision},{scale})")


def month_label(ts: str | Column) -> Column:
    """'YYYY-MM' of an instant in UTC, whatever the session zone."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def utc_wall_clock(ts: str | Column) -> Column:
    """An instant as UTC wall-clock time (timestamp without zone)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c(ts).cast("timestamp_ntz"))


def utc_date(ts: str | Column) -> Column:
    return utc_wall_clock(ts).cast("date")


def month_end(label: str | Column) -> Column:
    """First UTC instant after the month named by a 'YYYY-MM' label."""
    start = F.to_date(F.concat(c(label), F.lit("-01")))
    return utc_instant(F.add_months(start, 1).cast("timestamp_ntz"))


def utc_instant(wall: Column) -> Column:
    """A UTC wall-clock time as an instant (timestamp with zone)."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def any_of(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The first rule that holds, as a reason string; NULL when none does."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))
