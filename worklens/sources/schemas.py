"""Fixed schemas of the operational tables and of the derived tables.

Every table is read into one of these schemas instead of being inferred, so a
file with an extra, missing or renamed column loads into the same shape.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "tenants": (
        "tenant_id long, name string, plan string, config string, is_active boolean, "
        "created_at timestamp, updated_at timestamp, subscription_start date, "
        "subscription_end date, subscription_status string, billing_cycle string"
    ),
    "users": (
        "user_id long, tenant_id long, role_id long, first_name string, last_name string, "
        "email string, is_active boolean, created_at timestamp, updated_at timestamp, "
        "secondary_email string, phone string, two_factor_enabled boolean, department string, "
        "job_title string, timezone string, gender string, notification_email boolean, "
        "notification_sms boolean, theme_preference string"
    ),
    "subscriptions": (
        "id long, tenant_id long, plan_type string, subscription_plan string, "
        "subscription_status string, current_period_start date, current_period_end date, "
        "is_active boolean, created_at timestamp"
    ),
    "billing_summary": (
        "id long, tenant_id long, billing_period string, base_charge decimal(10,2), "
        "usage_charge decimal(10,2), storage_gb decimal(8,2), api_calls_used long, "
        "total_due decimal(10,2), status string, created_at timestamp, "
        "period_start timestamp, period_end timestamp"
    ),
    "teams": "team_id long, tenant_id long, team_name string, manager_id long, created_at timestamp",
    "team_members": "team_id long, employee_id long, joined_at timestamp",
    "projects": (
        "project_id long, tenant_id long, name string, description string, type string, "
        "priority string, status string, progress int, start_date date, end_date date, "
        "est_end_date date, created_at timestamp, updated_at timestamp, team_id long"
    ),
    "tasks": (
        "task_id long, project_id long, assigned_by long, assigned_to long, name string, "
        "description string, status string, priority string, deadline date, completion_pct int, "
        "completed_at timestamp, created_at timestamp, updated_at timestamp"
    ),
    "attendance": (
        "attendance_id long, tenant_id long, user_id long, date date, "
        "clock_in timestamp_ntz, clock_out timestamp_ntz, status string"
    ),
    "team_messages": (
        "message_id long, team_id long, sender_id long, message string, created_at timestamp, "
        "reply_to_id long, is_deleted boolean"
    ),
    "notifications": (
        "id long, user_id long, type string, title string, message string, data string, "
        "is_read boolean, created_at timestamp"
    ),
    "changes": (
        "change_id long, seq long, ts timestamp, arrived_at timestamp, entity string, op string, "
        "tenant_id long, actor_id long, "
        "before struct<project_id:long,task_id:long,team_id:long,name:string,status:string,"
        "assigned_by:long,assigned_to:long>, "
        "after struct<project_id:long,task_id:long,team_id:long,name:string,status:string,"
        "assigned_by:long,assigned_to:long>"
    ),
    # Tables the service keeps that are produced here rather than read.
    "queries": (
        "id long, tenant_id long, employee_id long, manager_id long, subject string, "
        "message string, reply string, is_answered boolean, created_at timestamp"
    ),
    "activity_logs": (
        "id long, tenant_id long, action string, entity_type string, entity_id long, "
        "actor_id long, created_at timestamp"
    ),
    "team_message_reads": "message_id long, user_id long, read_at timestamp",
    "team_message_deletions": "message_id long, user_id long, deleted_at timestamp",
    "tenant_metrics": (
        "tenant_id long, period string, total_tasks long, total_projects long, "
        "active_users long, tasks_completed long, created_at timestamp"
    ),
    "monthly_reports": (
        "tenant_id long, month string, total_tasks long, active_projects long, "
        "completion_rate decimal(5,2)"
    ),
    "analytics_summary": (
        "tenant_id long, total_projects long, active_projects long, total_tasks long, "
        "completed_tasks long, pending_tasks long, inprogress_tasks long, applied_seq long"
    ),
    "leave_requests": (
        "id long, user_id long, tenant_id long, leave_type string, start_date date, "
        "end_date date, total_days decimal(3,1), reason string, status string, "
        "approved_by long, created_at timestamp"
    ),
}

# The operational tables a full load reads, in dependency order.
OPERATIONAL_TABLES = [
    "tenants", "users", "subscriptions", "billing_summary", "teams", "team_members",
    "projects", "tasks", "attendance", "team_messages", "notifications", "changes",
]

# Older column names still found in exported files, mapped to current names.
LEGACY_NAMES = {
    "attendance": {"id": "attendance_id", "check_in": "clock_in", "check_out": "clock_out"},
    "projects": {"estimated_end_date": "est_end_date"},
}

# Column defaults applied when a column is absent from a file or null in it.
DEFAULTS = {
    "tenants": {"plan": "free", "subscription_status": "trial", "is_active": True},
    "users": {
        "is_active": True, "two_factor_enabled": False, "notification_email": False,
        "notification_sms": False, "theme_preference": "system",
    },
    "subscriptions": {"subscription_status": "active", "is_active": True},
    "billing_summary": {"status": "pending"},
    "projects": {"priority": "medium", "status": "active", "progress": 0},
    "tasks": {"status": "pending", "priority": "medium", "completion_pct": 0},
    "attendance": {"status": "present"},
    "notifications": {"is_read": False},
}

# Primary key of each table (the first column unless stated).
PRIMARY_KEYS = {
    "team_members": ["team_id", "employee_id"],
    "changes": ["change_id"],
}

# Keys of several columns, also of tables that are written but not validated.
KEYS = {
    **PRIMARY_KEYS,
    "team_message_reads": ["message_id", "user_id"],
    "team_message_deletions": ["message_id", "user_id"],
    "tenant_metrics": ["tenant_id", "period"],
    "monthly_reports": ["tenant_id", "month"],
}

# Columns promised never null in stored tables.
NOT_NULL = {
    "tenants": ["tenant_id", "name", "plan", "is_active", "created_at", "updated_at", "subscription_status"],
    "users": [
        "user_id", "tenant_id", "role_id", "first_name", "last_name", "email", "is_active",
        "created_at", "updated_at", "two_factor_enabled", "notification_email",
        "notification_sms", "theme_preference",
    ],
    "subscriptions": ["id", "tenant_id", "plan_type", "subscription_status", "is_active", "created_at"],
    "billing_summary": [
        "id", "tenant_id", "billing_period", "base_charge", "usage_charge", "storage_gb",
        "api_calls_used", "total_due", "status", "created_at",
    ],
    "teams": ["team_id", "tenant_id", "team_name", "manager_id", "created_at"],
    "team_members": ["team_id", "employee_id", "joined_at"],
    "projects": ["project_id", "tenant_id", "name", "priority", "status", "progress", "created_at", "updated_at"],
    "tasks": [
        "task_id", "project_id", "assigned_by", "name", "status", "priority",
        "completion_pct", "created_at", "updated_at",
    ],
    "attendance": ["attendance_id", "tenant_id", "user_id", "date", "status"],
    "team_messages": ["message_id", "team_id", "sender_id", "message", "created_at"],
    "notifications": ["id", "user_id", "type", "title", "message", "is_read", "created_at"],
    "changes": ["change_id", "seq", "ts", "arrived_at", "entity", "op", "tenant_id"],
}

# Value domains of the enumerated columns.
DOMAINS = {
    ("tenants", "plan"): ["free", "pro", "ultra", "enterprise"],
    ("tenants", "subscription_status"): ["active", "expired", "trial"],
    ("tenants", "billing_cycle"): ["monthly", "annual"],
    ("users", "role_id"): [1, 2, 3],
    ("users", "gender"): ["male", "female", "non_binary", "prefer_not_to_say"],
    ("users", "theme_preference"): ["system", "light", "dark"],
    ("subscriptions", "plan_type"): ["free", "pro", "ultra", "enterprise"],
    ("subscriptions", "subscription_status"): ["active", "cancelled", "past_due", "trialing"],
    ("billing_summary", "status"): ["pending", "paid", "overdue"],
    ("projects", "priority"): ["low", "medium", "high", "critical"],
    ("projects", "status"): ["active", "on_hold", "completed", "cancelled"],
    ("tasks", "priority"): ["low", "medium", "high", "critical"],
    ("tasks", "status"): ["pending", "in_progress", "completed"],
    ("attendance", "status"): ["present", "late", "absent", "on_leave", "half_day"],
    ("notifications", "type"): ["task_assigned", "task_completed", "new_task", "new_project", "query_replied"],
    ("changes", "entity"): ["project", "task"],
    ("changes", "op"): ["insert", "update", "delete"],
}

# Foreign keys: (table, column) -> (parent table, parent key).
REFERENCES = {
    ("users", "tenant_id"): ("tenants", "tenant_id"),
    ("subscriptions", "tenant_id"): ("tenants", "tenant_id"),
    ("billing_summary", "tenant_id"): ("tenants", "tenant_id"),
    ("teams", "tenant_id"): ("tenants", "tenant_id"),
    ("teams", "manager_id"): ("users", "user_id"),
    ("team_members", "team_id"): ("teams", "team_id"),
    ("team_members", "employee_id"): ("users", "user_id"),
    ("projects", "tenant_id"): ("tenants", "tenant_id"),
    ("projects", "team_id"): ("teams", "team_id"),
    ("tasks", "project_id"): ("projects", "project_id"),
    ("tasks", "assigned_by"): ("users", "user_id"),
    ("tasks", "assigned_to"): ("users", "user_id"),
    ("attendance", "tenant_id"): ("tenants", "tenant_id"),
    ("attendance", "user_id"): ("users", "user_id"),
    ("team_messages", "team_id"): ("teams", "team_id"),
    ("team_messages", "sender_id"): ("users", "user_id"),
    ("team_messages", "reply_to_id"): ("team_messages", "message_id"),
    ("notifications", "user_id"): ("users", "user_id"),
}

_CACHE: dict[str, StructType] = {}


def first_column(table: str) -> str:
    """Name of a table's first column (its key), without needing a session."""
    return TABLE_DDL[table].split(" ", 1)[0]


def schema_of(table: str) -> StructType:
    """The fixed StructType of a table."""
    if table not in _CACHE:
        _CACHE[table] = StructType.fromDDL(TABLE_DDL[table])
    return _CACHE[table]
