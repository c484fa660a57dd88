"""Usage billing, bill history, subscription state and plan changes.

Every job runs for all tenants in one plan: the per-tenant loops of an
interactive service become anti-joins, keyed aggregates and joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import ADMIN, empty_as_null, first_reason, lookup, month_label, utc_date
from worklens.functions.rates import (
    CYCLE_MONTHS, PLAN_CHANGE_PRICE, PLANS, PROJECT_LIMIT, USER_LIMIT, base_charge,
    display_limit, renewal_days, usage_charge,
)
from worklens.operators.ids import assign_ids, fresh_id
from worklens.operators.topk import top_k

BILL_COLUMNS = [
    "bill_id", "tenant_id", "billing_period", "base_charge", "usage_charge", "storage_gb",
    "api_calls_used", "total_due", "status",
]


def tasks_per_tenant(t) -> DataFrame:
    """All-time task count per tenant, the tenant taken from the task's project.

    Tasks are counted per project first (map-side partial aggregation keeps a
    hot project cheap), so the join to projects sees one row per project.
    """
    per_project = t.tasks.groupBy("project_id").agg(F.count("*").alias("n"))
    return (per_project.join(t.projects.select("project_id", "tenant_id"), "project_id")
            .groupBy("tenant_id").agg(F.sum("n").cast("long").alias("total_tasks")))


def active_users_per_tenant(t) -> DataFrame:
    return (t.users.filter(F.col("is_active"))
            .groupBy("tenant_id").agg(F.count("*").alias("active_users")))


def tenant_usage(t) -> DataFrame:
    """Per tenant: all-time task count and active users, 0 when none."""
    return (t.tenants.select("tenant_id")
            .join(tasks_per_tenant(t), "tenant_id", "left")
            .join(active_users_per_tenant(t), "tenant_id", "left")
            .select("tenant_id",
                    F.coalesce("total_tasks", F.lit(0)).cast("long").alias("total_tasks"),
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users")))


TENANT_USAGE_SQL = """
SELECT t.tenant_id,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS total_tasks,
       CAST(COALESCE(u.n, 0) AS BIGINT) AS active_users
FROM tenants t
LEFT JOIN (SELECT p.tenant_id, COUNT(*) AS n FROM tasks k JOIN projects p USING (project_id)
           GROUP BY p.tenant_id) k ON k.tenant_id = t.tenant_id
LEFT JOIN (SELECT tenant_id, COUNT(*) AS n FROM users WHERE is_active GROUP BY tenant_id) u
       ON u.tenant_id = t.tenant_id
"""


def _price(unbilled: DataFrame, period: str, first_id: int) -> DataFrame:
    """Bills for tenants with (tenant_id, plan, tasks, active_users)."""
    priced = unbilled.select(
        "tenant_id",
        F.lit(period).alias("billing_period"),
        base_charge("plan").alias("base_charge"),
        usage_charge("tasks", "active_users").alias("usage_charge"),
        F.lit(0).cast("decimal(8,2)").alias("storage_gb"),
        F.col("tasks").cast("long").alias("api_calls_used"),
        F.lit("pending").alias("status"),
    ).withColumn("total_due", (F.col("base_charge") + F.col("usage_charge")).cast("decimal(18,2)"))
    return assign_ids(priced, "tenant_id", first_id, "bill_id").select(*BILL_COLUMNS)


def unbilled_tenants(t, period: str) -> DataFrame:
    """Tenants with no bill for the period; inactive and free tenants included."""
    billed = t.billing_summary.filter(F.col("billing_period") == period).select("tenant_id")
    return t.tenants.select("tenant_id", "plan").join(billed, "tenant_id", "left_anti")


def monthly_billing_run(t, period: str) -> DataFrame:
    """Invoice every tenant not yet billed for ``period`` from live usage.

    usage = 0.5 per task of all time + 10 per active user; the base charge
    depends on the plan. A rerun with the new bills appended finds nothing to
    bill, as the anti-join skips tenants that already have a bill.
    """
    usage = tenant_usage(t).withColumnsRenamed({"total_tasks": "tasks"})
    unbilled = unbilled_tenants(t, period).join(usage, "tenant_id")
    return _price(unbilled, period, fresh_id(t, "billing_summary", "id"))


MONTHLY_BILLING_RUN_SQL = """
WITH usage AS (""" + TENANT_USAGE_SQL + """)
SELECT CAST((SELECT COALESCE(MAX(id), -1) FROM billing_summary) + ROW_NUMBER() OVER (ORDER BY t.tenant_id) AS BIGINT)
         AS bill_id,
       t.tenant_id, '{period}' AS billing_period,
       CAST(CASE t.plan WHEN 'free' THEN 0 WHEN 'pro' THEN 999 WHEN 'ultra' THEN 2499
                        WHEN 'enterprise' THEN 4999 ELSE 0 END AS DECIMAL(18,2)) AS base_charge,
       CAST(0.5 * u.total_tasks + 10 * u.active_users AS DECIMAL(18,2)) AS usage_charge,
       CAST(0 AS DECIMAL(8,2)) AS storage_gb,
       u.total_tasks AS api_calls_used,
       CAST(CASE t.plan WHEN 'free' THEN 0 WHEN 'pro' THEN 999 WHEN 'ultra' THEN 2499
                        WHEN 'enterprise' THEN 4999 ELSE 0 END
            + 0.5 * u.total_tasks + 10 * u.active_users AS DECIMAL(18,2)) AS total_due,
       'pending' AS status
FROM tenants t JOIN usage u USING (tenant_id)
WHERE t.tenant_id NOT IN (SELECT tenant_id FROM billing_summary WHERE billing_period = '{period}')
"""


def metrics_billing_run(t, snapshots: DataFrame, period: str) -> DataFrame:
    """Invoice unbilled tenants from their latest metrics snapshot (by month).

    A tenant without a snapshot is priced at 0 tasks and 0 active users.
    """
    latest = (snapshots.groupBy("tenant_id")
              .agg(F.max_by(F.struct("total_tasks", "active_users"), F.col("period")).alias("s"))
              .select("tenant_id", F.col("s.total_tasks").alias("tasks"), F.col("s.active_users").alias("active_users")))
    unbilled = (unbilled_tenants(t, period).join(latest, "tenant_id", "left")
                .fillna(0, subset=["tasks", "active_users"]))
    return _price(unbilled, period, fresh_id(t, "billing_summary", "id"))


def bills_as_rows(bills: DataFrame, created_at: dt.datetime) -> DataFrame:
    """New bills in the stored billing_summary shape, ready to append."""
    return bills.select(
        F.col("bill_id").alias("id"), "tenant_id", "billing_period",
        F.col("base_charge").cast("decimal(10,2)").alias("base_charge"),
        F.col("usage_charge").cast("decimal(10,2)").alias("usage_charge"),
        F.col("storage_gb").cast("decimal(8,2)").alias("storage_gb"),
        "api_calls_used",
        F.col("total_due").cast("decimal(10,2)").alias("total_due"),
        "status",
        F.lit(created_at).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("period_start"),
        F.lit(None).cast("timestamp").alias("period_end"),
    )


def billing_history(t, k: int = 12) -> DataFrame:
    """Per tenant, its k most recent bills by period start (NULLs last), then id."""
    ranked = top_k(t.billing_summary, ["tenant_id"],
                   [F.col("period_start").desc_nulls_last(), F.col("id").desc()], k)
    return ranked.select("tenant_id", "rank", "id", "billing_period", "base_charge", "usage_charge",
                         "total_due", "status", "period_start", "period_end")


BILLING_HISTORY_SQL = """
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, id, billing_period, base_charge, usage_charge,
       total_due, status, period_start, period_end
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_id
                                   ORDER BY period_start DESC NULLS LAST, id DESC) AS rank
      FROM billing_summary)
WHERE rank <= 12
"""


def backfill_trials(t, as_of: dt.date) -> DataFrame:
    """Tenants without an end date get a 30-day trial starting ``as_of``."""
    ten = t.tenants
    missing = F.col("subscription_end").isNull()
    start = F.lit(as_of).cast("date")
    return ten.select(
        "tenant_id",
        F.when(missing, F.lit("trial")).otherwise(F.col("subscription_status")).alias("subscription_status"),
        F.when(missing, start).otherwise(F.col("subscription_start")).alias("subscription_start"),
        F.when(missing, F.date_add(start, 30)).otherwise(F.col("subscription_end")).alias("subscription_end"),
        missing.alias("changed"),
    )


BACKFILL_TRIALS_SQL = """
SELECT tenant_id,
       CASE WHEN subscription_end IS NULL THEN 'trial' ELSE subscription_status END AS subscription_status,
       CASE WHEN subscription_end IS NULL THEN DATE '{as_of}' ELSE subscription_start END AS subscription_start,
       CASE WHEN subscription_end IS NULL THEN DATE '{as_of}' + 30 ELSE subscription_end END AS subscription_end,
       subscription_end IS NULL AS changed
FROM tenants
"""


def _midnight(day_col, zone: str):
    """The instant a calendar date starts in a time zone."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), day_col.cast("timestamp_ntz")).cast("timestamp")


def subscription_expiry_check(t, as_of: dt.datetime, zone: str = "UTC") -> DataFrame:
    """Each tenant's subscription state at ``as_of``.

    A subscription expires once ``as_of`` passes the start of its end date in
    ``zone``; days_left rounds the remaining fraction of a day up and never
    goes below 0.
    """
    now = F.lit(as_of).cast("timestamp")
    end = F.col("subscription_end")
    end_start = _midnight(end, zone)
    status = F.when(end.isNotNull() & (now > end_start), F.lit("expired")).otherwise(F.col("subscription_status"))
    micros = F.unix_micros(end_start) - F.unix_micros(now)
    days = F.ceil(micros.cast("decimal(20,0)") / F.lit(86_400_000_000))
    return t.tenants.select(
        "tenant_id", "plan", F.col("subscription_end"),
        status.alias("status"),
        (status == F.lit("expired")).alias("expired"),
        F.when(end.isNull(), F.lit(None)).otherwise(F.greatest(days, F.lit(0))).cast("long").alias("days_left"),
    )


def expired_status_patches(check: DataFrame) -> DataFrame:
    """Tenant rows whose status must be written back as expired."""
    return check.filter(F.col("expired")).select("tenant_id", F.col("status").alias("subscription_status"))


def expiry_alerts(check: DataFrame) -> DataFrame:
    """Banner level per tenant: expired, urgent (<= 3 days) or warning (<= 7)."""
    level = (F.when(F.col("expired"), F.lit("expired"))
             .when(F.col("days_left").isNotNull() & (F.col("days_left") <= 3), F.lit("urgent"))
             .when(F.col("days_left").isNotNull() & (F.col("days_left") <= 7), F.lit("warning")))
    return (check.select("tenant_id", level.alias("level"), "days_left")
            .filter(F.col("level").isNotNull()))


SUBSCRIPTION_EXPIRY_CHECK_SQL = """
SELECT tenant_id, plan, subscription_end,
       CASE WHEN subscription_end IS NOT NULL AND TIMESTAMPTZ '{as_of}' > timezone('UTC', CAST(subscription_end AS TIMESTAMP))
            THEN 'expired' ELSE subscription_status END AS status,
       (CASE WHEN subscription_end IS NOT NULL AND TIMESTAMPTZ '{as_of}' > timezone('UTC', CAST(subscription_end AS TIMESTAMP))
            THEN 'expired' ELSE subscription_status END) = 'expired' AS expired,
       CASE WHEN subscription_end IS NULL THEN NULL
            ELSE CAST(GREATEST(CEIL((epoch_us(timezone('UTC', CAST(subscription_end AS TIMESTAMP))) - epoch_us(TIMESTAMPTZ '{as_of}'))
                                    / 86400000000.0), 0) AS BIGINT) END AS days_left
FROM tenants
"""


EXPIRY_ALERTS_SQL = """
WITH c AS (""" + SUBSCRIPTION_EXPIRY_CHECK_SQL + """)
SELECT tenant_id,
       CASE WHEN expired THEN 'expired' WHEN days_left IS NOT NULL AND days_left <= 3 THEN 'urgent'
            WHEN days_left IS NOT NULL AND days_left <= 7 THEN 'warning' END AS level,
       days_left
FROM c
WHERE expired OR (days_left IS NOT NULL AND days_left <= 7)
"""


def subscription_overview(t) -> DataFrame:
    """Per tenant: displayed plan, period end, status and plan limits.

    The subscription shown is the one with the greatest id, active or not.
    The plan shown is the first non-null of the display name, the plan type
    and the tenant's plan; limits are looked up by that name in lower case,
    so display names such as 'Pro Annual' show as unlimited.
    """
    sub = (t.subscriptions.groupBy("tenant_id")
           .agg(F.max_by(F.struct("subscription_plan", "plan_type", "current_period_end",
                                  "subscription_status", "is_active"), F.col("id")).alias("s")))
    joined = t.tenants.select("tenant_id", "plan").join(sub, "tenant_id", "left")
    plan = F.coalesce(F.col("s.subscription_plan"), F.col("s.plan_type"), F.col("plan"))
    return joined.select(
        "tenant_id", plan.alias("plan"),
        F.col("s.current_period_end").alias("current_period_end"),
        F.col("s.subscription_status").alias("subscription_status"),
        F.col("s.is_active").alias("is_active"),
        display_limit(F.lower(plan), USER_LIMIT).alias("max_users"),
        display_limit(F.lower(plan), PROJECT_LIMIT).alias("max_projects"),
    )


SUBSCRIPTION_OVERVIEW_SQL = """
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_id ORDER BY id DESC) AS rn
                          FROM subscriptions) WHERE rn = 1),
     j AS (SELECT t.tenant_id, COALESCE(s.subscription_plan, s.plan_type, t.plan) AS plan,
                  s.current_period_end, s.subscription_status, s.is_active
           FROM tenants t LEFT JOIN s USING (tenant_id))
SELECT tenant_id, plan, current_period_end, subscription_status, is_active,
       CAST(CASE lower(plan) WHEN 'free' THEN 3 WHEN 'pro' THEN 20 WHEN 'ultra' THEN 100 ELSE -1 END AS INTEGER) AS max_users,
       CAST(CASE lower(plan) WHEN 'free' THEN 5 WHEN 'pro' THEN 50 WHEN 'ultra' THEN 200 ELSE -1 END AS INTEGER) AS max_projects
FROM j
"""


def _actor_roles(t, requests: DataFrame) -> DataFrame:
    """Requests with the acting user's role, NULL when the actor is not in the tenant."""
    actors = t.users.select(F.col("user_id").alias("actor_id"), F.col("tenant_id").alias("_actor_tenant"),
                            F.col("role_id").alias("actor_role"))
    joined = requests.join(actors, "actor_id", "left")
    return joined.withColumn(
        "actor_role", F.when(F.col("_actor_tenant") == F.col("tenant_id"), F.col("actor_role"))).drop("_actor_tenant")


def renew_subscriptions(t, requests: DataFrame) -> DataFrame:
    """Apply renewal requests (seq, ts, tenant_id, actor_id, plan) from admins.

    Per tenant the accepted request with the greatest seq sets the plan, marks
    the subscription active and runs it from the request's UTC date for the
    plan's renewal days. Unused days are lost and no bill is issued.
    """
    accepted = _actor_roles(t, requests).filter(F.col("actor_role") == ADMIN)
    last = accepted.groupBy("tenant_id").agg(F.max_by(F.struct("plan", "ts"), F.col("seq")).alias("r"))
    start = utc_date(F.col("r.ts"))
    return last.select(
        "tenant_id", F.col("r.plan").alias("plan"), F.lit("active").alias("subscription_status"),
        start.alias("subscription_start"),
        F.date_add(start, renewal_days(F.col("r.plan"))).alias("subscription_end"),
    )


def renewal_outcomes(t, requests: DataFrame) -> DataFrame:
    """Every renewal request with its reason: NULL when accepted, else not_admin."""
    return _actor_roles(t, requests).select(
        "seq", "tenant_id", "actor_id", "plan",
        first_reason((F.col("actor_role").isNull() | (F.col("actor_role") != ADMIN), "not_admin")).alias("reason"))


def apply_payments(t, requests: DataFrame) -> DataFrame:
    """Mark bills paid from requests (seq, tenant_id, bill_id).

    A request naming a bill not in its tenant is not_found; a bill already
    paid, or paid by an earlier request of the batch, is already_paid. The
    first request per bill is found with a keyed min (partially aggregated),
    not a window, so a bill named by many requests stays cheap.
    """
    bills = t.billing_summary.select(F.col("id").alias("bill_id"), F.col("tenant_id").alias("_bill_tenant"),
                                     F.col("status").alias("_stored"))
    found = requests.join(bills, "bill_id", "left").withColumn(
        "_found", F.col("_bill_tenant").isNotNull() & (F.col("_bill_tenant") == F.col("tenant_id")))
    first = (found.filter(F.col("_found")).groupBy("bill_id").agg(F.min("seq").alias("_first")))
    out = found.join(first, "bill_id", "left")
    reason = first_reason(
        (~F.col("_found"), "not_found"),
        ((F.col("_stored") == "paid") | (F.col("seq") != F.col("_first")), "already_paid"),
    )
    return out.select("seq", "bill_id", "tenant_id", reason.alias("reason"),
                      F.when(reason.isNull(), F.lit("paid")).alias("new_status"))


def paid_bills(t, outcomes: DataFrame) -> DataFrame:
    """billing_summary with the accepted payments applied."""
    paid = outcomes.filter(F.col("reason").isNull()).select(F.col("bill_id").alias("id")).distinct()
    return (t.billing_summary.join(paid.withColumn("_paid", F.lit(True)), "id", "left")
            .withColumn("status", F.when(F.col("_paid"), F.lit("paid")).otherwise(F.col("status")))
            .select(*t.billing_summary.columns))


APPLY_PAYMENTS_SQL_TEMPLATE = """
WITH f AS (SELECT r.seq, r.bill_id, r.tenant_id, b.status AS stored,
                  b.id IS NOT NULL AND b.tenant_id = r.tenant_id AS found
           FROM requests r LEFT JOIN billing_summary b ON b.id = r.bill_id),
     first AS (SELECT bill_id, MIN(seq) AS first_seq FROM f WHERE found GROUP BY bill_id)
SELECT f.seq, f.bill_id, f.tenant_id,
       CASE WHEN NOT COALESCE(found, FALSE) THEN 'not_found'
            WHEN stored = 'paid' OR f.seq <> first.first_seq THEN 'already_paid' END AS reason,
       CASE WHEN COALESCE(found, FALSE) AND NOT (stored = 'paid' OR f.seq <> first.first_seq) THEN 'paid' END AS new_status
FROM f LEFT JOIN first USING (bill_id)
"""


def change_plans(t, requests: DataFrame) -> DataFrame:
    """Apply plan changes (seq, ts, tenant_id, actor_id, plan, billing_cycle).

    Unknown plans are rejected (bad_plan), as are requests from non-admins
    (not_admin). The last accepted request per tenant sets its plan; the
    cycle (monthly if missing or empty) only prices the bill.
    The first accepted request of a month issues a pending bill priced by the
    cycle (an unknown cycle costs 0 for one month) unless the tenant already
    has a bill for that month. Returns one row per request with the new
    bill's id, period bounds and amount where one is issued.
    """
    req = _actor_roles(t, requests).withColumn("cycle", F.coalesce(empty_as_null("billing_cycle"), F.lit("monthly")))
    req = req.withColumn("reason", first_reason(
        (F.col("actor_role").isNull() | (F.col("actor_role") != ADMIN), "not_admin"),
        (F.col("plan").isNull() | ~F.col("plan").isin(PLANS), "bad_plan"),
    )).withColumn("billing_period", month_label("ts"))
    accepted = req.filter(F.col("reason").isNull())
    billed = t.billing_summary.select("tenant_id", "billing_period").distinct()
    first_of_month = (accepted.groupBy("tenant_id", "billing_period").agg(F.min("seq").alias("seq"))
                      .join(billed, ["tenant_id", "billing_period"], "left_anti")
                      .withColumn("_bills", F.lit(True)))
    price = F.lit(0)
    for cycle, prices in PLAN_CHANGE_PRICE.items():
        price = F.when(F.col("cycle") == cycle, lookup("plan", prices, 0)).otherwise(price)
    months = lookup("cycle", CYCLE_MONTHS, 1)
    issued = (accepted.join(first_of_month, ["tenant_id", "billing_period", "seq"])
              .select("seq", price.cast("decimal(18,2)").alias("total_due"),
                      F.col("ts").alias("period_start"),
                      (F.col("ts") + F.make_interval(F.lit(0), months)).alias("period_end")))
    issued = assign_ids(issued, "seq", fresh_id(t, "billing_summary", "id"), "bill_id")
    return (req.join(issued, "seq", "left")
            .select("seq", "tenant_id", "plan", "cycle", "reason", "bill_id", "billing_period",
                    "total_due", "period_start", "period_end"))


def plans_after_changes(t, outcomes: DataFrame) -> DataFrame:
    """tenants with each tenant's last accepted plan applied."""
    last = (outcomes.filter(F.col("reason").isNull()).groupBy("tenant_id")
            .agg(F.max_by("plan", "seq").alias("_plan")))
    ten = t.tenants.join(last, "tenant_id", "left")
    return ten.select(*[
        F.coalesce("_plan", "plan").alias("plan") if c == "plan" else F.col(c) for c in t.tenants.columns])


def reconcile_billing(t, last_month: str) -> DataFrame:
    """Months in which an organisation has no bill, or more than one.

    Each tenant should have one bill a month from the month of its creation to
    ``last_month`` (YYYY-MM). Repeated bills count in any month, also for a
    tenant that no longer exists. ``excess`` is what the bills after the first
    one (lowest id) charge.
    """
    first, last = F.trunc(utc_date("created_at"), "month"), F.to_date(F.lit(f"{last_month}-01"))
    due = t.tenants.filter(first <= last).select(
        "tenant_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")).select(
        "tenant_id", F.date_format("month", "yyyy-MM").alias("billing_period"), F.lit(True).alias("due"))
    issued = t.billing_summary.groupBy("tenant_id", "billing_period").agg(
        F.count("*").alias("bills"), F.sum("total_due").alias("total_due"), F.min_by("total_due", "id").alias("first_due"))
    money = lambda amount: F.coalesce(amount, F.lit(0)).cast("decimal(18,2)")
    return (due.join(issued, ["tenant_id", "billing_period"], "full").filter("bills is null or bills > 1")
            .select("tenant_id", "billing_period", F.when(F.col("bills").isNull(), "missing").otherwise("repeated").alias("issue"),
                    F.coalesce("bills", F.lit(0)).cast("long").alias("bills"), money(F.col("total_due")).alias("total_due"),
                    money(F.col("total_due") - F.col("first_due")).alias("excess")))


RECONCILE_BILLING_SQL = """
WITH due AS (SELECT tenant_id, strftime(unnest(generate_series(
         date_trunc('month', created_at AT TIME ZONE 'UTC'), TIMESTAMP '{last_month}-01', INTERVAL 1 MONTH)), '%Y-%m') AS billing_period
       FROM tenants),
issued AS (SELECT tenant_id, billing_period, count(*) AS bills, sum(total_due) AS total_due, min_by(total_due, id) AS first_due
       FROM billing_summary GROUP BY ALL)
SELECT tenant_id, billing_period, CASE WHEN bills IS NULL THEN 'missing' ELSE 'repeated' END AS issue,
       COALESCE(bills, 0) AS bills, CAST(COALESCE(total_due, 0) AS DECIMAL(18,2)) AS total_due,
       CAST(COALESCE(total_due - first_due, 0) AS DECIMAL(18,2)) AS excess
FROM due FULL JOIN issued USING (tenant_id, billing_period) WHERE bills IS NULL OR bills > 1
"""
