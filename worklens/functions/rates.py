"""Plan settings of the service. Amounts are rupees; -1 means unlimited."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.columns import lookup

PLANS = ["free", "pro", "ultra", "enterprise"]

# Base charge of the monthly invoice run, by plan.
MONTHLY_BASE_CHARGE = {"free": 0, "pro": 999, "ultra": 2499, "enterprise": 4999}

# Price of a plan change, by billing cycle and plan; the cycle lasts
# 1 month, 1 year or 99 years.
PLAN_CHANGE_PRICE = {
    "monthly": {"free": 0, "pro": 299, "ultra": 499, "enterprise": 999},
    "annual": {"free": 0, "pro": 2999, "ultra": 5099, "enterprise": 10099},
    "lifetime": {"free": 0, "pro": 4999, "ultra": 14999, "enterprise": 23999},
}
CYCLE_MONTHS = {"monthly": 1, "annual": 12, "lifetime": 99 * 12}

# Quotas by plan: users and projects a tenant may hold.
USER_LIMIT = {"free": 3, "pro": 20, "ultra": 100, "enterprise": -1}
PROJECT_LIMIT = {"free": 5, "pro": 50, "ultra": 200, "enterprise": -1}

# Days a renewal adds, by plan; plans not listed get 30 days.
RENEWAL_DAYS = {"free": 30, "pro": 365, "enterprise": 365}
DEFAULT_RENEWAL_DAYS = 30

# Usage pricing of invoices: per task and per active user.
PER_TASK = "0.50"
PER_ACTIVE_USER = "10.00"


def base_charge(plan: str | Column) -> Column:
    """Monthly base charge of a plan as decimal(18,2); unknown plans pay 0."""
    return lookup(plan, MONTHLY_BASE_CHARGE, 0).cast("decimal(18,2)")


def usage_charge(tasks: str | Column, active_users: str | Column) -> Column:
    """``0.5 * tasks + 10 * active users``, exact to the cent."""
    t = F.col(tasks) if isinstance(tasks, str) else tasks
    u = F.col(active_users) if isinstance(active_users, str) else active_users
    return (t.cast("decimal(18,0)") * F.lit(PER_TASK).cast("decimal(4,2)")
            + u.cast("decimal(18,0)") * F.lit(PER_ACTIVE_USER).cast("decimal(4,2)")).cast("decimal(18,2)")


def quota(plan: str | Column, limits: dict) -> Column:
    """A plan's quota; plans not listed get the free plan's; NULL means no limit."""
    raw = lookup(plan, limits, limits["free"])
    return F.when(raw < 0, F.lit(None)).otherwise(raw).cast("long")


def display_limit(plan_lower: Column, limits: dict) -> Column:
    """The limit shown for a plan name; names not listed show as unlimited (-1)."""
    return lookup(plan_lower, limits, -1).cast("int")


def renewal_days(plan: str | Column) -> Column:
    return lookup(plan, RENEWAL_DAYS, DEFAULT_RENEWAL_DAYS).cast("int")
