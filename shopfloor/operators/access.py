"""Access audits over whole identity tables and request logs.

These are reports: they enforce nothing.  Roles, permissions and grants are
fixed lookups (a handful of rows that do not grow with the data), so the
role-to-permission-name pairs are broadcast; users and logs are joined with
adaptive execution deciding the strategy and splitting hot users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.time import utc_date


def granted_names(roles: DataFrame, grants: DataFrame, permissions: DataFrame) -> DataFrame:
    """``role_id, role_name, permission`` for every grant of an existing role and permission."""
    return (grants.select("role_id", "permission_id")
            .join(roles.select("role_id", F.col("name").alias("role_name")), "role_id", "inner")
            .join(permissions.select("permission_id", F.col("name").alias("permission")), "permission_id", "inner")
            .select("role_id", "role_name", "permission"))


def user_directory(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Users with an existing role: role name, display name, last login day
    (``Never`` when absent) and the active users of that role; by username."""
    staffed = users.join(roles.select("role_id", F.col("name").alias("role_name")), "role_id", "inner")
    active = staffed.groupBy("role_id").agg(F.count_if(F.col("is_active")).alias("role_active_users"))
    display = F.when(F.col("full_name").isNull() | (F.col("full_name") == ""), F.col("username")).otherwise(
        F.col("full_name"))
    return (staffed.join(active, "role_id", "inner")
            .select("user_id", "username", "role_name", display.alias("display_name"),
                    F.coalesce(F.date_format(utc_date(F.col("last_login")), "yyyy-MM-dd"),
                               F.lit("Never")).alias("last_login_day"),
                    "is_active", "role_active_users")
            .orderBy("username", "user_id"))


def effective_permissions(users: DataFrame, roles: DataFrame, grants: DataFrame,
                          permissions: DataFrame) -> DataFrame:
    """One row per (user, permission) granted through the user's role; activity not tested."""
    pairs = granted_names(roles, grants, permissions)
    return users.select("user_id", "role_id").join(F.broadcast(pairs), "role_id", "inner").select(
        "user_id", "role_name", "permission")


def audit_access(requests: DataFrame, users: DataFrame, roles: DataFrame, grants: DataFrame,
                 permissions: DataFrame) -> DataFrame:
    """Each logged request (one per request_id) marked allowed when its user
    exists and the permission text equals a name granted to the user's role."""
    pairs = granted_names(roles, grants, permissions).select("role_id", "permission",
                                                             F.lit(True).alias("_granted"))
    reqs = requests.dropDuplicates(["request_id"])
    return (reqs.join(users.select("user_id", "role_id"), "user_id", "left")
            .join(F.broadcast(pairs), ["role_id", "permission"], "left")
            .select("request_id", "user_id", "permission", "requested_at",
                    F.coalesce(F.col("_granted"), F.lit(False)).alias("allowed")))


def right_size_roles(audited: DataFrame, users: DataFrame, roles: DataFrame, grants: DataFrame, permissions: DataFrame) -> DataFrame:
    """For each active user with allowed requests in ``audited``, the role with fewest permissions that covers what was used.

    Between roles of equal size the present one wins, then the lowest id.  Roles are a fixed lookup, so each user meets every
    one that grants a permission the user has used.
    """
    pairs = granted_names(roles, grants, permissions).select("role_id", "permission").distinct()
    sizes = pairs.groupBy("role_id").agg(F.count("*").alias("size"))
    staff = users.where("is_active").join(F.broadcast(roles.select("role_id")), "role_id", "left_semi").select("user_id", "role_id")
    used = audited.where("allowed").select("user_id", "permission").distinct().join(staff, "user_id")
    number = used.groupBy("user_id").agg(F.count("*").alias("used_permissions"))
    granted = F.broadcast(pairs.join(sizes, "role_id").withColumnRenamed("role_id", "other_id"))
    covering = used.join(granted, "permission").groupBy("user_id", "role_id", "other_id", "size").agg(F.count("*").alias("covered")).join(
        number, "user_id").where(F.col("covered") == F.col("used_permissions"))
    present = F.col("other_id") == F.col("role_id")
    return covering.groupBy("user_id", "role_id", "used_permissions").agg(
        F.min_by("other_id", F.struct("size", ~present, "other_id")).alias("suggested_role_id"),
        F.max(F.when(present, F.col("size") - F.col("used_permissions"))).alias("unused_permissions")).select(
        "user_id", "role_id", "suggested_role_id", "used_permissions", "unused_permissions")


def session_status(sessions: DataFrame, users: DataFrame, roles: DataFrame, as_of) -> DataFrame:
    """Valid: not expired at ``as_of`` and the user exists, is active and has a
    role; purgeable: expired before ``as_of``.  Expiry exactly at ``as_of`` is neither."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    instant = F.lit(as_of).cast("timestamp")
    live_users = (users.where(F.col("is_active") == F.lit(True)).select("user_id", "role_id")
                  .join(F.broadcast(roles.select("role_id")), "role_id", "left_semi")
                  .select("user_id", F.lit(True).alias("_ok")))
    return (sessions.join(live_users, "user_id", "left")
            .select("session_id", "user_id",
                    ((F.col("expires_at") > instant) & F.coalesce("_ok", F.lit(False))).alias("valid"),
                    (F.col("expires_at") < instant).alias("purgeable")))
