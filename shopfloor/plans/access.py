"""Access audit jobs over users, roles, grants, sessions and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import access as X
from shopfloor.sources.tables import Tables


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff directory with role name, display name, last login day and active users per role."""
    t = Tables(spark, root)
    return X.user_directory(t.users, t.roles)


def effective_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Every permission each user holds through their role."""
    t = Tables(spark, root)
    return X.effective_permissions(t.users, t.roles, t.role_permissions, t.permissions)


def session_status(spark: SparkSession, root: str, as_of: str = "2025-02-15T00:00:00+00:00") -> DataFrame:
    """Sessions marked valid or purgeable at ``as_of``."""
    t = Tables(spark, root)
    return X.session_status(t.user_sessions, t.users, t.roles, as_of)


def session_purge_list(spark: SparkSession, root: str, as_of: str = "2025-02-15T00:00:00+00:00") -> DataFrame:
    """Per user: sessions that can be purged at ``as_of`` and sessions still valid."""
    t = Tables(spark, root)
    status = X.session_status(t.user_sessions, t.users, t.roles, as_of)
    return status.groupBy("user_id").agg(F.count_if("purgeable").alias("purgeable_sessions"),
                                         F.count_if("valid").alias("valid_sessions")).where(
        F.col("purgeable_sessions") > 0)


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged permission checks marked allowed or denied."""
    t = Tables(spark, root)
    return X.audit_access(t.access_requests, t.users, t.roles, t.role_permissions, t.permissions).select(
        "request_id", "user_id", "permission", "allowed")


def role_right_sizing(spark: SparkSession, root: str) -> DataFrame:
    """The smallest role that covers what each active user did in the logged period, to withdraw rights not needed."""
    t = Tables(spark, root)
    lookups = (t.users, t.roles, t.role_permissions, t.permissions)
    return X.right_size_roles(X.audit_access(t.access_requests, *lookups), *lookups)


ROLE_RIGHT_SIZING_SQL = """
WITH pairs AS (SELECT DISTINCT g.role_id, p.name AS permission
               FROM role_permissions g JOIN roles r USING (role_id) JOIN permissions p USING (permission_id)),
req AS (SELECT DISTINCT ON (request_id) * FROM access_requests ORDER BY request_id),
used AS (SELECT DISTINCT u.user_id, u.role_id, q.permission FROM req q JOIN users u USING (user_id)
         JOIN pairs ON pairs.role_id = u.role_id AND pairs.permission = q.permission WHERE u.is_active),
per AS (SELECT user_id, role_id, list(permission) AS names FROM used GROUP BY ALL),
sets AS (SELECT role_id AS other_id, list(permission) AS granted FROM pairs GROUP BY ALL)
SELECT user_id, role_id, (SELECT other_id FROM sets WHERE list_has_all(granted, names)
                          ORDER BY len(granted), other_id <> role_id, other_id LIMIT 1) AS suggested_role_id,
       len(names) AS used_permissions, (SELECT len(granted) FROM sets WHERE other_id = role_id) - len(names) AS unused_permissions
FROM per
"""


_PAIRS = """pairs AS (SELECT g.role_id, r.name AS role_name, p.name AS permission
          FROM role_permissions g JOIN roles r USING (role_id) JOIN permissions p USING (permission_id))"""

USER_DIRECTORY_SQL = """
WITH staffed AS (SELECT u.*, r.name AS role_name FROM users u JOIN roles r USING (role_id))
SELECT user_id, username, role_name, CASE WHEN full_name IS NULL OR full_name = '' THEN username ELSE full_name END
       AS display_name, coalesce(strftime(last_login, '%Y-%m-%d'), 'Never') AS last_login_day, is_active,
       count(*) FILTER (WHERE is_active) OVER (PARTITION BY role_id) AS role_active_users
FROM staffed ORDER BY username, user_id
"""

EFFECTIVE_PERMISSIONS_SQL = f"""WITH {_PAIRS}
SELECT u.user_id, pairs.role_name, pairs.permission FROM users u JOIN pairs USING (role_id)"""

SESSION_STATUS_SQL = """
SELECT s.session_id, s.user_id,
       s.expires_at > TIMESTAMPTZ '2025-02-15 00:00:00+00' AND coalesce(u.ok, false) AS valid,
       s.expires_at < TIMESTAMPTZ '2025-02-15 00:00:00+00' AS purgeable
FROM user_sessions s LEFT JOIN (
  SELECT user_id, true AS ok FROM users WHERE is_active AND role_id IN (SELECT role_id FROM roles)) u USING (user_id)
"""

ACCESS_AUDIT_SQL = f"""WITH {_PAIRS},
req AS (SELECT DISTINCT ON (request_id) * FROM access_requests ORDER BY request_id)
SELECT q.request_id, q.user_id, q.permission,
       EXISTS (SELECT 1 FROM users u JOIN pairs USING (role_id)
               WHERE u.user_id = q.user_id AND pairs.permission = q.permission) AS allowed
FROM req q"""

SESSION_PURGE_LIST_SQL = f"""WITH s AS ({SESSION_STATUS_SQL})
SELECT user_id, count(*) FILTER (WHERE purgeable) AS purgeable_sessions,
       count(*) FILTER (WHERE valid) AS valid_sessions
FROM s GROUP BY user_id HAVING count(*) FILTER (WHERE purgeable) > 0"""
