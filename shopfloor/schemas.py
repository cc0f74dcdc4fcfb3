"""Declared schemas of the stored tables.  Reads never infer types."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of every stored table, in column order.
TABLE_DDL = {
    "products": "product_id BIGINT, name STRING, category STRING, price DECIMAL(18,2), "
                "stock BIGINT, description STRING, created_at TIMESTAMP",
    "customers": "customer_id BIGINT, name STRING, email STRING, phone STRING, address STRING, "
                 "gender STRING, age INT, created_at TIMESTAMP",
    "purchases": "sale_id BIGINT, product_id BIGINT, customer_id BIGINT, quantity BIGINT, "
                 "unit_price DECIMAL(18,2), total_amount DECIMAL(18,2), sale_date DATE, "
                 "created_at TIMESTAMP",
    "sale_requests": "seq BIGINT, product_id BIGINT, customer_id BIGINT, quantity BIGINT, "
                     "sale_date DATE, requested_at TIMESTAMP",
    "product_changes": "seq BIGINT, op STRING, product_id BIGINT, name STRING, category STRING, "
                       "price DECIMAL(18,2), stock BIGINT, description STRING, changed_at TIMESTAMP",
    "customer_edits": "seq BIGINT, op STRING, customer_id BIGINT, name STRING, email STRING, "
                      "phone STRING, address STRING, gender STRING, age INT, changed_at TIMESTAMP",
    "users": "user_id BIGINT, username STRING, email STRING, role_id BIGINT, full_name STRING, "
             "is_active BOOLEAN, last_login TIMESTAMP, created_at TIMESTAMP",
    "roles": "role_id BIGINT, name STRING, description STRING, created_at TIMESTAMP",
    "permissions": "permission_id BIGINT, name STRING, description STRING, created_at TIMESTAMP",
    "role_permissions": "grant_id BIGINT, role_id BIGINT, permission_id BIGINT, created_at TIMESTAMP",
    "user_sessions": "session_id BIGINT, user_id BIGINT, expires_at TIMESTAMP, created_at TIMESTAMP",
    "access_requests": "request_id BIGINT, user_id BIGINT, permission STRING, requested_at TIMESTAMP",
}

BUSINESS_TABLES = ("products", "customers", "purchases")
ACCESS_TABLES = ("roles", "permissions", "role_permissions")
ALL_TABLES = tuple(TABLE_DDL)


def schema_of(name: str) -> StructType:
    """The declared StructType of a stored table."""
    return StructType.fromDDL(TABLE_DDL[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]
