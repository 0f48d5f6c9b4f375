"""Shared helpers for building report inputs from the warehouse."""

from pyspark.sql import Column, DataFrame

from rollbook.operators.joins import skew_join
from rollbook.plans.activity import build_activity_events, with_totals
from rollbook.plans.membership import get_registered_students
from rollbook.sources.warehouse import Warehouse


def read_students(warehouse: Warehouse) -> DataFrame:
    """Read the registry rows for current students."""
    return get_registered_students(
        warehouse.read("role_base"), warehouse.read("role_edge")
    )


def filter_to_students(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Keep only rows whose ``user_name`` is a current student."""
    return skew_join(
        df, read_students(warehouse).select("user_name"), "user_name", "left_semi"
    )


def sort_if_requested(sort: bool, df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort by ``sort_cols`` if ``sort`` is set. Sorting costs an extra shuffle."""
    return df.orderBy(*sort_cols) if sort else df


def read_events(warehouse: Warehouse) -> DataFrame:
    """Read all stored connection and DDL events."""
    return build_activity_events(
        warehouse.read("connection_activity"), warehouse.read("ddl_activity")
    )


def with_activity_totals(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Add each user's activity counts and latest activity."""
    return with_totals(
        users, warehouse.read("connection_activity"), warehouse.read("ddl_activity")
    )
