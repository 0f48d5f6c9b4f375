"""Integrity checks for the activity tables, needed because Parquet does not enforce constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import all_matching_labels
from rollbook.functions.names import is_null_or_blank, is_too_long
from rollbook.functions.sessions import CONNECT, DISCONNECT, is_invalid_session_id
from rollbook.operators.joins import flag_unique_key_matches
from rollbook.plans.connections import ACTIVITY_KEY, repeated_keys
from rollbook.plans.membership import get_registered_users
from rollbook.sources.warehouse import Warehouse


def activity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored activity rows that would now fail load validation, by table, rule and user.

    ``unknown_user`` is expected for dropped users, because their history is retained.
    """
    warehouse = Warehouse(spark, data_dir)
    connections = warehouse.read("connection_activity")
    duplicate_keys = repeated_keys(connections).select(*ACTIVITY_KEY)
    connection_rules = {
        "bad_type": ~F.col("activity_type").isin(CONNECT, DISCONNECT),
        "long_application": is_too_long("application_name"),
        "repeated_key": F.col("is_repeated"),
    }
    ddl_rules = {
        "blank_operation": is_null_or_blank("ddl_operation"),
        "blank_object": is_null_or_blank("ddl_object"),
    }
    users = get_registered_users(warehouse.read("role_base")).select("user_name")

    def find_violations(
        table_name: str, df: DataFrame, rules: dict[str, Column]
    ) -> DataFrame:
        common_rules = {
            "unknown_user": ~F.col("is_user"),
            "bad_session": is_invalid_session_id("session_id"),
        }
        return flag_unique_key_matches(df, users, "is_user").select(
            F.lit(table_name).alias("table_name"),
            F.explode(all_matching_labels(common_rules | rules)).alias("rule_name"),
            "user_name",
        )

    connections = flag_unique_key_matches(connections, duplicate_keys, "is_repeated")
    return (
        find_violations("connection_activity", connections, connection_rules)
        .union(
            find_violations("ddl_activity", warehouse.read("ddl_activity"), ddl_rules)
        )
        .groupBy("table_name", "rule_name", "user_name")
        .agg(F.count("*").alias("row_count"))
    )
