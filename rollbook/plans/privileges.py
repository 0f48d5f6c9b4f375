"""Resolve the privileges that roles have on database objects.

Accessing an object requires two roles: one with a privilege on the object and one with USAGE on
its schema. Privileges come from registration and team membership, the server's built-in rules for
owners, superusers, functions and types, and, optionally, manual grants.
"""

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.objects import (
    FOREIGN_TABLE,
    FUNCTION,
    MATERIALIZED_VIEW,
    SCHEMA,
    SEQUENCE,
    TABLE,
    TYPE,
    VIEW,
    is_kind,
)
from rollbook.operators.joins import (
    skew_join,
    semi_join,
    intersect_set_pairs,
    union_all,
)
from rollbook.plans.membership import (
    get_registered_teams,
    get_registered_users,
    get_transitive_roles,
    get_users_with_role,
)
from rollbook.plans.ownership import OWNERSHIP_KEY
from rollbook.settings import INSTRUCTOR_GROUP, PUBLIC_SCHEMA, STUDENT_GROUP
from rollbook.sources.scratch import materialize, materialize_all
from rollbook.sources.warehouse import Warehouse

# Pseudo-roles for "every role" and "every superuser", using names reserved by the server.
EVERYONE, SUPERUSERS = "public", "pg_superuser"

ALL, SELECT = "ALL", "SELECT"
QUERYABLE_KINDS = (TABLE, VIEW, MATERIALIZED_VIEW, FOREIGN_TABLE)
ROLE_PAIR = ["object_role", "schema_role"]

_OBJECT_COLUMNS = ["object_id", "schema_name", "object_name", "kind_code", "owner_name"]


class Privileges:
    """A warehouse's privileges, kept per role to avoid a cross product of users and objects.

    ``holders`` maps each ``user_name`` to every effective ``role``. ``on_objects`` lists each
    object with an ``object_role`` and a ``privilege``; a role with ALL has only that row.
    ``supervised`` lists student and team schemas, with the student or team as ``owner_name``.
    """

    def __init__(self, warehouse: Warehouse, hand_grants: bool):
        role_base = warehouse.read("role_base")
        catalog = warehouse.read("catalog_object")
        users = get_registered_users(role_base).select("user_name")
        self._store = warehouse
        self._held = get_transitive_roles(
            warehouse.read("role_edge"), users.union(catalog.select("owner_name"))
        )
        self._grants = (warehouse.read if hand_grants else warehouse.empty)(
            "object_grant"
        ).replace("PUBLIC", EVERYONE, "grantee_name")
        students = get_users_with_role(role_base, self._held, STUDENT_GROUP)
        supervised_roles = students.union(get_registered_teams(role_base))
        self.supervised = materialize(
            supervised_roles.selectExpr("schema_name", "user_name AS owner_name")
        )
        self.holders, self.on_objects, self._entrants = materialize_all(
            self.roles_of(users), self._object_rights(), self._schema_rights()
        )

    def roles_of(self, names: DataFrame) -> DataFrame:
        """Return every effective ``role`` for a single column of distinct user or owner names."""
        return get_effective_roles(self._store, self._held, names)

    def by_role_pair(
        self, privileges: DataFrame | None = None, only_if: Column | None = None
    ) -> DataFrame:
        """Pair object privileges with each ``schema_role`` that has USAGE, and add superuser rows.

        ``privileges`` is a subset of ``on_objects`` and defaults to all of it. ``only_if`` filters
        the rows paired with schema roles; superusers get every owner privilege regardless.
        """
        privileges = self.on_objects if privileges is None else privileges
        filtered = privileges if only_if is None else privileges.filter(only_if)
        with_schema_roles = skew_join(filtered, self._entrants, "schema_name", "inner")
        superuser_roles = {name: F.lit(SUPERUSERS) for name in ROLE_PAIR}
        owner_privileges = privileges.filter(
            F.col("object_role") == F.col("owner_name")
        )
        return with_schema_roles.unionByName(
            owner_privileges.withColumns(superuser_roles)
        )

    def _schema_rights(self) -> DataFrame:
        schemas = self._store.read("catalog_object").filter(is_kind(SCHEMA))
        usage_grants = self._grants.filter(F.col("privilege").isin("USAGE", ALL))
        schema_role = F.explode(F.array_compact(F.array("owner_name", "grantee_name")))
        schema_grants = schemas.join(usage_grants, "object_id", "left")
        schema_role_dfs = [
            schema_grants.select("schema_name", schema_role.alias("schema_role")),
            self.supervised.select("schema_name", F.lit(INSTRUCTOR_GROUP)),
            self._store.spark.range(1).select(F.lit(PUBLIC_SCHEMA), F.lit(EVERYONE)),
        ]
        return reduce(DataFrame.union, schema_role_dfs).distinct()

    def _object_rights(self) -> DataFrame:
        catalog = self._store.read("catalog_object")
        objects = catalog.filter(is_kind(*QUERYABLE_KINDS, SEQUENCE, FUNCTION, TYPE))
        access_privilege = first_matching_label(
            {SELECT: is_kind(*QUERYABLE_KINDS), "EXECUTE": is_kind(FUNCTION)}, "USAGE"
        )
        # Apply all rules in one pass over the objects. A rule that does not match yields a null role.
        rules = [
            (F.col("owner_name"), F.lit(ALL)),
            (F.col("team_name"), F.lit(ALL)),
            (
                F.when(F.col("team_name").isNotNull(), INSTRUCTOR_GROUP),
                access_privilege,
            ),
            (
                F.when(is_kind(*QUERYABLE_KINDS), F.col("table_reader")),
                access_privilege,
            ),
            (F.when(is_kind(FUNCTION, TYPE), EVERYONE), access_privilege),
        ]
        stacked_rules = F.stack(F.lit(len(rules)), *chain(*rules)).alias(
            "object_role", "privilege"
        )
        rule_grants = objects.join(
            self._shared_holdings(), OWNERSHIP_KEY, "left"
        ).select(*_OBJECT_COLUMNS, stacked_rules)
        grants = self._grants.select(
            "object_id", "grantee_name", "privilege"
        ).distinct()
        manual_grants = objects.join(grants, "object_id").select(
            *_OBJECT_COLUMNS, "grantee_name", "privilege"
        )
        return _drop_implied_privileges(
            rule_grants.union(manual_grants).dropna(subset=["object_role", "privilege"])
        )

    def _shared_holdings(self) -> DataFrame:
        """Return ownership keys with each ``team_name`` and ``table_reader`` they are shared with."""
        role_base = self._store.read("role_base")
        memberships = self._held.selectExpr(
            "member_name AS owner_name", "granted_name AS team_name"
        )
        instructor_public_keys = get_users_with_role(
            role_base, self._held, INSTRUCTOR_GROUP
        ).select(
            F.lit(PUBLIC_SCHEMA).alias("schema_name"),
            F.col("user_name").alias("owner_name"),
        )
        return union_all(
            memberships.join(get_registered_teams(role_base), "team_name").select(
                *OWNERSHIP_KEY, "team_name"
            ),
            self.supervised.withColumn("table_reader", F.lit(INSTRUCTOR_GROUP)),
            instructor_public_keys.withColumn("table_reader", F.lit(EVERYONE)),
        )


def _drop_implied_privileges(privileges: DataFrame) -> DataFrame:
    """Deduplicate privileges per object and role, keeping only ALL when it is present."""
    sort_cols = F.col("privilege") != ALL, "privilege"
    role_window = Window.partitionBy(*_OBJECT_COLUMNS, "object_role").orderBy(
        *sort_cols
    )
    has_all = F.first("privilege").over(role_window) == ALL
    row_number_to_keep = F.when(has_all, 1).otherwise(F.rank().over(role_window))
    flagged = privileges.withColumn(
        "is_kept", F.row_number().over(role_window) == row_number_to_keep
    )
    return flagged.filter("is_kept").drop("is_kept")


def get_effective_roles(
    warehouse: Warehouse, memberships: DataFrame, names: DataFrame
) -> DataFrame:
    """Return every effective ``role`` per name: itself, its ``memberships`` and pseudo-roles."""
    (name_col,) = names.columns
    superuser_flags = warehouse.read("server_role").select(
        F.col("role_name").alias(name_col), "is_superuser"
    )
    implicit_roles = F.array(
        name_col, F.lit(EVERYONE), F.when(F.col("is_superuser"), SUPERUSERS)
    )
    granted_roles = memberships.select(
        F.col("member_name").alias(name_col), "granted_name"
    )
    return (
        names.join(superuser_flags, name_col, "left")
        .select(name_col, F.explode(F.array_compact(implicit_roles)).alias("role"))
        .union(semi_join(granted_roles, names))
        .distinct()
    )


def get_role_pair_users(privileges: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Return each role pair in ``privileges`` with every ``user_name`` that has both roles."""
    member_dfs = (
        user_roles.withColumnRenamed("role", role_col) for role_col in ROLE_PAIR
    )
    return intersect_set_pairs(
        privileges.select(*ROLE_PAIR).distinct(), *member_dfs, "user_name"
    )
