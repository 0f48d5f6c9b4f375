"""Test the privileges report against a reference that evaluates every (user, object) pair."""

import pytest

from rollbook.plans.privileges import EVERYONE, SUPERUSERS
from rollbook.reports import privileges as report
from rollbook.reports.privileges import (
    effective_object_privileges,
    exposed_private_tables,
    user_privileges,
)
from rollbook.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.sequential import ReferenceServer
from tests.tables import (
    account,
    append_rows,
    make_requests,
    sample_dir,
    team,
    make_catalog_object,
    user,
)

PRIVILEGE_RANK = {"SELECT": 1, "USAGE": 1, "EXECUTE": 1, "ALL": 2, "OWNER": 3}
MIN_PRIVILEGE_BY_KIND = {
    **dict.fromkeys("rvmf", "SELECT"),
    "S": "USAGE",
    "c": "USAGE",
    "p": "EXECUTE",
}


def roles_of(server, name):
    is_superuser = server.accounts.get(name, {}).get("is_superuser")
    return {name, EVERYONE, *server.held(name), *[SUPERUSERS] * bool(is_superuser)}


def privilege(server, roles, row):
    schema = row["schema_name"]
    owner = row["owner_name"]
    min_privilege = MIN_PRIVILEGE_BY_KIND[row["kind_code"]]
    schema_roles = [
        name
        for name, record in server.registry.items()
        if record["schema_name"] == schema
    ]
    supervised_roles = {
        name for name in schema_roles if server.is_team(name) or server.is_student(name)
    }
    owner_teams = {name for name in schema_roles if server.is_team(name)} & server.held(
        owner
    )
    schema_owners = {
        schema_row["owner_name"]
        for schema_row in server.find(kind_code="n", schema_name=schema)
    }
    is_instructor = "grp_instructor" in roles
    if SUPERUSERS in roles:
        return "OWNER"
    if not (
        schema == "public"
        or roles & schema_owners
        or (is_instructor and supervised_roles)
    ):
        return None
    if owner in roles:
        return "OWNER"
    if roles & owner_teams:
        return "ALL"
    if row["kind_code"] in "pc" or (is_instructor and owner_teams):
        return min_privilege
    is_course_material = (
        schema == "public" and owner in server.registry and not server.is_team(owner)
    )
    is_course_material = is_course_material and "grp_instructor" in server.held(owner)
    can_read = is_course_material or (is_instructor and owner in supervised_roles)
    return min_privilege if min_privilege == "SELECT" and can_read else None


def expected_privileges(server, roles_by_user):
    objects = [
        row for row in server.objects if row["kind_code"] in MIN_PRIVILEGE_BY_KIND
    ]
    privileges = {
        (name, row["object_id"]): privilege(server, roles, row)
        for name, roles in roles_by_user.items()
        for row in objects
    }
    return {pair: granted for pair, granted in privileges.items() if granted}


def get_effective_privilege(row):
    return "OWNER" if row.is_owner or row.object_role == SUPERUSERS else row.privilege


@pytest.mark.parametrize("data", ["term", "tangle"])
def test_effective_privileges_match_reference_for_all_users(spark, tangle, data):
    folder = sample_dir("sf0.001") if data == "term" else tangle
    server = ReferenceServer(folder)
    roles_by_user = {
        name: roles_of(server, name)
        for name in server.registry
        if not server.is_team(name)
    }
    actual = {}
    rows = effective_object_privileges(spark, folder).collect()
    for row in sorted(
        rows, key=lambda row: PRIVILEGE_RANK[get_effective_privilege(row)]
    ):
        names = [
            name
            for name in roles_by_user
            if {row.object_role, row.schema_role} <= roles_by_user[name]
        ]
        assert row.user_count == len(names) > 0
        actual |= {
            (name, row.object_id): get_effective_privilege(row) for name in names
        }
    assert actual == expected_privileges(server, roles_by_user)


def test_lists_all_privileges_for_named_user(spark, warehouse):
    names = ("ann", "bob", "tutor")
    folder = warehouse(
        role_base=[*map(user, names), team("red")],
        role_edge=[("ann", "red"), ("bob", "red"), ("tutor", "grp_instructor")],
        admin_request=make_requests(
            ("remove_from_team", "ANN", {"target_name": "red"})
        ),
        catalog_object=[
            *(
                make_catalog_object(-n, name, name, "n", name)
                for n, name in enumerate([*names, "red"])
            ),
            make_catalog_object(1, "ann", "own", "r", "ann"),
            make_catalog_object(2, "bob", "private", "r", "bob"),
            make_catalog_object(3, "bob", "out_of_reach", "r", "ann"),
            make_catalog_object(4, "red", "shared", "S", "bob"),
            make_catalog_object(5, "public", "handout", "v", "tutor"),
        ],
    )
    rows = effective_object_privileges(spark, folder, user="Ann").collect()
    privileges = {
        row.object_name: (get_effective_privilege(row), row.ending_request_id)
        for row in rows
    }
    assert privileges == {
        "own": ("OWNER", None),
        "shared": ("ALL", 1),
        "handout": ("SELECT", None),
    }
    users_df = spark.createDataFrame([["ann"], ["nobody"]], "user_name string")
    actual = user_privileges(Warehouse(spark, folder), users_df).collect()
    assert_same_rows(
        actual, [("ann", 1, "ALL"), ("ann", 4, "ALL"), ("ann", 5, "SELECT")]
    )


@pytest.mark.parametrize("count", [5, 50])
def test_row_count_is_independent_of_instructor_count(spark, warehouse, count):
    instructors = [f"tutor{number}" for number in range(count)]
    folder = warehouse(
        role_base=map(user, ["ann", *instructors]),
        role_edge=[
            ("ann", "grp_student"),
            *((name, "grp_instructor") for name in instructors),
        ],
        catalog_object=[
            make_catalog_object(1, "ann", "ann", "n", "ann"),
            make_catalog_object(2, "ann", "t", "r", "ann"),
        ],
    )
    privileges_df = effective_object_privileges(spark, folder)
    assert_same_rows(
        privileges_df.select(
            "object_role", "schema_role", "privilege", "user_count"
        ).collect(),
        [
            ("ann", "ann", "ALL", 1),
            ("grp_instructor", "grp_instructor", "SELECT", count),
        ],
    )


def test_table_is_exposed_by_grant_with_schema_usage_or_by_view(spark, warehouse):
    names = ("ann", "bob", "cy", "tutor")
    folder = warehouse(
        role_base=map(user, names),
        role_edge=[("ann", "grp_student"), ("tutor", "grp_instructor")],
        catalog_object=[
            *(
                make_catalog_object(-n, name, name, "n", name)
                for n, name in enumerate(names)
            ),
            make_catalog_object(1, "ann", "marks", "r", "ann"),
            make_catalog_object(2, "ann", "best", "v", "ann", needs=[("ann", "marks")]),
            make_catalog_object(
                3, "public", "top", "v", "ann", needs=[("ann", "best"), ("no", "such")]
            ),
            make_catalog_object(4, "cy", "blind", "v", "cy", needs=[("ann", "best")]),
        ],
        object_grant=[(1, "bob", "SELECT"), (0, "bob", "USAGE"), (1, "cy", "SELECT")],
    )
    assert_same_rows(
        exposed_private_tables(spark, folder).collect(), [(1, 1, "bob", "bob", 0, 1)]
    )
    append_rows(folder, "object_grant", [(3, "PUBLIC", "ALL")])
    assert_same_rows(
        exposed_private_tables(spark, folder).filter("via_id <> 1").collect(),
        [(1, 3, "public", "public", 2, 2), (2, 3, "public", "public", 1, 2)],
    )


def test_outsider_count_skips_roles_with_only_authorized_users(
    spark, warehouse, monkeypatch
):
    names = ("ann", "bob", "cy", "tutor")
    folder = warehouse(
        role_base=[*map(user, names), team("red")],
        role_edge=[
            ("ann", "grp_student"),
            ("ann", "red"),
            ("cy", "bob"),
            ("tutor", "grp_instructor"),
        ],
        catalog_object=[
            *(
                make_catalog_object(-n, name, name, "n", name)
                for n, name in enumerate([*names, "red"])
            ),
            make_catalog_object(1, "ann", "own", "r", "ann"),
            make_catalog_object(2, "red", "shared", "r", "ann"),
            make_catalog_object(3, "bob", "lent", "r", "bob"),
        ],
        object_grant=[(1, "bob", "SELECT"), (3, "nobody", "SELECT")],
    )
    recorded_paths = []
    original_fn = report._outsider_counts

    def record_access_paths(access_paths_df, *args):
        recorded_paths.extend(
            access_paths_df.select("object_id", "object_role", "schema_role").collect()
        )
        return original_fn(access_paths_df, *args)

    monkeypatch.setattr(report, "_outsider_counts", record_access_paths)
    assert_same_rows(
        exposed_private_tables(spark, folder).collect(), [(3, 3, "bob", "bob", 0, 1)]
    )
    assert_same_rows(recorded_paths, [(3, "bob", "bob")])


def test_catalog_is_not_rescanned_per_rule(spark, tangle, with_settings, written_plans):
    with_settings({"spark.sql.maxMetadataStringLength": "2000"})
    exposed_private_tables(spark, tangle)
    scan_counts = [plan.count("catalog_object.parquet") for plan in written_plans]
    assert max(scan_counts) == 2
    assert sum(scan_counts) <= 9


def test_nulls_and_duplicates_do_not_cause_false_exposures(spark, warehouse):
    marks_table = make_catalog_object(1, "ann", "marks", "r", "ann")
    folder = warehouse(
        role_base=map(user, ["ann", "ann", "bob", "root", "tutor"]),
        server_role=[account("root", superuser=True), account("bob", superuser=None)],
        role_edge=[("ann", "grp_student"), ("tutor", "grp_instructor"), ("bob", None)]
        * 2,
        catalog_object=[
            make_catalog_object(-1, "ann", "ann", "n", None),
            make_catalog_object(-2, "bob", "bob", "n", "bob"),
            marks_table,
            marks_table,
            make_catalog_object(2, "bob", "unowned", "r", None),
            make_catalog_object(
                3, "public", "blind", "v", None, needs=[("bob", "unowned")]
            ),
            make_catalog_object(
                4,
                "public",
                "all",
                "v",
                "root",
                needs=[("bob", "unowned"), (None, "marks")],
            ),
            make_catalog_object(5, None, "nowhere", "r", "ann"),
            make_catalog_object(None, "ann", "unnumbered", "r", "ann"),
        ],
        object_grant=[
            *[(1, "PUBLIC", "SELECT"), (-1, "PUBLIC", "USAGE")] * 2,
            *[
                (2, None, "SELECT"),
                (2, "ann", None),
                (-2, None, "USAGE"),
                (-2, "ann", "USAGE"),
            ],
            *[
                (3, "PUBLIC", "SELECT"),
                (4, "PUBLIC", "SELECT"),
                (None, "PUBLIC", "ALL"),
            ],
        ],
    )
    # The instructor is authorized for the student's schema, but not for bob's.
    assert_same_rows(
        exposed_private_tables(spark, folder).collect(),
        [
            (1, 1, EVERYONE, EVERYONE, 0, 2),
            (1, 1, SUPERUSERS, SUPERUSERS, 0, 1),
            (2, 4, SUPERUSERS, SUPERUSERS, 1, 1),
            (2, 4, "root", EVERYONE, 1, 1),
            (2, 4, EVERYONE, EVERYONE, 1, 3),
        ],
    )


def test_objects_with_same_id_share_read_access(spark, warehouse):
    folder = warehouse(
        role_base=map(user, ["ann", "bob"]),
        catalog_object=[
            make_catalog_object(1, "ann", "marks", "r", "ann"),
            make_catalog_object(1, "public", "namesake", "r", "bob"),
            make_catalog_object(
                2, "public", "top", "v", "bob", needs=[("ann", "marks")]
            ),
        ],
    )
    assert_same_rows(
        exposed_private_tables(spark, folder).collect(),
        [(1, 1, "bob", EVERYONE, 0, 1), (1, 2, "bob", EVERYONE, 1, 1)],
    )


def test_privileges_are_deduplicated_and_superseded_by_all(spark, warehouse):
    grants = [
        ("ann", "SELECT"),
        ("bob", "SELECT"),
        ("bob", "ADD"),
        ("cy", "ADD"),
        ("cy", "ALL"),
    ]
    folder = warehouse(
        role_base=map(user, ["ann", "bob", "cy"]),
        catalog_object=[make_catalog_object(1, "public", "marks", "r", "ann")] * 2,
        object_grant=[
            (1, *grant, grantor)
            for grant in [*grants, ("bob", None)]
            for grantor in ("ann", "cy")
        ],
    )
    privileges_df = effective_object_privileges(spark, folder, hand_grants=True)
    assert_same_rows(
        privileges_df.select("object_role", "privilege").collect(),
        [("ann", "ALL"), ("bob", "ADD"), ("bob", "SELECT"), ("cy", "ALL")],
    )
