"""Tests for the warehouse state committed by the admin request jobs."""

import pytest

from rollbook.jobs import (
    authorization,
    grants,
    ownership,
    registration,
    removal,
    rollover,
    teams,
)
from rollbook.sources.roster import RosterLayout
from rollbook.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, to_multiset
from tests.tables import (
    account,
    append_rows,
    read_rows,
    make_requests,
    read_committed_rows,
    team,
    make_catalog_object,
    user,
)

STATE_TABLES = ("role_base", "server_role", "role_edge", "catalog_object")
PEOPLE = ("ann", "bob", "cy", "tutor")
GRANTS = [
    ("ann", "grp_student"),
    ("ann", "grp_student"),
    ("bob", "grp_student"),
    ("cy", "section"),
    ("section", "grp_student"),
    ("section", "red"),
    ("ann", "red"),
    ("tutor", "red"),
    ("red", "grp_team"),
]
OBJECTS = [
    make_catalog_object(1, "ann", "ann", "n", "ann"),
    make_catalog_object(2, "ann", "notes", "r", "ann"),
    make_catalog_object(3, "bob", "peek", "v", "bob", needs=[("ann", "notes")]),
    make_catalog_object(4, "red", "red", "n", "red"),
    make_catalog_object(5, "red", "plan", "r", "ann"),
    make_catalog_object(6, "pg_toast", "plan_toast", "t", "ann", parent=5),
    make_catalog_object(7, "red", "score", "p", "ann"),
    make_catalog_object(8, "red", "score", "p", "bob"),
    make_catalog_object(9, "red", "draft", "r", "cy"),
]


@pytest.fixture
def course(warehouse):
    """Return a factory for a small course warehouse with the given admin requests queued."""
    return lambda *requests: warehouse(
        role_base=[*map(user, PEOPLE), team("red")],
        server_role=map(
            account, [*PEOPLE, "red", "section", "grp_student", "grp_team"]
        ),
        role_edge=GRANTS,
        catalog_object=OBJECTS,
        admin_request=make_requests(*requests),
    )


@pytest.fixture
def changes(spark, output):
    """Return a function reporting the output's removed grants, added grants and owner changes."""

    def compute_diff():
        before = set(GRANTS)
        after = set(read_committed_rows(spark, output, "role_edge"))
        owners = dict(
            read_committed_rows(
                spark, output, "catalog_object", "object_id", "owner_name"
            )
        )
        owner_changes = {
            row[0]: owners.get(row[0])
            for row in OBJECTS
            if owners.get(row[0]) != row[4]
        }
        return before - after, after - before, owner_changes

    return compute_diff


def names(spark, warehouse_dir, table):
    return {
        name
        for (name,) in read_committed_rows(spark, warehouse_dir, table, "role_name")
    }


def test_registration_creates_record_account_schema_and_group_membership(
    spark, course, output, changes
):
    student_args = {"role_kind": "student", "full_name": " Dee Doe "}
    warehouse_dir = course(
        ("create", " DEE ", student_args | {"extra_info": "first"}),
        ("create", "dee", student_args | {"role_kind": "dbmanager"}),
        ("create", '"Dee"', student_args),
        ("create", "blue", {"role_kind": "team", "schema_name": "dee"}),
        ("create", "cy", student_args),
    )
    registration.register_roles(spark, warehouse_dir, output)
    assert ("dee", "Dee Doe", False, "dee", None) in read_committed_rows(
        spark, output, "role_base"
    )
    assert account("dee", limit=5) in read_committed_rows(spark, output, "server_role")
    schemas = read_committed_rows(
        spark, output, "catalog_object", "kind_code", "schema_name", "owner_name"
    )
    assert schemas.count(("n", "dee", "dee")) == schemas.count(("n", "cy", "cy")) == 1
    assert changes() == (set(), {("dee", "grp_student"), ("dee", "grp_dbmanager")}, {})
    refused = read_committed_rows(
        spark, output, "refused_request", "role_name", "status"
    )
    assert_same_rows(refused, [('"Dee"', "name_clash"), ("blue", "schema_taken")])


@pytest.mark.parametrize(
    ("switch", "refused"),
    [
        (
            "ok_if_role_exists",
            [(1, "role_exists"), (2, "role_exists"), (5, "role_exists")],
        ),
        (
            "ok_if_schema_exists",
            [(1, "schema_exists"), (3, "schema_taken"), (5, "schema_exists")],
        ),
    ],
)
def test_registration_optionally_rejects_existing_roles_and_schemas(
    spark, course, output, switch, refused
):
    student_args = {"role_kind": "student", "full_name": "Someone"}
    lab_student_args = student_args | {"schema_name": "lab"}
    warehouse_dir = course(
        ("create", "ann", student_args),
        ("create", "section", lab_student_args),
        ("create", "eve", lab_student_args),
        ("create", "dee", student_args),
        ("create", "dee", student_args),
    )
    registration.register_roles(spark, warehouse_dir, output, **{switch: False})
    assert_same_rows(
        read_committed_rows(spark, output, "refused_request", "request_id", "status"),
        refused,
    )


def test_load_roster_reads_csv_files_with_custom_layout(
    spark, course, output, changes, tmp_path
):
    # All names and email addresses are synthetic.
    roster_files = {
        "a.csv": 'Mail,Name,Number\nDee@x.example,"Doe, ""Dee""",007\nnobody,No Body,008\n',
        "b.csv": "Mail,Name,Number\nred@x.example,Red Herring,009\ndee@x.example,Dee Roe,010\n",
    }
    (tmp_path / "lists").mkdir()
    for name, text in roster_files.items():
        (tmp_path / "lists" / name).write_text(text)
    layout = RosterLayout(
        "mail string, name string, number string", "mail", ("name",), "number"
    )
    result_df = registration.load_roster(
        spark, course(), output, roster_dir=str(tmp_path / "lists"), layout=layout
    )
    assert [tuple(row)[1:] for row in result_df.orderBy("row_id").collect()] == [
        ("dee", 'Doe, "Dee"', "007", "created"),
        (None, "No Body", "008", "bad_name"),
        ("red", "Red Herring", "009", "kind_change"),
        ("dee", "Dee Roe", "010", "updated"),
    ]
    assert ("dee", "Dee Roe", False, "dee", "010") in read_committed_rows(
        spark, output, "role_base"
    )
    assert changes() == (set(), {("dee", "grp_student")}, {})
    rejected = read_committed_rows(
        spark, output, "rejected_roster_row", "roster_file", "status"
    )
    assert_same_rows(rejected, [("a.csv", "bad_name"), ("b.csv", "kind_change")])


def test_grants_skip_existing_memberships(spark, course, output, changes):
    red_team_args = {"target_name": "red"}
    warehouse_dir = course(
        ("add_to_team", "bob", red_team_args),
        ("add_to_team", "cy", red_team_args),
        ("grant", "bob", {"target_name": "section"}),
    )
    teams.add_to_team(spark, warehouse_dir, output)
    grants.grant_edges(spark, warehouse_dir, output)
    assert changes() == (set(), {("bob", "red"), ("bob", "section")}, {})


def test_revoke_removes_grant_and_duplicates_but_keeps_role_record(
    spark, course, output, changes
):
    student_args = {"role_kind": "student"}
    grants.revoke_group_roles(
        spark,
        course(("revoke", "ann", student_args), ("revoke", "cy", student_args)),
        output,
    )
    assert changes() == ({("ann", "grp_student")}, set(), {})
    assert "ann" in names(spark, output, "role_base")


def test_remove_from_team_reassigns_only_members_team_objects(
    spark, course, output, changes
):
    teams.remove_from_team(
        spark, course(("remove_from_team", "ann", {"target_name": "red"})), output
    )
    assert changes() == ({("ann", "red")}, set(), dict.fromkeys([5, 6, 7, 8], "red"))


def test_remove_all_from_team_keeps_non_student_members(spark, course, output, changes):
    warehouse_dir = course(("remove_all_from_team", None, {"target_name": "RED"}))
    teams.remove_all_from_team(spark, warehouse_dir, output)
    assert changes() == ({("ann", "red")}, set(), dict.fromkeys([5, 6, 7, 8, 9], "red"))


def test_last_reassignment_applies_to_table_and_child_objects(
    spark, course, output, changes
):
    table_args = {"object_kind": "table", "schema_name": "red", "object_name": "plan"}
    warehouse_dir = course(
        ("reassign_object", None, table_args | {"target_name": "bob"}),
        ("reassign_object", None, table_args),
    )
    ownership.reassign_object_owner(spark, warehouse_dir, output)
    assert changes() == (set(), set(), {5: "tutor", 6: "tutor"})


@pytest.mark.parametrize(
    ("disposition", "moved"),
    [
        ("as_is", {}),
        ("assign", dict.fromkeys([1, 2, 5, 6, 7], "tutor")),
        ("drop_c", dict.fromkeys([1, 2, 3, 5, 6, 7])),
    ],
)
def test_drop_roles_applies_object_disposition(
    spark, course, output, changes, disposition, moved
):
    warehouse_dir = course(
        ("drop", "ann", {"role_kind": "student", "disposition": disposition})
    )
    removal.drop_roles(spark, warehouse_dir, output)
    assert changes() == ({("ann", "grp_student")}, set(), moved)
    assert "ann" in names(spark, output, "server_role") - names(
        spark, output, "role_base"
    )


def test_drop_without_cascade_is_atomic(spark, course, output, changes):
    requests = [
        ("drop", name, {"role_kind": "student", "disposition": "drop"})
        for name in PEOPLE[:2]
    ]
    result_df = removal.drop_roles(spark, course(*requests), output).select(
        "role_name", "status"
    )
    assert_same_rows(
        result_df.collect(), [("ann", "has_dependents"), ("bob", "dropped")]
    )
    assert changes() == ({("bob", "grp_student")}, set(), dict.fromkeys([3, 8]))
    assert "ann" in names(spark, output, "role_base")


def test_objects_reassigned_to_dropped_role_are_reported_as_orphaned(
    spark, course, output, changes
):
    warehouse_dir = course(
        ("drop", "bob", {"disposition": "drop_c", "drop_from_server": True}),
        ("drop", "cy", {"target_name": "bob", "drop_from_server": True}),
    )
    removal.drop_roles(spark, warehouse_dir, output)
    removed_grants = {("cy", "section"), ("bob", "grp_student")}
    assert changes() == (removed_grants, set(), {3: None, 8: None, 9: "bob"})
    assert not {"bob", "cy"} & names(spark, output, "server_role")
    assert read_committed_rows(spark, output, "stranded_object") == [
        (9, "cy", "bob", 1)
    ]


def test_drop_all_students_unregisters_students_and_reassigns_objects(
    spark, course, output, changes
):
    removal.drop_all_students(
        spark, course(), output, new_owner=" Tutor ", disposition="XFER"
    )
    removed_grants = {("ann", "grp_student"), ("bob", "grp_student")}
    assert changes() == (
        removed_grants,
        set(),
        dict.fromkeys([1, 2, 3, 5, 6, 7, 8, 9], "tutor"),
    )
    assert names(spark, output, "role_base") == {"tutor", "red"}


def test_drop_all_teams_unregisters_teams_and_drops_objects(
    spark, course, output, changes
):
    removal.drop_all_teams(spark, course(), output)
    assert changes() == (
        {("red", "grp_team")},
        set(),
        dict.fromkeys([4, 5, 6, 7, 8, 9]),
    )
    assert names(spark, output, "role_base") == set(PEOPLE)


@pytest.mark.parametrize(
    ("choice", "reason"),
    [
        ({"disposition": "keep"}, "3 roles .* ann: bad_disposition"),
        ({}, "bad_owner"),
        ({"new_owner": "grp_team"}, "bad_owner"),
        ({"new_owner": '"Tutor"'}, "bad_owner"),
        ({"disposition": "drop", "drop_from_server": True}, "needs_server_role"),
        ({"new_owner": "tutor", "ok_if_member": False}, "2 roles .* ann: still_member"),
    ],
)
def test_drop_all_students_with_invalid_options_commits_nothing(
    spark, course, output, choice, reason
):
    with pytest.raises(ValueError, match=reason):
        removal.drop_all_students(spark, course(), output, **choice)
    assert Warehouse(spark, output).version == 0


def test_term_rollover_applies_changes_in_single_commit(spark, course, output, changes):
    warehouse_dir = course()
    rows = enumerate([("Bob@x", None), ("dee@x", "Dee")])
    append_rows(
        warehouse_dir,
        "roster",
        [{"row_id": i, "email": email, "last_name": name} for i, (email, name) in rows],
    )
    assert_same_rows(
        rollover.term_rollover(
            spark, warehouse_dir, output, new_owner=" TUTOR"
        ).collect(),
        [
            ("ann", "dropped", 1, 4, 2),
            ("bob", "stayed", 0, 0, 0),
            ("cy", "still_member", 0, 0, 0),
            ("dee", "joined", 0, 0, 0),
        ],
    )
    owner_changes = dict.fromkeys([5, 6, 7, 8], "red") | {1: "tutor", 2: "tutor"}
    assert changes() == (
        {("ann", "red"), ("ann", "grp_student")},
        {("dee", "grp_student")},
        owner_changes,
    )
    assert names(spark, output, "role_base") == {"bob", "cy", "dee", "tutor", "red"}
    assert read_committed_rows(spark, output, "refused_leaver") == [
        ("cy", "still_member")
    ]
    assert read_committed_rows(spark, output, "rejected_roster_row", "status") == [
        ("bad_full_name",)
    ]
    assert Warehouse(spark, output).version == 1


def test_unauthorized_requests_are_not_applied(spark, warehouse, output):
    table_args = {"object_kind": "table", "schema_name": "red", "object_name": "plan"}
    cases = [
        ("eve", "drop", "ann", {}, "unknown_caller"),
        ("red", "drop", "ann", {}, "cannot_login"),
        ("bob", "drop", "ann", {}, "not_staff"),
        ("root", "grant", "ann", {"target_name": "red"}, "allowed"),
        ("tutor", "grant", "ann", {"target_name": "red"}, "cannot_grant"),
        ("tutor", "drop", "bob", {}, "allowed"),
        ("tutor", "reassign_object", None, table_args, "not_owner"),
        ("tutor", "reassign_in_schema", "RED", {"target_name": "Tutor"}, "allowed"),
        ("tutor", "reassign_in_schema", "red", {"target_name": "ann"}, "not_owner"),
    ]
    warehouse_dir = warehouse(
        role_base=map(user, PEOPLE),
        server_role=[
            *map(account, PEOPLE),
            account("root", True),
            ("red", *[False] * 4, -1),
        ],
        role_edge=[*GRANTS, ("tutor", "staff"), ("staff", "grp_instructor")],
        catalog_object=OBJECTS,
        admin_request=make_requests(
            *(
                (request_type, role, args | {"requested_by": caller})
                for caller, request_type, role, args, _ in cases
            )
        ),
    )
    decisions = sorted(
        authorization.authorize_admin_requests(spark, warehouse_dir, output).collect()
    )
    assert [row.status for row in decisions] == [case[-1] for case in cases]
    assert sorted(
        read_committed_rows(spark, output, "allowed_request", "request_id")
    ) == [(4,), (6,), (8,)]
    assert [row.role_name for row in removal.drop_roles(spark, output).collect()] == [
        "bob"
    ]


@pytest.mark.parametrize(
    ("request_type", "job"),
    [
        ("create", registration.register_group_members),
        ("edit", registration.edit_registry),
        ("grant", grants.grant_edges),
        ("add_to_team", teams.add_to_team),
        ("reassign_in_schema", ownership.reassign_owned_in_schema),
        ("drop", removal.drop_roles),
    ],
)
def test_jobs_are_idempotent_and_record_each_request_once(
    spark, tangle, output, request_type, job
):
    job(spark, tangle, output)
    first_run_state = {
        table: to_multiset(read_committed_rows(spark, output, table))
        for table in STATE_TABLES
    }
    job(spark, tangle, output)
    assert {
        table: to_multiset(read_committed_rows(spark, output, table))
        for table in STATE_TABLES
    } == first_run_state
    processed_ids = [
        row
        for table in ("applied_request", "refused_request")
        for row in read_committed_rows(spark, output, table, "request_id")
    ]
    queued_requests = read_rows(tangle, "admin_request")
    assert_same_rows(
        processed_ids,
        [
            (row["request_id"],)
            for row in queued_requests
            if row["request_type"] == request_type
        ],
    )
