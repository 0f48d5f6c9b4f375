"""Pure-Python reference implementation that applies admin requests sequentially.

It is a test oracle that shares no code with the library and is far too slow for production use.
"""

from tests.tables import read_rows

ROLE_KINDS = ("student", "instructor", "dbmanager", "team")
GROUPS = {f"grp_{kind}" for kind in ROLE_KINDS}
KIND_CODES = {
    "TABLE": "r",
    "SEQUENCE": "S",
    "VIEW": "v",
    "MATERIALIZED VIEW": "m",
    "TYPE": "c",
    "FUNCTION": "p",
}


def fold(name):
    if name is not None and len(name) >= 2 and name[0] == name[-1] == '"':
        return name[1:-1]
    return name and name.lower()


def trim(text):
    return text and text.strip(" ")


def otherwise(value, default):
    return default if value is None else value


def provided_by(row):
    dependency_keys = {row["object_id"]}
    if row["kind_code"] == "n":
        dependency_keys.add(row["schema_name"])
    elif row["kind_code"] != "p":
        dependency_keys.add((row["schema_name"], row["object_name"]))
    return dependency_keys


def get_dependencies(row):
    entries = (entry for entry in row["depends_on"] or [] if entry)
    relations = ((entry["schema_name"], entry["object_name"]) for entry in entries)
    return {row["schema_name"], row["parent_id"], *relations}


class ReferenceServer:
    """In-memory registry, server roles, grants and catalog, with a handler per request type."""

    def __init__(self, data_dir):
        self.registry = {
            row["role_name"]: row for row in read_rows(data_dir, "role_base")
        }
        self.accounts = {
            row["role_name"]: row for row in read_rows(data_dir, "server_role")
        }
        self.objects = read_rows(data_dir, "catalog_object")
        self.grants = {}
        for row in read_rows(data_dir, "role_edge"):
            self.direct(row["member_name"]).add(row["granted_name"])

    def apply(self, requests):
        """Apply the requests in request_id order and return their statuses keyed by ID."""
        statuses = {}
        for request in sorted(requests, key=lambda request: request["request_id"]):
            handler = getattr(
                self, f"do_{request['request_type']}", lambda _: "unknown_type"
            )
            statuses[request["request_id"]] = handler(request)
        return statuses

    def direct(self, member):
        return self.grants.setdefault(member, set())

    def held(self, member, without=None):
        reachable, stack = set(), [member]
        while stack:
            role = stack.pop()
            unvisited = (
                self.direct(role) - reachable - ({without} if role == member else set())
            )
            reachable |= unvisited
            stack.extend(unvisited)
        return reachable

    def is_team(self, name):
        return name in self.registry and self.registry[name]["is_team"]

    def is_student(self, name):
        return (
            name in self.registry
            and not self.is_team(name)
            and "grp_student" in self.held(name)
        )

    def find(self, **filters):
        return [row for row in self.objects if filters.items() <= row.items()]

    def move(self, rows, new_owner):
        ids = {row["object_id"] for row in rows}
        for row in self.objects:
            if row["object_id"] in ids or row["parent_id"] in ids:
                row["owner_name"] = new_owner

    def move_holding(self, schema, owner, new_owner):
        owned_objects = self.find(schema_name=schema, owner_name=owner)
        function_names = {
            row["object_name"] for row in owned_objects if row["kind_code"] == "p"
        }
        schema_functions = self.find(schema_name=schema, kind_code="p")
        self.move(
            [row for row in owned_objects if row["kind_code"] in set("rSvmc")]
            + [row for row in schema_functions if row["object_name"] in function_names],
            new_owner,
        )

    def has_foreign_table(self, schema, owner):
        return bool(self.find(schema_name=schema, owner_name=owner, kind_code="f"))

    def left_without(self, owner):
        to_drop = self.find(owner_name=owner)
        remaining = [row for row in self.objects if row["owner_name"] != owner]
        while to_drop:
            dropped_keys = set().union(*map(provided_by, to_drop))
            to_drop = [row for row in remaining if get_dependencies(row) & dropped_keys]
            remaining = [
                row for row in remaining if not get_dependencies(row) & dropped_keys
            ]
        return remaining

    def do_create(self, request):
        name = fold(trim(request["role_name"]))
        kind = request["role_kind"]
        schema = otherwise(fold(trim(request["schema_name"])), name)
        existing = self.registry.get(name)
        is_team = kind == "team"
        if kind not in ROLE_KINDS:
            return "bad_kind"
        if not trim(name) or len(name) > 63 or name in GROUPS:
            return "bad_name"
        if not is_team and not trim(request["full_name"]):
            return "bad_full_name"
        if not trim(schema) or len(schema) > 63:
            return "bad_schema"
        if existing and existing["is_team"] != is_team:
            return "kind_change"
        if existing and existing["schema_name"] != schema:
            return "schema_change"
        owners = {
            row["owner_name"] for row in self.find(schema_name=schema, kind_code="n")
        }
        if owners - {name}:
            return "schema_taken"
        if not existing and name.lower() in map(str.lower, self.registry):
            return "name_clash"
        self.registry[name] = {
            "role_name": name,
            "full_name": trim(request["full_name"]),
            "is_team": is_team,
            "schema_name": schema,
            "extra_info": request["extra_info"],
        }
        self.open_account(name, kind)
        if not owners:
            self.make_schema(schema, name, ("made by", request["request_id"]))
        if f"grp_{kind}" not in self.held(name):
            self.direct(name).add(f"grp_{kind}")
        return "updated" if existing else "created"

    def open_account(self, name, kind):
        privileges = ("is_superuser", "can_create_role", "can_create_db", "can_login")
        default_account = {
            "role_name": name,
            **dict.fromkeys(privileges, False),
            "connection_limit": -1,
        }
        account = self.accounts.setdefault(name, default_account)
        account["can_login"] |= kind != "team"
        if kind == "student":
            account["connection_limit"] = 5

    def make_schema(self, schema, owner, object_id):
        self.objects.append(
            {
                "object_id": object_id,
                "schema_name": schema,
                "object_name": schema,
                "kind_code": "n",
                "owner_name": owner,
                **dict.fromkeys(("arg_types", "parent_id", "depends_on")),
            }
        )

    def do_edit(self, request):
        record = self.registry.get(fold(request["role_name"]))
        if not record:
            return "not_known"
        if request["schema_name"] is not None:
            return "schema_edit"
        if not record["is_team"] and trim(request["full_name"]) == "":
            return "bad_full_name"
        for field in ("full_name", "extra_info"):
            record[field] = otherwise(request[field], record[field])
        return "edited"

    def do_revoke(self, request):
        name = fold(request["role_name"])
        group = f"grp_{request['role_kind']}"
        if group not in GROUPS:
            return "bad_group"
        if name not in self.accounts:
            return "not_defined"
        if name not in self.registry:
            return "not_known"
        if group not in self.held(name):
            return "not_member"
        if group not in self.direct(name):
            return "unchanged"
        self.direct(name).remove(group)
        return "revoked"

    def do_grant(self, request):
        member = fold(request["role_name"])
        role = fold(request["target_name"])
        if member not in self.accounts or role not in self.accounts:
            return "not_defined"
        if member == role or role in self.held(member):
            return "already_member"
        if member in self.held(role):
            return "cycle"
        self.direct(member).add(role)
        return "granted"

    def do_drop(self, request):
        name = fold(request["role_name"])
        group = (
            f"grp_{request['role_kind']}"
            if request["role_kind"] in ROLE_KINDS
            else None
        )
        disposition = (
            trim(otherwise(request["disposition"], "assign")).lower().replace("-", "_")
        )
        new_owner = otherwise(
            fold(trim(request["target_name"])), request["requested_by"]
        )
        if name not in self.registry:
            return "not_known"
        if name not in self.accounts:
            del self.registry[name]
            return "unrecorded"
        if request["ok_if_member"] is False and self.held(name, without=group) & GROUPS:
            return "still_member"
        if disposition not in ("as_is", "drop", "drop_c", "assign", "xfer"):
            return "bad_disposition"
        if disposition in ("as_is", "drop") and request["drop_from_server"]:
            return "needs_server_role"
        if disposition in ("assign", "xfer"):
            if new_owner in {*GROUPS, "app_admin"} or new_owner not in self.accounts:
                return "bad_owner"
            for row in self.find(owner_name=name):
                row["owner_name"] = new_owner
        elif disposition != "as_is":
            remaining = self.left_without(name)
            if disposition == "drop" and len(self.objects) - len(remaining) > len(
                self.find(owner_name=name)
            ):
                return "has_dependents"
            self.objects = remaining
        del self.registry[name]
        self.direct(name).discard(group)
        if request["drop_from_server"]:
            del self.accounts[name], self.grants[name]
            for roles in self.grants.values():
                roles.discard(name)
        return "dropped"

    def team_fault(self, student, team):
        if not self.is_student(student):
            return "not_student"
        return None if self.is_team(team) else "not_team"

    def do_add_to_team(self, request):
        student = fold(request["role_name"])
        team = fold(request["target_name"])
        if error := self.team_fault(student, team):
            return error
        if team in self.held(student):
            return "already_member"
        self.direct(student).add(team)
        return "added"

    def leave(self, student, team):
        status = "removed" if team in self.direct(student) else "inherited"
        self.direct(student).discard(team)
        self.move_holding(self.registry[team]["schema_name"], student, team)
        return status

    def do_remove_from_team(self, request):
        student = fold(request["role_name"])
        team = fold(request["target_name"])
        if error := self.team_fault(student, team):
            return error
        if team not in self.held(student):
            return "not_member"
        if self.has_foreign_table(self.registry[team]["schema_name"], student):
            return "foreign_table"
        return self.leave(student, team)

    def do_remove_all_from_team(self, request):
        team = fold(request["target_name"])
        if not self.is_team(team):
            return "not_team"
        students = [
            n for n in self.registry if team in self.held(n) and self.is_student(n)
        ]
        if any(
            self.has_foreign_table(self.registry[team]["schema_name"], n)
            for n in students
        ):
            return "blocked"
        for student in students:
            self.leave(student, team)
        return "emptied"

    def do_reassign_object(self, request):
        kind = request["object_kind"] and trim(request["object_kind"]).upper()
        new_owner = otherwise(fold(request["target_name"]), request["requested_by"])
        if kind in (None, "INDEX", "TOAST"):
            return "skipped"
        if kind not in KIND_CODES:
            return "unsupported" if kind == "FOREIGN TABLE" else "bad_kind"
        schema = fold(request["schema_name"])
        name = fold(request["object_name"])
        matches = self.find(
            object_name=name, schema_name=schema, kind_code=KIND_CODES[kind]
        )
        if kind == "FUNCTION":
            arg_types = request["arg_types"]
            matches = [
                row
                for row in matches
                if arg_types is not None and row["arg_types"] == arg_types
            ]
        if not matches:
            return "no_object"
        if new_owner not in self.accounts:
            return "bad_owner"
        self.move([min(matches, key=lambda row: row["object_id"])], new_owner)
        return "moved"

    def do_reassign_in_schema(self, request):
        schema = fold(request["schema_name"])
        owner = fold(request["role_name"])
        new_owner = otherwise(fold(request["target_name"]), request["requested_by"])
        if new_owner not in self.accounts:
            return "bad_owner"
        if self.has_foreign_table(schema, owner):
            return "foreign_table"
        self.move_holding(schema, owner, new_owner)
        return "moved"
