"""Generate random warehouses from low-cardinality values to force key collisions.

The data has many ties, cycles, nulls, blanks and duplicates, and satisfies only each table's own
constraints. All content, including the malformed log records, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from rollbook.sources.schemas import SOURCE_TABLES
from tests.tables import account, make_csv_record

GROUPS = ["grp_student", "grp_instructor", "grp_dbmanager", "grp_team"]
USERS = [
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "zoë",
    "a.b",
    "labkiosk",
    "headtutor",
    "",
    "n" * 63,
    "𝔞",
]
TEAMS = ["red", "Blue", "green", "ｚ"]
UNREGISTERED_ROLES = ["sec_1", "sec_2", "app_admin", "new", "New", "other"]
ROLES = USERS + TEAMS + UNREGISTERED_ROLES
SCHEMAS = [
    "ann",
    "bob",
    "red",
    "Blue",
    "green",
    "public",
    "shared",
    "a.b",
    "new",
    "labkiosk",
]
OBJECTS = ["parcel", "courier", "depot", "b.c", "Parcel"]
SESSION_IDS = [f"67{n:x}.{n}" for n in range(12)] + ["00000000.00000000", " ", "f" * 18]
APPLICATIONS = [None, "", "psql", "Zed", "𝔞pp", "ｚ", "x" * 63, "x" * 64]
MESSAGES = [
    "connection authorized: x",
    "disconnection: y",
    "statement: é",
    "Disconnection",
    None,
]
ROLE_KINDS = [
    "student",
    "student",
    "student",
    "team",
    "instructor",
    "dbmanager",
    "Student",
    None,
]
REQUEST_TYPES = [
    *["create"] * 5,
    *["drop", "add_to_team", "remove_from_team", "reassign_object"] * 2,
    *[
        "edit",
        "revoke",
        "grant",
        "remove_all_from_team",
        "reassign_in_schema",
        "rename",
    ],
]


class RandomTableGenerator(random.Random):
    """Random row generator with one method per source table."""

    def pick(self, *values):
        return self.choice(values)

    def time(self):
        """Return a random timestamp near the end of daylight saving time, with frequent ties."""
        base_time = self.pick(
            datetime(2024, 11, 3, 4),
            datetime(2024, 11, 3, 4),
            datetime(2024, 10, 24, 18),
        )
        return base_time + timedelta(
            minutes=15 * self.randrange(12), microseconds=self.pick(0, 0, 1, 999_500)
        )

    def typed(self, names):
        name = self.choice(names)
        variants = [f'"{name}"'] * 12 + [name] * 6 + [name.upper(), f" {name} "]
        return self.choice(
            [*variants, self.pick(None, '"', "  ", "q" * 64, "GRP_TEAM")]
        )

    def role_base(self):
        for name in self.sample(USERS, 10) + TEAMS + self.sample(GROUPS, 1):
            schema = self.pick(name, name, name, self.choice(SCHEMAS))
            yield name, self.pick("Full", None, " "), name in TEAMS, schema, self.pick(
                None, "x"
            )

    def server_role(self):
        for name in self.sample(ROLES + GROUPS, 23):
            flags = [
                self.random() < probability for probability in (0.1, 0.5, 0.5, 0.7)
            ]
            yield name, *flags, self.pick(-1, -2, 0, 1, 2, 5)

    def role_edge(self):
        for _ in range(9):
            yield self.choice(USERS + UNREGISTERED_ROLES[:2]), "grp_student"
            yield self.choice(USERS), self.choice(TEAMS + UNREGISTERED_ROLES[:2])
        for _ in range(14):
            yield self.choice(ROLES + GROUPS[2:]), self.choice(ROLES + GROUPS + GROUPS)
        yield from [
            ("sec_1", "sec_2"),
            ("sec_2", "sec_1"),
            ("sec_2", "sec_1"),
            ("cy", "cy"),
        ]

    def catalog_object(self):
        for object_id in range(-5, 115):
            kind = self.choice("rrrvvppppiStmcfnI")
            schema = self.choice(SCHEMAS)
            dependencies = [
                {
                    "schema_name": self.choice([*SCHEMAS, None]),
                    "object_name": self.choice(OBJECTS),
                }
                for _ in range(self.pick(0, 0, 0, 1, 2))
            ]
            yield (
                object_id,
                schema,
                schema if kind == "n" else self.choice(OBJECTS),
                kind,
                self.choice(USERS[:5] * 3 + ROLES + GROUPS),
                self.pick("", "", "int", None),
                (
                    self.randrange(-5, 125)
                    if kind in "it" or self.random() < 0.1
                    else None
                ),
                self.pick(dependencies, dependencies, None, [*dependencies, None]),
            )

    def catalog_column(self):
        column_names = ["id", "ID", "weight", "label", "Total Due"]
        keys = {
            (self.choice(SCHEMAS), self.choice(OBJECTS), self.choice(column_names))
            for _ in range(120)
        }
        for key in sorted(keys):
            yield *key, self.randrange(5), self.pick("text", "varchar", ""), self.pick(
                None, 0, 30
            )

    def admin_request(self):
        for request_id in self.sample(range(-400, 70_000, 7), 160):
            request_type = self.choice(REQUEST_TYPES)
            is_team_request = "team" in request_type
            needs_schema = request_type.startswith("reassign") or self.random() < 0.35
            yield (
                request_id,
                self.time(),
                self.pick("headtutor", "headtutor", "Ann", "nobody"),
                request_type,
                self.choice(ROLE_KINDS),
                self.typed(
                    USERS
                    if is_team_request
                    else [*ROLES, "new", "New", "fresh", "shared"]
                ),
                self.typed(
                    TEAMS * 4 + USERS[:2] if is_team_request else ROLES + GROUPS
                ),
                self.pick("A B", " A ", "C", "D", "", None),
                self.typed([*SCHEMAS, "fresh", "spare"]) if needs_schema else None,
                self.pick(None, "", "note"),
                self.pick(None, False, False, True),
                self.pick(None, True, False),
                self.pick(
                    None, "assign", " XFER", "as-is", "drop", "Drop-C ", "", "keep"
                ),
                self.pick(
                    "table",
                    "Table ",
                    "VIEW",
                    "function",
                    "function",
                    "index",
                    "foreign table",
                    "x",
                    None,
                ),
                self.typed(OBJECTS),
                self.pick("", "", "int", None),
            )

    def roster(self):
        for row_id in self.sample(range(-9, 99), 50):
            name = self.choice(
                [*ROLES, *GROUPS[:1], "fresh", "blue", "shared", "q" * 64]
            )
            email = self.pick(
                f"{name}@x.example", f" {name.upper()}@x@y ", f"{name} @x", name, None
            )
            name_parts = [self.pick("Ab", " C d ", "", " ", None) for _ in range(3)]
            yield row_id, "a.csv", *name_parts, self.pick("007", None), *[
                None
            ] * 7, email

    def connection_activity(self):
        for _ in range(130):
            session_ids = [f"66{n}" for n in range(8)] + self.sample(SESSION_IDS, 1)
            yield (
                self.choice(USERS[:4] + ["labkiosk", "gone"]),
                self.time(),
                self.choice("CCCCDDDx"),
                self.choice(session_ids),
                self.choice(APPLICATIONS),
            )

    def ddl_activity(self):
        edge_case_names = [
            "N/A",
            "bare",
            ".x",
            '"a.b".t',
            '"red"x.t',
            '"open.t',
            '"Blue"."x.y"',
        ]
        for _ in range(200):
            yield (
                self.choice(USERS + ["gone"]),
                self.time(),
                self.pick(
                    "CREATE TABLE",
                    "ALTER TABLE",
                    "ALTER TABLE",
                    "DROP TABLE",
                    "DROP VIEW",
                    " ",
                ),
                self.pick(
                    f"{self.choice(SCHEMAS)}.t", "red.t", self.choice(edge_case_names)
                ),
                self.pick("660", "661", self.choice(SESSION_IDS)),
            )

    def ddl_trigger_event(self):
        session_start_times = [
            datetime(1969, 12, 31, 23, 59, 58, 500),
            datetime(1970, 1, 1),
            datetime(2024, 10, 6, 2, 15),
        ]
        for _ in range(50):
            statement = (
                self.randrange(20),
                self.time(),
                self.choice(USERS + ["gone", "red"]),
            )
            session = self.choice(session_start_times), self.pick(0, 255, -3)
            tag = self.pick(
                "CREATE TABLE", "DROP SCHEMA", "drop owned", "DROP SCHEMA ", " "
            )
            for _ in range(self.randrange(1, 6)):
                trigger_event = self.pick(
                    "ddl_command_start", "sql_drop", "ddl_command_end", "other"
                )
                name = self.pick("a.t", "B.t", "𝔞", "ｚ", " ", None)
                yield statement[0], trigger_event, *statement[1:], *session, tag, name

    def server_log(self):
        session_ids = SESSION_IDS + [f"68{n}" for n in range(50)]
        for session_id, line_number in sorted(
            {(self.choice(session_ids), self.randrange(-1, 9)) for _ in range(480)}
        ):
            line = {
                "log_time": self.time() + timedelta(hours=self.pick(0, 0, 2, 4)),
                "user_name": self.choice(
                    USERS[:4] + ["labkiosk", "", "gone", "red", None]
                ),
                "database_name": self.pick(*["main"] * 8, "Main", None),
                "process_id": self.pick(7, 2**40, None),
                "connection_from": self.pick(
                    "10.0.0.1:5", "::1:77", "[local]", "host:", "a:1\n", None
                ),
                "session_id": session_id,
                "session_line_num": line_number,
                "session_start_time": self.pick(self.time(), None),
                "error_severity": self.pick(
                    "LOG", "LOG", "LOG", "FATAL", "FATAL", "ERROR", None
                ),
                "sql_state_code": self.pick(
                    "28P01", "28P01", "53300", "57014", "28000", "3D000", "x", None
                ),
                "message": self.choice(MESSAGES + MESSAGES[:1]),
                "hint": self.pick(None, "é"),
                "query_text": self.pick(None, None, None, "", "SELECT"),
                "application_name": self.choice(APPLICATIONS),
                "file_date": date(2024, 11, self.randrange(1, 7)),
            }
            yield from [line] * self.pick(1, 1, 1, 2)

    def log_record(self):
        malformed_fields = [
            {"process_id": '""'},
            {"process_id": "2147483648"},
            {"query_pos": " 1"},
            {"transaction_id": "1.0"},
            {"session_id": ""},
            {"hint": 'a"b'},
            {"hint": '"a"b'},
            {"hint": "a,b"},
            {"log_time": "2024-02-30 01:00:00 EST"},
            {"session_start_time": "2024-11-03 01:00:00 PST"},
        ]
        for record_id in range(160):
            day = self.pick(
                "10.24",
                "11.02",
                "11.03",
                "11.03",
                "11.04",
                "11.05",
                "11.06",
                "11.24",
                "11.25",
            )
            timestamp = f"2024-11-0{self.pick(3, 3, 4, 6)} 0{self.randrange(4)}:30:00"
            timestamp += self.pick("", ".250")
            fields = {
                "log_time": self.pick(
                    *[f"{timestamp} {zone}" for zone in ("EST", "EDT", "UTC")] * 3, ""
                ),
                "user_name": self.pick("ann", '"bob"', '"zoë"', '""', "", "red"),
                "database_name": self.pick("main", '"main"', "main", "Main"),
                "process_id": self.pick("+7", '"-0"', "", "0" * 25 + "1"),
                "session_id": self.pick(*SESSION_IDS, '""'),
                "session_line_num": str(
                    self.randrange(3) if day == "11.06" else record_id
                ),
                "message": self.pick(
                    '"connection authorized"', "disconnection", '"a ""b"",\r\nc\\"'
                ),
                "detail": self.pick("", " a\\ ", '""""', '"\n"', '"#"', "\\N", "null"),
                "application_name": self.pick("", '""', "psql", " ", "x" * 64),
            }
            if day == "11.05":
                fields |= self.choice(malformed_fields)
            yield record_id, f"postgresql-{day}.csv{self.pick(*[''] * 20, '.bak')}", make_csv_record(
                **fields
            )

    def object_grant(self):
        grantees = [*USERS, *TEAMS, "PUBLIC", "PUBLIC", "grp_student", "nobody"]
        for _ in range(150):
            privilege = self.pick("SELECT", "SELECT", "USAGE", "ALL", "INSERT")
            yield self.randrange(-5, 150), self.choice(grantees), privilege, self.pick(
                "ann", None
            )


def generate_random_tables(seed):
    generator = RandomTableGenerator(seed)
    tables = {table: list(getattr(generator, table)()) for table in SOURCE_TABLES}
    # End-of-term processing is rejected unless the instructor taking ownership has a server role.
    if all(name != "headtutor" for name, *_ in tables["server_role"]):
        tables["server_role"].append(account("headtutor"))
    return tables
