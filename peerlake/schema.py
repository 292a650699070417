"""Schemas, keys and integrity constraints of the programme's tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

START = "Start"
SUCCESS = "Success"
FAILURE = "Failure"
VERDICTS = (SUCCESS, FAILURE)
STATUSES = (START, SUCCESS, FAILURE)

ENTRY, EXIT = 1, 2
DIRECTIONS = (ENTRY, EXIT)

# Curriculum blocks. A task's title is prefixed with the name of its block.
BLOCKS = ("A", "C", "CPP", "DO", "SQL")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and declarative constraints.

    Attributes:
        columns: SQL types by column name, in file order. The first column is the primary key.
        required: Non-nullable columns other than the primary key.
        references: The referenced table for each foreign key column.
        unique: Columns that form a composite unique constraint.
        allowed: The allowed non-null values for each enum column.
        resent: Whether producers retry, so exact duplicates are expected and are deduplicated.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    allowed: Mapping[str, tuple] = field(default_factory=dict)
    resent: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


PEERS = TableSpec("peers", {"nickname": "string", "birthday": "date"})
TASKS = TableSpec(
    "tasks", {"title": "string", "parent_task": "string", "max_xp": "bigint"}
)
CHECKS = TableSpec(
    "checks",
    {"id": "bigint", "peer": "string", "task": "string", "check_date": "date"},
    required=("peer", "task"),
    references={"peer": "peers", "task": "tasks"},
    unique=("peer", "task", "check_date"),
)
REVIEWS = TableSpec(
    "reviews",
    {
        "id": "bigint",
        "check_id": "bigint",
        "reviewer": "string",
        "status": "string",
        "time_us": "bigint",
    },
    required=("check_id", "reviewer"),
    references={"check_id": "checks", "reviewer": "peers"},
    unique=("check_id", "reviewer", "status", "time_us"),
    allowed={"status": STATUSES},
    resent=True,
)
AUTO_TESTS = TableSpec(
    "auto_tests",
    {"id": "bigint", "check_id": "bigint", "status": "string", "time_us": "bigint"},
    required=("check_id",),
    references={"check_id": "checks"},
    unique=("check_id", "status", "time_us"),
    allowed={"status": STATUSES},
    resent=True,
)
POINTS_LEDGER = TableSpec(
    "points_ledger",
    {"id": "bigint", "reviewer": "string", "reviewed": "string", "points": "bigint"},
    required=("reviewer", "reviewed"),
    references={"reviewer": "peers", "reviewed": "peers"},
)
FRIENDS = TableSpec(
    "friends",
    {"id": "bigint", "peer1": "string", "peer2": "string"},
    required=("peer1", "peer2"),
    references={"peer1": "peers", "peer2": "peers"},
)
RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"id": "bigint", "peer": "string", "recommended_peer": "string"},
    required=("peer", "recommended_peer"),
    references={"peer": "peers", "recommended_peer": "peers"},
)
XP_AWARDS = TableSpec(
    "xp_awards",
    {"id": "bigint", "check_id": "bigint", "xp_amount": "bigint"},
    required=("check_id", "xp_amount"),
    references={"check_id": "checks"},
    unique=("check_id", "xp_amount"),
)
DOOR_EVENTS = TableSpec(
    "door_events",
    {
        "id": "bigint",
        "peer": "string",
        "event_date": "date",
        "time_us": "bigint",
        "direction": "int",
    },
    required=("peer",),
    references={"peer": "peers"},
    allowed={"direction": DIRECTIONS},
    resent=True,
)

WRITE_REQUESTS = TableSpec(
    "write_requests",
    {
        "seq": "bigint",
        "kind": "string",
        "request_date": "date",
        "peer": "string",
        "other_peer": "string",
        "task": "string",
        "status": "string",
        "time_us": "bigint",
        "direction": "int",
        "check_id": "bigint",
        "xp_amount": "bigint",
        "birthday": "date",
    },
    resent=True,
)
IMPORT_LINES = TableSpec(
    "import_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "target_table": "string",
        "delim": "string",
        "line_text": "string",
    },
)
CORRECTION_REQUESTS = replace(WRITE_REQUESTS, name="correction_requests")
FOLLOWUP_LINES = replace(IMPORT_LINES, name="followup_lines")
DELETE_CONDITIONS = TableSpec(
    "delete_conditions",
    {
        "rule_id": "bigint",
        "target_table": "string",
        "column_name": "string",
        "op": "string",
        "operands": "array<string>",
    },
)

# Record tables in load order: every table comes after the tables it references.
RECORD_TABLES = {
    spec.name: spec
    for spec in (
        PEERS,
        TASKS,
        CHECKS,
        REVIEWS,
        AUTO_TESTS,
        POINTS_LEDGER,
        FRIENDS,
        RECOMMENDATIONS,
        XP_AWARDS,
        DOOR_EVENTS,
    )
}
TABLES_WITH_IDS = tuple(
    table for table, spec in RECORD_TABLES.items() if spec.key == "id"
)
INBOX_TABLES = {
    spec.name: spec
    for spec in (
        WRITE_REQUESTS,
        CORRECTION_REQUESTS,
        IMPORT_LINES,
        FOLLOWUP_LINES,
        DELETE_CONDITIONS,
    )
}
ALL_TABLES = RECORD_TABLES | INBOX_TABLES
