"""Row-by-row Python reference implementation of the Spark jobs' order-dependent rules."""

import re
from collections import defaultdict
from datetime import date, time

from peerlake.functions.clock import DAY_US, to_microseconds
from peerlake.schema import RECORD_TABLES

STATUSES = ("Start", "Success", "Failure", None)
DIRECTIONS = (1, 2, None)


def distinct_in_order(rows: list[dict]) -> list[dict]:
    """Deduplicate and sort rows by their first column, keeping the last row for each key."""
    return [
        row
        for _, row in sorted({next(iter(row.values())): row for row in rows}.items())
    ]


def is_later(first: int | None, second: int | None) -> bool:
    return first is not None and second is not None and first > second


def get_swipe_rejection_reason(
    direction: int | None, time_us: int | None, prior_swipes: list[dict]
) -> str | None:
    is_entry = direction == 1
    if len(prior_swipes) % 2 == is_entry:
        return "sequence"
    opposite_times = [
        row["time_us"]
        for row in prior_swipes
        if row["direction"] == (2 if is_entry else 1)
    ]
    return (
        None
        if all(is_later(time_us, other) for other in opposite_times)
        else "too_early"
    )


def find_rejected_swipes(door_events: list[dict]) -> list[tuple]:
    swipes_by_peer_day = defaultdict(list)
    rejected = []
    for row in distinct_in_order(door_events):
        if row["peer"] is not None and row["direction"] in DIRECTIONS:
            prior_swipes = (
                swipes_by_peer_day[row["peer"], row["event_date"]]
                if row["event_date"]
                else []
            )
            if reason := get_swipe_rejection_reason(
                row["direction"], row["time_us"], prior_swipes
            ):
                rejected.append((row["id"], row["peer"], row["event_date"], reason))
            else:
                prior_swipes.append(row)
    return rejected


class ReferenceModel:
    """In-memory model of the ten record tables."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {
            table: list(map(dict, tables.get(table, []))) for table in RECORD_TABLES
        }
        self.last_ids = {
            table: max((row.get("id", 0) for row in rows), default=0)
            for table, rows in self.tables.items()
        }
        self.deleted: set[tuple[str, str]] = set()
        self.opened: list[tuple] = []
        self._indexes: dict[str, dict[str, dict]] = defaultdict(dict)

    def find(self, table: str, **filters) -> list[dict]:
        """Return the rows matching all equality filters. As in SQL, null never matches."""
        if None in filters.values():
            return []
        column = next(iter(filters))
        if column not in self._indexes[table]:
            index = self._indexes[table][column] = defaultdict(list)
            for row in self.tables[table]:
                index[row[column]].append(row)
        candidates = self._indexes[table][column].get(filters[column], [])
        return [row for row in candidates if filters.items() <= row.items()]

    def put(self, table: str, row: dict) -> None:
        self.tables[table].append(row)
        for column, index in self._indexes[table].items():
            index[row[column]].append(row)

    def insert(self, table: str, *values) -> int:
        self.last_ids[table] += 1
        self.put(
            table,
            dict(zip(RECORD_TABLES[table].columns, (self.last_ids[table], *values))),
        )
        return self.last_ids[table]

    def delete(self, table: str, column: str, value) -> bool:
        rows_to_delete = self.find(table, **{column: value})
        if rows_to_delete:
            self.tables[table] = [
                row for row in self.tables[table] if row[column] != value
            ]
            self._indexes[table].clear()
        for row in rows_to_delete:
            key = row[RECORD_TABLES[table].key]
            self.deleted.add((table, str(key)))
            for child in RECORD_TABLES.values():
                for foreign_key, parent in child.references.items():
                    if parent == table:
                        self.delete(child.name, foreign_key, key)
        return bool(rows_to_delete)

    def credit(self, reviewer: str, reviewed: str) -> None:
        for row in self.find("points_ledger", reviewed=reviewed, reviewer=reviewer):
            if row["points"] is not None:
                row["points"] += 1

    def is_peer(self, *names) -> bool:
        return all(self.find("peers", nickname=name) for name in names)

    def has(self, table: str, check_id: int, status: str) -> bool:
        return bool(self.find(table, check_id=check_id, status=status))

    def passed(self, check_id: int) -> bool:
        return self.has("reviews", check_id, "Success") and (
            self.has("auto_tests", check_id, "Success")
            or not self.has("auto_tests", check_id, "Failure")
        )

    def max_xp(self, check_id: int) -> int | None:
        tasks = self.find("tasks", title=self.find("checks", id=check_id)[0]["task"])
        return tasks[0]["max_xp"] if tasks else None

    def newest(self, table: str, peer: str, task: str, **filters) -> dict | None:
        events = [
            event
            for check in self.find("checks", peer=peer, task=task)
            for event in self.find(table, check_id=check["id"], **filters)
        ]
        return max(events, key=lambda event: event["id"], default=None)

    def apply(self, requests: list[dict], kinds=None) -> list[dict]:
        """Apply requests in order and return each with `outcome`, `on_check` and `new_id`."""
        processed = []
        for request in distinct_in_order(requests):
            if kinds is None or request["kind"] in kinds:
                handler = getattr(
                    self, f"_on_{request['kind']}", lambda **_: "unknown_kind"
                )
                result = handler(**request)
                ids = (None, None) if isinstance(result, str) else result
                outcome = result if isinstance(result, str) else "accepted"
                processed.append(
                    request | {"outcome": outcome, "on_check": ids[0], "new_id": ids[1]}
                )
        return processed

    def _on_review(self, peer, other_peer, task, status, time_us, request_date, **_):
        if status not in STATUSES:
            return "bad_status"
        if status == "Start":
            if not (self.is_peer(peer, other_peer) and self.find("tasks", title=task)):
                return "unknown_name"
            if self.find("checks", peer=peer, task=task, check_date=request_date):
                return "duplicate"
            check_id = self.insert("checks", peer, task, request_date)
            self.credit(other_peer, peer)
        else:
            start = self.newest(
                "reviews", peer, task, reviewer=other_peer, status="Start"
            )
            if not start:
                return "no_start"
            if not is_later(time_us, start["time_us"]):
                return "too_early"
            check_id = start["check_id"]
            review_fields = {
                "reviewer": other_peer,
                "status": status,
                "time_us": time_us,
            }
            if self.find("reviews", check_id=check_id, **review_fields):
                return "duplicate"
        return check_id, self.insert("reviews", check_id, other_peer, status, time_us)

    def _on_auto_test(self, peer, task, status, time_us, **_):
        if status not in STATUSES:
            return "bad_status"
        if task is not None and not re.match("C._", task, re.DOTALL):
            return "wrong_block"
        if status == "Start":
            event = self.newest("reviews", peer, task)
        else:
            event = self.newest("auto_tests", peer, task, status="Start")
        if not event:
            return "no_check"
        if status != "Start" and not is_later(time_us, event["time_us"]):
            return "too_early"
        check_id = event["check_id"]
        if not self.has("reviews", check_id, "Success"):
            return "not_reviewed"
        if self.find("auto_tests", check_id=check_id, status=status, time_us=time_us):
            return "duplicate"
        return check_id, self.insert("auto_tests", check_id, status, time_us)

    def _on_award(self, check_id, xp_amount, **_):
        if not self.find("checks", id=check_id):
            return "unknown_check"
        if not self.passed(check_id):
            return "not_passed"
        if None in (xp_amount, self.max_xp(check_id)) or xp_amount > self.max_xp(
            check_id
        ):
            return "bad_amount"
        if self.find("xp_awards", check_id=check_id, xp_amount=xp_amount):
            return "duplicate"
        return check_id, self.insert("xp_awards", check_id, xp_amount)

    def _on_door(self, peer, request_date, time_us, direction, **_):
        if not self.is_peer(peer):
            return "unknown_peer"
        if direction not in DIRECTIONS:
            return "bad_direction"
        prior_swipes = distinct_in_order(
            self.find("door_events", peer=peer, event_date=request_date)
        )
        if reason := get_swipe_rejection_reason(direction, time_us, prior_swipes):
            return reason
        return None, self.insert("door_events", peer, request_date, time_us, direction)

    def _on_friend(self, peer, other_peer, table="friends", **_):
        if not self.is_peer(peer, other_peer):
            return "unknown_peer"
        return None, self.insert(table, peer, other_peer)

    def _on_recommend(self, peer, other_peer, **_):
        return self._on_friend(peer, other_peer, "recommendations")

    def _on_register(self, seq, peer, birthday, **_):
        if peer is None:
            return "missing_name"
        if self.is_peer(peer):
            return "duplicate"
        existing_peers = [row["nickname"] for row in self.tables["peers"]]
        pairs = [(peer, other) for other in existing_peers] + [
            (other, peer) for other in existing_peers
        ]
        for pair in sorted(pairs):
            self.opened.append((*pair, 0, seq, self.insert("points_ledger", *pair, 0)))
        self.put("peers", {"nickname": peer, "birthday": birthday})
        return None, None

    def _on_delete_peer(self, peer, **_):
        return (
            (None, None) if self.delete("peers", "nickname", peer) else "unknown_peer"
        )

    def _on_delete_task(self, task, **_):
        return (None, None) if self.delete("tasks", "title", task) else "unknown_task"

    def _on_delete_check(self, check_id, **_):
        return (
            (None, None) if self.delete("checks", "id", check_id) else "unknown_check"
        )


def load(
    raw_tables: dict, existing_tables: dict | None = None, incremental: bool = False
) -> dict[str, list[dict]]:
    """Load raw rows that are valid against existing and earlier rows, and return the tables.

    In an `incremental` load, a Start review credits the reviewer a point, and an XP award
    requires its task to have a `max_xp`.
    """
    model = ReferenceModel(existing_tables or {})

    def is_valid(table: str, row: dict) -> bool:
        spec = RECORD_TABLES[table]
        parents = [
            model.find(parent, **{RECORD_TABLES[parent].key: row[column]})
            for column, parent in spec.references.items()
        ]
        if not all(parents) or any(row[column] is None for column in spec.required):
            return False
        if row.get("status") not in STATUSES or row.get("direction") not in DIRECTIONS:
            return False
        if spec.unique and model.find(
            table, **{column: row[column] for column in spec.unique}
        ):
            return False
        if table == "tasks":
            names = [
                name for name in (row["title"], row["parent_task"]) if name is not None
            ]
            return all(
                re.match("(C|CPP|A|DO|SQL)._", name, re.DOTALL) for name in names
            )
        if table == "auto_tests":
            return model.has("reviews", row["check_id"], "Success")
        if table == "xp_awards":
            exceeds_max_xp = is_later(row["xp_amount"], model.max_xp(row["check_id"]))
            missing_max_xp = incremental and model.max_xp(row["check_id"]) is None
            return (
                model.passed(row["check_id"])
                and not exceeds_max_xp
                and not missing_max_xp
            )
        if table == "door_events":
            prior_swipes = model.find(
                table, event_date=row["event_date"], peer=row["peer"]
            )
            return not get_swipe_rejection_reason(
                row["direction"], row["time_us"], distinct_in_order(prior_swipes)
            )
        return True

    for table in RECORD_TABLES:
        for row in distinct_in_order(raw_tables.get(table, [])):
            if is_valid(table, row):
                model.put(table, row)
                if incremental and table == "reviews" and row["status"] == "Start":
                    (check,) = model.find("checks", id=row["check_id"])
                    model.credit(row["reviewer"], check["peer"])
    return model.tables


def format_record(row: dict, delimiter: str = ",") -> str:
    def format_field(column: str, value) -> str:
        if value is None or (column == "time_us" and not 0 <= value < DAY_US):
            return ""
        if column == "time_us":
            seconds, microseconds = divmod(value, 10**6)
            time_text = (
                f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
            )
            return (
                f"{time_text}.{microseconds:06}".rstrip("0")
                if microseconds
                else time_text
            )
        text = str(value)
        if not text or set(text) & set(delimiter + '"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    return delimiter.join(format_field(column, value) for column, value in row.items())


def parse_record(line: dict) -> dict | None:
    """Parse an `import_lines` row into a typed row, or return None if it is malformed."""
    spec = RECORD_TABLES.get(line["target_table"])
    if (
        not spec
        or line["delim"] not in (",", ";", "|", "\t")
        or line["line_text"] is None
    ):
        return None
    try:
        fields = _split_fields(line["line_text"], line["delim"])
        row = {
            column: None if text is None else parse_value(text, column, sql_type)
            for (column, sql_type), text in zip(
                spec.columns.items(), fields, strict=True
            )
        }
    except ValueError:
        return None
    return None if row[spec.key] is None else row


def parse_import_lines(import_lines: list[dict]) -> list[dict]:
    """Return non-header lines sorted by file and line number, each with its parsed `row`."""
    lines = sorted(import_lines, key=lambda line: (line["file_name"], line["line_no"]))
    return [line | {"row": parse_record(line)} for line in lines if line["line_no"] > 1]


def _split_fields(text: str, delimiter: str) -> list[str | None]:
    tokens, fields = text.split(delimiter), []
    while tokens:
        field = tokens.pop(0)
        while field.count('"') % 2 and tokens:
            field += delimiter + tokens.pop(0)
        if '"' not in field:
            fields.append(field or None)
        elif len(field) > 1 and field[0] == field[-1] == '"' not in field[1:-1].replace(
            '""', ""
        ):
            fields.append(field[1:-1].replace('""', '"'))
        else:
            raise ValueError(field)
    return fields


def parse_value(text: str, column: str, sql_type: str):
    if sql_type == "string":
        return text
    if column == "time_us":
        if re.fullmatch(r"(?!24)\d\d:\d\d(:\d\d(\.\d{1,6})?)?", text, re.ASCII):
            return to_microseconds(time.fromisoformat(text))
    elif sql_type == "date":
        if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
            return date.fromisoformat(text)
    elif re.fullmatch(r"-?\d+", text, re.ASCII):
        limit = 2**31 if sql_type == "int" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    raise ValueError(text)
