"""Tests for file import, ingestion and export. The malformed records are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest

from peerlake import Store
from peerlake.functions.clock import DAY_US
from peerlake.plans import exporting
from peerlake.plans.exporting import list_exports, export_csv, export_dataset
from peerlake.plans.importing import import_csv, import_door_files, import_file
from peerlake.plans.ingesting import (
    bootstrap_from_files,
    merge_file,
    merge_followup_files,
    merge_imports,
)
from peerlake.schema import DOOR_EVENTS, RECORD_TABLES
from peerlake.session import session_settings
from peerlake.sources import delimited
from tests.row_by_row import format_record, load, parse_import_lines
from tests.support import (
    Stop,
    assert_same_rows,
    assert_store_matches,
    get_query_plan,
    stopping_after_folders,
    to_tuples,
)


def imported_records(dataset, source_table="import_lines"):
    records = parse_import_lines(dataset.rows(source_table))
    rejected_files = {
        record["file_name"] for record in records if record["row"] is None
    }
    return [record for record in records if record["file_name"] not in rejected_files]


def to_exported_rows(rows):
    null_time = {"time_us": None}
    return [
        row if 0 <= (row.get("time_us") or 0) < DAY_US else row | null_time
        for row in rows
    ]


def test_import_csv_is_atomic_per_file_and_idempotent(spark, dataset, target):
    lines = dataset.rows("import_lines")
    counts, bad_lines = Counter(), defaultdict(list)
    for record in parse_import_lines(lines):
        counts[record["file_name"]] += 1
        if record["row"] is None:
            bad_lines[record["file_name"]].append(record["line_no"])
    expected = [
        (
            name,
            counts[name],
            len(bad_lines[name]),
            min(bad_lines[name], default=None),
            not bad_lines[name],
        )
        for name in {line["file_name"] for line in lines}
    ]
    for _ in range(2):
        assert_same_rows(import_csv(spark, dataset.path, target), expected)

    staged = {f"staged_{table}": [] for table in RECORD_TABLES}
    for record in imported_records(dataset):
        row = (*record["row"].values(), record["file_name"], record["line_no"])
        staged[f"staged_{record['target_table']}"].append(row)
    assert_store_matches(spark, target, staged)
    quarantined_df = (
        Store(spark, target).read("bad_records").select("file_name", "line_no")
    )
    assert_same_rows(
        quarantined_df,
        [(name, line_no) for name in bad_lines for line_no in bad_lines[name]],
    )
    rejected_lines = [line for line in lines if bad_lines[line["file_name"]]]
    assert_store_matches(spark, target, {"refused_lines": rejected_lines})


def test_import_door_files_appends_new_events_idempotently(spark, dataset, target):
    events = dataset.rows("door_events")
    seen_ids = {row["id"] for row in events}
    expected = []
    for record in parse_import_lines(dataset.rows("import_lines")):
        if record["target_table"] == "door_events":
            row = record["row"]
            if row is None or row["peer"] is None:
                outcome, row = "malformed", dict.fromkeys(DOOR_EVENTS.columns)
            elif row["id"] in seen_ids:
                outcome = "duplicate_key"
            else:
                outcome = "new"
                seen_ids.add(row["id"])
                events.append(row)
            expected.append(
                (record["file_name"], record["line_no"], outcome, *row.values())
            )
    for _ in range(2):
        assert_same_rows(import_door_files(spark, dataset.path, target), expected)
    assert_store_matches(spark, target, {"door_events": events})


def test_import_file_numbers_records_across_splits_and_line_breaks(
    spark, tmp_path, target, as_if_large
):
    peers = [
        (f'p{n}\n"x"\r\n\n' if n % 3 == 0 else f"p{n}", date(2000, 1, 1))
        for n in range(300)
    ]
    records = [
        format_record({"nickname": name, "birthday": day}, ";") for name, day in peers
    ]
    path = tmp_path / "roster.csv"
    path.write_bytes("\r\n".join(["nickname;birthday", *records, ""]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        summary_df = import_file(spark, str(path), "peers", target, ";")
    assert to_tuples(summary_df.drop("file_name")) == [(300, 0, None, True)]
    staged_df = Store(spark, target).read("staged_peers").drop("file_name")
    assert_same_rows(
        staged_df, [(*peer, line_no) for line_no, peer in enumerate(peers, start=2)]
    )


def test_file_with_unclosed_quote_is_rejected_until_fixed(spark, tmp_path, target):
    path = tmp_path / "roster.csv"
    lines = ["header", "ann,", '"bo,', *["cy,"] * 40]
    path.write_text("\n".join(lines))
    summary_df = import_file(spark, str(path), "peers", target)
    assert to_tuples(summary_df.drop("file_name")) == [(42, 1, 3, False)]
    rejected_df = (
        Store(spark, target).read("refused_lines").select("line_no", "line_text")
    )
    assert_same_rows(rejected_df, enumerate(lines, start=1))

    path.write_text("header\nann,\nbo,\n")
    summary_df = import_file(spark, str(path), "peers", target)
    assert to_tuples(summary_df.drop("file_name")) == [(2, 0, None, True)]
    assert Store(spark, target).read("staged_peers").count() == 2
    assert_store_matches(spark, target, {"bad_records": [], "refused_lines": []})


def test_lines_are_merged_only_into_valid_multiline_records(
    spark, tmp_path, as_if_large
):
    single_line = [
        'b"o,',
        "ann,",
        '"never closed,',
        "cy,",
        '"di",',
        '"closed',
        'but",no date',
        'e",',
    ]
    multiline = ['"f\n""\ng",', '"\n",', '"\n",', '",\n\n,",2000-01-01']
    records = ["header", *(single_line + multiline) * 5]
    path = tmp_path / "roster.csv"
    path.write_text("\n".join(records))
    lines_df = delimited.read_import_lines(spark, str(path), "peers", ",")
    assert_same_rows(
        lines_df.select("line_no", "line_text"), enumerate(records, start=1)
    )


def test_export_csv_returns_the_written_records(spark, dataset):
    expected = [(row["id"], format_record(row)) for row in dataset.rows("door_events")]
    assert_same_rows(export_csv(spark, dataset.path), expected)


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_export_round_trips_arbitrary_text(spark, make_dataset, target, delimiter):
    rng = random.Random(2)
    symbols = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\t",
        "é",
        "🦉",
        "\0",
        "\ufeff",
        "'",
    ]
    names = {"".join(rng.choices(symbols, k=rng.randrange(5))) for _ in range(3000)}
    source = make_dataset(peers=[(name, None) for name in names])
    written_df = export_csv(spark, source.path, target, "peers", delimiter)
    rows = source.rows("peers")
    assert_same_rows(
        written_df, [(row["nickname"], format_record(row, delimiter)) for row in rows]
    )
    assert_same_rows(list_exports(spark, target)["peers"].read(spark), rows)


def test_export_profiling_uses_narrow_shuffle_keys_and_size_based_partitions(
    spark, make_dataset, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect

    def capture_plan_and_collect(df):
        plans.append(get_query_plan(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", capture_plan_and_collect)
    monkeypatch.setattr(exporting, "TEXT_BYTES_PER_PARTITION", 1_000, raising=False)
    swipes = [(n, "ann", date(2024, 5, 6), 0, 1) for n in range(1_000, 2_000)]
    original_settings = spark.conf.getAll
    export_dataset(spark, make_dataset(door_events=swipes).path).collect()
    shuffles = re.findall(r"hashpartitioning\((.*?), (\d+)\)", plans[0])
    assert len(shuffles) == plans[0].count("FileScan csv") == len(RECORD_TABLES)
    assert max(len(keys.split(", ")) for keys, _ in shuffles) == 3
    assert min(int(partitions) for _, partitions in shuffles) > 30
    assert spark.conf.getAll == original_settings


def test_export_profile_distinguishes_nulls_and_similar_values(spark, make_dataset):
    # Synthetic edge-case rows.
    swipes = [
        *[(0, "0", date(1970, 1, 1), 0, 0)] * 2,
        (0, "", date(1969, 12, 31), DAY_US, None),
        (None, "0 ", None, -1, None),
        (2**63 - 1, None, None, 1, None),
        (2**63 - 2, None, None, None, -1),
    ]
    source_path = make_dataset(door_events=swipes, peers=[("", None)]).path
    profile_df = export_dataset(spark, source_path)
    assert_same_rows(
        profile_df.where("row_count + null_values + distinct_values > 0").drop(
            "table_name"
        ),
        [
            ("id", 6, 1, 3),
            ("peer", 6, 2, 3),
            ("event_date", 6, 3, 2),
            ("time_us", 6, 3, 2),
            ("direction", 6, 3, 2),
            ("nickname", 1, 0, 1),
            ("birthday", 1, 1, 0),
        ],
    )
    assert profile_df.where("row_count = 0").count() == 29


def test_export_dataset_round_trips_all_tables(spark, dataset, target):
    tables = {
        table: to_exported_rows(rows) for table, rows in dataset.records().items()
    }
    expected_profile = [
        (table, column, len(values), values.count(None), len(set(values) - {None}))
        for table, rows in tables.items()
        for column in RECORD_TABLES[table].columns
        for values in [[row[column] for row in rows]]
    ]
    assert_same_rows(export_dataset(spark, dataset.path, target), expected_profile)
    for table, files in list_exports(spark, target).items():
        assert_same_rows(files.read(spark), tables[table], table)
        part_files = list(Path(files.path.removeprefix("file:")).glob("*.csv"))
        headers = {part.read_bytes().split(b"\n")[0].decode() for part in part_files}
        assert headers == {",".join(RECORD_TABLES[table].columns)}


def test_export_overwrites_previous_output_only_on_success(
    spark, make_dataset, target, monkeypatch
):
    old, new = (make_dataset(peers=[(name, None)] * 3) for name in ("old", "new"))
    monkeypatch.setattr(delimited, "RECORDS_PER_FILE", 2)

    def read_export():
        return to_tuples(spark.read.csv(f"{target}/peers", header=True))

    export_csv(spark, old.path, target, "peers")
    Path(target, "notes.txt").write_text("not ours")
    with stopping_after_folders(monkeypatch, 0), pytest.raises(Stop):
        export_csv(spark, new.path, target, "peers")
    assert read_export() == [("old", None)] * 3
    export_dataset(spark, new.path, target)
    assert read_export() == [("new", None)] * 3
    assert len(list(Path(target, "peers").glob("*.csv"))) == 2
    assert Path(target, "notes.txt").read_text() == "not ours"


def compute_expected_ingestion(
    dataset, existing_tables=None, source_table="import_lines"
):
    incremental, existing_tables = (
        existing_tables is not None,
        existing_tables or defaultdict(list),
    )
    seen_keys = {
        (table, row[0])
        for table, rows in existing_tables.items()
        for row in to_tuples(rows)
    }
    parsed_counts = Counter()
    new_rows = defaultdict(list)
    for record in imported_records(dataset, source_table):
        table, row = record["target_table"], record["row"]
        parsed_counts[table] += 1
        if (key := (table, row[RECORD_TABLES[table].key])) not in seen_keys:
            seen_keys.add(key)
            new_rows[table].append(row)
    tables = load(new_rows, existing_tables, incremental)
    counts = []
    for table, rows in tables.items():
        new_count = len(new_rows[table])
        loaded_count = len(rows) - len(existing_tables[table])
        counts.append(
            (
                table,
                parsed_counts[table],
                parsed_counts[table] - new_count,
                new_count - loaded_count,
                loaded_count,
            )
        )
    return tables, counts


def test_bootstrap_from_files(spark, dataset, target):
    tables, counts = compute_expected_ingestion(dataset)
    assert_same_rows(bootstrap_from_files(spark, dataset.path, target), counts)
    assert_store_matches(spark, target, tables)


def test_bootstrap_loads_every_row_of_its_own_export(spark, awkward, tmp_path, target):
    tables, _ = compute_expected_ingestion(awkward)
    export_path = str(tmp_path / "export")
    bootstrap_from_files(spark, awkward.path, export_folder=export_path)
    counts_df = bootstrap_from_files(spark, export_path, target)
    assert_same_rows(
        counts_df, [(t, len(rows), 0, 0, len(rows)) for t, rows in tables.items()]
    )
    assert_store_matches(spark, target, tables)


def test_bootstrap_finds_files_by_their_table_name(spark, tmp_path, target):
    (tmp_path / "peers.csv").write_text("name|born\nann|\nbo|2001-02-03\n")
    (tmp_path / "friends_2024.csv").write_text("id|a|b\n1|ann|bo\n2|ann|cy\n")
    bootstrap_from_files(spark, str(tmp_path), target, delimiter="|")
    assert_store_matches(spark, target, {"friends": [(1, "ann", "bo")]})


def test_merge_imports_validates_against_existing_rows_and_is_idempotent(
    spark, dataset, target
):
    tables, counts = compute_expected_ingestion(dataset, dataset.records())
    assert_same_rows(merge_imports(spark, dataset.path, target), counts)
    assert_same_rows(
        merge_imports(spark, dataset.path, target), [(t, 0, 0, 0, 0) for t in tables]
    )
    assert_store_matches(spark, target, tables)


def test_followup_files_merge_into_existing_tables(spark, sample, target):
    tables, counts = compute_expected_ingestion(
        sample, sample.records(), "followup_lines"
    )
    assert_same_rows(merge_followup_files(spark, sample.path, target), counts)
    assert_store_matches(spark, target, tables)


def test_merge_imports_updates_ledger_and_requires_max_xp(spark, make_dataset, target):
    records = {
        "peers": ["cy,", "di,"],
        "checks": ["1,ann,C1_x,", "2,cy,C1_x,"],
        "reviews": ["1,1,bo,Start,", "2,1,bo,Success,", "3,2,di,Start,"],
        "xp_awards": ["1,1,10"],
    }
    source = make_dataset(
        peers=[("ann", None), ("bo", None)],
        tasks=[("C1_x", None, None)],
        points_ledger=[(7, "bo", "ann", 4)],
        import_lines=[
            (table, line_no, table, ",", text)
            for table, lines in records.items()
            for line_no, text in enumerate(lines, start=2)
        ],
    )
    for _ in range(2):
        merge_imports(spark, source.path, target, open_ledger=True)
    pairs = "ann cy,bo cy,cy ann,cy bo,ann di,bo di,cy di,di ann,di bo,di cy".split(",")
    new_ledger_rows = [
        (n, *pair.split(), int(pair == "di cy"))
        for n, pair in enumerate(pairs, start=8)
    ]
    assert_store_matches(
        spark,
        target,
        {
            "points_ledger": [(7, "bo", "ann", 5), *new_ledger_rows],
            "rejected_xp_awards": [(1, 1, 10, "no_max_xp")],
        },
    )
