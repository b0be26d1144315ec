"""Verify that CSV exports round-trip and that loads map columns by header name."""

import csv
from pathlib import Path
from unittest import mock

import pytest

from promptaudit.operators.running import with_running
from promptaudit.sources import csv_records
from promptaudit.sources.csv_files import read_csv, read_csv_lines
from promptaudit.sources.csv_lines import INCOMPLETE_FILES, REJECTED_LINES
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    CSV_LINES,
    DEPARTMENTS,
    PII_EVENTS,
    STAR_TABLES,
    USERS,
)
from promptaudit.sources.store import read_table
from promptaudit.star.csv_export import export_star_csv
from promptaudit.star.csv_load import (
    REJECTED_RECORDS,
    load_star_csv,
    read_exported_table,
)
from promptaudit.star.csv_restore import restore_star_csv
from tests.building import (
    department,
    event,
    finding,
    settings,
    read_stored_rows,
    user,
    write_tables,
)
from tests.comparing import assert_same_rows

SMALL_STAR = {DEPARTMENTS: [department(1)], USERS: [user(1)], AUDIT_EVENTS: [event(1)]}


def expected_column_profile(table, rows):
    for position, (name, data_type) in enumerate(table.columns.items(), 1):
        non_empty = [row[name] for row in rows if row[name] not in (None, "")]
        char_count = sum(map(len, non_empty)) if data_type == "string" else None
        empty_count = len(rows) - len(non_empty)
        yield table.name, name, position, len(rows), empty_count, len(
            set(non_empty)
        ), char_count


def test_export_round_trips(spark, any_dir, tmp_path):
    profile_df = export_star_csv(spark, any_dir, str(tmp_path))
    expected_profile = []
    for table in STAR_TABLES:
        rows = read_stored_rows(any_dir, table)
        expected_rows = [
            [None if value == "" else value for value in row.values()] for row in rows
        ]
        assert_same_rows(read_csv(spark, str(tmp_path), table), expected_rows)
        expected_profile += expected_column_profile(table, rows)
    assert_same_rows(profile_df, expected_profile)


def test_export_quoting_is_compatible_with_python_csv_reader(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        export_star_csv(spark, awkward_dir, str(tmp_path))
    texts = []
    for path in Path(tmp_path, PII_EVENTS.name).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            texts += [row["matched_text"] for row in csv.DictReader(file)]
    expected = [
        row["matched_text"] or "" for row in read_stored_rows(awkward_dir, PII_EVENTS)
    ]
    assert sorted(texts) == sorted(expected)


def test_load_maps_columns_by_header_and_cascades_rejections(spark, tmp_path):
    # The invalid lines are synthetic test data.
    files = {
        "departments": 'cost_center,department_id,department_name\nCC1,1,"R&D, West"\nCC2,x,Legal',
        "users": "user_id,note,username,department_id,user_role\r\n1,,ann,1,Clerk\r\n"
        "01,,ann,1,Lead\r\n2,,bob,2,Clerk\r\n3,cy\r\n",
        "audit_events": "event_id\n1\n",
        "pii_events": "pii_event_id,event_id,pii_type,matched_text\n",
    }
    for name, text in files.items():
        Path(tmp_path, f"{name}.csv").write_bytes(text.encode())
    star_dir = str(tmp_path / "star")
    load_star_csv(spark, str(tmp_path), star_dir)
    assert_same_rows(read_table(spark, star_dir, USERS), [(1, "ann", 1, "Clerk")])
    rejected_df = read_table(spark, star_dir, REJECTED_LINES)
    expected = [
        ("departments", 3, "bad_cell"),
        ("users", 3, "duplicate"),
        ("users", 4, "orphan"),
        ("users", 5, "malformed"),
        ("audit_events", 2, "bad_file"),
    ]
    assert_same_rows(rejected_df.select("target_table", "line_no", "outcome"), expected)


def test_reads_csv_with_bom_and_role_column_alias(spark, tmp_path):
    text = "user_id,username,department_id,role\r\n1,role,2,Clerk\r\n"
    Path(tmp_path, "users.csv").write_bytes(text.encode("utf-8-sig"))
    users_df = read_exported_table(
        spark, str(tmp_path), USERS, str(tmp_path / "quarantine")
    )
    assert_same_rows(users_df.drop("line_id"), [(1, "role", 2, "Clerk")])


def test_reports_file_with_missing_columns(spark, tmp_path):
    Path(tmp_path, "users.csv").write_text("user_id,username\n1,ann\n2,bob\n")
    quarantine_dir = str(tmp_path / "quarantine")
    assert read_exported_table(spark, str(tmp_path), USERS, quarantine_dir).isEmpty()
    incomplete_files_df = read_table(spark, quarantine_dir, INCOMPLETE_FILES).drop(
        "file_name"
    )
    assert_same_rows(incomplete_files_df, [(["department_id", "user_role"], 2)])


def test_multiline_fields_round_trip(spark, as_if_huge, tmp_path):
    texts = [
        "a\nb",
        "\n",
        'say "x",\r\n"y"\n\nz',
        "a\rb",
        "end\r",
        '"\n"',
        ",\n,",
        " \\\n ",
    ]
    findings = [finding(n, 1, "two\nlines", text) for n, text in enumerate(texts)]
    tables = {
        **SMALL_STAR,
        PII_EVENTS: [*findings, finding(99, 7, text="lost\nparent")],
    }
    export_dir = str(tmp_path / "export")
    star_dir = str(tmp_path / "star")
    export_star_csv(spark, write_tables(tmp_path / "source", tables), export_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        parsed_df = read_exported_table(
            spark, export_dir, PII_EVENTS, str(tmp_path / "quarantine")
        )
        assert parsed_df.count() == len(texts) + 1
    load_star_csv(spark, export_dir, star_dir)
    assert_same_rows(
        read_table(spark, star_dir, PII_EVENTS), [row.values() for row in findings]
    )
    rejected_df = read_table(spark, star_dir, REJECTED_RECORDS).select(
        "outcome", "line_text"
    )
    assert_same_rows(rejected_df, [("orphan", '99,7,SSN,"lost\nparent"')])


def test_unbalanced_quote_rejects_only_the_affected_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        '1,5" disk,1,Clerk',
        '2,"b',
        'ob",1,Clerk',
        '3,"never closed,1,Clerk',
        "4,dee,1,Clerk",
    ]
    Path(tmp_path, "users.csv").write_text("\n".join([",".join(USERS.columns), *lines]))
    users_df = read_exported_table(
        spark, str(tmp_path), USERS, str(tmp_path / "quarantine")
    )
    assert_same_rows(users_df.select("user_id", "username"), [(2, "b\nob"), (4, "dee")])


@pytest.mark.parametrize("load", [load_star_csv, restore_star_csv])
def test_incomplete_export_raises_and_preserves_star_tables(spark, tmp_path, load):
    star_dir = write_tables(tmp_path / "star", SMALL_STAR)
    Path(tmp_path, "departments.csv").write_text(",".join(DEPARTMENTS.columns))
    with pytest.raises(FileNotFoundError, match="users, audit_events, pii_events"):
        load(spark, str(tmp_path), star_dir)
    assert read_table(spark, star_dir, AUDIT_EVENTS).count() == 1


def test_restore_reads_each_parent_table_once_per_child_table(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    star_dir = str(tmp_path / "star")
    tables = {**SMALL_STAR, PII_EVENTS: [finding(1, 1), finding(2, 7)]}
    export_star_csv(spark, write_tables(tmp_path / "source", tables), export_dir)
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    inputs = []

    def record_input_files(df):
        inputs.append(" ".join(df.inputFiles()))
        return original_write(df)

    with mock.patch.object(dataframe_cls, "write", property(record_input_files)):
        restore_star_csv(spark, export_dir, star_dir)
    reads = [
        sum(f"{star_dir}/{table.name}/" in paths for paths in inputs)
        for table in STAR_TABLES
    ]
    assert reads == [2, 1, 1, 0]
    (rejected,) = read_table(spark, star_dir, REJECTED_RECORDS).collect()
    (path,) = Path(export_dir, PII_EVENTS.name).glob("*.csv")
    assert rejected.file_name.endswith(str(path))
    assert (rejected.line_no, rejected.outcome, rejected.line_text) == (
        3,
        "orphan",
        "2,7,SSN,",
    )


def test_load_summary_counts_orphans_null_keys_and_duplicates(spark, tmp_path):
    # The invalid and duplicate lines are synthetic test data.
    lines = [
        (1, "departments", "d", 1, ",".join(DEPARTMENTS.columns)),
        (2, "departments", "d", 2, "1,Legal,CC1"),
        (10, "users", "u", 1, ",".join(USERS.columns)),
        (11, "users", "u", 2, "1,ann,9,Clerk"),
        (12, "users", "u", 3, "1,ann,1,Clerk"),
        (13, "users", "u", 4, "1,ann,9,Clerk"),
        (14, "users", "u", 5, "1,ann,,Clerk"),
        (15, "users", "u", 6, ",bob,1,Clerk"),
        (16, "users", "u", 7, None),
        (17, "users", "u", 8, "2,cy,1,Clerk"),
        (17, "users", "u", 8, "2,cy,1,Clerk"),
        (20, "pii_events", "p", 1, ",".join(PII_EVENTS.columns)),
        (21, "pii_events", "p", 2, "5,1,SSN,"),
        (21, "notes", "n", 9, "same id"),
    ]
    tables = {CSV_LINES: [dict(zip(CSV_LINES.columns, line)) for line in lines]}
    star_dir = str(tmp_path / "star")
    summary_df = load_star_csv(
        spark, write_tables(tmp_path / "export", tables), star_dir
    )
    expected_summary = [
        ("departments", "loaded", 1, 2),
        ("users", "orphan", 1, 11),
        ("users", "duplicate", 2, 12),
        ("users", "bad_cell", 2, 14),
        ("users", "malformed", 1, 16),
        ("users", "loaded", 2, 17),
        ("pii_events", "orphan", 1, 21),
    ]
    assert_same_rows(summary_df, expected_summary)
    expected_rejects = [
        (11, "users", "u", 2, "orphan", 1, "1,ann,9,Clerk"),
        (12, "users", "u", 3, "duplicate", 1, "1,ann,1,Clerk"),
        (13, "users", "u", 4, "duplicate", 1, "1,ann,9,Clerk"),
        (14, "users", "u", 5, "bad_cell", 1, "1,ann,,Clerk"),
        (15, "users", "u", 6, "bad_cell", None, ",bob,1,Clerk"),
        (16, "users", "u", 7, "malformed", None, None),
        (21, "pii_events", "p", 2, "orphan", 5, "5,1,SSN,"),
        (21, "pii_events", "p", 2, "orphan", 5, "same id"),
    ]
    assert_same_rows(read_table(spark, star_dir, REJECTED_RECORDS), expected_rejects)


def test_multiline_records_are_assembled_once_without_global_sort(
    spark, tmp_path, capsys
):
    lines = [f"{n},u{n},1,Clerk" for n in range(100)]
    Path(tmp_path, "users.csv").write_text(
        "\n".join([*lines, '100,"two\nlines",1,Clerk'])
    )
    with mock.patch.object(
        csv_records, "with_running", wraps=with_running
    ) as with_running_spy:
        records_df = read_csv_lines(spark, str(tmp_path))
    assert sum(call.args[0].count() for call in with_running_spy.call_args_list) < 10
    records_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert records_df.count() == 101


@pytest.mark.parametrize("huge", [False, True])
def test_line_numbers_are_preserved_across_files_and_splits(
    spark, request, tmp_path, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    # The malformed quoting is synthetic. `at_limit` is 400 bytes including its line terminator.
    at_limit = '1,"' + "ab\n" * 131 + 'yz"'
    over_limit = ['2,"', "x" * 393, 'y"']
    files = {
        "a": [
            "head",
            "",
            '3,"a\r\n\nb"',
            '4,"c\nd","e\nf"',
            at_limit,
            "5,x",
            '6,"open',
            "7,y",
        ],
        "b": [],
        "c": ['"he\nad"', *over_limit, "8,z", "8,z", "", '9,"g\nh"'],
    }
    Path(tmp_path, "users").mkdir()
    expected, line_id = [], 1
    for name, texts in files.items():
        Path(tmp_path, "users", f"{name}.csv").write_text(
            "".join(f"{text}\n" for text in texts)
        )
        first_line_id = line_id
        for text in texts:
            expected.append((line_id, line_id - first_line_id + 1, text))
            line_id += text.count("\n") + 1
    with mock.patch.object(csv_records, "MAX_RECORD_BYTES", 400):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
            records_df = read_csv_lines(spark, str(tmp_path))
    assert_same_rows(records_df.select("line_id", "line_no", "line_text"), expected)
