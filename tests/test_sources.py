"""Tests for table storage, CSV I/O and the ticket, feed and feedback loaders."""

import csv
import datetime
import re
from pathlib import Path

import pandas as pd
import pytest

from tallyforge.operators.schema import MissingColumnsError
from tallyforge.plans.helpdesk.papers import (
    load_papers,
    paper_feed_load,
    papers_from_folder,
)
from tallyforge.plans.helpdesk.tickets import (
    load_tickets,
    ticket_load,
    tickets_from_folder,
)
from tallyforge.sources.csv_files import (
    LATIN_1,
    CsvLayout,
    read_csv,
    read_export,
    write_csv,
)
from tallyforge.sources.store import (
    AppendTable,
    SnapshotTable,
    VersionedDirectory,
    read_published,
)
from tests.support import assert_same_rows, get_data_dir

FILE_SCHEMA = "file_path string, body string"


def test_failed_write_leaves_snapshot_unchanged(wide_spark, folder):
    snapshot = SnapshotTable(wide_spark, folder, "id long")
    assert snapshot.read().collect() == []
    snapshot.replace(wide_spark.range(2))
    with pytest.raises(Exception, match="half-way"):
        snapshot.replace(
            wide_spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('half-way')) AS id"
            )
        )
    snapshot.replace(snapshot.read().selectExpr("id + 10 AS id"))
    assert sorted(snapshot.read().collect()) == [(10,), (11,)]


def test_latest_raises_when_no_version_exists(spark, folder):
    with pytest.raises(FileNotFoundError, match="No index has been saved"):
        VersionedDirectory(spark, folder).latest("index")


def test_append_assigns_sequential_ids_and_skips_existing_keys(
    wide_spark, table, folder
):
    append_table = AppendTable(wide_spark, folder, "id long, name string")
    for names in ("ba", "dac", ""):
        append_table.append_numbered(
            append_table.not_yet_stored(table("name string", names), ["name"]),
            "id",
            ["name"],
        )
    assert sorted(append_table.read().collect()) == list(enumerate("abcd", 1))


def test_latin1_export_round_trips_special_characters(wide_spark, table, folder):
    bodies = [
        "",
        None,
        " padded ",
        'a,"b"',
        '"',
        "back\\slash\\",
        '\\"',
        "a\rb",
        "a\r\nb",
        "\n",
        "#x",
        "é\tÿ",
        "null",
    ]
    timestamp = datetime.datetime(2024, 2, 29, 1, 2, 3, 456789)
    rows = [
        (row_id, timestamp if row_id % 2 else None, body)
        for row_id, body in enumerate(bodies)
    ]
    export_df = table(
        "id long, at timestamp_ntz, body string", [*rows, (99, None, "€ 😀")]
    )
    write_csv(export_df.coalesce(1), f"{folder}/out", header=False, encoding=LATIN_1)
    reloaded_df = read_export(wide_spark, f"{folder}/out", export_df.schema, LATIN_1)
    assert_same_rows(reloaded_df.collect(), [*rows, (99, None, "? ?")])


def test_csv_headers_are_normalised_renamed_and_validated(spark, tmp_path):
    csv_path = tmp_path / "upload.csv"
    csv_path.write_text(
        ", Bank Balance ,DEFAULTED?,Note\n2024-01-02, 12.5,1.0,kept\n2024-01-03,n/a,0.5,\n"
    )
    layout = CsvLayout(renames={"bank balance": "balance"}, unnamed_first="day")
    schema = "day date, balance double, defaulted int, extra int"
    assert read_csv(
        spark, str(csv_path), schema, layout, optional=["extra"]
    ).collect() == [
        (datetime.date(2024, 1, 2), 12.5, 1, "kept", None),
        (datetime.date(2024, 1, 3), None, None, None, None),
    ]
    with pytest.raises(MissingColumnsError, match="extra"):
        read_csv(spark, str(csv_path), schema, layout)


@pytest.fixture(scope="module")
def stored_files():
    return (
        pd.read_parquet(f"{get_data_dir('sf0.01')}/source_files.parquet")
        .set_index("file_path")
        .body
    )


def test_folder_loaders_report_empty_files(spark, tmp_path):
    root = tmp_path / "a 100% folder"
    for path, body in {
        "tickets/a+b é.json": "",
        "tickets/whole 1%.json": "{}",
        "feeds/empty.xml": "",
    }.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(body)
    (ticket,) = tickets_from_folder(spark, str(root), f"{tmp_path}/tickets").collect()
    assert ticket.ticket_id == "whole 1%"
    assert (
        read_published(spark, f"{tmp_path}/tickets", "skipped_files").first().file_path
        == "tickets/a+b é.json"
    )
    assert papers_from_folder(spark, str(root), f"{tmp_path}/papers").isEmpty()
    unreadable_df = read_published(
        spark, f"{tmp_path}/papers/reports", "unreadable_feeds"
    )
    assert unreadable_df.first().file_path == "feeds/empty.xml"


@pytest.mark.parametrize(
    "note, is_split", [('"a, ""b"""', True), ('"two\nlines"', False)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, note, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "notes.csv").write_text(
        "id,note\n" + "".join(f"{row_id},{note}\n" for row_id in range(500))
    )
    df = read_csv(session, f"{tmp_path}/notes.csv", "id int, note string")
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_same_rows(
        df.collect(), [(row_id, next(csv.reader([note]))[0]) for row_id in range(500)]
    )


def test_malformed_tickets_are_reported(wide_spark, table, folder):
    # The malformed files are synthetic test data.
    files = [
        ("tickets/a.b.JSON", '{"title": 7, "tags": ["x", "x"], "status": null}'),
        ("tickets/cut.json", '{"title": "cut'),
        ("tickets/list.json", "[]"),
        ("tickets/old.json.bak", "{}"),
    ]
    (ticket,) = load_tickets(table(FILE_SCHEMA, files), folder).collect()
    assert (ticket.ticket_id, ticket.title, ticket.status, ticket.tags) == (
        "a.b",
        "7",
        "",
        "x,x",
    )
    skipped_df = read_published(wide_spark, folder, "skipped_files")
    assert sorted(row.file_path for row in skipped_df.collect()) == [
        "tickets/cut.json",
        "tickets/list.json",
    ]


def test_load_papers_skips_truncated_feeds_and_is_idempotent(wide_spark, table, folder):
    # This feed and its truncated copy are synthetic test data.
    feed = (
        '<feed xmlns="http://www.w3.org/2005/Atom"><title>All</title>'
        '<entry><title>A &amp; B</title><summary> s\n</summary><link href="one"/><link href="two"/>'
        "<author><name>Ann</name></author><author><name>Bo</name></author></entry>"
        "<group><entry><title>nested</title></entry></group><entry><title/></entry></feed>"
    )
    files_df = table(
        FILE_SCHEMA, [("feeds/whole.xml", feed), ("feeds/cut.xml", feed[:-9])]
    )
    expected = [
        ("feeds/whole.xml", 1, "A & B", " s\n", "one", "Ann; Bo", 2),
        ("feeds/whole.xml", 2, None, None, "", "", 0),
    ]
    for _ in range(2):
        papers_df = load_papers(files_df, folder)
        assert_same_rows(papers_df.collect(), expected)
    assert_same_rows(
        AppendTable(wide_spark, f"{folder}/papers", papers_df.schema).read().collect(),
        expected,
    )
    assert (
        read_published(wide_spark, f"{folder}/reports", "unreadable_feeds")
        .first()
        .file_path
        == "feeds/cut.xml"
    )
