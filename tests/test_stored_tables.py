"""Tests for jobs that persist tables: inventory, mail, escalations, vocabularies, indexes and snapshots."""

import datetime
import random

import numpy as np
import pytest

from tallyforge.plans.assistants import mail, office, support
from tallyforge.plans.banking.exploration import impute_and_scale, load_impute_and_scale
from tallyforge.plans.helpdesk import tickets
from tallyforge.plans.helpdesk.policies import attach_context
from tallyforge.plans.payments.expenses import load_snapshot
from tallyforge.plans.retail.inventory import (
    REQUEST_SCHEMA,
    Inventory,
    replay_in_batches,
)
from tallyforge.sources.store import AppendTable, read_published
from tests.support import assert_same_rows, get_data_dir

NOON = datetime.datetime(2024, 5, 1, 12)


def generate_requests(count):
    choice = random.Random(5).choice
    return [
        (
            request_id,
            NOON + datetime.timedelta(minutes=choice(range(40))),
            choice(["put", "put", "patch", "patch", "patch", "remove", "PUT", None]),
            choice([None, *range(25)]),
            choice([None, "nut", "bolt"]),
            choice([None, "tools"]),
            choice([None, request_id]),
            choice([None, request_id / 4]),
            None,
        )
        for request_id in range(count)
    ]


@pytest.mark.parametrize("loads", [1, 4])
def test_merge_matches_applying_requests_sequentially(wide_spark, table, folder, loads):
    requests, expected = generate_requests(300), {}
    for _, _, command, key, *values in sorted(
        requests, key=lambda request: (request[1], request[0])
    ):
        if command == "put" and key is not None and values[0] is not None:
            expected[key] = values
        elif command == "patch" and key in expected:
            expected[key] = [
                old if new is None else new for old, new in zip(expected[key], values)
            ]
        elif command == "remove":
            expected.pop(key, None)
    inventory = Inventory(wide_spark, folder)
    replay_in_batches(table(REQUEST_SCHEMA, requests), inventory.merge, loads)
    assert_same_rows(
        inventory.products.read().collect(),
        [(key, *values) for key, values in expected.items()],
    )


def test_upsert_is_idempotent(wide_spark, table, folder):
    requests = generate_requests(80)
    inventory = Inventory(wide_spark, folder)
    inventory.upsert(table(REQUEST_SCHEMA, requests))
    initial_rows = inventory.products.read().collect()
    inventory.upsert(table(REQUEST_SCHEMA, requests))
    assert_same_rows(inventory.products.read().collect(), initial_rows)
    incomplete_requests = [
        request for request in requests if request[2] == "put" and None in request[3:5]
    ]
    assert_same_rows(inventory.rejected.read().collect(), incomplete_requests)
    assert inventory.select("SELECT count(*) FROM inventory").first()[0] == len(
        initial_rows
    )


def test_triage_history_is_append_only(wide_spark, table, folder):
    schema = "message_id long, user_id long, sent_at timestamp_ntz, body string, triage_reply string"
    # These emails and model responses are synthetic test data.
    batch1 = [
        (5, 1, None, "late", '```json\n{"priority": " HIGH ", "reply": [1, 2]}```'),
        (6, 1, NOON, "early", None),
    ]
    batch2 = [(1, 2, NOON, "next", "{}"), (2, 2, NOON, " \xa0", "{}")]
    initial_rows = mail.record_triage(table(schema, batch1), folder).collect()
    history_df = mail.record_triage(table(schema, batch1 + batch2), folder)
    assert set(initial_rows) < set(history_df.collect())
    assert sorted(
        history_df.select(
            "history_id", "message_id", "parsed", "priority", "reply"
        ).collect()
    ) == [
        (1, 6, False, "low", "Error"),
        (2, 5, True, "high", "[1,2]"),
        (3, 1, True, "low", "No reply generated"),
    ]
    assert read_published(
        wide_spark, f"{folder}/reports", "rejected_blank"
    ).collect() == [(2, 2)]


def test_rejects_requests_for_unauthorised_or_unknown_messages(table):
    requests = [
        (1, 7, mail.STAR),
        (1, 8, mail.DELETE),
        (1, 8, mail.STAR),
        (2, 7, mail.TRASH),
        (None, 7, mail.STAR),
    ]
    compacted = mail.compact_requests(
        table("message_id long, user_id long, command string", requests)
    )
    rejected = mail.refused_requests(
        table("message_id long, user_id long", [(1, 7)]), compacted
    )
    assert_same_rows(
        rejected.collect(),
        [(1, 8, 2, "unauthorised"), (2, 7, 1, "not found"), (None, 7, 1, "not found")],
    )


@pytest.mark.parametrize(
    "job, schema, condition",
    [
        (support.support_triage, support.ESCALATION_SCHEMA, "escalate"),
        (office.office_request_log, office.INSIGHT_SCHEMA, "app = 'insight'"),
    ],
)
def test_rerun_does_not_append_duplicates(spark, folder, job, schema, condition):
    job(spark, get_data_dir("sf0.001"), folder)
    expected = job(spark, get_data_dir("sf0.001"), folder).where(condition).count()
    assert sorted(
        row[0] for row in AppendTable(spark, folder, schema).read().collect()
    ) == list(range(1, expected + 1))


def test_missing_snapshot_loads_as_empty(spark, folder):
    assert load_snapshot(spark, folder).collect() == []


def test_saved_statistics_transform_new_rows_and_invert_scaling(spark, table, folder):
    scaled_df = impute_and_scale(spark, get_data_dir("sf0.001"), folder)
    scaler = load_impute_and_scale(spark, folder)
    restored_pdf = scaler.undo_scaling(scaled_df).toPandas()
    np.testing.assert_allclose(
        restored_pdf.income_z, restored_pdf.annual_income, atol=1e-6
    )
    np.testing.assert_allclose(
        restored_pdf.balance_minmax, restored_pdf.account_balance, atol=1e-6
    )
    row = scaler.apply(
        table(
            "annual_income double, account_balance double, profession string",
            [(None,) * 3],
        )
    ).first()
    assert (
        row.income_z == pytest.approx(0)
        and row.profession == restored_pdf.profession.mode()[0]
    )


def test_saved_index_returns_same_results_as_fresh_index(spark, folder):
    tickets.ticket_index(spark, get_data_dir("sf0.001"), folder)
    fresh_df, saved_df = (
        tickets.ticket_search_bm25(spark, get_data_dir("sf0.001"), path)
        for path in (None, folder)
    )
    assert_same_rows(saved_df.collect(), fresh_df.collect())


def test_context_is_null_without_policies(table):
    emails_df = table("message_id long, body string", [(1, "refund")])
    empty_sections_df = table("file_path string, chunk_no int, text string", [])
    assert attach_context(emails_df, empty_sections_df).collect() == [(1, None, None)]
