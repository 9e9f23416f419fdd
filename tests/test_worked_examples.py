"""Tests that run jobs on small synthetic inputs and compare against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from tallyforge.functions.arrays import merge_maps
from tallyforge.plans.assistants.support import word_polarity
from tallyforge.plans.banking.transforms import transform_accounts
from tallyforge.plans.helpdesk.papers import rank_papers
from tallyforge.plans.payments.amounts import amount_box_stats
from tallyforge.plans.payments.expenses import (
    budget_status,
    expense_category_shares,
    expense_snapshot,
    expense_summary,
)
from tallyforge.plans.workforce.pay import top_earners
from tallyforge.plans.workforce.sql_report import query_staff
from tests.support import assert_same_rows

HISTORY_SCHEMA = "emp_no long, kind string, dept_no string, title string, salary int, from_date date, to_date date"


@pytest.fixture
def store(table, folder):
    """Return a function that writes rows as a Parquet input table in the test directory."""
    return lambda name, schema, rows: table(schema, rows).write.parquet(
        f"{folder}/{name}.parquet"
    )


def test_negative_lexicon_phrase_counts_as_one_term(table):
    bodies = ["not \t good , not good", "good but not bad", "knot good not goodish"]
    assert_same_rows(
        word_polarity(table("body string", zip(bodies))).collect(),
        [
            ("not good", 1, "negative"),
            ("bad", 1, "negative"),
            ("good", 2, "positive"),
            ("not", 2, "positive"),
        ]
        + [(word, 1, "positive") for word in (",", "but", "knot", "goodish")],
    )


def test_papers_are_ranked_using_their_latest_hit(table):
    hits = [
        (1, " Bees\xa0", 10, 90, "old", ["A"]),
        (2, "bees", 11, 0, "tied, found earlier", ["B", None, "B"]),
        (3, "BEES", 10, None, None, None),
        (3, "BEES", 10, None, None, None),
        (4, "bees", 12, -1, "third", []),
        (5, "honey  bees", 10, 7, "again", [None]),
        (6, " ", 13, 99, "no topic", []),
        (7, None, 13, 99, "no topic", []),
    ]
    df = table(
        "hit_id long, topic string, paper_id long, citations int, title string, authors array<string>",
        hits,
    )
    ranked_df = rank_papers(
        df.selectExpr("*", "'' AS summary", "'' AS link"), count=2
    ).drop("summary", "link")
    assert_same_rows(
        ranked_df.collect(),
        [
            ("bees", 1, 11, 0, "tied, found earlier", "B; B"),
            ("bees", 2, 10, 0, None, ""),
            ("honey  bees", 1, 10, 7, "again", ""),
        ],
    )


def test_staff_report_has_no_null_flags_and_accepts_custom_sql(table):
    hired = date(2020, 1, 31)
    review = date(2020, 3, 1)
    staff_df = table(
        "emp_no long, gender string, job_title string, last_name string, hire_date date, reports_to long",
        [
            (1, "F", "Chief", "Ng", hired, None),
            (2, "M", None, "Lee\n", hired, 2),
            (3, "m", "", "Ito", hired, 1),
        ]
        + [(4, None, "Cook", None, None, 1)],
    )
    salaries = [(2, 10, review)] * 3 + [
        (3, 30, date(2020, 3, 2)),
        (4, 20, hired),
        (4, None, hired),
        (99, 20, hired),
    ]
    salary_rows = [
        (emp_no, "salary", None, None, *rest, None) for emp_no, *rest in salaries
    ]
    history_df = table(
        HISTORY_SCHEMA, [(1, "manager", "d1", None, None, hired, None), *salary_rows]
    )
    assert_same_rows(
        query_staff(staff_df, history_df).collect(),
        [
            (2, "Male", "Unknown", False, review, True, False, False),
            (3, "Unknown", "", True, review, False, True, True),
            (4, "Unknown", "Cook", False, None, False, False, True),
        ],
    )
    not_in_with_null_sql = "SELECT emp_no FROM employees WHERE emp_no NOT IN (SELECT reports_to FROM employees)"
    assert query_staff(staff_df, history_df, not_in_with_null_sql).isEmpty()


def test_account_transforms_handle_boundary_values(table):
    overflow_rows = [
        (customer_id, math.nan, None, 10**9, None) for customer_id in range(4, 40)
    ]
    edge_rows = [
        (1, -4.0, 50_000, None, ""),
        (2, 0.0, None, -3, "é😀"),
        (3, 16.0, 3, 710, " a"),
    ]
    accounts = [*edge_rows, *overflow_rows, (40, None, 0, 0, None)]
    schema = "customer_id long, account_balance double, credit_score int, num_transactions int, profession string"
    rows = sorted(transform_accounts(table(schema, accounts), cuts=(2, 38)).collect())
    assert_same_rows(
        rows[:3],
        [
            (1, 4.0, None, None, -0.25, 2_500_000_000, None, 0, 1.0, 0.0, 1),
            (
                2,
                0.0,
                0.0,
                None,
                0.0,
                None,
                math.exp(-3),
                (233 + 128_512) % 10,
                -3.0,
                math.log10(3),
                1,
            ),
            (
                3,
                16.0,
                4.0,
                math.log(16),
                1.0,
                9,
                None,
                (32 + 97) % 10,
                -2130.0,
                math.log10(2130),
                2,
            ),
        ],
    )
    expected_near_overflow = [
        (-2130e297, 297 + math.log10(2130), 2),
        (None, 306 + math.log10(2130), 2),
        (0.0, None, 3),
    ]
    assert_same_rows([rows[i][-3:] for i in (35, 36, 39)], expected_near_overflow)


def test_budgets_are_compared_in_cents(wide_spark, store, folder):
    payments = [
        (1, 1, 1, 800.004),
        (2, 2, 1, 5.0),
        *[(3, 2, 2, 1000.01)] * 2,
        (4, 3, 1, 41_000.0),
        (5, 3, 2, -999.0),
    ]
    schema = "payment_id long, customer_id long, batch_no int, amount double, paid_at timestamp_ntz"
    store(
        "card_payments",
        schema,
        [
            (*payment, datetime(2024, 1, 1))
            for payment in [*payments, (6, 1, 9, math.inf)]
        ],
    )
    store(
        "bank_customers",
        "customer_id long, annual_income double",
        [(1, 1000.0), (2, 1005.0), (3, math.nan)],
    )
    assert_same_rows(
        budget_status(wide_spark, folder).collect(),
        [
            (1, 1, 800.0, False, 800.0, 1000.0, "within"),
            (2, 2, 1000.01, True, 1005.01, 1005.0, "over"),
            (3, 2, -999.0, False, 40_001.0, 50_000.0, "near"),
        ],
    )


def test_refunds_can_net_customer_expenses_to_zero(wide_spark, store, folder):
    sunday = datetime(2024, 1, 7)
    monday = datetime(2024, 2, 5)
    payments = [
        *[(1, 1, sunday, 30.0, "health")] * 2,
        (2, 1, monday, 10.0, None),
        (3, 1, monday, math.nan, "toys"),
    ]
    payments += [
        (4, 2, monday, -5.0, "health"),
        (5, 2, monday, 5.0, "toys"),
        (6, 2, None, 9.0, "toys"),
    ]
    schema = "payment_id long, customer_id long, paid_at timestamp_ntz, amount double, category string"
    store("card_payments", schema, payments)
    assert_same_rows(
        expense_summary(wide_spark, folder).collect(),
        [
            (1, 2, 40.0, 30.0, "health", 75.0, 30.0),
            (2, 2, 0.0, 5.0, "health", None, 0.0),
        ],
    )
    shares = [(1, "health", 1, 30.0, 75.0), (1, "others", 1, 10.0, 25.0)]
    zero_total_shares = [(2, "health", 1, -5.0, None), (2, "toys", 1, 5.0, None)]
    assert_same_rows(
        expense_category_shares(wide_spark, folder).collect(),
        shares + zero_total_shares,
    )
    assert_same_rows(
        expense_snapshot(wide_spark, folder)
        .select("customer_id", "month", "health", "others", "total")
        .collect(),
        [
            (1, "2024-01", 30.0, 0.0, 30.0),
            (1, "2024-02", 0.0, 10.0, 10.0),
            (2, "2024-02", -5.0, 5.0, 0.0),
        ],
    )


def test_amount_equal_to_iqr_fence_is_not_an_outlier(wide_spark, store, folder):
    amounts_by_label = {
        0: [1.0, 2.0, 3.0, 4.0, 7.0, 12.25],
        1: [1.0, 2.0, 3.0, 4.0, 7.0, 12.26, math.inf],
        None: [5.0],
    }
    payments = [
        (label, amount)
        for label, amounts in amounts_by_label.items()
        for amount in amounts
    ]
    rows = [(payment_id, *payment) for payment_id, payment in enumerate(payments)]
    store(
        "card_payments",
        "payment_id long, is_fraud int, amount double",
        [*rows, rows[0]],
    )
    assert_same_rows(
        amount_box_stats(wide_spark, folder).collect(),
        [(0, 6, 2.25, 3.5, 6.25, 1.0, 12.25, 0), (1, 6, 2.25, 3.5, 6.25, 1.0, 7.0, 1)],
    )


def test_tied_earners_share_their_rank(wide_spark, store, folder):
    early, late = date(2020, 1, 1), date(2021, 1, 1)
    current_salaries = [
        (1, 99, early, None),
        (1, 50, late, None),
        (2, 50, early, None),
        (3, 40, early, None),
    ]
    salaries = [*current_salaries, (4, 70, early, late)]
    salary_rows = [(emp_no, "salary", None, None, *rest) for emp_no, *rest in salaries]
    store(
        "staff_history",
        HISTORY_SCHEMA,
        [*salary_rows, (3, "dept", "d1", None, None, early, None)],
    )
    assert_same_rows(
        top_earners(wide_spark, folder).collect(),
        [
            ("company", 1, 1, 50, 1, 1),
            ("company", 2, 2, 50, 1, 1),
            ("company", 3, 3, 40, 3, 2),
            ("d1", 1, 3, 40, 1, 1),
        ],
    )


def test_merge_maps_prefers_newer_values(table):
    maps = [({"a": 1, "b": 2}, {"b": None, "c": 3}), (None, {"c": 3}), ({"a": 1}, None)]
    merged_df = table("older map<string,int>, newer map<string,int>", maps).select(
        merge_maps("older", "newer")
    )
    assert [row[0] for row in merged_df.collect()] == [
        {"a": 1, "b": None, "c": 3},
        {"c": 3},
        {"a": 1},
    ]
