"""Temporal URL lists: example cases, and random histories checked against a Python reference."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.llm.support import documents
from tickerloom.llm.url_filters import (
    drop_blocked,
    evaluate_url_rules,
    validity_intervals,
)
from tickerloom.session import create_local_df

ENTRIES_SCHEMA = (
    "list_name string, pattern string, listed_on date, action string, expires_on date"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def make_date(day_offset):
    return date(2020, 1, 1) + timedelta(day_offset)


def make_timestamp(day_offset, hour=12):
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(day_offset, hours=hour)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "HTTP://Bad.example./x/", make_date(1), "block", None),
        ("a", "bad.example/x", make_date(1), "allow", None),
        ("a", "bad.example/x", make_date(5), "remove", None),
        ("a", "bad.example/x", make_date(7), " Block ", make_date(9)),
        ("a", "bad.example/x", make_date(12), "allow", None),
        (None, "other.example", make_date(3), "block", make_date(3)),
        *[
            ("a", None, make_date(1), "block", None),
            ("a", "x.example", None, "block", None),
        ],
        *[
            ("a", "x.example", make_date(1), "unheard of", None),
            ("a", "x.example", make_date(1), None, None),
        ],
    ]
    intervals = validity_intervals(
        create_local_df(spark, entries, ENTRIES_SCHEMA)
    ).orderBy("valid_from")
    assert intervals.collect() == [
        ("a", "bad.example/x", "block", make_date(1), make_date(5)),
        ("a", "bad.example/x", "block", make_date(7), make_date(9)),
        ("a", "bad.example/x", "allow", make_date(12), None),
    ]


def test_captures_use_rules_in_effect_at_fetch_time(spark):
    entries = [
        ("spam", "bad.example", make_date(10), "block", make_date(20)),
        (None, "ok.bad.example", make_date(15), "allow", None),
        ("law", "good.example/private", make_date(0), "block", None),
        ("trust", "good.example/private", make_date(0), "allow", None),
        ("spam", "2.3.4", make_date(0), "block", None),
    ]
    # One URL contains dummy credentials.
    cases = [
        ("http://bad.example", make_timestamp(9, 23), "unlisted"),
        ("http://bad.example", make_timestamp(10, 0), "block"),
        (
            "https://user:pw@WWW.Bad.Example.:8080/a?b#c",
            make_timestamp(19, 23),
            "block",
        ),
        ("http://bad.example", make_timestamp(20, 0), "unlisted"),
        ("http://notbad.example/bad.example", make_timestamp(12), "unlisted"),
        ("http://bad.example@good.example/", make_timestamp(12), "unlisted"),
        ("ok.bad.example/", make_timestamp(14), "block"),
        ("ok.bad.example/", make_timestamp(15), "allow"),
        ("//good.example//private/" + "deep/" * 20_000, make_timestamp(1), "block"),
        ("http://good.example/privateer?private", make_timestamp(1), "unlisted"),
        ("http://1.2.3.4/", make_timestamp(1), "unlisted"),
        *[
            (None, make_timestamp(12), "invalid"),
            ("", make_timestamp(12), "invalid"),
            ("http://bad.example", None, "undated"),
        ],
    ]
    captures_df = documents(
        spark,
        [(i, url, fetched_at) for i, (url, fetched_at, _) in enumerate(cases)] * 2,
        CAPTURES_SCHEMA,
    )
    entries_df = create_local_df(spark, entries, ENTRIES_SCHEMA)
    verdicts = (
        evaluate_url_rules(captures_df, entries_df)
        .select("capture.page_id", "verdict")
        .collect()
    )
    assert sorted(verdicts) == sorted(
        [(i, case[2]) for i, case in enumerate(cases)] * 2
    )
    filtered_df = drop_blocked(captures_df, entries_df.filter("false"))
    assert (
        filtered_df.columns == captures_df.columns
        and filtered_df.count() == 2 * len(cases)
    )
    assert evaluate_url_rules(captures_df.filter("false"), entries_df).collect() == []


@pytest.mark.usefixtures("at_scale")
def test_skewed_host_with_long_history_matches_reference(spark):
    rng = random.Random(0)
    actions = ("remove", "allow", "block")
    history = [(rng.randrange(60), rng.randrange(3)) for _ in range(50)]
    days = [rng.randrange(-5, 70) for _ in range(150)] + [30] * 200
    entries = [
        ("list", "hot.example", make_date(day), actions[action], None)
        for day, action in history
    ]
    captures = [
        (page, f"http://hot.example/{page}", make_timestamp(day))
        for page, day in enumerate(days)
    ]
    verdicts_df = evaluate_url_rules(
        documents(spark, captures, CAPTURES_SCHEMA),
        create_local_df(spark, entries, ENTRIES_SCHEMA),
    )

    def get_expected_verdict(day):
        action = actions[
            max((entry for entry in history if entry[0] <= day), default=(0, 0))[1]
        ]
        return "unlisted" if action == "remove" else action

    assert sorted(verdicts_df.select("capture.page_id", "verdict").collect()) == list(
        enumerate(map(get_expected_verdict, days))
    )
