"""Test point-in-time URL rules against an in-memory replay. All domains and lists are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from cartilha.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from cartilha.operators.joins import BROADCAST_SETTING
from cartilha.session import create_local_df
from tests.llm.support import assert_native_plans, collect_sorted_by_id
from tests.support import assert_same_rows

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day_to_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)
    )


def create_entries_df(spark, entries):
    return create_local_df(
        spark,
        [
            (*rule, day_to_timestamp(start), day_to_timestamp(end))
            for *rule, start, end in entries
        ],
        ENTRIES_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("Spam.Example", "block", "first", 0, None),
        ("spam.example/", "remove", None, 10, None),
        ("*.spam.example", "allow", "loses the tie", 100, None),
        ("http://spam.example", "BLOCK", "second", 100, 400),
        ("spam.example", "block", "second", 100, 400),
        ("spam.example/a//b", "allow", "path", 5, None),
        ("over.example", "block", "expired at once", 5, 5),
        (None, "block", "no pattern", 0, None),
        ("spam.example", "block", "no time", None, None),
        ("spam.example", "ponder", "unknown action", 3, None),
        ("spam.example", None, "no action", 4, None),
    ]
    assert_same_rows(
        build_validity_intervals(create_entries_df(spark, entries)),
        [
            (
                "spam.example",
                "/",
                "block",
                "first",
                day_to_timestamp(0),
                day_to_timestamp(10),
            ),
            (
                "spam.example",
                "/",
                "block",
                "second",
                day_to_timestamp(100),
                day_to_timestamp(400),
            ),
            ("spam.example", "/a/b/", "allow", "path", day_to_timestamp(5), None),
        ],
    )


def test_handles_url_edge_cases_and_interval_boundaries(spark):
    entries_df = create_entries_df(
        spark,
        [
            ("bad.example", "block", "x", 10, 20),
            ("bad.example/ok", "allow", "y", 0, None),
        ],
    )
    cases = [
        ("http://bad.example", 10, True),
        ("http://bad.example", 20, False),
        ("http://bad.example", 9.99999, False),
        (" HTTPS://user:pw@A.B.Bad.Example.:8080/x?y#z", 15, True),
        ("bad.example?next=/ok", 15, True),
        ("http://bad.example/ok/page", 15, False),
        ("http://bad.example/okay", 15, True),
        ("http://notbad.example/", 15, False),
        ("http://bad.example.test/bad.example", 15, False),
        ("http://bad.example@good.example/", 15, False),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 15, True),
        ("http://[::1]:80/", 15, False),
        ("http://bad.example", None, False),
        ("", 15, False),
        (None, 15, False),
    ]
    rows = [
        (page_id, url, day_to_timestamp(day))
        for page_id, (url, day, _) in enumerate(cases)
    ]
    captures_df = create_local_df(
        spark, [*rows, rows[0], (None, *rows[0][1:])], CAPTURES_SCHEMA
    )
    captures_df = captures_df.withColumns(
        {"host": lit(1), "action": lit(1), "period": lit(1)}
    )

    result = collect_sorted_by_id(
        apply_url_rules(captures_df, entries_df.withColumn("domain", lit(1))), "page_id"
    )
    assert [row["blocked"] for row in result] == [*(case[2] for case in cases), True]
    assert result[5]["rule"] == "bad.example/ok/"
    assert not any(
        row.blocked
        for row in apply_url_rules(captures_df, entries_df.limit(0)).collect()
    )
    assert_same_rows(apply_url_rules(captures_df.limit(0), entries_df), [])


@pytest.mark.parametrize(
    ("period_days", "broadcast_bytes"),
    [(30, 10**7), (3, 0)],
    ids=["broadcast", "salted"],
)
def test_applied_rules_match_in_memory_replay(
    spark, configure, stored_plans, period_days, broadcast_bytes
):
    configure(BROADCAST_SETTING, str(broadcast_bytes))
    rng = random.Random(7)
    hosts = ["a.example", "b.a.example", "c.example"]
    paths = ["", "/x", "/x/y"]
    entries = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + rng.randrange(40)]),
        )
        for start in rng.choices(range(200), k=120)
    ]
    captures = [
        (
            rng.choice([*hosts, "z.b.a.example"]),
            rng.choice([*paths, "/xy", "/x/y/z"]),
            rng.randrange(-5, 260),
        )
        for _ in range(600)
    ]

    def resolve_rule(host, path, fetch_day):
        active_rules = {}
        for domain, prefix, action, start, end in sorted(
            entries,
            key=lambda e: (e[3], ACTIONS.index(e[2]), 999 if e[4] is None else e[4]),
        ):
            if (
                start <= fetch_day
                and f".{host}".endswith(f".{domain}")
                and f"{path}/".startswith(f"{prefix}/")
            ):
                is_active = action != "remove" and (end is None or fetch_day < end)
                active_rules[len(domain), len(prefix)] = (
                    (f"{domain}{prefix}/", action) if is_active else None
                )
        return next(
            filter(None, map(active_rules.get, sorted(active_rules, reverse=True))),
            (None, None),
        )

    result_df = apply_url_rules(
        create_local_df(
            spark,
            [
                (page_id, f"http://{host}{path}", day_to_timestamp(day))
                for page_id, (host, path, day) in enumerate(captures)
            ],
            CAPTURES_SCHEMA,
        ),
        create_entries_df(
            spark,
            [
                (host + path, action, "any", *days)
                for host, path, action, *days in entries
            ],
        ),
        period_days=period_days,
    )
    assert_same_rows(
        result_df.select("page_id", "rule", "action"),
        [
            (page_id, *resolve_rule(*capture))
            for page_id, capture in enumerate(captures)
        ],
    )
    assert_native_plans(stored_plans, result_df)
