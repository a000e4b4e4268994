"""All hosts and list entries in this module are synthetic test data."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from tests.llm.samples import with_clashing_columns
from tillwise.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tillwise.operators.frames import create_literal_table

CAPTURES_SCHEMA = "capture_id long, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "pattern string, action string, category string, listed_on date, expires_on date"
)


def day(offset_days):
    return None if offset_days is None else date(2024, 1, 1) + timedelta(offset_days)


def moment(offset_days):
    return (
        None if offset_days is None else datetime(2024, 1, 1) + timedelta(offset_days)
    )


def make_entries_df(spark, rows):
    return create_literal_table(
        spark,
        [
            (p, action, "spam", day(listed_on), day(expires_on))
            for p, action, listed_on, expires_on in rows
        ],
        ENTRIES_SCHEMA,
    )


def classify_captures(spark, captures, entries):
    captures_df = create_literal_table(
        spark,
        [(i, url, moment(fetched_at)) for i, url, fetched_at in captures],
        CAPTURES_SCHEMA,
    )
    return apply_url_lists(
        with_clashing_columns(captures_df),
        with_clashing_columns(make_entries_df(spark, entries)),
    ).collect()


def brute_force_match(host, path, fetched_at, entries):
    active_matches = []
    for pattern in {entry[0] for entry in entries}:
        domain, _, prefix = pattern.partition("/")
        history = [
            entry for entry in entries if entry[0] == pattern and entry[2] <= fetched_at
        ]
        if (
            history
            and f".{host}".endswith(f".{domain}")
            and (not prefix or f"{path}/".startswith(f"{prefix}/"))
        ):
            _, action, _, expires_on = max(
                history, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] is None, e[3])
            )
            if action != "remove" and (expires_on is None or fetched_at < expires_on):
                active_matches.append((len(domain), len(prefix), pattern, action))
    return max(active_matches, default=(0, 0, None, None))[2:]


def test_random_histories_match_brute_force_with_skewed_host_across_partitions(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 23)
    rng = random.Random(0)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "xa.example", "b.test"]
    paths = ["", "p", "p/q", "pq"]
    patterns = [f"{host}/{path}".rstrip("/") for host in hosts for path in paths]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            listed_on,
            rng.choice([None, listed_on + 9]),
        )
        for listed_on in rng.choices(range(0, 100, 4), k=70)
    ]
    captures = [
        (rng.choice(hosts + hosts[:1] * 3), rng.choice(paths), rng.randrange(440) / 4)
        for _ in range(2000)
    ]
    rows = classify_captures(
        spark,
        [
            (i, f"https://{host}/{path}", fetched_at)
            for i, (host, path, fetched_at) in enumerate(captures)
        ],
        entries,
    )
    assert {row.action for row in rows} == {"allow", "block", None}
    assert all(row.kept == (row.action != "block") for row in rows)
    assert {row.capture_id: (row.pattern, row.action) for row in rows} == {
        i: brute_force_match(*capture, entries) for i, capture in enumerate(captures)
    }


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", 0, None),
        ("*.a.example/", "remove", 5, None),
        ("a.example", "block", 9, 12),
    ]
    entries += [
        ("a.example", "allow", 9, None),
        ("a.example", "block", 20, 15),
        ("a.example", "allow", 30, None),
    ] * 2
    entries += [(None, "block", 0, None), ("", "block", 0, None)]
    entries += [("b.test", None, 0, None), ("b.test", "block", None, 1)]
    intervals = build_validity_intervals(make_entries_df(spark, entries)).select(
        "valid_from", "valid_to", "action", "pattern"
    )
    expected = [(0, 5, "block"), (9, 12, "block"), (30, None, "allow")]
    assert sorted(intervals.collect()) == [
        (day(start), day(end), action, "a.example") for start, end, action in expected
    ]


def test_handles_edge_case_rows(spark):
    blocked_urls = [
        "HTTP://me:pw@WWW.Bad.Example.:8080/x?y#z",
        "bad.example",
        " //bad.example?q",
        "http://[::1]:80/",
    ]
    blocked_urls += ["https://" + "a." * 20_000 + "bad.example" + "/p" * 20_000]
    unmatched_urls = [
        None,
        "",
        "not a url",
        "https://bad.example@good.test/",
        "https://good.test/?to=bad.example",
    ]
    captures = [(None, url, 1) for url in blocked_urls * 2 + unmatched_urls] + [
        (1, "https://bad.example/undated", None)
    ]
    rows = classify_captures(
        spark,
        captures,
        [("bad.example", "block", 0, None), ("[::1]", "block", 0, None)],
    )
    assert len(rows) == len(captures)
    assert Counter(row.url for row in rows if not row.kept) == Counter(blocked_urls * 2)
    assert [row.kept for row in classify_captures(spark, captures, [])] == [True] * len(
        captures
    )
    assert classify_captures(spark, [], [("bad.example", "block", 0, None)]) == []
