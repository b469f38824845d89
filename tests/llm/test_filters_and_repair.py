"""URL filters, hard negatives and conversation repair on small invented rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from profspark.llm.conversation_repair import FOLLOWS, cheapest_repair, repair_plans, repaired_messages, transcript_digests
from profspark.llm.hard_negatives import LengthBucket, mine_hard_negatives
from profspark.llm.url_filter import filter_urls, host_reputation

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]


def test_longest_rule_decides(spark):
    urls = {
        1: ("http://a.com/x?q=/en/#t", "a.com", "/x", "com/", "allow"),
        2: ("https://M.Example.COM/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        3: ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        4: ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        5: ("http://a.com", "a.com", "", None, "allow"),
        6: ("http://É.org?x=http://b.com/", "É.org", "", None, "allow"),
        7: ("no address", "", "", None, "allow"),
        8: (None, "", "", None, "allow"),
        9: ("", "", "", None, "allow"),
    }
    rows = [(i, u[0], "verdict", "host") for i, u in urls.items()]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, verdict string, html string")
    got = sorted(tuple(r)[:5] for r in filter_urls(pages, RULES).collect())
    assert got == sorted([(i, *u[1:]) for i, u in urls.items()] + [(1, *urls[1][1:])])
    assert filter_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in filter_urls(pages, []).collect()} == {"allow"}


def test_reputation_borrows_from_neighbours(spark):
    """Made-up outcomes: one bad domain with many hosts, one good one, and hosts without known pages."""
    rows = [(f"h{i}.bad.org", True) for i in range(30) for _ in range(4)] + [(f"h{i}.good.org", False) for i in range(30) for _ in range(4)]
    rows += [("new.bad.org", None), ("new.good.org", None), ("new.other.net", None), ("once.good.org", True), ("shop.bad.co.uk", True), ("", None), ("10.0.0.1:80", False)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert len(got) == 67 and all(0 <= r.at_least <= r.bad_share <= 1 for r in got.values())
    assert got["new.bad.org"].known == 0 and got["new.bad.org"].at_least > 0.5
    assert got["new.good.org"].bad_share < 0.1 and got["once.good.org"].at_least < 0.5
    assert 0.3 < got["new.other.net"].bad_share < 0.7


def test_outcomes_can_be_given(spark):
    pages = spark.createDataFrame([(1, "http://x.org/1"), (2, "http://y.org/1"), (3, "http://x.org/2")], "page_id long, url string")
    known = spark.createDataFrame([("http://x.org/a", True)] * 50 + [("http://y.org/a", False)] * 50 + [(None, None)], "url string, bad boolean")
    assert {(r.page_id, r.verdict) for r in filter_urls(pages, [], known).collect()} == {(1, "block"), (2, "allow"), (3, "block")}


def test_candidates_lose_nothing():
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(500, 12)) * rng.choice([1, 40, 300], (500, 1)))
    rows[:3], rows[3:, 0] = 0, rows[3:, 0] + 1
    bucket = LengthBucket(np.arange(500), np.zeros(500, int), rows)
    for query in [*rows[::25], rows[499] * 3]:
        scores = rows @ query
        for least in (-5.0, 0.0, 1.0, *np.quantile(scores, [0.5, 0.9, 0.99]), scores.max(), scores.max() + 1):
            found = bucket.candidates(query, least)
            assert set(np.flatnonzero(scores >= least)) <= set(found.tolist())
    even = np.floor(rows[3:] / np.linalg.norm(rows[3:], axis=1)[:, None] * 1000)
    bucket = LengthBucket(np.arange(497), np.zeros(497, int), even)
    assert np.mean([len(bucket.candidates(query, 0.9 * query @ query)) for query in even[::25]]) < 50


def test_negatives_of_odd_vectors(spark):
    """Ties, large and missing components, repeated ids and labels without partners."""
    big = 2.0**20  # its products exceed what doubles hold exactly
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (2, [0.9, 5.0], 2), (3, [0.9, 1.0], 2), (4, [0.7, 0.0], 2), (5, [1.1, 0.0], 2), (6, None, 2), (7, [None, 1.0], 2), (8, [0.9, 0.0], None)]
    rows += [(9, [float("nan"), 1.0], 2), (100, [big, 0.0], 3), (101, [big, 1.0], 3), (102, [big * 0.9, 0.0], 4), (3, [0.9, 1.0], 2), (200, [1.0], 5), (201, [1.0], 5), (202, [1.0], 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, mine_hard_negatives(table).collect()))
    near, square = 256 * 230, 2**56
    expected = [(0, 1, i + 1, n, 65536, near) for i, n in enumerate((2, 3, 3))] + [(200, 201, 1, 202, 65536, 65536)]
    assert got == sorted(expected + [(100, 101, 1, 102, square, 2**28 * int(256 * 0.9 * big))])
    assert mine_hard_negatives(table.limit(0)).count() == 0


def _by_trying(rows):
    """The cheapest edits among all sequences with at most two inserts in a row."""

    def options(i, last, inserted):
        if i == len(rows) and last in ("", "a"):
            yield 0, ""
        if inserted < 2:
            yield from ((c + 3, "I" + a) for c, a in options(i, "a" if last == "u" else "u", inserted + 1))
        if i < len(rows):
            initial, useless, truncated = rows[i]
            yield from ((c + 4, "D" + a) for c, a in options(i + 1, last, 0))
            for role in FOLLOWS[last] if not useless else ():
                if role == initial or role != "s":
                    price, letter = (0, "K") if role == initial else (3, "R")
                    yield from ((c + price + 3 * truncated, letter + a) for c, a in options(i + 1, role, 0))

    return min(options(0, "", 0))


def test_repair_is_the_cheapest():
    for n in range(4):
        for rows in itertools.product([("s", False, False), ("u", False, False), ("a", False, True), ("", False, False), ("u", True, False)], repeat=n):
            assert cheapest_repair(rows) == _by_trying(rows), rows


def test_long_conversations_are_repaired_alike():
    """Letters that were put away don't change the result."""
    from profspark.llm import conversation_repair

    rng = random.Random(4)
    rows = [(rng.choice(["s", "u", "a", "", "u", "a"]), rng.random() < 0.1, rng.random() < 0.2) for _ in range(3000)]
    unknown = [("", False, False)] * 2001
    found = cheapest_repair(rows), cheapest_repair(unknown)
    before, conversation_repair.LONG = conversation_repair.LONG, 16
    try:
        assert (cheapest_repair(rows), cheapest_repair(unknown)) == found
    finally:
        conversation_repair.LONG = before
    assert found[1] == (4 + 3 * 2000, "D" + "R" * 2000)


def test_repaired_messages(spark):
    """Invented chat turns with nulls, repeats, very long texts and clashing columns."""
    long = "word " * 50_000 + "."
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", long), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, 5, "user", "And"), (2, 0, "assistant", "Hello!"), (3, None, None, None), (None, 3, "user", "Who?")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, place int").repartition(3)
    plans = repair_plans(table)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 4 + 4, "KKKDD"), 2: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI")}
    messages = repaired_messages(table, plans)
    assert sorted(map(tuple, messages.where("conv_id is not null").collect())) == [
        (1, 1, "system", "Be kind."), (1, 2, "user", long), (1, 3, "assistant", "Yes."), (2, 1, "user", ""), (2, 2, "assistant", "Hello!"),
    ]
    assert {r.conv_id for r in transcript_digests(messages).collect()} == {1, 2, None}
    assert repair_plans(table.limit(0)).count() == 0 and repaired_messages(table.limit(0), plans.limit(0)).count() == 0
