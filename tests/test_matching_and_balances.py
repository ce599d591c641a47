"""Record linkage and settled debts against brute-force versions and hand-made rows (names and sums are made up)."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from staylens.operators import balances, matching, rates
from staylens.sources import HotelTables
from staylens.sources.schemas import SCHEMAS
from tests.conftest import data_path, same_rows


def _pieces(name, email):
    text = re.sub(r"\s+", " ", f"{name} {email}".lower()).strip()
    return {text[i : i + 3] for i in range(len(text) - 2)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_likely_same_guest_misses_no_pair(spark, folder):
    t = HotelTables(spark, data_path(folder))
    accounts, by_piece = {}, defaultdict(set)
    for r in t.customers.collect():
        if r.email and r.email.strip():
            accounts[r.customer_id] = _pieces(r.full_name, r.email)
            for p in accounts[r.customer_id]:
                by_piece[p].add(r.customer_id)
    expected = []
    for r in t.loyalty_signups.collect():
        if r.email and r.email.strip():
            own, shared = _pieces(r.full_name, r.email), defaultdict(int)
            for p in own:
                for c in by_piece[p]:
                    shared[c] += 1
            for c, n in shared.items():
                likeness = n / (len(own) + len(accounts[c]) - n)
                if likeness >= 0.6:
                    expected.append((r.signup_id, c, likeness))
    assert expected
    same_rows([tuple(r) for r in matching.likely_same_guest(t.customers, t.loyalty_signups).collect()], expected)


def test_case_and_padding_change_nothing(spark):
    accounts = [(1, "Ana  Example", "ana@mail.test", None, None, None), (2, "Zoë Other", "zoe@mail.test", None, None, None), (3, "Ana Example", " ", None, None, None)]
    signups = [(10, " ANA example ", "Ana@Mail.test\t", None, None), (11, "Anna Exmaple", "ana@mail.test", None, None), (12, "Ana Example", None, None, None)]
    found = matching.likely_same_guest(
        spark.createDataFrame(accounts, SCHEMAS["customers"]), spark.createDataFrame(signups, SCHEMAS["loyalty_signups"])
    ).collect()
    got = {(r.signup_id, r.customer_id): r.likeness for r in found}
    assert got[10, 1] == 1 and 0.6 <= got[11, 1] < 1 and set(got) == {(10, 1), (11, 1)}


def _people(rng, n, letters, lengths):
    """Rows of accounts whose names and emails are made up from ``letters``."""
    words = [["".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(2)] for _ in range(n)]
    return [(i, name, email, None, None, None) for i, (name, email) in enumerate(words)]


@pytest.mark.parametrize("min_likeness", [0.3, 0.6, 0.9])
def test_short_and_equal_texts_miss_no_pair(spark, min_likeness):
    rng = random.Random(5)
    accounts, signups = _people(rng, 150, "ab", range(1, 12)), _people(rng, 150, "ab", range(1, 12))
    expected = []
    for s in signups:
        for a in accounts:
            x, y = _pieces(*s[1:3]), _pieces(*a[1:3])
            if len(x & y) / len(x | y) >= min_likeness:
                expected.append((s[0], a[0], len(x & y) / len(x | y)))
    customers = spark.createDataFrame(accounts, SCHEMAS["customers"])
    loyalty_signups = spark.createDataFrame([s[:5] for s in signups], SCHEMAS["loyalty_signups"])
    assert expected
    same_rows([tuple(r) for r in matching.likely_same_guest(customers, loyalty_signups, min_likeness).collect()], expected)


def test_one_piece_in_common_brings_nobody_together(spark):
    rng = random.Random(6)
    rows = [(i, f"{name} {email}") for i, name, email, *_ in _people(rng, 3000, "abcdefgh", [12])]
    typed, known = (spark.createDataFrame(half, "id long, text string") for half in (rows[:1500], rows[1500:]))
    common = matching._common_pieces(typed.unionByName(known))
    sides = [matching._rare_pairs(texts, common, 0.6) for texts in (typed, known)]
    met = sides[0].join(sides[1], "pair").count()
    # Nearly all of the 2,250,000 pairs would be compared if one of their rarer pieces were enough.
    one_piece = {i: {t[j : j + 3] for j in range(len(t) - 2)} for i, t in rows}
    assert met < sum(len(one_piece[a] & one_piece[b]) for a in range(1500) for b in range(1500, 3000)) / 10


def _settled(debts, credits):
    """Pay debts (id, amount) from credits (id, amount), both in order."""
    out, debts, credits = [], [list(d) for d in debts], [list(c) for c in credits]
    while debts or credits:
        amount = min(x[0][1] for x in (debts, credits) if x)
        out.append((debts[0][0] if debts else None, credits[0][0] if credits else None, amount))
        for side in (debts, credits):
            if side:
                side[0][1] -= amount
                if not side[0][1]:
                    side.pop(0)
    return out


@pytest.mark.parametrize("folder, stretch", [("odd", 1_000_000), ("odd", 700), ("sf0.001", 5_000)])
def test_settled_balances_match_brute_force(spark, folder, stretch):
    t = HotelTables(spark, data_path(folder))
    price = {r.room_id: r.price_per_night for r in t.rooms.collect()}
    bookings = {r.booking_id: r for r in t.bookings.collect() if r.customer_id is not None}
    owed, debts, credits = defaultdict(Decimal), defaultdict(list), defaultdict(list)
    for r in rates.nightly_rates(t.bookings, t.room_rates).collect():
        owed[r.booking_id] += r.nightly_rate if r.nightly_rate is not None else price.get(r.room_id) or 0
    for payment, booking, amount, day in {(r.payment_id, r.booking_id, r.amount, r.payment_date) for r in t.payments.collect()}:
        if booking in bookings and amount is not None:
            if amount > 0:
                credits[bookings[booking].customer_id].append((day, payment, amount))
            else:
                owed[booking] -= amount
    for booking, amount in owed.items():
        if booking in bookings and amount > 0:
            debts[bookings[booking].customer_id].append((bookings[booking].check_in, booking, amount))
    expected = []
    for guest in debts.keys() | credits.keys():
        sides = ([x[1:] for x in sorted(side[guest])] for side in (debts, credits))
        expected += [(guest, *row) for row in _settled(*sides)]
    found = balances.settled_balances(t.bookings, t.rooms, t.payments, t.room_rates, stretch)
    same_rows([tuple(r) for r in found.collect()], expected)


def test_settled_balances_by_hand(spark):
    def day(n):
        return dt.date(2024, 5, n)

    bookings = [(1, 7, 1, day(1), day(3), "Confirmed", None, None), (2, 7, 1, day(5), day(6), "Confirmed", None, None), (3, 7, 1, day(2), day(4), "Cancelled", None, None)]
    payments = [(1, 2, Decimal(150), day(4), None, "cash", None)] * 2 + [(2, 3, Decimal(-20), day(5), None, "cash", None), (3, 1, Decimal(30), day(6), None, "cash", None)]
    tables = {"bookings": bookings, "rooms": [(1, "Suite", Decimal(100), None)], "payments": payments, "room_rates": [(1, 1, day(5), Decimal(80))]}
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()]
    # Owed: 200 for the first stay, 20 refunded, 80 for the last. Paid: 150 and 30.
    expected = [(7, 1, 1, 150), (7, 1, 3, 30), (7, 1, None, 20), (7, 3, None, 20), (7, 2, None, 80)]
    same_rows([tuple(r) for r in balances.settled_balances(*frames).collect()], expected)


def test_settled_balances_of_odd_rows(spark):
    day = dt.date(2024, 5, 1)
    bookings = [(1, 7, 1, day, day + dt.timedelta(2), "Confirmed", None, None), (2, None, 1, day, day + dt.timedelta(2), "Confirmed", None, None)]
    # Paid for no booking, by no known guest, nothing, no known amount, and three times the same payment.
    paid = [(1, None, 50), (2, 2, 50), (3, 1, 0), (4, 1, None), *[(5, 1, 200)] * 3]
    payments = [(i, booking, None if amount is None else Decimal(amount), day, None, "cash", None) for i, booking, amount in paid]
    tables = {"bookings": bookings, "rooms": [(1, "Suite", Decimal(100), None)], "payments": payments, "room_rates": []}
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()]
    same_rows([tuple(r) for r in balances.settled_balances(*frames).collect()], [(7, 1, 5, 200)])
    assert not balances.settled_balances(*[f.limit(0) for f in frames]).collect()
    # A booking that stands in its table twice counts twice, for what is owed and for what is paid.
    twice = balances.settled_balances(frames[0].union(frames[0]), *frames[1:]).collect()
    same_rows([tuple(r) for r in twice], [(7, 1, 5, 400), (7, 1, None, 400)])


def test_settled_balances_shuffle_amounts_once_for_each_step(spark):
    t, setting = HotelTables(spark, data_path("sf0.001")), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with tables that are too large to broadcast
    try:
        found = balances.settled_balances(t.bookings, t.rooms, t.payments, t.room_rates)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(setting, before)
    shuffles = [re.findall(rf"(?<!, )Exchange hashpartitioning\(customer_id#\d+L?, {key}#", plan) for key in ("day", "stretch")]
    # Debts and payments each by day, with the totals of the days; then both by stretch, with what lies around each.
    assert [len(found) for found in shuffles] == [4, 2]
