"""Visits and distinct users against plain loops."""

import random
from datetime import datetime, timedelta

from cartpulse.operators import audience
from cartpulse.plans.warehouse import Warehouse
from tests.test_reruns import _raw


def test_sessions_equal_a_plain_loop(spark):
    rng, start = random.Random(7), datetime(2025, 3, 1, 23)
    # Records made up for the test; gaps of exactly 30 minutes do not open a visit.
    steps = [timedelta(0), timedelta(minutes=10), timedelta(minutes=30), timedelta(minutes=30, microseconds=1), timedelta(hours=5)]
    rows, want = [], []
    for user in "abc":
        at, visit = start, None
        for n in range(200):
            step = rng.choice(steps)
            at += step
            kind, item = rng.choice(["view", "interaction", "purchase"]), rng.choice(["i", "j", None])
            if n == 0 or step > timedelta(minutes=30):
                visit = {"start": at, "kinds": [], "items": set(), "bought": None}
                want.append((user, visit))
            visit["end"] = at
            visit["kinds"].append(kind)
            visit["items"] |= {item} - {None}
            visit["bought"] = visit["bought"] or (at if kind == "purchase" else None)
            rows.append((user, item, kind, at))
    rng.shuffle(rows)
    records = spark.createDataFrame(rows, "user_id string, item_id string, behavior_type string, recv_ts timestamp")
    got = sorted(tuple(r) for r in audience.user_sessions(records).collect())
    counts = ("view", "interaction", "purchase")
    assert got == [(u, v["start"], v["end"], *(v["kinds"].count(k) for k in counts), len(v["items"]), v["bought"]) for u, v in want]


def test_users_of_periods_are_close_and_days_are_replaced_alone(spark, scratch):
    days = ["2025-03-01", "2025-03-02", "2025-03-04"]
    users = {d: {f"u{n}" for n in range(400 * k, 400 * k + 3000)} for k, d in enumerate(days)}
    raw = _raw(spark, [(u, "i", 1.0, 0, d) for d, held in users.items() for u in held])
    wh = Warehouse(spark, scratch)
    wh.load_daily_users(raw.union(raw))
    folders = wh.catalog.current()["daily_users"]
    wh.load_daily_users(raw, days[1:2])
    again = wh.catalog.current()["daily_users"]
    assert [d for d in days if again[d] != folders[d]] == days[1:2]
    got = {(r.from_dt, r.to_dt): r.users for r in audience.users_of_periods(wh.catalog.read("daily_users")).collect()}
    exact = {(a, b): len(set().union(*(users[d] for d in days if a <= d <= b))) for a in days for b in days if a <= b}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
