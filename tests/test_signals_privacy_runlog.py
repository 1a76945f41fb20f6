"""Fraud signals, erasure and run-log readers against plain-Python versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from orderlake.operators import privacy, runlog, signals
from orderlake.operators.quality import category_variants

CURRENT = ("order_id string, customer_id string, card_id string, zone string, amount decimal(10,2), "
           "status string, order_ts timestamp, updated_at timestamp, batch string, source_file string")


def _current(spark, n=600, seed=11):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1, 12, 0)
    rows = []
    for i in range(n):
        ts = None if i % 50 == 0 else base + dt.timedelta(minutes=rnd.randrange(60))
        rows.append((f"o{i}", rnd.choice([f"C{rnd.randrange(12)}", None]), rnd.choice(["K1", "K2", "K3", None]),
                     "Z1", None, rnd.choice(["delivered", "refunded", "placed"]), ts, ts, "b", "f"))
    return spark.createDataFrame(rows, CURRENT), rows


def _windows(rows, entity_idx, other_idx):
    groups = defaultdict(lambda: [0, set()])
    for r in rows:
        if r[entity_idx] is None or r[6] is None:
            continue
        start = r[6].replace(minute=r[6].minute // 10 * 10, second=0)
        g = groups[(r[entity_idx], start)]
        g[0] += 1
        if r[other_idx] is not None:
            g[1].add(r[other_idx])
    return groups


def test_card_windows_and_shared_cards(spark):
    df, rows = _current(spark)
    want = _windows(rows, 2, 1)
    got = {(r.card_id, r.window_start): (r.orders, r.customers) for r in signals.card_velocity(df).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
    shared = {(r.card_id, r.window_start): r.customers for r in signals.shared_cards(df, 10, 6).collect()}
    assert shared == {k: len(v[1]) for k, v in want.items() if len(v[1]) >= 6}
    approx = {(r.card_id, r.window_start): r.customers_estimate
              for r in signals.shared_cards_approx(df, 10, 6).collect()}
    for k, v in want.items():
        exact = len(v[1])
        if exact >= 6 / 0.95:
            assert abs(approx[k] - exact) <= 0.05 * exact
        if exact < 0.95 * 6:
            assert k not in approx


def test_customer_windows_and_refund_abuse(spark):
    df, rows = _current(spark)
    want = _windows(rows, 1, 2)
    got = {(r.customer_id, r.window_start): (r.orders, r.cards) for r in signals.customer_velocity(df).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
    per = defaultdict(lambda: [0, 0])
    for r in rows:
        if r[1] is not None:
            per[r[1]][0] += 1
            per[r[1]][1] += r[5] == "refunded"
    expect = {c: (o, f) for c, (o, f) in per.items() if f >= 4 and f / o >= 0.3}
    got = {r.customer_id: (r.orders, r.refunds) for r in signals.refund_abuse(df, 4, 0.3).collect()}
    assert got == expect


FEED = ("order_id string, customer_id string, customer_email string, card_id string, zone string, amount double, "
        "status string, order_ts string, updated_at string, batch string, source_file string")


def test_erasure_matches_by_id_and_linked_email(spark):
    # Made-up people and addresses.
    feed_rows = [
        ("o1", "C1", "c1@example.com", "K", "Z", 1.0, "placed", None, None, "b", "f"),
        ("o2", None, " C1@EXAMPLE.com ", "K", "Z", 1.0, "placed", None, None, "b", "f"),  # lost id, kept email
        ("o3", "C2", "c2@example.com", "K", "Z", 1.0, "placed", None, None, "b", "f"),
        ("o4", "C3", "other@example.com", "K", "Z", 1.0, "placed", None, None, "b", "f"),
        ("o5", None, None, "K", "Z", 1.0, "placed", None, None, "b", "f"),
    ]
    feed = spark.createDataFrame(feed_rows, FEED)
    requests = spark.createDataFrame([(1, "C1", None, dt.datetime(2025, 1, 1)),
                                      (2, None, "OTHER@example.com ", dt.datetime(2025, 1, 2)),
                                      (3, "C9", None, dt.datetime(2025, 1, 3))],
                                     "request_id long, customer_id string, customer_email string, requested_at timestamp")
    ids, emails = privacy.subject_keys(requests, feed)
    kept = sorted(r.order_id for r in privacy.erase(feed, ids, emails).collect())
    assert kept == ["o3", "o5"]
    again = privacy.erase(privacy.erase(feed, ids, emails), ids, emails)
    assert sorted(r.order_id for r in again.collect()) == kept
    audit = {r.request_id: r.feed_rows for r in privacy.erasure_audit(requests, feed, feed.limit(0)).collect()}
    assert audit == {1: 2, 2: 1, 3: 0}


def test_run_log_readers(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        (t0, "r1", "bronze", 10, None), (t0 + dt.timedelta(minutes=3), "r1", "bronze", 11, "retry"),
        (t0 + dt.timedelta(minutes=3), "r1", "bronze", 11, "retry"),
        (t0 + dt.timedelta(days=1), "r2", "bronze", 11, None),
        (t0 + dt.timedelta(days=2), "manual", "bronze", 0, None),
        (t0, "r1", "silver", 5, None),
    ]
    log = spark.createDataFrame(rows, runlog.LOG_SCHEMA)
    latest = {(r.run_id, r.step): r.rows for r in runlog.latest_entries(log).collect()}
    assert latest == {("r1", "bronze"): 11, ("r2", "bronze"): 11, ("manual", "bronze"): 0, ("r1", "silver"): 5}
    moved = {(r.step, r.run_id): r.rows_moved for r in runlog.rows_moved(log).collect()}
    assert moved == {("bronze", "r1"): None, ("bronze", "r2"): 0, ("bronze", "manual"): -11, ("silver", "r1"): None}
    health = {r.step: r for r in runlog.run_health(log, t0 + dt.timedelta(days=2), 86400).collect()}
    assert health["silver"].stale and not health["bronze"].stale
    assert (health["bronze"].runs, health["bronze"].zero_runs, health["bronze"].unchanged_runs) == (3, 1, 1)
    retried = {(r.run_id, r.step): (r.entries, r.distinct_rows) for r in runlog.retried_steps(log).collect()}
    assert retried == {("r1", "bronze"): (3, 2)}


def test_category_variants_find_case_space_and_unicode_forms(spark):
    zones = ["Quai Sainte-Élise", "Quai Sainte-Élise", "quai sainte-élise ", "Northgate", "Northgate"]
    feed = spark.createDataFrame([(f"o{i}", z, "placed") for i, z in enumerate(zones)],
                                 "order_id string, zone string, status string")
    got = {(r.column_name, r.raw_value): (r.normal_form, r.rows) for r in category_variants(feed).collect()}
    assert set(got) == {("zone", z) for z in zones[:3]}
    assert {v[0] for v in got.values()} == {"quai sainte-élise"}
