"""Laws of picking and merging versions, checked on generated feeds against plain Python."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.operators.quality import split_quarantine
from orderlake.operators.versions import current_orders, upsert_current

SCHEMA = ("order_id string, customer_id string, customer_email string, card_id string, zone string, "
          "amount double, status string, order_ts string, updated_at string, batch string, source_file string")

row = st.tuples(
    st.sampled_from(["o1", "o2", "o3", None]),
    st.sampled_from(["C1", "C2", None]),
    st.just("someone@example.com"),
    st.sampled_from(["K1", "K2"]),
    st.sampled_from(["Z1", "z1", None]),
    st.sampled_from([1.0, 2.5, -1.0, None, 1.005, 1e9]),
    st.sampled_from(["placed", "delivered", "refunded", "unknown", None]),
    st.just("2025-01-01T10:00:00Z"),
    st.sampled_from(["2025-01-01T10:00:00Z", "2025-01-01T11:00:00+00:00", "2025-01-01T12:00:00", "junk", None]),
    st.sampled_from(["20250102T013000Z", "20250103T013000Z"]),
    st.sampled_from(["a.json", "b.json"]),
)
feeds = st.lists(row, min_size=1, max_size=25)


def _dec(v):
    if v is None:
        return None
    d = Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(d) >= Decimal("1e8") else d


def _instant_key(s):
    # All generated times are the same day; the hour orders them, junk and NULL are lowest.
    if s is None or s == "junk":
        return None
    return s[11:19]


def _brute_current(rows):
    def key(r):
        vals = [_instant_key(r[8]), r[9], r[1], r[3], r[4], _dec(r[5]), r[6], r[7], r[10]]
        return tuple((v is not None, v if v is not None else "") for v in vals)
    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return {k: (v[1], v[3], v[4], _dec(v[5]), v[6], v[9]) for k, v in best.items()}


def _current_dict(df):
    return {r.order_id: (r.customer_id, r.card_id, r.zone, r.amount, r.status, r.batch) for r in df.collect()}


FAST = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(feeds)
def test_current_orders_equals_brute_force_and_ignores_order_and_resends(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    want = _brute_current(rows)
    assert _current_dict(current_orders(df)) == want
    again = spark.createDataFrame(list(reversed(rows)) + rows[:3], SCHEMA).repartition(3)
    assert _current_dict(current_orders(again)) == want


@FAST
@given(feeds, feeds)
def test_upsert_equals_full_rebuild_and_is_idempotent(spark, old, new):
    a, b = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    merged = upsert_current(current_orders(a), b)
    want = _current_dict(current_orders(a.unionByName(b)))
    assert _current_dict(merged) == want
    assert _current_dict(upsert_current(merged, b)) == want


@FAST
@given(feeds)
def test_quarantine_splits_current_orders_exactly(spark, rows):
    current = current_orders(spark.createDataFrame(rows, SCHEMA))
    good, bad = split_quarantine(current)
    g, b = set(r.order_id for r in good.collect()), set(r.order_id for r in bad.collect())
    assert not (g & b) and (g | b) == set(r.order_id for r in current.collect())
    assert good.count() + bad.count() == current.count()
