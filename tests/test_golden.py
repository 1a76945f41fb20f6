"""Golden rows: each order counted once in its latest version, with the edge cases of the casts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.operators.metrics import daily_revenue
from orderlake.operators.versions import current_orders

B1, B2 = "20240302T000000Z", "20240303T000000Z"


def t(hhmm: str, day: str = "2024-03-01", offset: str = "+00:00") -> str:
    return f"{day}T{hhmm}:00{offset}"


# order_id, zone, amount, status, order_ts, updated_at, batch
ROWS = [
    ("a", "Z1", 10.00, "delivered", t("10:00"), t("10:30"), B1),
    ("a", "Z1", 10.00, "delivered", t("10:00"), t("10:30"), B1),
    ("b", "Z1", 20.00, "refunded", t("11:00"), t("15:00"), B1),
    ("b", "Z1", 20.00, "delivered", t("11:00"), t("11:30"), B2),
    ("c", "Z1", 5.50, "placed", t("23:50"), t("23:50"), B1),
    ("c", "Z1", 5.50, "delivered", t("23:50"), t("00:20", "2024-03-02"), B2),
    ("d", "Z2", 7.25, "delivered", t("23:30", offset="-02:00"), t("02:00", "2024-03-02"), B2),
    ("e", "Z1", None, "delivered", t("12:00"), t("12:30"), B1),
    ("f", "Z1", -3.00, "delivered", t("13:00"), t("13:30"), B1),
    ("g", "Z3", 1e8, "delivered", t("14:00"), t("14:30"), B1),
    ("h", "Z2", 4.00, "delivered", "junk", t("15:30"), B1),
    ("i", "Z2", 9.00, "delivered", t("16:00"), t("16:30"), B1),
    ("i", "Z2", 9.00, "refunded", t("16:00"), "junk", B2),
    ("j", "Z2", 8.00, "Delivered", t("17:00"), t("17:30"), B1),
    (None, "Z2", 1.00, "delivered", t("18:00"), t("18:30"), B1),
    (None, "Z2", 2.00, "delivered", t("19:00"), t("19:30"), B1),
    ("k", None, 6.00, "delivered", t("20:00"), t("20:30"), B1),
]

SCHEMA = ("order_id string, zone string, amount double, status string, order_ts string, updated_at string, "
          "batch string")


def feed(spark, rows=ROWS):
    df = spark.createDataFrame(rows, SCHEMA)
    # Customer, email and card are the same made-up constants on every row.
    return df.select(
        "order_id", F.lit("C00000001").alias("customer_id"), F.lit("c00000001@example.com").alias("customer_email"),
        F.lit("K00000001").alias("card_id"), "zone", "amount", "status", "order_ts", "updated_at", "batch",
        F.concat(F.lit("landing/batch="), "batch", F.lit("/part-0.json")).alias("source_file"))


def test_golden_gold(spark):
    f = feed(spark)
    assert f.count() == 17
    current = current_orders(f)
    assert current.count() == 12
    got = {(r.order_date, r.zone): (r.orders, r.revenue) for r in daily_revenue(current).collect()}
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert got == {
        (d1, None): (1, Decimal("6.00")),
        (d1, "Z1"): (4, Decimal("12.50")),
        (d1, "Z2"): (2, Decimal("11.00")),
        (d1, "Z3"): (1, None),
        (d2, "Z2"): (1, Decimal("7.25")),
        (None, "Z2"): (1, Decimal("4.00")),
    }


def test_latest_version_is_whole_row(spark):
    current = {r.order_id: r for r in current_orders(feed(spark)).collect()}
    assert current["b"].status == "refunded"          # newer version wins though it landed earlier
    assert current["i"].status == "delivered"         # an unparsable version time loses
    assert current[None].amount == Decimal("2.00")    # NULL ids are one order
    assert current["g"].amount is None                # overflow is NULL, not an error


def test_same_update_time_later_batch_wins_and_nulls_are_kept(spark):
    rows = [
        ("x", "Z1", 10.0, "delivered", t("10:00"), t("10:30"), B1),
        ("x", "Z1", 11.0, "delivered", t("10:00"), t("10:30"), B2),
        ("y", "Z1", 5.0, "placed", t("09:00"), t("09:00"), B1),
        ("y", "Z1", None, "delivered", t("09:00"), t("09:40"), B2),
    ]
    current = {r.order_id: r for r in current_orders(feed(spark, rows)).collect()}
    assert current["x"].amount == Decimal("11.00") and current["x"].batch == B2
    assert current["y"].amount is None and current["y"].status == "delivered"
