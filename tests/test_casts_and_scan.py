"""Safe casts and landing-line parsing on the awkward values a feed really sends."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


from orderlake.functions import batch_stamp, batch_time, email_key, safe_amount, safe_instant, utc_date
from orderlake.sources import parse_lines, read_landing_or_empty


def test_amount_rounds_half_away_from_zero_and_overflow_is_null(spark):
    values = [12.345, -0.005, 99999999.99, 99999999.995, 1e8, float("nan"), 1.005, None]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r[0] for r in df.select(safe_amount("a")).collect()]
    assert got == [Decimal("12.35"), Decimal("-0.01"), Decimal("99999999.99"), None, None, None,
                   Decimal("1.01"), None]


def test_instants_are_strict_iso(spark):
    texts = ["2025-03-01T23:30:00-02:00", "2025-03-01T23:30:00Z", "2025-03-01T23:30:00", "2025-02-30T00:00:00+00:00",
             "junk", "", "n/a", "2024", "2025-03-01 23:30:00", "01/03/2025 10:00", None]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(safe_instant("s")).collect()]
    assert got[:3] == [dt.datetime(2025, 3, 2, 1, 30), dt.datetime(2025, 3, 1, 23, 30), dt.datetime(2025, 3, 1, 23, 30)]
    assert got[3:] == [None] * 8


def test_days_stamps_and_emails(spark):
    df = spark.createDataFrame([("2025-03-01T23:30:00-02:00", "20250202T013000Z", "  C1@Example.COM \t")],
                               "s string, b string, e string")
    r = df.select(utc_date(safe_instant("s")).alias("d"), batch_time("b").alias("bt"),
                  batch_stamp(batch_time("b")).alias("back"), email_key("e").alias("e")).first()
    assert r.d == dt.date(2025, 3, 2)
    assert r.bt == dt.datetime(2025, 2, 2, 1, 30) and r.back == "20250202T013000Z"
    assert r.e == "c1@example.com"


LINES = [
    '{"order_id":"a","amount":12.5,"zone":"Nord"}',   # plain record
    '{"order_id":"b","amount":"12.5"}',               # quoted number: NULL amount
    '{"order_id":"c","amount":"NaN"}',                # quoted NaN is NaN
    '{"order_id":"d","customer_id":7,"zone":{"x":1},"status":true}',  # any value as text
    '{"order_id":"e","amou',                         # truncated: every field NULL
    '{"order_id":"f"} trailing',                     # trailing junk: every field NULL
    '[{"order_id":"g"}]',                            # not an object: every field NULL
    "",                                              # blank: no row
    "   \t",                                         # white space only: no row
    '{"order_id":"h\\u00e9","extra":[1,2]}\r',       # escape decoded, undeclared ignored, CR tolerated
    '{"order_id":null,"amount":"+INF"}',             # JSON null and an infinity text
    '{"order_id":"i","amount":"INF","zone":"-NaN"}', # not one of the texts that stand for a number
]


def test_parse_lines(spark):
    lines = spark.createDataFrame([("20250101T000000Z", "landing/x/batch=20250101T000000Z/f.json", i + 1, l)
                                   for i, l in enumerate(LINES)], "batch string, file_name string, line_no long, line string")
    rows = parse_lines(lines, source_root="/lake").collect()
    assert len(rows) == len(LINES) - 2
    by_id = {r.order_id: r for r in rows if r.order_id}
    assert by_id["a"].amount == 12.5 and by_id["a"].zone == "Nord"
    assert by_id["b"].amount is None
    assert math.isnan(by_id["c"].amount)
    assert by_id["d"].customer_id == "7" and by_id["d"].zone == '{"x":1}' and by_id["d"].status == "true"
    assert "hé" in by_id
    broken = [r for r in rows if all(getattr(r, c) is None for c in ("order_id", "amount", "status", "zone"))]
    assert len(broken) == 3 + 0  # truncated, trailing junk, array
    inf = [r for r in rows if r.amount is not None and math.isinf(r.amount)]
    assert len(inf) == 1 and inf[0].order_id is None
    assert by_id["i"].amount is None and by_id["i"].zone == "-NaN"
    assert all(r.batch == "20250101T000000Z" for r in rows)
    assert all(r.source_file == "/lake/landing/x/batch=20250101T000000Z/f.json" for r in rows)


def test_missing_landing_folder_is_no_data(spark, tmp_path):
    df = read_landing_or_empty(spark, str(tmp_path / "missing"))
    assert df.count() == 0 and "batch" in df.columns


def test_lines_written_as_files_read_back_unchanged(spark, tmp_path):
    from orderlake.sources import read_landing_lines, write_lines
    # Made-up landing lines of two files in one batch, one with a carriage return.
    rows = [("20250101T000000Z", f"f{f}.json", n, f'{{"order_id":"{f}-{n}"}}' + ("\r" if n == 2 else ""))
            for f in (1, 2) for n in (1, 2, 3)]
    lines = spark.createDataFrame(rows, "batch string, file_name string, line_no long, line string")
    write_lines(lines, str(tmp_path / "landing"), files_per_batch=2)
    back = read_landing_lines(spark, str(tmp_path / "landing"))
    assert sorted((r.batch, r.line) for r in back.collect()) == sorted((r[0], r[3]) for r in rows)


def test_bare_numbers_in_text_fields_keep_their_digits(spark):
    from orderlake.sources import parse_lines
    lines = spark.createDataFrame([('{"customer_id":12.50,"zone":1e3,"order_id":"7.10","card_id":8,"amount":2.50}', "b", "f")],
                                  "line string, batch string, file_name string")
    row = parse_lines(lines).first()
    assert (row.customer_id, row.zone, row.order_id, row.card_id, row.amount) == ("12.50", "1e3", "7.10", "8", 2.5)


def test_numbers_inside_texts_and_objects_stay_as_sent(spark):
    from orderlake.sources import parse_lines
    note = r'7 \\ 8 \" 9 ' * 5000
    line = r'{"note":"%s","order_id":"a 1.50 \"2.0\"","zone":{"x":1.5,"y":"3"},"customer_id":-0.10,"amount":"NaN"}' % note
    row = parse_lines(spark.createDataFrame([(line, "b", "f")], "line string, batch string, file_name string")).first()
    assert (row.order_id, row.zone, row.customer_id) == ('a 1.50 "2.0"', '{"x":1.5,"y":"3"}', "-0.10")
