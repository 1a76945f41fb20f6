"""Reference SQL (DuckDB dialect) stating what the jobs compute, for testing them.

Each constant is a complete query over the input tables registered as views
under their names (``order_feed``, ``landing_json``, ``run_log``,
``erasure_requests``, ``column_classes``). The constants are written
independently of the Spark code: window functions instead of struct maxima,
DuckDB's JSON functions instead of variants. Times are returned as UTC
timestamps without zone.
"""

from ..functions import CURRENT_COLUMNS, LANDING_FIELDS

# Strict ISO-8601 instant with whole seconds and an optional offset; no offset means UTC.
_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$'"
_ISO_BARE = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$'"


def _instant(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, {_ISO}) THEN TRY_CAST(CASE WHEN regexp_matches({c}, {_ISO_BARE}) "
            f"THEN {c} || 'Z' ELSE {c} END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)")


def _amount(c: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(10,2))"


_VERSION_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "updated_at", "batch", "customer_id", "card_id", "zone", "amount", "status", "order_ts", "source_file"])

# Current orders: latest version per order_id (NULL ids are one order), email dropped, values cast.
CURRENT_ORDERS_CTE = f"""
typed_feed AS (
  SELECT order_id, customer_id, card_id, zone, {_amount('amount')} AS amount, status,
         {_instant('order_ts')} AS order_ts, {_instant('updated_at')} AS updated_at, batch, source_file
  FROM order_feed),
current_orders AS (
  SELECT order_id, customer_id, card_id, zone, amount, status, order_ts, updated_at, batch, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_DESC}) AS rn FROM typed_feed)
  WHERE rn = 1)"""

CURRENT_ORDERS_SQL = f"WITH {CURRENT_ORDERS_CTE}\nSELECT * FROM current_orders"

# Delivered orders and revenue per UTC order day and zone.
DAILY_REVENUE_CTE = f"""{CURRENT_ORDERS_CTE},
gold AS (
  SELECT CAST(order_ts AS DATE) AS order_date, zone, count(*) AS orders,
         CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
  FROM current_orders WHERE status = 'delivered' GROUP BY ALL)"""

DAILY_REVENUE_SQL = f"WITH {DAILY_REVENUE_CTE}\nSELECT * FROM gold"

# The middle batch: lower middle of the distinct batch stamps.
def _middle(table: str) -> str:
    return (f"(SELECT batch FROM (SELECT DISTINCT batch FROM {table} WHERE batch IS NOT NULL) ORDER BY batch "
            f"LIMIT 1 OFFSET (SELECT (count(DISTINCT batch) - 1) // 2 FROM {table}))")


# Parsed landing records: a line is a record when it is one complete JSON object.
_FIELD_TEXT = ["order_id", "customer_id", "customer_email", "card_id", "zone", "status", "order_ts", "updated_at"]
_AMOUNT_JSON = """(CASE WHEN is_obj THEN CASE
    WHEN json_type(line, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.amount') AS DOUBLE)
    WHEN json_type(line, '$.amount') = 'VARCHAR' THEN CASE
      WHEN json_extract_string(line, '$.amount') = 'NaN' THEN CAST('NaN' AS DOUBLE)
      WHEN json_extract_string(line, '$.amount') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE)
      WHEN json_extract_string(line, '$.amount') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE)
    END END END)"""

LANDING_LINES_CTE = r"""
landing_lines AS (
  SELECT batch, file_name, line_no, line,
         regexp_matches(line, '^\s*$') AS is_blank,
         (NOT regexp_matches(line, '^\s*$')) AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_obj
  FROM landing_json)"""

LANDING_RECORDS_CTE = LANDING_LINES_CTE + ",\nlanding_records AS (\n  SELECT " + ", ".join(
    [f"CASE WHEN is_obj THEN json_extract_string(line, '$.{f}') END AS {f}" for f in _FIELD_TEXT[:5]]
    + [f"{_AMOUNT_JSON} AS amount"]
    + [f"CASE WHEN is_obj THEN json_extract_string(line, '$.{f}') END AS {f}" for f in _FIELD_TEXT[5:]]
) + ", batch, file_name, line_no\n  FROM landing_lines WHERE NOT is_blank)"

_NINE = "order_id, customer_id, customer_email, card_id, zone, amount, status, order_ts, updated_at"

# Landing records of the batches from the middle batch of the landing lines on.
BATCH_RANGE_SCAN_SQL = f"""WITH {LANDING_RECORDS_CTE}
SELECT {_NINE}, batch FROM landing_records WHERE batch >= {_middle('landing_json')}"""

# Landing records with their values cast.
LANDED_VERSIONS_CTE = f"""{LANDING_RECORDS_CTE},
typed AS (
  SELECT order_id, customer_id, card_id, zone, {_amount('amount')} AS amount, status,
         {_instant('order_ts')} AS order_ts, {_instant('updated_at')} AS updated_at, batch, file_name AS source_file
  FROM landing_records)"""

# Gold built from the landing lines (the end-to-end run).
ORDERS_END_TO_END_SQL = f"""WITH {LANDED_VERSIONS_CTE},
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_DESC}) AS rn FROM typed)
        WHERE rn = 1)
SELECT CAST(order_ts AS DATE) AS order_date, zone, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM cur WHERE status = 'delivered' GROUP BY ALL"""

# The tables' sizes and gold's totals after one run per month over the landing lines.
MONTHLY_RUNS_SQL = f"""WITH {LANDED_VERSIONS_CTE},
months AS (SELECT substr(batch, 1, 6) AS month, max(batch) AS last_batch FROM landing_json GROUP BY ALL),
loaded AS (SELECT last_batch, count(*) FILTER (WHERE substr(batch, 1, 6) = month) AS new_rows, count(*) AS bronze_rows
           FROM months JOIN typed ON batch <= last_batch GROUP BY ALL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY last_batch, order_id ORDER BY {_VERSION_DESC}) AS rn
                       FROM months JOIN typed ON batch <= last_batch) WHERE rn = 1),
silver AS (SELECT last_batch, count(*) AS silver_rows FROM cur GROUP BY ALL),
gold AS (SELECT last_batch, CAST(order_ts AS DATE) AS order_date, zone, count(*) AS orders, sum(amount) AS revenue
         FROM cur WHERE status = 'delivered' GROUP BY ALL)
SELECT last_batch, new_rows, bronze_rows, silver_rows, count(*) AS gold_rows, sum(orders) AS delivered_orders,
       CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue
FROM loaded JOIN silver USING (last_batch) JOIN gold USING (last_batch) GROUP BY ALL"""

FILE_ROW_COUNTS_SQL = f"""WITH {LANDING_LINES_CTE}
SELECT file_name, batch, count(*) AS lines, count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE NOT is_blank) AS records, count(*) FILTER (WHERE NOT is_blank AND NOT is_obj) AS broken
FROM landing_lines GROUP BY file_name, batch"""

JSON_CORRUPT_LINES_SQL = f"""WITH {LANDING_LINES_CTE}
SELECT file_name, line_no, batch, line FROM landing_lines WHERE NOT is_blank AND NOT is_obj"""

UNDECLARED_FIELDS_SQL = f"""WITH {LANDING_LINES_CTE},
keys AS (SELECT DISTINCT file_name, line_no, batch, field FROM
          (SELECT file_name, line_no, batch, unnest(json_keys(line)) AS field FROM landing_lines WHERE is_obj))
SELECT field, count(*) AS lines, min(batch) AS first_batch, max(batch) AS last_batch
FROM keys WHERE field NOT IN ({", ".join(repr(f) for f in _NINE.split(", "))}) GROUP BY field"""

TYPE_MISMATCH_FIELDS_SQL = f"""WITH {LANDING_RECORDS_CTE},
typed AS (SELECT r.*, l.line, l.is_obj FROM landing_records r JOIN landing_lines l USING (file_name, line_no)),
flags AS (
  SELECT batch, 'amount' AS field FROM typed
  WHERE coalesce(CASE WHEN is_obj THEN json_type(line, '$.amount') END, 'NULL') <> 'NULL' AND amount IS NULL)
SELECT batch, field, count(*) AS lines FROM flags GROUP BY batch, field"""

SAFE_CASTS_SQL = f"""SELECT order_id, {_amount('amount')} AS amount, {_instant('order_ts')} AS order_ts,
       {_instant('updated_at')} AS updated_at, batch, source_file FROM order_feed"""

CAST_FAILURES_SQL = f"""WITH f AS (
  SELECT batch, 'amount' AS column_name FROM order_feed WHERE amount IS NOT NULL AND {_amount('amount')} IS NULL
  UNION ALL SELECT batch, 'order_ts' FROM order_feed WHERE order_ts IS NOT NULL AND {_instant('order_ts')} IS NULL
  UNION ALL SELECT batch, 'updated_at' FROM order_feed WHERE updated_at IS NOT NULL AND {_instant('updated_at')} IS NULL)
SELECT batch, column_name, count(*) AS failures FROM f GROUP BY ALL"""

_REASONS = """list_filter([
    CASE WHEN amount IS NULL THEN 'amount_null' END,
    CASE WHEN amount < 0 THEN 'amount_negative' END,
    CASE WHEN status IS NULL OR status NOT IN ('placed', 'delivered', 'cancelled', 'refunded') THEN 'status_unknown' END,
    CASE WHEN customer_id IS NULL THEN 'customer_missing' END], lambda x: x IS NOT NULL)"""

QUARANTINE_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT * FROM (SELECT *, {_REASONS} AS reasons FROM current_orders) WHERE len(reasons) > 0"""

QUARANTINE_SUMMARY_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT batch, reason, count(*) AS rows FROM (SELECT batch, unnest({_REASONS}) AS reason FROM current_orders)
GROUP BY ALL"""

QUALITY_GATE_SQL = f"""WITH {CURRENT_ORDERS_CTE},
c AS (SELECT count(*) AS rows, count(*) FILTER (WHERE len({_REASONS}) > 0) AS bad_rows FROM current_orders)
SELECT rows, bad_rows, CASE WHEN rows = 0 THEN 0.0 ELSE bad_rows / rows END AS bad_share, CAST(0.05 AS DOUBLE) AS max_share,
       (CASE WHEN rows = 0 THEN 0.0 ELSE bad_rows / rows END) <= 0.05 AS passed FROM c"""

GOLD_RECONCILIATION_SQL = f"""WITH {DAILY_REVENUE_CTE},
s AS (SELECT count(*) AS silver_orders, CAST(sum(amount) AS DECIMAL(30,2)) AS silver_revenue
      FROM current_orders WHERE status = 'delivered'),
g AS (SELECT CAST(coalesce(sum(orders), 0) AS BIGINT) AS gold_orders, CAST(sum(revenue) AS DECIMAL(30,2)) AS gold_revenue FROM gold)
SELECT silver_orders, gold_orders, silver_revenue, gold_revenue,
       silver_orders = gold_orders AND silver_revenue IS NOT DISTINCT FROM gold_revenue AS ok FROM s, g"""

REVENUE_CUBE_SQL = f"""WITH {DAILY_REVENUE_CTE}
SELECT order_date, zone, CAST(grouping(order_date, zone) AS INTEGER) AS grouping_id,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue
FROM gold GROUP BY CUBE (order_date, zone)"""

GOLD_RESTATEMENTS_SQL = f"""WITH {DAILY_REVENUE_CTE},
old_typed AS (SELECT * FROM typed_feed WHERE batch <= {_middle('order_feed')}),
old_cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_DESC}) AS rn
            FROM old_typed) WHERE rn = 1),
old_gold AS (SELECT CAST(order_ts AS DATE) AS order_date, zone, count(*) AS orders,
             CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM old_cur WHERE status = 'delivered' GROUP BY ALL),
j AS (SELECT coalesce(n.order_date, o.order_date) AS order_date, coalesce(n.zone, o.zone) AS zone,
             o.orders AS old_orders, n.orders AS new_orders, o.revenue AS old_revenue, n.revenue AS new_revenue,
             o.orders IS NULL AS no_old, n.orders IS NULL AS no_new
      FROM old_gold o FULL OUTER JOIN gold n
        ON o.order_date IS NOT DISTINCT FROM n.order_date AND o.zone IS NOT DISTINCT FROM n.zone)
SELECT order_date, zone, old_orders, new_orders, old_revenue, new_revenue,
       CASE WHEN no_old THEN 'added' WHEN no_new THEN 'removed' ELSE 'changed' END AS change
FROM j WHERE no_old OR no_new OR old_orders <> new_orders OR old_revenue IS DISTINCT FROM new_revenue"""

GOLD_BACKFILL_SQL = f"""WITH {DAILY_REVENUE_CTE},
days AS (SELECT DISTINCT CAST({_instant('order_ts')} AS DATE) AS d FROM order_feed
         WHERE batch > {_middle('order_feed')})
SELECT * FROM gold WHERE order_date IS NULL OR order_date IN (SELECT d FROM days WHERE d IS NOT NULL)"""

_VERSION_DESC_RAW = _VERSION_DESC.replace("updated_at DESC", "updated_at_t DESC").replace(
    "amount DESC", "amount_d DESC").replace("order_ts DESC", "order_ts_t DESC") + \
    ", updated_at DESC NULLS LAST, order_ts DESC NULLS LAST, amount DESC NULLS LAST, customer_email DESC NULLS LAST"
_VERSION_ASC_RAW = _VERSION_DESC_RAW.replace(" DESC NULLS LAST", " ASC NULLS FIRST")

_RAW_TYPED = f"""raw_typed AS (
  SELECT *, {_amount('amount')} AS amount_d, {_instant('order_ts')} AS order_ts_t,
         {_instant('updated_at')} AS updated_at_t FROM order_feed)"""

RANK_VERSIONS_SQL = f"""WITH {_RAW_TYPED}
SELECT order_id, customer_id, customer_email, card_id, zone, amount, status, order_ts, updated_at, batch, source_file,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_DESC_RAW}) AS INTEGER) AS version_rank
FROM raw_typed"""

STATUS_TRANSITIONS_SQL = f"""WITH {_RAW_TYPED},
seq AS (SELECT status, lag(status) OVER w AS from_status, row_number() OVER w AS n
        FROM raw_typed WHERE order_id IS NOT NULL
        WINDOW w AS (PARTITION BY order_id ORDER BY {_VERSION_ASC_RAW}))
SELECT from_status, status AS to_status, count(*) AS transitions
FROM seq WHERE n > 1 AND from_status IS DISTINCT FROM status GROUP BY ALL"""

ORDER_HISTORY_SQL = f"""WITH {_RAW_TYPED},
seq AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_ASC_RAW}) AS n,
               count(*) OVER (PARTITION BY order_id) AS versions
        FROM raw_typed WHERE order_id IS NOT NULL),
payloads AS (SELECT order_id, count(*) AS distinct_versions FROM
             (SELECT DISTINCT {_NINE} FROM order_feed WHERE order_id IS NOT NULL) GROUP BY order_id)
SELECT s.order_id, any_value(versions) AS versions, any_value(p.distinct_versions) AS distinct_versions,
       min(batch) AS first_batch, max(batch) AS last_batch, count(DISTINCT batch) AS batches,
       max(CASE WHEN n = 1 THEN status END) AS first_status, max(CASE WHEN n = versions THEN status END) AS latest_status
FROM seq s JOIN payloads p USING (order_id) GROUP BY s.order_id"""

DUPLICATE_ORDER_KEYS_SQL = "SELECT order_id, count(*) AS rows FROM order_feed GROUP BY order_id HAVING count(*) > 1"

LATEST_BATCH_SQL = "SELECT max(batch) AS latest_batch FROM order_feed"

OPEN_ORDERS_SQL = """SELECT * FROM order_feed
WHERE status = 'placed' AND batch = (SELECT max(batch) FROM order_feed)"""

RESEND_PROFILE_SQL = f"""WITH p AS (SELECT batch, {_NINE}, count(*) AS n FROM order_feed GROUP BY ALL)
SELECT batch, sum(n)::BIGINT AS rows, count(*) AS payloads, (sum(n) - count(*))::BIGINT AS resends FROM p GROUP BY batch"""

LATE_ARRIVALS_SQL = f"""WITH o AS (
  SELECT order_id, min(batch) AS first_batch, min({_instant('order_ts')}) AS order_ts
  FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, order_ts, first_batch,
       CAST(epoch(strptime(first_batch, '%Y%m%dT%H%M%SZ')) - epoch(order_ts) AS BIGINT) AS lag_seconds
FROM o WHERE order_ts IS NOT NULL AND epoch(strptime(first_batch, '%Y%m%dT%H%M%SZ')) - epoch(order_ts) > 86400"""

VERSION_CONFLICTS_SQL = f"""WITH t AS (SELECT *, {_instant('updated_at')} AS u FROM order_feed WHERE order_id IS NOT NULL),
m AS (SELECT order_id, max(u) AS u FROM t GROUP BY order_id),
tied AS (SELECT t.* FROM t JOIN m USING (order_id, u))
SELECT order_id, u AS updated_at, count(DISTINCT (customer_id, card_id, zone, amount, status, order_ts)) AS variants,
       count(*) AS rows
FROM tied GROUP BY order_id, u HAVING count(DISTINCT (customer_id, card_id, zone, amount, status, order_ts)) >= 2"""

NEVER_COMPLETED_SQL = f"""WITH {CURRENT_ORDERS_CTE},
b AS (SELECT DISTINCT batch FROM order_feed)
SELECT order_id, customer_id, zone, order_ts, c.batch, (SELECT count(*) FROM b WHERE b.batch > c.batch) AS batches_since
FROM current_orders c WHERE order_id IS NOT NULL AND status = 'placed' AND c.batch < (SELECT max(batch) FROM order_feed)"""

BATCH_CALENDAR_SQL = """SELECT batch, try_strptime(batch, '%Y%m%dT%H%M%SZ') AS batch_time, count(*) AS rows,
       count(DISTINCT source_file) AS files, count(DISTINCT order_id) AS orders FROM order_feed GROUP BY batch"""

RETAIN_BATCHES_SQL = """SELECT * FROM order_feed WHERE batch >= (
  SELECT strftime(max(try_strptime(batch, '%Y%m%dT%H%M%SZ')) - INTERVAL 30 DAY, '%Y%m%dT%H%M%SZ') FROM order_feed)"""

DROP_PERSONAL_COLUMNS_SQL = "SELECT * EXCLUDE (customer_email) FROM order_feed"

_SILVER_GOLD_COLUMNS = """(VALUES ('silver', 'order_id'), ('silver', 'customer_id'), ('silver', 'card_id'),
  ('silver', 'zone'), ('silver', 'amount'), ('silver', 'status'), ('silver', 'order_ts'), ('silver', 'updated_at'),
  ('silver', 'batch'), ('silver', 'source_file'), ('gold', 'order_date'), ('gold', 'zone'), ('gold', 'orders'),
  ('gold', 'revenue')) AS o(table_name, column_name)"""

PII_LEAK_CHECK_SQL = f"""SELECT table_name, column_name FROM {_SILVER_GOLD_COLUMNS}
WHERE lower(trim(column_name)) IN (SELECT lower(trim(column_name)) FROM column_classes
                                   WHERE lower(trim(class)) = 'restricted')"""

SILVER_CHECKS_SQL = f"""WITH {CURRENT_ORDERS_CTE},
d AS (SELECT count(*) AS n FROM (SELECT order_id FROM current_orders GROUP BY order_id HAVING count(*) > 1)),
leaks AS (SELECT string_agg(column_name, ',' ORDER BY column_name) AS names FROM {_SILVER_GOLD_COLUMNS}
          WHERE table_name = 'silver' AND lower(column_name) IN
            (SELECT lower(trim(column_name)) FROM column_classes WHERE lower(trim(class)) = 'restricted'))
SELECT 'unique_order_id' AS check_name, n = 0 AS ok, CAST(n AS VARCHAR) AS detail FROM d
UNION ALL SELECT 'no_personal_columns', names IS NULL, coalesce(names, '') FROM leaks"""

CATEGORY_VARIANTS_SQL = """WITH v AS (
  SELECT 'zone' AS column_name, zone AS raw_value FROM order_feed WHERE zone IS NOT NULL
  UNION ALL SELECT 'status', status FROM order_feed WHERE status IS NOT NULL),
c AS (SELECT column_name, raw_value, lower(nfc_normalize(trim(raw_value))) AS normal_form, count(*) AS rows
      FROM v GROUP BY column_name, raw_value)
SELECT column_name, raw_value, normal_form, rows FROM c
WHERE (column_name, normal_form) IN (SELECT (column_name, normal_form) FROM c GROUP BY ALL HAVING count(*) >= 2)"""

_LOG = "(SELECT logged_at AT TIME ZONE 'UTC' AS logged_at, run_id, step, rows, note FROM run_log)"
_LATEST_LOG = f"""latest AS (SELECT logged_at, run_id, step, rows, note FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, rows DESC, note DESC NULLS LAST) AS rn
  FROM {{log}}) WHERE rn = 1),
moved AS (SELECT step, run_id, logged_at, rows,
                 rows - lag(rows) OVER (PARTITION BY step ORDER BY logged_at, run_id) AS rows_moved FROM latest)"""

RUN_LOG_LATEST_SQL = f"WITH {_LATEST_LOG.format(log=_LOG)}\nSELECT * FROM latest"

ROWS_MOVED_SQL = f"WITH {_LATEST_LOG.format(log=_LOG)}\nSELECT * FROM moved"

RUN_HEALTH_SQL = f"""WITH as_of_time AS (SELECT max(logged_at) AS t FROM {_LOG}),
{_LATEST_LOG.format(log=f"(SELECT * FROM {_LOG} WHERE logged_at <= (SELECT t FROM as_of_time))")}
SELECT step, max(logged_at) AS last_logged_at,
       CAST(epoch((SELECT t FROM as_of_time)) - epoch(max(logged_at)) AS BIGINT) AS age_seconds,
       epoch((SELECT t FROM as_of_time)) - epoch(max(logged_at)) > 86400 AS stale,
       count(*) AS runs, count(*) FILTER (WHERE rows = 0) AS zero_runs,
       count(*) FILTER (WHERE rows_moved = 0) AS unchanged_runs
FROM moved GROUP BY step"""

RETRIED_STEPS_SQL = f"""SELECT run_id, step, count(*) AS entries, count(DISTINCT rows) AS distinct_rows,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM {_LOG} GROUP BY run_id, step HAVING count(*) >= 2"""

_WINDOWED = """windowed AS (
  SELECT *, to_timestamp(floor(epoch(order_ts) / 600) * 600) AT TIME ZONE 'UTC' AS window_start,
         to_timestamp(floor(epoch(order_ts) / 600) * 600 + 600) AT TIME ZONE 'UTC' AS window_end
  FROM current_orders WHERE order_ts IS NOT NULL)"""

SHARED_CARDS_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {_WINDOWED}
SELECT card_id, window_start, window_end, count(DISTINCT customer_id) AS customers, count(*) AS orders
FROM windowed WHERE card_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT customer_id) >= 6"""

CARD_VELOCITY_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {_WINDOWED}
SELECT card_id, window_start, window_end, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS spend,
       count(DISTINCT customer_id) AS customers
FROM windowed WHERE card_id IS NOT NULL GROUP BY ALL"""

CUSTOMER_VELOCITY_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {_WINDOWED}
SELECT customer_id, window_start, window_end, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS spend,
       count(DISTINCT card_id) AS cards
FROM windowed WHERE customer_id IS NOT NULL GROUP BY ALL"""

_REFUND_ABUSE = """refund_abuse AS (
  SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE status = 'refunded') AS refunds,
         count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate
  FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING count(*) FILTER (WHERE status = 'refunded') >= 4
     AND count(*) FILTER (WHERE status = 'refunded') / count(*) >= 0.5)"""

REFUND_ABUSE_SQL = f"WITH {CURRENT_ORDERS_CTE}, {_REFUND_ABUSE}\nSELECT * FROM refund_abuse"

FRAUD_SIGNALS_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {_WINDOWED}, {_REFUND_ABUSE},
shared AS (SELECT card_id, window_start, window_end, count(DISTINCT customer_id) AS customers
           FROM windowed WHERE card_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT customer_id) >= 6)
SELECT 'shared_card' AS signal_type, card_id AS entity, window_start, window_end, customers AS measure FROM shared
UNION ALL
SELECT 'refund_abuse', customer_id, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), refunds FROM refund_abuse"""

# Shared-card windows over every landed row (not only latest versions), as the live job keeps them.
LANDED_SHARED_CARDS_SQL = """WITH t AS (
  SELECT card_id, customer_id, order_id, """ + _instant("order_ts") + """ AS order_ts FROM order_feed),
w AS (SELECT *, to_timestamp(floor(epoch(order_ts) / 600) * 600) AT TIME ZONE 'UTC' AS window_start,
             to_timestamp(floor(epoch(order_ts) / 600) * 600 + 600) AT TIME ZONE 'UTC' AS window_end
      FROM t WHERE order_ts IS NOT NULL AND card_id IS NOT NULL)
SELECT card_id, window_start, window_end, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM w GROUP BY ALL HAVING count(DISTINCT customer_id) >= 6"""

# Erasure: subjects' ids and normalised emails, including emails of records carrying a subject's id.
_EMAIL = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
ERASURE_CTE = LANDING_RECORDS_CTE + f""",
subject_ids AS (SELECT DISTINCT customer_id FROM erasure_requests WHERE customer_id IS NOT NULL),
subject_emails AS (
  SELECT {_EMAIL.format(c='customer_email')} AS email FROM erasure_requests
  UNION SELECT {_EMAIL.format(c='customer_email')} FROM order_feed WHERE customer_id IN (SELECT customer_id FROM subject_ids)
  UNION SELECT {_EMAIL.format(c='customer_email')} FROM landing_records WHERE customer_id IN (SELECT customer_id FROM subject_ids))"""

_ERASED = ("(customer_id IN (SELECT customer_id FROM subject_ids) OR "
           + _EMAIL.format(c="customer_email") + " IN (SELECT email FROM subject_emails WHERE email IS NOT NULL))")

ERASE_SUBJECTS_SQL = f"WITH {ERASURE_CTE}\nSELECT * FROM order_feed WHERE NOT coalesce({_ERASED}, false)"

ERASE_LANDING_LINES_SQL = f"""WITH {ERASURE_CTE}
SELECT l.file_name, l.line_no, l.batch, l.line FROM landing_json l
LEFT JOIN landing_records r USING (file_name, line_no)
WHERE NOT coalesce({_ERASED.replace('customer_id IN', 'r.customer_id IN').replace('(customer_email', '(r.customer_email')}, false)"""

ERASURE_AUDIT_SQL = f"""WITH {LANDING_RECORDS_CTE},
req AS (SELECT request_id, customer_id, {_EMAIL.format(c='customer_email')} AS email FROM erasure_requests),
ids AS (SELECT customer_id, {_EMAIL.format(c='customer_email')} AS email FROM order_feed
        UNION ALL SELECT customer_id, {_EMAIL.format(c='customer_email')} FROM landing_records),
req_emails AS (SELECT request_id, email FROM req WHERE email IS NOT NULL
               UNION SELECT r.request_id, i.email FROM req r JOIN ids i ON r.customer_id = i.customer_id
               WHERE i.email IS NOT NULL),
feed_m AS (SELECT r.request_id, count(*) AS n FROM req r JOIN order_feed f
           ON f.customer_id = r.customer_id OR {_EMAIL.format(c='f.customer_email')} IN
              (SELECT email FROM req_emails e WHERE e.request_id = r.request_id) GROUP BY r.request_id),
land_m AS (SELECT r.request_id, count(*) AS n FROM req r JOIN landing_records f
           ON f.customer_id = r.customer_id OR {_EMAIL.format(c='f.customer_email')} IN
              (SELECT email FROM req_emails e WHERE e.request_id = r.request_id) GROUP BY r.request_id)
SELECT q.request_id, coalesce(feed_m.n, 0) AS feed_rows, coalesce(land_m.n, 0) AS landing_lines
FROM erasure_requests q LEFT JOIN feed_m USING (request_id) LEFT JOIN land_m USING (request_id)"""

_FIRST_LANDING = f"""first_landing AS (
  SELECT order_id, min(batch) AS first_batch, min({_instant('order_ts')}) AS order_ts
  FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id)"""

LANDING_LAG_PROFILE_SQL = f"""WITH {_FIRST_LANDING},
l AS (SELECT first_batch AS batch,
             CAST(epoch(strptime(first_batch, '%Y%m%dT%H%M%SZ')) - epoch(order_ts) AS BIGINT) AS lag
      FROM first_landing WHERE order_ts IS NOT NULL)
SELECT batch, count(*) AS new_orders, count(*) FILTER (WHERE lag > 86400) AS late_orders,
       min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds FROM l GROUP BY batch"""

REFUND_LATENCY_SQL = f"""WITH o AS (
  SELECT order_id,
         min(CASE WHEN status = 'delivered' THEN {_instant('updated_at')} END) AS delivered_at,
         min(CASE WHEN status = 'refunded' THEN {_instant('updated_at')} END) AS refunded_at
  FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT CAST(refunded_at AS DATE) AS refund_date,
             CAST(epoch(refunded_at) - epoch(delivered_at) AS BIGINT) AS latency
      FROM o WHERE delivered_at IS NOT NULL AND refunded_at IS NOT NULL AND refunded_at >= delivered_at)
SELECT refund_date, count(*) AS refunds, min(latency) AS min_latency_seconds, max(latency) AS max_latency_seconds,
       CAST(sum(latency) AS BIGINT) AS total_latency_seconds FROM l GROUP BY refund_date"""

ZONE_CONFORMED_REVENUE_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT CAST(order_ts AS DATE) AS order_date, lower(nfc_normalize(trim(zone))) AS zone_normal, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT zone) AS spellings
FROM current_orders WHERE status = 'delivered' GROUP BY ALL"""

# Gold as of every batch, and per (day, zone) the longest runs of successive batches with equal figures.
GOLD_HISTORY_SQL = f"""WITH {CURRENT_ORDERS_CTE},
calendar AS (SELECT batch AS as_of, row_number() OVER (ORDER BY batch) AS n FROM (SELECT DISTINCT batch FROM order_feed)),
per_batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, batch ORDER BY {_VERSION_DESC}) AS rn FROM typed_feed) WHERE rn = 1),
ranked AS (SELECT c.as_of, c.n, t.*, row_number() OVER (PARTITION BY c.as_of, order_id ORDER BY {_VERSION_DESC}) AS place
           FROM calendar c JOIN (SELECT * EXCLUDE rn FROM per_batch) t ON t.batch <= c.as_of),
shown AS (SELECT as_of, n, CAST(order_ts AS DATE) AS order_date, zone, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
          FROM ranked WHERE place = 1 AND status = 'delivered' GROUP BY ALL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY order_date, zone, orders, revenue ORDER BY n) AS run FROM shown)
SELECT order_date, zone, min(as_of) AS from_batch, nullif(max(as_of), (SELECT max(as_of) FROM calendar)) AS to_batch, orders, revenue
FROM runs GROUP BY order_date, zone, orders, revenue, run"""

# Customers joined by cards used in shared-card windows, by following links as far as they go.
FRAUD_RINGS_SQL = f"""WITH RECURSIVE {CURRENT_ORDERS_CTE}, {_WINDOWED},
shared AS (SELECT card_id, window_start FROM windowed WHERE card_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT customer_id) >= 6),
used AS (SELECT customer_id, card_id, amount FROM windowed JOIN shared USING (card_id, window_start) WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM used a JOIN used b USING (card_id)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
rings AS (SELECT a AS customer_id, min(b) AS ring_id FROM reached GROUP BY a)
SELECT customer_id, ring_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS spend
FROM used JOIN rings USING (customer_id) GROUP BY ALL"""

# The orders whose current row came from the largest batch, with their current row without that batch.
WITHDRAW_BATCH_SQL = f"""WITH {CURRENT_ORDERS_CTE},
chosen AS (SELECT batch AS gone FROM order_feed GROUP BY batch ORDER BY count(*) DESC, batch DESC LIMIT 1),
remaining AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_DESC}) AS rn
                             FROM typed_feed, chosen WHERE batch <> gone) WHERE rn = 1)
SELECT c.order_id, CASE WHEN r.batch IS NULL THEN 'removed' ELSE 'reverted' END AS change, c.status AS old_status, c.amount AS old_amount,
       r.batch AS new_batch, r.status AS new_status, r.amount AS new_amount
FROM current_orders c JOIN chosen ON c.batch = gone LEFT JOIN remaining r ON c.order_id IS NOT DISTINCT FROM r.order_id"""

# Columns of the published tables in their declared types, with the best matching dictionary entry.
_PUBLISHED = {
    "bronze": [*[(c, "double" if c == "amount" else "string") for c in LANDING_FIELDS], ("batch", "string"), ("source_file", "string"), ("ingested_at", "timestamp")],
    "silver": [(c, {"amount": "decimal(10,2)", "order_ts": "timestamp", "updated_at": "timestamp"}.get(c, "string")) for c in CURRENT_COLUMNS],
    "gold": [("order_date", "date"), ("zone", "string"), ("orders", "bigint"), ("revenue", "decimal(20,2)")],
}
_PUBLISHED_ROWS = ", ".join(f"('{layer}', '{c}', '{t}')" for layer, columns in _PUBLISHED.items() for c, t in columns)
PUBLISH_CATALOG_SQL = f"""WITH {LANDED_VERSIONS_CTE},
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_DESC}) AS rn FROM typed) WHERE rn = 1),
gold AS (SELECT CAST(order_ts AS DATE) AS d, zone FROM cur WHERE status = 'delivered' GROUP BY ALL),
tables(layer, table_name, table_rows) AS (
  SELECT 'bronze', 'bronze_orders', (SELECT count(*) FROM typed) UNION ALL SELECT 'silver', 'silver_orders', (SELECT count(*) FROM cur)
  UNION ALL SELECT 'gold', 'gold_daily_revenue', (SELECT count(*) FROM gold)),
columns(layer, column_name, data_type) AS (VALUES {_PUBLISHED_ROWS}),
entries AS (SELECT c.layer, c.column_name, k.meaning, k.class,
                   row_number() OVER (PARTITION BY c.layer, c.column_name ORDER BY k.column_name <> c.column_name, k.column_name) AS rn
            FROM columns c JOIN column_classes k ON k.table_name = c.layer AND lower(k.column_name) = lower(c.column_name))
SELECT t.table_name, c.column_name, c.data_type, e.meaning, e.class, t.table_rows
FROM columns c JOIN tables t USING (layer) LEFT JOIN entries e ON e.layer = c.layer AND e.column_name = c.column_name AND e.rn = 1"""

# Deliveries per zone and UTC hour of the order time.
COURIER_ZONE_LOAD_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT zone, CAST(hour(order_ts) AS INTEGER) AS hour, count(*) AS deliveries FROM current_orders WHERE status = 'delivered' GROUP BY ALL"""
