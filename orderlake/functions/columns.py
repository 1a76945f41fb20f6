"""Column-level building blocks shared by every job.

All functions here return :class:`pyspark.sql.Column` expressions built from
``pyspark.sql.functions`` only, so they stay inside whole-stage codegen and are
pushed through Catalyst like any other expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine fields of one order record as the app sends it, in landing order.
LANDING_FIELDS = [
    "order_id",
    "customer_id",
    "customer_email",
    "card_id",
    "zone",
    "amount",
    "status",
    "order_ts",
    "updated_at",
]

# Declared landing schema: amount is a double, every other field text.
LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c == "amount" else T.StringType()) for c in LANDING_FIELDS]
)

# Columns of the current-orders (silver) table, in table order.
CURRENT_COLUMNS = [
    "order_id",
    "customer_id",
    "card_id",
    "zone",
    "amount",
    "status",
    "order_ts",
    "updated_at",
    "batch",
    "source_file",
]

# Version order of one order, latest first: every column is compared
# descending with NULL last, after the safe casts.
VERSION_ORDER = [
    "updated_at",
    "batch",
    "customer_id",
    "card_id",
    "zone",
    "amount",
    "status",
    "order_ts",
    "source_file",
]

# The four statuses an order can have; anything else is a defect.
ORDER_STATUSES = ["placed", "delivered", "cancelled", "refunded"]

# Landing folders are named by their UTC stamp in this format.
BATCH_STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

AMOUNT_TYPE = "decimal(10,2)"

# ISO-8601 date-time with whole seconds and an offset written as Z or +hh:mm.
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
_STAMP = r"^\d{8}T\d{6}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_amount(c: Column | str) -> Column:
    """Double to decimal(10,2), rounding half away from zero; NaN and overflow give NULL."""
    return _col(c).try_cast(AMOUNT_TYPE)


def safe_instant(c: Column | str) -> Column:
    """Strict ISO-8601 text to an instant; text without an offset is read as UTC.

    The text must be ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+hh:mm``,
    ``-hh:mm`` or nothing. Spark's own string cast is more lenient (it takes
    ``2024`` or a date alone), so the text is parsed with an explicit pattern
    instead; the pattern's strict resolver turns impossible dates (February
    30th, hour 24) into NULL. The length and the dash after a four-digit year
    are checked first because the year field would accept more digits.
    """
    s = _col(c)
    shaped = F.length(s).isin(19, 20, 25) & (F.substring(s, 5, 1) == F.lit("-"))
    with_offset = F.try_to_timestamp(s, F.lit(_ISO_PATTERN))
    without_offset = F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(_ISO_PATTERN))
    return F.when(shaped, F.coalesce(with_offset, F.when(F.length(s) == 19, without_offset)))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def batch_time(stamp: Column | str) -> Column:
    """A batch stamp ``yyyyMMddTHHmmssZ`` read as a UTC instant; NULL when it does not parse."""
    s = _col(stamp)
    return F.when(s.rlike(_STAMP), F.try_to_timestamp(s, F.lit("yyyyMMdd'T'HHmmssX")))


def batch_stamp(ts: Column | str) -> Column:
    """Format an instant as a batch stamp. Needs a UTC session time zone."""
    return F.date_format(_col(ts), BATCH_STAMP_FORMAT)


def email_key(c: Column | str) -> Column:
    """Email as used for matching: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def restricted_class(c: Column | str) -> Column:
    """True where a data-dictionary class names restricted personal data."""
    return F.lower(F.trim(_col(c))) == F.lit("restricted")


def typed_versions(feed, drop=("customer_email",)):
    """Landed versions with personal data dropped and the three values safely cast."""
    out = feed.drop(*[c for c in drop if c in feed.columns])
    casts = {"amount": safe_amount("amount"), "order_ts": safe_instant("order_ts"),
             "updated_at": safe_instant("updated_at")}
    return out.withColumns({k: v for k, v in casts.items() if k in out.columns})
