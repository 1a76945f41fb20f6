"""Scalar column expressions: safe casts, time helpers and landing-line parsing."""

from .columns import (
    AMOUNT_TYPE,
    BATCH_STAMP_FORMAT,
    CURRENT_COLUMNS,
    LANDING_FIELDS,
    LANDING_SCHEMA,
    ORDER_STATUSES,
    VERSION_ORDER,
    batch_stamp,
    batch_time,
    email_key,
    restricted_class,
    safe_amount,
    safe_instant,
    typed_versions,
    utc_date,
)
from .records import amount_value, is_blank, record_fields, record_variant

__all__ = [
    "AMOUNT_TYPE",
    "BATCH_STAMP_FORMAT",
    "CURRENT_COLUMNS",
    "LANDING_FIELDS",
    "LANDING_SCHEMA",
    "ORDER_STATUSES",
    "VERSION_ORDER",
    "amount_value",
    "batch_stamp",
    "batch_time",
    "email_key",
    "is_blank",
    "record_fields",
    "record_variant",
    "restricted_class",
    "safe_amount",
    "safe_instant",
    "typed_versions",
    "utc_date",
]
