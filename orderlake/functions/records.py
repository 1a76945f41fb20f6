"""Parsing one landing line into an order record.

A line is a record only when it is exactly one complete JSON object, possibly
surrounded by white space (a trailing carriage return included). Spark's JSON
reader and ``parse_json`` both stop after the first value and ignore whatever
follows, so the line is parsed wrapped as ``[<line>, "<end mark>"]``: the
wrapper only parses to a two-element array ending in the mark when the line
held one value and nothing else. Everything is a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import LANDING_FIELDS

# Marker appended after the line; a line that is one JSON value leaves it as
# the second and last array element.
_END_MARK = "␞end of landing line␞"

# Quoted amount texts that Spark's JSON reader turns into special doubles.
NAN_TEXTS = ["NaN"]
POSITIVE_INFINITY_TEXTS = ["Infinity", "+Infinity", "+INF"]
NEGATIVE_INFINITY_TEXTS = ["-Infinity", "-INF"]

# A JSON text (first group), or a number outside of texts (second group). No repetition gives back what it took.
_TEXT_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'

_NUMBER_TEXT = r"^-?[0-9][0-9.eE+-]*$"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def is_blank(line: Column | str) -> Column:
    """True for an empty or white-space-only line, which yields no row."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def _wrapped(line: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"' + _END_MARK + '"]')))


def record_variant(line: Column | str) -> Column:
    """The line's JSON object as a variant, or NULL when the line is not one complete object."""
    c = F.col(line) if isinstance(line, str) else line
    w = _wrapped(c)
    first = F.variant_get(w, "$[0]", "variant")
    complete = (
        F.variant_get(w, "$[1]", "string").eqNullSafe(F.lit(_END_MARK))
        & F.variant_get(w, "$[2]", "variant").isNull()
        & F.schema_of_variant(first).startswith("OBJECT")
    )
    return F.when(complete, first)


def amount_value(amount: Column) -> Column:
    """Amount as the declared double from its JSON value (a variant).

    Numbers are taken as sent; the texts Spark's reader turns into special
    doubles give NaN or infinity; any other text, booleans, objects and
    arrays give NULL.
    """
    t = F.schema_of_variant(amount)
    text = F.variant_get(amount, "$", "string")
    return (
        F.when(t.rlike(_NUMERIC_VARIANT), F.variant_get(amount, "$", "double"))
        .when((t == "STRING") & text.isin(NAN_TEXTS), F.lit(float("nan")))
        .when((t == "STRING") & text.isin(POSITIVE_INFINITY_TEXTS), F.lit(float("inf")))
        .when((t == "STRING") & text.isin(NEGATIVE_INFINITY_TEXTS), F.lit(float("-inf")))
    )


# The declared fields pulled out of a record in one cast; amount stays a
# variant so a quoted number can be told apart from a number.
_RECORD_STRUCT = "struct<" + ", ".join(
    f"{c}: {'variant' if c == 'amount' else 'string'}" for c in LANDING_FIELDS) + ">"


def _numbers_quoted(line: Column) -> Column:
    """The line with quotes around its bare numbers. JSON holds no raw control characters, so one can mark their places."""
    marked = F.regexp_replace(line, _TEXT_OR_NUMBER, "$1\u0001$2\u0001")
    return F.translate(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), "\u0001", '"')


def record_fields(record: Column, line: Column) -> list[Column]:
    """The nine declared fields of a parsed record, aliased; text fields take any JSON value as text.

    A parsed number has lost its trailing zeros and exponent, so the digits of
    a bare number in a text field are read again from the ``line`` as sent.

    Field names match exactly (case matters); missing fields and JSON nulls
    are NULL.
    """
    s = F.variant_get(record, "$", _RECORD_STRUCT)
    sent = F.from_json(_numbers_quoted(line), ", ".join(f"{c} string" for c in LANDING_FIELDS))
    texts = {c: F.when(s[c].rlike(_NUMBER_TEXT), F.coalesce(sent[c], s[c])).otherwise(s[c])
             for c in LANDING_FIELDS if c != "amount"}
    return [(amount_value(s["amount"]) if c == "amount" else texts[c]).alias(c) for c in LANDING_FIELDS]
