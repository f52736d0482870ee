"""Business-id parsing rules.

Raw ids arrive as text such as ``USER00176``, ``user864`` or ``CAMPAIGN(24038)``.
The warehouse keys every entity by an integer parsed from that text:

* strict: the whole text is the upper-case prefix followed only by digits;
* embedded: the first occurrence of prefix + digits anywhere in the text;
* first digits: the first run of digits anywhere (campaign ids).

Leading zeros vanish; digit strings beyond the 32-bit range give null.
Anchors are ``\\A``/``\\z`` because Java's ``$`` also matches before a
trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.numeric import col_of

# Entity prefixes of the text ids, as the exporting systems write them.
PREFIXES = {
    "user": "USER",
    "product": "PRODUCT",
    "merchant": "MERCHANT",
    "staff": "STAFF",
    "campaign": "CAMPAIGN",
}


def _digits_to_int(digits: Column) -> Column:
    # '' (no match) and overflowing digit strings become null under ANSI mode.
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def strict_id(raw, prefix: str) -> Column:
    """Digits of ``raw`` when it is exactly ``prefix`` + digits, else null."""
    pattern = rf"\A{prefix}([0-9]+)\z"
    return _digits_to_int(F.regexp_extract(col_of(raw), pattern, 1))


def is_strict(raw, prefix: str) -> Column:
    return col_of(raw).rlike(rf"\A{prefix}[0-9]+\z")


def embedded_id(raw, prefix: str) -> Column:
    """Digits after the first occurrence of ``prefix`` + digits, else null."""
    return _digits_to_int(F.regexp_extract(col_of(raw), rf"{prefix}([0-9]+)", 1))


def first_digits_id(raw) -> Column:
    """The first run of digits anywhere in ``raw``, else null."""
    return _digits_to_int(F.regexp_extract(col_of(raw), r"([0-9]+)", 1))


def has_digit(raw) -> Column:
    return col_of(raw).rlike("[0-9]")
