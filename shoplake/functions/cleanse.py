"""Row-level cleansing rules for quantities, arrival dates and deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.numeric import col_of

# Calendar the warehouse covers; dates outside it get no date key.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2025-12-31"

# Values the delivery classification writes.
DELIVERED, DELAYED, UNKNOWN = "Delivered", "Delayed", "Unknown"
STANDARD_PROVIDER = "Standard"


def clean_quantity(raw) -> Column:
    """Keep ASCII digits only: '-3' -> 3, '2.5kg' -> 25, 'some' -> null."""
    digits = F.regexp_replace(col_of(raw), "[^0-9]", "")
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def arrival_date(estimated_arrival, transaction_date) -> Column:
    """'<N>days' is the transaction date plus N; 'YYYY-MM-DD' is that date; else null."""
    text = col_of(estimated_arrival)
    days = F.regexp_extract(text, r"\A([0-9]+)days\z", 1)
    iso = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return (
        F.when(days != "", F.date_add(col_of(transaction_date), days.try_cast("int")))
        .when(iso, F.try_to_date(text, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def date_key(day, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """yyyyMMdd of a date inside the calendar, else null."""
    d = col_of(day)
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    inside = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.when(inside, key).otherwise(F.lit(None).cast("int"))


def key_to_date(key) -> Column:
    """Inverse of :func:`date_key`."""
    return F.try_to_date(col_of(key).cast("string"), "yyyyMMdd")


def delivery_columns(delay) -> dict[str, Column]:
    """Status, hours, on-time flag and provider from a delay in days (null as 0)."""
    d = F.coalesce(col_of(delay).cast("int"), F.lit(0))
    status = F.when(d == 0, DELIVERED).when(d > 0, DELAYED).otherwise(UNKNOWN)
    hours = (F.lit(24) + F.lit(24) * d).cast("int")
    return {
        "delivery_status": status,
        "processing_time_hours": hours,
        "on_time_delivery": (hours <= 48) & (status == DELIVERED),
        "logistics_provider": F.lit(STANDARD_PROVIDER),
    }


def null_tokens_to_null(c, tokens=("NULL", "N/A", "")) -> Column:
    """Whole-value null tokens become null (case-sensitive, no trimming)."""
    x = col_of(c)
    return F.when(x.isin(*tokens), F.lit(None).cast("string")).otherwise(x)
