"""Calendar helpers for order dates (wall-clock, no zone) and arrival instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Books of a month close at midnight UTC on this day of the following month.
CLOSING_DAY = 8


def month_label(ts: Column | str) -> Column:
    """Calendar month of a date or wall-clock timestamp as 'yyyy-MM'."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def books_close_at(order_date: Column | str, closing_day: int = CLOSING_DAY) -> Column:
    """Instant at which the books of the order's month close.

    Midnight UTC of ``closing_day`` in the month after the order month. The
    instant is counted in days since 1970 in UTC, so the session time zone does not
    matter and no zone is looked up for each row.
    """
    col = F.col(order_date) if isinstance(order_date, str) else order_date
    closing = F.date_add(F.add_months(month_start(col), 1), closing_day - 1)
    return F.timestamp_seconds(F.unix_date(closing).cast("bigint") * 86_400)
