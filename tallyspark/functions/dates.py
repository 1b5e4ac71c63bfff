"""Order-day parsing from free-form export text, as one column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet day serials count from this day; the largest serial is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN_EXCLUSIVE = 10_000
SERIAL_MAX = 2_958_465

COMPACT_DAY = r"^[0-9]{8}$"
SERIAL = r"^(?=.*[0-9])[0-9]*\.?[0-9]*$"
DASHED_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"


def order_day(text: Column) -> Column:
    """Day of a scrubbed order-time cell, or NULL when unreadable.

    Tried in order: eight digits as yyyyMMdd; a spreadsheet serial (digits with
    at most one dot, over 10,000 and at most 2,958,465); then, with '/' read as
    '-', yyyy-M-d optionally followed by H:mm or H:mm:ss. Impossible calendar
    days are NULL. The serial test comes before any cast, because a plain cast
    would read '46100' as the year 46100.
    """
    serial = text.try_cast("decimal(38,18)")
    whole_days = F.substring_index(text, ".", 1).try_cast("int")
    dashed = F.replace(text, F.lit("/"), F.lit("-"))
    # The three forms exclude each other, but for eight digits, which are no serial; the usual one is tried first.
    return (
        F.when(dashed.rlike(DASHED_DAY), F.substring_index(dashed, " ", 1).try_cast("date"))
        .when(text.rlike(COMPACT_DAY), F.try_to_date(text, "yyyyMMdd"))
        .when(
            text.rlike(SERIAL) & (serial > SERIAL_MIN_EXCLUSIVE) & (serial <= SERIAL_MAX),
            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), whole_days),
        )
        .otherwise(F.lit(None).cast("date"))
    )
