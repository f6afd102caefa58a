"""Date expressions: day-first text dates, periods and month keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates: day and month, then a four-digit year. Between dots, day and
# month may lack their leading zeros; between dashes they may not.
DAY_FIRST_PATTERN = r"^(\d{1,2}\.\d{1,2}\.\d{4}|\d\d-\d\d-\d{4})$"
CATCH_ALL = "def"


def parse_day_first(text: Column) -> Column:
    """Date denoted by day-first text such as ``05.01.2021``, ``05-01-2021``
    or ``5.1.2021``; NULL when the text is NULL, has another shape or names
    no calendar day."""
    t = F.trim(text)
    normalized = F.regexp_replace(t, "-", ".")
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(normalized, "d.M.yyyy"))


def parse_compact(text: str) -> dt.date:
    """Period bound given as ``yyyyMMdd`` text."""
    return dt.datetime.strptime(text, "%Y%m%d").date()


def as_date(value) -> dt.date:
    """Accept a date, ``yyyy-MM-dd`` or ``yyyyMMdd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    s = str(value).strip()
    if len(s) == 8 and s.isdigit():
        return parse_compact(s)
    return dt.date.fromisoformat(s)


def in_period(day: Column, start, end) -> Column:
    """Closed period ``[start, end]``; NULL days never qualify."""
    return day.between(F.lit(as_date(start)), F.lit(as_date(end)))


def month_key(day: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(day, "yyyy-MM")


def partition_key(day: Column, bounds: tuple[str, str]) -> Column:
    """Monthly partition of a date within ``[bounds[0], bounds[1])``, else the
    catch-all partition (also for a NULL date)."""
    lo, hi = as_date(bounds[0]), as_date(bounds[1])
    inside = (day >= F.lit(lo)) & (day < F.lit(hi))
    return F.when(inside, month_key(day)).otherwise(F.lit(CATCH_ALL))


def _add_month(d: dt.date) -> dt.date:
    year, month = (d.year, d.month + 1) if d.month < 12 else (d.year + 1, 1)
    last = _month_end(year, month)
    return dt.date(year, month, min(d.day, last))


def _month_end(year: int, month: int) -> int:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (nxt - dt.timedelta(days=1)).day


def window_months(start, end) -> list[str]:
    """Calendar months a load window covers, as ``yyyy-MM``.

    A cursor starts at ``start``; while it is before ``end`` the month holding
    it is taken and the cursor moves one calendar month on, clamped to the
    month's end.  So 01-15..02-10 takes January only and 01-31..03-30 takes
    January, February and March.
    """
    cursor, stop = as_date(start), as_date(end)
    months: list[str] = []
    while cursor < stop:
        key = f"{cursor.year:04d}-{cursor.month:02d}"
        if key not in months:
            months.append(key)
        cursor = _add_month(cursor)
    return months


def month_range(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a ``yyyy-MM`` month."""
    year, mon = (int(p) for p in month.split("-"))
    return dt.date(year, mon, 1), dt.date(year, mon, _month_end(year, mon))


def months_between_bounds(bounds: tuple[str, str]) -> list[str]:
    """All ``yyyy-MM`` months of the half-open range ``bounds``."""
    lo, hi = as_date(bounds[0]), as_date(bounds[1])
    out, cursor = [], dt.date(lo.year, lo.month, 1)
    while cursor < hi:
        out.append(f"{cursor.year:04d}-{cursor.month:02d}")
        cursor = _add_month(cursor)
    return out


def prune_partitions(df, start, end):
    """Restrict a stored month-partitioned table to the months of the closed
    period, and the catch-all, so the scan skips the others; frames without the
    partition column are returned unchanged."""
    if "month" not in df.columns:
        return df
    lo, hi = as_date(start), as_date(end)
    month = F.col("month")
    return df.where(month.between(f"{lo:%Y-%m}", f"{hi:%Y-%m}") | (month == CATCH_ALL))


MONTH_TAG = "mart_month"


def tag_months(df, date_column: str, months: list[str] | None):
    """With ``months``, add ``mart_month`` (``yyyy-MM`` of the date) and keep
    only rows of those months; without, return ``df`` unchanged."""
    if months is None:
        return df
    tag = month_key(F.col(date_column))
    return df.withColumn(MONTH_TAG, tag).where(tag.isin(list(months)))


def month_group(months: list[str] | None) -> tuple[str, ...]:
    """Extra grouping columns of a month-split aggregate."""
    return (MONTH_TAG,) if months is not None else ()
