"""Date ranges, trailing windows and day arithmetic as Spark column expressions.

Every range is a frozen value that turns into a `Column` predicate, so filters stay
inside whole-stage codegen and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing action windows in days, counted back from the cutoff; window 0 is the whole
# feature range.
TRAILING_DAYS = (1, 3, 7, 15, 30, 60, 90)

# Days credited to a shopper who does not buy within the label month.
NO_PURCHASE_OFFSET = 30


def as_date(value: dt.date | str) -> dt.date:
    """Accept a `date` or an ISO `yyyy-MM-dd` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a date by whole months, clamping to the month's last day."""
    month_index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(month_index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


@dataclass(frozen=True)
class DateRange:
    """A range of days.

    closed='both' keeps start <= day <= end; closed='left' keeps start <= day < end.
    """

    start: dt.date
    end: dt.date
    closed: str = "both"

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        if self.closed not in ("both", "left"):
            raise ValueError(f"closed must be 'both' or 'left', not {self.closed!r}")

    @property
    def label(self) -> str:
        """`<start>_<end>`, used in output table names."""
        return f"{self.start.isoformat()}_{self.end.isoformat()}"

    @property
    def last_day(self) -> dt.date:
        return self.end if self.closed == "both" else self.end - dt.timedelta(days=1)

    def contains(self, day: Column | str) -> Column:
        """Predicate on a DATE column; NULL days fall outside."""
        day = F.col(day) if isinstance(day, str) else day
        upper = day <= F.lit(self.end) if self.closed == "both" else day < F.lit(self.end)
        return (day >= F.lit(self.start)) & upper

    def contains_timestamp(self, ts: Column | str) -> Column:
        """Predicate on a timestamp, compared by its calendar date."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return self.contains(F.to_date(ts))

    def with_closed(self, closed: str) -> DateRange:
        return DateRange(self.start, self.end, closed)

    def shifted_months(self, months: int) -> DateRange:
        return DateRange(add_months(self.start, months), add_months(self.end, months), self.closed)


def trailing_windows(
    feature_range: DateRange, days: tuple[int, ...] = TRAILING_DAYS
) -> list[tuple[int, DateRange]]:
    """Windows reaching `w` days back from the feature range's end, plus index 0 for the
    whole range.

    With closed='both' window w spans w + 1 dates; with closed='left' it spans w dates.
    Windows are not clipped to the range's start.
    """
    end = feature_range.end
    windows = [(w, DateRange(end - dt.timedelta(days=w), end, feature_range.closed)) for w in days]
    windows.append((0, feature_range))
    return windows


def span(ranges: list[DateRange]) -> DateRange:
    """The smallest closed range covering all the given ranges."""
    return DateRange(min(r.start for r in ranges), max(r.last_day for r in ranges), "both")


def to_date_or_null(value: Column | str) -> Column:
    """Turn a string or timestamp into a DATE; unparseable input gives NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return value.try_cast("date")


def day_offset(day: Column | str, start: dt.date | str, missing: int | None = NO_PURCHASE_OFFSET) -> Column:
    """Days from `start` to `day`; `missing` when `day` is NULL (None keeps NULL)."""
    day = F.col(day) if isinstance(day, str) else day
    offset = F.datediff(day, F.lit(as_date(start)))
    if missing is not None:
        offset = F.coalesce(offset, F.lit(missing))
    return offset.cast("int")


def truncated_offset(raw: Column | str, missing: int = NO_PURCHASE_OFFSET) -> Column:
    """|raw| truncated toward zero as an INT; `missing` for NULL, NaN or out-of-range values."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    clean = F.when(F.isnan(raw), F.lit(None)).otherwise(raw)
    return F.coalesce(F.abs(clean.try_cast("int")), F.lit(missing)).cast("int")


def offset_to_date(offset: Column | str, start: dt.date | str) -> Column:
    """`start` plus `offset` whole days."""
    offset = F.col(offset) if isinstance(offset, str) else offset
    return F.date_add(F.lit(as_date(start)), offset.cast("int"))
