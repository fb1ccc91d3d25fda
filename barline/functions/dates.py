"""Date parsing and calendar arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing blanks and tabs around window text.
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"
# Four-digit year, two-digit month, two-digit day.
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(text: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to a date; NULL unless it is a real calendar date in
    exactly that shape (so ``2024-02-30``, ``2024-05``, ``2024/05/03`` and ``''`` are NULL)."""
    trimmed = F.regexp_replace(_col(text), _EDGE_BLANKS, "")
    return F.when(trimmed.rlike(_ISO_DATE_SHAPE), F.try_to_date(trimmed, "yyyy-MM-dd"))


def coerce_trade_date(bar_date: Column | str, bar_ts: Column | str) -> Column:
    """The bar's day: the date column when present, else the calendar date of the
    zone-less timestamp (no time-zone shift)."""
    return F.coalesce(_col(bar_date), F.to_date(_col(bar_ts)))


def iso_date(day: Column | str) -> Column:
    """A date written as ``yyyy-MM-dd``."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Number of Mondays to Fridays in the inclusive range, computed arithmetically.

    Counts full weeks as five days, then adds the weekdays of the trailing partial week.
    ``dayofweek`` is 1 for Sunday through 7 for Saturday; ``weekday`` is 0 for Monday."""
    s, e = _col(start), _col(end)
    days = F.datediff(e, s) + 1
    full_weeks = F.floor(days / 7)
    rest = days - full_weeks * 7
    first = F.weekday(s)  # 0 = Monday .. 6 = Sunday
    # Weekdays among `rest` consecutive days starting at weekday `first`:
    # positions first .. first+rest-1 (mod 7) below 5.
    extra = F.greatest(F.least(F.lit(5) - first, rest), F.lit(0)) + \
        F.greatest(rest - (F.lit(7) - first), F.lit(0))
    extra = F.least(extra, rest)
    return (full_weeks * 5 + extra).cast("int")
