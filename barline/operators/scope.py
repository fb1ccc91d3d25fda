"""The scope of a load, audit or publish: an inclusive date window and a symbol list.

One ``Scope`` value is shared by the three steps so that they touch exactly the same rows.
Symbols match exactly (case, spaces and quotes matter); an empty or missing list means
every symbol. A list of any length is one IN filter, which is pushed into the scan.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_date(value) -> _dt.date:
    """Accept a date, datetime or trimmed ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip())


@dataclasses.dataclass(frozen=True)
class Scope:
    """Inclusive ``[start_date, end_date]`` and optional symbols (None or empty = all)."""

    start_date: _dt.date
    end_date: _dt.date
    symbols: tuple[str, ...] | None = None

    @classmethod
    def of(cls, start_date, end_date, symbols: Sequence[str] | None = None) -> Scope:
        start, end = to_date(start_date), to_date(end_date)
        if end < start:
            raise ValueError(f"end_date {end} is before start_date {start}")
        listed = tuple(dict.fromkeys(symbols)) if symbols else None
        return cls(start, end, listed)

    @property
    def all_symbols(self) -> bool:
        return not self.symbols

    def date_predicate(self, day: str = "trade_date") -> Column:
        return F.col(day).between(F.lit(self.start_date), F.lit(self.end_date))

    def predicate(self, symbol: str = "symbol", day: str = "trade_date") -> Column:
        """The scope as one boolean column (NULL symbols or dates never match)."""
        pred = self.date_predicate(day)
        if not self.all_symbols:
            pred = pred & F.col(symbol).isin(list(self.symbols))
        return pred

    def months(self) -> list[str]:
        """``yyyy-MM`` of every month the window touches, for partition pruning."""
        out, y, m = [], self.start_date.year, self.start_date.month
        while (y, m) <= (self.end_date.year, self.end_date.month):
            out.append(f"{y:04d}-{m:02d}")
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


def apply_scope(df: DataFrame, scope: Scope, symbol: str = "symbol",
                day: str = "trade_date") -> DataFrame:
    """Rows of ``df`` inside the scope."""
    rows = df.where(scope.predicate(symbol, day))
    return rows.where(F.col(symbol).isNotNull()) if scope.all_symbols else rows
