"""Coercion of vendor measures: NaN becomes NULL, volume is truncated toward zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_price(value: Column | str) -> Column:
    """A price as double, NULL for NULL or NaN."""
    v = _col(value).cast("double")
    return F.when(~F.isnan(v), v)


def coerce_volume(value: Column | str) -> Column:
    """A volume as bigint: NULL for NULL or NaN, otherwise truncated toward zero
    (7.9 gives 7, -2.5 gives -2). Values outside the bigint range give NULL."""
    return coerce_price(value).try_cast("bigint")
