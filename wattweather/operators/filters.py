"""Row filters of the dashboards and the feeds' request parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_date(d: str | date) -> F.Column:
    return F.to_date(F.lit(str(d)))


def lookback_window(df: DataFrame, as_of: str | date, days: int, col: str = "date") -> DataFrame:
    """Keep ``as_of - days`` through ``as_of``: ``days + 1`` dates."""
    end = _as_date(as_of)
    return df.where(F.col(col).between(F.date_sub(end, days), end))


def filter_cities(df: DataFrame, city_ids: Sequence[int] | DataFrame | None, col: str = "city_id") -> DataFrame:
    """Membership filter on a list or a table of ids; ``None`` keeps every city, an empty list none."""
    return select_feed(df, col, city_ids)


def filter_date_range(df: DataFrame, start: str | date | None, end: str | date | None,
                      col: str = "date") -> DataFrame:
    """Both ends inclusive; a missing end leaves that side open."""
    if start is not None:
        df = df.where(F.col(col) >= _as_date(start))
    if end is not None:
        df = df.where(F.col(col) <= _as_date(end))
    return df


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any of the named columns is missing."""
    return df.dropna(subset=list(subset))


def select_feed(df: DataFrame, key: str, keys: Sequence | DataFrame | None) -> DataFrame:
    """Keep the wanted stations, respondents or cities, given as a list or as a table's first column.

    ``None`` keeps all rows, an empty list none.  Repeated and unknown keys change nothing.
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(keys)) if len(keys) else F.lit(False))


@dataclass(frozen=True)
class Selection:
    """The cities and dates that an analysis looks at; ``None`` leaves a side open.

    Cities are a list of ids or a table whose first column holds them.  An empty
    list or a start after the end selects nothing.
    """

    city_ids: Sequence[int] | DataFrame | None = None
    start: str | date | None = None
    end: str | date | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """The selected rows of a daily table."""
        return filter_date_range(filter_cities(df, self.city_ids), self.start, self.end)


EVERYTHING = Selection()
