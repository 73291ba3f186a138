"""Column helpers: unit conversion, parsing, bands and calendar labels.

All of these are built-in Spark expressions, so they stay inside generated
code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature bands over the daily maximum, right-closed: (upper edge, label).
# The last open band has no upper edge.
OPEN_BANDS = [(50.0, "<50"), (60.0, "50-60"), (70.0, "60-70"),
              (80.0, "70-80"), (90.0, "80-90"), (None, ">90")]

# Bands of the usage heatmap over (-50, 200], right-closed, in display order.
BOUNDED_BANDS = [(50.0, "<50°F"), (60.0, "50-60°F"), (70.0, "60-70°F"),
                 (80.0, "70-80°F"), (90.0, "80-90°F"), (200.0, ">90°F")]
BOUNDED_LOW = -50.0

# English day names from Sunday, the order of the usage heatmap's columns.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_number(text: str | Column) -> Column:
    """A JSON scalar read as text, as a double; null when not numeric.

    A cast alone would also take texts such as ``NaN``, ``Infinity`` and ``12f``.
    """
    return F.when(col(text).rlike(r"^[-+.0-9eE\s]+$"), col(text).try_cast("double"))


def tenths_c_to_f(tenths: str | Column) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, unrounded.

    The operations run in exactly this order in doubles, so that the results
    match to the last bit: ``t * 0.1 * 9 / 5 + 32``.
    """
    return col(tenths) * F.lit(0.1) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def date_prefix(text: str | Column) -> Column:
    """The calendar date written at the start of a text (``YYYY-MM-DD...``)."""
    head = F.regexp_extract(col(text), r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def iso_date(text: str | Column) -> Column:
    """A whole ``YYYY-MM-DD`` text as a date; null when it does not parse."""
    return F.try_to_date(col(text), "yyyy-MM-dd")


def hour_stamp(text: str | Column) -> Column:
    """A ``YYYYMMDDHH`` stamp (exactly ten digits) as a naive timestamp.

    Stamps in any other form, or naming no real date and hour, give null.
    The result does not depend on the session time zone.
    """
    t = col(text)
    day = F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd")
    hour = F.substring(t, 9, 2).try_cast("int")
    valid = t.rlike(r"^[0-9]{10}$") & day.isNotNull() & (hour < 24)
    return F.when(valid, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                              hour, F.lit(0), F.lit(0)))


def open_band(tmax: str | Column) -> Column:
    """Right-closed band label of a daily maximum; null for a null input."""
    t = col(tmax)
    expr = None
    for edge, label in OPEN_BANDS:
        cond = t.isNotNull() if edge is None else (t <= edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def bounded_band(tmax: str | Column) -> tuple[Column, Column]:
    """Label and 1-based order of a band over (-50, 200]; null outside it."""
    t = col(tmax)
    label = order = None
    for i, (edge, name) in enumerate(BOUNDED_BANDS, start=1):
        cond = (t > BOUNDED_LOW) & (t <= edge)
        label = F.when(cond, name) if label is None else label.when(cond, name)
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return label, order


def weekday_index(day: str | Column) -> Column:
    """Monday = 0 through Sunday = 6."""
    return F.weekday(col(day))


def day_name(day: str | Column) -> Column:
    """The full English day name, such as ``Sunday``."""
    return F.date_format(col(day), "EEEE")


def never_null(predicate: Column) -> Column:
    """A flag that is false wherever the predicate is unknown."""
    return F.coalesce(predicate, F.lit(False))


def temp_outlier(tmax: str | Column = "tmax", tmin: str | Column = "tmin",
                 high: float = 130.0, low: float = -50.0) -> Column:
    """``tmax > high OR tmin < low``, strict; a missing side counts as false."""
    return never_null((col(tmax) > high) | (col(tmin) < low))


def energy_outlier(value: str | Column = "value", low: float = 0.0) -> Column:
    """``value < low``; zero and missing values are not outliers."""
    return never_null(col(value) < low)


def stale_flag(as_of: str | Column, latest: str | Column, threshold_days: int) -> Column:
    """Whether ``latest`` lies more than ``threshold_days`` before ``as_of``."""
    as_of_col = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.datediff(as_of_col, col(latest)) > threshold_days
