"""Column helpers built only from Spark's JVM-side functions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.schemas import BLANK_TIMESTAMP

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(total: ColumnOrName, count: ColumnOrName) -> Column:
    """``total div count`` on longs: truncates toward zero ({-1, -2} -> -1); NULL for a zero count."""
    t, n = col(total).cast("bigint"), col(count).cast("bigint")
    return F.when(n != 0, F.call_function("div", t, n))


def int_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Integer mean of an integer column: sum divided by count truncated toward zero, as int.

    This is the mean that SQL engines return for AVG over an integer column. NULL when nothing
    was counted.
    """
    return int_div(total, count).cast("int")


def truncated_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 12) -> Column:
    """numerator / denominator truncated (not rounded) to ``scale`` decimals, exact in decimals.

    Computed as ``(numerator * 10^scale) div denominator`` and scaled back, so 5 / 3 gives
    1.666666666666 at scale 12. The result type is decimal(24, scale).
    """
    shift = F.lit(10**scale).cast("decimal(38,0)")
    scaled = F.call_function("div", col(numerator).cast("decimal(38,0)") * shift, col(denominator).cast("decimal(38,0)"))
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale},{scale})")
    return F.when(col(denominator) != 0, (scaled.cast("decimal(24,0)") * unit).cast(f"decimal(24,{scale})"))


def share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole as a double; NULL when the whole is 0 or NULL."""
    return F.when(col(whole) != 0, col(part).cast("double") / col(whole).cast("double"))


def day_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (midnights crossed).

    23:59 to 00:01 the next day is 1; may be negative; NULL if either side is NULL.
    """
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (negative when end precedes start).

    On timestamp_ntz values the difference is wall-clock time, independent of the session zone.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def blank_timestamp_to_null(ts: ColumnOrName) -> Column:
    """NULL for the 1900-01-01 00:00:00 sentinel that stands for a missing timestamp."""
    c = col(ts)
    return F.when(c == F.lit(BLANK_TIMESTAMP).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")).otherwise(c)


def blank_text_to_null(text: ColumnOrName) -> Column:
    """NULL for text that is empty or only spaces (U+0020); other text unchanged."""
    c = col(text)
    return F.when(F.rtrim(c) != F.lit(""), c)


def is_blank_text(text: ColumnOrName) -> Column:
    """True for text that is empty or only white space: space, tab, LF, VT, FF or CR."""
    return F.regexp_like(col(text), F.lit(WHITE_SPACE_ONLY))


# Empty or only ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WHITE_SPACE_ONLY = r"^[ \t\n\x0B\f\r]*$"


def strip_control_chars(text: ColumnOrName) -> Column:
    """Removes every U+0000 and U+0001 from text; NULL stays NULL."""
    return F.translate(col(text), "\u0000\u0001", "")


# Leading or trailing ASCII white space.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def lenient_int(text: ColumnOrName) -> Column:
    """Text to int: surrounding white space ignored, an optional sign and digits within int range.

    Anything else ('x', '', '4.5', out-of-range digits) gives NULL instead of failing the job.
    """
    trimmed = F.regexp_replace(col(text), _EDGE_SPACE, "")
    return F.when(F.regexp_like(trimmed, F.lit(r"^[+-]?[0-9]+$")), trimmed.try_cast("int"))


_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def lenient_timestamp(text: ColumnOrName) -> Column:
    """Text of the form yyyy-MM-dd or yyyy-MM-dd HH:mm:ss[.fff] to timestamp_ntz, else NULL.

    Surrounding white space is ignored; blanks, 'n/a', day-first dates and impossible dates give NULL.
    """
    trimmed = F.regexp_replace(col(text), _EDGE_SPACE, "")
    return F.when(F.regexp_like(trimmed, F.lit(_ISO_TIMESTAMP)), trimmed.try_cast("timestamp_ntz"))


def date_key(d: ColumnOrName) -> Column:
    """A date as the integer yyyymmdd."""
    c = col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def week_of_year(d: ColumnOrName) -> Column:
    """Week number where the week holding 1 January is week 1 and every Sunday starts a new week.

    Not the ISO week: 2017-01-01 is 1, 2016-01-03 is 2, 2018-12-31 is 53, 2000-12-31 is 54.
    """
    c = col(d)
    first_weekday = F.dayofweek(F.trunc(c, "year"))  # 1 = Sunday
    return F.call_function("div", F.dayofyear(c) + first_weekday - 2, F.lit(7)) + 1


def day_name(d: ColumnOrName) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(col(d), "EEEE")


def month_name(d: ColumnOrName) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(col(d), "MMMM")


def key_text(*cols: ColumnOrName) -> Column:
    """Key values joined by '|', integers in plain decimal, for listing composite keys as text."""
    return F.concat_ws("|", *[col(c).cast("string") for c in cols])
