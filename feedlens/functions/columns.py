"""Date, bucket, ratio and label expressions shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_MINUTES = 15

# Age group edges between the youngest and the oldest age (right-closed bins).
AGE_EDGES = (18, 25, 35, 50)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def lit_ts(t: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time without a zone)."""
    value = t if isinstance(t, dt.datetime) else dt.datetime.fromisoformat(t)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def event_date(ts: str | Column = "time") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(ts))


def week_monday(day: str | Column) -> Column:
    """Monday of the week holding ``day``."""
    return F.trunc(col(day), "week")


def quarter_hour(ts: str | Column = "time", minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the ``minutes``-wide bucket holding ``ts``, aligned to the hour, as TIMESTAMP_NTZ."""
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t),
        F.month(t),
        F.dayofmonth(t),
        F.hour(t),
        (F.floor(F.minute(t) / minutes) * minutes).cast("int"),
        F.lit(0),
    )


def minute_of_day(ts: str | Column) -> Column:
    """Minutes since midnight: the time-of-day slot of a bucket."""
    t = col(ts)
    return F.hour(t) * 60 + F.minute(t)


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.datediff(col(day), F.lit(dt.date(1970, 1, 1)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def count_action(name: str, action: str | Column = "action") -> Column:
    """Rows whose action is exactly ``name``; repeated rows count each time."""
    return F.count_if(col(action) == F.lit(name))


def gender_label(gender: str | Column = "gender") -> Column:
    """'female' for code 0, 'male' for any other code, 'unknown' when missing."""
    g = col(gender)
    return F.when(g.isNull(), "unknown").when(g == 0, "female").otherwise("male")


def age_group(age: str | Column, min_age: Column, max_age: Column) -> Column:
    """Right-closed age bins with edges (min_age - 1, 18, 25, 35, 50, max_age), labelled 'lo-hi'.

    An age a falls in (lo, hi]; so 18 is in the first bin and 19 in '18-25'. Null age gives null.
    """
    a = col(age)
    lows = [(min_age - 1).cast("string")] + [F.lit(str(e)) for e in AGE_EDGES]
    highs = [F.lit(str(e)) for e in AGE_EDGES] + [max_age.cast("string")]
    uppers = [F.lit(e) for e in AGE_EDGES] + [max_age]
    expr = None
    for lo, hi, upper in zip(lows, highs, uppers):
        label = F.concat(lo, F.lit("-"), hi)
        expr = F.when(a <= upper, label) if expr is None else expr.when(a <= upper, label)
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr)


def null_as_unknown(c: str | Column) -> Column:
    """Text of a dimension value, with null shown as 'unknown'."""
    return F.coalesce(col(c).cast("string"), F.lit("unknown"))
