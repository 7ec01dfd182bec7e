"""Date expressions: strict parsing, epoch offsets, season phase and weekday flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of every date column in the source database: YYYY-MM-DD HH:MM:SS.
SOURCE_DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column) -> Column:
    """Text in the source layout to ``TIMESTAMP_NTZ``; anything else fails the job.

    The text never passes through a type with a time zone, so hours that a
    clock change skips or repeats in the session's zone stay as written. The
    explicit ``raise_error`` keeps failures when ANSI mode is off.
    """
    t = _col(text)
    parsed = F.when(t.rlike(SOURCE_DATE_LAYOUT), t.try_cast("timestamp_ntz"))
    return (F.when(t.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit("unparseable date: "), t)))
            .otherwise(parsed))


def as_timestamp_ntz(c: str | Column) -> Column:
    """Accept text in the source layout, dates and timestamps alike."""
    return _col(c).cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``, independent of the session zone.

    Range frames need a numeric order key; this one keeps wall-clock order.
    """
    t = as_timestamp_ntz(ts)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)
    return F.unix_date(t.cast("date")).cast("long") * MICROS_PER_DAY + (seconds * 1_000_000).cast("long")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Number of whole 24-hour days from ``start`` to ``end``."""
    micros = epoch_micros(end) - epoch_micros(start)
    return (micros / MICROS_PER_DAY).cast("int")


def season_phase(date: str | Column) -> Column:
    """``early`` for August to October, ``mid`` for November to January, else ``late``."""
    m = F.month(_col(date))
    return (F.when(m.isin(8, 9, 10), F.lit("early"))
            .when(m.isin(11, 12, 1), F.lit("mid"))
            .otherwise(F.lit("late")))


def day_name(date: str | Column) -> Column:
    """English day name with a capital initial, such as ``Saturday``."""
    return F.date_format(_col(date), "EEEE")


def is_weekend(date: str | Column) -> Column:
    """True on Saturday and Sunday, false otherwise, never null."""
    return F.coalesce(F.dayofweek(_col(date)).isin(1, 7), F.lit(False))


def clip_range(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp into ``[lo, hi]`` keeping nulls null (``least``/``greatest`` would not)."""
    x = _col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
