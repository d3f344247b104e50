"""UTC calendar buckets that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _period_start(timestamp_col: str, period_micros: int) -> Column:
    micros = F.unix_micros(timestamp_col)
    return micros - F.pmod(micros, F.lit(period_micros))


def day_number(timestamp_col: str) -> Column:
    """Convert a timestamp column to the number of UTC days since the Unix epoch."""
    return (_period_start(timestamp_col, DAY_MICROS) / DAY_MICROS).cast("bigint")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(day_number(timestamp_col).cast("int"))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.timestamp_micros(_period_start(timestamp_col, HOUR_MICROS))
