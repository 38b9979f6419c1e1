"""Timestamp utilities.

All timestamps are ``timestamp_ntz`` values in UTC. These expressions are independent of the
session time zone, so the library never has to change it. They take column names as arguments.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
MICROSECOND = timedelta(microseconds=1)

_LAST_EPOCH_MILLI = (datetime.max - EPOCH) // MILLISECOND
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Spark's cast alone is too lenient: it accepts padding, '2024-01', '10:00:00' and 'now'.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?"
_UTC_PATTERN = rf"^{_DATE}(?:{_TIME_OF_DAY}Z?)?\z"
_OFFSET_PATTERN = rf"^{_DATE}{_TIME_OF_DAY}[+-]{_HOUR_MINUTE}\z"
_EPOCH_PATTERN = r"^\d+\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(timezone.utc))


def truncate_to_millis(dt: datetime) -> datetime:
    """Truncate a datetime to milliseconds, the precision of the source's filters."""
    return dt.replace(microsecond=dt.microsecond // 1000 * 1000)


def timestamp_lit(dt: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null if ``dt`` is None."""
    if dt is None:
        return F.expr("CAST(NULL AS timestamp_ntz)")
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'")


def parse_time(col_name: str) -> Column:
    """Parse a source timestamp string as epoch milliseconds if all digits, otherwise as ISO-8601.

    Values with an offset are converted to UTC, and values without a time zone are assumed to be
    UTC. Invalid input returns null instead of raising an error.
    """
    quoted_col = f"`{col_name}`"
    millis_sql = f"try_cast({quoted_col} AS bigint)"
    to_utc_sql = (
        f"try_cast(left({quoted_col}, length({quoted_col}) - 6) AS timestamp_ntz)"
        f" - try_cast(substr({quoted_col}, -6) AS INTERVAL HOUR TO MINUTE)"
    )
    return F.expr(f"""CASE
          WHEN {quoted_col} RLIKE r'{_UTC_PATTERN}'
            THEN try_cast(trim(TRAILING 'Z' FROM {quoted_col}) AS timestamp_ntz)
          WHEN {quoted_col} RLIKE r'{_EPOCH_PATTERN}' AND {millis_sql} <= {_LAST_EPOCH_MILLI}
            THEN timestampadd(MILLISECOND, {millis_sql}, {_EPOCH_SQL})
          WHEN {quoted_col} RLIKE r'{_OFFSET_PATTERN}' AND year({to_utc_sql}) BETWEEN 1 AND 9999
            THEN {to_utc_sql}
        END""")


def classify_time_format(raw_col: str, parsed_col: str) -> Column:
    """Classify a timestamp string as missing, invalid, epoch or iso, given its parsed value."""
    return F.expr(f"""CASE
          WHEN coalesce(`{raw_col}`, '') = '' THEN 'missing'
          WHEN `{parsed_col}` IS NULL THEN 'invalid'
          WHEN `{raw_col}` RLIKE r'{_EPOCH_PATTERN}' THEN 'epoch'
          ELSE 'iso'
        END""")


def format_iso_timestamp(col_name: str) -> Column:
    """Format as ISO-8601 with a ``Z`` suffix and six fractional digits, omitted if all zero."""
    # date_format converts through the session time zone, shifting timestamps in a DST transition.
    string_sql = f"CAST(`{col_name}` AS string)"
    padded_sql = (
        f"IF(length({string_sql}) > 19, rpad({string_sql}, 26, '0'), {string_sql})"
    )
    return F.expr(f"concat(replace({padded_sql}, ' ', 'T'), 'Z')")


def to_utc_ntz(col_name: str) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{col_name}`), {_EPOCH_SQL})")


def epoch_micros(col_name: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.expr(f"(`{col_name}` - {_EPOCH_SQL}) div INTERVAL '0.000001' SECOND")


def epoch_millis(col_name: str) -> Column:
    """Return milliseconds since the Unix epoch, truncated toward zero."""
    return F.expr(f"(`{col_name}` - {_EPOCH_SQL}) div INTERVAL '0.001' SECOND")


def floor_time(col_name: str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``interval``."""
    remainder_micros = F.pmod(epoch_micros(col_name), F.lit(interval // MICROSECOND))
    return F.timestamp_add("MICROSECOND", -remainder_micros, col_name)


def month_start(col_name: str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.expr(f"CAST(trunc(CAST(`{col_name}` AS date), 'month') AS timestamp_ntz)")
