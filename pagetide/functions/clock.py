"""Arithmetic on ``timestamp_ntz`` values, interpreted as UTC.

``date_trunc``, ``date_format`` and Python ``datetime`` literals all apply a time zone
conversion, which shifts timestamps that fall in a daylight saving gap. These helpers avoid
that conversion, so results do not depend on the session or system time zone.
"""

from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR, UTC, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

# An ISO-8601 date and time with seconds, an optional fraction, and Z or an offset.
ISO_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MAX_IN_LIST_HOURS = 12


def as_utc(value: datetime) -> datetime:
    """Convert an aware datetime to naive UTC. Naive inputs are assumed to be UTC."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def hours_since_epoch(value: datetime) -> int:
    """Return the :func:`epoch_hours` value of the hour containing ``value``."""
    return (as_utc(value) - datetime(1970, 1, 1)) // timedelta(hours=1)


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.expr(_timestamp_sql(value))


def timestamp_isin(column: str, values: Iterable[datetime]) -> Column:
    """Check if a timestamp column is in ``values``, using ranges for long runs of hours."""
    in_list, predicates = [], []
    indexed_values = enumerate(sorted(set(values)))
    for _, run in groupby(
        indexed_values, lambda pair: pair[1] - datetime.min - timedelta(hours=pair[0])
    ):
        literals = [_timestamp_sql(value) for _, value in run]
        if len(literals) <= _MAX_IN_LIST_HOURS:
            in_list += literals
            continue
        first, last = literals[0], literals[-1]
        aligned_hour = (
            f"{first} + INTERVAL 1 HOUR * ((`{column}` - {first}) div INTERVAL 1 HOUR)"
        )
        predicates.append(
            f"`{column}` BETWEEN {first} AND {last} AND `{column}` = {aligned_hour}"
        )
    if in_list:
        predicates.append(f"`{column}` IN ({', '.join(in_list)})")
    return F.expr(" OR ".join(predicates) or "false")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def to_zoned(ts: Column) -> Column:
    """Convert a UTC timestamp to ``timestamp_ltz``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(ts))


def from_zoned(instant: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def floor_to(ts: Column, seconds: int) -> Column:
    """Round ``ts`` down to the start of its time bucket of width ``seconds``."""
    return ts - F.expr(_MICROSECOND) * F.pmod(
        epoch_micros(ts), seconds * MICROS_PER_SECOND
    )


def hour_of(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return floor_to(ts, SECONDS_PER_HOUR)


def ceil_to_hour(ts: Column) -> Column:
    """Return the first hour boundary at or after ``ts``."""
    remaining_micros = F.pmod(-epoch_micros(ts), SECONDS_PER_HOUR * MICROS_PER_SECOND)
    return ts + F.expr(_MICROSECOND) * remaining_micros


def epoch_hours(hour: Column) -> Column:
    """Convert a whole hour to hours since the Unix epoch, so consecutive hours differ by one."""
    return F.call_function("div", hour - F.expr(_EPOCH), F.expr("INTERVAL 1 HOUR"))


def format_hour_minute(ts: Column) -> Column:
    """Format a timestamp as 24-hour ``HH:MM``."""
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant to UTC, returning null for other formats and invalid dates."""
    return from_zoned(
        F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp_ltz"))
    )


def is_valid_timestamp(ts: Column) -> Column:
    """Check that ``ts`` is non-null and no zone offset has shifted it outside years 1 to 9999."""
    return F.year(ts).between(MINYEAR, MAXYEAR).eqNullSafe(True)


def format_time(ts: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, adding six-digit microseconds only when non-zero."""
    text = F.translate(ts.cast("string"), " ", "T")
    padded = F.rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    return F.when(text.contains("."), padded).otherwise(text)


def format_instant(ts: Column) -> Column:
    """Format a timestamp with :func:`format_time` and append the UTC suffix ``Z``."""
    return F.concat(format_time(ts), F.lit("Z"))


def _timestamp_sql(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{as_utc(value).isoformat(' ')}'"
