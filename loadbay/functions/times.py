"""SQL expression builders for warehouse TIMESTAMP_NTZ values, ignoring the session time zone."""

from datetime import datetime

# Jobs never read the wall clock, so this fixed timestamp is used when `as_of` is omitted.
DEFAULT_AS_OF = datetime(2024, 7, 1, 1, 30)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def timestamp_literal(timestamp: datetime) -> str:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'"


def format_date(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd."""
    return f"CAST(CAST({timestamp} AS DATE) AS STRING)"


def truncate_to_minute(timestamp: str) -> str:
    """Truncate a timestamp to the minute."""
    return (
        f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp})))"
    )


def format_log_timestamp(timestamp: str) -> str:
    """Format a timestamp as yyyyMMdd_HHmm."""
    return f"translate(left(CAST({timestamp} AS STRING), 16), ' -:', '_')"


def format_file_timestamp(timestamp: str) -> str:
    """Format a timestamp as yyyyMMddHHmm."""
    return f"replace({format_log_timestamp(timestamp)}, '_', '')"


def parse_log_timestamp(value: str) -> str:
    """Parse a yyyyMMdd_HHmm string as a timestamp, returning null if it is invalid."""
    fields = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2))
    parts = ", ".join(
        f"try_cast(substr({value}, {pos}, {width}) AS INT)" for pos, width in fields
    )
    matches_format = rf"{value} RLIKE r'^(?!0000)[0-9]{{8}}_[0-9]{{4}}\z'"
    return f"IF({matches_format}, try_make_timestamp_ntz({parts}, 0), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return _elapsed(start, end, per_second=1)


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return _elapsed(start, end, per_second=1000)


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _elapsed(_EPOCH, timestamp, per_second=10**6)


def from_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * ({micros}))"


def _elapsed(start: str, end: str, per_second: int) -> str:
    return (
        f"CAST(floor(CAST({end} - {start} AS DECIMAL(20, 6)) * {per_second}) AS BIGINT)"
    )
