"""UTC date and time expressions that do not depend on the session time zone."""

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400


def period_no(timestamp: str, period_seconds: int) -> str:
    """Return the index of the epoch-aligned period containing the timestamp."""
    micros = f"unix_micros({timestamp})"
    period_micros = f"{period_seconds * MICROS_PER_SECOND}L"
    return f"(({micros} - pmod({micros}, {period_micros})) div {period_micros})"


def period_start(timestamp: str, period_seconds: int) -> str:
    """Floor the timestamp to the start of its epoch-aligned period."""
    return (
        f"timestamp_seconds({period_no(timestamp, period_seconds)} * {period_seconds})"
    )


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_no(timestamp, DAY_SECONDS)}))"


def format_utc(timestamp: str, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> str:
    """Format a timestamp in UTC, e.g. 2025-08-04T09:05:00.250000 with the default pattern."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01')"
    return f'date_format({utc_ntz}, "{pattern}")'


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time in seconds, including the fractional part."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}D)"
