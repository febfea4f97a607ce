"""Wall-clock timestamp helpers, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from caseflow.functions.text import or_unknown

# Log timestamps are day-first, e.g. '9/1/2024 07:05', with years from 1678 to 2261.
_FIRST_YEAR, _LAST_YEAR = 1678, 2261


def parse_log_time(text: str) -> str:
    """Parse a log timestamp as ``timestamp_ntz``, returning null for other formats and invalid dates.

    The string is rearranged into ISO order and cast, which is faster than a format-based parser or a regex.
    The cast accepts only one or two digits for each component after the year. Appending seconds and a fraction
    makes it reject input that already has seconds or a time zone.
    """
    day_and_month = f"substring_index({text}, '/', 2)"
    day = f"substring_index({text}, '/', 1)"
    month = f"substring_index({day_and_month}, '/', -1)"
    rest = f"substr({text}, octet_length({day_and_month}) + 2)"
    starts_with_year = f"{rest} >= '{_FIRST_YEAR}' AND {rest} < '{_LAST_YEAR + 1}' AND substr({rest}, 5, 1) = ' '"
    iso = f"concat(left({rest}, 4), '-', {month}, '-', {day}, ' ', substr({rest}, 6), ':0.0')"
    return f"if({starts_with_year}, try_cast({iso} AS timestamp_ntz), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds between two log timestamps.

    Durations are kept as integers so that sums are exact regardless of order. They are converted
    to hours with a single division at the end.
    """
    return f"bigint({end} - {start})"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours between any two timestamps, with microsecond precision."""
    return f"(double(cast({end} - {start} AS decimal(18, 6))) / 3600)"


def start_of_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the hour."""
    return f"(cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def month_label(timestamp: str) -> str:
    """Format ``timestamp`` as year and month, e.g. '2025-03', or 'Unknown' if it is null."""
    return or_unknown(
        f"concat(year({timestamp}), '-', lpad(month({timestamp}), 2, '0'))"
    )
