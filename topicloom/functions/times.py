"""Date and time functions for UTC ``timestamp_ntz`` values, independent of session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    substr,
    substring,
    timestamp_diff,
    trunc,
    when,
    year,
)

# ISO 8601 extended format. The only capture group holds everything before the offset.
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]|24(?![\d:.,]*[1-9]))(?::[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?)?"
_OFFSET = r"[Zz]|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_TIMESTAMP = rf"\A({_DATE}(?:\z|[Tt ]{_TIME}))(?:{_OFFSET})?\z"


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or datetime to UTC, or null if invalid. The offset defaults to UTC."""
    # Once the format is validated, every field is at a fixed position.
    local = regexp_extract(text, _ISO_TIMESTAMP, 1)
    utc_offset = replace(substr(text, length(local) + 1), lit(":"))

    def parse_two_digits(value: Column, position: int) -> Column:
        return concat(lit("0"), substring(value, position, 2)).try_cast("int")

    midnight = substring(local, 1, 10).try_cast("timestamp_ntz")
    seconds = concat(lit("0"), replace(substring(local, 18, 9), lit(","), lit(".")))
    sign = when(utc_offset.startswith("-"), -1).otherwise(1)
    moment = midnight + make_dt_interval(
        hours=parse_two_digits(local, 12) - sign * parse_two_digits(utc_offset, 2),
        mins=parse_two_digits(local, 15) - sign * parse_two_digits(utc_offset, 4),
        secs=seconds.cast("decimal(18, 6)"),
    )
    # Return null if applying the offset pushes the year outside the range 1-9999.
    return moment + when(year(moment).between(1, 9999), make_dt_interval())


def week_start(moment: Column) -> Column:
    """Return the Monday of a timestamp's week as a date."""
    return trunc(moment.cast("date"), "week")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))


def epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return timestamp_diff("SECOND", lit("1970-01-01").cast("timestamp_ntz"), moment)


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that task retries write the same timestamp."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
