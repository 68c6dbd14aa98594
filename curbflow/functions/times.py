"""UTC date and time helpers. Jobs work in epoch seconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

from curbflow.functions.columns import ColumnOrName, as_column, int_divide

MINUTE, HOUR, DAY, WEEK = 60, 3600, 86400, 604800
TRAFFIC_HOURS = 48

# Timestamp formats: `2024-02-19 08:15:02` from meters, `2024-02-19T08:15:02.48Z` in enriched records.
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_METER_TIME_PATTERN = rf"^{_DATE} {_CLOCK}\z"
_PROCESSING_TIME_PATTERN = rf"^{_DATE}T{_CLOCK}(\.\d{{1,3}})?Z\z"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FIRST_MONDAY_EPOCH_SECONDS = 4 * DAY


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse a meter timestamp to epoch seconds. Returns null unless it is valid and exactly `yyyy-MM-dd HH:mm:ss`.

    A cast validates the date much faster than `to_timestamp`, but also accepts other formats, hence the regex.
    """
    text = as_column(text)
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ'1970-01-01'")
    return when(text.rlike(_METER_TIME_PATTERN), since_epoch.cast("bigint"))


def parse_epoch_millis(text: ColumnOrName) -> Column:
    """Parse a meter timestamp to epoch milliseconds, returning null if it is invalid."""
    return parse_epoch_seconds(text) * 1000


def is_valid_time(text: ColumnOrName) -> Column:
    """Check whether `parse_epoch_seconds` can parse the text. Never null."""
    return parse_epoch_seconds(text).isNotNull()


def parse_processing_time(text: ColumnOrName) -> Column:
    """Parse an enriched record's processing time, returning null if it is malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(_PROCESSING_TIME_PATTERN), text.try_cast("timestamp"))


def datetime_to_millis(timestamp: datetime) -> int:
    """Convert a datetime to integer epoch milliseconds. Naive datetimes are treated as UTC."""
    return (timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH) // timedelta(
        milliseconds=1
    )


def processing_time(timestamp: datetime | None = None) -> Column:
    """Return `timestamp` truncated to milliseconds, defaulting to the current query or micro-batch time."""
    return timestamp_millis(
        unix_millis(current_timestamp())
        if timestamp is None
        else lit(datetime_to_millis(timestamp))
    )


def utc_date(seconds: ColumnOrName) -> Column:
    return date_from_unix_date(floor(as_column(seconds) / DAY).cast("int"))


def hour_of_day(seconds: ColumnOrName) -> Column:
    return int_divide(pmod(seconds, lit(DAY)), HOUR).cast("int")


def hour_of_week(seconds: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return int_divide(
        pmod(as_column(seconds) - _FIRST_MONDAY_EPOCH_SECONDS, lit(WEEK)), HOUR
    ).cast("int")


def traffic_hour(seconds: ColumnOrName) -> Column:
    """Return the hour of the day, encoded as 0 to 23 on weekdays and 24 to 47 at weekends."""
    return hour_of_day(seconds) + when(hour_of_week(seconds) >= 5 * 24, 24).otherwise(0)
