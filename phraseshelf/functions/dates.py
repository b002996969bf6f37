"""Parsing and formatting of free-text publication dates and search history timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing date parts are imputed with the midpoint of the year, month or day.
MID_YEAR = "-07-01"
MID_MONTH = "-15"
NOON = " 12:00:00"

_YEAR = "[0-9]{4}"
_MONTH = "[0-9]{4}-[0-9]{2}"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def year_in(text: Column) -> Column:
    """Extract the first four consecutive digits as a year: 1961 for 'c1961', null for '197?'."""
    return F.regexp_extract(text, _YEAR, 0).try_cast("int")


def period_start(year: Column, period_years: int | Column) -> Column:
    """Round `year` down to a multiple of `period_years`."""
    return year - F.pmod(year, F.lit(period_years))


def decade_of(year: Column) -> Column:
    """Return the first year of the decade."""
    return period_start(year, 10)


def completed_date(text: Column) -> Column:
    """Append defaults for a missing month or day. The result may not be a valid date."""
    suffix = (
        F.when(text.rlike(_DAY), "")
        .when(text.rlike(_MONTH), MID_MONTH)
        .otherwise(MID_YEAR)
    )
    return F.concat(text, suffix)


def at_noon(date_text: Column) -> Column:
    """Append a time of 12:00:00 to a date string."""
    return F.concat(date_text, F.lit(NOON))


def real_date(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd string as a date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A(?!0000){_DAY}\z"), text.try_cast("date"))


def real_datetime(text: Column) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm:ss as a TIMESTAMP_NTZ, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A(?!0000){_DAY} {_TIME_OF_DAY}\z"),
        text.try_cast("timestamp_ntz"),
    )


def minute_label(time: Column) -> Column:
    """Format a TIMESTAMP_NTZ as yyyy-MM-dd HH:mm."""
    return F.substring(_timestamp_to_string(time), 1, len("yyyy-MM-dd HH:mm"))


def millisecond_label(time: Column) -> Column:
    """Format a TIMESTAMP_NTZ as yyyyMMddHHmmssSSS."""
    digits = _timestamp_to_string(time)
    for separator in "-:. ":
        digits = F.replace(digits, F.lit(separator))
    return F.rpad(digits, len("yyyyMMddHHmmssSSS"), "0")


def parse_millisecond_label(label: Column) -> Column:
    """Parse a `millisecond_label` string back into a TIMESTAMP_NTZ."""
    with_decimal_point = F.regexp_replace(label, r"[0-9]{3}\z", ".$0")
    return F.to_timestamp_ntz(with_decimal_point, F.lit("yyyyMMddHHmmss.SSS"))


def to_milliseconds(time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole milliseconds since 0001-01-01."""
    return F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ '0001-01-01'"), time)


def format_date_key(time: Column) -> Column:
    """Format a TIMESTAMP_NTZ as yyyyMMdd."""
    return F.replace(
        F.substring(_timestamp_to_string(time), 1, len("yyyy-MM-dd")), F.lit("-")
    )


def _timestamp_to_string(time: Column) -> Column:
    # Avoid `date_format`: it converts through the session time zone, which shifts timestamps that
    # fall in that zone's daylight saving gap.
    return time.cast("string")
