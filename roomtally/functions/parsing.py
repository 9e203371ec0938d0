"""Strict parsers for the string values in an export.

Each parser returns null for malformed input regardless of ANSI mode, so one bad row never
fails a job. Regex patterns define what is valid, as Spark's casts are more permissive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally import schema

# A timestamp in dd-MM-yyyy HH:mm:ss format.
_TIME_PATTERN = (
    r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
# Hours, minutes and seconds as integers; any extra fields are ignored.
_DURATION_PATTERN = r"^ *[+-]?[0-9]+ *: *[+-]?[0-9]+ *: *[+-]?[0-9]+ *(?::|\z)"
# A decimal number without exponent, NaN or Infinity.
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a wall-clock ``timestamp_ntz``.

    The result has no time zone, so the session time zone and daylight saving cannot shift a chat
    to another hour or day.
    """
    year, month, day, time_part = (
        text.substr(*span) for span in ((7, 4), (3, 4), (1, 2), (11, 9))
    )
    return F.when(
        text.rlike(_TIME_PATTERN),
        F.concat(year, month, day, time_part).try_cast("timestamp_ntz"),
    )


def parse_duration(text: Column) -> Column:
    """Parse an ``HH:MM:SS`` duration into seconds. Hours may exceed 23."""
    fields = (
        F.substring_index(F.substring_index(text, ":", n), ":", -1) for n in (1, 2, 3)
    )
    hours, minutes, seconds = (field.try_cast("int").cast("bigint") for field in fields)
    return F.when(text.rlike(_DURATION_PATTERN), hours * 3600 + minutes * 60 + seconds)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


# Maps each room column that needs type conversion to its parser.
PARSERS = {
    **dict.fromkeys(schema.TIME_COLUMNS, parse_time),
    **dict.fromkeys(schema.DURATION_COLUMNS, parse_duration),
    **dict.fromkeys(schema.SCORE_COLUMNS, parse_decimal),
}
