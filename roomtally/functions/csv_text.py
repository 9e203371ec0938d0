"""Parse a column of CSV text into records and fields.

Spark's CSV reader maps all files in a scan to one header by position. Exports have different
headers, so each file is parsed separately. Commas delimit fields and LF or CRLF terminate
records. A quoted field may contain commas, line breaks and doubled quotes; a backslash is not
an escape character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED_PATTERN = r'(?:"[^"]*")++'
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*),"
# A quote opens a quoted value only at the start of a field. Empty records and the file's
# byte-order mark are skipped.
_RECORD_PATTERN = (
    rf'(?!\A\ufeff)(?:[^"\r\n]+|(?<![^,\n\ufeff]){_QUOTED_PATTERN}|"|\r(?!\n))++'
)


def records(content: Column) -> Column:
    """Split file content into records, including the header."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def extract_header_record(content: Column) -> Column:
    """Return a file's header record, or an empty string if it has none."""
    return F.regexp_extract(content, _RECORD_PATTERN, 0)


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    split_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        split_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
