"""Parse strings into typed values. Invalid input returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent a missing value in a CSV field.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]

# A field is quoted only if its closing quote is followed by a comma or the end of the line.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?![^,])|[^,]*+)"

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"

# Accepted request date formats. Each pairs a regex for the whole string, whose first group captures
# the date, with the Spark date pattern that parses that group.
_REQUEST_DATE_FORMATS = (
    (r"(\d{4}-\d\d-\d\d)(?:T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", "yyyy-MM-dd"),
    (r"(\d{8})", "yyyyMMdd"),
    (r"(\d{4}\.\d\d\.\d\d)", "yyyy.MM.dd"),
    (r"(\d\d-\d\d-\d{4})", "MM-dd-yyyy"),
    (r"(\d\d? [A-Za-z]{3} \d{4})", "d MMM yyyy"),
)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line of any length into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``. Fields not enclosed in quotes are unchanged."""
    content = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), content
    ).otherwise(field)


def parse_csv_header(header: Column) -> Column:
    """Return the unquoted column names in a CSV header, stripping any leading byte-order mark."""
    return F.transform(
        split_csv_line(F.regexp_replace(header, "^\ufeff", "")), unquoted
    )


def unless_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~F.array_contains(F.lit(MISSING_TOKENS), text), text)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # False for infinity. Unlike a bounds check, this lets Spark parse the value only once.
    is_finite = number - number == 0
    return F.when(is_finite, number)


def parse_volume(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse a CSV field as a ``string``, ``date``, ``double`` or ``bigint``; null if missing."""
    parsers = {
        "string": unless_missing,
        "date": parse_date,
        "double": parse_price,
        "bigint": parse_volume,
    }
    return parsers[sql_type](text)


def parse_requested_date(text: Column, more_patterns: Sequence[str] = ()) -> Column:
    """Parse a user-supplied date (year 1 or later), ignoring surrounding spaces.

    Accepts 2021-09-14, 2021-09-14T08:30:00, 20210914, 2021.09.14, 09-14-2021 and 14 Sep 2021.
    Falls back to the Spark date patterns in ``more_patterns``, such as ``MM/dd/yyyy``.
    """
    candidates = []
    for regex, pattern in _REQUEST_DATE_FORMATS:
        anchored_regex = rf"^ *+{regex} *+\z"
        parsed_date = F.try_to_date(F.regexp_extract(text, anchored_regex, 1), pattern)
        candidates.append(F.when(text.rlike(anchored_regex), parsed_date))
    candidates += [F.try_to_date(F.trim(text), pattern) for pattern in more_patterns]
    is_year_zero = text.rlike(r"^ *+0000|[- ]0000 *+\z")
    return F.when(~is_year_zero, F.coalesce(*candidates))
