"""Parse raw CSV lines into typed records, resolving column positions from each file's header.

``column_mapping`` maps each output column to its header name. Bar columns are parsed to their
schema type; all other columns remain strings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.parsing import parse_as, split_csv_line, unless_missing, unquoted
from barmill.schemas import BAR_WITH_METADATA


def lacking(column_mapping: Mapping[str, str]) -> Column:
    """Return the expected header names that are missing from a file's ``header_names``."""
    return F.array_except(F.lit(list(column_mapping.values())), "header_names")


def places(column_mapping: Mapping[str, str]) -> Column:
    """Return each expected name's zero-based index in a file's ``header_names``, or -1 if absent."""
    return F.array(
        *(
            F.array_position("header_names", n).cast("int") - 1
            for n in column_mapping.values()
        )
    )


def parse_lines(
    lines: DataFrame, column_mapping: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Parse each ``line``, replacing the field indexes in ``places`` with typed columns.

    Absent columns and missing or malformed values become null. ``malformed`` lists the header
    names of malformed values, comma-separated. If ``strict``, a malformed value fails the action
    that evaluates it, with the line's ``object_key`` in the error message.
    """
    types = {name: BAR_WITH_METADATA.get(name, "string") for name in column_mapping}
    raw_cols = {name: F.col(f"{name}_text") for name in column_mapping}
    selected_fields = (
        unquoted(F.get("fields", F.col("places")[i]))
        for i in range(len(column_mapping))
    )
    parsed = (
        lines.withColumn("fields", split_csv_line(F.col("line")))
        .withColumns(
            {
                f"{name}_text": field
                for name, field in zip(column_mapping, selected_fields)
            }
        )
        .withColumns(
            {name: parse_as(raw_cols[name], types[name]) for name in column_mapping}
        )
    )
    malformed_names = (
        F.when(F.isnull(name) & unless_missing(raw_cols[name]).isNotNull(), header_name)
        for name, header_name in column_mapping.items()
        if types[name] != "string"
    )
    malformed = F.concat_ws(",", *malformed_names)
    if strict:
        message = F.format_string("%s has a malformed value: %s", "object_key", "line")
        malformed = F.when(malformed == "", "").otherwise(F.raise_error(message))
    # The inline generator blocks predicate pushdown. Without it, the optimizer would duplicate the
    # whole parsing expression in every downstream filter on a parsed value.
    values = F.inline(F.array(F.struct(*column_mapping, malformed.alias("malformed"))))
    return parsed.select(*lines.drop("places").columns, values)
