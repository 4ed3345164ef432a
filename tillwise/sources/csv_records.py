"""Strict parsing and type validation of CSV lines.

Spark's CSV reader is permissive: it repairs broken quotes and accepts numbers such as `3.1E+09`. Exports
must instead be validated against the rules of the source database:

- A field either contains no commas or double quotes, or is fully enclosed in double quotes with inner quotes
  doubled. An unquoted empty field is null, and a quoted one is an empty string.
- An integer is digits with an optional minus sign, within its type's range. Money has at most eight integer digits
  and two decimal places. A timestamp is a valid `YYYY-MM-DD HH:MM:SS` with at most six fractional digits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwise.schemas import COUNT, FLAG, ID, MONEY, TEXT, TIMESTAMP, TableSpec

# Possessive quantifiers never backtrack, so fields of any length match in one pass.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
INTEGER_PATTERN = r"-?[0-9]++"
VALUE_PATTERNS = {
    ID: INTEGER_PATTERN,
    COUNT: INTEGER_PATTERN,
    FLAG: INTEGER_PATTERN,
    MONEY: r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?",
    TIMESTAMP: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
}


def _build_record_pattern(table: TableSpec) -> str:
    value_patterns = [VALUE_PATTERNS.get(dtype) for dtype in table.columns.values()]
    field_patterns = [
        f'{pattern}|"{pattern}"|' if pattern else FIELD_PATTERN
        for pattern in value_patterns
    ]
    return r"\A" + ",".join(f"(?:{pattern})" for pattern in field_patterns) + r"\z"


def _split_fields(line: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _parse_field(field: Column, dtype: DataType) -> Column:
    if dtype != TEXT:
        return F.replace(field, F.lit('"')).try_cast(dtype)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_records(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Parse `line_text` into the table's columns by position and add an `is_well_formed` flag.

    Column values are undefined for malformed records.
    """
    line = F.col("line_text")
    field_array = F.when(line.rlike(_build_record_pattern(table)), _split_fields(line))
    fields = {name: F.get("fields", index) for index, name in enumerate(table.columns)}
    values = F.struct(
        *[
            _parse_field(fields[name], dtype).alias(name)
            for name, dtype in table.columns.items()
        ]
    )
    # After the regex check, only numeric overflows and invalid dates can fail, and both cast to null.
    cast_checks = [
        F.col(name).isNotNull() | (fields[name] == "")
        for name, dtype in table.columns.items()
        if dtype != TEXT
    ]
    # Explode single-element arrays so that predicate pushdown cannot duplicate the split and casts.
    return (
        lines_df.withColumn("fields", F.explode(F.array(field_array)))
        .select("*", F.inline(F.array(values)))
        .withColumn(
            "is_well_formed", reduce(and_, cast_checks, F.col("fields").isNotNull())
        )
        .drop("fields")
    )


def get_well_formed_records(export_lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one table's well-formed records from a DataFrame of raw export lines."""
    lines_df = export_lines_df.where(
        (F.col("table_name") == table.name) & (F.col("line_number") > 1)
    )
    return parse_records(lines_df, table).where("is_well_formed")
