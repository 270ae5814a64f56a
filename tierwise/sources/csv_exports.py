"""Parse CSV ledger exports into typed invoice lines, with a rejection reason for each invalid line.

Exports are rows of ``line_id``, ``file_name``, ``line_no`` and ``raw_text``. Spark's CSV reader
would repair malformed quoting and parse numbers leniently, so records are validated against
strict patterns instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from tierwise.operators.skew import ensure_parallelism
from tierwise.schema import LINE_COLUMNS, LINE_SCHEMA

OK = "ok"

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:(?>{_FIELD_PATTERN}),){{{len(LINE_COLUMNS)},}}+\z"
_INTEGER_PATTERN = r"(-?[0-9]+)(?:\.0)?"

# Typed columns in validation order, each mapped to its error status and a pattern whose capture
# group is the value.
_FORMATS = {
    "quantity": ("bad_quantity", _INTEGER_PATTERN),
    "invoice_date": ("bad_date", r"((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"),
    "unit_price": ("bad_price", r"(-?[0-9]{1,9}(?:\.[0-9]{1,3})?)"),
    "customer_id": ("bad_customer", _INTEGER_PATTERN),
}


def parse_exports(exports: DataFrame) -> DataFrame:
    """Add a ``status`` and the eight line columns to every record, skipping header rows.

    Fields map to columns by position. The line columns are null unless the status is ``ok``.
    """
    record = concat("raw_text", lit(","))
    fields = when(
        record.rlike(_RECORD_PATTERN),
        regexp_extract_all(record, lit(f"({_FIELD_PATTERN}),")),
    )
    status = when(col("_fields").isNull(), "bad_record")
    for name, (error_status, _) in _FORMATS.items():
        status = status.when(
            col(f"_{name}").isNotNull() & col(name).isNull(), error_status
        )
    validated_columns = [
        when(col("status") == OK, col(name)).alias(name) for name in LINE_COLUMNS
    ]
    return (
        ensure_parallelism(exports, "line_id")
        .filter(col("line_no") > 1)
        .withColumn("_fields", fields)
        .withColumns(
            {
                f"_{n}": _unquote_field(get("_fields", i))
                for i, n in enumerate(LINE_COLUMNS)
            }
        )
        .withColumns(
            {name: _cast_field(name, col(f"_{name}")) for name in LINE_COLUMNS}
        )
        .withColumn("status", status.otherwise(OK))
        .select(*exports.columns, "status", *validated_columns)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _cast_field(name: str, text: Column) -> Column:
    if name not in _FORMATS:
        return text
    _, pattern = _FORMATS[name]
    return regexp_extract(text, rf"\A{pattern}\z", 1).try_cast(
        LINE_SCHEMA[name].dataType
    )
