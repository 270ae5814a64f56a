"""Clean raw invoice lines and account for every dropped row.

The rules apply in a fixed order: deduplicate, drop service lines, then drop lines without a
positive price. The remaining lines are split into purchases and cancellations.

``order`` names the columns that define row order. Two rows are duplicates when they match on all
other columns, using null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    isnull,
    lit,
    rint,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tierwise.functions.columns import alias_columns
from tierwise.functions.money import total
from tierwise.operators.lookups import look_up
from tierwise.operators.sieve import Sieve
from tierwise.operators.skew import split_hot_keys
from tierwise.runtime import materialize_as_parquet
from tierwise.schema import LEDGER_ORDER, LINE_COLUMNS, LINE_SCHEMA
from tierwise.settings import DEFAULT_RULES, TradeRules

DUPLICATE = "duplicate"
SERVICE_CODE = "service_code"
BAD_PRICE = "bad_price"
COUNTS_SCHEMA = (
    "rows_start bigint, dropped_duplicates bigint, dropped_nonproduct bigint, "
    "dropped_nonpositive_price bigint, cancellations_retained bigint, "
    "purchases_retained bigint, rows_end bigint"
)

_INVOICE = ("invoice_id", "invoice_date", "customer_id")


def bind_columns(raw: DataFrame, order: Sequence[str] = LEDGER_ORDER) -> DataFrame:
    """Rename and cast the first eight columns to the line schema by position, ignoring headers.

    The ``order`` columns are skipped when matching positions, and extra columns pass through.
    """
    source_columns = [name for name in raw.columns if name not in order]
    if len(source_columns) < len(LINE_COLUMNS):
        raise ValueError(
            f"invoice lines need the {len(LINE_COLUMNS)} columns {', '.join(LINE_COLUMNS)}; "
            f"found only {', '.join(source_columns)}"
        )
    column_mapping = dict(zip(source_columns, LINE_COLUMNS))
    renamed = raw.toDF(*[column_mapping.get(name, name) for name in raw.columns])

    def cast_column(field: StructField) -> Column:
        value = col(field.name)
        if isinstance(renamed.schema[field.name].dataType, FloatType | DoubleType):
            # Tools that store every number as a float write NaN for null and 17.0 for code 17.
            value = when(~isnan(value), value)
            if field.dataType == StringType():
                integer_value = when(
                    value == rint(value), value.try_cast("decimal(38,0)")
                )
                return coalesce(integer_value.cast("string"), value.cast("string"))
        return value.cast(field.dataType)

    return renamed.withColumns(
        {field.name: cast_column(field) for field in LINE_SCHEMA}
    )


def validate_line_columns(lines: DataFrame, order: Sequence[str] = ()) -> None:
    """Raise ``ValueError`` if any of the eight line columns or the ``order`` columns is missing."""
    missing = [name for name in (*order, *LINE_COLUMNS) if name not in lines.columns]
    if missing:
        raise ValueError(f"invoice lines lack the columns {', '.join(missing)}")


def line_total() -> Column:
    """Return quantity times unit price as an exact, signed amount."""
    return col("quantity") * col("unit_price")


def is_cancellation(rules: TradeRules = DEFAULT_RULES) -> Column:
    """Check whether the invoice ID has the cancellation prefix, ignoring the quantity's sign."""
    invoice_id = col("invoice_id")
    return invoice_id.isNotNull() & invoice_id.startswith(rules.cancellation_prefix)


def _is_product(rules: TradeRules) -> Column:
    return col("stock_code").isNull() | ~col("stock_code").isin(*rules.service_codes)


def _has_positive_price() -> Column:
    return col("unit_price").isNotNull() & (col("unit_price") > 0)


def passes_rules(rules: TradeRules = DEFAULT_RULES) -> Column:
    """Check whether a line is a product with a positive price. Supports predicate pushdown."""
    return _is_product(rules) & _has_positive_price()


def first_failed_rule(rules: TradeRules = DEFAULT_RULES) -> Column:
    """Return the first rule a line fails (stock code, then price), or null if it passes both."""
    return when(~_is_product(rules), SERVICE_CODE).when(
        ~_has_positive_price(), BAD_PRICE
    )


def _first_position(order: Sequence[str]) -> Column:
    """Aggregate the ``order`` columns of a group's first row into the struct ``_first``."""
    if len(order) > 1:
        return F.min(struct(*order)).alias("_first")
    # Taking the minimum of a scalar column avoids the sort that a struct would require.
    return struct(*[F.min(name).alias(name) for name in order]).alias("_first")


def distinct_lines(lines: DataFrame, order: Sequence[str] = LEDGER_ORDER) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence with the occurrence count in ``copies``.

    Duplicates share an invoice, so rows are repartitioned by invoice, which saves downstream
    per-invoice aggregations a second shuffle of the lines. To avoid skew, very large invoices are
    partitioned by full row content instead, with duplicates combined map-side.
    """
    validate_line_columns(lines, order)
    data_columns = [name for name in lines.columns if name not in order]
    line_fields = struct(
        *[name for name in data_columns if name not in _INVOICE]
    ).alias("_rest")

    def deduplicate(rows: DataFrame) -> DataFrame:
        copies = count("*").alias("copies")
        grouped = rows.groupBy(*_INVOICE, line_fields).agg(
            _first_position(order), copies
        )
        return grouped.select("_first.*", "_rest.*", "*").select(
            *order, *data_columns, "copies"
        )

    regular, skewed = split_hot_keys(lines, _INVOICE)
    return deduplicate(regular.repartition(*_INVOICE)).union(deduplicate(skewed))


def split_duplicate_candidates(
    lines: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split lines into rows known to be unique and candidates that include every duplicated row.

    Only row hashes are shuffled, which suits jobs that do not otherwise need a full shuffle.
    """
    validate_line_columns(lines, order)
    candidates, unique_lines = Sieve.of(lines, LINE_COLUMNS, at_least=2).split(lines)
    return unique_lines, materialize_as_parquet(candidates)


def with_derived_columns(
    lines: DataFrame, rules: TradeRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``total_price`` and ``is_cancellation``."""
    return lines.withColumns(
        {"total_price": line_total(), "is_cancellation": is_cancellation(rules)}
    )


def clean_lines(
    lines: DataFrame,
    order: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the deduplicated purchases and cancellations that pass the cleaning rules."""
    valid_lines = (
        distinct_lines(lines, order).filter(passes_rules(rules)).drop("copies")
    )
    return with_derived_columns(valid_lines, rules)


def filter_purchases(cleaned_lines: DataFrame) -> DataFrame:
    """Filter cleaned lines to purchases."""
    return cleaned_lines.filter(~col("is_cancellation"))


def filter_cancellations(cleaned_lines: DataFrame) -> DataFrame:
    """Filter cleaned lines to cancellations."""
    return cleaned_lines.filter(col("is_cancellation"))


def aggregate_by_invoice(
    cleaned_lines: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cleaned lines to one row per invoice, for jobs that need no product detail."""
    invoices = cleaned_lines.groupBy(*_INVOICE, "country", "is_cancellation").agg(
        _first_position(order),
        count("*").alias("lines"),
        F.sum("total_price").alias("total_price"),
    )
    return invoices.select("_first.*", "*").drop("_first")


def cleaning_counts(
    rules: TradeRules = DEFAULT_RULES,
    rows: Column | str = "copies",
    is_distinct: Column | bool = True,
) -> dict[str, Column]:
    """Return aggregates for the seven audit counts, by default over ``distinct_lines`` output.

    ``rows`` is the number of raw rows each row represents; ``is_distinct`` flags distinct lines.
    """
    is_distinct = lit(is_distinct)
    is_valid = is_distinct & passes_rules(rules)
    is_cancelled = is_cancellation(rules)
    return {
        "rows_start": total(rows),
        "dropped_duplicates": total(rows) - count_if(is_distinct),
        "dropped_nonproduct": count_if(
            is_distinct & (first_failed_rule(rules) == SERVICE_CODE)
        ),
        "dropped_nonpositive_price": count_if(
            is_distinct & (first_failed_rule(rules) == BAD_PRICE)
        ),
        "cancellations_retained": count_if(is_valid & is_cancelled),
        "purchases_retained": count_if(is_valid & ~is_cancelled),
        "rows_end": count_if(is_valid & ~is_cancelled),
    }


def cleaning_report(
    lines: DataFrame,
    order: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the rows dropped by each rule, attributing each row to the first rule it fails."""
    return distinct_lines(lines, order).agg(*alias_columns(cleaning_counts(rules)))


def dropped_lines(
    lines: DataFrame, row_key: str = "row_no", rules: TradeRules = DEFAULT_RULES
) -> DataFrame:
    """Return the dropped rows with a ``reason`` and, for duplicates, the original row's key."""
    line_struct = struct(*[name for name in lines.columns if name != row_key])
    unique_lines, candidates = split_duplicate_candidates(lines, [row_key])
    duplicated = distinct_lines(candidates, [row_key]).filter(col("copies") > 1)
    originals = duplicated.select(line_struct, row_key).toDF("_line", "_first")
    is_duplicate = col("_first") < col(row_key)
    return (
        look_up(
            candidates.select(row_key, line_struct.alias("_line")),
            originals,
            ["_line"],
            "left",
        )
        .select(row_key, "_line.*", "_first")
        .unionByName(unique_lines, allowMissingColumns=True)
        .select(
            *lines.columns,
            when(is_duplicate, DUPLICATE)
            .otherwise(first_failed_rule(rules))
            .alias("reason"),
            when(is_duplicate, col("_first")).alias("duplicate_of"),
        )
        .filter(col("reason").isNotNull())
    )


def count_missing_values(
    frame: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Count the nulls in each column in one pass."""
    null_counts = frame.agg(*[count_if(isnull(name)).alias(name) for name in columns])
    return (
        null_counts.withColumn("any_missing", array_max(array(*columns)) > 0)
        .unpivot("any_missing", list(columns), "attribute", "missing")
        .select(
            "attribute",
            "missing",
            (col("missing") > 0).alias("has_missing"),
            "any_missing",
        )
    )


def cancellation_sign_check(
    lines: DataFrame, row_key: str = "row_no", rules: TradeRules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate the cancellation prefix against the quantity's sign.

    Refund netting assumes that the prefix and a negative quantity mark the same lines.
    """
    quantity = col("quantity")
    sign = (
        when(quantity < 0, "negative")
        .when(quantity == 0, "zero")
        .when(quantity > 0, "positive")
        .otherwise("missing")
    )
    return (
        lines.groupBy(
            is_cancellation(rules).alias("c_prefix"), sign.alias("quantity_sign")
        )
        .agg(
            count("*").alias("lines"),
            count_distinct("invoice_id").alias("invoices"),
            F.min(row_key).alias(f"first_{row_key}"),
        )
        .withColumn("agrees", col("c_prefix") == (col("quantity_sign") == "negative"))
    )
