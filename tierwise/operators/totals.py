"""Totals, running totals and ranks that avoid sorting a large table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tierwise.functions.columns import array_literal, alias_columns
from tierwise.operators.lookups import Lookup, look_up
from tierwise.runtime import materialize


def with_totals(
    summary: DataFrame, by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Add aggregates over each ``by`` group, or over all rows, to a summary table.

    Intended for already aggregated data, such as one row per weekday, tier or cluster. With ``by``,
    the upstream aggregation runs twice, so its input should be materialised. Unlike a window, the
    join does not force all rows of a group into one partition.
    """
    if by:
        return summary.join(summary.groupBy(*by).agg(*alias_columns(aggs)), list(by))
    summary = materialize(summary)
    grand_totals = summary.agg(struct(*alias_columns(aggs))).scalar()
    return summary.withColumn("_totals", grand_totals).select(
        *summary.columns, "_totals.*"
    )


def with_running_total(
    counts: DataFrame, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``before``, the sum of ``n`` over a group's preceding rows, and the group's ``total``.

    Rows must be unique on ``by`` and ``order``. They are range-partitioned, and each partition's
    running sum is offset by the total of the preceding partitions. The partitions are
    materialised because Spark samples the range boundaries, and both consumers must see the
    same boundaries.
    """
    keys = ["_range", *by]
    partitioned = materialize(
        counts.repartitionByRange(*by, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by).orderBy("_range")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .select(
            *keys,
            _sum_preceding(group_window).alias("before"),
            F.sum("n").over(full_window).alias("total"),
        )
    )
    local_sum = _sum_preceding(Window.partitionBy(*keys).orderBy(*order))
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_range"
    )
    return (
        look_up(repartitioned.withColumn("_within", local_sum), offsets, keys)
        .withColumn("before", col("before") + col("_within"))
        .drop("_range", "_within")
    )


def _sum_preceding(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("n").over(cumulative_window) - col("n")


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, like ``row_number``. ``order`` must be unique.

    Rows are numbered within each range partition, then offset by the preceding partitions' sizes.
    """
    numbered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    stats = sorted(
        numbered.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * numbered.rdd.getNumPartitions()
    preceding_rows = 0
    for partition_id, first_id, row_count in stats:
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    offset = array_literal(offsets, "bigint")[col("_range")]
    return numbered.withColumn(output_col, col(output_col) + offset).drop("_range")


def with_ranks(df: DataFrame, **rank_exprs: Column) -> DataFrame:
    """Add a global ascending rank per expression. As with ``rank``, ties share the lowest rank.

    The expressions must have the same type. ``df`` is read twice, so it should be materialised.
    """
    keyed = df.withColumns(rank_exprs)
    values = keyed.unpivot([], list(rank_exprs), "_rank", "_value")
    counts = values.groupBy("_rank", "_value").agg(count("*").alias("n"))
    ranks = Lookup.of(with_running_total(counts, ["_value"], ["_rank"]))
    for name in rank_exprs:
        lookup = ranks.table.filter(col("_rank") == name).select("_value", "before")
        keyed = Lookup(lookup.toDF(name, "before"), ranks.size_bytes).join_to(
            keyed, [name], "left"
        )
        keyed = keyed.withColumn(name, col("before") + 1).drop("before")
    return keyed.select(*df.columns, *rank_exprs)


def top_rows(
    df: DataFrame, order: Sequence[str | Column], limit: int, by: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``position``.

    Spark applies the limit within each partition before the shuffle, so the window receives at
    most ``limit`` rows per input partition and group.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)
