"""Distribute NumPy computations over small but CPU-intensive groups of rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import explode, lit, pmod, sequence

_TASKS_PER_CORE = 2
_GROUPS_PER_TASK = 16


def assign_groups(
    df: DataFrame, group_col: str, num_groups: int, hash_expr: Column
) -> DataFrame:
    """Add ``group_col``, a zero-based group ID equal to ``hash_expr`` modulo ``num_groups``."""
    return df.withColumn(group_col, pmod(hash_expr, lit(num_groups)).cast("int"))


def replicate_to_groups(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Replicate each row ``num_groups`` times, with a zero-based group ID in ``group_col``."""
    return df.withColumn(group_col, explode(sequence(lit(0), lit(num_groups - 1))))


@dataclass(frozen=True)
class Groups:
    """Balances about ``count`` groups of bounded size, identified by ``keys``, across tasks.

    Adaptive query execution sizes partitions by bytes and would coalesce all groups into one, and
    hash partitioning so few groups would cause skew. They are assigned round-robin by ``number``.
    """

    keys: Sequence[str]
    count: int
    number: Column
    per_task: int = _GROUPS_PER_TASK

    def apply(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each group as an Arrow table."""

        def apply(table: pa.Table) -> pa.Table:
            return func(table)

        return self._of(df).applyInArrow(apply, schema)

    def apply_to_matches(
        self,
        left: DataFrame,
        right: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the inputs and apply ``func`` to each group that has rows on both sides."""

        def apply(lhs: pa.Table, rhs: pa.Table) -> pa.Table:
            return func(lhs, rhs) if lhs.num_rows and rhs.num_rows else pa.table({})

        # New column IDs avoid ambiguous references when both sides come from the same DataFrame.
        right_grouped = self._of(right.toDF(*right.columns))
        return self._of(left).cogroup(right_grouped).applyInArrow(apply, schema)

    def _of(self, df: DataFrame) -> GroupedData:
        cores = df.sparkSession.sparkContext.defaultParallelism
        tasks = max(
            min(self.count, cores * _TASKS_PER_CORE), self.count // self.per_task, 1
        )
        partitioned = assign_groups(df, "task", tasks, self.number).repartitionById(
            tasks, "task"
        )
        return partitioned.groupBy("task", *self.keys)
