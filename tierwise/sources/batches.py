"""Incremental Parquet tables with one partition directory per batch ID.

A batch is committed once its directory has a ``_SUCCESS`` marker, and rewriting it overwrites only
that directory. A job that derives batch ``n`` from earlier batches is therefore idempotent: it can
be interrupted at any point and retried without losing or duplicating rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from tierwise.runtime import create_small_dataframe
from tierwise.sources import files

_BATCH_COLUMN = "batch"
# Concurrent writers with small buffers let a task keep a file open per partition and avoid a sort.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 256 << 10,
}


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).fieldNames()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/{_BATCH_COLUMN}=*/_SUCCESS"
        )
        batch_ids = (
            int(marker.split("/")[-2].removeprefix(f"{_BATCH_COLUMN}="))
            for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def write(
        self, batch_id: int, df: DataFrame, skip_rebalance: bool = False
    ) -> DataFrame:
        """Write one batch and return its rows as read back from storage.

        ``skip_rebalance`` avoids a shuffle in bulk loads but writes a file per task and partition.
        It also enables concurrent output file writers, unless the session already sets a limit.
        """
        schema = StructType.fromDDL(self.schema)
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in schema]
        )
        if self.partition_by and not skip_rebalance:
            typed_df = typed_df.hint("rebalance", *map(col, self.partition_by))
        writer = typed_df.write.mode("overwrite").options(
            **files.STATIC_OVERWRITE_OPTIONS
        )
        if skip_rebalance:
            writer = writer.options(**_SMALL_BUFFER_OPTIONS)
            # Leave this config set: restoring it would break a concurrent write planned without a sort.
            if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
                df.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        writer.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{_BATCH_COLUMN}={batch_id}"
        )
        return self.read_batches([batch_id]).drop(_BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, {_BATCH_COLUMN} bigint"
        if not batch_ids:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/{_BATCH_COLUMN}={batch_id}" for batch_id in batch_ids]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batches(before)).drop(_BATCH_COLUMN)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for reports where each batch is a full snapshot."""
        return self.read_batches(self.batches(before)[-1:]).drop(_BATCH_COLUMN)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which a batch's rows replace earlier rows with the same key.

    Most batches write only changed rows. Every ``compact_every`` batches, compaction writes a full
    snapshot, so readers can skip older batches. Batch IDs must be consecutive, starting at 0.
    """

    log: AppendTable
    keys: Sequence[str]
    compact_every: int = 20

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batch IDs below ``before``.

        ``among`` filters the table to that DataFrame's keys before versions are deduplicated.
        """
        versions_df = self._versions(before)
        if among is not None:
            versions_df = _null_safe_join(
                versions_df, among.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        return self._newest(versions_df)

    def upsert(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df``, which must have one row per key, and return the rows written."""
        if batch_id and batch_id % self.compact_every == 0:
            batch_df = changes_df.select(
                *self.log.columns, lit(batch_id).alias(_BATCH_COLUMN)
            )
            changes_df = self._newest(self._versions(batch_id).unionByName(batch_df))
        return self.log.write(batch_id, changes_df)

    def _versions(self, before: int | None) -> DataFrame:
        batch_ids = self.log.batches(before)
        last_snapshot_id = max(
            (n for n in batch_ids if n % self.compact_every == 0), default=0
        )
        return self.log.read_batches(
            [batch_id for batch_id in batch_ids if batch_id >= last_snapshot_id]
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.log.columns if name not in self.keys]
        return versions_df.groupBy(*self.keys).agg(
            *[max_by(c, _BATCH_COLUMN).alias(c) for c in value_cols]
        )


def rows_not_stored(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows (assumed distinct) with no null-safe key match in ``existing_df``.

    A plain anti-join would shuffle the entire existing table. Running a semi-join first lets Spark
    broadcast ``incoming_df`` when it is small enough and only scan the existing table.
    """
    return _null_safe_join(
        incoming_df,
        _null_safe_join(existing_df, incoming_df, keys, "left_semi"),
        keys,
        "left_anti",
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right.select(*[col(key).alias(f"_their_{key}") for key in keys])
    return left.join(
        right_keys_df, [col(key).eqNullSafe(col(f"_their_{key}")) for key in keys], how
    )
