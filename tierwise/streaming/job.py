"""Base class, deduplication and sources shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierwise.operators.cleaning import passes_rules, with_derived_columns
from tierwise.schema import LINE_COLUMNS
from tierwise.settings import DEFAULT_RULES, TradeRules
from tierwise.sources import files
from tierwise.sources.batches import AppendTable, UpsertTable
from tierwise.sources.outputs import OutputFolder

_BACKLOG_DIR = "backlog"
# Streams keep state for every distinct line, so the state must not be limited by the heap size.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches idempotently, keyed by batch id.

    Spark retries an unfinished batch with the same id and the same rows, and writing a batch again
    overwrites it. A job restarted on the same output folder therefore resumes without data loss
    or double-counting.
    """

    def __init__(self, output: OutputFolder, rules: TradeRules = DEFAULT_RULES):
        self.output, self.rules = output, rules

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations. Aggregations emit only their updated rows."""
        return source

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its stored output."""

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``.

        State is kept in RocksDB, unless the session already configures a state store provider.
        """
        for name, value in _ROCKSDB_STATE_STORE_CONF.items():
            if source.sparkSession.conf.get(name, None) is None:
                source.sparkSession.conf.set(name, value)
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.output.path("checkpoint"))
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(source, availableNow=True).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.output.spark, self.output.path(name), schema)

    def _keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self._table(name, schema), keys)

    def _valid(self, feed: DataFrame) -> DataFrame:
        """Return the records that pass the code and price rules, including duplicates."""
        return with_derived_columns(feed.filter(passes_rules(self.rules)), self.rules)

    def _clean(self, feed: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate valid lines, keeping ``columns``, ``total_price`` and ``is_cancellation``."""
        output_columns = [*columns, "total_price", "is_cancellation"]
        return deduplicate_stream(self._valid(feed), LINE_COLUMNS, output_columns)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] = (), output_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row's ``output_columns``; both default to all.

    The state holds one SHA-256 digest per key, regardless of key length. Each Arrow batch is
    deduplicated before the shuffle, so a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest_indices = batch["digest"].dictionary_encode().indices
            yield batch.take(np.unique(digest_indices, return_index=True)[1])

    key_strings = array(*[col(key).cast("string") for key in keys or stream.columns])
    digest = unhex(sha2(to_json(key_strings), 256)).alias("digest")
    keyed_stream = stream.select(digest, *(output_columns or stream.columns))
    return (
        keyed_stream.mapInArrow(deduplicate_batches, keyed_stream.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def watch_parquet(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in a folder, regardless of their timestamps."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.options(**files.NO_FILE_AGE_LIMIT_OPTIONS).parquet(folder)


def replay(
    table: DataFrame,
    schema: StructType | str,
    sort_columns: Sequence[str | Column],
    output: OutputFolder,
    batches: int = 3,
) -> DataFrame:
    """Backfill by streaming an entire archived table, unchanged, in batches of roughly equal size.

    The rows are staged as files in the output folder once, so an interrupted backfill can resume.
    """
    files_per_batch = max(table.rdd.getNumPartitions(), 1)
    if not output.has_table(_BACKLOG_DIR):
        output.write_table(
            _BACKLOG_DIR,
            table.repartitionByRange(batches * files_per_batch, *sort_columns),
        )
    return watch_parquet(
        output.spark, output.table_path(_BACKLOG_DIR), schema, files_per_batch
    )
