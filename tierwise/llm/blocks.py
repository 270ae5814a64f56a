"""Compressed document blocks for operators that make multiple passes over the text.

A block gives its documents stable row ids, independent of ``doc_id``, and lets intermediate results
be joined back as a few arrays instead of one row per word. Blocks are materialized partitioned by
block id, so the text is shuffled once, compressed, and later joins do not shuffle it again.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tierwise.llm.frames import Columns, map_partitions, split_batches
from tierwise.runtime import SHUFFLE_CLEANUP_CONF, materialize_with_count, planned_with

# A block is flushed once it reaches this size; a larger document is never split.
BLOCK_BYTES = 3 << 20

# Checkpointing an adaptive (AQE) plan loses its output partitioning.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
# A retried task may read its rows in a different order and produce different blocks. Checksums let
# Spark detect this instead of mixing blocks from both attempts.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


@dataclass(frozen=True)
class Block:
    """Documents and their joined annotations. Document ``i`` has row id ``number + i``."""

    number: int
    documents: pa.Table
    notes: pa.RecordBatch | None


@dataclass(frozen=True)
class Blocks:
    """A table of ``count`` materialized blocks whose documents conform to ``schema``."""

    table: DataFrame
    count: int
    schema: StructType

    @classmethod
    def of(cls, documents: DataFrame) -> "Blocks":
        """Pack each partition's documents into blocks, then repartition by block id."""
        spark = documents.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(documents.rdd.getNumPartitions(), shuffle_partitions)
        indexed_df = documents.withColumn("row", monotonically_increasing_id())
        packed_df = map_partitions(
            indexed_df, _pack_blocks, "block long, content binary"
        )
        with planned_with(
            spark, SHUFFLE_CLEANUP_CONF | _DISABLE_AQE_CONF | _SHUFFLE_CHECKSUM_CONF
        ):
            blocks_df = packed_df.repartition(
                num_partitions, "block"
            ).sortWithinPartitions("block")
            return cls(*materialize_with_count(blocks_df), documents.schema)

    def map(
        self,
        func: Callable[[Block], Iterable[Columns]],
        schema: str | StructType,
        annotations: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, joined to its annotations, producing rows of ``schema``."""

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in unpack_blocks(batches):
                yield from func(block)

        return map_partitions(self.with_notes(annotations), process_partition, schema)

    def with_notes(self, annotations: DataFrame | None) -> DataFrame:
        """Left-join ``annotations`` on block id, giving one row per block for ``unpack_blocks``."""
        if annotations is None:
            return self.table
        annotation = struct(*(name for name in annotations.columns if name != "block"))
        grouped_df = annotations.groupBy("block").agg(
            collect_list(annotation).alias("notes")
        )
        return self.table.join(grouped_df.hint("merge"), "block", "left")


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Lazily deserialize each row of ``Blocks.with_notes`` into a block."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield _deserialize_block(batch.slice(row_index, 1))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield _serialize_block(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _serialize_block(buffer)


def _serialize_block(batches: list[pa.RecordBatch]) -> Columns:
    documents = pa.Table.from_batches(batches).drop_columns("row").combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_table(documents)
    return {
        "block": batches[0]["row"][:1],
        "content": pa.array([sink.getvalue().to_pybytes()]),
    }


def _deserialize_block(row: pa.RecordBatch) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    documents = pa.ipc.open_stream(
        row["content"][0].as_buffer(), options=options
    ).read_all()
    has_annotations = "notes" in row.schema.names
    annotations = (
        pa.RecordBatch.from_struct_array(row["notes"].flatten())
        if has_annotations
        else None
    )
    return Block(row["block"][0].as_py(), documents, annotations)
