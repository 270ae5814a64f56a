"""Merge fixed-size arrays computed per partition, such as Bloom filters or model weights."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierwise.llm.frames import Columns, map_partitions

_STRIPE_ROWS = 1 << 12
_STRIPES_PER_BATCH = 64
_SCHEMA = "stripe int, cells binary"


def merge_partials(
    df: DataFrame,
    aggregate: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
    dtype: type,
) -> np.ndarray:
    """Run ``aggregate`` on each non-empty partition and merge the resulting arrays of ``shape``.

    ``merge`` must be row-wise, commutative and associative, with a zero row as its identity.
    The arrays are split into stripes that executors merge independently, so the driver receives a
    single array regardless of the number of partitions.
    """

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> Iterator[Columns]:
        starts = [start for start, values in stripes.items() if values.any()]
        for offset in range(0, len(starts), _STRIPES_PER_BATCH):
            batch_starts = starts[offset : offset + _STRIPES_PER_BATCH]
            values = [stripes[start].astype(dtype).tobytes() for start in batch_starts]
            yield {"stripe": pa.array(batch_starts), "cells": pa.array(values)}

    def deserialize_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, values in zip(batch["stripe"].to_pylist(), batch["cells"]):
                yield start, np.frombuffer(values.as_py(), dtype).reshape(-1, shape[1])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            partial = aggregate(chain([first_batch], batches))
            starts = range(0, len(partial), _STRIPE_ROWS)
            yield from serialize_stripes(
                {start: partial[start : start + _STRIPE_ROWS] for start in starts}
            )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        merged: dict[int, np.ndarray] = {}
        for start, values in deserialize_stripes(batches):
            merged[start] = merge(merged[start], values) if start in merged else values
        return serialize_stripes(merged)

    partials_df = map_partitions(df, aggregate_partition, _SCHEMA)
    merged_df = map_partitions(
        partials_df.repartition("stripe"), merge_stripes, _SCHEMA
    )
    result = np.zeros(shape, dtype)
    for start, values in deserialize_stripes(merged_df.toArrow().to_batches()):
        result[start : start + len(values)] = values
    return result
