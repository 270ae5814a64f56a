"""Helpers for checkpointing, creating small DataFrames and running concurrent jobs.

Reused intermediate results are checkpointed to the cluster's shared directory, so losing an
executor only requires rerunning the tasks that were running on it.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.functions.columns import alias_columns

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark's default size estimate, in bytes, for a relation without statistics.
_UNKNOWN_SIZE = 2**63 - 1

_checkpoint_dir_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure checkpoints are written there.

    ``spark.checkpoint.dir`` is optional only in local mode, which runs on a single machine.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = sc.getCheckpointDir() or ""
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        ).rstrip("/")
        if not shared_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = _get_local_temp_dir().name
        if f"{urlparse(shared_dir).path}/" not in f"{checkpoint_dir}/":
            sc.setCheckpointDir(shared_dir)
    return shared_dir


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tierwise-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory."""
    ensure_shared_dir(frame.sparkSession)
    return _with_bounded_size_estimate(frame.checkpoint())


def _with_bounded_size_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpointed DataFrame's size estimate to unknown if it exceeds ``_UNKNOWN_SIZE``.

    Spark estimates a join's size as the product of its input sizes, and checkpoints inherit that.
    In iterative joins, the estimate's digit count would grow exponentially and exhaust driver memory.
    """
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return df
    jrdd = query_execution.analyzed().rdd()
    schema = df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(jrdd, schema, False), spark
    )


def materialize_and_release_shuffles(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` and let Spark clean up its shuffle files before the next shuffle."""
    with planned_with(frame.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(frame.select("*"))


@contextmanager
def planned_with(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark config for DataFrames created and executed in the block."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet to allow column pruning and predicate pushdown.

    Use this instead of ``materialize`` for tables with one row per invoice line.
    """
    path = new_work_folder(frame.sparkSession, "spool")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``frame`` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(frame.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``frame`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=count("*"))
    return materialized_df, metrics["rows"]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or model values without triggering a Spark job."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent steps as concurrent Spark jobs and return their results by name."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
