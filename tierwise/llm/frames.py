"""Helpers to run Arrow functions on small batches of documents and attach the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.llm import arrays
from tierwise.llm.texts import Texts
from tierwise.operators.lookups import look_up

Columns = Mapping[str, np.ndarray | pa.Array]

# Approximate bytes of text per batch; a longer text gets its own batch.
BATCH_BYTES = 1 << 20
# Substituted for null ids when ordering documents, so that nulls sort last.
MAX_DOC_ID = 2**63 - 1
KEY_FIELD = "key struct<id: long, text: long>"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20


def document_key() -> Column:
    """Return a composite key of document id and text hash. It is never null and sorts by id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text")).alias("key")


def get_sortable_ids(documents: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the document ids, replacing nulls with ``MAX_DOC_ID`` so that they sort last."""
    return documents["doc_id"].cast(pa.int64()).fill_null(MAX_DOC_ID).to_numpy()


def count_words(pattern: str) -> Column:
    """Count the maximal runs of a character class in ``text``. Null text gives 0."""
    return coalesce(regexp_count("text", lit(f"{pattern}+")), lit(0)).cast("long")


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices with a total size of about ``target_size``."""
    starts = np.flatnonzero(
        arrays.mark_run_starts(arrays.counts_to_offsets(sizes)[:-1] // target_size)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each text's byte length plus one, so that empty texts count towards batch size."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def map_partitions(
    frame: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and cast the output to ``schema``."""
    _limit_arrow_batch_size(frame)
    arrow_schema = spark_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield from pa.table(dict(columns)).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return frame.mapInArrow(process_partition, schema)


def map_texts(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map small batches of a DataFrame with a ``text`` column to rows of ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            yield from compute(batch)

    return map_partitions(frame, process_partition, schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``BATCH_BYTES`` of ``text``."""
    for batch in batches:
        for rows in slices_by_size(text_sizes(batch["text"]), BATCH_BYTES):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` to about ``target_bytes`` of text, never splitting a key."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        starts, _ = arrays.run_bounds(arrays.mark_run_starts(keys))
        bounds = np.append(starts, len(keys))
        for groups in slices_by_size(
            arrays.row_sums(text_sizes(batch["text"]), bounds), target_bytes
        ):
            rows = batch[bounds[groups.start] : bounds[groups.stop]]
            if buffered and buffered[-1][key][-1] != rows[key][0]:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(rows)
    if buffered:
        yield pa.Table.from_batches(buffered)


def with_computed_columns(
    documents: DataFrame, compute: Callable[..., Columns], schema: str, *extra_cols: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from ``text`` and ``extra_cols``."""
    _limit_arrow_batch_size(documents)
    result_type = pa.struct(spark_to_arrow_schema(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            arrays.to_struct_column(
                **compute(*(column[rows] for column in columns))
            ).cast(result_type)
            for rows in slices_by_size(text_sizes(columns[0]), BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser does not rerun it for each filter on its result.
    compute_udf = arrow_udf(process_batch, schema).asNondeterministic()
    wrapped = documents.select(
        struct("*").alias("row"), compute_udf("text", *extra_cols).alias("added")
    )
    return unwrap(wrapped)


def with_word_count(documents: DataFrame, pattern: str) -> DataFrame:
    """Add ``n_words``, the number of maximal runs of a character class in ``text`` (0 for null)."""

    def count_batch_words(column: pa.Array) -> Columns:
        return {"n_words": Texts.of(column).words(pattern).counts}

    return with_computed_columns(documents, count_batch_words, "n_words long")


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, with one row per ``document_key``. Unmatched documents get nulls."""
    keyed = documents.select(document_key(), struct("*").alias("row"))
    result_struct = struct(*(name for name in results.columns if name != "key")).alias(
        "added"
    )
    return unwrap(look_up(keyed, results, ["key"], "left").select("row", result_struct))


def wrap_original_row(documents: DataFrame) -> DataFrame:
    """Select id, text and the ``original`` row as a struct, so filters can return it unchanged."""
    return documents.select("doc_id", "text", struct("*").alias("original"))


def unwrap(wrapped: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs, used to avoid collisions with caller columns."""
    temp_col = "_" * (1 + max(map(len, wrapped.schema["row"].dataType.names)))
    added_cols = {
        name: col(temp_col)[name] for name in wrapped.schema["added"].dataType.names
    }
    return (
        wrapped.select("row.*", col("added").alias(temp_col))
        .withColumns(added_cols)
        .drop(temp_col)
    )


def spark_to_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _limit_arrow_batch_size(frame: DataFrame) -> None:
    """Cap the size of Arrow batches between Spark and Python, unless already configured."""
    conf = frame.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
