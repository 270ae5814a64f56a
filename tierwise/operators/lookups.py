"""Join a fact table to a lookup table, broadcasting small lookups and otherwise salting hot keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from tierwise.runtime import materialize_with_metrics

# Maximum size of a lookup table that is broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024
FIELD_BYTES = 16
# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SALT = 1_000_000
# Rows sampled per salt bucket to detect hot keys. Affects partition balance only, not results.
_SAMPLED_PER_SALT = 100


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with few rows per key, and its estimated size."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, frame: DataFrame) -> "Lookup":
        """Materialise a DataFrame and estimate its size in a single pass."""
        row_bytes = sum(_estimate_field_bytes(field) for field in frame.schema)
        table, metrics = materialize_with_metrics(frame, size=F.sum(lit(row_bytes)))
        return cls(table, metrics["size"] or 0)

    def join_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Add the lookup columns to ``facts`` with an inner or left join.

        A small table is broadcast. Otherwise fact rows with hot keys are salted, and only the
        lookup rows for those keys are replicated. The salted join scans ``facts`` twice.
        """
        keys = list(keys)
        if self.size_bytes <= BROADCAST_BYTES:
            return facts.join(broadcast(self.table), keys, how)
        hot_keys = _find_hot_keys(facts, keys)
        num_salts = coalesce("_salts", lit(1))
        # Null join keys never match, so their rows can go to any partition.
        has_null_key = array_max(array(*map(isnull, keys)))
        # Hashing the partition id spreads duplicate rows and is stable across task retries.
        hashable_cols = (
            name for name, dtype in facts.dtypes if not re.search("map<|variant", dtype)
        )
        row_hash = xxhash64(spark_partition_id(), *hashable_cols)
        salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
        all_salts = explode(sequence(lit(0).cast("long"), num_salts - 1))
        salted_facts, replicated_lookup = (
            df.join(hot_keys, keys, "left")
            .withColumn("_salt", salt_expr)
            .drop("_salts")
            for df, salt_expr in ((facts, salt), (self.table, all_salts))
        )
        return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def look_up(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a single-use lookup table."""
    return Lookup.of(table).join_to(facts, keys, how)


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    sample = facts.select(*keys).sample(_SAMPLED_PER_SALT / ROWS_PER_SALT, seed=0)
    salt_counts = sample.groupBy(*keys).agg(
        ceil(count("*") / _SAMPLED_PER_SALT).alias("_salts")
    )
    hot_keys = Lookup.of(salt_counts.filter(col("_salts") > 1))
    return (
        broadcast(hot_keys.table)
        if hot_keys.size_bytes <= BROADCAST_BYTES
        else hot_keys.table
    )


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return FIELD_BYTES
    return FIELD_BYTES + coalesce(octet_length(col(field.name).cast("string")), lit(0))
