"""Compute corpus-wide counts for the keys in each block.

This is a grouped count joined back to its input, designed for as many keys as the corpus has words.
A block sends each distinct key once, in arrays bucketed by the keys' leading bits, and receives
arrays of totals in the same order. With many blocks it becomes a tree aggregation, in which
intermediate reducers (relays) each merge the arrays of a few hundred senders. Group size therefore
stays bounded as the corpus grows, and hot keys do not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tierwise.llm import arrays
from tierwise.llm.blocks import Block, Blocks
from tierwise.llm.frames import Columns
from tierwise.runtime import materialize_and_release_shuffles

# Each group merges the arrays of about 2**FAN_BITS senders.
FAN_BITS = 9

_REQUEST_SCHEMA = "sender long, bucket long, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "sender long, bucket long, totals binary, distinct_keys long, occurrences long"
)


@dataclass(frozen=True)
class _Hop:
    """One level of the aggregation tree: its sender count, fan-out bits and integer dtype."""

    senders: int
    fan_bits: int
    width: type

    @property
    def is_last(self) -> bool:
        return self.senders <= 1 << self.fan_bits

    @property
    def bits(self) -> int:
        return min(max(self.senders - 1, 1).bit_length(), self.fan_bits)

    @property
    def key_width(self) -> type:
        return self.width if self.is_last else np.uint64

    @property
    def following(self) -> "_Hop":
        return _Hop(-(-self.senders >> self.fan_bits), self.fan_bits, self.width)

    def send(
        self, sender: int, bucket: int, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Bucket sorted distinct keys by their leading bits, moving those into the bucket id."""
        prefixes = (keys >> (64 - self.bits)).view(np.int64)
        starts, lengths = arrays.run_bounds(arrays.mark_run_starts(prefixes))
        suffixes = keys << self.bits >> (64 - np.iinfo(self.key_width).bits)
        offsets = arrays.counts_to_offsets(lengths)
        return {
            "sender": np.full(len(starts), sender),
            "bucket": bucket << self.bits | prefixes[starts],
            "keys": arrays.to_binary_column(offsets, suffixes.astype(self.key_width)),
            "counts": self.numbers(offsets, counts),
        }

    def merge(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, their summed counts and the inverse indices."""
        keys, inverse = np.unique(
            arrays.from_binary_column(requests["keys"], self.key_width)[1],
            return_inverse=True,
        )
        counts = arrays.from_binary_column(requests["counts"], self.width)[1]
        return keys, np.bincount(inverse, counts).astype(np.int64), inverse

    def reply(self, requests: pa.Table, totals: np.ndarray, **sums: int) -> pa.Table:
        """Build one response per request. Only the first carries the group-level sums."""
        offsets, _ = arrays.from_binary_column(requests["counts"], self.width)
        is_first = np.arange(len(requests)) == 0
        responses = {name: requests[name] for name in ("sender", "bucket")}
        responses["totals"] = self.numbers(offsets, totals)
        return pa.table(
            responses | {name: is_first * int(total) for name, total in sums.items()}
        )

    def numbers(self, offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        max_value = np.uint64(np.iinfo(self.width).max)
        clamped = np.minimum(values.astype(np.uint64), max_value).astype(self.width)
        return arrays.to_binary_column(offsets, clamped)


def count_global_keys(
    blocks: Blocks,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    exact: bool = False,
) -> DataFrame:
    """Count keys across the corpus and return block annotations for ``lookup_global_counts``.

    ``extract_keys`` returns uniformly distributed 64-bit keys for a block's documents, along with
    their weights, or None for unit weights. Unless ``exact`` is set, keys are truncated to 32 bits
    at the last aggregation level and totals saturate at 2^32 - 1. A few keys in ten thousand then
    collide and share a total, which overestimates each of them but is consistent across blocks.
    The columns ``distinct_keys`` and ``occurrences`` sum to the corpus-wide totals.
    """
    level = _Hop(blocks.count, FAN_BITS, np.uint64 if exact else np.uint32)

    def build_requests(block: Block) -> Iterator[Columns]:
        keys, weights = extract_keys(block.documents)
        if weights is None:
            keys, counts = np.unique(keys, return_counts=True)
        else:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, weights)
        yield level.send(block.number, 0, keys, counts)

    responses = _aggregate_requests(blocks.map(build_requests, _REQUEST_SCHEMA), level)
    return materialize_and_release_shuffles(
        responses.withColumnRenamed("sender", "block")
    )


def lookup_global_counts(
    keys: np.ndarray, block: Block, exact: bool = False
) -> np.ndarray:
    """Return the corpus-wide count of each key.

    ``keys`` must be the same keys that the block supplied to ``count_global_keys``.
    """
    responses = block.notes.sort_by("bucket")["totals"]
    _, totals = arrays.from_binary_column(responses, np.uint64 if exact else np.uint32)
    return totals.astype(np.int64)[np.unique(keys, return_inverse=True)[1]]


def _aggregate_requests(requests: DataFrame, level: _Hop) -> DataFrame:
    def aggregate_final(group: pa.Table) -> pa.Table:
        _, totals, inverse = level.merge(group)
        sums = {"distinct_keys": np.count_nonzero(totals), "occurrences": totals.sum()}
        return level.reply(group, totals[inverse], **sums)

    def aggregate_partial(group: pa.Table) -> pa.Table:
        keys, counts, _ = level.merge(group)
        relay_id, bucket = (group[name][0].as_py() for name in ("relay", "bucket"))
        return pa.table(level.following.send(relay_id, bucket, keys, counts))

    def propagate_totals(group: pa.Table, responses: pa.Table) -> pa.Table:
        _, totals = arrays.from_binary_column(
            responses.sort_by("bucket")["totals"], level.width
        )
        sums = {
            name: responses[name].to_numpy().sum()
            for name in ("distinct_keys", "occurrences")
        }
        return level.reply(group, totals[level.merge(group)[2]], **sums)

    if level.is_last:
        return requests.groupBy("bucket").applyInArrow(
            aggregate_final, _RESPONSE_SCHEMA
        )
    relay_id = pmod(xxhash64("sender"), lit(level.following.senders))
    grouped = materialize_and_release_shuffles(
        requests.withColumn("relay", relay_id)
    ).groupBy("relay", "bucket")
    responses = _aggregate_requests(
        grouped.applyInArrow(aggregate_partial, _REQUEST_SCHEMA), level.following
    )
    keyed_responses = responses.withColumn(
        "parent", shiftright("bucket", level.following.bits)
    )
    return grouped.cogroup(keyed_responses.groupBy("sender", "parent")).applyInArrow(
        propagate_totals, _RESPONSE_SCHEMA
    )
