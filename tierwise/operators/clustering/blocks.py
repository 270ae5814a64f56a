"""All-pairs comparison of the rows in a clustering run, using blocks of bounded size.

Some cluster validity metrics are defined over all pairs. Row pairs are never emitted: each task
receives two blocks, reduces their distance matrix locally and returns a few values per input row.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, shiftright

from tierwise.operators.tasks import Groups, assign_groups, replicate_to_groups
from tierwise.runtime import materialize_and_release_shuffles

# Target number of rows per block.
BLOCK_ROWS = 100_000
# Maximum number of replicas of a block that ``Blocks.fold`` shuffles at a time.
BLOCK_PARTNERS_PER_BATCH = 8
# With few runs, blocks are made smaller to keep every core busy, down to this minimum size.
_MIN_BLOCK_ROWS = 2_500
_SHORT_CALL_ROWS = 20_000


@dataclass(frozen=True)
class Blocks:
    """Block partitioning for ``runs`` clustering runs of at most ``longest`` rows each."""

    runs: int
    longest: int

    def count(self, df: DataFrame) -> int:
        """Return the number of blocks to split each run into."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        for_cores = min(
            math.isqrt(2 * cores // max(self.runs, 1)), self.longest // _MIN_BLOCK_ROWS
        )
        # Avoid stragglers: a few long calls would leave most cores idle.
        for_balance = min(math.isqrt(4 * cores), self.longest // _SHORT_CALL_ROWS)
        return max(math.ceil(self.longest / BLOCK_ROWS), for_cores + 1, for_balance + 1)

    def compare(
        self,
        df: DataFrame,
        block_hash: Column,
        compute: Callable[[pa.Table, pa.Table | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``compute`` once per unordered block pair in a ``run``, to get results for both.

        When a block is compared with itself, the second argument is ``None``.
        """
        n_blocks = self.count(df)
        low = least("block", "partner")
        high = greatest("block", "partner").cast("long")
        paired = replicate_to_groups(
            assign_groups(df, "block", n_blocks, block_hash), "partner", n_blocks
        ).withColumn("pair", shiftright(high * (high + 1), 1) + low)

        def compare_pair(pair: pa.Table) -> pa.Table:
            block = pair["block"][0]
            partner = pair["partner"][0]
            if block == partner:
                return compute(pair, None)
            left, right = (
                pair.filter(pc.field("block") == side) for side in (block, partner)
            )
            return compute(left, right) if right.num_rows else pa.table({})

        n_pairs = self.runs * n_blocks * (n_blocks + 1) // 2
        by_pair = Groups(["run", "pair"], n_pairs, F.hash("run") + col("pair"))
        return by_pair.apply(paired, compare_pair, schema)

    def fold(self, df: DataFrame, block_hash: Column, steps: "Fold") -> DataFrame:
        """Compare each block pair in a ``run`` once, then reduce the partial results per block.

        Each block or partial result is shuffled as one compressed row. Every batch compares a block
        with a few partners, then merges its partial results and releases the shuffle files, so disk
        usage scales with the number of rows rather than the number of block pairs.
        """
        n_blocks = self.count(df)
        run_ddl = df.select("run").schema.toDDL()
        block_ddl = f"{run_ddl}, block int, content binary"
        run_hash = F.hash("run").cast("long")
        by_block = Groups(
            ["run", "block"], self.runs * n_blocks, run_hash + col("block")
        )

        def serialize_block(block: pa.Table) -> pa.Table:
            ordered = block.sort_by([(name, "ascending") for name in steps.order])
            return _serialize_blocks(
                block[:1], [ordered.drop_columns(["run", "block", "task"])]
            )

        def compare_pair(pair: pa.Table) -> pa.Table:
            if len(pair) == 1 and pair["block"][0] != pair["partner"][0]:
                return pa.table({})
            return _serialize_blocks(pair, steps.meet(*_deserialize_blocks(pair)))

        def merge_partials(partials: pa.Table) -> pa.Table:
            return reduce(
                lambda *tables: steps.merge(tables), _deserialize_blocks(partials)
            )

        def compact(partials: pa.Table) -> pa.Table:
            return _serialize_blocks(partials[:1], [merge_partials(partials)])

        def finalize(partials: pa.Table) -> pa.Table:
            result = steps.finish(merge_partials(partials))
            return result.add_column(
                0, "run", pa.repeat(partials["run"][0], len(result))
            )

        serialized = by_block.apply(
            assign_groups(df, "block", n_blocks, block_hash), serialize_block, block_ddl
        )
        if n_blocks > BLOCK_PARTNERS_PER_BATCH:
            serialized = materialize_and_release_shuffles(serialized)

        def compare_batch(start: int) -> DataFrame:
            """Run a batch of rounds. Round r pairs blocks whose IDs sum to r mod ``n_blocks``."""
            rounds = list(range(n_blocks)[start : start + BLOCK_PARTNERS_PER_BATCH])
            replicated = serialized.withColumn("turn", explode(lit(rounds)))
            paired = assign_groups(
                replicated, "partner", n_blocks, col("turn") - col("block")
            )
            pair_id = least("block", "partner") * len(rounds) + col("turn")
            n_pairs = self.runs * len(rounds) * (n_blocks + 1) // 2
            by_pair = Groups(["run", "pair"], n_pairs, run_hash + col("pair"))
            if self.longest > _SHORT_CALL_ROWS:
                by_pair = replace(by_pair, per_task=1)
            return by_pair.apply(
                paired.withColumn("pair", pair_id), compare_pair, block_ddl
            )

        partials_df = compare_batch(0)
        for start in range(
            BLOCK_PARTNERS_PER_BATCH, n_blocks, BLOCK_PARTNERS_PER_BATCH
        ):
            partials_df = materialize_and_release_shuffles(
                by_block.apply(partials_df, compact, block_ddl)
            ).union(compare_batch(start))
        return by_block.apply(partials_df, finalize, f"{run_ddl}, {steps.schema}")


@dataclass(frozen=True)
class Fold:
    """The sort order, callbacks and output schema for ``Blocks.fold``."""

    # Sort columns that give the rows of a block a deterministic order.
    order: Sequence[str]
    # Returns a partial result for each of two blocks, or for one block compared with itself.
    meet: Callable[..., list[pa.Table]]
    merge: Callable[[Sequence[pa.Table]], pa.Table]
    # Converts the merged results of a block into rows of ``schema``.
    finish: Callable[[pa.Table], pa.Table]
    schema: str


def _serialize_blocks(block_keys: pa.Table, tables: Iterable[pa.Table]) -> pa.Table:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for table in tables:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table.combine_chunks())
        payloads.append(sink.getvalue().to_pybytes())
    return block_keys.select(["run", "block"]).append_column(
        "content", pa.array(payloads)
    )


def _deserialize_blocks(serialized: pa.Table) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in serialized["content"]:
        yield pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
