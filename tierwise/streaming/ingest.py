"""Ingest workbooks and clean invoice lines as they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierwise.functions.money import total
from tierwise.operators import cleaning
from tierwise.runtime import (
    materialize_with_count,
    materialize_with_metrics,
    create_small_dataframe,
)
from tierwise.schema import CLEAN_LINE_SCHEMA, LINE_COLUMNS, LINE_DDL
from tierwise.sources import folders, workbooks
from tierwise.sources.batches import AppendTable
from tierwise.streaming.job import StreamJob, deduplicate_stream


class WorkbookIngest(StreamJob):
    """Append the lines of each uploaded workbook to a table, exactly once."""

    # The folder watched by the running stream, if any.
    folder: str | None = None

    @cached_property
    def lines(self) -> AppendTable:
        """The typed lines of the accepted files."""
        schema = f"file_id bigint, sheet_row int, {LINE_DDL}, extra array<string>"
        return self._table("workbook_lines", schema)

    @cached_property
    def quarantine(self) -> AppendTable:
        """The rejected files, each with its rejection reason."""
        return self._table(
            "quarantine", "file_id bigint, file_name string, reason string"
        )

    @cached_property
    def uploads(self) -> AppendTable:
        """Every processed file, with its status and header."""
        schema = "file_id bigint, file_name string, status string, header array<string>"
        return self._table("uploads", schema)

    def transform(self, source: DataFrame) -> DataFrame:
        self.folder = folders.get_watched_folder(source)
        return source

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.folder:
            known_uploads = self.uploads.read(before=batch_id)
            batch_df = batch_df.unionByName(
                folders.read_skipped_uploads(self.folder, known_uploads)
            )
        decoded, row_count = materialize_with_count(workbooks.decode(batch_df))
        if not row_count:
            return
        self.lines.write(batch_id, workbooks.get_accepted_lines(decoded))
        self.quarantine.write(batch_id, workbooks.get_rejected_files(decoded))
        self.uploads.write(batch_id, workbooks.get_decoded_files(decoded))

    def result(self) -> DataFrame:
        """Return one row per file, with control totals computed from its stored lines."""
        control_totals = (
            self.lines.read()
            .groupBy("file_id")
            .agg(
                count("*").alias("lines"),
                F.min("invoice_date").alias("first_date"),
                F.max("invoice_date").alias("last_date"),
                F.sum(cleaning.line_total()).alias("line_value"),
            )
        )
        uploads = self.uploads.read().select("file_id", "status")
        return uploads.join(control_totals, "file_id", "left").fillna(0)


class CleanLines(StreamJob):
    """Route each distinct valid line to purchases or cancellations, and track audit counts."""

    @cached_property
    def purchases(self) -> AppendTable:
        """The stored purchases."""
        return self._table("purchases", CLEAN_LINE_SCHEMA)

    @cached_property
    def cancellations(self) -> AppendTable:
        """The stored cancellations."""
        return self._table("cancellations", CLEAN_LINE_SCHEMA)

    @cached_property
    def counts(self) -> AppendTable:
        """The cumulative audit counts after each batch."""
        return self._table("cleaning_report", cleaning.COUNTS_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        # Also emit a marker row per input record so that dropped duplicates can be counted.
        deduplicated = deduplicate_stream(source.select(*LINE_COLUMNS)).withColumn(
            "is_first", lit(True)
        )
        marker_rows = source.select(lit(False).alias("is_first"))
        return deduplicated.unionByName(marker_rows, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_first = col("is_first")
        count_exprs = cleaning.cleaning_counts(
            self.rules, (~is_first).cast("long"), is_first
        )
        batch_df, counts = materialize_with_metrics(batch_df, **count_exprs)
        valid_lines = self._valid(batch_df.filter(is_first))
        self.purchases.write(batch_id, cleaning.filter_purchases(valid_lines))
        self.cancellations.write(batch_id, cleaning.filter_cancellations(valid_lines))
        combined_counts = self.counts.read_last(before=batch_id).unionByName(
            create_small_dataframe(
                self.output.spark,
                [[counts[name] for name in count_exprs]],
                self.counts.schema,
            )
        )
        self.counts.write(
            batch_id,
            combined_counts.agg(*[total(name).alias(name) for name in count_exprs]),
        )

    def result(self) -> DataFrame:
        """Return the union of the stored purchases and cancellations."""
        return self.purchases.read().unionByName(self.cancellations.read())

    def report(self) -> DataFrame:
        """Return the audit counts for all records received so far."""
        return self.counts.read_last()
