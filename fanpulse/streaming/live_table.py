"""Merge-on-read tables whose write cost depends on the batch size rather than the table size."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from fanpulse.sources.table import LoadId, Table, empty_dataframe


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: batches append partial aggregates, and reads merge them into one row per key.

    `fold` reduces partial aggregates to a smaller equivalent set, so it must also accept its own output. Compaction
    periodically applies it to the stored files, which keeps reads cheap.
    """

    parts: Table
    fold: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame, load_id: LoadId) -> None:
        """Append partial aggregates idempotently, then compact if needed."""
        self.parts.append(self.fold(df), load_id)
        self.parts.compact(condense=self.fold)

    def merge_stateful(self, updates_df: DataFrame, load_id: LoadId) -> None:
        """Merge a batch produced by a stateful streaming operator."""
        if self.parts.has(load_id):
            # Spark commits a batch's state only if the batch is fully evaluated, so evaluate replayed batches too.
            updates_df.write.format("noop").mode("append").save()
        else:
            # Start the union from the table's session, because the batch's session has adaptive execution disabled.
            self.merge(
                empty_dataframe(self.parts.spark, updates_df.schema).union(updates_df),
                load_id,
            )

    def settle(self) -> None:
        """Fully compact the table to its merged rows. This scans the whole table, so run it while the job is idle."""
        self.parts.rewrite(self.parts.contents().partitions(), self.read())

    def existing(self) -> Self:
        """Return this table, or raise if it does not exist, so that a mistyped path is not read as an empty table."""
        self.parts.existing()
        return self

    def read(self) -> DataFrame:
        """Return the current merged rows."""
        return self.fold(self.parts.read())
