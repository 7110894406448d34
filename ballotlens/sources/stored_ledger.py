"""Persistent storage for the amended ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ballotlens.operators import amendments
from ballotlens.operators.ledger import Category
from ballotlens.runtime import estimate_partition_count
from ballotlens.sources.versioned_tables import SnapshotTable, UpsertTable


class StoredLedger:
    """Versioned tables for the ledger and its category totals, updated by amendments.

    Every method is idempotent and safe to retry after a failure at any point.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.entries = UpsertTable(spark, f"{folder}/amended_ledger", "expense_id")
        self.totals = SnapshotTable(spark, f"{folder}/category_totals")

    def exists(self) -> bool:
        """Return whether a ledger has been stored in the folder."""
        return self.entries.snapshots.latest() is not None

    def take_in(self, expenses: DataFrame) -> None:
        """Ingest the expenses that are not yet in the ledger, creating it on the initial load."""
        if self.exists():
            self.entries.upsert(
                amendments.late_entries(self.entries.read(), expenses),
                self.entries.version() + 1,
            )
        else:
            self.entries.create(
                amendments.original_entries(expenses),
                estimate_partition_count(expenses),
            )

    def amend(self, batch: DataFrame) -> None:
        """Apply a batch of amendments, upserting only the changed entries."""
        self.entries.upsert(
            amendments.changed_entries(self.entries.read(), batch),
            self.entries.version() + 1,
        )

    def expenses(self) -> DataFrame:
        """Return the current expenses, with amendments applied."""
        return amendments.current_expenses(self.entries.read())

    def refresh_totals(self, categories: Sequence[Category]) -> None:
        """Incrementally update the totals to the ledger's version by applying pending changes."""
        if self.totals.latest() is None:
            self.totals.publish(
                amendments.initial_totals(self.entries.snapshots.read(0), categories), 0
            )
        for version in self.entries.changes.versions_after(self.totals.latest()):
            changes = self.entries.changes.read(version)
            self.totals.publish(
                amendments.update_totals(self.totals.read(), changes, categories),
                version,
            )
