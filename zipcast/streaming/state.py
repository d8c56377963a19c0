"""Versioned state for streams merged with ``foreachBatch``.

Batch ``n`` reads the newest committed version at or below ``n`` and writes
version ``n + 1``. A batch replayed after a failure therefore rebuilds the
same version from the same input instead of applying its rows twice, and a
version's input is never overwritten while it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zipcast.plans.storage import VersionedTable


def base_version(table: VersionedTable, batch_id: int) -> int | None:
    below = [v for v in table.versions() if v <= batch_id]
    return below[-1] if below else None


def read_base(table: VersionedTable, batch_id: int, schema: str) -> DataFrame:
    v = base_version(table, batch_id)
    if v is None:
        return table.spark.createDataFrame([], schema)
    return table.read_version(v)
