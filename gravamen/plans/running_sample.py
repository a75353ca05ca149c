"""A persisted fixed-size sample that remains uniform over all ingested complaints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gravamen.operators.dedup import first_per_key
from gravamen.operators.sampling import DEFAULT_SEED, merge_samples, sample_at_most
from gravamen.storage.table import Table


@dataclass(frozen=True)
class RunningSample:
    """Store up to ``size`` complaints in ``table``, keeping the first row per key by ``order``."""

    table: Table
    order: Sequence[str]
    size: int
    seed: int = DEFAULT_SEED
    key: str = "complaint_id"

    def add(self, rows: DataFrame, batch: str | None = None) -> None:
        """Merge rows into the sample idempotently, reading only the input and stored sample."""
        if self.table.exists():
            existing_df = self.table.read()
            sample = merge_samples(
                existing_df, rows, self.key, self.order, self.size, self.seed
            )
        else:
            deduplicated_df = first_per_key(rows, [self.key], self.order)
            sample = sample_at_most(deduplicated_df, self.key, self.size, self.seed)
        self.table.replace(sample, batch=batch)

    def read(self) -> DataFrame:
        return self.table.read()
