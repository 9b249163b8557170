"""Merge-on-read Parquet tables whose upsert cost scales with the batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from answergauge.frames import union_by_name
from answergauge.operators.joins import filter_by_keys
from answergauge.scratch import materialize
from answergauge.sources.store import Store

# Compaction runs when there are more than MAX_CHANGE_FOLDERS change directories. It combines them
# into one, or merges them into the base once they reach FOLD_AT_SHARE of its size.
MAX_CHANGE_FOLDERS = 16
FOLD_AT_SHARE = 0.25

Transform = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base table plus appended changes.

    ``resolve`` reduces its input to one row per key and must give the same result whether applied all
    at once or incrementally. Batches can therefore be appended without reading the table, and row
    versions are merged on read and during compaction. The base is bucketed by key, so only the changes
    are shuffled. Null is treated as a regular key value.

    With ``bucket_changes``, the changes are bucketed too and reads need no shuffle. This writes one file
    per bucket per batch, so it suits tables with large batches or frequent reads between batches.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: str,
        resolve: Transform,
        partition_by: str | None = None,
        bucket_changes: bool = False,
    ):
        self.store = store
        self.key = key
        self.resolve = resolve
        self.partition_by = partition_by
        self.bucket_changes = bucket_changes
        # Rows that fail this predicate are filtered out on read and dropped during compaction.
        self.retention = "true"
        self._base = f"{name}_base"
        self._changes = f"{name}_changes"

    def exists(self) -> bool:
        """Return whether the table exists in the store."""
        return self._base in self.store

    def create(self, df: DataFrame) -> None:
        """Create or replace the table from ``df``, which must have one row per key."""
        self.store.write_bucketed(self._base, df, self.key, self.partition_by)
        self.store.forget(self._changes)

    def add(self, df: DataFrame) -> DataFrame:
        """Append row versions (one per key), compact if needed, and return the appended rows as stored."""
        appended_df = self._append(df)
        if len(self.store.folders(self._changes)) > MAX_CHANGE_FOLDERS:
            self._compact()
        return appended_df

    def revise(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert rows with :meth:`add` and return the before and after images of the affected keys."""
        parts = self._parts()
        appended_df = self.add(df)
        before_df = materialize(
            self._current(
                [filter_by_keys(part, appended_df, self.key) for part in parts]
            )
        )
        return before_df, self.resolve(union_by_name([before_df, appended_df]))

    def read(self, pushdown: Transform = lambda df: df) -> DataFrame:
        """Return the current row for each key.

        ``pushdown`` is applied to each scan before merging. It may filter out a key entirely, but
        must not change how the remaining keys resolve.
        """
        return self._current([pushdown(part) for part in self._parts()])

    def versions(self) -> DataFrame:
        """Return all stored row versions, including superseded ones."""
        return self._together(self._parts())

    def _append(self, df: DataFrame) -> DataFrame:
        """Append to the changes table, preserving its existing layout until the next compaction."""
        is_bucketed = (
            self.store.is_bucketed(self._changes)
            if self._changes in self.store
            else self.bucket_changes
        )
        if is_bucketed:
            num_buckets = self.store.bucket_count(self._base)
            return self.store.append_bucketed(
                self._changes, df, self.key, num_buckets, self.partition_by
            )
        return self.store.append(self._changes, df, self.partition_by)

    def _parts(self) -> list[DataFrame]:
        table_names = (
            [self._base, self._changes] if self._changes in self.store else [self._base]
        )
        return [self.store.read(name).where(self.retention) for name in table_names]

    def _together(self, parts: list[DataFrame]) -> DataFrame:
        """Union the base and changes, co-partitioned by key so that the union preserves partitioning."""
        base_df, *change_dfs = parts
        if self._changes in self.store and self.store.is_bucketed(self._changes):
            return union_by_name(parts)
        return union_by_name(
            [
                base_df,
                *(
                    df.repartition(self.store.bucket_count(self._base), self.key)
                    for df in change_dfs
                ),
            ]
        )

    def _current(self, parts: list[DataFrame]) -> DataFrame:
        return self.resolve(self._together(parts)) if len(parts) > 1 else parts[0]

    def _compact(self) -> None:
        if self.store.size_in_bytes(
            self._changes
        ) >= FOLD_AT_SHARE * self.store.size_in_bytes(self._base):
            self.create(self.read())
        else:
            compacted_df = self.resolve(self._parts()[-1])
            self.store.forget(self._changes)
            self._append(compacted_df)
