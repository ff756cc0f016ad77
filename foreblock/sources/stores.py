"""Parquet tables with exactly-once updates for incremental jobs.

Data is written to a directory that no reader is using and committed by creating an empty marker file, so an
interrupted job leaves the table unchanged. Directories are reused in rotation, which bounds storage and gives
in-flight readers time to finish. Each table supports a single writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from foreblock.operators.skew import repartition_if_large
from foreblock.sources.filesystem import Location
from foreblock.sources.tables import empty_table, read_parquet, overwrite_writer

_COMMIT_MARKER_PREFIX = "_PUBLISHED_"
_SNAPSHOT_SLOTS = 3
_CHANGE_SLOTS = 32


class _Snapshot(NamedTuple):
    serial: int
    version: int


class _AggregateMerge(NamedTuple):
    keys: Sequence[str]
    aggregates: Mapping[str, Callable[[str], Column]]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.aggregates.items())
        )


class SnapshotTable:
    """A table that is replaced atomically. Readers see either the old snapshot or the new one."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        latest = self._newest()
        return latest.version if latest else None

    def read(self) -> DataFrame:
        _, df = self.read_versioned()
        return df

    def read_versioned(self) -> tuple[int | None, DataFrame]:
        """Return the latest version and its rows, both from the same snapshot even during a concurrent publish."""
        latest = self._newest()
        if latest is None:
            return None, empty_table(self.spark, self.schema)
        return latest.version, read_parquet(
            self.spark, self._slot_path(latest.serial), self.schema
        )

    def publish(self, df: DataFrame, version: int = 0) -> None:
        """Commit ``df`` as the new snapshot, unless a later version is already published."""
        latest = self._newest()
        if latest and version < latest.version:
            return
        serial = latest.serial + 1 if latest else 0
        overwrite_writer(df, *self.partition_by).parquet(self._slot_path(serial))
        Location(
            self.spark,
            f"{self._slot_path(serial)}/{_COMMIT_MARKER_PREFIX}{serial}_{version}",
        ).touch()

    def _slot_path(self, serial: int) -> str:
        return f"{self.path}/slot-{serial % _SNAPSHOT_SLOTS}"

    def _newest(self) -> _Snapshot | None:
        snapshots = (
            _Snapshot(*map(int, name.removeprefix(_COMMIT_MARKER_PREFIX).split("_")))
            for slot in range(_SNAPSHOT_SLOTS)
            for name in Location(self.spark, self._slot_path(slot)).names()
            if name.startswith(_COMMIT_MARKER_PREFIX)
        )
        return max(snapshots, default=None)


class UpsertTable:
    """A keyed merge-on-read table, which avoids a full rewrite on every update.

    Each change is stored separately and merged with the base snapshot on read. After ``compact_every`` changes,
    the table is compacted into a new base. ``merge_fn`` reduces the rows of each key to their combined state, and
    must be associative and commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 8,
    ):
        if not 1 <= compact_every <= _CHANGE_SLOTS // 2:
            raise ValueError(
                f"compact_every must be from 1 to {_CHANGE_SLOTS // 2}, got {compact_every}"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge_fn
        self.compact_every = compact_every
        self._base = SnapshotTable(spark, f"{path}/base", schema)
        self._journal = Location(spark, f"{path}/applied")
        self._claims = Location(spark, f"{path}/claims")

    def has_applied(self, change_id: int) -> bool:
        return (self._journal / change_id).exists()

    def count_applied(self) -> int:
        return self._pending(self._base.version()).stop

    def upsert(self, updates_df: DataFrame, change_id: int) -> bool:
        """Insert new keys and update existing ones. Do nothing and return False if the change was already applied."""
        if self.has_applied(change_id):
            return False
        pending = self._pending(self._base.version())
        if len(pending) >= self.compact_every:
            self.compact()
        overwrite_writer(updates_df).parquet(self._change_path(pending.stop))
        (self._claims / f"{pending.stop}/{change_id}").touch()
        (self._journal / change_id).touch()
        return True

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, superseding the base snapshot and all applied changes."""
        self._base.publish(df, version=self.count_applied())

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. ``filter_fn`` optionally filters them by key before the merge."""
        base_version, base_df = self._base.read_versioned()
        pending = self._pending(base_version)
        if not pending:
            return filter_fn(base_df)
        changes_df = self.spark.read.schema(self.schema).parquet(
            *map(self._change_path, pending)
        )
        combined_df = base_df.unionByName(changes_df)
        filtered_df = filter_fn(combined_df)
        if isinstance(self.merge, _AggregateMerge):
            filtered_df = repartition_if_large(
                filtered_df, self.merge.keys, combined_df
            )
        return self.merge(filtered_df).select(*base_df.columns)

    def last_change(self) -> DataFrame:
        """Return the rows of the most recent upsert."""
        return self.spark.read.schema(self.schema).parquet(
            self._change_path(self.count_applied() - 1)
        )

    def compact(self) -> None:
        """Merge all pending changes into a new base snapshot, so that reading the table is a plain scan."""
        pending = self._pending(self._base.version())
        if pending:
            self._base.publish(self.read(), version=pending.stop)

    def _pending(self, base_version: int | None) -> range:
        """Return the serial numbers of the changes not yet compacted into ``base_version``.

        A change reserves its serial number before it is marked as applied, which avoids listing older markers.
        """
        start = serial = base_version or 0
        while any(map(self.has_applied, (self._claims / serial).names())):
            serial += 1
        return range(start, serial)

    def _change_path(self, serial: int) -> str:
        return f"{self.path}/changes/slot-{serial % _CHANGE_SLOTS}"


def merge_by_aggregates(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and applies an aggregate per column, such as sum or max."""
    return _AggregateMerge(keys, aggregates)


def merge_by_latest_version(
    keys: Sequence[str], version: str, *value_cols: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``version`` for each key."""
    return merge_by_aggregates(
        keys,
        **{version: F.max},
        **{name: lambda col: max_by(col, version) for name in value_cols},
    )
