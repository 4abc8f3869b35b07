"""Atomic publishing of Parquet tables, so readers never see partial writes.

Parquet cannot be updated in place, and a job often changes tables that must stay consistent, such
as a model and its vectors. A job therefore writes to new directories and then commits a release, a
small numbered manifest that lists the directories of every table::

    ROOT/posts/5f0c.../part-*.parquet
    ROOT/_releases/00000007.json

A job that stops before committing publishes nothing and is safe to rerun. Nothing is overwritten,
and only the draft that wrote a directory can delete it. Like Spark's streaming checkpoints, this
relies on the file system's atomic rename.
"""

import json
import threading
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftright

from topicloom.errors import ConcurrentUpdateError, TopicloomError
from topicloom.sources.files import COMPRESSION_OPTIONS, HadoopFileSystem
from topicloom.sources.tables import InputSource, TableSpec

# An upsert rewrites only the affected range partitions, each spanning 2 ** RANGE_BITS values. If
# more than MAX_RANGES are affected, it rewrites the entire table.
RANGE_BITS = 18
MAX_RANGES = 512

# Local file systems have no rename-if-absent, so commits within a process are serialised.
_publish_lock = threading.Lock()


@dataclass(frozen=True)
class TableLocations:
    """Paths to a table's base data and to any model versions and ranges replaced since."""

    whole: str | None = None
    versions: dict[str, str] = field(default_factory=dict)
    ranges: dict[str, str] = field(default_factory=dict)
    published_in: int = 0

    @property
    def paths(self) -> list[str]:
        return list(
            filter(None, (self.whole, *self.versions.values(), *self.ranges.values()))
        )


def upsert(rows: DataFrame, updates_df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Merge ``updates_df`` into ``rows``, replacing rows with matching keys and adding the rest."""
    return rows.join(updates_df.select(*key), list(key), "left_anti").unionByName(
        updates_df
    )


class Store:
    """Versioned store for job output. Tables not yet written are read from ``inputs``."""

    def __init__(self, inputs: InputSource, root: str):
        self.inputs = inputs
        self.spark = inputs.spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(self.spark, self.root)

    def read(self, table: TableSpec) -> DataFrame:
        """Read the latest published table. Use :meth:`latest` for consistent multi-table reads."""
        return self.latest().read(table)

    def latest(self) -> "Release":
        return self.release(self._latest_number())

    def release(self, number: int) -> "Release":
        """Return the snapshot as of the given release. Release 0 contains only the inputs."""
        if number == 0:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(self._release_path(number)))
        tables = {
            name: TableLocations(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["notes"])

    def superseded(self, keep: int) -> list[str]:
        """List the directories referenced only by releases older than the last ``keep``."""
        if keep < 1:
            raise TopicloomError("at least the latest release must be kept")
        releases = [
            self.release(number) for number in range(1, self._latest_number() + 1)
        ]
        old_paths, retained_paths = (
            {
                path
                for release in group
                for table in release.tables.values()
                for path in table.paths
            }
            for group in (releases[:-keep], releases[-keep:])
        )
        return sorted(f"{self.root}/{path}" for path in old_paths - retained_paths)

    @contextmanager
    def update(self) -> Iterator["Draft"]:
        """Yield a draft and commit its writes atomically if the block exits without error."""
        base = self.latest()
        draft = Draft(self, base.number, dict(base.tables), dict(base.notes))
        yield draft
        tables = {
            name: new
            for name, new in draft.tables.items()
            if new != base.tables.get(name)
        }
        notes = {
            name: new
            for name, new in draft.notes.items()
            if new != base.notes.get(name)
        }
        if tables or notes:
            with _publish_lock:
                self._publish(base, tables, notes)

    def _publish(
        self, base: "Release", tables: dict[str, TableLocations], notes: dict[str, int]
    ) -> None:
        """Commit the next release. Jobs may run concurrently if they write different tables."""
        while True:
            latest = self.latest()
            conflicts = [
                name
                for name in tables
                if latest.tables.get(name) != base.tables.get(name)
            ]
            if conflicts:
                raise ConcurrentUpdateError(
                    f"another job has changed {', '.join(conflicts)} meanwhile"
                )
            number = latest.number + 1
            updated = {
                name: replace(new, published_in=number) for name, new in tables.items()
            }
            entries = {
                name: asdict(locations)
                for name, locations in (latest.tables | updated).items()
            }
            manifest_json = json.dumps(
                {"tables": entries, "notes": latest.notes | notes}, indent=2
            )
            staging_path = f"{self.root}/_releases/_staged-{uuid4().hex}"
            self.files.write_text(staging_path, manifest_json)
            if self.files.publish(staging_path, self._release_path(number)):
                return

    def _release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:08d}.json"

    def _latest_number(self) -> int:
        """Return the latest release number.

        Numbers are contiguous, so an exponential search avoids listing every manifest.
        """

        def is_missing(number: int) -> bool:
            return not self.files.exists(self._release_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


@dataclass
class Release:
    """A consistent snapshot of all tables. ``notes`` holds stream counters committed with it."""

    store: Store
    number: int
    tables: dict[str, TableLocations]
    notes: dict[str, int]

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def has(self, table: TableSpec) -> bool:
        """Return whether a job has written the table to this store."""
        return table.name in self.tables

    def changed_in(self, *tables: TableSpec) -> int:
        """Return the number of the last release that changed any of the tables, or 0 if none."""
        return max(self._folders(table).published_in for table in tables)

    def read(self, table: TableSpec) -> DataFrame:
        if self._is_input(table):
            return self.store.inputs.read(table)
        locations = self._folders(table)
        df = (
            self._scan(table, locations.whole)
            if locations.whole
            else table.empty(self.spark)
        )
        for version, path in locations.versions.items():
            # A literal version lets the optimiser prune the directories of all other versions.
            version_df = self._scan(table, path).withColumn(
                "model_version", lit(version)
            )
            df = df.filter(col("model_version") != version).unionByName(version_df)
        if locations.ranges:
            is_replaced = _range_partition_id(table).isin(
                [int(range_id) for range_id in locations.ranges]
            )
            df = df.filter(~is_replaced).unionByName(
                self._scan(table, *locations.ranges.values())
            )
        return df.select(table.columns)

    def stored_columns(self, table: TableSpec) -> list[str]:
        return (
            self.store.inputs.stored_columns(table)
            if self._is_input(table)
            else table.columns
        )

    def _is_input(self, table: TableSpec) -> bool:
        return not table.derived and not self.has(table)

    def _folders(self, table: TableSpec) -> TableLocations:
        return self.tables.get(table.name, TableLocations())

    def _scan(self, table: TableSpec, *relative_paths: str) -> DataFrame:
        paths = (f"{self.store.root}/{path}" for path in relative_paths)
        return self.spark.read.schema(table.schema).parquet(*paths)


@dataclass
class Draft(Release):
    """An uncommitted release. It reads its own writes, which other readers cannot see yet."""

    written: set[str] = field(default_factory=set, init=False, compare=False)

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``."""
        self.tables[table.name] = TableLocations(self._write(table, rows))

    def replace_version(
        self, table: TableSpec, model_version: str, rows: DataFrame
    ) -> None:
        """Replace one model version's data with ``rows``, leaving other versions unchanged."""
        if self._is_input(table) or self._folders(table).ranges:
            self.replace(
                table, self.read(table).filter(col("model_version") != model_version)
            )
        locations = self._folders(table)
        path = self._write(table, rows.withColumn("model_version", lit(model_version)))
        versions = locations.versions | {model_version: path}
        self.tables[table.name] = TableLocations(locations.whole, versions)

    def upsert(
        self, table: TableSpec, rows: DataFrame, whole: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key. ``whole`` is an optional precomputed result for full rewrites."""
        ranges_df = (
            table.conform(rows)
            .select(_range_partition_id(table))
            .distinct()
            .limit(MAX_RANGES + 1)
        )
        range_ids = (
            None if self._is_input(table) else [n for (n,) in ranges_df.collect()]
        )
        if range_ids is None or len(range_ids) > MAX_RANGES:
            if whole is None:
                whole = upsert(self.read(table), table.conform(rows), table.key)
            self.replace(table, whole)
        elif range_ids:
            # Filter on explicit bounds rather than the range ID to allow predicate pushdown.
            bounds = (
                f"{n << RANGE_BITS} AND {(n + 1 << RANGE_BITS) - 1}" for n in range_ids
            )
            predicate = " OR ".join(
                f"{table.ranged_by} BETWEEN {interval}" for interval in bounds
            )
            merged_df = upsert(
                self.read(table).filter(predicate), table.conform(rows), table.key
            )
            path = self._write(table, merged_df, by_range=True)
            locations = self._folders(table)
            ranges = locations.ranges | {str(n): f"{path}/range={n}" for n in range_ids}
            self.tables[table.name] = TableLocations(
                locations.whole, locations.versions, ranges
            )

    def clear(self, table: TableSpec) -> None:
        """Truncate the table."""
        self.tables[table.name] = TableLocations()

    def discard_superseded(self, keep: int) -> None:
        """Delete this draft's directories that none of the last ``keep`` releases reference.

        Call this only after the draft has been published.
        """
        if keep < 1:
            raise TopicloomError("at least the latest release must be kept")
        retained_releases = map(
            self.store.release, range(self.store.latest().number + 1)[-keep:]
        )
        referenced_paths = {
            path.partition("/range=")[0]
            for release in retained_releases
            for table in release.tables.values()
            for path in table.paths
        }
        for stale_path in self.written - referenced_paths:
            self.store.files.remove(f"{self.store.root}/{stale_path}")
        self.written &= referenced_paths

    def _write(self, table: TableSpec, rows: DataFrame, by_range: bool = False) -> str:
        path = f"{table.name}/{uuid4().hex}"
        rows = table.conform(rows)
        if by_range:
            rows = rows.withColumn("range", _range_partition_id(table)).hint(
                "rebalance", "range"
            )
        partition_column = "range" if by_range else table.partitioned_by
        writer = rows.write.options(**COMPRESSION_OPTIONS)
        writer.parquet(f"{self.store.root}/{path}", partitionBy=partition_column)
        self.written.add(path)
        return path


def _range_partition_id(table: TableSpec) -> Column:
    return shiftright(expr(table.ranged_by).cast("long"), RANGE_BITS)
