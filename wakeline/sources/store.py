"""Versioned output directories that make jobs safe to restart.

Each job run writes its Parquet tables to a new numbered subdirectory, followed by a manifest.
Readers ignore subdirectories without a manifest, so an interrupted run does not affect the
results. Nothing is ever renamed, overwritten or deleted. Only one job may write to a store at a time.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import ArrayType, StructType

from wakeline.operators.skew import split_by_join_keys
from wakeline.session import map_concurrently, resolve_output_dir
from wakeline.sources import files

MANIFEST_FILE = "_manifest.json"
VERSION = "_version"
VERSION_DIR_PATTERN = re.compile(r"v(\d{8})")
PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class TableChange:
    """Rows to append or upsert to a stored table. Writing a plain DataFrame replaces the table instead.

    Files are sorted by `order`, including after compaction, so filters on those columns benefit from data skipping.
    """

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def sorted_rows(self) -> DataFrame:
        return self.rows.sortWithinPartitions(*self.order) if self.order else self.rows


def append(rows: DataFrame, order: Sequence[str] = ()) -> TableChange:
    return TableChange(rows, (), tuple(order))


def upsert(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> TableChange:
    """Create a change that inserts `rows`, replacing all stored rows with a matching key."""
    return TableChange(rows, tuple(key), tuple(order))


Tables = Mapping[str, DataFrame | TableChange]


def _parquet_options(schema: StructType) -> dict[str, str]:
    """Return Parquet options that use zstd and disable dictionary encoding and statistics for array columns.

    Overlapping windows contain long repeated sequences, which zstd handles much faster than dictionary encoding.
    """
    options = {"compression": "zstd"}
    for column in schema:
        if isinstance(column.dataType, ArrayType):
            for setting in (
                "enable.dictionary",
                "column.statistics.enabled",
                "size.statistics.enabled",
            ):
                options[f"parquet.{setting}#{column.name}.list.element"] = "false"
    return options


@dataclass
class Version:
    """A numbered version directory with its table schemas, upsert keys, sort orders and run metadata.

    `parts` maps each table in the store to the versions that hold its current data, newest first, as
    (version number, commit count) pairs, so readers never need to replay the history.
    """

    spark: SparkSession
    path: str
    number: int
    schemas: dict[str, dict] = field(default_factory=dict)
    change_keys: dict[str, list[str]] = field(default_factory=dict)
    orders: dict[str, list[str]] = field(default_factory=dict)
    parts: dict[str, list[tuple[int, int]]] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    def write(self, tables: Tables) -> None:
        def write_table(name: str) -> None:
            rows, existing_parts = tables[name], []
            if isinstance(rows, TableChange):
                self.change_keys[name], self.orders[name] = list(rows.key), list(
                    rows.order
                )
                rows = rows.sorted_rows
                existing_parts = self.parts.get(name, [])
            writer = rows.withColumn(VERSION, lit(self.number)).write.options(
                **_parquet_options(rows.schema)
            )
            writer.parquet(f"{self.path}/{name}")
            self.schemas[name], self.parts[name] = rows.schema.jsonValue(), [
                (self.number, 1),
                *existing_parts,
            ]

        map_concurrently(self.spark, write_table, tables)

    def commit(self, **metadata) -> Self:
        """Write the manifest, atomically making all tables written so far visible to readers."""
        self.facts = metadata
        manifest = {
            name: getattr(self, name)
            for name in ("schemas", "change_keys", "orders", "parts", "facts")
        }
        files.write_bytes(
            self.spark, f"{self.path}/{MANIFEST_FILE}", json.dumps(manifest).encode()
        )
        return self

    def is_intact(self) -> bool:
        """Return whether the directories of all committed tables still exist."""
        return set(self.schemas) <= set(files.child_names(self.spark, self.path))

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])

    def read(self, table: str) -> DataFrame:
        """Read only the rows that this version wrote to `table`."""
        return self.spark.read.schema(self.schema(table)).parquet(
            f"{self.path}/{table}"
        )


@dataclass
class Store:
    """A directory of versioned tables."""

    spark: SparkSession
    folder: str
    _last_seen: int = field(default=0, init=False, repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Self:
        """Open the store at `folder`, or a new one under the checkpoint directory if none is given."""
        return cls(spark, resolve_output_dir(spark, folder))

    def begin(self) -> Version:
        """Start the next version, which is not visible to readers until it is committed."""
        number = self._last_number() + 1
        latest = self.newest()
        return Version(
            self.spark, self._path(number), number, parts=latest.parts if latest else {}
        )

    def commit(self, tables: Tables, **metadata) -> Version:
        """Write and commit the tables as a single new version."""
        version = self.begin()
        version.write(tables)
        return version.commit(**metadata)

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self._load, reversed(self._numbers())))

    def newest(self) -> Version | None:
        return self._load(self._last_number()) or next(self.history(), None)

    def was_interrupted(self) -> bool:
        """Return whether the last write attempt left an uncommitted version."""
        number = self._last_number()
        return number > 0 and self._load(number) is None

    def has(self, table: str) -> bool:
        latest = self.newest()
        return bool(latest) and table in latest.parts

    def read(self, table: str) -> DataFrame:
        """Read the table with all committed changes applied."""
        return self._merged(self._parts(table), table)

    def read_unmerged(self, table: str) -> DataFrame:
        """Read all parts of the table, including superseded rows, as a plain scan that supports predicate pushdown."""
        return self._scan(self._parts(table), table).drop(VERSION)

    def compact(self) -> None:
        """Compact each table into a single part in a new version, so that older versions are no longer read."""
        if latest := self.newest():
            changes = {
                table: self._as_change(self._parts(table), table)
                for table in latest.parts
            }
            self.commit(
                {table: change.sorted_rows for table, change in changes.items()},
                **latest.facts,
            )

    def merge_recent(self) -> None:
        """Run tiered compaction: merge each table's latest `PARTS_PER_MERGE` parts while their commit counts match.

        Running this after every commit keeps a table's part count and write amplification logarithmic in the
        number of commits.
        """
        while latest := self.newest():
            recent = {
                table: parts[:PARTS_PER_MERGE] for table, parts in latest.parts.items()
            }
            recent = {
                table: [commit_count for _, commit_count in parts]
                for table, parts in recent.items()
            }
            to_merge = [
                table
                for table, counts in recent.items()
                if counts == counts[:1] * PARTS_PER_MERGE
            ]
            if not to_merge:
                return
            version = self.begin()
            version.write(
                {
                    table: self._as_change(self._parts(table)[:PARTS_PER_MERGE], table)
                    for table in to_merge
                }
            )
            for table in to_merge:
                version.parts[table] = [
                    (version.number, sum(recent[table])),
                    *latest.parts[table][PARTS_PER_MERGE:],
                ]
            version.commit(**latest.facts)

    def _parts(self, table: str) -> list[Version]:
        """Return the versions that hold the table's current data, newest first."""
        latest = self.newest()
        if not latest or table not in latest.parts:
            raise FileNotFoundError(
                f"No table {table!r} has been committed to {self.folder}"
            )
        parts = [self._load(number) for number, _ in latest.parts[table]]
        if not all(parts):
            raise FileNotFoundError(
                f"A version that holds part of {table!r} is missing from {self.folder}"
            )
        return parts

    def _merged(self, parts: list[Version], table: str) -> DataFrame:
        *delta_parts, base_part = parts
        key = delta_parts[0].change_keys[table] if delta_parts else []
        if not key:
            return self._scan(parts, table).drop(VERSION)
        # The base part usually holds most of the rows, so shuffle only those that may have been updated.
        base = base_part.read(table)
        changes = self._scan(delta_parts, table)
        version_rank = rank().over(Window.partitionBy(*key).orderBy(desc(VERSION)))
        latest_changes = (
            changes.withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .select(base.columns)
        )
        match_candidates, unchanged = split_by_join_keys(base, changes, key)
        return latest_changes.unionByName(
            match_candidates.join(changes, key, "left_anti")
        ).unionByName(unchanged)

    def _as_change(self, parts: list[Version], table: str) -> TableChange:
        """Merge the parts into one equivalent change, rebalanced to produce evenly sized files."""
        key, order = (
            tuple(by_table.get(table, ()))
            for by_table in (parts[0].change_keys, parts[0].orders)
        )
        return TableChange(self._merged(parts, table).hint("rebalance"), key, order)

    def _scan(self, parts: list[Version], table: str) -> DataFrame:
        schema = parts[0].schema(table).add(VERSION, "integer")
        return self.spark.read.schema(schema).parquet(
            *[f"{part.path}/{table}" for part in parts]
        )

    def _last_number(self) -> int:
        """Return the highest version number. Numbers are consecutive, so the directory is listed only once."""
        number = self._last_seen
        if not (number and files.exists(self.spark, self._path(number))):
            number = max(self._numbers(), default=0)
        while files.exists(self.spark, self._path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _numbers(self) -> list[int]:
        matches = map(
            VERSION_DIR_PATTERN.fullmatch, files.child_names(self.spark, self.folder)
        )
        return [int(match[1]) for match in matches if match]

    def _path(self, number: int) -> str:
        return f"{self.folder}/v{number:08d}"

    def _load(self, number: int) -> Version | None:
        path = self._path(number)
        if not files.exists(self.spark, f"{path}/{MANIFEST_FILE}"):
            return None
        try:
            manifest = json.loads(
                files.read_bytes(self.spark, f"{path}/{MANIFEST_FILE}")
            )
        except json.JSONDecodeError:
            return None
        return Version(self.spark, path, number, **manifest)
