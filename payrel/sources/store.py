"""A versioned table store with atomic multi-table commits.

Spark writes a draft's tables to new directories, and a small manifest then lists the directories
that make up the next version::

    <root>/draft=<id>/table=<name>/[<column>=<value>/]part-*.parquet
    <root>/_versions/<number>.json

Readers use the latest manifest, so they never see a partial write, and an interrupted job needs
no recovery. A new version supersedes the previous one without deleting it; see
``Version.superseded``. Each root supports one writer at a time.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from payrel.sources.folders import HadoopFileSystem
from payrel.workspace import run_concurrently

_VERSIONS = "_versions"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """A manifest entry: directories relative to the root, plus read metadata for Parquet tables.

    If ``Draft.take_out`` has removed files from a directory, its remaining files are listed
    instead. Files are sorted by the ``lookup_by`` column and have a Bloom filter on it, so point
    lookups read only the pages that contain the requested values.
    """

    folders: list[str]
    schema: dict | None = None
    partition_by: str | None = None
    lookup_by: str | None = None

    def folders_of(self, partition_values: Collection[object]) -> list[str]:
        """Return the directories of the given partitions."""
        requested_values = set(map(str, partition_values))
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in requested_values
        ]


@dataclass
class Version:
    """A snapshot of the store. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def is_parquet(self, name: str) -> bool:
        """Return whether the table exists as Parquet and can be loaded with ``read``."""
        return name in self and self.tables[name].schema is not None

    def folders(self, name: str) -> list[str]:
        """Return the directories that contain a table's files."""
        return [f"{self.root}/{folder}" for folder in self._table(name).folders]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table. Columns in ``schema`` that are missing from its files are null."""
        table = self._table(name)
        return self._scan(table.folders, schema or StructType.fromJson(table.schema))

    def read_partitions(
        self, name: str, partition_values: Collection[object]
    ) -> DataFrame:
        """Read the given partitions of a table without listing the other partition directories."""
        table = self._table(name)
        return self._scan(
            table.folders_of(partition_values), StructType.fromJson(table.schema)
        )

    def read_or_empty(
        self,
        name: str,
        template_df: DataFrame,
        partition_values: Collection[object] | None = None,
    ) -> DataFrame:
        """Read a table or the given partitions of it.

        If the table does not exist, return an empty DataFrame with the schema of ``template_df``.
        """
        if name not in self:
            return template_df.limit(0)
        return (
            self.read(name)
            if partition_values is None
            else self.read_partitions(name, partition_values)
        )

    def partitions(self, name: str) -> set[str]:
        """Return a table's partition values as strings, or an empty set if it does not exist."""
        return set(
            map(_parse_partition_value, self.tables.get(name, StoredTable([])).folders)
        )

    def superseded(self) -> list[str]:
        """List the draft paths this version does not reference, for a retention job to delete.

        The result also includes the paths of any draft that is still being written.
        """
        referenced_paths = {
            PurePosixPath(path)
            for table in self.tables.values()
            for path in table.folders
        }
        ancestor_paths = {
            parent for path in referenced_paths for parent in path.parents
        }
        fs = HadoopFileSystem(self.spark, self.root)

        def find_unreferenced(path: PurePosixPath) -> Iterator[str]:
            if path in ancestor_paths:
                for name in fs.names(f"{self.root}/{path}"):
                    yield from find_unreferenced(path / name)
            elif path not in referenced_paths:
                yield f"{self.root}/{path}"

        draft_dirs = (name for name in fs.names(self.root) if name.startswith("draft="))
        return [
            folder
            for name in draft_dirs
            for folder in find_unreferenced(PurePosixPath(name))
        ]

    def draft(self) -> "Draft":
        """Start a draft of the next version from this version's tables and notes."""
        return Draft(
            self.spark, self.root, self.number + 1, dict(self.tables), dict(self.notes)
        )

    def blank_draft(self) -> "Draft":
        """Start an empty draft of the next version."""
        return Draft(self.spark, self.root, self.number + 1)

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise FileNotFoundError(f"no table {name} is published in {self.root}")
        return self.tables[name]

    def _scan(self, folders: list[str], schema: StructType | str) -> DataFrame:
        reader = self.spark.read.schema(schema)
        paths = (f"{self.root}/{folder}" for folder in folders)
        # Unpartitioned tables skip partition discovery, whose columns could shadow the table's own.
        if all(folder.count("=") == 2 for folder in folders):
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.root).parquet(*paths).drop("draft", "table")
        )


@dataclass
class Draft(Version):
    """An uncommitted version, visible only to its writer. Each table can be written once."""

    draft_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._write(name, df, StoredTable([], partition_by=partition_by))

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        replacing: Collection[object] = (),
        lookup_by: str | None = None,
    ) -> DataFrame:
        """Append ``df`` to a table, replacing the partitions whose values are in ``replacing``.

        Return the appended rows read back from storage.
        """
        existing_entry = self.tables.get(name, StoredTable([]))
        replaced_folders = set(existing_entry.folders_of(replacing))
        retained_folders = [
            folder
            for folder in existing_entry.folders
            if folder not in replaced_folders
        ]
        base_entry = StoredTable(
            retained_folders, None, partition_by, lookup_by or existing_entry.lookup_by
        )
        return self._write(name, df, base_entry)

    def take_out(
        self, name: str, files: Collection[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Remove files from a table's manifest entry and return their rows.

        ``files`` are paths as returned by ``relative_file_path``.
        """
        table, fs, files = (
            self._table(name),
            HadoopFileSystem(self.spark, self.root),
            set(files),
        )
        affected_folders = {file.rpartition("/")[0] for file in files}
        paths = []
        for folder in table.folders:
            file_names = (
                fs.names(f"{self.root}/{folder}") if folder in affected_folders else []
            )
            paths += [f"{folder}/{file_name}" for file_name in file_names] or [folder]
        self.tables[name] = replace(
            table, folders=[path for path in paths if path not in files]
        )
        return self._scan(sorted(files), schema or StructType.fromJson(table.schema))

    def reserve(self, name: str) -> str:
        """Reserve and return a new path for a table that the caller writes in any format."""
        self.tables[name] = StoredTable([self._folder(name)])
        return self.folders(name)[0]

    def publish(self, **notes: object) -> Version:
        """Commit all tables atomically. Fails if another writer published first."""
        version = Version(
            self.spark, self.root, self.number, self.tables, self.notes | notes
        )
        fs = HadoopFileSystem(self.spark, self.root)
        temp_path = f"{self.root}/{_VERSIONS}/_{self.draft_id}.json"
        tables = {name: asdict(table) for name, table in version.tables.items()}
        fs.create_text(
            temp_path, json.dumps({"tables": tables, "notes": version.notes})
        )
        fs.rename(temp_path, f"{self.root}/{_VERSIONS}/{self.number:010}.json")
        logger.info("Published version %d of %s", self.number, self.root)
        return version

    def _folder(self, name: str) -> str:
        return f"draft=v{self.number}-{self.draft_id}/table={name}"

    def _write(self, name: str, df: DataFrame, base_entry: StoredTable) -> DataFrame:
        folder = self._folder(name)
        path = f"{self.root}/{folder}"
        writer = df.write
        if base_entry.lookup_by:
            sort_columns = filter(None, (base_entry.partition_by, base_entry.lookup_by))
            option_suffixes = (f"enabled#{base_entry.lookup_by}", "adaptive.enabled")
            bloom_options = {
                f"parquet.bloom.filter.{suffix}": True for suffix in option_suffixes
            }
            writer = df.sortWithinPartitions(*sort_columns).write.options(
                **bloom_options
            )
        writer.parquet(path, partitionBy=base_entry.partition_by)
        new_folders = [folder]
        if base_entry.partition_by:
            new_folders = [
                f"{folder}/{partition}"
                for partition in HadoopFileSystem(self.spark, path).names(path)
            ]
        schema = df.schema.jsonValue()
        self.tables[name] = replace(
            base_entry, folders=base_entry.folders + new_folders, schema=schema
        )
        return self._scan(new_folders, df.schema)


def relative_file_path() -> Column:
    """Return the source file path of each ``Version.read`` row, relative to the store root."""
    return regexp_extract("_metadata.file_path", r".*/(draft=[^/]+/table=.*)", 1)


def open_store(spark: SparkSession, root: str) -> Version:
    """Load the latest published version under ``root``."""
    root = root.rstrip("/")
    fs = HadoopFileSystem(spark, root)
    manifests = fs.names(f"{root}/{_VERSIONS}")
    if not manifests:
        return Version(spark, root)
    manifest = json.loads(fs.read_text(f"{root}/{_VERSIONS}/{manifests[-1]}"))
    tables = {name: StoredTable(**entry) for name, entry in manifest["tables"].items()}
    return Version(
        spark, root, int(manifests[-1].removesuffix(".json")), tables, manifest["notes"]
    )


def publish_reports(
    spark: SparkSession, root: str, reports: Mapping[str, DataFrame], **notes: object
) -> Version:
    """Publish a version that contains only the given small, sorted reports.

    Each report is written as a single file to preserve its row order.
    """
    draft = open_store(spark, root).blank_draft()
    run_concurrently(
        spark, lambda name: draft.replace(name, reports[name].coalesce(1)), reports
    )
    return draft.publish(**notes)


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite one table in a store and return the published table."""
    draft = open_store(df.sparkSession, root).draft()
    draft.replace(name, df)
    return draft.publish().read(name)


def compact(version: Version) -> Version:
    """Rewrite each partition or unpartitioned table that appends fragmented across directories."""
    draft = version.draft()
    for name, table in version.tables.items():
        folder_counts = Counter(map(_parse_partition_value, table.folders))
        fragmented_partitions = [
            value for value, count in folder_counts.items() if count > 1
        ]
        if fragmented_partitions and table.partition_by:
            df = version.read_partitions(name, fragmented_partitions).hint(
                "rebalance", table.partition_by
            )
            draft.append(name, df, table.partition_by, replacing=fragmented_partitions)
        elif fragmented_partitions:
            # Sort by the first column so that lookups by ID can still skip most files.
            draft.replace(name, version.read(name).orderBy(1))
    return draft.publish()


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2].partition("/")[0]
