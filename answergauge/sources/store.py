"""Atomic publishing of multiple Parquet tables.

Spark's overwrite mode deletes a table before it writes the new one, so a failure in between loses
both. Here every write goes to a new folder, and a small numbered release manifest then lists the
folders to read::

    <root>/releases/000000007.json
    <root>/<table>/000000007-<random>/part-*.parquet

Readers use the highest-numbered release. Publishing deletes nothing, so a reader can finish on an
older release; :meth:`Store.superseded_folders` lists the folders an operator can delete.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answergauge.errors import MissingTableError
from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.scratch import new_scratch_path
from answergauge.sources import files
from answergauge.sources.buckets import (
    PARQUET_CODEC,
    read_buckets,
    default_bucket_count,
    write_buckets,
)

VIEWS_METADATA_KEY = "catalog_views"

_WRITE_DIR_GLOB = f"{'[0-9]' * 9}-*"

log = logging.getLogger(__name__)


class Store:
    """A versioned table store: the latest release under ``root`` plus this instance's pending writes.

    Writes are visible to this instance immediately and to other readers after :meth:`publish`.
    ``notes`` is a JSON object of job metadata, published with the tables.
    Without a ``root`` the store starts empty in a new shared scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "store")
        self._opened: dict[str, dict[str, DataFrame]] = {}
        self._own_folders: list[tuple[str, str]] = []
        self.reload()

    def reload(self) -> None:
        """Load the latest release, discarding any unpublished writes."""
        (release,) = self._releases(1) or [{}]
        self.release_no: int = release.get("release_no", 0)
        self.notes: dict[str, Any] = release.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = release.get("tables", {})

    def workspace(self) -> "Store":
        """Return a scratch store for intermediate tables that may contain restricted text. It is never published.

        Its tables share this root and its access controls, and count as superseded from the next release on.
        """
        return Store(self.spark, self.root)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._read(name, self.folders(name))

    def read_together(self, names: Sequence[str]) -> DataFrame:
        """Read several tables with the same schema in a single scan."""
        if not names:
            raise MissingTableError(
                f"none of the wanted tables is published under {self.root}"
            )
        return self._read(
            names[0], [folder for name in names for folder in self.folders(name)]
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        return [f"{self.root}/{folder}" for folder in self._table(name)["folders"]]

    def size_in_bytes(self, name: str) -> int:
        """Return the total size of a table's files."""
        return sum(self._table(name)["folders"].values())

    def is_bucketed(self, name: str) -> bool:
        """Return whether a table is bucketed."""
        return "buckets" in self._table(name)

    def bucket_count(self, name: str) -> int:
        """Return the number of buckets in a table written with :meth:`write_bucketed`."""
        return self._table(name)["buckets"][1]

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return it, read back from storage."""
        self._register(
            name, df.schema, self._write_folder(name, df, partition_by), partition_by
        )
        return self.read(name)

    def write_bucketed(
        self, name: str, df: DataFrame, key: str, partition_by: str | None = None
    ) -> None:
        """Overwrite a table, bucketing by ``key`` with one bucket per shuffle partition."""
        self.forget(name)
        self.append_bucketed(
            name, df, key, default_bucket_count(self.spark), partition_by
        )

    def append_bucketed(
        self,
        name: str,
        df: DataFrame,
        key: str,
        num_buckets: int,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Like :meth:`append`, for a table whose folders are all bucketed by ``key`` into ``num_buckets`` buckets."""
        existing_folders = self._tables[name]["folders"] if name in self else {}
        folder = self.unused_folder(name)
        write_buckets(
            df,
            files.qualify_path(self.spark, f"{self.root}/{folder}"),
            key,
            num_buckets,
            partition_by,
        )
        self._register(
            name, df.schema.toNullable(), folder, partition_by, existing_folders
        )
        self._tables[name]["buckets"] = [key, num_buckets]
        return self._read(name, self.folders(name)[-1:])

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to a table, creating it if needed, and return the appended rows, read back from storage."""
        existing_folders = self._tables[name]["folders"] if name in self else {}
        folder = self._write_folder(name, df, partition_by)
        self._register(name, df.schema, folder, partition_by, existing_folders)
        return self._read(name, self.folders(name)[-1:])

    def write_split(
        self,
        prefix: str,
        df: DataFrame,
        table_columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Overwrite or append to several tables in one pass, routing each row by its ``table`` column.

        ``table_columns`` maps each table to its columns. An overwritten table that receives no rows becomes empty.
        """
        folder = self.unused_folder(prefix)
        df.write.parquet(
            f"{self.root}/{folder}", partitionBy="table", compression=PARQUET_CODEC
        )
        schema = df.schema
        for name, columns in table_columns.items():
            subdir = f"{folder}/table={name}"
            has_rows = files.exists(self.spark, f"{self.root}/{subdir}")
            existing = self._tables[name]["folders"] if append and name in self else {}
            self._register(
                name,
                StructType([schema[c] for c in columns]),
                subdir if has_rows else None,
                None,
                existing,
            )

    def forget(self, name: str) -> None:
        """Drop a table from the next release without deleting its files."""
        self._tables.pop(name, None)

    def unused_folder(self, prefix: str) -> str:
        """Generate a unique folder path for a write, relative to the root."""
        return f"{prefix}/{self.release_no + 1:09d}-{uuid.uuid4().hex[:12]}"

    def expose(self, database: str, names: Sequence[str]) -> None:
        """Maintain a catalog view of each table from the next release on, so other tools can query it by name.

        The tables must be fully overwritten by :meth:`write`. Each view points to the files of one release.
        """
        self.notes[VIEWS_METADATA_KEY] = {
            name: view_name(database, name) for name in names
        }
        self._create_database(database)

    def register_views(self, database: str, names: Sequence[str]) -> None:
        """Create catalog views of the tables' current versions without publishing. All tables must exist."""
        statements = [
            self._view_definition(view_name(database, name), name) for name in names
        ]
        self._create_database(database)
        for statement in statements:
            self.spark.sql(statement)

    def publish(self) -> None:
        """Atomically commit all pending writes. Fails if another writer has published in the meantime."""
        release_no = self.release_no + 1
        release = {
            "release_no": release_no,
            "notes": self.notes,
            "tables": self._tables,
        }
        path = f"{self.root}/releases/{release_no:09d}.json"
        files.write_text(self.spark, path, [json.dumps(release)], replace=False)
        self.release_no = release_no
        log.info("published release %d under %s", release_no, self.root)
        for name, view in self.notes.get(VIEWS_METADATA_KEY, {}).items():
            self.spark.sql(self._view_definition(view, name))

    def superseded_folders(self, keep: int) -> list[str]:
        """List the folders that predate the latest ``keep`` releases and are not referenced by any of them."""
        releases = self._releases(max(keep, 1))
        oldest_retained = min(
            (release["release_no"] for release in releases), default=0
        )
        releases_json = json.dumps(releases)
        paths = files.glob_last_paths(self.spark, f"{self.root}/*/{_WRITE_DIR_GLOB}")
        names = {path: path.rpartition("/")[2] for path in paths}
        return [
            path
            for path, name in names.items()
            if int(name[:9]) < oldest_retained and name not in releases_json
        ]

    def other_versions(self, name: str) -> list[str]:
        """List the folders that contain previous or abandoned versions of a table."""
        in_use = {
            files.qualify_path(self.spark, folder) for folder in self.folders(name)
        }
        patterns = (
            f"{self.root}/{name}/{_WRITE_DIR_GLOB}",
            f"{self.root}/*/{_WRITE_DIR_GLOB}/table={name}",
        )
        return [
            path
            for pattern in patterns
            for path in files.glob_last_paths(self.spark, pattern)
            if path not in in_use
        ]

    def remove_own_versions(self, name: str) -> None:
        """Delete the versions of a table that this instance wrote and that a release has since superseded."""
        in_use_json = json.dumps([self._tables, self._releases(1)])
        for table, folder in self._own_folders:
            if table == name and folder not in in_use_json:
                files.remove_folder(self.spark, f"{self.root}/{folder}")

    def _create_database(self, database: str) -> None:
        self.spark.sql(
            "create database if not exists identifier(:name)", {"name": database}
        )

    def _view_definition(self, view: str, name: str) -> str:
        (folder,) = self.folders(name)
        return f"create or replace view {view} as select * from parquet.{_quote_identifier(files.qualify_path(self.spark, folder))}"

    def _releases(self, limit: int) -> list[dict[str, Any]]:
        paths = files.glob_last_paths(self.spark, f"{self.root}/releases/*.json", limit)
        return [json.loads(files.read_text(self.spark, path)) for path in paths]

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise MissingTableError(
                f"no table {name} has been published under {self.root}"
            )
        return self._tables[name]

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        metadata = self._table(name)
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.schema(schema)
        if not folders:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        if "buckets" in metadata:
            return union_by_name(
                self._read_bucketed(name, folder, schema) for folder in folders
            )
        if metadata["partition_by"]:
            return union_by_name(map(reader.parquet, folders)).selectExpr(*schema.names)
        return reader.parquet(*folders)

    def _read_bucketed(self, name: str, folder: str, schema: StructType) -> DataFrame:
        """Read a bucketed folder. This goes through the catalog, so the DataFrame is memoized per folder."""
        in_use = self.folders(name)
        cache = {
            path: df
            for path, df in self._opened.get(name, {}).items()
            if path in in_use
        }
        if folder not in cache:
            metadata = self._table(name)
            location = files.qualify_path(self.spark, folder)
            cache[folder] = read_buckets(
                self.spark,
                location,
                schema,
                *metadata["buckets"],
                metadata["partition_by"],
            )
            self._opened[name] = cache
        return cache[folder]

    def _write_folder(
        self, prefix: str, df: DataFrame, partition_by: str | None
    ) -> str:
        """Write a new folder. Rebalancing keeps each task from adding a small file to every partition."""
        folder = self.unused_folder(prefix)
        if partition_by:
            df = df.hint("rebalance", partition_by)
        df.write.parquet(
            f"{self.root}/{folder}", partitionBy=partition_by, compression=PARQUET_CODEC
        )
        self._own_folders.append((prefix, folder))
        return folder

    def _register(
        self,
        name: str,
        schema: StructType,
        folder: str | None,
        partition_by: str | None = None,
        existing_folders: Mapping[str, int] | None = None,
    ) -> None:
        folder_sizes = dict(existing_folders or {})
        if folder:
            folder_sizes[folder] = files.size_in_bytes(
                self.spark, f"{self.root}/{folder}"
            )
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folders": folder_sizes,
        }


def view_name(database: str, table: str) -> str:
    """Return the quoted, qualified SQL name of a table's view. ``database`` may include a catalog prefix."""
    return ".".join(map(_quote_identifier, [*database.split("."), table]))


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Overwrite and publish one table under ``root``, and return it, read back from storage."""
    store = Store(df.sparkSession, root)
    stored_df = store.write(name, df)
    store.publish()
    return stored_df
