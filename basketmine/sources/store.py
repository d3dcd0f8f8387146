"""A versioned table store with atomic multi-table commits.

Each transaction writes a new numbered version directory, then commits by writing a manifest that
lists the data of every table. An interrupted transaction has no manifest, so readers keep seeing the
previous version, and no write ever has to clear a path first. Concurrent writers are not supported.
"""

import copy
import json
import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketmine.sources import files
from basketmine.sources.scratch import read_materialized

log = logging.getLogger(__name__)

MAX_INCREMENTS = 16
_MANIFEST = "_version.json"
_VERSION_PATTERN = re.compile(r"v\d{8}")

# Versions written by each application, per store. An application may only delete its own versions.
_made: WeakKeyDictionary[SparkContext, dict[str, dict[str, files.ManagedFolder]]] = (
    WeakKeyDictionary()
)


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains any version directories."""
    return any(map(_VERSION_PATTERN.fullmatch, files.list_names(spark, path, "v*")))


class TableStore:
    """Versioned tables under ``path``, with small metadata values (``properties``) committed alongside them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.properties: dict = {}
        self._tables: dict[str, dict] = {}
        self._draft: str | None = None
        self._made = _made.setdefault(spark.sparkContext, {}).setdefault(
            files.qualify_path(spark, path), {}
        )
        names = [
            name
            for name in files.list_names(spark, path)
            if not name.startswith((".", "_"))
        ]
        if not all(map(_VERSION_PATTERN.fullmatch, names)):
            raise FileExistsError(
                f"{path} holds something other than versions of tables"
            )
        self._last_number = max((int(name[1:]) for name in names), default=0)
        for name in sorted(names, reverse=True):
            if files.exists(spark, f"{self.path}/{name}/{_MANIFEST}"):
                manifest = json.loads(
                    files.read_text(spark, f"{self.path}/{name}/{_MANIFEST}")
                )
                self._tables = manifest["tables"]
                self.properties = manifest["properties"]
                break

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def names(self) -> list[str]:
        """Return the names of all tables."""
        return list(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the directories containing the table's current data files."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.path} holds no table {name}")
        return [
            f"{self.path}/{version}/{name}"
            for version in self._tables[name]["versions"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, including uncommitted writes from the open transaction."""
        folders = self.folders(name)
        metadata = self._tables[name]
        if metadata["format"] == "text":
            return self.spark.read.text(folders)
        return read_materialized(
            self.spark, StructType.fromJson(metadata["schema"]), *folders
        )

    def superseded(self) -> list[str]:
        """Return the version directories that no table references. Cleanup is left to their owner."""
        versions = set(
            filter(_VERSION_PATTERN.fullmatch, files.list_names(self.spark, self.path))
        )
        return [
            f"{self.path}/{version}"
            for version in sorted(versions - _referenced_versions(self._tables))
        ]

    @contextmanager
    def change(self) -> Iterator["TableStore"]:
        """Open a transaction that commits table writes and ``properties`` updates atomically."""
        old_tables, old_properties = copy.deepcopy((self._tables, self.properties))
        self._last_number += 1
        version = f"v{self._last_number:08d}"
        self._made[version] = files.ManagedFolder(self.spark, f"{self.path}/{version}")
        self._draft = version
        try:
            yield self
            manifest = json.dumps(
                {"tables": self._tables, "properties": self.properties}
            )
            files.write_text_atomic(
                self.spark, f"{self.path}/{version}/{_MANIFEST}", manifest
            )
        except BaseException:
            self._tables, self.properties = old_tables, old_properties
            raise
        finally:
            self._draft = None
        log.info("Saved %s/%s", self.path, version)
        # Retain the previous version for readers that still have it open.
        for stale in (
            set(self._made)
            - _referenced_versions(old_tables)
            - _referenced_versions(self._tables)
            - {version}
        ):
            self._made.pop(stale).remove()

    def replace(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written data."""
        self._write(name, df, format, [])
        return self.read(name)

    def drop(self, name: str) -> None:
        """Drop the table from the next version."""
        self._tables.pop(name, None)

    def append(
        self,
        name: str,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to the table in a new directory.

        If the rows are partial results, readers merge them with ``combine``. It is also used to compact the
        table into a single directory whenever an append would reach ``MAX_INCREMENTS`` directories.
        """
        base_versions = self._tables[name]["versions"] if self.has(name) else []
        if combine and len(base_versions) + 1 >= MAX_INCREMENTS:
            df = combine(self.read(name).unionByName(df))
            base_versions = []
        self._write(name, df, "parquet", base_versions)

    def _write(
        self, name: str, df: DataFrame, format: str, base_versions: list[str]
    ) -> None:
        df.write.format(format).save(self._draft_folder(name))
        self._tables[name] = {
            "format": format,
            "schema": df.schema.jsonValue(),
            "versions": [*base_versions, self._draft],
        }

    def _draft_folder(self, name: str) -> str:
        if self._draft is None:
            raise RuntimeError("tables can only be written inside change()")
        return f"{self.path}/{self._draft}/{name}"


def _referenced_versions(tables: dict[str, dict]) -> set[str]:
    return {version for table in tables.values() for version in table["versions"]}
