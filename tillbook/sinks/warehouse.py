"""Publishing tables by name in the Spark catalog."""

import re
import uuid
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.text import literal, quoted
from tillbook.session import run_concurrently
from tillbook.sinks.files import FileSystem, Manifest
from tillbook.sinks.stored import MissingTableError


@dataclass(frozen=True)
class ParquetPath:
    """Existing Parquet files to publish in place. They must not be moved or deleted afterwards.

    If ``schema`` is omitted, it is read from the files and partition column types are inferred. The
    catalog lists partition columns last, so the files are copied if the schema puts one elsewhere.
    """

    path: str
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files with columns in schema order."""
        if self.schema is None:
            return spark.read.parquet(self.path)
        return (
            spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*map(quoted, self.schema.names))
        )

    def keeps_column_order(self, spark: SparkSession) -> bool:
        """Return whether a plain Spark read preserves the schema's column order."""
        return (
            self.schema is None
            or spark.read.schema(self.schema).parquet(self.path).columns
            == self.schema.names
        )


TableSource = DataFrame | ParquetPath | Callable[[], DataFrame | ParquetPath]


class Warehouse:
    """A folder of published tables, exposed to SQL users as external tables in one database.

    The folder is the source of truth: any session can open it, even without sharing a metastore with
    the publishing session. The database name is derived from the folder path by default.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.qualified(folder)
        self.database = _validate_name(
            database or f"tillbook_{zlib.crc32(self.folder.encode()):08x}"
        )
        self._registered: dict[str, dict] = {}

    def publish(self, tables: Mapping[str, TableSource]) -> None:
        """Create or replace tables, each from a DataFrame, a ``ParquetPath`` or a callable returning either.

        The tables are written concurrently and then committed atomically, so a failed write
        leaves all of them unchanged. Tables not listed in ``tables`` are preserved.
        """
        names = [_validate_name(name) for name in tables]
        entries = dict(
            zip(
                names,
                run_concurrently(
                    self.spark, lambda name: self._write(name, tables[name]), names
                ),
            )
        )
        manifest = self._manifest()
        manifest.save({**manifest.record, **entries})
        self._register(entries)

    def open(self, *names: str) -> dict[str, DataFrame]:
        """Read the latest version of the named tables through the catalog. Raise if any was never published."""
        entries = self._manifest().record
        if missing_tables := [name for name in names if name not in entries]:
            raise MissingTableError(
                f"The warehouse at {self.folder} lacks {', '.join(missing_tables)}. Build it with 'tillbook refresh'."
            )
        self._register({name: entries[name] for name in names})
        return {name: self.spark.table(f"{self.database}.{name}") for name in names}

    def table(self, name: str) -> DataFrame:
        """Read a single table. See ``open``."""
        return self.open(name)[name]

    def version(self) -> int:
        """Return the manifest version. It increments on each publish, so derived tables can detect staleness."""
        return self._manifest().number

    def _manifest(self) -> Manifest:
        return Manifest(self._files, f"{self.folder}/versions")

    def _write(self, name: str, source: TableSource) -> dict:
        """Write a table unless it can be published in place, and return its manifest entry."""
        dataset = source() if callable(source) else source
        if isinstance(dataset, DataFrame) or not dataset.keeps_column_order(self.spark):
            df = dataset if isinstance(dataset, DataFrame) else dataset.read(self.spark)
            dataset = ParquetPath(
                f"{self.folder}/data/{name}/{uuid.uuid4().hex}", df.schema
            )
            df.write.parquet(dataset.path)
        path = FileSystem(self.spark, dataset.path).qualified(dataset.path)
        return {
            "path": path,
            "schema": (dataset.schema or dataset.read(self.spark).schema).jsonValue(),
        }

    def _register(self, entries: Mapping[str, dict]) -> None:
        if changed_tables := [
            name
            for name, entry in entries.items()
            if self._registered.get(name) != entry
        ]:
            location = literal(f"{self.folder}/catalog")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
            )
            run_concurrently(
                self.spark,
                lambda name: self._point_catalog_at(name, entries[name]),
                changed_tables,
            )
            self._registered.update(entries)

    def _point_catalog_at(self, name: str, entry: dict) -> None:
        """Sync a table's catalog entry. An up-to-date table is only refreshed, since others may be reading it."""
        catalog = self.spark.catalog
        qualified_name = f"{self.database}.{name}"
        schema = StructType.fromJson(entry["schema"])
        description = (
            f"Published from {entry['path']} ({zlib.crc32(schema.json().encode()):08x})"
        )
        if catalog.tableExists(qualified_name):
            existing_table = catalog.getTable(qualified_name)
            if existing_table.description == description:
                catalog.refreshTable(qualified_name)
                return
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is not an external table, so dropping it could lose data. Drop it yourself."
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(
            qualified_name, entry["path"], "parquet", schema, description
        )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use a letter, then letters, digits and underscores"
        )
    return name
