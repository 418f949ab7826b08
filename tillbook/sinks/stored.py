"""Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway, and the job cannot read the table it
replaces. Instead, each change is written to a new folder under ``data/`` and then committed to the manifest
under ``versions/``. A table supports one writer at a time.
"""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, trunc
from pyspark.sql.types import StructType

from tillbook.sinks.files import FileSystem, Manifest

Marks = Mapping[str, int]

UNDATED_PARTITION = "undated"
_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"

# Appends compact this many same-generation folders into one of the next generation, limiting write amplification.
MERGED_FOLDERS = 16
_MERGED_SUFFIX = "-merged"


class MissingTableError(LookupError):
    """Raised when a table is accessed before it has been written."""


def month_partition(day: Column | str) -> Column:
    """Return an expression that partitions a table by the month of a date column."""
    return coalesce(trunc(day, "month").cast("string"), lit(UNDATED_PARTITION))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class StoredTable:
    """A table at ``path``, with optional partitions that can be read and replaced independently.

    ``split`` is the partition expression and must have low cardinality, such as a month. A write can set
    ``marks``, progress markers committed atomically with the data. A job that uses them to track its input
    is idempotent: it can be interrupted and rerun without loading duplicates. New files are compressed with ``codec``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split: Column | None = None,
        codec: str = "snappy",
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self._split = None if split is None else split.cast("string")
        self._codec = codec
        self._manifest = Manifest(self._files, f"{self.path}/versions")
        self._own_folders: set[str] = set()

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return bool(self._manifest.record)

    @property
    def marks(self) -> Marks:
        """The latest committed value of each progress marker."""
        return self._manifest.record.get("marks", {})

    @property
    def parts(self) -> list[str]:
        """The names of the stored partitions."""
        return list(self._parts)

    @property
    def schema(self) -> StructType:
        """The schema of the latest commit."""
        if not self.exists:
            raise MissingTableError(f"No table has been stored at {self.path}")
        return StructType.fromJson(self._manifest.record["schema"])

    @property
    def location(self) -> str:
        """The single Parquet folder that holds an unpartitioned table after ``replace``."""
        (folder,) = self._folders()
        return folder

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the snapshot this instance opened or last wrote, optionally only the partitions in ``parts``."""
        schema = self.schema
        folders = self._folders(parts)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, schema)
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        if self._split is None:
            return [_DEFAULT_PARTITION]
        return sorted(
            partition for (partition,) in df.select(self._split).distinct().collect()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition expression, if any, so writes produce a few evenly sized files."""
        if self._split is None:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, self._split)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def replace(self, df: DataFrame, marks: Marks | None = None) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored rows."""
        self._commit(df.schema, self._write(df), marks)
        return self.read()

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append ``df``, compacting each partition's newest folders once enough have accumulated."""
        self.replace_parts([], df, marks)
        for partition in self.parts:
            while self._merge_newest(partition):
                pass

    def replace_parts(
        self, parts: Collection[str], df: DataFrame, marks: Marks | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``. Files in other partitions are not touched."""
        partition_folders = {
            partition: folders
            for partition, folders in self._parts.items()
            if partition not in parts
        }
        for partition, folders in self._write(df).items():
            partition_folders[partition] = (
                partition_folders.get(partition, []) + folders
            )
        self._commit(df.schema, partition_folders, marks)

    def compact(self) -> None:
        """Compact the small files left by appends into a few large ones. Progress markers are preserved."""
        self.replace(
            self.read().hint("rebalance")
            if self._split is None
            else self.clustered(self.read())
        )

    def unused_folders(self) -> list[str]:
        """List the data folders that the table no longer references, for a retention job to expire."""
        referenced = {
            folder.partition("/")[0]
            for folders in self._parts.values()
            for folder in folders
        }
        return [
            self._resolve(name)
            for name in self._files.names(f"{self.path}/data")
            if name not in referenced
        ]

    @property
    def _parts(self) -> dict[str, list[str]]:
        return self._manifest.record.get("parts", {})

    def _resolve(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _folders(self, parts: Collection[str] | None = None) -> list[str]:
        partitions = self._parts if parts is None else parts
        return [
            self._resolve(folder)
            for partition in partitions
            for folder in self._parts.get(partition, [])
        ]

    def _merge_newest(self, partition: str) -> bool:
        older_folders = self._parts[partition][:-MERGED_FOLDERS]
        newest_folders = self._parts[partition][-MERGED_FOLDERS:]
        generations = {
            folder.partition("/")[0].count(_MERGED_SUFFIX) for folder in newest_folders
        }
        if len(newest_folders) < MERGED_FOLDERS or len(generations) > 1:
            return False
        df = (
            self.spark.read.schema(self.schema)
            .parquet(*map(self._resolve, newest_folders))
            .hint("rebalance")
        )
        compacted_folders = self._write(df, generations.pop() + 1)[partition]
        self._commit(
            self.schema,
            {**self._parts, partition: older_folders + compacted_folders},
            None,
        )
        return True

    def _write(self, df: DataFrame, generation: int = 0) -> dict[str, list[str]]:
        folder = uuid.uuid4().hex + _MERGED_SUFFIX * generation
        output_path = self._resolve(folder)
        if self._split is None:
            df.write.parquet(output_path, compression=self._codec)
            new_folders = {_DEFAULT_PARTITION: folder}
        else:
            df.withColumn(_PARTITION_COLUMN, self._split).write.parquet(
                output_path, partitionBy=_PARTITION_COLUMN, compression=self._codec
            )
            new_folders = {
                name.partition("=")[2]: f"{folder}/{name}"
                for name in self._files.names(output_path)
            }
        self._own_folders.update(map(self._resolve, new_folders.values()))
        return {
            partition: [partition_folder]
            for partition, partition_folder in new_folders.items()
        }

    def _commit(
        self, schema: StructType, parts: dict[str, list[str]], marks: Marks | None
    ) -> None:
        previous_folders = self._folders()
        self._manifest.save(
            {
                "schema": schema.jsonValue(),
                "parts": parts,
                "marks": {**self.marks, **(marks or {})},
            }
        )
        # Delete this instance's stale folders to free space in long runs. Keep the previous version for active readers.
        for folder in self._own_folders.difference(self._folders(), previous_folders):
            self._files.delete(folder)
            self._own_folders.remove(folder)
