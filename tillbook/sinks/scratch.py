"""Staging of intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.sinks.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Staging folders created in the innermost active ``short_lived`` block, if any.
_intermediate_folders: ContextVar[list[str]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
        FileSystem(spark, folder).delete_on_exit(folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tillbook-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Intended for aggregates that are read several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable column pruning and give Spark size statistics.

    Files go to a new folder, which is deleted when the application or the enclosing ``short_lived`` block exits.
    ``partition_by`` partitions the files by a low-cardinality column, which moves to the end of the schema.
    """
    return _write(rows, _new_staging_folder(rows.sparkSession), partition_by)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute``, then immediately delete any intermediate results it staged."""
    folder = _new_staging_folder(spark)
    with short_lived(spark):
        return _write(compute(), folder)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged within the block on exit, so long-running jobs do not accumulate files."""
    folders: list[str] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            FileSystem(spark, folder).delete(folder)


def _new_staging_folder(spark: SparkSession) -> str:
    folder = new_scratch_path(spark)
    _intermediate_folders.get([]).append(folder)
    return folder


def _write(rows: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    spark = rows.sparkSession
    rows.write.parquet(folder, partitionBy=partition_by)
    FileSystem(spark, folder).delete_on_exit(folder)
    return spark.read.schema(rows.schema).parquet(folder)
