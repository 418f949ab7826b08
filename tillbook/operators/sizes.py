"""Estimate and measure DataFrame sizes for broadcast join decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# Maximum measured size of a broadcast table, in uncompressed bytes.
BROADCAST_LIMIT = 128 * 2**20

# Per-row overhead in a broadcast join's hash table, excluding field data.
_ROW_OVERHEAD_BYTES = 64


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate based on the input files, as shown by ``explain("cost")``. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the hash table size: fixed row and field overhead plus string and nested values. Triggers a job."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and the measured size of ``df`` is within ``BROADCAST_LIMIT``."""
    return (
        get_broadcast_threshold(df.sparkSession) > 0
        and measure_size_bytes(df) <= BROADCAST_LIMIT
    )
