"""A folder of input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.text import clean_text
from tillbook.sources.deliveries import Deliveries
from tillbook.sources.schemas import TABLE_SCHEMAS

# Approximate input limit per micro-batch, so a stream with a backlog commits its progress periodically.
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class DataFolder:
    """Reads input tables with their declared schemas.

    ``table`` and ``stream`` clean string columns, as all downstream transformations expect.
    Column pruning skips the cleaning for columns that a job does not use.
    """

    spark: SparkSession
    path: str

    def raw(self, name: str) -> DataFrame:
        """Read a table as exported, without cleaning."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read a table, trimming strings and converting null tokens to null."""
        return clean_text(self.raw(name))

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the cleaned table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return clean_text(reader.parquet(f"{self.path}/{{{name}}}.parquet"))

    def deliveries(self) -> Deliveries:
        """Load the CSV files delivered by stores, across all sources."""
        return Deliveries.of(self.raw("csv_lines"))

    @property
    def sales(self) -> DataFrame:
        """Point-of-sale line items; returns have a negative quantity."""
        return self.table("retail_sales")

    @property
    def purchases(self) -> DataFrame:
        """Purchase order lines as received by the stores."""
        return self.table("purchases")

    @property
    def catalog(self) -> DataFrame:
        """The product catalog at the start of the year, with list price and cost."""
        return self.table("price_catalog")

    @property
    def opening_stock(self) -> DataFrame:
        """The stock count on the first day of the year."""
        return self.table("beg_inv")

    @property
    def closing_stock(self) -> DataFrame:
        """The stock count on the last day of the year."""
        return self.table("end_inv")

    @property
    def invoices(self) -> DataFrame:
        """Vendor invoices, usually one per purchase order."""
        return self.table("invoices")
