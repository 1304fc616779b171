"""Batch and streaming readers for Parquet extracts from the order system."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Extract:
    """A source directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema, processing each file once."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips files over a week older than the latest. The braces make the path
        # a glob, which is the only way for a stream to accept a single file as well as a directory.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder}/{{{table}.parquet}}"
        )
