"""An append-only Parquet sink that is idempotent when a batch is replayed."""

from pyspark.sql import DataFrame

from airtally.sources.destination import Destination


class AppendTable:
    """An append-only table with one partition per batch. A replay overwrites that partition."""

    def __init__(self, destination: Destination, name: str):
        self.spark = destination.spark
        self.path = destination.path(name)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and return the rows read back from storage."""
        partition_path = f"{self.path}/batch={batch_id}"
        df.write.mode("overwrite").parquet(partition_path)
        return self.spark.read.schema(df.schema).parquet(partition_path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.spark.read.parquet(self.path).drop("batch")
